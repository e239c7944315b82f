"""Global running totals and tree ordering, without shuffling a whole group into a single task."""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from epitide.sources.scratch import materialize

_NO_STEP = -1
_BLOCK_BITS = 12
# Number of low bits `monotonically_increasing_id` uses for the row number within a partition.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a zero-based global row number, ordered by `order_by`."""
    sorted_df = _materialize_range_partitions(df, order_by)
    local_index = col("_slot").bitwiseAND(2**_ROW_BITS - 1)
    return _add_partition_offsets(sorted_df, lit(1), local_index, output_col)


def with_running_total(
    df: DataFrame, order_by: Sequence[str | Column], amount: Column, output_col: str
) -> DataFrame:
    """Add the running total of `amount`, ordered by `order_by` and excluding the current row."""
    local_sum = (
        F.sum(amount).over(Window.partitionBy("_range").orderBy("_slot")) - amount
    )
    return _add_partition_offsets(
        _materialize_range_partitions(df, order_by), amount, local_sum, output_col
    )


def depth_first_order(tree_df: DataFrame) -> DataFrame:
    """Return each `node` with its zero-based preorder `position` and `depth` within its tree.

    Node ids are non-negative, roots have a null `parent`, and children are visited in id order.
    The traversal enters node n at step 2n and leaves it at step 2n + 1. Each step links only to its
    predecessor, and pointer doubling counts all earlier steps (Tarjan and Vishkin's Euler tour).
    """
    node, parent = col("node"), col("parent")
    entry_step, exit_step = 2 * node, 2 * node + 1

    def visit(
        host: Column, turn: Column, arrive: Column | None, depart: Column | None
    ) -> Column:
        fields = {"host": host, "turn": turn, "arrive": arrive, "depart": depart}
        return struct(
            *(lit(value).cast("long").alias(key) for key, value in fields.items())
        )

    # Order each node's visits as entry, children, exit, then link each one to its predecessor.
    visits = array(
        visit(node, lit(-1), when(parent.isNull(), entry_step), entry_step),
        visit(parent, node, entry_step, exit_step),
        visit(node, lit(2**62), exit_step, None),
    )
    visits = tree_df.select(inline(visits)).filter(col("host").isNotNull())
    visits = with_row_number(visits, ["host", "turn"], "number")
    prev_df = visits.select(
        (col("number") + 1).alias("number"), col("depart").alias("back")
    )
    linked_df = visits.filter(col("arrive").isNotNull()).join(prev_df, "number", "left")
    steps_df = linked_df.select(
        col("arrive").alias("step"),
        coalesce("back", lit(_NO_STEP)).alias("back"),
        (1 - col("arrive") % 2).alias("entered"),
        (col("arrive") % 2).alias("left"),
    )
    entries_df = _compute_prefix_sums(steps_df).filter(col("step") % 2 == 0)
    return entries_df.select(
        shiftright("step", 1).alias("node"),
        (col("entered") - 1).alias("position"),
        (col("entered") - col("left") - 1).alias("depth"),
    )


def _materialize_range_partitions(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition, sort and materialize the rows so that `_range` and `_slot` stay stable."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        "_range": spark_partition_id(),
        "_slot": monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_columns))


def _add_partition_offsets(
    df: DataFrame, amount: Column, local_sum: Column, output_col: str
) -> DataFrame:
    """Offset `local_sum` by the total `amount` of all preceding partitions.

    The totals have one row per partition, which keeps the global window and the broadcast small.
    """
    totals = df.groupBy("_range").agg(F.sum(amount).alias("total"))
    offset = F.sum("total").over(Window.orderBy("_range")) - col("total")
    joined = df.join(
        broadcast(totals.select("_range", offset.alias("_earlier"))), "_range"
    )
    return joined.withColumn(output_col, col("_earlier") + local_sum).drop(
        "_range", "_slot", "_earlier"
    )


def _compute_prefix_sums(df: DataFrame) -> DataFrame:
    """Compute inclusive prefix sums of `entered` and `left` along each chain of steps.

    Paths are first compressed within each batch, which fully resolves small trees. Only chains
    that cross batches take part in the joins, and each join halves their length.
    """
    blocks_df = df.repartition(shiftright("step", _BLOCK_BITS)).sortWithinPartitions(
        "step"
    )
    current_df = materialize(blocks_df.mapInArrow(_compress_local_paths, df.schema))
    resolved = []
    while True:
        resolved.append(current_df.filter(col("back") == _NO_STEP))
        pending_df = current_df.filter(col("back") != _NO_STEP)
        if pending_df.isEmpty():
            return reduce(DataFrame.union, resolved)
        prev_df = reduce(DataFrame.union, resolved, pending_df)
        prev_df = prev_df.toDF("back", "further", "entered_before", "left_before")
        current_df = materialize(
            pending_df.join(prev_df, "back").select(
                "step",
                col("further").alias("back"),
                (col("entered") + col("entered_before")).alias("entered"),
                (col("left") + col("left_before")).alias("left"),
            )
        )


def _compress_local_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        step, prev_step, entries, exits = (
            column.to_numpy().copy() for column in batch.columns
        )
        while True:
            prev_index = np.searchsorted(step, prev_step)
            in_batch = step.take(prev_index, mode="clip") == prev_step
            if not in_batch.any():
                break
            entries[in_batch] += entries[prev_index[in_batch]]
            exits[in_batch] += exits[prev_index[in_batch]]
            prev_step[in_batch] = prev_step[prev_index[in_batch]]
        yield pa.record_batch([step, prev_step, entries, exits], batch.schema.names)
