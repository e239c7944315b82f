"""Exact order statistics for groups of any size.

Spark's `percentile` holds a whole group in one aggregation buffer. This module splits a group into
*slices*, sorted arrays that cover consecutive ranks, and computes statistics by aggregating them.
A typical group fits in a single slice; an oversized one is distributed across the cluster.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    ceil,
    col,
    collect_list,
    explode,
    first,
    flatten,
    floor,
    get,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from epitide.functions.arrays import bind
from epitide.sources.scratch import materialize

SLICE_LIMIT_SETTING = "spark.epitide.maxValuesPerGroup"
DEFAULT_SLICE_LIMIT = 500_000


def get_slice_limit(df: DataFrame) -> int:
    """Return the maximum number of values from one group to collect in a single Spark task."""
    return int(df.sparkSession.conf.get(SLICE_LIMIT_SETTING, str(DEFAULT_SLICE_LIMIT)))


def sort_into_slices(
    chunks: DataFrame,
    keys: Sequence[str],
    max_group_size: int,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Sort each group's values into rows of (*keys, *passthrough_cols, n, offset, values).

    The `values` column of `chunks` holds short arrays of finite doubles in any order.
    `max_group_size` is an upper bound on group size, and `passthrough_cols` must be constant
    within a group. In the result, `n` is the group size and `offset` is the zero-based rank of
    the slice's first value. Empty groups produce no rows.
    """
    limit = get_slice_limit(chunks)
    if max_group_size <= limit:
        return _sort_whole_groups(chunks, keys, passthrough_cols)
    chunks = materialize(chunks).withColumn("group", struct(*keys, *passthrough_cols))
    sizes = chunks.groupBy("group").agg(F.sum(size("values")).alias("n"))
    oversized = materialize(sizes.where(col("n") > limit))
    small_groups = _sort_whole_groups(
        chunks.join(oversized, "group", "left_anti"), keys, passthrough_cols
    )
    n_ranges = math.ceil(2 * max_group_size / limit)
    return small_groups.unionByName(
        _range_partition_groups(chunks.join(oversized, "group", "left_semi"), n_ranges)
    )


def _sort_whole_groups(
    chunks: DataFrame, keys: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    merged = chunks.groupBy(*keys).agg(
        *(first(name).alias(name) for name in passthrough_cols),
        F.sum(size("values")).alias("n"),
        lit(0).cast("long").alias("offset"),
        sort_array(flatten(collect_list("values"))).alias("values"),
    )
    return merged.where(col("n") > 0)


def _range_partition_groups(chunks: DataFrame, n_ranges: int) -> DataFrame:
    """Range-partition each group at approximate quantiles to balance load; ranks remain exact."""
    levels = [i / n_ranges for i in range(1, n_ranges)]
    exploded = chunks.select("group", explode("values").alias("value"))
    approx_quantiles = array_distinct(percentile_approx("value", levels, 10 * n_ranges))
    # Quantile sketches depend on merge order. Materialize so that retries use the same boundaries.
    boundaries = materialize(
        exploded.groupBy("group").agg(approx_quantiles.alias("cuts"))
    )
    chunk_hash = xxhash64(*(name for name in chunks.columns if name != "group")).alias(
        "origin"
    )
    bucketed = chunks.join(boundaries, "group").select(
        "group",
        chunk_hash,
        posexplode(transform("values", _assign_range)).alias("position", "number"),
    )
    # Any value frequent enough to overflow a slice is a boundary, so salt those to avoid skew.
    is_boundary = col("number.range") % 2 == 1
    salt = when(
        is_boundary, pmod(xxhash64("origin", "position"), lit(n_ranges))
    ).otherwise(0)
    slice_key = ["group", "range", "salt"]
    grouped = bucketed.select("group", "number.*", salt.alias("salt")).groupBy(
        slice_key
    )
    slices = materialize(grouped.agg(sort_array(collect_list("value")).alias("values")))
    group_window = Window.partitionBy("group")
    length = col("length")
    ranks = slices.select(*slice_key, size("values").alias("length")).select(
        *slice_key,
        F.sum(length).over(group_window).alias("n"),
        (F.sum(length).over(group_window.orderBy("range", "salt")) - length).alias(
            "offset"
        ),
    )
    return slices.join(ranks, slice_key).select("group.*", "n", "offset", "values")


def _assign_range(value: Column) -> Column:
    """Binary-search the boundaries in `cuts` and return struct(range, value).

    Range 2k lies between boundaries k - 1 and k; range 2k + 1 is boundary k itself.
    """

    def search_step(index: Column, step: Column) -> Column:
        return when(get("cuts", index + step - 1) < value, index + step).otherwise(
            index
        )

    def to_range_struct(index: Column) -> Column:
        is_boundary = get("cuts", index).eqNullSafe(value).cast("int")
        return struct((2 * index + is_boundary).alias("range"), value.alias("value"))

    step_sizes = lit([1 << power for power in range(19, -1, -1)])
    return bind(aggregate(step_sizes, lit(0), search_step), to_range_struct)


def group_size() -> Column:
    """Aggregate slices into the number of values in the group."""
    return F.max("n")


def quantile(level: Column | float) -> Column:
    """Aggregate slices into a quantile, linearly interpolated at position level * (n - 1)."""
    position = (col("n") - 1) * level
    lower_rank = floor(position)

    def value_at(rank: Column) -> Column:
        return F.max(get("values", (rank - col("offset")).try_cast("int")))

    lower = value_at(lower_rank)
    upper = value_at(ceil(position))
    return lower + F.max(position - lower_rank) * (upper - lower)


def share_above(threshold: float) -> Column:
    """Aggregate slices into the fraction of values strictly above `threshold`."""
    return (
        F.sum(size(F.filter("values", lambda value: value > threshold))) / group_size()
    )
