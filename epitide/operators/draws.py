"""Reshape a sampler's draws.

A sampler outputs one row per draw with a vector per quantity, while every statistic needs all draws
of one quantity on one day. Exploding to a row per value first would shuffle a key with every
eight bytes. Instead a chain is split into *blocks* of consecutive iterations, and each block is
transposed into *chunks* (see `strips`): arrays of the block's draws of one quantity on one day.
Block size is capped to handle skew, so a fit with a third of all draws spreads over the cluster.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    map_from_entries,
    percentile_approx,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from epitide.functions.arrays import finite_values, length_or_zero, index_range
from epitide.operators.partitioning import repartition_by_workload


class Quantity(NamedTuple):
    """A modelled quantity: its `fit_draws` vector and the `fit_dates` parameter with its dates."""

    vector: str
    calendar: str


EXPECTED_NOWCAST = "expected_nowcast_cases"
PREDICTED_NOWCAST = "pp_nowcast_cases"
EXPECTED_OBSERVED = "expected_obs_cases"
RT = "Rt"
GROWTH_RATE = "growth_rate"
OBSERVATIONS = "processed_obs_data"

# Quantities keyed by their public name.
QUANTITIES = {
    EXPECTED_NOWCAST: Quantity("reports", "imputed_reports"),
    PREDICTED_NOWCAST: Quantity("imputed_reports", "imputed_reports"),
    EXPECTED_OBSERVED: Quantity("obs_reports", "imputed_reports"),
    RT: Quantity("rt", "R"),
    GROWTH_RATE: Quantity("growth", "r"),
}
CALENDARS = list(dict.fromkeys(quantity.calendar for quantity in QUANTITIES.values()))

_APPROX_QUANTILES = {"q_lower": 0.025, "q_median": 0.5, "q_upper": 0.975}
# A draw has about 350 values, and a million values can be sketched without spilling.
_DRAWS_PER_SKETCH_PARTITION = 3000
_CHAINS_PER_SKETCH = 8

BLOCK_DRAWS = 256
BLOCK_KEY = ["task_id", "_chain", "block"]
CELL_KEY = ["task_id", "_variable", "time"]
# Fit-level columns of the block index: draw count, maximum vector lengths and calendars.
FIT_COLUMNS = ["fit_draws", "longest", "calendars"]
# Columns of a chunk, in addition to those of its task.
CHUNK_COLUMNS = [
    "_variable",
    "time",
    "reference_date",
    "_chain",
    "first_draw",
    "iterations",
    "values",
]


def count_draws(draws: DataFrame) -> DataFrame:
    """Return `n_draws` for each fitted task."""
    return draws.groupBy("task_id").agg(count("*").alias("n_draws"))


class DrawCounts(NamedTuple):
    """The number of draws in the largest fit and across all fits."""

    largest: int
    total: int


def collect_draw_counts(fits: DataFrame, count_col: str = "n_draws") -> DrawCounts:
    """Collect `DrawCounts` from a table with one row per fit."""
    largest, total = fits.agg(F.max(count_col), F.sum(count_col)).first()
    return DrawCounts(largest or 0, total or 0)


def get_max_draws(draws: DataFrame) -> int:
    """Return the largest fit's draw count, which determines whether its groups need splitting."""
    return collect_draw_counts(count_draws(draws)).largest


def build_calendars(dates: DataFrame) -> DataFrame:
    """Build `calendars` per task: a time-to-date map of modelled days for each of `CALENDARS`."""
    parameter = col("parameter")
    entry = struct("time", "date")

    def dates_by_time(name: str) -> Column:
        return map_from_entries(sort_array(collect_set(when(parameter == name, entry))))

    valid_dates = dates.where(parameter.isin(CALENDARS)).where(
        "time IS NOT NULL AND date IS NOT NULL"
    )
    return valid_dates.groupBy("task_id").agg(
        array(*map(dates_by_time, CALENDARS)).alias("calendars")
    )


def get_calendar(variable: str) -> Column:
    """Return a quantity's time-to-date map from `calendars`."""
    return col("calendars")[CALENDARS.index(QUANTITIES[variable].calendar)]


def with_block_key(draws: DataFrame) -> DataFrame:
    """Return the draws with the `BLOCK_KEY` columns."""
    block = expr(f"iteration div {BLOCK_DRAWS}")
    return draws.withColumnRenamed("chain", "_chain").withColumn("block", block)


def build_block_index(
    draws: DataFrame, dates: DataFrame, tasks: DataFrame | None = None
) -> DataFrame:
    """Build one row per block with `first_draw`, its fit's `FIT_COLUMNS` and the `tasks` columns.

    Draws are numbered from 1 by chain, then iteration. The numbering window runs over block sizes
    only, and task columns are joined to the draws by block, never by the skewed task id alone.
    If `tasks` is given, blocks of all other tasks are filtered out.
    """
    fit_window = Window.partitionBy("task_id")
    vectors = [q.vector for q in QUANTITIES.values()]
    max_lengths = (F.max(array_size(vector)).alias(vector) for vector in vectors)
    block_sizes = (
        with_block_key(draws)
        .groupBy(BLOCK_KEY)
        .agg(count("*").alias("count"), *max_lengths)
    )
    first_draw = (
        F.sum("count").over(fit_window.orderBy("_chain", "block")) - col("count") + 1
    )
    index = block_sizes.select(
        *BLOCK_KEY,
        first_draw.alias("first_draw"),
        F.sum("count").over(fit_window).alias("fit_draws"),
        struct(
            *(F.max(vector).over(fit_window).alias(vector) for vector in vectors)
        ).alias("longest"),
    )
    if tasks is not None:
        index = index.join(tasks, "task_id")
    return index.join(build_calendars(dates), "task_id", "left")


def join_block_index(df: DataFrame, index: DataFrame) -> DataFrame:
    """Join the output of `build_block_index` to `df` on `BLOCK_KEY`.

    The hint prevents a broadcast of `df`. Draws compress well, so Spark could otherwise choose
    to broadcast and decompress them all, even though the index is much smaller.
    """
    return df.join(index.hint("shuffle_hash"), BLOCK_KEY)


def strips(
    draws: DataFrame,
    index: DataFrame | None = None,
    variables: Sequence[str] = tuple(QUANTITIES),
) -> DataFrame:
    """Return one chunk per block, `_variable` and `time`, with `values` ordered by `iterations`.

    If a draw's vector is too short for that time, both its value and its iteration are null.
    Given an index from `build_block_index`, chunks also get its columns and their `reference_date`.
    """
    return _build_chunks(
        with_block_key(draws).repartition(*BLOCK_KEY), BLOCK_KEY, index, variables
    )


def _build_chunks(
    partitioned: DataFrame,
    key: list[str],
    index: DataFrame | None,
    variables: Sequence[str],
) -> DataFrame:
    vectors = [QUANTITIES[variable].vector for variable in variables]
    rows = sort_array(collect_list(struct("iteration", *vectors)))
    blocks = partitioned.groupBy(key).agg(rows.alias("rows"))
    if index is not None:
        blocks = join_block_index(blocks, index)

    def build_quantity_struct(variable: str) -> Column:
        matrix = col("rows")[QUANTITIES[variable].vector]
        calendar = (
            lit(None).cast("map<int,date>") if index is None else get_calendar(variable)
        )
        return struct(
            lit(variable).alias("_variable"),
            matrix.alias("matrix"),
            transform(matrix, length_or_zero).alias("lengths"),
            calendar.alias("calendar"),
        )

    def values_at(position: Column) -> Column:
        return transform("matrix", lambda vector: get(vector, position))

    def iterations_at(position: Column) -> Column:
        return zip_with(
            "lengths", "iterations", lambda length, i: when(position < length, i)
        )

    passthrough_columns = [
        name for name in blocks.columns if name not in ("rows", *FIT_COLUMNS)
    ]
    max_length = array_max("lengths")
    position = col("position")
    ragged = when(
        array_min("lengths") < max_length,
        transform(index_range(max_length), iterations_at),
    )
    return (
        blocks.withColumn("iterations", col("rows.iteration"))
        .select(
            *passthrough_columns,
            "iterations",
            inline(array(*map(build_quantity_struct, variables))),
        )
        .withColumns(
            {"by_time": transform(index_range(max_length), values_at), "ragged": ragged}
        )
        .select("*", posexplode_outer("by_time").alias("position", "values"))
        .where(position.isNotNull())
        .select(
            *passthrough_columns,
            "_variable",
            (position + 1).alias("time"),
            col("calendar")[position + 1].alias("reference_date"),
            coalesce(get("ragged", position), "iterations").alias("iterations"),
            "values",
        )
    )


def drop_non_finite(chunks: DataFrame) -> DataFrame:
    """Remove null, NaN and infinite values from each chunk."""
    return chunks.withColumn("values", finite_values(col("values"))).drop("iterations")


def split_chunks(chunks: DataFrame, max_draws: int) -> DataFrame:
    """Split indexed chunks into chunks of at most `max_draws` draws."""
    offset = col("skipped")
    offsets = sequence(lit(0), size("values") - 1, lit(max_draws))
    slices = {
        name: F.slice(name, offset + 1, max_draws) for name in ("values", "iterations")
    }
    return (
        chunks.withColumn("skipped", explode(offsets))
        .withColumns({**slices, "first_draw": col("first_draw") + offset})
        .drop("skipped")
    )


def explode_draws(chunks: DataFrame) -> DataFrame:
    """Explode indexed chunks into rows with `_draw`, `_iteration` and `value`.

    Chunks that span several chains list them in `chains`, from which each row gets its `_chain`.
    """
    position = col("position")
    exploded = chunks.select("*", posexplode_outer("values").alias("position", "value"))
    if "chains" in exploded.columns:
        exploded = exploded.withColumn("_chain", get("chains", position)).drop("chains")
    return (
        exploded.withColumns(
            {
                "_draw": col("first_draw") + position,
                "_iteration": get("iterations", position),
            }
        )
        .where("_iteration IS NOT NULL OR iterations IS NULL")
        .drop("position", "first_draw", "iterations", "values")
    )


def unpivot_draws(draws: DataFrame, index: DataFrame) -> DataFrame:
    """Unpivot indexed draws to one row per value, with its public name, draw number and date."""
    block_window = Window.partitionBy(BLOCK_KEY).orderBy("iteration")
    quantities = (
        struct(
            lit(variable).alias("_variable"),
            col(quantity.vector).alias("vector"),
            get_calendar(variable).alias("calendar"),
        )
        for variable, quantity in QUANTITIES.items()
    )
    time = col("position") + 1
    return (
        join_block_index(
            with_block_key(draws).withColumn("rank", row_number().over(block_window)),
            index,
        )
        .select("*", inline(array(*quantities)))
        .select("*", posexplode("vector").alias("position", "value"))
        .select(
            "task_id",
            "_variable",
            time.alias("time"),
            (col("first_draw") + col("rank") - 1).alias("_draw"),
            "_chain",
            col("iteration").alias("_iteration"),
            "value",
            col("calendar")[time].alias("reference_date"),
            *index.drop(*BLOCK_KEY, "first_draw", *FIT_COLUMNS).columns,
        )
    )


def compute_approx_summaries(draws: DataFrame, accuracy: int = 500) -> DataFrame:
    """Compute medians and 95% intervals from mergeable sketches, with rank error <= 1 / `accuracy`.

    Spark sorts the values before sketching, so they are pre-sorted in partitions small enough to
    fit in memory. Adjacent chains are co-located so that they share sketches.
    """
    keyed_draws = with_block_key(draws).withColumn(
        "chains", ceil(col("_chain") / _CHAINS_PER_SKETCH)
    )
    n_partitions = draws.count() // _DRAWS_PER_SKETCH_PARTITION
    partitioned = repartition_by_workload(
        keyed_draws, "task_id", "chains", "block", pieces=n_partitions
    )
    sketch = percentile_approx("value", list(_APPROX_QUANTILES.values()), accuracy)
    quantiles = (
        col("found")[position].alias(name)
        for position, name in enumerate(_APPROX_QUANTILES)
    )
    return (
        drop_non_finite(
            _build_chunks(partitioned, [*BLOCK_KEY, "chains"], None, tuple(QUANTITIES))
        )
        .sortWithinPartitions(*CELL_KEY)
        .withColumn("value", explode("values"))
        .groupBy(CELL_KEY)
        .agg(count("*").alias("n_draws"), sketch.alias("found"))
        .select(*CELL_KEY, "n_draws", *quantiles)
    )


def thin_draws(draws: DataFrame, sample_size: int = 20, seed: int = 0) -> DataFrame:
    """Take a deterministic uniform sample of `sample_size` whole draws from each fit.

    The draws with the smallest hashes are kept. Spark also applies that limit before the shuffle,
    so a partition sends at most `sample_size` rows per fit.
    """
    fit_window = Window.partitionBy("task_id")
    draw_hash = xxhash64(lit(seed), "task_id", "chain", "iteration")
    return (
        draws.withColumn(
            "ticket",
            row_number().over(fit_window.orderBy(draw_hash, "chain", "iteration")),
        )
        .where(col("ticket") <= sample_size)
        .withColumn("slot", row_number().over(fit_window.orderBy("chain", "iteration")))
        .join(count_draws(draws), "task_id")
        .select("task_id", "slot", "n_draws", *draws.drop("task_id").columns)
    )
