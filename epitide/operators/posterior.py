"""The standard samples and summaries tables, and other views of a fit's posterior."""

from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    explode_outer,
    flatten,
    greatest,
    lit,
    map_entries,
    posexplode,
    sqrt,
    when,
)

from epitide.functions.numbers import is_finite, snap_to_zero
from epitide.operators import draws as reshape
from epitide.operators.exclusions import explode_reviewed_series
from epitide.operators.order_statistics import group_size, quantile, sort_into_slices
from epitide.sources.schemas import SAMPLES, SUMMARIES
from epitide.sources.scratch import materialize_with_metrics

LABEL_COLUMNS = ["geo_value", "model", "disease"]
# Task columns passed through the chunks to the outputs; see `interval_widths`.
TASK_LABEL_COLUMNS = ["task_id", "job_id", *LABEL_COLUMNS, "widths"]

SUMMARY_KIND = {"_point": "median", "_interval": "qi"}
SUMMARY_EPSILON = 1e-12
_RESIDUAL_EPSILON = 1e-9


class MaterializedIndex(NamedTuple):
    """A block index with `TASK_LABEL_COLUMNS`, its draw counts and its tasks' report dates."""

    blocks: DataFrame
    volume: reshape.DrawCounts
    reports: list[date]


def interval_widths() -> Column:
    """Return a task's distinct quantile_width values that lie strictly between 0 and 1."""
    return array_distinct(
        F.filter("quantile_width", lambda width: (width > 0) & (width < 1))
    )


def build_labelled_chunks(
    tasks: DataFrame, draws: DataFrame, dates: DataFrame, *variables: str
) -> DataFrame:
    """Build dated chunks of draws with `TASK_LABEL_COLUMNS` for `variables` (default: all)."""
    labels = tasks.withColumn("widths", interval_widths()).select(TASK_LABEL_COLUMNS)
    index = reshape.build_block_index(draws, dates, labels)
    return reshape.strips(draws, index, variables or tuple(reshape.QUANTITIES))


def materialize_index(
    tasks: DataFrame, draws: DataFrame, dates: DataFrame
) -> MaterializedIndex:
    """Materialize the block index for `tasks` in one pass, so later reads need only draw values."""
    labels = tasks.withColumn("widths", interval_widths()).select(
        *TASK_LABEL_COLUMNS, "report_date"
    )
    blocks, metrics = materialize_with_metrics(
        reshape.build_block_index(draws, dates, labels),
        largest=F.max("fit_draws"),
        total=F.sum(when(col("first_draw") == 1, col("fit_draws"))),
        reports=collect_set("report_date"),
    )
    draw_counts = reshape.DrawCounts(metrics["largest"] or 0, metrics["total"] or 0)
    return MaterializedIndex(blocks, draw_counts, metrics["reports"])


def build_chunks_from_index(draws: DataFrame, blocks: DataFrame) -> DataFrame:
    """Build labelled chunks for all variables from the blocks returned by `materialize_index`."""
    return reshape.strips(draws, blocks.drop("report_date"))


def explode_observations(tasks: DataFrame, time_indices: Column) -> DataFrame:
    """Return one row per model input `day` and element of the `time_indices` array.

    A day with no time indices produces a single row with a null `time`.
    """
    days = tasks.withColumn("day", explode_outer("days")).where(col("day").isNotNull())
    return days.select(
        "task_id",
        "job_id",
        *LABEL_COLUMNS,
        lit(reshape.OBSERVATIONS).alias("_variable"),
        explode_outer(time_indices).alias("time"),
        "day.reference_date",
        col("day.confirm").cast("double").alias("value"),
    )


def get_fitted_observations(tasks: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the indexed tasks' observations with the time indices their draws use for each day."""

    def get_calendar_entries(variable: str) -> Column:
        max_length = col("longest")[reshape.QUANTITIES[variable].vector]
        entries = map_entries(reshape.get_calendar(variable))
        return F.filter(entries, lambda entry: entry["key"].between(1, max_length))

    used_entries = flatten(
        array_compact(array(*map(get_calendar_entries, reshape.QUANTITIES)))
    )
    first_blocks = blocks.where(col("first_draw") == 1)
    task_calendars = first_blocks.select(
        "task_id", array_distinct(used_entries).alias("dated_times")
    )
    reference_date = col("day.reference_date")
    matching_entries = F.filter(
        "dated_times", lambda entry: entry["value"] == reference_date
    )
    return explode_observations(
        tasks.join(task_calendars, "task_id"), matching_entries["key"]
    )


def union_observations(chunks: DataFrame, observations: DataFrame) -> DataFrame:
    """Union labelled chunks with observations, each a single-value chunk not tied to any draw."""
    observation_chunks = observations.withColumn("values", array("value")).drop("value")
    return chunks.drop("widths").unionByName(
        observation_chunks, allowMissingColumns=True
    )


def build_samples(
    draws: DataFrame, blocks: DataFrame, observations: DataFrame
) -> DataFrame:
    """Union the draws of the indexed `blocks` with the observations, in the `SAMPLES` schema."""
    combined = reshape.unpivot_draws(draws, blocks).unionByName(
        observations, allowMissingColumns=True
    )
    return combined.select(SAMPLES.names)


def compute_intervals(chunks: DataFrame, max_draws: int) -> DataFrame:
    """Compute the exact median and central interval per cell and width from labelled chunks."""
    cell_key = ["job_id", *reshape.CELL_KEY]
    passthrough_cols = ["reference_date", *LABEL_COLUMNS]
    slices = sort_into_slices(
        reshape.drop_non_finite(chunks),
        cell_key,
        max_draws,
        [*passthrough_cols, "widths"],
    )
    levels = get_quantile_levels(col("_width"))
    quantiles = (
        slices.withColumn("_width", explode("widths"))
        .groupBy(*cell_key, *passthrough_cols, "_width")
        .agg(*(quantile(level).alias(name) for name, level in levels.items()))
    )
    snapped_cols = {name: snap_to_zero(col(name), SUMMARY_EPSILON) for name in levels}
    return quantiles.withColumns(
        snapped_cols | {name: lit(kind) for name, kind in SUMMARY_KIND.items()}
    )


def get_quantile_levels(
    width: Column | np.ndarray,
) -> dict[str, Column | np.ndarray | float]:
    """Map each summary column to its quantile level for the given interval width."""
    return {"value": 0.5, "_lower": (1 - width) / 2, "_upper": (1 + width) / 2}


def build_summaries(
    chunks: DataFrame, observations: DataFrame, max_draws: int
) -> DataFrame:
    """Union `compute_intervals` output with observations, in the `SUMMARIES` schema plus job_id."""
    combined = compute_intervals(chunks, max_draws).unionByName(
        observations, allowMissingColumns=True
    )
    return combined.select(*SUMMARIES.names, "job_id")


def build_daily_slices(
    tasks: DataFrame, draws: DataFrame, dates: DataFrame, variable: str
) -> DataFrame:
    """Sort one variable's finite draws into slices by task and date, keeping all task columns."""
    chunks = reshape.strips(
        draws, reshape.build_block_index(draws, dates, tasks), [variable]
    )
    dated_chunks = reshape.drop_non_finite(chunks).where(
        col("reference_date").isNotNull()
    )
    passthrough_cols = tasks.drop("task_id").columns
    return sort_into_slices(
        dated_chunks,
        ["task_id", "reference_date"],
        reshape.get_max_draws(draws),
        passthrough_cols,
    )


def observed_versus_expected(
    tasks: DataFrame, draws: DataFrame, dates: DataFrame
) -> DataFrame:
    """Compare each reported count with the fit's median expected count as of the report date."""
    join_key = ["task_id", "reference_date"]
    slices = build_daily_slices(
        tasks.select("task_id"), draws, dates, reshape.EXPECTED_OBSERVED
    )
    medians = slices.groupBy(join_key).agg(quantile(0.5).alias("expected"))
    observed = col("reported")
    expected = col("expected")
    residual = (observed - expected) / sqrt(greatest(expected, lit(1.0)))
    return (
        explode_reviewed_series(tasks)
        .join(medians, join_key)
        .select(
            *join_key,
            observed.alias("observed"),
            expected,
            snap_to_zero(residual, _RESIDUAL_EPSILON).alias("residual"),
            "excluded",
        )
    )


def compute_weekly_totals(
    tasks: DataFrame, draws: DataFrame, dates: DataFrame
) -> DataFrame:
    """Compute the median and 95% interval of predicted visits per week from `max_reference_date`.

    Daily values are summed within each draw first to preserve their dependence. A draw is
    included in a week only if it has values for all seven days.
    """
    index = reshape.build_block_index(
        draws, dates, tasks.select("task_id", "max_reference_date")
    )
    vector = reshape.QUANTITIES[reshape.PREDICTED_NOWCAST].vector
    reference_date = reshape.get_calendar(reshape.PREDICTED_NOWCAST)[
        col("position") + 1
    ]
    week_key = ["task_id", "weeks_ahead", "week_end"]
    totals = (
        reshape.join_block_index(reshape.with_block_key(draws), index)
        .select("*", posexplode(vector).alias("position", "value"))
        .withColumn(
            "weeks_ahead",
            ceil(datediff(reference_date, "max_reference_date") / 7).cast("int"),
        )
        .withColumn("week_end", date_add("max_reference_date", 7 * col("weeks_ahead")))
        .where(is_finite(col("value")) & col("weeks_ahead").isNotNull())
        .groupBy(*week_key, "_chain", "block", "iteration")
        .agg(when(count("*") == 7, F.sum("value")).alias("total"))
    )
    chunks = totals.groupBy(*week_key, "_chain", "block").agg(
        collect_list("total").alias("values")
    )
    return (
        sort_into_slices(chunks, week_key, reshape.get_max_draws(draws))
        .groupBy(week_key)
        .agg(
            group_size().alias("n_draws"),
            quantile(0.5).alias("total_median"),
            quantile(0.025).alias("total_lower"),
            quantile(0.975).alias("total_upper"),
        )
    )
