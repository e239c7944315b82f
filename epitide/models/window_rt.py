"""Closed-form Rt: a gamma posterior over a trailing week, and forecasts that hold it constant.

Everything is computed with array expressions within each task's row, so no shuffle is needed.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, floor, lit, size, try_divide

from epitide.functions.curves import (
    LAST_DAY,
    explode_by_day,
    with_sql_columns,
    has_no_nulls_sql,
    array_sum_sql,
    trailing_window_sql,
)
from epitide.functions.low_counts import (
    is_low,
    last_two_weeks,
    task_is_low,
    task_threshold,
)
from epitide.functions.pmf import mean_days
from epitide.functions.renewal import (
    EVIDENCE_COLUMNS,
    posterior_moments_sql,
    rt_posterior_sql,
    infection_pressure_sql,
    projected_cases_sql,
    observed_weight_sql,
)
from epitide.models import distributions
from epitide.models.nowcast import with_nowcast, with_smoothing
from epitide.operators.exclusions import excluded_days
from epitide.operators.posterior import interval_widths
from epitide.sources.schemas import DOUBLE, record

WINDOW_DAYS = 7
# The first week of a series is a warm-up period for the infection pressure.
FIRST_ESTIMATED_DAY = 7

_INTERVAL_SCHEMA = record(
    rt_median=DOUBLE, rt_lower=DOUBLE, rt_upper=DOUBLE, p_growing=DOUBLE
)


def with_infection_pressure(
    tasks: DataFrame, last_n_days: int | None = None
) -> DataFrame:
    """Add the curves `weight` and `pressure` to tasks that have a nowcast.

    A day contributes to Rt if it has both a nowcast and a pressure. On such days `used_days`,
    `used_cases` and `used_pressure` hold 1, the nowcast and the pressure; otherwise they hold 0.
    With `last_n_days`, earlier days are skipped to save work when only the latest Rt is needed.
    """
    window = trailing_window_sql("nowcast", "day", "size(generation_interval)")
    counts_by_lag = f"reverse({window})"
    in_range = "true" if last_n_days is None else f"day > {LAST_DAY} - {last_n_days}"
    # Most days have a count at every lag, so they reuse the generation interval's total weight.
    is_complete = f"day + 1 >= size(generation_interval) AND {has_no_nulls_sql(window)}"
    daily_weight = f"if({in_range}, if({is_complete}, whole, {observed_weight_sql(counts_by_lag)}), NULL)"
    weight = f"""transform(
        array({array_sum_sql("generation_interval")}), whole -> transform(nowcast, (_, day) -> {daily_weight})
    )[0]"""
    pressure = f"transform(weight, (w, day) -> if(w > 0, {infection_pressure_sql(counts_by_lag, 'w')}, NULL))"

    def mask_missing(term: str) -> str:
        return f"zip_with(nowcast, pressure, (n, p) -> if(n IS NULL OR p IS NULL, 0D, {term}))"

    weighted = with_sql_columns(
        with_sql_columns(tasks, weight=weight), pressure=pressure
    )
    return with_sql_columns(
        weighted,
        used_days=mask_missing("1D"),
        used_cases=mask_missing("n"),
        used_pressure=mask_missing("p"),
    )


def with_posteriors(tasks: DataFrame) -> DataFrame:
    """Add the curves `days_used`, `shape` and `rate`, null before `FIRST_ESTIMATED_DAY`."""
    # Iterate over the curve being summed: Spark recomputes a curve referenced only in a lambda.
    is_estimable = f"day >= {FIRST_ESTIMATED_DAY}"
    curves = {
        name: f"transform({EVIDENCE_COLUMNS[name]}, (_, day) -> if({is_estimable}, {formula}, NULL))"
        for name, formula in rt_posterior_sql("day", WINDOW_DAYS).items()
    }
    return with_sql_columns(with_infection_pressure(tasks), **curves)


def with_latest_rt(tasks: DataFrame) -> DataFrame:
    """Add `rt_mean` and `rt_sd` for the last day of the window, null if the window is too short."""
    is_estimable = f"nowcast IS NOT NULL AND {LAST_DAY} >= {FIRST_ESTIMATED_DAY}"
    posterior = rt_posterior_sql(LAST_DAY, WINDOW_DAYS)
    moments = posterior_moments_sql(
        f"if({is_estimable}, {posterior['shape']}, NULL)", posterior["rate"]
    )
    return with_sql_columns(with_infection_pressure(tasks, WINDOW_DAYS), **moments)


def with_forecast(tasks: DataFrame) -> DataFrame:
    """Add the latest Rt and `forecast`, the expected cases for each day of the task's horizon."""
    forecast_sql = projected_cases_sql(
        "nowcast", "array_repeat(rt_mean, if(rt_mean IS NULL, 0, horizon))"
    )
    return with_sql_columns(with_latest_rt(tasks), forecast=forecast_sql)


def estimate_daily_rt(tasks: DataFrame) -> DataFrame:
    """Return one row per runnable task and estimated day, with Rt's posterior and its moments.

    Visits lag infections, so `infection_date` is the reference date minus the mean delay.
    """
    delay = floor(mean_days(col("delay")) + 0.5).cast("int")
    curves = with_posteriors(with_nowcast(tasks)).withColumn("delay_days", delay)
    days = explode_by_day(curves, "days_used", "shape", "rate").where(
        f"day >= {FIRST_ESTIMATED_DAY}"
    )
    return with_sql_columns(
        days,
        infection_date="date_sub(reference_date, delay_days)",
        **posterior_moments_sql(),
    )


def compute_credible_intervals(
    estimates: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Compute median, central interval and growth probability per width from `estimate_daily_rt`."""

    @arrow_udf(_INTERVAL_SCHEMA)
    def interval(shape: pa.Array, rate: pa.Array, width: pa.Array) -> pa.Array:
        shape, rate, width = (
            c.to_numpy(zero_copy_only=False) for c in (shape, rate, width)
        )
        stats = distributions.gamma_interval(shape, rate, width)
        return pa.StructArray.from_arrays(stats, _INTERVAL_SCHEMA.names)

    key = ["task_id", "reference_date", "width", *passthrough_columns]
    return (
        estimates.withColumn("width", explode(interval_widths()))
        .select(*key, interval("shape", "rate", "width").alias("interval"))
        .select(*key, "interval.*")
    )


def forecast_daily_cases(tasks: DataFrame) -> DataFrame:
    """Return one row per runnable task and horizon day, with `rt` and `expected_cases`.

    `baseline` is the mean of the last week, which serves as a naive no-trend forecast.
    """
    curves = with_forecast(with_smoothing(with_nowcast(tasks)))
    return with_sql_columns(
        explode_by_day(
            with_sql_columns(curves, baseline=f"get(smoothed, {LAST_DAY})"), "forecast"
        ),
        days_ahead="day + 1",
        reference_date="date_add(max_reference_date, day + 1)",
        rt="rt_mean",
        expected_cases="forecast",
    )


def run_sensitivity_sweep(
    tasks: DataFrame,
    window_days: Sequence[int] = (3, 7, 14),
    prior_sds: Sequence[float] = (0.1, 0.2, 0.5, 1.0),
) -> DataFrame:
    """Estimate each runnable task's latest Rt for every window length and prior SD."""
    grid = (
        with_infection_pressure(with_nowcast(tasks), max(window_days))
        .withColumn("window_days", explode(lit(list(window_days))))
        .withColumn("prior_sd", explode(lit(list(prior_sds))))
    )
    posteriors = with_sql_columns(
        grid, **rt_posterior_sql(LAST_DAY, "window_days", "prior_sd")
    )
    estimates = with_sql_columns(posteriors, **posterior_moments_sql())
    return estimates.select(
        "task_id", "window_days", "prior_sd", "days_used", "rt_mean", "rt_sd"
    )


def compute_exclusion_effect(tasks: DataFrame) -> DataFrame:
    """Compare the latest Rt and low-count flag with and without exclusions, for affected tasks."""
    affected = tasks.withColumn("n_excluded", size(excluded_days()).cast("long")).where(
        f"exclusions.path IS NOT NULL AND n_excluded > 0 AND {LAST_DAY} >= {FIRST_ESTIMATED_DAY}"
    )
    rt = col("rt_mean")
    reviewed = with_latest_rt(with_nowcast(affected)).withColumn("rt_with", rt)
    return with_latest_rt(with_nowcast(reviewed, counts="reported")).select(
        "task_id",
        "n_excluded",
        "rt_with",
        rt.alias("rt_without"),
        try_divide("rt_with", rt).alias("rt_ratio"),
        task_is_low().alias("low_count_with"),
        is_low(last_two_weeks(col("observed")), task_threshold()).alias(
            "low_count_without"
        ),
    )
