"""Correct recent counts for the visits that are not reported yet, and smooth the result."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, map_from_arrays, transform

from epitide.functions.arrays import bind
from epitide.functions.curves import (
    LAST_DAY,
    explode_by_day,
    with_sql_columns,
    has_no_nulls_sql,
    array_sum_sql,
    trailing_window_sql,
)
from epitide.operators.tasks import IS_READY

SMOOTHING_DAYS = 7
_GROWTH_EPSILON = 1e-9


def with_nowcast(tasks: DataFrame, counts: str = "confirm") -> DataFrame:
    """Add the curves `confirm`, `reported_share` and `nowcast` to tasks with model inputs.

    `counts` is the field of `days` to use: 'confirm', or 'reported' to ignore exclusions. A day is
    fully reported if it lies beyond the right truncation, and a negative count is treated as 0. The
    curves are null for tasks that are not ready.
    """
    dates = expr(
        f"if({IS_READY}, sequence(min_reference_date, max_reference_date), NULL)"
    )
    counts_by_date = map_from_arrays("days.reference_date", f"days.{counts}")
    share_sql = f"""transform(
        if({IS_READY}, sequence({LAST_DAY}, 0), NULL),
        lag -> if(
            lag < array_size(right_truncation), {array_sum_sql("slice(right_truncation, 1, lag + 1)")}, 1D
        )
    )"""
    curves = {
        "confirm": bind(
            counts_by_date, lambda lookup: transform(dates, lambda date: lookup[date])
        ),
        "reported_share": expr(share_sql),
    }
    nowcast_sql = "zip_with(confirm, reported_share, (n, share) -> try_divide(if(n < 0, 0, n), share))"
    return with_sql_columns(tasks.withColumns(curves), nowcast=nowcast_sql)


def with_smoothing(tasks: DataFrame) -> DataFrame:
    """Add the curves `smoothed` (trailing weekly mean), `expected_obs` and `growth_rate`."""
    window = trailing_window_sql("nowcast", "day", SMOOTHING_DAYS)
    windows = f"transform(nowcast, (_, day) -> if({has_no_nulls_sql(window)}, {window}, array_compact({window})))"
    smoothed = (
        f"transform({windows}, week -> try_divide({array_sum_sql('week')}, size(week)))"
    )
    # Spark's `ln` returns null for null or non-positive input.
    log_diffs = (
        "transform(smoothed, (level, day) -> ln(level) - ln(get(smoothed, day - 1)))"
    )
    return with_sql_columns(
        with_sql_columns(tasks, smoothed=smoothed),
        expected_obs="zip_with(smoothed, reported_share, (level, share) -> level * share)",
        growth_rate=f"transform({log_diffs}, rate -> if(abs(rate) < {_GROWTH_EPSILON}, 0D, rate))",
    )


def explode_nowcasts(tasks: DataFrame) -> DataFrame:
    """Explode the `with_nowcast` curves to daily rows, with `lag_days` before the window's end."""
    days = explode_by_day(with_nowcast(tasks), "confirm", "reported_share", "nowcast")
    return with_sql_columns(days, lag_days=f"{LAST_DAY} - day")
