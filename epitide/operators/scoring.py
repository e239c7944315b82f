"""Score nowcasts and forecasts against later reports, and fits against the closed-form Rt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_sub,
    datediff,
    greatest,
    lit,
    transform,
)

from epitide.domain import DAY_KEY, POINT_KEY, SERIES_KEY
from epitide.functions.arrays import total
from epitide.functions.numbers import fraction_true, snap_to_zero
from epitide.operators import posterior
from epitide.operators.draws import PREDICTED_NOWCAST, RT, count_draws, get_max_draws
from epitide.operators.order_statistics import group_size, quantile
from epitide.operators.revisions import get_latest_counts

_COUNT_EPSILON = 1e-6
_SCORE_EPSILON = 1e-9


def _join_ground_truth(predictions: DataFrame, series: DataFrame) -> DataFrame:
    """Add `truth` and `days_ahead`, keeping only predictions with a count in a later report."""
    return (
        predictions.join(get_latest_counts(series), DAY_KEY)
        .where(col("truth_report") > col("report_date"))
        .withColumn("days_ahead", datediff("reference_date", "max_reference_date"))
    )


def compute_interval_scores(
    tasks: DataFrame, draws: DataFrame, dates: DataFrame, series: DataFrame
) -> DataFrame:
    """Compute predictive interval coverage, interval score and error by model and days ahead."""
    chunks = posterior.build_labelled_chunks(tasks, draws, dates, PREDICTED_NOWCAST)
    intervals = posterior.compute_intervals(chunks, get_max_draws(draws))
    predictions = intervals.join(
        tasks.select("task_id", "report_date", "max_reference_date"), "task_id"
    )
    truth, lower, upper, width = map(col, ("truth", "_lower", "_upper", "_width"))
    distance_outside = snap_to_zero(
        greatest(lower - truth, truth - upper, lit(0.0)), _COUNT_EPSILON
    )
    return (
        _join_ground_truth(predictions, series)
        .groupBy("model", "disease", "days_ahead", width.alias("width"))
        .agg(
            count("*").alias("n_scored"),
            fraction_true(distance_outside == 0).alias("coverage"),
            avg(upper - lower + 2 * distance_outside / (1 - width)).alias(
                "interval_score"
            ),
            avg(F.abs(truth - col("value"))).alias("mean_abs_error"),
        )
    )


def compute_crps(
    tasks: DataFrame, draws: DataFrame, dates: DataFrame, series: DataFrame
) -> DataFrame:
    """Compute the continuous ranked probability score of the predictive draws per task and day.

    Half the mean pairwise distance is computed as a weighted sum of the sorted draws, which
    avoids a self-join.
    """
    task_metadata = tasks.select("task_id", *SERIES_KEY, "max_reference_date")
    slices = posterior.build_daily_slices(
        task_metadata, draws, dates, PREDICTED_NOWCAST
    )
    n = col("n")

    def crps_term(value: Column, index: Column) -> Column:
        error = value - col("truth")
        rank = col("offset") + index
        return F.abs(error) - error * (2 * rank + 1 - n) / n

    score = snap_to_zero(F.sum("part") / group_size(), _SCORE_EPSILON)
    return (
        _join_ground_truth(slices, series)
        .withColumn("part", total(transform("values", crps_term)))
        .groupBy("task_id", "reference_date", "days_ahead", "truth")
        .agg(group_size().alias("n_draws"), score.alias("crps"))
    )


def compute_forecast_errors(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Compute mean errors of `expected_cases` and `baseline` by days ahead, where both are set."""
    error = col("expected_cases") - col("truth")
    return (
        _join_ground_truth(
            forecasts.dropna(subset=["expected_cases", "baseline"]), series
        )
        .groupBy("disease", "days_ahead")
        .agg(
            count("*").alias("n_scored"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("forecast_error"),
            avg(F.abs(col("baseline") - col("truth"))).alias("baseline_error"),
        )
    )


def compare_rt_estimates(
    estimates: DataFrame, draws: DataFrame, dates: DataFrame
) -> DataFrame:
    """Compare each task's median fitted Rt to closed-form `estimates`, joined on infection date."""
    join_key = ["task_id", "reference_date"]
    slices = posterior.build_daily_slices(
        count_draws(draws).select("task_id"), draws, dates, RT
    )
    medians = slices.groupBy(join_key).agg(quantile(0.5).alias("rt_median"))
    closed_form = estimates.selectExpr(
        "task_id", "infection_date AS reference_date", "rt_mean"
    )
    difference = col("rt_median") - col("rt_mean")
    return (
        medians.join(closed_form, join_key)
        .groupBy("task_id")
        .agg(
            count("*").alias("n_days"),
            avg(difference).alias("mean_difference"),
            avg(F.abs(difference)).alias("mean_abs_difference"),
            F.max(F.abs(difference)).alias("max_abs_difference"),
        )
    )


def compute_nowcast_errors(
    nowcasts: DataFrame, series: DataFrame, days_later: int = 28
) -> DataFrame:
    """Compute the MAE of raw and nowcast counts by lag, against the report `days_later`."""
    ground_truth = series.where(col("confirm").isNotNull()).select(
        *DAY_KEY,
        date_sub("report_date", days_later).alias("report_date"),
        col("confirm").alias("truth"),
    )

    def mean_abs_error(estimate_col: str) -> Column:
        error = F.abs(col(estimate_col) - col("truth")).cast("double")
        return avg(snap_to_zero(error, _COUNT_EPSILON))

    return (
        nowcasts.where(col("nowcast").isNotNull())
        .join(ground_truth, POINT_KEY)
        .groupBy("disease", "lag_days")
        .agg(
            count("*").alias("n_points"),
            mean_abs_error("confirm").alias("raw_error"),
            mean_abs_error("nowcast").alias("nowcast_error"),
        )
    )
