"""Count revisions between reports, anomaly detection and reporting-delay estimation.

Window functions here run over aggregated series, so partition sizes are bounded by the date range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    max_by,
    min_by,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    unix_date,
    when,
)

from epitide.domain import DAY_KEY, PERIOD_DAYS, POINT_KEY, SERIES_KEY
from epitide.functions.arrays import evaluate_once, median, middle
from epitide.functions.dates import report_lag
from epitide.functions.labels import is_place
from epitide.functions.numbers import sum_or_zero
from epitide.operators.merging import union_with_source_flag
from epitide.operators.series import select_visits

FACILITY_SERIES_KEY = ["facility_id", "disease", "metric"]
FACILITY_DAY_KEY = [*FACILITY_SERIES_KEY, "reference_date"]

HISTORY_DAYS = 14
MIN_HISTORY = 7
ANOMALY_THRESHOLD = 5.0
# Minimum reporting lag, in days, at which a count is considered complete.
MATURE_LAG = 21


def find_report_revisions(series: DataFrame) -> DataFrame:
    """Return the points whose count changed since the previous report covering the same day."""
    report_window = Window.partitionBy(DAY_KEY).orderBy("report_date")
    confirm = col("confirm")
    previous = col("previous_confirm")
    with_previous = series.select(
        *POINT_KEY,
        F.lag("report_date").over(report_window).alias("previous_report"),
        F.lag(confirm).over(report_window).alias("previous_confirm"),
        confirm,
    )
    revised = with_previous.where(
        col("previous_report").isNotNull() & ~confirm.eqNullSafe(previous)
    )
    return revised.withColumns(
        {"revision": confirm - previous, "lag_days": report_lag()}
    )


def find_largest_facility_revisions(counts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` facilities per series by absolute revision since the prior week's report.

    Totals cover the days of the modelling period common to both reports. A facility missing from
    either report has a total of 0 in that report.
    """
    lag, value = report_lag(), col("value")
    totals = (
        select_visits(counts)
        .where(is_place())
        .groupBy(*SERIES_KEY, "facility_id")
        .agg(
            sum_or_zero(when(lag.between(7, PERIOD_DAYS - 1), value)).alias(
                "as_current"
            ),
            sum_or_zero(when(lag.between(0, PERIOD_DAYS - 8), value)).alias(
                "as_previous"
            ),
        )
    )
    stacked_totals = totals.selectExpr(
        "geo_value",
        "disease",
        "facility_id",
        """stack(2, report_date, 0L, as_current, date_add(report_date, 7), as_previous, 0L)
           AS (report_date, previous_total, current_total)""",
    )
    rank_window = Window.partitionBy(SERIES_KEY).orderBy(
        F.abs("revision").desc(), "facility_id"
    )
    return (
        stacked_totals.groupBy(*SERIES_KEY, "facility_id")
        .agg(*(F.sum(name).alias(name) for name in ("previous_total", "current_total")))
        .withColumn("revision", col("current_total") - col("previous_total"))
        .where(col("revision") != 0)
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n)
        .join(_find_reports_with_prior_week(counts), "report_date", "left_semi")
        .select(
            *SERIES_KEY,
            "position",
            "facility_id",
            "previous_total",
            "current_total",
            "revision",
        )
    )


def _find_reports_with_prior_week(counts: DataFrame) -> DataFrame:
    reports = counts.select("report_date").distinct()
    report_dates = reports.agg(collect_list("report_date").alias("all"))
    next_week_dates = transform("all", lambda date: date_add(date, 7))
    return report_dates.select(
        explode(array_intersect("all", next_week_dates)).alias("report_date")
    )


def detect_anomalies(
    series: DataFrame, min_score: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the spikes and dips whose absolute robust z-score exceeds `min_score`.

    `baseline` is the median of the previous two weeks. The scale is their median absolute
    deviation, floored at Poisson noise and at 1 to avoid false positives on flat or low-count
    series. The floor alone rules out most counts, so the deviation is computed only for the rest.
    """
    date_window = Window.partitionBy(SERIES_KEY).orderBy(unix_date("reference_date"))
    prior_counts = collect_list("confirm").over(
        date_window.rangeBetween(-HISTORY_DAYS, -1)
    )
    history = col("history")
    baseline = col("baseline")
    score = col("score")
    residual = col("confirm") - baseline
    noise_floor = sqrt(greatest(baseline, lit(1.0)))
    median_abs_deviation = median(
        transform(history, lambda count: F.abs(count - baseline))
    )
    return (
        series.where(col("confirm").isNotNull())
        .withColumn("history", prior_counts)
        .where(size(history) >= MIN_HISTORY)
        .withColumn("baseline", evaluate_once(middle(sort_array(history))))
        .where(F.abs(residual) / noise_floor > min_score)
        .withColumn(
            "score",
            evaluate_once(residual / greatest(median_abs_deviation, noise_floor)),
        )
        .where(F.abs(score) > min_score)
        .withColumn("direction", when(score > 0, "spike").otherwise("dip"))
        .drop("history")
    )


def get_latest_counts(series: DataFrame) -> DataFrame:
    """Return the latest non-null count (`truth`) and `truth_report` per place, disease and day."""
    return (
        series.where(col("confirm").isNotNull())
        .groupBy(DAY_KEY)
        .agg(
            max_by("confirm", "report_date").alias("truth"),
            F.max("report_date").alias("truth_report"),
        )
    )


def aggregate_by_facility_day(counts: DataFrame) -> DataFrame:
    """Sum counts per report, facility and day, in the schema `keep_latest_report` expects."""
    return (
        counts.groupBy(*FACILITY_DAY_KEY, "report_date")
        .agg(F.min("geo_value").alias("geo_value"), F.sum("value").alias("value"))
        .withColumns(
            {"first_report": col("report_date"), "last_report": col("report_date")}
        )
        .drop("report_date")
    )


def keep_latest_report(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by facility and day, keeping the latest report's count and the earliest report date.

    The result is independent of load order. Reloading a report overwrites its previously
    loaded values.
    """
    combined = union_with_source_flag(stored, incoming)
    merged = combined.groupBy(FACILITY_DAY_KEY).agg(
        F.max(struct("last_report", "is_new", "geo_value", "value")).alias("latest"),
        F.min("first_report").alias("first_report"),
    )
    return merged.select(
        *FACILITY_DAY_KEY,
        "latest.geo_value",
        "latest.value",
        "first_report",
        "latest.last_report",
    )


def estimate_right_truncation(series: DataFrame) -> DataFrame:
    """Estimate each place's reporting-delay distribution, one row per lag below `MATURE_LAG`.

    Early counts are compared with the first mature count for the same day. The ratio by lag is
    made non-decreasing, then differenced. `last_report` is the latest report used.
    """
    group_key = ["geo_value", "disease"]
    lag = col("lag_days")
    mature_report = when(lag >= MATURE_LAG, col("report_date"))
    day_window = Window.partitionBy(DAY_KEY)
    pairs = (
        series.where(col("confirm").isNotNull())
        .withColumn("lag_days", report_lag())
        .withColumns(
            {
                "mature": min_by("confirm", mature_report).over(day_window),
                "mature_report": F.min(mature_report).over(day_window),
            }
        )
        .where(lag.between(0, MATURE_LAG - 1) & col("mature").isNotNull())
    )
    lag_stats = pairs.groupBy(*group_key, lag).agg(
        F.count("*").alias("n_pairs"),
        when(F.sum("mature") > 0, F.sum("confirm") / F.sum("mature")).alias(
            "raw_share"
        ),
        F.max("mature_report").alias("last_report"),
    )
    lag_stats_map = map_from_entries(
        collect_list(struct(lag, struct("n_pairs", "raw_share")))
    )
    all_lags = (
        lag_stats.groupBy(group_key)
        .agg(lag_stats_map.alias("seen"), F.max("last_report").alias("last_report"))
        .withColumn("lag_days", explode(sequence(lit(0), lit(MATURE_LAG - 1))))
        .select(
            *group_key,
            "last_report",
            lag,
            coalesce(col("seen")[lag]["n_pairs"], lit(0)).alias("n_pairs"),
            col("seen")[lag]["raw_share"].alias("raw_share"),
        )
    )
    lag_window = Window.partitionBy(group_key).orderBy(lag)
    cumulative_share = least(
        greatest(F.max("raw_share").over(lag_window), lit(0.0)), lit(1.0)
    )
    share = col("reported_share")
    return all_lags.withColumn(
        "reported_share", when(lag == MATURE_LAG - 1, 1.0).otherwise(cumulative_share)
    ).withColumn("probability", share - F.lag(share, default=0.0).over(lag_window))


def to_parameter_rows(estimates: DataFrame) -> DataFrame:
    """Convert right-truncation estimates to open-ended versions effective from `last_report`."""
    sorted_pmf = sort_array(collect_list(struct("lag_days", "probability")))
    pmfs = estimates.groupBy("geo_value", "disease", "last_report").agg(
        sorted_pmf.alias("by_lag")
    )
    return pmfs.select(
        lit("right_truncation").alias("parameter"),
        "geo_value",
        "disease",
        col("last_report").alias("start_date"),
        lit(None).cast("date").alias("end_date"),
        date_sub("last_report", 1).alias("reference_date"),
        col("by_lag.probability").alias("value"),
    )
