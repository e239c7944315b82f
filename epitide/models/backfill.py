"""Learn from past reports to predict what a facility's recent counts will be two weeks later.

A recent count is revised for two reasons. Late-arriving visits backfill it, by a share that depends
on its location and lag. And a location-wide spike or dip in one report disappears in the next. The
shares are ratio estimates; a linear regression then weights both kinds of correction.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    date_add,
    date_sub,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    when,
    xxhash64,
)

from epitide.functions.arrays import median
from epitide.functions.dates import report_lag
from epitide.operators.series import select_visits
from epitide.sources.scratch import materialize

FRESH_DAYS = 7
LABEL_DELAY_DAYS = 14
# The baseline of a series is its median over this many days before the report.
_BASELINE_DAYS = 14
# Spike and dip thresholds for a location's daily count, as multiples of its baseline.
_SPIKE, _DIP = 2.0, 0.35
# Prior strength, in pseudo-visits, for shrinking a location's share towards the overall share.
_PRIOR_VISITS = 100.0


def build_examples(counts: DataFrame) -> DataFrame:
    """Build features and labels for each facility's counts in the week before each report.

    The label `later_count` is the same day's count in the report two weeks later, or null if there
    is none. The features use only the example's own report.
    """
    facility_key = ["facility_id", "disease", "report_date"]
    location_key = ["place", "disease", "report_date"]
    lag = col("lag")
    lookback_days = LABEL_DELAY_DAYS + FRESH_DAYS
    facility_sums = (
        F.sum(when(lag == day, col("value"))) for day in range(lookback_days)
    )
    facility_counts = materialize(
        select_visits(counts)
        .withColumn("lag", report_lag())
        .where(col("value").isNotNull() & lag.between(0, lookback_days - 1))
        .groupBy(facility_key)
        .agg(
            F.min(xxhash64("geo_value")).alias("place"),
            array(*facility_sums).alias("counts"),
        )
    )
    location_sums = (F.sum(col("counts")[day]) for day in range(_BASELINE_DAYS))
    location_counts = facility_counts.groupBy(location_key).agg(
        array(*location_sums).alias("place_counts")
    )
    labels = facility_counts.select(
        "facility_id",
        "disease",
        date_sub("report_date", LABEL_DELAY_DAYS).alias("report_date"),
        F.slice("counts", LABEL_DELAY_DAYS + 1, FRESH_DAYS).alias("later_counts"),
    )
    recent_counts = posexplode(F.slice("counts", 1, FRESH_DAYS)).alias(
        "lag", "first_count"
    )
    return (
        facility_counts.withColumn("level", _baseline_count("counts"))
        .join(
            location_counts.withColumn("place_level", _baseline_count("place_counts")),
            location_key,
        )
        .join(labels, facility_key, "left")
        .select("*", recent_counts)
        .where(col("first_count").isNotNull())
        .select(
            "facility_id",
            "disease",
            date_sub("report_date", lag + 1).alias("reference_date"),
            "report_date",
            "first_count",
            get("later_counts", lag).alias("later_count"),
            "place",
            lag,
            "level",
            get("place_counts", lag).alias("place_count"),
            "place_level",
        )
    )


def _baseline_count(counts_col: str) -> Column:
    return greatest(
        median(array_compact(F.slice(counts_col, 1, _BASELINE_DAYS))), lit(0.0)
    )


def predict(examples: DataFrame, report_date: date | None) -> DataFrame:
    """Return one report's examples with `predicted`, trained on labels available by that date."""
    as_of_date = lit(report_date).cast("date")
    has_label = col("later_count").isNotNull()
    train_df = examples.where(
        has_label & (date_add("report_date", LABEL_DELAY_DAYS) <= as_of_date)
    )
    visit_totals = _aggregate_visits_by_lag(train_df)
    features = _correction_features()
    weights = _fit_coefficients(_with_reported_share(train_df, visit_totals), features)
    predicted = sum((w * x for w, x in zip(weights, features)), col("first_count"))
    current_df = _with_reported_share(
        examples.where(col("report_date") == as_of_date), visit_totals
    )
    return current_df.withColumn("predicted", greatest(predicted, lit(0.0)))


def _aggregate_visits_by_lag(train_df: DataFrame) -> DataFrame:
    """Sum initial and revised visits by lag and location. Per-lag subtotals have a null `place`."""
    non_decreasing = train_df.where(col("first_count").between(0, col("later_count")))
    visit_totals = non_decreasing.groupingSets(
        [["lag", "place"], ["lag"]], "lag", "place"
    ).agg(F.sum("first_count").alias("first"), F.sum("later_count").alias("later"))
    return materialize(visit_totals)


def _with_reported_share(df: DataFrame, visit_totals: DataFrame) -> DataFrame:
    first, later = (coalesce(name, lit(0)) for name in ("first", "later"))
    overall_shares = visit_totals.where("place IS NULL").select(
        "lag", ((first + 1) / (later + 1)).alias("all")
    )
    share = (first + _PRIOR_VISITS * coalesce("all", lit(1.0))) / (
        later + _PRIOR_VISITS
    )
    joined = df.join(overall_shares, "lag", "left").join(
        visit_totals, ["lag", "place"], "left"
    )
    return joined.select(*df.columns, share.alias("share"))


def _correction_features() -> list[Column]:
    """Build features that correct for late-arriving visits and location-wide anomalies."""
    count = col("first_count")
    share = col("share")
    baseline = col("level")
    location_count = col("place_count")
    expected = col("place_level") * share
    noise = sqrt(expected + 1)

    def clip_to_unit(value: Column) -> Column:
        return least(greatest(value, lit(0.0)), lit(1.0))

    spike = clip_to_unit(
        (location_count - _SPIKE * expected - noise) / (expected / 2 + noise)
    )
    dip = clip_to_unit((_DIP * expected - location_count) / (expected / 10 + noise))
    backfill_from_count = count / share - count
    backfill_from_baseline = baseline * (1 - share)
    return [
        backfill_from_count,
        backfill_from_baseline,
        spike * (baseline - count / share),
        dip * baseline,
    ]


def _fit_coefficients(train_df: DataFrame, features: list[Column]) -> list[float]:
    revision = (col("later_count") - col("first_count")).cast("double").alias("label")
    assembled = train_df.select(
        array_to_vector(array(*features)).alias("features"), revision
    )
    if train_df.where(revision != 0).isEmpty():
        return [0.0] * len(features)
    regression = LinearRegression(fitIntercept=False, solver="normal")
    return regression.fit(assembled).coefficients.toArray().tolist()


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean squared errors of `predict` and of a no-change baseline."""

    def mean_squared_error(prediction_col: str) -> Column:
        return avg(F.pow(col(prediction_col) - col("later_count"), 2))

    return predictions.agg(
        F.count("later_count").alias("n_labelled"),
        mean_squared_error("predicted").alias("model_mse"),
        mean_squared_error("first_count").alias("baseline_mse"),
    )
