"""Point exclusions: dates that the anomaly review flags for the model to ignore.

Exclusions are applied after facility counts are aggregated, so a date excluded for a state still
counts toward the national series.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    exists,
    expr,
    get,
    inline,
    inline_outer,
    lit,
    size,
    struct,
    transform,
    when,
)

from epitide.domain import NATION, POINT_KEY, SERIES_KEY
from epitide.functions.arrays import bind, length_or_zero, total
from epitide.functions.csv_text import parse_csv_records
from epitide.functions.dates import parse_iso_date
from epitide.functions.labels import is_place
from epitide.functions.numbers import sum_or_zero
from epitide.operators.series import (
    DATE_BUCKET_KEY,
    explode_date_buckets,
    aggregate_by_date_bucket,
    select_visits,
    with_date_bucket,
)

# Required columns of an outlier file.
OUTLIER_COLUMNS = ["reference_date", "report_date", "state", "disease"]
_DATE_COLUMNS = ["reference_date", "report_date"]


def parse_outlier_files(files: DataFrame) -> DataFrame:
    """Parse each '.csv' file into typed exclusion points, tagged with the file's status.

    The status is 'wrapped_invalid_query' if a required column is missing, a record's field count
    differs from the header's or a date cannot be parsed, and 'empty_return' if there are no
    records. Such a file yields one row with null point columns and does not affect other files.
    """
    csv_files = files.where(col("path").endswith(".csv"))
    rows = csv_files.select(
        "path", inline(bind(parse_csv_records(col("content")), _validate_records))
    )
    return rows.select(
        "path",
        "status",
        *(parse_iso_date(col("record")[name]).alias(name) for name in _DATE_COLUMNS),
        col("record.state").alias("geo_value"),
        "record.disease",
    )


def _validate_records(lines: Column) -> Column:
    """Validate one file's header and records, returning array<struct<status, record>>."""
    header = get(lines, 0)

    def to_record(fields: Column) -> Column:
        named_fields = (
            get(fields, array_position(header, name).cast("int") - 1).alias(name)
            for name in OUTLIER_COLUMNS
        )
        return when(size(fields) == size(header), struct(*named_fields))

    def is_malformed(record: Column) -> Column:
        dates = array_compact(array(*(record[name] for name in _DATE_COLUMNS)))
        return record.isNull() | exists(
            dates, lambda text: parse_iso_date(text).isNull()
        )

    def build_row(status: str, record: Column) -> Column:
        return struct(lit(status).alias("status"), record.alias("record"))

    def build_result(records: Column) -> Column:
        n_required_present = length_or_zero(
            array_intersect(header, lit(OUTLIER_COLUMNS))
        )
        is_invalid = (n_required_present < len(OUTLIER_COLUMNS)) | exists(
            records, is_malformed
        )
        return (
            when(is_invalid, array(build_row("wrapped_invalid_query", lit(None))))
            .when(size(records) == 0, array(build_row("empty_return", lit(None))))
            .otherwise(transform(records, lambda record: build_row("ok", record)))
        )

    return bind(transform(F.slice(lines, 2, size(lines)), to_record), build_result)


def select_valid_points(parsed_files: DataFrame) -> DataFrame:
    """Select the 'ok' rows from `parse_outlier_files` in the `point_exclusions` schema."""
    valid_points = parsed_files.where(col("status") == "ok").withColumnRenamed(
        "geo_value", "state"
    )
    return valid_points.select("path", *OUTLIER_COLUMNS)


def attach_exclusions(tasks: DataFrame, points: DataFrame | None) -> DataFrame:
    """Join each task to the exclusions in its configured outlier file.

    Adds `exclusions_found` and `listed_dates`, the distinct dates that the file lists for the
    task's series. If `points` is None, every file is treated as not found.
    """
    if points is None:
        defaults = {
            "listed_dates": array().cast("array<date>"),
            "exclusions_found": lit(False),
        }
        return tasks.withColumns(defaults)
    points = points.withColumnsRenamed(
        {"path": "exclusions_file", "state": "geo_value"}
    )
    join_key = ["exclusions_file", *SERIES_KEY]
    dates_by_series = points.groupBy(join_key).agg(
        collect_set("reference_date").alias("listed_dates")
    )
    files = points.groupBy("exclusions_file").agg(lit(True).alias("exclusions_found"))
    return (
        tasks.withColumn("exclusions_file", col("exclusions.path"))
        .join(files, "exclusions_file", "left")
        .join(dates_by_series, join_key, "left")
        .withColumns(
            {
                "listed_dates": coalesce("listed_dates", array()),
                "exclusions_found": col("exclusions_found").isNotNull(),
            }
        )
        .drop("exclusions_file")
    )


def apply_exclusions(tasks: DataFrame) -> DataFrame:
    """Add `days`: the `observed` series as (reference_date, confirm, reported, excluded).

    Dates in `listed_dates` are kept with a null `confirm`; `reported` holds the original count.
    """
    is_excluded_sql = "array_contains(listed_dates, day.reference_date)"
    reviewed_day_sql = f"""struct(
        day.reference_date AS reference_date,
        if({is_excluded_sql}, NULL, day.confirm) AS confirm,
        day.confirm AS reported,
        {is_excluded_sql} AS excluded
    )"""
    return tasks.withColumn(
        "days", expr(f"transform(observed, day -> {reviewed_day_sql})")
    )


def excluded_days() -> Column:
    """Return the elements of a task's `days` that are flagged as excluded."""
    return F.filter("days", lambda day: day["excluded"])


def explode_reviewed_series(tasks: DataFrame) -> DataFrame:
    """Explode the output of `apply_exclusions` into one row per task and observed day."""
    days = tasks.select("task_id", *SERIES_KEY, inline_outer("days"))
    return days.where(col("reference_date").isNotNull())


def audit_exclusions(tasks: DataFrame) -> DataFrame:
    """Compute exclusion metrics for each task that has an outlier file configured."""
    n_listed = size("listed_dates")
    n_applied = size(excluded_days())
    n_null = size(F.filter("days", lambda day: day["confirm"].isNull()))
    return tasks.where(col("exclusions.path").isNotNull()).select(
        "task_id",
        "job_id",
        n_listed.cast("long").alias("n_listed"),
        n_applied.cast("long").alias("n_applied"),
        (n_listed - n_applied).cast("long").alias("n_unmatched"),
        n_null.cast("long").alias("n_null"),
        total(excluded_days()["reported"], "long").alias("visits_removed"),
    )


def reconcile_national_counts(counts: DataFrame, points: DataFrame) -> DataFrame:
    """Split each national count into visits from included, excluded and unknown locations."""
    national_key = ["report_date", "disease", "reference_date"]
    listed_points = (
        points.withColumnRenamed("state", "geo_value").select(POINT_KEY).distinct()
    )
    listed_dates = collect_list("reference_date").alias("listed_dates")
    dates_by_bucket = (
        with_date_bucket(listed_points).groupBy(DATE_BUCKET_KEY).agg(listed_dates)
    )
    totals = aggregate_by_date_bucket(select_visits(counts))
    daily_counts = explode_date_buckets(
        totals.join(dates_by_bucket, DATE_BUCKET_KEY, "left"), "listed_dates"
    )
    is_listed = expr("array_contains(listed_dates, reference_date) IS TRUE")
    confirm = col("confirm")
    is_excluded = is_place() & is_listed
    breakdown = daily_counts.groupBy(national_key).agg(
        sum_or_zero(confirm).alias("national"),
        sum_or_zero(when(is_place() & ~is_excluded, confirm)).alias("kept_visits"),
        sum_or_zero(when(is_excluded, confirm)).alias("excluded_visits"),
        sum_or_zero(when(~is_place(), confirm)).alias("unplaced_visits"),
        count_if(is_excluded).alias("n_excluded_places"),
    )
    national_exclusions = listed_points.where(col("geo_value") == NATION)
    joined = breakdown.join(national_exclusions, national_key, "left")
    return joined.withColumn("national_excluded", col("geo_value").isNotNull()).drop(
        "geo_value"
    )
