"""Queries for case time series and their exclusions."""

from pyspark.sql import DataFrame, SparkSession

from epitide.operators import exclusions, series
from epitide.operators.tasks import low_count_flags
from epitide.plans.inputs import (
    load_observed_tasks,
    load_reviewed_tasks,
    load_configs_with_outlier_file,
)
from epitide.sources.tables import Tables


def state_case_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily visit counts by location, disease and report date."""
    return series.build_place_series(Tables(spark, data_dir).facility_counts)


def national_case_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national daily visit counts by disease and report date."""
    national = series.build_national_series(Tables(spark, data_dir).facility_counts)
    return national.select(
        "report_date", "disease", "reference_date", "geo_value", "confirm"
    )


def task_case_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily series for each task's location, disease, report date and date window."""
    return series.explode_task_series(load_observed_tasks(Tables(spark, data_dir)))


def task_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each task has counts for its full window and list any missing dates."""
    return series.check_completeness(load_observed_tasks(Tables(spark, data_dir)))


def read_exclusion_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse point exclusions from the stored outlier files and report malformed or empty files."""
    return exclusions.parse_outlier_files(Tables(spark, data_dir).stored_files)


def apply_point_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's series with counts set to null on the dates in its outlier file."""
    daily_df = exclusions.explode_reviewed_series(
        load_reviewed_tasks(Tables(spark, data_dir))
    )
    return daily_df.select(
        "task_id",
        "reference_date",
        "report_date",
        "disease",
        "geo_value",
        "confirm",
        "excluded",
    )


def exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report applied exclusions, unmatched exclusions and removed visits for each task."""
    tables = Tables(spark, data_dir)
    return exclusions.audit_exclusions(
        load_reviewed_tasks(tables, load_configs_with_outlier_file(tables))
    )


def low_case_count_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tasks with too few visits in either of their last two weeks for a reliable estimate."""
    return low_count_flags(load_reviewed_tasks(Tables(spark, data_dir)))


def national_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much excluded state points and unmapped facilities add to each national count."""
    tables = Tables(spark, data_dir)
    return exclusions.reconcile_national_counts(
        tables.facility_counts, tables.point_exclusions
    )
