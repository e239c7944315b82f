"""Data quality queries on the facility feed: coverage, gaps, revisions and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from epitide.domain import SERIES_KEY
from epitide.operators import facilities, revisions
from epitide.operators.partitioning import (
    repartition_by_workload,
    get_max_shuffle_partitions,
)
from epitide.operators.series import build_place_series
from epitide.sources.tables import Tables


def active_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify facilities that reported on at least 94% of the days in each report's period."""
    return facilities.activity(Tables(spark, data_dir).facility_counts)


def active_facility_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build place and national series from active facilities only."""
    return facilities.active_series(Tables(spark, data_dir).facility_counts)


def activity_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facilities and visits retained per place at different activity thresholds."""
    return facilities.threshold_sensitivity(Tables(spark, data_dir).facility_counts)


def facility_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each facility's consecutive missing days, to distinguish outages from late reporting."""
    return facilities.reporting_gaps(Tables(spark, data_dir).facility_counts)


def approx_reporting_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the daily number of reporting facilities for each place and the nation."""
    return facilities.approx_coverage(Tables(spark, data_dir).facility_counts)


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all changes to each place's daily counts between consecutive reports."""
    return revisions.find_report_revisions(
        build_place_series(Tables(spark, data_dir).facility_counts)
    )


def revision_driving_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three facilities per place with the largest revisions since last week's report."""
    return revisions.find_largest_facility_revisions(
        Tables(spark, data_dir).facility_counts
    )


def reporting_anomaly_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and dips in each place's series as candidates for anomaly review."""
    tables = Tables(spark, data_dir)
    series = build_place_series(tables.facility_counts)
    num_partitions = min(tables.count_splits, get_max_shuffle_partitions(series))
    return revisions.detect_anomalies(
        repartition_by_workload(series, *SERIES_KEY, pieces=num_partitions)
    )
