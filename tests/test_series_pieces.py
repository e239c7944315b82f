"""Tests that partition counts scale with feed size, bounding the series each Spark task sorts."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from epitide import catalog
from epitide.sources.tables import SPLIT_SETTING, Tables
from tests import builders as make
from tests.results import Rows

PLACES_PER_FILE = 16
VISITS = [1] * 7 + [30]


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """Create two data directories keyed by location count; the second has four times as many files."""
    data_dirs = {}
    for files_per_core in (2, 8):
        data_dir, locations = tmp_path_factory.mktemp("feed"), []
        (data_dir / "facility_counts.parquet").mkdir()
        for file_index in range(files_per_core * spark.sparkContext.defaultParallelism):
            file_locations = [
                f"P{file_index}-{location}" for location in range(PLACES_PER_FILE)
            ]
            rows = [
                row
                for location in file_locations
                for row in make.counts(VISITS, geo_value=location)
            ]
            path = data_dir / "facility_counts.parquet" / f"{file_index}.parquet"
            pq.write_table(make.arrow_table("facility_counts", rows), path)
            locations += file_locations
        tasks = [
            make.task(geo, geo_value=geo, exclusions=make.file_ref("out.csv"))
            for geo in locations
        ]
        exclusions = [make.point_exclusion(1, state=location) for location in locations]
        for name, rows in {
            "task_configs": tasks,
            "point_exclusions": exclusions,
        }.items():
            pq.write_table(make.arrow_table(name, rows), data_dir / f"{name}.parquet")
        data_dirs[len(locations)] = str(data_dir)
    return data_dirs


@pytest.fixture
def fullest_partitions(spark, feeds, setting):
    """Return a function that computes a query's maximum series per partition for each feed.

    The query must return one row per location.
    """
    setting(SPLIT_SETTING, "64k")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(name: str, **expected) -> list[int]:
        max_partition_sizes = []
        for num_locations, data_dir in feeds.items():
            df = catalog.QUERIES[name](spark, data_dir)
            rows = Rows(df.withColumn("partition", spark_partition_id()))
            assert len(rows) == len(rows.where(**expected)) == num_locations
            max_partition_sizes.append(max(Counter(rows.pick("partition")).values()))
        return max_partition_sizes

    return run_query


def test_low_count_flag_partition_size_stays_bounded_as_feed_grows(fullest_partitions):
    small_feed_max, large_feed_max = fullest_partitions(
        "low_case_count_flag", last_week=6, previous_week=1
    )
    assert large_feed_max < 2 * small_feed_max


def test_exclusion_audit_partition_size_stays_bounded_as_feed_grows(fullest_partitions):
    small_feed_max, large_feed_max = fullest_partitions(
        "exclusion_audit", n_applied=1, visits_removed=30
    )
    assert large_feed_max < 2 * small_feed_max


def test_anomaly_partition_size_stays_bounded_as_feed_grows(fullest_partitions):
    small_feed_max, large_feed_max = fullest_partitions(
        "reporting_anomaly_candidates", baseline=1, score=29
    )
    assert large_feed_max < 2 * small_feed_max


@pytest.mark.parametrize("session_partitions, expected", [(8, 200), (300, 300)])
def test_anomaly_partition_count_is_capped_for_very_large_feed(
    spark, feeds, setting, monkeypatch, session_partitions, expected
):
    setting("spark.sql.shuffle.partitions", str(session_partitions))
    monkeypatch.setattr(Tables, "count_splits", 5000)
    df = catalog.QUERIES["reporting_anomaly_candidates"](spark, feeds[min(feeds)])
    assert df.rdd.getNumPartitions() == expected
