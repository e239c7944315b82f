"""Tests that aggregating counts by date bucket matches daily aggregation and shuffles fewer rows."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from epitide import catalog
from epitide.domain import POINT_KEY
from epitide.operators.series import build_all_series, explode_place_and_nation
from epitide.sources.tables import Tables
from tests import builders as make
from tests.results import Rows

FACILITIES, PLACES, DAYS = 3, 20, 64
NUM_POINTS = PLACES * DAYS


@pytest.fixture(scope="module")
def scattered_dir(tmp_path_factory):
    """Write one facility per location to each file, with one visit per day and a final-day spike for P0."""
    data_dir = tmp_path_factory.mktemp("scattered")
    (data_dir / "facility_counts.parquet").mkdir()
    for facility_id in range(FACILITIES):
        rows = [make.count(1, 30, geo_value="P0", facility_id=facility_id)]
        for location_index in range(PLACES):
            rows += make.counts(
                [1] * DAYS, geo_value=f"P{location_index}", facility_id=facility_id
            )
        path = data_dir / "facility_counts.parquet" / f"{facility_id}.parquet"
        pq.write_table(make.arrow_table("facility_counts", rows), path)
    other_tables = {
        "task_configs": [
            make.task(
                days=DAYS + 1, geo_value="P1", exclusions=make.file_ref("out.csv")
            )
        ],
        "point_exclusions": [make.point_exclusion(2, state="P1")] * 2,
    }
    for name, rows in other_tables.items():
        pq.write_table(make.arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def run(spark, scattered_dir, capsys):
    """Return a function that runs a query and returns its rows and the row count of each shuffle."""

    def run_query(name: str) -> tuple[Rows, list[float]]:
        df = catalog.QUERIES[name](spark, scattered_dir)
        rows = Rows(row.asDict() for row in df.collect())
        df.explain("formatted")
        shuffle_row_counts = re.findall(
            r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
        )
        return rows, list(map(float, shuffle_row_counts))

    return run_query


def test_bucketed_sums_distinguish_missing_days_null_counts_and_null_dates(
    spark, make_data
):
    rows = [make.count(day, day % 5 or None) for day in range(70) if day % 3]
    rows += make.counts(range(-20, 20), report_date=date(1970, 1, 20), geo_value=None)
    rows += [
        make.count(1, 4, reference_date=None),
        make.count(1, 9, geo_value="US"),
    ] * 2
    counts_df = Tables(spark, make_data(facility_counts=rows)).facility_counts
    expected_df = (
        explode_place_and_nation(counts_df)
        .groupBy(POINT_KEY)
        .agg(F.sum("value").alias("confirm"))
    )
    assert build_all_series(counts_df).dtypes == expected_df.dtypes
    assert Rows(build_all_series(counts_df)).pick(*expected_df.columns) == Rows(
        expected_df
    ).pick(*expected_df.columns)


def test_completeness_avoids_shuffling_daily_rows(run):
    rows, shuffle_row_counts = run("task_completeness")
    assert rows.pick("observed_days", "missing_dates") == [
        (DAYS, [make.days_before(DAYS + 1)])
    ]
    assert max(shuffle_row_counts) < NUM_POINTS / 4


def test_low_count_flag_avoids_shuffling_daily_rows(run):
    rows, shuffle_row_counts = run("low_case_count_flag")
    assert rows.pick("last_week", "previous_week") == [(6 * FACILITIES, 7 * FACILITIES)]
    assert max(shuffle_row_counts) < NUM_POINTS / 4


def test_reconciliation_joins_exclusions_by_date_bucket(run, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows, shuffle_row_counts = run("national_reconciliation")
    breakdown = rows.where(n_excluded_places=1).pick(
        "reference_date", "excluded_visits", "kept_visits"
    )
    assert len(rows) == DAYS and breakdown == [
        (make.days_before(2), FACILITIES, (PLACES - 1) * FACILITIES)
    ]
    assert max(shuffle_row_counts) < NUM_POINTS / 4


def test_anomaly_detection_shuffles_daily_rows_only_after_aggregation(run):
    rows, shuffle_row_counts = run("reporting_anomaly_candidates")
    assert rows.pick("geo_value", "confirm", "direction") == [
        ("P0", 31 * FACILITIES, "spike")
    ]
    assert NUM_POINTS <= sum(shuffle_row_counts) < NUM_POINTS + NUM_POINTS / 4
