"""Tests that streaming output tables are correct after each batch and after a pre-commit failure."""

import dataclasses
import itertools
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from epitide.sources import schemas
from epitide.sources.tables import Tables
from epitide.streaming import monitors, series
from epitide.streaming.job import StreamJob, read_landing
from tests import builders as make
from tests.builders import REPORT_DATE, days_before
from tests.results import Rows


class LandingZone:
    """A landing directory for a table's incoming files, exposed as a streaming source."""

    def __init__(self, spark, root: Path, table: str):
        self.table = table
        self.folder = root / table
        self.numbers = itertools.count()
        self.folder.mkdir()
        self.stream = read_landing(
            spark, str(self.folder), getattr(schemas, table.upper())
        )

    def receive(self, *rows: dict) -> None:
        path = self.folder / f"{next(self.numbers)}.parquet"
        pq.write_table(make.arrow_table(self.table, rows), path)


@pytest.fixture
def counts(spark, tmp_path):
    return LandingZone(spark, tmp_path, "facility_counts")


def process_available_and_collect(job: StreamJob) -> Rows:
    job.catch_up()
    return Rows(job.result())


def fail_before_batch_commit(job: StreamJob) -> None:
    """Fail after a batch is written to the tables but before Spark commits it to the checkpoint."""

    def apply_then_fail(batch_df, batch_id):
        job.apply(batch_df, batch_id)
        raise RuntimeError("stopped")

    with pytest.raises(StreamingQueryException, match="stopped"):
        dataclasses.replace(job, apply=apply_then_fail).catch_up()


def test_batch_replay_is_idempotent(counts, tmp_path):
    job = series.case_series_job(counts.stream, str(tmp_path / "job"))
    counts.receive(make.count(1, 5))
    fail_before_batch_commit(job)
    counts.receive(make.count(1, 2), make.count(1, 1, geo_value=None))
    totals = process_available_and_collect(job).pick("geo_value", "confirm", "n_rows")
    assert totals == [("AA", 7, 2), ("US", 8, 3)]


def test_case_series_are_aggregated_in_output_table_without_state_store(
    counts, tmp_path
):
    job = series.case_series_job(counts.stream, str(tmp_path / "job"))
    counts.receive(make.count(3, None), make.count(2, None), make.count(1, 4))
    job.catch_up()
    counts.receive(make.count(3, None), make.count(2, 6), make.count(1, None))
    rows = process_available_and_collect(job).where(geo_value="AA")
    assert rows.curve("confirm") == [None, 6, 4] and rows.curve("n_rows") == [2, 2, 2]
    assert not list(tmp_path.glob("job/checkpoint/state/*"))


def test_late_rows_from_older_report_do_not_change_latest_count(counts, tmp_path):
    job = series.latest_series_job(counts.stream, str(tmp_path / "job"))
    columns = "report_date", "confirm", "first_report", "first_confirm"
    counts.receive(make.count(8, 9))
    assert process_available_and_collect(job).pick(*columns) == [
        (REPORT_DATE, 9, REPORT_DATE, 9)
    ]
    counts.receive(make.count(1, 4, report_date=days_before(7)))
    assert process_available_and_collect(job).pick(*columns) == [
        (REPORT_DATE, 9, days_before(7), 4)
    ]


def test_exclusions_apply_regardless_of_arrival_order(spark, counts, tmp_path):
    exclusions = LandingZone(spark, tmp_path, "point_exclusions")
    job = series.cleaned_series_job(
        counts.stream, exclusions.stream, str(tmp_path / "job")
    )
    counts.receive(make.count(2, 5))
    exclusions.receive(make.point_exclusion(1))
    assert process_available_and_collect(job).where(geo_value="AA").curve(
        "confirm"
    ) == [5]
    counts.receive(make.count(1, 6))
    exclusions.receive(make.point_exclusion(2))
    rows = process_available_and_collect(job)
    assert rows.where(geo_value="AA").curve("confirm") == [None, None]
    assert rows.where(geo_value="US").curve("confirm") == [5, 6]


def test_late_row_clears_low_count_flag(counts, tmp_path):
    job = series.low_count_job(counts.stream, str(tmp_path / "job"))
    counts.receive(make.count(1, 5))
    assert process_available_and_collect(job).one()["low_case_count"]
    counts.receive(make.count(14, 5))
    assert not process_available_and_collect(job).one()["low_case_count"]


def test_new_counts_update_state_and_national_rt(spark, make_data, counts, tmp_path):
    data_dir = make_data(
        task_configs=[
            make.task(location, geo_value=location) for location in ("AA", "BB", "US")
        ],
        parameter_pmfs=[make.pmf("generation_interval", [0.0, 1.0])],
    )
    job = series.rt_updates_job(
        counts.stream, str(tmp_path / "job"), Tables(spark, data_dir)
    )
    counts.receive(*make.counts([25] * 14))
    rows = process_available_and_collect(job)
    assert rows.curve("status", by="task_id") == ["ready", "empty_return", "ready"]
    counts.receive(make.count(1, 100, geo_value="BB"))
    assert process_available_and_collect(job).curve(
        "rt_mean", by="task_id"
    ) == pytest.approx([1.0, 1.0, 1.5])


def test_rt_updates_apply_each_batch_exactly_once_without_state_store(
    spark, make_data, counts, tmp_path
):
    data_dir = make_data(
        task_configs=[make.task("a", min_reference_date=days_before(15))],
        parameter_pmfs=[make.pmf("generation_interval", [0.0, 1.0])],
    )
    job = series.rt_updates_job(
        counts.stream, str(tmp_path / "job"), Tables(spark, data_dir)
    )
    counts.receive(*make.counts([25] * 14))
    fail_before_batch_commit(job)
    counts.receive(make.count(1, 100), make.count(2, None), make.count(15, None))
    assert process_available_and_collect(job).pick("n_days", "rt_mean") == [
        (15, pytest.approx(1.5))
    ]
    assert not list(tmp_path.glob("job/checkpoint/state/*"))


def test_facility_is_emitted_once_in_batch_where_it_becomes_active(counts, tmp_path):
    job = monitors.facility_activity_job(counts.stream, str(tmp_path / "job"))
    counts.receive(*make.counts([1] * 53), *make.counts([1] * 52, facility_id=2))
    fail_before_batch_commit(job)
    counts.receive(make.count(56, 1), make.count(56, 1, facility_id=2))
    assert process_available_and_collect(job).pick("facility_id", "batch_id") == [
        (1, 0),
        (2, 1),
    ]


def test_only_newer_valid_config_replaces_registered_config(spark, tmp_path):
    landing_zone = LandingZone(spark, tmp_path, "stored_files")
    job_dir = str(tmp_path / "job")
    job = monitors.config_intake_job(landing_zone.stream, job_dir)
    invalid_file = make.stored_file("c.json", make.config(horizon="many"), hour=9)
    landing_zone.receive(
        make.stored_file("a.json", make.config(horizon=2), hour=2), invalid_file
    )
    fail_before_batch_commit(job)
    landing_zone.receive(make.stored_file("b.json", make.config(horizon=1), hour=1))
    assert process_available_and_collect(job).pick("path", "horizon", "n_files") == [
        ("a.json", 2, 2)
    ]
    assert Rows(monitors.get_quarantine_table(spark, job_dir).read()).pick("path") == [
        "c.json"
    ]
