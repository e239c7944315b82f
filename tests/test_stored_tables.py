"""Report files and standing tables: loads in any order, twice, and stopped midway."""

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from epitide.errors import InputNotFound, OutputsNotWritten, UnreadableInput
from epitide.jobs import counts as count_jobs
from epitide.jobs.parameters import estimate_right_truncation, merge_parameter_versions
from epitide.operators import estimates
from epitide.operators.merging import upsert_by_key
from epitide.sources.outputs import OutputFolder
from epitide.sources.standing_table import (
    BUCKETS_SETTING,
    VersionedTable,
    read_versioned_table,
)
from epitide.sources.tables import Tables, read_parameters
from tests import builders as make
from tests.builders import REPORT_DATE, days_before
from tests.results import Rows, get_file_mtimes, read_json_records

LAST_WEEK = days_before(7)


@pytest.fixture(scope="module")
def two_reports(make_data):
    last_week_counts = make.counts([1, 2, 3], report_date=LAST_WEEK)
    return make_data(
        facility_counts=[
            *last_week_counts,
            make.count(9, None),
            *[make.count(8, 2)] * 2,
        ]
    )


def test_merge_is_atomic_and_rewrites_only_affected_partitions(spark, tmp_path):
    df = spark.range(4).withColumn("value", lit("old"))
    table = VersionedTable(spark, str(tmp_path), df.schema, col("id") % 2)
    table.append(df)
    failing_expr = when(col("id") < 3, "new").otherwise(raise_error("stopped midway"))
    with pytest.raises(OutputsNotWritten):
        table.merge(df.withColumn("value", failing_expr), upsert_by_key(["id"]))
    assert Rows(table.read()).pick("value") == ["old"] * 4

    unaffected_files = table.read(["0"]).inputFiles()
    table.merge(
        df.where("id = 1").withColumn("value", lit("new")), upsert_by_key(["id"])
    )
    assert Rows(table.read()).curve("value", by="id") == ["old", "new", "old", "old"]
    assert table.read(["0"]).inputFiles() == unaffected_files
    assert (
        Rows(read_versioned_table(spark, table.path, version=1)).pick("value")
        == ["old"] * 4
    )
    with pytest.raises(InputNotFound):
        read_versioned_table(spark, table.path, version=3)


def test_single_key_upsert_rewrites_one_bucket(spark, setting, tmp_path):
    df = spark.range(100).withColumn("value", lit("old"))
    setting(BUCKETS_SETTING, "10")
    VersionedTable(spark, str(tmp_path), df.schema, ["id"]).append(df)
    setting(BUCKETS_SETTING, "3")
    table = VersionedTable(spark, str(tmp_path), df.schema, ["id"])
    for key in range(4):
        files_before = set(table.read().inputFiles())
        table.merge(
            df.where(f"id = {key}").withColumn("value", lit("new")),
            upsert_by_key(["id"]),
        )
        assert (
            len(files_before) == 10
            and len(files_before - set(table.read().inputFiles())) == 1
        )
        assert table.version() == key + 2
    assert Rows(table.read()).curve("value", by="id") == ["new"] * 4 + ["old"] * 96


def test_latest_counts_are_independent_of_load_order(spark, two_reports, tmp_path):
    for report_date in (REPORT_DATE, LAST_WEEK, REPORT_DATE):
        latest_df = count_jobs.upsert_latest_counts(
            spark, two_reports, str(tmp_path), [report_date]
        )
    assert Rows(latest_df).pick(
        "reference_date", "value", "first_report", "last_report"
    ) == [
        (days_before(10), 1, LAST_WEEK, LAST_WEEK),
        (days_before(9), None, LAST_WEEK, REPORT_DATE),
        (days_before(8), 4, LAST_WEEK, REPORT_DATE),
    ]


def test_rerun_replaces_entire_series_regardless_of_load_order(spark):
    def make_estimates(task_id: str, num_days: int, is_rerun: bool):
        series_key = {"report_date": REPORT_DATE, "geo_value": "AA", "disease": "RSV"}
        ranking_fields = {
            "task_id": task_id,
            "is_rerun": is_rerun,
            "production_date": REPORT_DATE,
        }
        return spark.range(num_days).withColumns(
            {k: lit(v) for k, v in (series_key | ranking_fields).items()}
        )

    original_df = make_estimates("z", 3, is_rerun=False)
    rerun_df = make_estimates("a", 2, is_rerun=True)
    for stored_df, incoming_df in [
        (original_df, rerun_df),
        (rerun_df, original_df),
        (rerun_df, rerun_df),
    ]:
        assert Rows(estimates.keep_current(stored_df, incoming_df)).pick("task_id") == [
            "a",
            "a",
        ]


def test_report_partitions_are_written_and_overwritten_independently(
    spark, two_reports, tmp_path
):
    out = OutputFolder(spark, str(tmp_path))
    count_jobs.write_reports(out, Tables(spark, two_reports).facility_counts)
    mtimes_before = get_file_mtimes(tmp_path / f"gold/report={LAST_WEEK}")
    totals_df = count_jobs.publish_report_files(
        spark, two_reports, out.root, [REPORT_DATE]
    )
    assert Rows(totals_df).pick("report_date", "n_rows") == [
        (LAST_WEEK, 3),
        (REPORT_DATE, 3),
    ]
    assert get_file_mtimes(tmp_path / f"gold/report={LAST_WEEK}") == mtimes_before
    with pytest.raises(InputNotFound):
        count_jobs.read_reports(out, "1999-*")

    # Inject a corrupt file. Only reads that include its report partition should fail.
    (tmp_path / f"gold/report={LAST_WEEK}/corrupt.parquet").write_text(
        "not a Parquet file"
    )
    assert count_jobs.read_reports(out, "2026-*").count() == 3
    with pytest.raises(UnreadableInput):
        count_jobs.publish_report_files(spark, two_reports, out.root, [REPORT_DATE])


def test_parameter_merge_closes_superseded_versions_and_is_idempotent(
    spark, make_data, tmp_path
):
    updates = [
        ([0.5, 0.5], LAST_WEEK),
        ([0.25, 0.75], LAST_WEEK),
        ([0.0, 1.0], REPORT_DATE),
    ]
    updates += [([0.7], days_before(-7)), ([0.5, 0.5], days_before(90))]
    data_dir = make_data(
        parameter_pmfs=[make.pmf("delay", [1.0], start_date=days_before(60))],
        pmf_updates=[
            make.pmf("delay", value, update_id=update_id, start_date=start_date)
            for update_id, (value, start_date) in enumerate(updates)
        ],
    )
    columns = "start_date", "end_date", "value"
    merged = Rows(merge_parameter_versions(spark, data_dir, str(tmp_path))).pick(
        *columns
    )
    assert merged == [
        (days_before(60), LAST_WEEK, [1.0]),
        (LAST_WEEK, REPORT_DATE, [0.25, 0.75]),
        (REPORT_DATE, None, [0.0, 1.0]),
    ]
    quarantined = read_json_records(tmp_path / "quarantine/pmf_updates")
    assert quarantined.pick("update_id", "reason") == [(3, "invalid_pmf"), (4, "late")]
    assert (
        Rows(merge_parameter_versions(spark, data_dir, str(tmp_path))).pick(*columns)
        == merged
    )


def test_right_truncation_estimate_is_written_as_valid_parameter_file(
    spark, make_data, tmp_path
):
    initial_counts = make.counts([100, 80, 50], report_date=days_before(21))
    data_dir = make_data(facility_counts=[*initial_counts, *make.counts([100] * 24)])
    estimate_right_truncation(spark, data_dir, str(tmp_path))
    version = Rows(
        read_parameters(spark, str(tmp_path / "right_truncation"), strict=True)
    ).one()
    assert (version["parameter"], version["start_date"]) == (
        "right_truncation",
        REPORT_DATE,
    )
    assert version["value"] == pytest.approx([0.5, 0.3, 0.2] + [0.0] * 18)
