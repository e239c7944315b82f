"""Tests for generating exclusion files from review workbooks."""

from pathlib import Path

import pytest

from epitide.errors import OutputExists, UnreadableInput
from epitide.jobs.review import (
    review_exclusions_by_dates,
    review_exclusions_by_decision,
    read_point_exclusions,
)
from epitide.sources.outputs import OutputFolder
from tests import builders as make
from tests.builders import REPORT_DATE, days_before
from tests.results import Rows, get_file_mtimes, read_json_records

QUIET_REPORT = days_before(7)
REJECTED_REPORT = days_before(14)


@pytest.fixture(scope="module")
def data_dir(make_data):
    decisions = [
        make.review_row("BB", "Drop Point(s)", "20260103|\u00a020260102\t|2026-01-01"),
        make.review_row("AA", "Keep", "20260104"),
        make.review_row("DD", "Exclude State (Data)"),
        make.review_row("CC", "Exclude State, probably"),
    ]
    truncated_rows = [make.review_row("AA", "Drop Point(s)", "20251220")[:10]]
    return make_data(
        review_sheets=[
            *make.review_sheet(decisions),
            *make.review_sheet(
                [make.review_row("AA", "Keep")],
                workbook="quiet",
                report_date=QUIET_REPORT,
            ),
            *make.review_sheet(
                truncated_rows, workbook="narrow", report_date=REJECTED_REPORT
            ),
        ]
    )


def read_lines(path: Path) -> list[str]:
    return path.read_text().splitlines()


def test_writes_exclusion_files_by_decision(spark, data_dir, tmp_path):
    review_exclusions_by_decision(spark, data_dir, str(tmp_path))
    assert read_lines(tmp_path / f"outliers-v2/{REPORT_DATE}.csv") == [
        "reference_date,report_date,state,disease",
        ",2026-01-07,BB,RSV",
        "2026-01-02,2026-01-07,BB,RSV",
        "2026-01-03,2026-01-07,BB,RSV",
    ]
    assert read_lines(
        tmp_path / f"state_exclusions/{REPORT_DATE}_state_exclusions.csv"
    ) == [
        "state_abb,pathogen,type",
        "CC,RSV,",
        "DD,RSV,Data",
    ]
    assert sorted(get_file_mtimes(tmp_path / "outliers-v2")) == [
        f"{QUIET_REPORT}.csv",
        f"{REPORT_DATE}.csv",
    ]
    log = read_json_records(tmp_path / "logs/review_sheets")
    assert log.where(severity="error").pick("workbook", "status") == [
        ("narrow", "too_few_columns")
    ]
    assert (
        log.where(workbook="book").pick("status", "severity")
        == [("missing", "warning")] * 2
    )


def test_replacing_existing_files_requires_overwrite(spark, data_dir, tmp_path):
    edited_file = tmp_path / f"outliers-v2/{REPORT_DATE}.csv"
    edited_file.parent.mkdir()
    edited_file.write_text("edited")
    with pytest.raises(OutputExists):
        review_exclusions_by_decision(spark, data_dir, str(tmp_path))
    assert len(get_file_mtimes(tmp_path)) == 1 and read_lines(edited_file) == ["edited"]
    review_exclusions_by_decision(spark, data_dir, str(tmp_path), overwrite=True)
    assert len(read_lines(edited_file)) == 4


def test_writes_exclusion_files_by_dates(spark, data_dir, tmp_path):
    exclusions = Rows(review_exclusions_by_dates(spark, data_dir, str(tmp_path)))
    assert exclusions.where(kind="point").pick("state") == ["AA", "BB", "BB", "BB"]
    assert exclusions.where(kind="state").pick("state", "type") == [("DD", "Data")]
    assert list(get_file_mtimes(tmp_path / "outliers-v2")) == [f"{REPORT_DATE}.csv"]
    assert read_lines(tmp_path / f"outliers-legacy/{REPORT_DATE}.csv")[:2] == [
        "reference_date,report_date,geo_value,pathogen",
        "2026-01-04,2026-01-07,aa,rsv",
    ]


def test_rerun_removes_withdrawn_point_exclusions(spark, data_dir, make_data, tmp_path):
    review_exclusions_by_dates(spark, data_dir, str(tmp_path))
    out = OutputFolder(spark, str(tmp_path))
    assert read_point_exclusions(out).count() == 4
    revised_data_dir = make_data(
        review_sheets=make.review_sheet([make.review_row("AA", "Keep")])
    )
    assert review_exclusions_by_dates(spark, revised_data_dir, out.root).isEmpty()
    assert len(read_lines(tmp_path / f"outliers-v2/{REPORT_DATE}.csv")) == 1
    assert read_point_exclusions(out).isEmpty()


def test_reads_manually_edited_files_and_rejects_malformed_ones(
    spark, data_dir, tmp_path
):
    review_exclusions_by_decision(spark, data_dir, str(tmp_path))
    out = OutputFolder(spark, str(tmp_path))
    for report_date in (REPORT_DATE, QUIET_REPORT):
        with (tmp_path / f"outliers-v2/{report_date}.csv").open("a") as file:
            file.write(f"{days_before(1, report_date)},{report_date},ZZ,RSV\r\n")
    added_rows = Rows(read_point_exclusions(out)).where(state="ZZ")
    assert added_rows.pick("report_date") == [QUIET_REPORT, REPORT_DATE]
    # Simulate a manual edit that breaks the file's schema.
    (tmp_path / f"outliers-v2/{REPORT_DATE}.csv").write_text("state\nZZ\n")
    with pytest.raises(UnreadableInput, match=str(REPORT_DATE)):
        read_point_exclusions(out)
