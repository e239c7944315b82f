"""Tests for case series, completeness, point exclusions and the low-count rule against hand-computed values."""

import pytest

from tests import builders as make
from tests.builders import days_before
from tests.results import run_queries

OUTLIER_FILE_REF = make.file_ref("out.csv")

# Case name -> (daily counts, expected low-count flag at a threshold of 10 per week).
LOW_COUNT_CASES = {
    "plenty": ([5] * 14, False),
    "exactly enough": ([10, 0, 0, 0, 0, 0, 0] * 2, False),
    "last week low": ([5] * 7 + [1] * 7, True),
    "week before low": ([1] * 7 + [5] * 7, True),
    "one week only": ([5] * 7, True),
    "nulls count nothing": ([5] * 7 + [9] + [None] * 6, True),
}


@pytest.fixture(scope="module")
def results(spark, make_data):
    counts = [
        make.count(1, 3),
        make.count(1, 3),
        make.count(1, -1, facility_id=2),
        make.count(1, 500, metric="count_admissions"),
        make.count(2, None),
        make.count(4, 7),
        make.count(1, 20, geo_value=None),
        make.count(1, 100, geo_value="US"),
        make.count(1, 8, disease="COVID-19/Omicron"),
        make.count(1, 900, disease="COVID-19"),
    ]
    tasks = [
        make.task("state", days=4, exclusions=OUTLIER_FILE_REF),
        make.task("unreviewed", days=4),
        make.task("nation", days=1, geo_value="US", exclusions=OUTLIER_FILE_REF),
        make.task("reversed", days=-3),
    ]
    for case, (values, _) in LOW_COUNT_CASES.items():
        counts += make.counts(values, geo_value=case, disease="test")
        tasks.append(make.task(case, geo_value=case, disease="test"))
    exclusions = [
        make.point_exclusion(1),
        make.point_exclusion(1),
        make.point_exclusion(3),
        make.point_exclusion(4, path="other.csv"),
    ]
    return run_queries(
        spark,
        make_data(
            facility_counts=counts, task_configs=tasks, point_exclusions=exclusions
        ),
        "state_case_series",
        "national_case_series",
        "task_completeness",
        "apply_point_exclusions",
        "exclusion_audit",
        "low_case_count_flag",
        "national_reconciliation",
    )


def test_state_series_sums_duplicates_and_negatives_and_distinguishes_null_from_missing(
    results,
):
    series = results["state_case_series"].where(disease="RSV")
    assert series.pick("reference_date", "confirm") == [
        (days_before(4), 7),
        (days_before(2), None),
        (days_before(1), 5),
    ]


def test_covid_series_reads_only_source_feed_label(results):
    assert results["state_case_series"].where(disease="COVID-19").pick("confirm") == [8]
    assert not results["state_case_series"].where(disease="COVID-19/Omicron")


def test_national_series_includes_facilities_with_null_geo_value(results):
    row = results["national_case_series"].one(
        disease="RSV", reference_date=days_before(1)
    )
    assert (row["geo_value"], row["confirm"]) == ("US", 125)


def test_completeness_treats_null_count_as_observed_and_absent_day_as_missing(results):
    columns = "expected_days", "observed_days", "missing_dates", "status"
    completeness = results["task_completeness"]
    assert completeness.where(task_id="state").pick(*columns) == [
        (4, 3, [days_before(3)], "incomplete_return")
    ]
    assert completeness.where(task_id="nation").pick(*columns) == [
        (1, 1, [], "complete")
    ]
    assert completeness.where(task_id="reversed").pick(*columns) == [
        (0, 0, [], "empty_return")
    ]


def test_exclusion_nulls_count_only_for_tasks_referencing_its_file(results):
    series = results["apply_point_exclusions"]
    assert series.where(task_id="state").curve("confirm") == [7, None, None]
    assert series.where(task_id="state").curve("excluded") == [False, False, True]
    assert series.where(task_id="unreviewed").curve("confirm") == [7, None, 5]


def test_state_level_point_exclusion_does_not_affect_national_total(results):
    assert results["apply_point_exclusions"].one(task_id="nation")["confirm"] == 125
    breakdown = results["national_reconciliation"].where(
        disease="RSV", reference_date=days_before(1)
    )
    assert breakdown.pick("kept_visits", "excluded_visits", "unplaced_visits") == [
        (0, 5, 120)
    ]


def test_audit_distinguishes_applied_from_unmatched_exclusions(results):
    audit = results["exclusion_audit"].where(task_id="state")
    columns = "n_listed", "n_applied", "n_unmatched", "n_null", "visits_removed"
    assert audit.pick(*columns) == [(2, 1, 1, 2, 5)]


@pytest.mark.parametrize("case", LOW_COUNT_CASES)
def test_low_count_flag(results, case):
    _, expected = LOW_COUNT_CASES[case]
    assert (
        results["low_case_count_flag"].one(task_id=case)["low_case_count"] is expected
    )
