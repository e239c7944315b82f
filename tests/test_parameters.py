"""Tests for PMF lookup, validation and formatting, and the resulting task status."""

import math
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from epitide.errors import InvalidPmf
from epitide.sources.tables import read_parameters
from tests import builders as make
from tests.builders import REPORT_DATE, days_before
from tests.results import run_queries

OLD, NEW = [0.0, 1.0], [0.0, 0.5, 0.5]

# Case -> (stored generation interval versions, expected status and PMF as of the report date).
LOOKUP_CASES = {
    "replaced today": (
        [(OLD, {"end_date": REPORT_DATE}), (NEW, {"start_date": REPORT_DATE})],
        "ok",
        NEW,
    ),
    "replaced later": (
        [(OLD, {"end_date": days_before(-1)}), (NEW, {"start_date": days_before(-1)})],
        "ok",
        OLD,
    ),
    "not yet in force": (
        [(NEW, {"start_date": days_before(-1)})],
        "not_one_row_returned",
        None,
    ),
    "stored twice": ([(NEW, {}), (NEW, {})], "not_one_row_returned", None),
    "only for a place": ([(NEW, {"geo_value": "AA"})], "not_one_row_returned", None),
    "null": ([(None, {})], "not_a_pmf", None),
    "empty": ([([], {})], "not_a_pmf", None),
    "negative": ([([-0.5, 0.75, 0.75], {})], "invalid_pmf", None),
    "not a number": ([([math.nan, 1.0], {})], "invalid_pmf", None),
    "short of one": ([([0.5, 0.5 - 1e-9], {})], "invalid_pmf", None),
}

# Status -> the config overrides that trigger it, in the order a run checks for each error.
ERROR_CASES = {
    "unknown_disease": {"disease": "measles"},
    "empty_return": {"geo_value": "ZZ"},
    "file_not_found": {"exclusions": make.file_ref("absent.csv")},
    "Missing_GI": {
        "parameters": make.parameters(generation_interval=None, as_of_date="soon")
    },
    "wrapped_error": {"parameters": make.parameters(as_of_date="soon")},
    "missing_sampler_keys": {"sampler_opts": make.sampler_options(cores=None)},
    "failing_fit": {"priors": {"rt": {"mean": 1.0, "sd": math.nan}}},
    "ready": {},
}


@pytest.fixture(scope="module")
def results(spark, make_data):
    pmfs = [
        make.pmf("generation_interval", value, disease=case, **overrides)
        for case, (versions, *_) in LOOKUP_CASES.items()
        for value, overrides in versions
    ]
    pmfs += [
        make.pmf("generation_interval", [0.25, 0.75]),
        make.pmf("delay", [0.5, 0.5]),
        make.pmf("right_truncation", [1.0], start_date=date(2026, 1, 1)),
        make.pmf("right_truncation", [0.9, 0.1], reference_date=days_before(30)),
        make.pmf("right_truncation", [0.5, 0.25, 0.25], reference_date=REPORT_DATE),
        make.pmf("right_truncation", [0.1, 0.9], reference_date=days_before(-1)),
    ]
    tasks = [make.task(case, disease=case) for case in LOOKUP_CASES]
    late_evening_params = make.all_parameters(as_of_date=f"{REPORT_DATE}T23:00-08:00")
    tasks.append(make.task("full", parameters=late_evening_params))
    cumulative_overrides = {}
    for status, error_overrides in reversed(ERROR_CASES.items()):
        cumulative_overrides |= error_overrides
        tasks.append(make.task(status, **cumulative_overrides))
    counts = make.counts([4, 5])
    data_dir = make_data(
        task_configs=tasks, parameter_pmfs=pmfs, facility_counts=counts
    )
    query_names = "parameter_lookup", "task_status", "model_input_pmfs", "task_warnings"
    return run_queries(spark, data_dir, *query_names)


@pytest.mark.parametrize("case", LOOKUP_CASES)
def test_lookup_returns_expected_status_and_pmf(results, case):
    row = results["parameter_lookup"].one(task_id=case, parameter="generation_interval")
    assert (row["status"], row["pmf"]) == LOOKUP_CASES[case][1:]


def test_right_truncation_uses_latest_estimate_as_of_report_date(results):
    row = results["parameter_lookup"].one(task_id="full", parameter="right_truncation")
    assert (row["reference_date"], row["pmf"]) == (REPORT_DATE, [0.5, 0.25, 0.25])


@pytest.mark.parametrize("status", ERROR_CASES)
def test_task_with_multiple_errors_reports_first_error(results, status):
    row = results["task_status"].one(task_id=status)
    expected_parameter = "generation_interval" if status == "wrapped_error" else None
    assert (row["status"], row["failed_parameter"]) == (status, expected_parameter)


def test_model_input_pmfs_are_padded_and_truncated_but_not_renormalized(results):
    full, minimal = (
        results["model_input_pmfs"].one(task_id=name) for name in ("full", "ready")
    )
    assert full["generation_interval"] == [0, 0.25, 0.75]
    assert (full["delay"], full["right_truncation"]) == ([0.5, 0.5], [0.5, 0.25])
    assert (minimal["delay"], minimal["right_truncation"]) == ([1.0], None)


def test_each_input_correction_emits_warning(results):
    warnings = results["task_warnings"].where(task_id="full", severity="warning")
    expected = ["gi_first_not_zero", "incomplete_return", "right_trunc_too_long"]
    assert warnings.pick("finding") == expected
    assert str(days_before(3)) in warnings.one(finding="incomplete_return")["detail"]


def test_pmf_file_with_string_values_is_rejected(spark, make_data):
    data_dir = make_data(task_configs=[make.task()])
    path = Path(data_dir, "parameter_pmfs.parquet")
    table = make.arrow_table("parameter_pmfs", [make.pmf("generation_interval", None)])
    pq.write_table(table.drop("value").append_column("value", pa.array(["0, 1"])), path)
    lookups = run_queries(spark, data_dir, "parameter_lookup")["parameter_lookup"]
    assert lookups.one(parameter="generation_interval")["status"] == "not_a_pmf"
    with pytest.raises(InvalidPmf):
        read_parameters(spark, str(path), strict=True)
