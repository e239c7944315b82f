"""Tests for the closed-form transmission model against hand-computed values, and for its random draws."""

import math

import numpy as np
import pytest

from tests import builders as make
from tests.builders import days_before
from tests.results import run_queries

LARGE_DRAW_COUNT = 1500
DRAW_QUERIES = ["rt_posterior_draws", "predictive_case_draws"]

COUNTS = [
    *make.counts([100] * 12 + [75, 50]),
    *make.counts([2**day for day in range(14)], geo_value="BB"),
    *make.counts([0] * 14, geo_value="CC"),
]
TABLES = {
    "point_exclusions": [make.point_exclusion(5)],
    "parameter_pmfs": [
        make.pmf("generation_interval", [0.0, 0.5, 0.5]),
        make.pmf("delay", [0.0, 0.5, 0.5]),
        make.pmf("right_truncation", [0.5, 0.25, 0.25]),
    ],
}
TASKS = [
    make.task("doubling", geo_value="BB"),
    make.task("twin", geo_value="BB"),
    make.task("silent", geo_value="CC"),
    make.task("short", days=7),
    make.task(
        "flat",
        parameters=make.all_parameters(),
        exclusions=make.file_ref("out.csv"),
        sampler_opts=make.sampler_options(iter_sampling=LARGE_DRAW_COUNT),
    ),
]


@pytest.fixture(scope="module")
def results(spark, make_data):
    return run_queries(
        spark,
        make_data(facility_counts=COUNTS, task_configs=TASKS, **TABLES),
        *DRAW_QUERIES,
        "rt_credible_intervals",
        "rt_window_estimate",
        "infection_pressure",
        "smoothed_growth_rate",
        "renewal_forecast",
    )


def test_nowcast_corrects_truncation_and_gap_does_not_lower_infection_pressure(results):
    rows = results["infection_pressure"].where(task_id="flat")
    assert rows.curve("nowcast") == [100] * 9 + [None] + [100] * 4
    assert rows.curve("pressure") == [None] + [100] * 13
    assert rows.curve("weight")[-4:] == [0.5, 0.5, 1, 1]


def test_constant_series_has_rt_of_one_and_is_backdated_by_mean_delay(results):
    estimates = results["rt_window_estimate"].where(task_id="flat")
    assert estimates.curve("rt_mean") == pytest.approx([1.0] * 7)
    latest = estimates.one(reference_date=days_before(1))
    assert (latest["infection_date"], latest["days_used"]) == (days_before(3), 6)


def test_doubling_series_has_expected_rt_growth_rate_and_forecast(results):
    cases = sum(2**day for day in range(7, 14))
    expected_rt = (25 + cases) / (25 + cases * (0.5 / 2 + 0.5 / 4))
    estimates = results["rt_window_estimate"].where(task_id="doubling")
    assert estimates.curve("rt_mean")[-1] == pytest.approx(expected_rt)
    growth_rates = (
        results["smoothed_growth_rate"].where(task_id="doubling").curve("growth_rate")
    )
    assert growth_rates[0] is None and growth_rates[7:] == pytest.approx(
        [math.log(2)] * 7
    )
    expected_cases = [2**12, 2**13]
    for _ in range(3):
        expected_cases.append(
            expected_rt * (expected_cases[-1] + expected_cases[-2]) / 2
        )
    forecast = results["renewal_forecast"].where(task_id="doubling")
    assert forecast.curve("expected_cases") == pytest.approx(expected_cases[2:])


def test_posterior_equals_prior_with_zero_cases(results):
    latest = results["rt_window_estimate"].one(
        task_id="silent", reference_date=days_before(1)
    )
    assert (latest["rt_mean"], latest["rt_sd"]) == pytest.approx((1.0, 0.2))
    assert set(
        results["predictive_case_draws"].where(task_id="silent").pick("value")
    ) == {0}


def test_one_week_window_produces_no_estimate_or_forecast(results):
    for name in ("rt_window_estimate", "renewal_forecast", "rt_posterior_draws"):
        assert not results[name].where(task_id="short")
    assert len(results["predictive_case_draws"].where(task_id="short", _draw=1)) == 7


def test_rt_draws_match_credible_interval_coverage(results):
    draws = np.array(results["rt_posterior_draws"].where(task_id="flat").curve("value"))
    draws = draws.reshape(7, LARGE_DRAW_COUNT).T
    intervals = results["rt_credible_intervals"].where(task_id="flat", width=0.95)
    tolerance = 2 / math.sqrt(draws.size)
    for column, quantile in {
        "rt_lower": 0.025,
        "rt_median": 0.5,
        "rt_upper": 0.975,
    }.items():
        assert np.mean(draws < intervals.curve(column)) == pytest.approx(
            quantile, abs=tolerance
        )
    assert np.mean(draws > 1) == pytest.approx(
        np.mean(intervals.pick("p_growing")), abs=tolerance
    )
    assert len(np.unique(draws)) == draws.size


def test_case_draws_are_poisson_and_numbered_consecutively_across_blocks(results):
    draws = results["predictive_case_draws"].where(task_id="flat")
    assert draws.where(reference_date=days_before(-2)).pick("_draw") == list(
        range(1, LARGE_DRAW_COUNT + 1)
    )
    expected, sampled = np.array(draws.pick("expected", "value")).T
    z = (sampled - expected) / np.sqrt(expected)
    assert len(z) == 17 * LARGE_DRAW_COUNT and np.all(sampled % 1 == 0)
    assert (z.mean(), z.var()) == pytest.approx((0, 1), abs=5 / math.sqrt(len(z)))


def test_draws_are_deterministic_per_task_and_independent_of_other_tasks(
    spark, make_data, results
):
    data_dir = make_data(facility_counts=COUNTS[::-1], task_configs=TASKS[:1], **TABLES)
    columns = "reference_date", "_draw", "value"
    for name, single_task_draws in run_queries(spark, data_dir, *DRAW_QUERIES).items():
        assert single_task_draws.pick(*columns) == results[name].where(
            task_id="doubling"
        ).pick(*columns)
        assert single_task_draws.pick(*columns) != results[name].where(
            task_id="twin"
        ).pick(*columns)
