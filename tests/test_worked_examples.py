"""Test scoring, audit and sensitivity queries against small, hand-computed examples."""

from datetime import date

import pytest
from pytest import approx

from tests import builders as make
from tests.builders import REPORT_DATE, days_before
from tests.results import run_queries

WEEKLY_PMF = make.pmf("generation_interval", [0.0] * 7 + [1.0])
NEXT_WEEK = days_before(-7)
FOUR_WEEKS_ON = days_before(-28)


def build_revised_count(
    reference_date: date, value: int | None, report_date: date
) -> dict:
    return make.count(
        (report_date - reference_date).days, value, report_date=report_date
    )


@pytest.fixture(scope="module")
def scored(spark, make_data):
    """Score draws of 10, 20 and 30 for two days with final observed counts of 25 and 35."""
    data_dir = make_data(
        task_configs=[
            make.task(quantile_width=[0.5], exclusions=make.file_ref("out.csv"))
        ],
        fit_draws=[
            make.draw(1, n, imputed_reports=[10.0 * n] * 3, obs_reports=[0.25, 2.0 * n])
            for n in (1, 2, 3)
        ],
        fit_dates=make.calendar(days_before(2), 3),
        point_exclusions=[make.point_exclusion(1)],
        facility_counts=[
            *make.counts([3, 10]),
            build_revised_count(days_before(1), 25, NEXT_WEEK),
            build_revised_count(days_before(1), None, FOUR_WEEKS_ON),
            build_revised_count(days_before(0), 5, NEXT_WEEK),
            build_revised_count(days_before(0), 35, FOUR_WEEKS_ON),
        ],
    )
    query_names = (
        "forecast_crps",
        "forecast_interval_scores",
        "observed_versus_expected",
    )
    return run_queries(spark, data_dir, *query_names)


def test_crps_uses_latest_non_null_count_from_later_reports(scored):
    half_spread = 80 / 9 / 2
    assert scored["forecast_crps"].pick("days_ahead", "truth", "n_draws", "crps") == [
        (0, 25, 3, approx(25 / 3 - half_spread)),
        (1, 35, 3, approx(15 - half_spread)),
    ]


def test_interval_coverage_includes_boundary_value(scored):
    columns = "days_ahead", "coverage", "interval_score", "mean_abs_error"
    assert scored["forecast_interval_scores"].pick(*columns) == [
        (0, 1, 10, 5),
        (1, 0, 50, 15),
    ]


def test_residual_scale_is_floored_at_one_and_excluded_counts_are_flagged(scored):
    actual = scored["observed_versus_expected"].pick(
        "observed", "expected", "residual", "excluded"
    )
    assert actual == [(3, 0.25, 2.75, False), (10, 4, 3, True)]


@pytest.fixture(scope="module")
def fitted(spark, make_data):
    """Query fits for three reports, 7 and 8 days apart. The latest has three 8-day forecast draws."""
    report_dates = {
        "t": REPORT_DATE,
        "before": days_before(7),
        "too_early": days_before(15),
    }
    forecasts = [[1.0] * 10, [3.0] * 10, [9.0] * 4 + [None] + [9.0] * 5]
    data_dir = make_data(
        task_configs=[
            make.task(task_id, report_date=report_date, output_container="rt-release")
            for task_id, report_date in report_dates.items()
        ],
        fit_draws=[
            *(
                make.draw(1, n, rt=[1.5, 0.75], imputed_reports=f)
                for n, f in enumerate(forecasts)
            ),
            make.draw(1, 1, "before", rt=[1.0, 1.0, 5.0]),
            make.draw(1, 1, "too_early", rt=[9.0]),
        ],
        fit_dates=[
            row
            for task_id in report_dates
            for row in make.calendar(days_before(2), 10, task_id)
        ],
        facility_counts=make.counts([100] * 14),
        parameter_pmfs=[WEEKLY_PMF],
    )
    query_names = "weekly_forecast_totals", "rt_revisions", "rt_model_agreement"
    return run_queries(spark, data_dir, *query_names)


def test_weekly_totals_exclude_draws_with_missing_days(fitted):
    columns = (
        "weeks_ahead",
        "week_end",
        "n_draws",
        "total_lower",
        "total_median",
        "total_upper",
    )
    expected = (1, days_before(-6), 2, approx(7.35), 14, approx(20.65))
    assert fitted["weekly_forecast_totals"].pick(*columns) == [expected]


def test_revisions_pair_reports_exactly_a_week_apart(fitted):
    columns = (
        "task_id",
        "previous_task_id",
        "n_days",
        "mean_abs_change",
        "max_abs_change",
    )
    assert fitted["rt_revisions"].pick(*columns) == [("t", "before", 2, 0.375, 0.5)]


def test_fitted_rt_is_compared_with_constant_closed_form_estimate(fitted):
    columns = "n_days", "mean_difference", "mean_abs_difference", "max_abs_difference"
    assert fitted["rt_model_agreement"].pick(*columns) == [
        approx((2, 0.125, 0.375, 0.5))
    ]


@pytest.fixture(scope="module")
def modelled(spark, make_data):
    """Model a week of 10/day, then a week of 1/day with a spike of 29. The last day is 50% reported."""
    parameters = make.parameters(right_truncation=make.file_ref("pmfs.parquet"))
    data_dir = make_data(
        task_configs=[
            make.task(parameters=parameters, exclusions=make.file_ref("out.csv")),
            make.task("nowhere", geo_value="ZZ"),
            make.task(
                "no_interval", 15, parameters=make.parameters(generation_interval=None)
            ),
        ],
        facility_counts=[
            *make.counts([10] * 7 + [1, 1, 1, 29, 1, 1, 1]),
            build_revised_count(days_before(1), 5, FOUR_WEEKS_ON),
            build_revised_count(days_before(2), 99, days_before(-27)),
            build_revised_count(days_before(0), 2, NEXT_WEEK),
        ],
        point_exclusions=[make.point_exclusion(4)] * 2,
        parameter_pmfs=[WEEKLY_PMF, make.pmf("right_truncation", [0.5, 0.5])],
    )
    query_names = "nowcast_backtest", "rt_sensitivity_sweep", "exclusion_effect_on_rt"
    return run_queries(
        spark, data_dir, *query_names, "renewal_forecast_backtest", "job_status_summary"
    )


def test_nowcasts_are_scored_against_report_exactly_four_weeks_later(modelled):
    actual = modelled["nowcast_backtest"].pick(
        "lag_days", "n_points", "raw_error", "nowcast_error"
    )
    assert actual == [(0, 1, 4, 3)]


def test_sensitivity_sweep_varies_window_and_prior(modelled):
    sweep = modelled["rt_sensitivity_sweep"]
    columns = ("days_used", "rt_mean", "rt_sd")
    assert len(sweep) == 12
    short_window = sweep.where(window_days=3, prior_sd=1)
    long_window = sweep.where(window_days=14, prior_sd=0.5)
    assert short_window.pick(*columns) == [approx((3, 5 / 31, 5**0.5 / 31))]
    assert long_window.pick(*columns) == [approx((6, 11 / 64, 11**0.5 / 64))]


def test_excluding_spike_lowers_rt_and_sets_low_count_flag(modelled):
    effect = modelled["exclusion_effect_on_rt"].where(
        low_count_with=True, low_count_without=False
    )
    assert effect.pick("n_excluded", "rt_with", "rt_without") == [
        approx((1, 32 / 85, 61 / 95))
    ]


def test_forecast_backtest_uses_previous_week_mean_as_baseline(modelled):
    columns = "days_ahead", "n_scored", "bias", "forecast_error", "baseline_error"
    expected = 1, 1, 32 / 85 - 2, 2 - 32 / 85, 2 - 7 / 6
    assert modelled["renewal_forecast_backtest"].pick(*columns) == [approx(expected)]


def test_job_summary_counts_tasks_by_status(modelled):
    actual = modelled["job_status_summary"].pick(
        "status", "n_tasks", "n_incomplete", "n_low_count"
    )
    assert actual == [
        ("Missing_GI", 1, 1, 0),
        ("empty_return", 1, 0, 0),
        ("ready", 1, 0, 1),
    ]


@pytest.fixture(scope="module")
def audited(spark, make_data):
    delays = [
        ([0.5, 0.5 + 5e-11], 40, 30),
        ([0.5, 0.5 + 2e-10], 30, 20),
        ([], 15, None),
    ]
    delays += [([-0.5, 1.5], 10, None), (None, 25, 25)]
    data_dir = make_data(
        task_configs=[make.task()],
        parameter_pmfs=[
            make.pmf("generation_interval", [0.2, 0.2, 0.6], end_date=days_before(-1)),
            make.pmf("generation_interval", [1.0], start_date=days_before(-1)),
            *(
                make.pmf(
                    "delay",
                    value,
                    start_date=days_before(start),
                    end_date=end and days_before(end),
                )
                for value, start, end in delays
            ),
        ],
    )
    query_names = (
        "pmf_validity_audit",
        "parameter_history_audit",
        "superseded_parameter_tasks",
    )
    return run_queries(
        spark, data_dir, *query_names, "left_truncate_generation_intervals"
    )


def test_pmf_validation_accepts_sum_within_tolerance(audited):
    delays = audited["pmf_validity_audit"].where(parameter="delay")
    assert delays.pick("start_date", "n_elements", "status", "mean_days") == [
        (days_before(40), 2, "ok", approx(0.5)),
        (days_before(30), 2, "invalid_pmf", None),
        (days_before(25), 0, "not_a_pmf", None),
        (days_before(15), 0, "not_a_pmf", None),
        (days_before(10), 2, "invalid_pmf", None),
    ]


def test_contiguous_versions_are_not_flagged_as_gap_or_overlap(audited):
    actual = audited["parameter_history_audit"].pick("from_date", "to_date", "issue")
    assert actual == [
        (days_before(20), days_before(15), "gap"),
        (days_before(10), None, "overlap"),
    ]


def test_superseded_pmf_distance_uses_zero_padding(audited):
    actual = audited["superseded_parameter_tasks"].pick(
        "current_start_date", "distance"
    )
    assert actual == [(days_before(-1), approx(0.8))]


def test_left_truncation_renormalizes_pmf_unless_no_mass_remains(audited):
    actual = audited["left_truncate_generation_intervals"].pick("removed_mass", "pmf")
    assert actual == [(0.2, approx([0, 0.25, 0.75])), (1, None)]


@pytest.fixture(scope="module")
def paperwork(spark, make_data):
    def build_step(
        chain: int, iteration: int, accept_stat: float | None, depth: int, **overrides
    ) -> dict:
        key_fields = {
            "task_id": "t",
            "chain": chain,
            "warmup": False,
            "iteration": iteration,
        }
        return (
            key_fields
            | {"accept_stat": accept_stat, "treedepth": depth, "divergent": False}
            | overrides
        )

    decisions = [
        make.review_row("AA", "Drop Point(s)", "20260101|2026-01-02"),
        make.review_row("BB", "Exclude State (Data) for now"),
        make.review_row("CC", "Exclude State"),
    ]
    shared_file_ref = {"path": "pmfs.parquet", "blob_storage_container": "site"}
    data_dir = make_data(
        review_sheets=[
            *make.review_sheet(decisions),
            *make.review_sheet([], "Rt_Review_COVID"),
            *make.review_sheet([decisions[0][:10]], workbook="narrow"),
        ],
        task_configs=[
            make.task(parameters=make.all_parameters()),
            make.task("u", data=shared_file_ref),
        ],
        sampler_steps=[
            *(build_step(1, n, 0.5, 10 if n == 0 else 9) for n in range(20)),
            build_step(1, 1, 0.0, 10, warmup=True, divergent=True),
            *(build_step(2, n, 0.5, 10 if n == 0 else 9) for n in range(19)),
            build_step(1, 1, None, 99, task_id="unknown"),
        ],
    )
    query_names = (
        "review_sheet_checks",
        "review_rule_disagreements",
        "resolve_input_paths",
    )
    return run_queries(spark, data_dir, *query_names, "stream_sampler_health")


def test_rejects_workbook_with_too_few_columns(paperwork):
    checks = paperwork["review_sheet_checks"]
    actual = checks.where(workbook="book", workbook_status="ok").pick(
        "status", "n_states"
    )
    assert actual == [("empty", 0), ("missing", 0), ("ok", 3)]
    assert checks.one(status="too_few_columns")["workbook_status"] == "rejected"


def test_review_rules_disagree_on_date_format_and_decision_text(paperwork):
    assert paperwork["review_rule_disagreements"].pick(
        "state", "reference_date", "only_in"
    ) == [
        ("AA", None, "by_decision"),
        ("AA", date(2026, 1, 2), "by_dates"),
        ("BB", None, "by_decision"),
    ]


def test_input_paths_are_deduplicated_per_container_with_all_roles(paperwork):
    roles = ["delay_interval", "generation_interval", "right_truncation"]
    assert paperwork["resolve_input_paths"].pick(
        "container", "local_path", "roles", "n_tasks"
    ) == [
        ("", "/input/counts.parquet", ["data"], 1),
        ("", "/input/pmfs.parquet", roles, 2),
        ("site", "/input/pmfs.parquet", ["data"], 1),
    ]


def test_sampler_alerts_when_max_treedepth_rate_exceeds_five_percent(paperwork):
    columns = (
        "task_id",
        "chain",
        "n_warmup",
        "mean_accept_stat",
        "p_max_treedepth",
        "alert",
    )
    assert paperwork["stream_sampler_health"].pick(*columns) == [
        ("t", 1, 1, 0.5, 0.05, False),
        ("t", 2, 0, 0.5, approx(1 / 19), True),
        ("unknown", 1, 0, None, None, False),
    ]
