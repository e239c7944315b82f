"""Tests that trained models outperform their baselines on held-out reports without data leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import count

from epitide.jobs.learning import learn_count_backfill, learn_review_triage
from epitide.sources.scratch import materialize_with_metrics
from tests import builders as make
from tests.awkward import generate_edge_case_tables
from tests.builders import days_before
from tests.results import Rows, read_json_records, collect_concurrently

EXAMPLE_KEY_COLUMNS = "facility_id", "disease", "reference_date"


def build_reviewed_reports(
    latest_decisions: str, earlier_decisions: str = "Drop Point(s)"
) -> dict:
    """Build four reports with spikes in even-numbered locations, plus their review decisions."""
    counts, sheets = [], []
    for weeks_ago in range(4):
        report_date = days_before(7 * weeks_ago)
        decisions = []
        for location in range(6):
            spike = [300 if location % 2 == 0 else 50]
            values = [50 + location] * 9 + spike + [50] * 4
            counts += make.counts(
                values, geo_value=f"P{location}", report_date=report_date
            )
            spike_decision = latest_decisions if weeks_ago < 2 else earlier_decisions
            decisions.append(
                make.review_row(
                    f"P{location}", "Keep" if location % 2 else spike_decision
                )
            )
        sheets += make.review_sheet(
            decisions, workbook=str(report_date), report_date=report_date
        )
    return {"facility_counts": counts, "review_sheets": sheets}


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("learning")


@pytest.fixture(scope="module")
def results(spark, large_sample_dir, awkward_dir, make_data, output_dir):
    modified_future_dir = make_data(
        facility_counts=[
            row | {"value": 77} if row["report_date"] > days_before(14) else row
            for row in generate_edge_case_tables(seed=1)["facility_counts"]
        ]
    )
    dropped_dir, kept_dir = (
        make_data(**build_reviewed_reports(decision))
        for decision in ("Drop Point(s)", "Keep")
    )
    no_prior_drops_dir = make_data(
        **build_reviewed_reports("Drop Point(s)", earlier_decisions="Keep")
    )
    return collect_concurrently(
        backfill=lambda: learn_count_backfill(spark, large_sample_dir, str(output_dir)),
        triage=lambda: learn_review_triage(spark, large_sample_dir, str(output_dir)),
        awkward=lambda: learn_count_backfill(spark, awkward_dir),
        other_future=lambda: learn_count_backfill(spark, modified_future_dir),
        dropped=lambda: learn_review_triage(spark, dropped_dir),
        kept=lambda: learn_review_triage(spark, kept_dir),
        never_before=lambda: learn_review_triage(spark, no_prior_drops_dir),
    )


def test_backfill_outperforms_unadjusted_counts(results, output_dir):
    rows = np.array(
        results["backfill"].pick("later_count", "first_count", "predicted"), float
    )
    revised, initial, predicted = rows[~np.isnan(rows[:, 0])].T
    model_mse = np.mean((predicted - revised) ** 2)
    baseline_mse = np.mean((initial - revised) ** 2)
    assert len(revised) > 1000 and model_mse < 0.9 * baseline_mse
    metrics = read_json_records(output_dir / "logs/count_backfill").one()
    assert (metrics["model_mse"], metrics["baseline_mse"]) == pytest.approx(
        (model_mse, baseline_mse)
    )


def test_later_reports_do_not_influence_backfill_predictions(results):
    original, modified = (
        results[name].pick(*EXAMPLE_KEY_COLUMNS, "predicted")
        for name in ("awkward", "other_future")
    )
    assert [row[-1] for row in original] == pytest.approx([row[-1] for row in modified])
    assert original and all(0 <= row[-1] < np.inf for row in original)
    assert results["awkward"].pick("later_count") != results["other_future"].pick(
        "later_count"
    )


def test_triage_ranks_dropped_series_first(results, output_dir):
    dropped_scores, kept_scores = (
        results["triage"].where(dropped=flag).pick("score") for flag in (True, False)
    )
    roc_auc = np.mean(np.sign(np.subtract.outer(dropped_scores, kept_scores)) + 1) / 2
    assert min(len(dropped_scores), len(kept_scores)) >= 30 and roc_auc >= 0.7
    assert read_json_records(output_dir / "logs/review_triage").one()[
        "roc_auc"
    ] == pytest.approx(roc_auc)


def test_held_out_decisions_do_not_influence_triage_scores(results):
    assert set(results["dropped"].pick("report_date")) == {
        days_before(0),
        days_before(7),
    }
    scores = results["dropped"].curve("score", by="geo_value")
    assert scores == pytest.approx(results["kept"].curve("score", by="geo_value"))
    assert all((row["score"] > 0.5) == row["dropped"] for row in results["dropped"])


def test_triage_scores_are_constant_without_positive_training_labels(results):
    assert len(set(results["never_before"].pick("score"))) == 1


def test_triage_runs_in_session_with_observed_metrics(spark, make_data):
    materialize_with_metrics(spark.range(1), n_rows=count("*"))
    scored = Rows(
        learn_review_triage(spark, make_data(**build_reviewed_reports("Drop Point(s)")))
    )
    assert len(scored) == 12 and all(
        (row["score"] > 0.5) == row["dropped"] for row in scored
    )
