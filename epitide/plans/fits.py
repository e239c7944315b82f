"""Queries on a sampler's fits: draws, summaries, diagnostics and scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from epitide.operators import diagnostics, draws, estimates, posterior, scoring
from epitide.operators.series import build_all_series
from epitide.plans.inputs import (
    load_current_estimates,
    load_fitted_tasks,
    load_reviewed_tasks,
)
from epitide.sources.scratch import materialize_with_metrics
from epitide.sources.tables import Tables


def gather_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the draws in long format, with public names, draw numbers and calendar dates."""
    tables = Tables(spark, data_dir)
    return draws.unpivot_draws(
        tables.fit_draws, draws.build_block_index(tables.fit_draws, tables.fit_dates)
    )


def _load_index_and_observations(
    tables: Tables,
) -> tuple[posterior.MaterializedIndex, DataFrame]:
    """Load the draw index and observations for the registered tasks that have draws."""
    index = posterior.materialize_index(
        tables.task_configs, tables.fit_draws, tables.fit_dates
    )
    fitted_configs = tables.task_configs.join(index.blocks, "task_id", "left_semi")
    tasks = load_reviewed_tasks(tables, fitted_configs, index.reports)
    return index, posterior.get_fitted_observations(tasks, index.blocks)


def posterior_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard samples table: all draws plus the observations used in the fit."""
    tables = Tables(spark, data_dir)
    index, observed = _load_index_and_observations(tables)
    return posterior.build_samples(tables.fit_draws, index.blocks, observed)


def posterior_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard summaries table: exact medians and intervals plus the observations."""
    tables = Tables(spark, data_dir)
    index, observed = _load_index_and_observations(tables)
    chunks = posterior.build_chunks_from_index(tables.fit_draws, index.blocks)
    return posterior.build_summaries(chunks, observed, index.volume.largest).drop(
        "job_id"
    )


def approx_posterior_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians and 95% intervals for all fits in one pass, with a small rank error."""
    return draws.compute_approx_summaries(Tables(spark, data_dir).fit_draws)


def sample_posterior_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 complete draws per fit for plotting and other lightweight uses."""
    return draws.thin_draws(Tables(spark, data_dir).fit_draws)


def sampler_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fit's acceptance rate, divergences and tree-depth saturation after warm-up."""
    tables = Tables(spark, data_dir)
    return diagnostics.sampler_measures(tables.sampler_steps, tables.task_configs)


def split_rhat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the split R-hat convergence diagnostic per fit, quantity and day."""
    return diagnostics.split_rhat(Tables(spark, data_dir).fit_draws)


def fit_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard diagnostics table: eight checks per fitted task."""
    tables = Tables(spark, data_dir)
    fitted_configs, metrics = materialize_with_metrics(
        draws.count_draws(tables.fit_draws).join(tables.task_configs, "task_id"),
        largest=F.max("n_draws"),
        reports=collect_set("report_date"),
    )
    chunks = draws.strips(tables.fit_draws.join(fitted_configs, "task_id", "left_semi"))
    rhat = diagnostics.split_rhat_of(chunks, metrics["largest"] or 0)
    tasks = load_reviewed_tasks(tables, fitted_configs, metrics["reports"])
    return diagnostics.fit_diagnostics(tasks, rhat, tables.sampler_steps)


def observed_versus_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's reported visits with the fit's expected reported visits."""
    tables = Tables(spark, data_dir)
    tasks = load_fitted_tasks(tables, tables.fit_draws)
    return posterior.observed_versus_expected(tasks, tables.fit_draws, tables.fit_dates)


def weekly_forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted weekly visits, with intervals that account for dependence between days."""
    tables = Tables(spark, data_dir)
    return posterior.compute_weekly_totals(
        tables.task_configs, tables.fit_draws, tables.fit_dates
    )


def rt_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each series' Rt history since the previous week's estimate."""
    return estimates.compute_week_on_week_changes(
        load_current_estimates(Tables(spark, data_dir))
    )


def forecast_interval_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score predictive intervals against later reports, by model and days ahead."""
    tables = Tables(spark, data_dir)
    series = build_all_series(tables.facility_counts)
    return scoring.compute_interval_scores(
        tables.task_configs, tables.fit_draws, tables.fit_dates, series
    )


def forecast_crps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CRPS of each day's predictive distribution against later reports."""
    tables = Tables(spark, data_dir)
    series = build_all_series(tables.facility_counts)
    return scoring.compute_crps(
        tables.task_configs, tables.fit_draws, tables.fit_dates, series
    )
