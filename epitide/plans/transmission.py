"""Queries that model every ready task: nowcasts, growth, Rt, forecasts and infections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, lit, when

from epitide.functions.arrays import total
from epitide.functions.curves import explode_by_day
from epitide.models import (
    deconvolution,
    nowcast,
    weekday_trend,
    window_draws,
    window_rt,
)
from epitide.operators.draws import (
    PREDICTED_NOWCAST,
    RT,
    explode_draws,
    collect_draw_counts,
)
from epitide.operators.facilities import series_for, with_min_days
from epitide.operators.requests import production_tasks
from epitide.operators.scoring import (
    compute_forecast_errors,
    compute_nowcast_errors,
    compare_rt_estimates,
)
from epitide.operators.series import filter_to_task_reports
from epitide.operators.tasks import prepare_tasks, with_model_inputs
from epitide.plans.inputs import (
    load_runnable_tasks,
    load_runnable_tasks_and_series,
    load_configs_with_draws,
    load_configs_with_outlier_file,
)
from epitide.sources.tables import Tables

_TASK_DAY = ["task_id", "reference_date"]


def _load_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_runnable_tasks(Tables(spark, data_dir))


def _count_requested_draws(spark: SparkSession, data_dir: str) -> int:
    sampling_configs = Tables(spark, data_dir).task_configs.where(
        "sampler_opts.iter_sampling > 0"
    )
    return collect_draw_counts(sampling_configs, "sampler_opts.iter_sampling").total


def _explode_curves(tasks: DataFrame, *curve_cols: str) -> DataFrame:
    return explode_by_day(tasks, *curve_cols).select(*_TASK_DAY, *curve_cols)


def truncation_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's daily counts, corrected for right truncation (visits not yet reported)."""
    daily_df = nowcast.explode_nowcasts(_load_tasks(spark, data_dir))
    return daily_df.select(
        *_TASK_DAY, "confirm", "lag_days", "reported_share", "nowcast"
    )


def nowcast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nowcasts and uncorrected counts against the counts reported four weeks later."""
    tasks, series = load_runnable_tasks_and_series(Tables(spark, data_dir))
    return compute_nowcast_errors(nowcast.explode_nowcasts(tasks), series)


def smoothed_growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly mean of the nowcasts, expected reported counts and daily growth rates."""
    smoothed = nowcast.with_smoothing(
        nowcast.with_nowcast(_load_tasks(spark, data_dir))
    )
    return _explode_curves(smoothed, "smoothed", "expected_obs", "growth_rate")


def infection_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily infection pressure: recent cases weighted by the generation interval."""
    weighted = window_rt.with_infection_pressure(
        nowcast.with_nowcast(_load_tasks(spark, data_dir))
    )
    return _explode_curves(weighted, "nowcast", "weight", "pressure")


def rt_window_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each task's daily Rt as a closed-form gamma posterior over a trailing week."""
    return window_rt.estimate_daily_rt(_load_tasks(spark, data_dir)).select(
        *_TASK_DAY, "infection_date", "days_used", "shape", "rate", "rt_mean", "rt_sd"
    )


def rt_credible_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Rt median, credible intervals and probability of growth without sampling."""
    return window_rt.compute_credible_intervals(
        window_rt.estimate_daily_rt(_load_tasks(spark, data_dir))
    )


def rt_sensitivity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each task's latest Rt over a grid of smoothing window lengths and prior spreads."""
    return window_rt.run_sensitivity_sweep(_load_tasks(spark, data_dir))


def exclusion_effect_on_rt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of point exclusions on each task's latest Rt and low-count flag."""
    tables = Tables(spark, data_dir)
    return window_rt.compute_exclusion_effect(
        load_runnable_tasks(tables, load_configs_with_outlier_file(tables))
    )


def activity_filter_effect_on_rt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each production task's latest Rt with and without the active-facility filter.

    A facility is active if it reported on at least `min_days` days, derived from the request's
    proportion. A large difference means the trend is driven by facilities joining or dropping out.
    """
    tables = Tables(spark, data_dir)
    requested = with_min_days(
        production_tasks(tables.job_requests, tables.jurisdictions)
    )
    is_filtered = col("filtered")
    required_days = col("required_days")
    task_variants = (
        requested.withColumnRenamed("min_days", "required_days")
        .withColumn("filtered", explode(lit([False, True])))
        .withColumn("min_days", when(is_filtered, required_days).otherwise(0))
    )
    series = series_for(
        task_variants, filter_to_task_reports(requested, tables.facility_counts)
    )
    prepared = with_model_inputs(
        prepare_tasks(task_variants, series, None, tables.parameter_pmfs)
    )
    metrics = {"visits": total(col("observed.confirm"), "long"), "rt": col("rt_mean")}
    variant_conditions = {"all": ~is_filtered, "active": is_filtered}
    return (
        window_rt.with_latest_rt(nowcast.with_nowcast(prepared))
        .groupBy(
            "request_id",
            "geo_value",
            "disease",
            "report_date",
            required_days.alias("min_days"),
        )
        .agg(
            *(
                F.max(when(condition, metric)).alias(f"{name}_{variant}")
                for name, metric in metrics.items()
                for variant, condition in variant_conditions.items()
            )
        )
    )


def renewal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast expected daily cases over each task's horizon, holding Rt at its latest value."""
    forecasts = window_rt.forecast_daily_cases(_load_tasks(spark, data_dir))
    return forecasts.select(
        "task_id", "days_ahead", "reference_date", "rt", "expected_cases"
    )


def renewal_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the forecast and a last-week-mean baseline against later reports, by lead time."""
    tasks, series = load_runnable_tasks_and_series(Tables(spark, data_dir))
    return compute_forecast_errors(window_rt.forecast_daily_cases(tasks), series)


def rt_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sampler fit with the closed-form Rt estimate to detect bad fits."""
    tables = Tables(spark, data_dir)
    fitted = load_runnable_tasks(
        tables, load_configs_with_draws(tables, tables.fit_draws)
    )
    return compare_rt_estimates(
        window_rt.estimate_daily_rt(fitted), tables.fit_draws, tables.fit_dates
    )


def rt_posterior_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate reproducible posterior draws of Rt for each task and day."""
    curves = window_rt.with_posteriors(
        nowcast.with_nowcast(_load_tasks(spark, data_dir))
    )
    draws = explode_draws(
        window_draws.strips(curves, _count_requested_draws(spark, data_dir), RT)
    )
    return draws.select(*_TASK_DAY, col("_draw").cast("int"), "value")


def predictive_case_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate reproducible draws of final daily counts over the window and forecast horizon."""
    curves = window_draws.with_expected_nowcast(
        nowcast.with_nowcast(_load_tasks(spark, data_dir))
    )
    draw_arrays = window_draws.strips(
        curves, _count_requested_draws(spark, data_dir), PREDICTED_NOWCAST
    )
    draws = explode_draws(
        draw_arrays.withColumn("expected", get("expected_nowcast", "day"))
    )
    return draws.select(*_TASK_DAY, col("_draw").cast("int"), "expected", "value")


def deconvolve_infections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each task's infection curve by deconvolving its visit counts."""
    return deconvolution.estimate_infections(_load_tasks(spark, data_dir))


def fit_weekday_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each task's day-of-week effects and current growth, to check Rt without weekend bias."""
    return weekday_trend.estimate_trends(_load_tasks(spark, data_dir))


def fit_overdispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overdispersion of each task's counts relative to a Poisson model."""
    return weekday_trend.estimate_overdispersion(_load_tasks(spark, data_dir))
