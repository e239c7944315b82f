"""Load a data directory's registered tasks at each stage of preparation."""

from datetime import date

from pyspark.sql import DataFrame

from epitide.domain import SERIES_KEY
from epitide.operators import estimates
from epitide.operators.draws import count_draws
from epitide.operators.exclusions import apply_exclusions, attach_exclusions
from epitide.operators.series import (
    build_all_series,
    attach_series,
    filter_by_report_dates,
    build_series_for_task_reports,
)
from epitide.operators.tasks import prepare_tasks, select_runnable_tasks
from epitide.sources.scratch import materialize
from epitide.sources.tables import Tables


def load_observed_tasks(tables: Tables) -> DataFrame:
    """Load all tasks with their series."""
    return attach_series(tables.task_configs, load_series(tables, None, None))


def load_series(
    tables: Tables, tasks: DataFrame | None, report_dates: list[date] | None
) -> DataFrame:
    """Load all series, or only those for `tasks`; `report_dates` defaults to the tasks' dates."""
    counts = tables.facility_counts
    num_partitions = tables.count_splits
    if tasks is None:
        return build_all_series(counts, pieces=num_partitions)
    if report_dates is None:
        series = build_series_for_task_reports(tasks, counts, num_partitions)
    else:
        series = build_all_series(
            filter_by_report_dates(counts, report_dates), pieces=num_partitions
        )
    return series.join(tasks.select(SERIES_KEY), SERIES_KEY, "left_semi")


def load_reviewed_tasks(
    tables: Tables,
    tasks: DataFrame | None = None,
    report_dates: list[date] | None = None,
) -> DataFrame:
    """Load `tasks` (all tasks by default) with their series and apply exclusions."""
    configs = tables.task_configs if tasks is None else tasks
    with_exclusions = attach_exclusions(configs, tables.point_exclusions)
    return apply_exclusions(
        attach_series(with_exclusions, load_series(tables, tasks, report_dates))
    )


def load_configs_with_draws(tables: Tables, draws: DataFrame) -> DataFrame:
    """Load the configs of tasks that have draws."""
    return tables.task_configs.join(count_draws(draws), "task_id", "left_semi")


def load_configs_with_outlier_file(tables: Tables) -> DataFrame:
    """Load the configs of tasks that specify an exclusions file."""
    return tables.task_configs.where("exclusions.path IS NOT NULL")


def load_fitted_tasks(tables: Tables, draws: DataFrame) -> DataFrame:
    """Run `load_reviewed_tasks` for the tasks that have draws."""
    return load_reviewed_tasks(tables, load_configs_with_draws(tables, draws))


def load_prepared_tasks(tables: Tables, tasks: DataFrame | None = None) -> DataFrame:
    """Load `tasks` (all tasks by default) with their inputs and status."""
    configs = tables.task_configs if tasks is None else tasks
    series = load_series(tables, tasks, None)
    return prepare_tasks(
        configs, series, tables.point_exclusions, tables.parameter_pmfs
    )


def load_runnable_tasks(tables: Tables, tasks: DataFrame | None = None) -> DataFrame:
    """Load the ready tasks with their model inputs, optionally restricted to `tasks`."""
    return select_runnable_tasks(load_prepared_tasks(tables, tasks))


def load_runnable_tasks_and_series(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Load the runnable tasks and every report's series for scoring, in a single scan."""
    series = materialize(build_all_series(tables.facility_counts))
    prepared = prepare_tasks(
        tables.task_configs, series, tables.point_exclusions, tables.parameter_pmfs
    )
    return select_runnable_tasks(prepared), series


def load_candidate_estimates(tables: Tables, fit_dir: str | None = None) -> DataFrame:
    """Load daily Rt for all fitted release candidates, reading fits from `fit_dir` if given."""
    fit_tables = tables if fit_dir is None else Tables(tables.spark, fit_dir)
    candidates = estimates.select_release_tasks(tables.task_configs)
    return estimates.compute_daily_estimates(
        candidates, fit_tables.fit_draws, fit_tables.fit_dates
    )


def load_current_estimates(tables: Tables, fit_dir: str | None = None) -> DataFrame:
    """Load the candidate estimates from the current task for each series."""
    return estimates.select_current_estimates(load_candidate_estimates(tables, fit_dir))
