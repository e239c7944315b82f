"""Queries on the generation-interval, delay and right-truncation distributions."""

from pyspark.sql import DataFrame, SparkSession

from epitide.domain import PARAMETERS
from epitide.operators import parameter_history, parameters
from epitide.plans.inputs import load_runnable_tasks
from epitide.sources.tables import Tables


def parameter_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three distributions in effect for each task, or the reason a lookup failed."""
    tables = Tables(spark, data_dir)
    return parameters.lookup_parameters(tables.task_configs, tables.parameter_pmfs)


def model_input_pmfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ready task's distributions in model input format."""
    return load_runnable_tasks(Tables(spark, data_dir)).select(
        "task_id", "n_days", *PARAMETERS
    )


def superseded_parameter_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rerun candidates: tasks that used a distribution that has since been re-estimated."""
    tables = Tables(spark, data_dir)
    return parameters.find_superseded_parameters(
        tables.task_configs, tables.parameter_pmfs
    )


def pmf_validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored version, current or historical, is a valid PMF."""
    return parameter_history.validate_versions(Tables(spark, data_dir).parameter_pmfs)


def parameter_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps in each distribution's version history."""
    return parameter_history.find_coverage_issues(
        Tables(spark, data_dir).parameter_pmfs
    )


def left_truncate_generation_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored generation intervals, renormalized without same-day transmission."""
    pmfs = Tables(spark, data_dir).parameter_pmfs
    return parameter_history.left_truncated_generation_intervals(pmfs)
