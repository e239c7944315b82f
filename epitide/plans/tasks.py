"""Queries for validating a job's configs and tasks before it runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epitide.operators import configs, tasks
from epitide.plans.inputs import load_prepared_tasks
from epitide.sources.tables import Tables


def config_property_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing, defaulted and ignored properties in each stored config."""
    return configs.property_findings(Tables(spark, data_dir).stored_files)


def job_config_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored configs each submitted job would run, including jobs with no configs."""
    tables = Tables(spark, data_dir)
    submitted = tables.job_requests.where(col("kind") == "submit")
    return configs.configs_of_jobs(submitted, tables.stored_files)


def task_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's first blocking error, or 'ready' if there is none."""
    prepared = load_prepared_tasks(Tables(spark, data_dir))
    return prepared.select("task_id", "job_id", "status", "failed_parameter")


def task_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List warnings per ready task: missing days, repaired distributions, skipped corrections."""
    return tasks.explode_findings(load_prepared_tasks(Tables(spark, data_dir)))


def job_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each job's tasks by status, and report those with missing days or low counts."""
    return tasks.summarize_jobs(load_prepared_tasks(Tables(spark, data_dir)))


def resolve_input_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct input files each job references, with their source locations."""
    return tasks.input_files(Tables(spark, data_dir).task_configs)
