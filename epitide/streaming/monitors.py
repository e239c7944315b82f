"""Streaming jobs that monitor facilities, config files and sampler chains."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, to_date, trunc
from pyspark.sql.types import StructType

from epitide.domain import ACTIVE_PROPORTION
from epitide.operators import configs, diagnostics
from epitide.operators.facilities import FACILITY_KEY, days_needed, reporting_days
from epitide.sources.schemas import DATE, LONG, STORED_FILES, STRING, record
from epitide.sources.standing_table import VersionedTable
from epitide.sources.storage import join
from epitide.sources.tables import Tables
from epitide.streaming.job import StreamJob, replay, build_upsert_job

_ANNOUNCEMENTS = record(report_date=DATE, facility_id=LONG, batch_id=LONG)
_TASK = ["job_id", "task_id"]
_CHAIN = ["task_id", "chain"]


def facility_activity_job(
    counts: DataFrame, folder: str, proportion: float = ACTIVE_PROPORTION
) -> StreamJob:
    """Build a job that appends each facility once per report, in the batch it becomes active."""
    spark = counts.sparkSession
    table = VersionedTable(
        spark, join(folder, "table"), _ANNOUNCEMENTS, col("report_date")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_facilities = table.read(table.partitions_of(batch_df))
        new_facilities = batch_df.join(existing_facilities, FACILITY_KEY, "left_anti")
        table.append(
            new_facilities.withColumn("batch_id", lit(batch_id).cast(LONG)), batch_id
        )

    active_facilities = reporting_days(counts).where(
        col("active_days") >= days_needed(proportion)
    )
    return StreamJob(folder, active_facilities, process_batch, table.read)


def config_intake_job(files: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts each task's latest valid config and quarantines invalid files."""
    spark = files.sparkSession
    parsed = configs.parse(files)
    schema = StructType([*configs.valid_configs(parsed).schema, *record(n_files=LONG)])
    tasks_table = VersionedTable(spark, join(folder, "table"), schema, _TASK)
    quarantine_table = get_quarantine_table(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.append(configs.invalid_files(batch_df), batch_id)
        new_configs = configs.valid_configs(batch_df).withColumn("n_files", lit(1))
        tasks_table.merge(new_configs, _merge_latest_configs, batch_id)

    return StreamJob(folder, parsed, process_batch, tasks_table.read)


def get_quarantine_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of files rejected by the `config_intake_job` in `folder`, with reasons."""
    month = trunc(to_date("modified_at"), "month")
    schema = StructType([*STORED_FILES, *record(reason=STRING)])
    return VersionedTable(spark, join(folder, "quarantine"), schema, month)


def _merge_latest_configs(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    config = struct(*stored.drop(*_TASK, "n_files").columns)
    latest_config = max_by(config, struct("modified_at", "path")).alias("newest")
    return (
        stored.unionByName(arrivals)
        .groupBy(_TASK)
        .agg(latest_config, F.sum("n_files").alias("n_files"))
        .select(*_TASK, "newest.*", "n_files")
    )


def sampler_health_job(steps: DataFrame, folder: str, static: Tables) -> StreamJob:
    """Build a job that tracks per-chain acceptance, divergence and tree depth, with an alert."""
    health = diagnostics.chain_health(
        diagnostics.chain_tallies(steps, static.task_configs)
    )
    return build_upsert_job(folder, health, _CHAIN, _CHAIN)


def stream_facility_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored counts and return the active facilities for each report."""
    active_facilities = replay(
        facility_activity_job, Tables(spark, data_dir).facility_counts
    )
    return active_facilities.select(FACILITY_KEY)


def stream_config_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored config files and return the latest valid config for each task."""
    latest_configs = replay(config_intake_job, Tables(spark, data_dir).stored_files)
    return latest_configs.select(
        *_TASK, "path", "disease", "geo_value", "report_date", "horizon", "n_files"
    )


def stream_sampler_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay sampler steps and return chain health, updated per batch to catch bad fits early."""
    tables = Tables(spark, data_dir)
    return replay(partial(sampler_health_job, static=tables), tables.sampler_steps)
