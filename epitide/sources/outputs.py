"""Append-only job output storage. Each run writes new directories and never modifies existing ones.

    <root>/started/run=<run>/job=<job>/       tasks started by the run; written first
    <root>/samples/run=<run>/job=<job>/       zstd Parquet, sorted by task
    <root>/summaries/...  <root>/diagnostics/...   same layout as samples
    <root>/metadata/run=<run>/job=<job>/      one JSON line per published task; written last
    <root>/configs/run=<run>/job=<job>/task=<task>/
    <root>/<logs, quarantine>/<topic>/run=<run>/

A task belongs to the latest run that started it, and is finished once that run writes its metadata.
Reads return results for finished tasks only. As a result, a run supersedes only its own tasks,
interrupted runs and failed tasks expose no stale results, and no per-task file operations are needed.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from datetime import UTC, datetime
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    lit,
    replace,
    when,
)
from pyspark.sql.types import StructType

from epitide.errors import OutputsNotWritten
from epitide.functions.labels import safe_folder_name
from epitide.sources import schemas
from epitide.sources.scratch import materialize, create_scratch_folder
from epitide.sources.storage import Storage, join
from epitide.sources.tables import no_rows, reading

CONTAINER_PLACEHOLDER = "{container}"
DEFAULT_CONTAINER = "default"
RESULT_DATASETS = ("samples", "summaries", "diagnostics")
# Composite key of a stored task; `job` is the path-safe directory name of its job.
STORED_TASK_KEY = ["job", "task_id"]

_PARTITION_SCHEMA = schemas.record(run=schemas.STRING, job=schemas.STRING)
# File format and read schema of each dataset that is partitioned by run and job.
_DATASETS = {
    "started": ("parquet", schemas.STARTED),
    "samples": ("parquet", schemas.SAMPLES),
    "summaries": ("parquet", schemas.SUMMARIES),
    "diagnostics": ("parquet", schemas.DIAGNOSTICS),
    "metadata": ("json", schemas.METADATA),
}
_WRITE_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "json": {"ignoreNullFields": "false"},
}
# On local disks, Hadoop writes a checksum sidecar for every file. This doubles the file count and
# makes manually edited configs or outlier lists unreadable.
NO_LOCAL_CHECKSUMS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@contextmanager
def writing(path: str) -> Iterator[None]:
    """Re-raise Spark errors in the block as `OutputsNotWritten`, unless caused by an input."""
    try:
        with reading(f"an input of {path}"):
            yield
    except (PySparkException, Py4JJavaError) as error:
        raise OutputsNotWritten(f"could not write {path}") from error


def with_job_folder(df: DataFrame) -> DataFrame:
    """Add the `job` partition column, a path-safe form of `job_id`."""
    return df.withColumn("job", safe_folder_name(col("job_id")))


def read_outputs(
    spark: SparkSession,
    root: str,
    dataset: str,
    job_id: str | None = None,
    task_id: str | None = None,
) -> DataFrame:
    """Read current samples, summaries, diagnostics or metadata, optionally for one job or task."""
    predicate = lit(True)
    if job_id is not None:
        predicate &= col("job") == safe_folder_name(lit(job_id))
    if task_id is not None:
        predicate &= col("task_id") == task_id
    out = OutputFolder(spark, root)
    return (
        PublishedOutputs(out, out.finished().where(predicate))
        .read(dataset)
        .where(predicate)
    )


class OutputFolder:
    """Reads and writes an output directory for one run. `root` defaults to a new scratch directory.

    '{container}' in `root` is replaced with a task's output_container, e.g. 's3a://{container}/rt'.
    Logs, exclusion files and tasks without a container use `DEFAULT_CONTAINER`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._pattern = str(root) if root else create_scratch_folder(spark, "outputs")
        self._container = DEFAULT_CONTAINER
        started_at = datetime.now(UTC)
        self.run_at = started_at.strftime("%Y-%m-%dT%H:%M:%S%z")
        self.run_id = f"{started_at:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    @property
    def root(self) -> str:
        """The root output path for the current container."""
        return self._pattern.replace(CONTAINER_PLACEHOLDER, self._container)

    def with_containers_apart(self) -> Self:
        """Return a copy with a subdirectory per container, unless the root has a placeholder."""
        clone = copy(self)
        if CONTAINER_PLACEHOLDER not in self._pattern:
            clone._pattern = join(self._pattern, CONTAINER_PLACEHOLDER)
        return clone

    def of_container(self, name: str) -> Self:
        """Return a copy for the same run, scoped to the given container."""
        clone = copy(self)
        clone._container = name
        return clone

    def split(self, tasks: DataFrame) -> list[tuple[Self, DataFrame]]:
        """Return a (folder, tasks) pair per container, or one pair if containers share a root."""
        if CONTAINER_PLACEHOLDER not in self._pattern:
            return [(self, tasks)]
        containers = tasks.agg(collect_set(_container_name())).first()[0]
        return [
            (self.of_container(name), tasks.where(_container_name() == name))
            for name in containers
        ]

    def path(self, *parts: str) -> str:
        """Build a path under the output root."""
        return join(self.root, *parts)

    def holds(self, dataset: str) -> bool:
        """Return whether anything has been written to the dataset."""
        return bool(Storage(self.spark).names(self.path(dataset)))

    def result_paths(self, run_id: str | None = None) -> dict[str, Column]:
        """Build column expressions for each task's result paths in a run (default: this run)."""
        root = replace(
            lit(self._pattern.rstrip("/")),
            lit(CONTAINER_PLACEHOLDER),
            _container_name(),
        )
        partition_path = concat(
            lit(f"run={run_id or self.run_id}/job="), safe_folder_name(col("job_id"))
        )
        return {
            f"{dataset}_path": concat_ws("/", root, lit(dataset), partition_path)
            for dataset in RESULT_DATASETS
        }

    def write_by_task(
        self, dataset: str, df: DataFrame, sort_cols: Sequence[str] = ()
    ) -> None:
        """Write this run's rows to a dataset, with one file per job and Spark partition."""
        file_format, schema = _DATASETS[dataset]
        if "job" not in df.columns:
            df = with_job_folder(df)
        df = df.select(*schema.names, "job").sortWithinPartitions(
            *STORED_TASK_KEY, *sort_cols
        )
        self.write_new(dataset, df, ["job"], file_format)

    def write_new(
        self,
        dataset: str,
        df: DataFrame,
        partition_cols: Sequence[str],
        file_format: str,
    ) -> None:
        """Write this run's partition of a dataset."""
        writer = df.write.options(**_WRITE_OPTIONS[file_format], **NO_LOCAL_CHECKSUMS)
        with writing(self.path(dataset)):
            writer.partitionBy(*partition_cols).save(
                self.path(dataset, f"run={self.run_id}"), file_format
            )

    def is_mounted(self) -> bool:
        """Return whether Spark tasks can write here without Hadoop file systems or credentials."""
        return Storage(self.spark).mounted_path(self.root) is not None

    @contextmanager
    def mounted_draft(self, dataset: str) -> Iterator[str]:
        """Yield a hidden staging directory for tasks, then rename it to this run's partition."""
        storage = Storage(self.spark)
        staging_dir = self.path(dataset, f".{uuid.uuid4().hex}")
        with writing(self.path(dataset)):
            storage.make_folder(staging_dir)
            yield storage.mounted_path(staging_dir)
            storage.move(staging_dir, self.path(dataset, f"run={self.run_id}"))

    def write_partitions(
        self,
        dataset: str,
        df: DataFrame,
        partition_cols: Sequence[str],
        file_format: str = "parquet",
    ) -> None:
        """Overwrite only the dataset partitions present in `df` (dynamic partition overwrite)."""
        writer = df.write.options(**_WRITE_OPTIONS[file_format], **NO_LOCAL_CHECKSUMS)
        writer = writer.partitionBy(*partition_cols).option(
            "partitionOverwriteMode", "dynamic"
        )
        with writing(self.path(dataset)):
            writer.save(self.path(dataset), file_format, mode="overwrite")

    def started(self) -> DataFrame:
        """Return each started task's `STORED_TASK_KEY` and the latest `run` that started it."""
        return (
            self.of_runs("started")
            .groupBy(STORED_TASK_KEY)
            .agg(F.max("run").alias("run"))
        )

    def finished(self) -> DataFrame:
        """Return metadata for tasks that were published by their latest run."""
        return self.of_runs("metadata").join(
            self.started(), [*STORED_TASK_KEY, "run"], "left_semi"
        )

    def of_runs(self, dataset: str, run_ids: Sequence[str] | None = None) -> DataFrame:
        """Read a dataset for the given runs (default: all), including `run` and `job` columns."""
        file_format, schema = _DATASETS[dataset]
        schema = StructType([*schema, *_PARTITION_SCHEMA])
        root = self.path(dataset)
        paths = (
            [root]
            if run_ids is None
            else [join(root, f"run={run_id}") for run_id in run_ids]
        )
        if not paths or (run_ids is None and not Storage(self.spark).exists(root)):
            return no_rows(self.spark, schema)
        with reading(root):
            return self.spark.read.load(paths, file_format, schema, basePath=root)

    def log(self, topic: str, df: DataFrame) -> None:
        """Append records to this run's log for the given topic."""
        self._append(self.path("logs", topic), df)

    def quarantine(self, topic: str, rejected_df: DataFrame) -> None:
        """Quarantine the input records rejected by this run, each with its `reason`."""
        self._append(self.path("quarantine", topic), rejected_df)

    def _append(self, directory: str, df: DataFrame) -> None:
        with writing(directory):
            df.write.json(
                join(directory, f"run={self.run_id}"), "append", ignoreNullFields=False
            )


class PublishedOutputs:
    """Reads the outputs of the given finished tasks, listing only their runs' directories."""

    def __init__(self, out: OutputFolder, finished_tasks: DataFrame):
        self.metadata = materialize(finished_tasks)
        self._out, self._runs = out, self.metadata.agg(collect_set("run")).first()[0]

    def read(self, dataset: str) -> DataFrame:
        """Read a dataset, filtered to these tasks."""
        df = self._out.of_runs(dataset, self._runs)
        return df.join(self.metadata, [*STORED_TASK_KEY, "run"], "left_semi").select(
            df.columns
        )

    def by_task(self, dataset: str, *agg_exprs: Column) -> DataFrame:
        """Aggregate a dataset for each of these tasks, grouping first to avoid a row-level join."""
        join_keys = [*STORED_TASK_KEY, "run"]
        aggregated_df = (
            self._out.of_runs(dataset, self._runs).groupBy(join_keys).agg(*agg_exprs)
        )
        return aggregated_df.join(self.metadata, join_keys, "left_semi").drop("run")


def _container_name() -> Column:
    name = col("output_container")
    return when(name != "", safe_folder_name(name)).otherwise(DEFAULT_CONTAINER)
