"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from epitide.errors import JobError
from epitide.sources.storage import Storage, join
from epitide.sources.tables import read_with_small_splits, reading


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    return Storage(spark).temporary_folder(_get_scratch_root(spark), purpose)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back, so downstream writes don't recompute it."""
    return df.sparkSession.read.schema(df.schema).parquet(_write_scratch_table(df))


def materialize_dense(df: DataFrame) -> DataFrame:
    """Materialize data that is much larger in memory than on disk; see `read_with_small_splits`."""
    path, schema = _write_scratch_table(df), df.schema
    return read_with_small_splits(
        df.sparkSession, lambda spark: spark.read.schema(schema).parquet(path)
    )


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    materialized_df = materialize(df.observe(observation, *metric_exprs))
    return materialized_df, observation.get


def _write_scratch_table(df: DataFrame) -> str:
    path = join(create_scratch_folder(df.sparkSession, "table"), "rows")
    with reading("an input table"):
        df.write.parquet(path)
    return path


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise JobError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="epitide-"))
    return context.getCheckpointDir()
