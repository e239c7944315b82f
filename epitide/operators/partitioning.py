"""Partitioning for rows that are small but expensive to process."""

from pyspark.sql import Column, DataFrame


def get_default_parallelism(df: DataFrame) -> int:
    """Return `spark.default.parallelism` if set, otherwise the number of cores in the cluster."""
    return df.sparkSession.sparkContext.defaultParallelism


def get_max_shuffle_partitions(df: DataFrame) -> int:
    """Return the larger of the bypass merge threshold and the session's shuffle partition count.

    Above the threshold, each map task buffers and sorts its rows in memory before writing them.
    """
    conf = df.sparkSession.conf
    bypass_threshold = conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    return max(int(bypass_threshold), int(conf.get("spark.sql.shuffle.partitions")))


def repartition_by_workload(
    df: DataFrame, *keys: str | Column, pieces: int
) -> DataFrame:
    """Hash-partition by `keys` into `pieces` partitions, with a minimum of one per core.

    Adaptive query execution (AQE) sizes partitions by bytes. It would coalesce thousands of task
    rows, each only a few kilobytes but representing a full model run, into one partition. An
    explicit partition count prevents this.
    """
    return df.repartition(max(pieces, get_default_parallelism(df)), *keys)
