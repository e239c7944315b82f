"""Tests that input splits bound the counts each task aggregates, regardless of storage density."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from epitide.sources.schemas import FACILITY_COUNTS
from epitide.sources.tables import SPLIT_SETTING, Tables
from epitide.streaming.job import StreamJob, read_landing
from tests import builders as make
from tests.results import Rows

FILES, ROWS_PER_FILE = 24, 50


@pytest.fixture
def counts_folder(tmp_path, setting):
    """Write more files than fit in one split, in a session that would otherwise read them in one task."""
    counts_dir = tmp_path / "facility_counts.parquet"
    counts_dir.mkdir()
    for file_index in range(FILES):
        rows = make.counts([1] * ROWS_PER_FILE, facility_id=file_index)
        pq.write_table(
            make.arrow_table("facility_counts", rows),
            counts_dir / f"{file_index}.parquet",
        )
    setting("spark.sql.files.minPartitionNum", "1")
    setting(SPLIT_SETTING, "64k")
    return counts_dir


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return Rows(df.select(spark_partition_id().alias("at")).groupBy("at").count()).pick(
        "count"
    )


def test_counts_are_read_in_small_splits_without_affecting_other_reads(
    spark, counts_folder
):
    counts_df = Tables(spark, str(counts_folder.parent)).facility_counts
    assert (
        counts_df.sparkSession is spark
        and count_rows_per_partition(counts_df) == [ROWS_PER_FILE] * FILES
    )
    assert count_rows_per_partition(spark.read.parquet(str(counts_folder))) == [
        ROWS_PER_FILE * FILES
    ]


def test_streaming_counts_are_read_in_small_splits(spark, counts_folder, tmp_path):
    stream = read_landing(spark, str(counts_folder), FACILITY_COUNTS)
    partition_sizes = []

    def record_partition_sizes(batch_df: DataFrame, _: int) -> None:
        partition_sizes.extend(count_rows_per_partition(batch_df))

    StreamJob(
        str(tmp_path / "job"), stream, record_partition_sizes, lambda: stream
    ).catch_up()
    assert partition_sizes == [ROWS_PER_FILE] * FILES
