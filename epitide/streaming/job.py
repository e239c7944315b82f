"""Streaming job utilities: file sources, checkpointing and replay of stored tables."""

import math
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from epitide.operators.merging import upsert_by_key
from epitide.sources.scratch import create_scratch_folder
from epitide.sources.standing_table import VersionedTable
from epitide.sources.storage import Storage, join
from epitide.sources.tables import read_with_small_splits

MAX_BATCH_BYTES = 256 * 2**30
REPLAY_DELIVERIES = 3


def read_landing(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream Parquet files from a landing folder and its subfolders with a declared schema."""

    def read_stream(session: SparkSession) -> DataFrame:
        reader = session.readStream.schema(schema).option(
            "maxBytesPerTrigger", MAX_BATCH_BYTES
        )
        return reader.parquet(folder, recursiveFileLookup=True)

    return read_with_small_splits(spark, read_stream)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job defined by a change stream, a micro-batch handler and a result reader.

    `folder` holds the checkpoint and the job's tables, which must be kept together: the tables
    track committed batch IDs, so a batch replayed after a restart is applied exactly once.

    A job that stores its running sums in its tables needs no Spark state. It streams unaggregated
    rows, and `condense` aggregates each micro-batch before it is passed to `apply`.
    """

    folder: str
    changes: DataFrame
    apply: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    condense: Callable[[DataFrame], DataFrame] | None = None

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the stream, with a trigger such as processingTime='1 minute'."""
        writer = self.changes.writeStream.outputMode("update").foreachBatch(
            self._apply_once
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=join(self.folder, "checkpoint")
        )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = (self.condense(batch_df) if self.condense else batch_df).persist()
        try:
            # Spark commits a batch's state only once all its rows are computed, so force full
            # evaluation even for a replayed batch that the tables skip.
            batch_df.write.format("noop").mode("append").save()
            self.apply(batch_df, batch_id)
        finally:
            batch_df.unpersist()


def build_upsert_job(
    folder: str,
    changes: DataFrame,
    key_columns: Sequence[str],
    partition_by: Column | list[str],
) -> StreamJob:
    """Build a job that upserts a streaming aggregate into a versioned table."""
    table = VersionedTable(
        changes.sparkSession, join(folder, "table"), changes.schema, partition_by
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df, upsert_by_key(key_columns), batch_id)

    return StreamJob(folder, changes, process_batch, table.read)


def replay(
    job_factory: Callable[..., StreamJob],
    *tables: DataFrame,
    num_deliveries: int = REPLAY_DELIVERIES
) -> DataFrame:
    """Replay stored tables through a streaming job in several deliveries and return its result.

    Use this to test a job on historical data before deployment. Rows arrive in storage order,
    split at arbitrary boundaries, and the job stops and restarts between deliveries.
    """
    spark = tables[0].sparkSession
    storage = Storage(spark)
    deliveries_by_table = [
        _split_into_deliveries(table, num_deliveries) for table in tables
    ]
    landing_folders = [create_scratch_folder(spark, "landing") for _ in tables]
    streams = [
        read_landing(spark, folder, table.schema)
        for folder, table in zip(landing_folders, tables)
    ]
    job = job_factory(*streams, create_scratch_folder(spark, "stream"))
    for delivery in zip(*deliveries_by_table):
        for files, landing_folder in zip(delivery, landing_folders):
            for file in files:
                storage.move(file, join(landing_folder, posixpath.basename(file)))
        job.catch_up()
    return job.result()


def _split_into_deliveries(table: DataFrame, num_deliveries: int) -> list[list[str]]:
    """Write a table to scratch files and return the file paths grouped by delivery."""
    spark = table.sparkSession
    folder = join(create_scratch_folder(spark, "deliveries"), "rows")
    table.write.option(
        "maxRecordsPerFile", math.ceil(table.count() / num_deliveries)
    ).parquet(folder)
    files = [join(folder, name) for name in Storage(spark).names(folder)]
    boundaries = [len(files) * i // num_deliveries for i in range(num_deliveries + 1)]
    return [files[start:end] for start, end in pairwise(boundaries)]
