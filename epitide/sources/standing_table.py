"""A versioned, partitioned Parquet table with atomic commits.

Each load writes its affected partitions to a new folder, then commits a manifest to `versions/`
that maps each partition to its folders. Readers see the previous version until the commit, so an
interrupted load has no effect. Unaffected partitions are neither read nor rewritten, and earlier
versions remain readable. Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from epitide.errors import InputNotFound, JobError
from epitide.sources.outputs import writing
from epitide.sources.storage import Storage, join
from epitide.sources.tables import no_rows

BUCKETS_SETTING = "spark.epitide.tableBuckets"
DEFAULT_BUCKETS = "64"

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class _VersionManifest:
    """Metadata for one table version, stored as a JSON file in `versions/`."""

    schema: dict
    number: int = 0
    batch_id: int = -1
    loads_by_partition: dict[str, list[str]] = field(default_factory=dict)
    buckets: int | None = None

    def rows(
        self, spark: SparkSession, path: str, partitions: Iterable[str] | None
    ) -> DataFrame:
        partition_loads = self.loads_by_partition
        schema = StructType.fromJson(self.schema)
        folders = [
            join(path, "loads", load_id, f"part={partition}")
            for partition in (partition_loads if partitions is None else partitions)
            for load_id in partition_loads.get(partition, ())
        ]
        return (
            spark.read.schema(schema).parquet(*folders)
            if folders
            else no_rows(spark, schema)
        )


def _get_version_path(path: str, version: int) -> str:
    return join(path, "versions", f"{version:010d}.json")


def _find_latest_version_number(storage: Storage, path: str) -> int:
    """Find the latest version by exponential search, relying on contiguous version numbers."""

    def is_missing(version: int) -> bool:
        return not storage.exists(_get_version_path(path, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing) - 1
    )


def _read_version(
    storage: Storage, path: str, version: int | None = None
) -> _VersionManifest | None:
    manifest_path = _get_version_path(
        path, _find_latest_version_number(storage, path) if version is None else version
    )
    return (
        _VersionManifest(**json.loads(storage.read_text(manifest_path)))
        if storage.exists(manifest_path)
        else None
    )


def read_versioned_table(
    spark: SparkSession, path: str, version: int | None = None
) -> DataFrame:
    """Read the table at `path` as of `version`, defaulting to the latest version."""
    manifest = _read_version(Storage(spark), path, version)
    if manifest is None:
        raise InputNotFound(f"no such version of a table at {path}")
    return manifest.rows(spark, path, None)


class VersionedTable:
    """A writable versioned table, partitioned by an expression or hash-bucketed by key.

    The bucket count is read from `BUCKETS_SETTING` at table creation and is fixed afterwards.
    Streaming writes pass their `batch_id`. Batches that are already committed are skipped,
    which makes replay after a restart idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Column | list[str],
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._storage = Storage(spark)
        self._buckets = None
        if isinstance(partition_by, list):
            manifest = self._latest()
            if manifest.number and manifest.buckets is None:
                raise JobError(
                    f"{path} was not written in buckets of {partition_by}; load it anew"
                )
            self._buckets = manifest.buckets or int(
                spark.conf.get(BUCKETS_SETTING, DEFAULT_BUCKETS)
            )
            partition_by = pmod(xxhash64(*partition_by), lit(self._buckets))
        self._partition = partition_by

    def version(self) -> int:
        """Return the current version, which is the number of committed loads."""
        return self._latest().number

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the latest version, optionally limited to the given partitions."""
        return self._latest().rows(self.spark, self.path, partitions)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of `df`; at most one per calendar day or bucket."""
        partitions_df = df.select(self._partition.alias("part")).distinct()
        return [str(row.part) for row in partitions_df.collect()]

    def merge(
        self,
        incoming: DataFrame,
        merge_fn: MergeFunction,
        batch_id: int | None = None,
        touched: Sequence[str] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions affected by `incoming` with `merge_fn(existing, incoming)`.

        Pass these partitions as `touched` to avoid an extra evaluation of `incoming`. If
        `rebalance` is false, the write skips the shuffle and emits a file per task and partition.
        """
        manifest = self._latest()
        if batch_id is not None and batch_id <= manifest.batch_id:
            return
        if touched is None:
            touched = (
                self.partitions_of(incoming) if manifest.loads_by_partition else []
            )
        retained_loads = {
            p: loads
            for p, loads in manifest.loads_by_partition.items()
            if p not in touched
        }
        merged = merge_fn(manifest.rows(self.spark, self.path, touched), incoming)
        self._load(merged, manifest, retained_loads, batch_id, rebalance)

    def append(self, incoming: DataFrame, batch_id: int | None = None) -> None:
        """Append rows without reading or rewriting existing data."""
        manifest = self._latest()
        if batch_id is None or batch_id > manifest.batch_id:
            self._load(incoming, manifest, manifest.loads_by_partition, batch_id)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._load(df, self._latest(), {}, None)

    def _latest(self) -> _VersionManifest:
        return _read_version(self._storage, self.path) or _VersionManifest(
            self.schema.jsonValue()
        )

    def _load(
        self,
        df: DataFrame,
        base_manifest: _VersionManifest,
        retained_loads: dict[str, list[str]],
        batch_id: int | None,
        rebalance: bool = True,
    ) -> None:
        load_id = f"{base_manifest.number + 1}-{uuid.uuid4().hex}"
        folder = join(self.path, "loads", load_id)
        partition_loads = dict(retained_loads)
        with writing(self.path):
            output_df = df.select(*self.schema.names, self._partition.alias("part"))
            if rebalance:
                output_df = output_df.hint("rebalance", "part")
            output_df.write.parquet(folder, partitionBy="part", compression="zstd")
            for name in self._storage.names(folder):
                partition = name.removeprefix("part=")
                partition_loads[partition] = [
                    *partition_loads.get(partition, ()),
                    load_id,
                ]
            last_batch_id = base_manifest.batch_id if batch_id is None else batch_id
            schema = self.schema.jsonValue()
            new_manifest = _VersionManifest(
                schema,
                base_manifest.number + 1,
                last_batch_id,
                partition_loads,
                self._buckets,
            )
            staging_path = join(folder, "_version.json")
            self._storage.write_text(staging_path, json.dumps(asdict(new_manifest)))
            self._storage.move(
                staging_path, _get_version_path(self.path, new_manifest.number)
            )
