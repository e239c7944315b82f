"""Read the count and parameter files referenced by task configs, rather than the shared tables.

Spark's built-in reader either fails the whole scan on a corrupt file or silently skips its rows.
Here executors decode each file from bytes, so files are read in one plan but validated separately.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    length,
    lit,
    map_from_arrays,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from epitide.domain import PARAMETERS
from epitide.errors import InputNotFound
from epitide.operators.partitioning import repartition_by_workload
from epitide.sources import schemas
from epitide.sources.scratch import materialize, materialize_with_metrics
from epitide.sources.tables import no_rows, reading

MISSING, UNREADABLE = "missing", "unreadable"

# Maps each task input to the config field that references it, in validation order.
_INPUT_FIELDS = {"data": "data"} | {
    name: f"parameters.{name}" for name in PARAMETERS.values()
}
_TABLE_SCHEMAS = {"counts": schemas.FACILITY_COUNTS, "pmfs": schemas.PARAMETER_PMFS}
_ARROW_SCHEMAS = {
    name: to_arrow_schema(schema) for name, schema in _TABLE_SCHEMAS.items()
}
_OPTIONAL_COLUMN = "facility_id"
# Counts compress to about one byte per row, so each Spark task decodes a few million rows.
_BYTES_PER_TASK = 4 * 2**20


class ReferencedFiles:
    """Resolves, validates and reads the files referenced by configs (tasks with a `path`).

    `files` has the `input_files` schema. References match on path, trying container '' first.

    `tasks` holds the configs with their first `failed_input`, its `file_error`, and the join keys
    `data_file` and `pmf_files` for `counts` and `pmfs`. The keys use numeric file IDs because every
    decoded row carries one. `faults` lists each missing or unreadable file with its configs.
    """

    def __init__(self, tasks: DataFrame, files: DataFrame):
        self._files = files.select(
            _file_key(col("container"), col("path")).alias("file"), "content"
        )
        references = materialize(
            _resolve_file_references(
                _extract_file_references(tasks), self._files.select("file").distinct()
            )
        )
        required_files = (
            references.select("file", "table").distinct().join(self._files, "file")
        )
        validation_results = _repartition_files(
            required_files.withColumn("size", length("content"))
        ).mapInArrow(
            _validate_files, "file string, table string, size int, problem string"
        )
        file_results = validation_results.groupBy("file", "table").agg(
            F.min("problem").alias("problem"), F.sum("size").alias("size")
        )
        results_with_ids = file_results.withColumn(
            "number", monotonically_increasing_id()
        )
        materialized_df, metrics = materialize_with_metrics(
            results_with_ids, size=F.sum("size")
        )
        self._verdicts = materialized_df.drop("size")
        self._size = metrics["size"] or 0

        unreadable = when(col("problem").isNotNull(), UNREADABLE)
        error = when(col("file").isNull(), MISSING).otherwise(unreadable)
        validated_refs = references.join(
            self._verdicts, ["file", "table"], "left"
        ).withColumn("error", error)
        self.faults = validated_refs.where("error IS NOT NULL").drop(
            "file", "number", "table", "rank"
        )
        self.tasks = tasks.join(
            materialize(_aggregate_by_config(validated_refs)), "path"
        )

    def counts(self) -> DataFrame:
        """Return the rows of all valid count files, each with its `data_file` key."""
        return self._rows("counts").withColumnRenamed("file", "data_file")

    def pmfs(self) -> DataFrame:
        """Return each parameter's PMF versions from its source file, per distinct `pmf_files`."""
        file_by_parameter = map_from_arrays(lit(list(PARAMETERS)), "pmf_files")
        file_sets = self.tasks.select("pmf_files").distinct()
        parameter_files = file_sets.select(
            "pmf_files", explode(file_by_parameter).alias("parameter", "file")
        )
        return (
            self._rows("pmfs").join(parameter_files, ["parameter", "file"]).drop("file")
        )

    def _rows(self, table: str) -> DataFrame:
        valid_files = self._verdicts.where(
            (col("table") == table) & col("problem").isNull()
        )
        schema = StructType(
            [*_TABLE_SCHEMAS[table], *schemas.record(file=schemas.LONG)]
        )
        files = self._files.join(valid_files, "file").select(
            col("number").alias("file"), "content"
        )
        return _repartition_files(files, self._size).mapInArrow(
            partial(_decode_files, _ARROW_SCHEMAS[table]), schema
        )


def load_referenced_files(tasks: DataFrame, root: str) -> DataFrame:
    """Load the files that tasks reference under `root`, using the `input_files` schema.

    A path may be a glob or a directory of files up to 2 GB each. '{container}' in `root` is
    replaced with the file's blob_storage_container, e.g. 's3a://{container}'.
    """
    spark = tasks.sparkSession
    file_dfs = [no_rows(tasks.sparkSession, schemas.INPUT_FILES)]
    for container, name in (
        _extract_file_references(tasks)
        .select("container", "name")
        .dropna()
        .distinct()
        .collect()
    ):
        location = f"{root.rstrip('/').replace('{container}', container)}/{name}"
        try:
            with reading(location):
                files = spark.read.load(
                    location, "binaryFile", recursiveFileLookup=True
                )
        except InputNotFound:
            continue
        file_dfs.append(files.select(lit(name), lit(container), "content"))
    return reduce(DataFrame.union, file_dfs)


def _repartition_files(files: DataFrame, total_bytes: int = 0) -> DataFrame:
    """Distribute files totaling `total_bytes` across cores, regardless of layout or naming."""
    return repartition_by_workload(
        files, "file", xxhash64("content"), pieces=total_bytes // _BYTES_PER_TASK
    )


def _file_key(container: Column, path: Column) -> Column:
    return to_json(array(container, path))


def _extract_file_references(tasks: DataFrame) -> DataFrame:
    """Return one row per config and required input, skipping parameters with a null path."""
    inputs = (
        struct(
            lit(rank).alias("rank"),
            lit(name).alias("input"),
            lit("counts" if name == "data" else "pmfs").alias("table"),
            coalesce(f"{field}.blob_storage_container", lit("")).alias("container"),
            col(f"{field}.path").alias("name"),
        )
        for rank, (name, field) in enumerate(_INPUT_FIELDS.items())
    )
    references = tasks.select("path", "job_id", "task_id", inline(array(*inputs)))
    return references.where("name IS NOT NULL OR input = 'data'")


def _resolve_file_references(
    references: DataFrame, available_files: DataFrame
) -> DataFrame:
    """Add each reference's `file` key from container '', else its own container, else null."""
    name = col("name")
    return (
        references.join(
            available_files.toDF("local"),
            col("local") == _file_key(lit(""), name),
            "left",
        )
        .join(
            available_files.toDF("remote"),
            col("remote") == _file_key(col("container"), name),
            "left",
        )
        .select(*references.columns, coalesce("local", "remote").alias("file"))
    )


def _aggregate_by_config(validated_refs: DataFrame) -> DataFrame:
    def get_file_id(input_name: str) -> Column:
        return F.max(when(col("input") == input_name, col("number")))

    rank_if_failed = when(col("error").isNotNull(), col("rank"))
    return validated_refs.groupBy("path").agg(
        min_by("input", rank_if_failed).alias("failed_input"),
        min_by("error", rank_if_failed).alias("file_error"),
        get_file_id("data").alias("data_file"),
        array(*map(get_file_id, PARAMETERS.values())).alias("pmf_files"),
    )


def _validate_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        errors = list(
            map(_get_read_error, batch["content"], batch["table"].to_pylist())
        )
        results = batch.select(["file", "table", "size"])
        yield results.append_column("problem", pa.array(errors, pa.string()))


def _get_read_error(content: pa.BinaryScalar, table: str) -> str | None:
    """Read the whole file with the table's schema and return the error, or None on success."""
    try:
        for batch in _read_batches(content, _ARROW_SCHEMAS[table]):
            batch.validate(full=True)
    except (pa.ArrowException, OSError, ValueError) as error:
        return ascii(error)
    return None


def _decode_files(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_id, content in zip(batch["file"], batch["content"]):
            for decoded in _read_batches(content, schema):
                yield decoded.append_column(
                    "file", pa.repeat(file_id, decoded.num_rows)
                )


def _read_batches(
    content: pa.BinaryScalar, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    parquet_file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
    file_cols = parquet_file.schema_arrow.names
    missing_cols = [name for name in schema.names if file_cols.count(name) != 1]
    if missing_cols not in ([], [_OPTIONAL_COLUMN]):
        raise ValueError(f"the file lacks the columns {missing_cols}")
    expected_type = schema.field("value").type
    actual_type = parquet_file.schema_arrow.field("value").type
    if _is_numeric_type(expected_type) and not _is_numeric_type(actual_type):
        raise ValueError(f"the counts are {actual_type}, not numbers")
    if not _is_numeric_type(expected_type) and not (
        actual_type.num_fields == 1 and _is_numeric_type(actual_type.field(0).type)
    ):
        missing_cols.append("value")
    for batch in parquet_file.iter_batches(use_threads=False):
        columns = (
            (
                pa.nulls(len(batch), f.type)
                if f.name in missing_cols
                else _cast(batch[f.name], f.type)
            )
            for f in schema
        )
        yield pa.record_batch(list(columns), schema.names)


def _cast(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    if pa.types.is_floating(values.type):
        values = pc.if_else(pc.is_nan(values), None, pc.trunc(values))
    return values.cast(target_type)


def _is_numeric_type(dtype: pa.DataType) -> bool:
    return (
        pa.types.is_integer(dtype)
        or pa.types.is_floating(dtype)
        or pa.types.is_decimal(dtype)
    )
