"""Readers that load the input tables with their declared schemas."""

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit, substr
from pyspark.sql.types import ArrayType, DataType, NullType, NumericType, StructType

from epitide.errors import InputNotFound, InvalidPmf, UnreadableInput
from epitide.sources import schemas
from epitide.sources.storage import Storage, join

log = logging.getLogger(__name__)

SPLIT_SETTING = "spark.epitide.denseSplitBytes"
DEFAULT_SPLIT = "4m"

# Spark error conditions for a file that exists but cannot be read with the declared schema.
_READ_ERROR_CONDITIONS = (
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE_FOOTER",
    "CANNOT_MERGE_SCHEMAS",
    "UNABLE_TO_INFER_SCHEMA",
)


@contextmanager
def reading(path: str) -> Iterator[None]:
    """Re-raise Spark read errors inside the block as `InputNotFound` or `UnreadableInput`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() == "PATH_NOT_FOUND"
        ):
            raise InputNotFound(path) from error
        if any(condition in str(error) for condition in _READ_ERROR_CONDITIONS):
            raise UnreadableInput(f"cannot read {path}") from error
        raise


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, **source_types: DataType
) -> DataFrame:
    """Read a Parquet file, folder or glob pattern with a declared schema.

    Columns in `source_types` are read as the given type, then cast to the declared type.
    """
    declared_types = {field.name: field.dataType for field in schema}
    with reading(path):
        df = spark.read.schema(schemas.record(**declared_types | source_types)).parquet(
            path
        )
    for name in source_types:
        df = df.withColumn(name, col(name).cast(declared_types[name]))
    return df.select(schema.names)


def read_with_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call `read_fn`, limiting each task's input to the `SPLIT_SETTING` size or one row group.

    Counts compress to about a byte per row, so the default split size would put tens of millions
    of running sums in one task. Spark takes the split size from the session that opened the files,
    so they are read in a cloned session to avoid affecting other scans.
    """
    read_session = spark.newSession()
    view_name = f"dense_{uuid.uuid4().hex}"
    for key, value in spark.conf.getAll.items() - read_session.conf.getAll.items():
        # Application-level configs cannot be set at runtime and already apply to the new session.
        with suppress(AnalysisException):
            read_session.conf.set(key, value)
    split_size = spark.conf.get(SPLIT_SETTING, DEFAULT_SPLIT)
    read_session.conf.set("spark.sql.files.maxPartitionBytes", split_size)
    read_fn(read_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def read_column_type(spark: SparkSession, path: str, column: str) -> DataType:
    """Read a column's type from the Parquet footers, returning `NullType` if it is missing."""
    with reading(path):
        file_schema = spark.read.option("mergeSchema", True).parquet(path).schema
    return file_schema[column].dataType if column in file_schema.names else NullType()


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*columns).limit(0)


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON and CSV files recursively into the `stored_files` schema, with relative paths."""
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.{json,csv}")
    with reading(folder):
        files = reader.load(folder, "binaryFile")
    root = Storage(spark).qualified(folder)
    return files.select(
        substr("path", lit(len(root) + 2)).alias("path"),
        convert_timezone(None, lit("UTC"), "modificationTime").alias("modified_at"),
        col("content").cast("string"),
    )


def read_parameters(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read the version history of the distributions.

    If the `value` column is not a numeric array, it is replaced with nulls, so tasks that
    require it fail with 'not_a_pmf'. If `strict` is true, raise `InvalidPmf` instead.
    """
    value_type = read_column_type(spark, path, "value")
    if isinstance(value_type, ArrayType) and isinstance(
        value_type.elementType, NumericType
    ):
        return read_parquet(spark, path, schemas.PARAMETER_PMFS, value=value_type)
    error = InvalidPmf(
        f"value in {path} is {value_type.simpleString()}, not a list of numbers"
    )
    if strict:
        raise error
    log.warning("%s", error)
    fallback_schema = StructType(
        [field for field in schemas.PARAMETER_PMFS if field.name != "value"]
    )
    return read_parquet(spark, path, fallback_schema).withColumn(
        "value", lit(None).cast(schemas.DOUBLES)
    )


FIT_TABLES = ("fit_draws", "fit_dates", "sampler_steps")


class FitTables(NamedTuple):
    """Sampler output, with one DataFrame for each table in `FIT_TABLES`."""

    draws: DataFrame
    dates: DataFrame
    steps: DataFrame


def _lazy_table(name: str, schema: StructType) -> cached_property:
    return cached_property(
        lambda tables: read_parquet(tables.spark, tables.path(name), schema)
    )


@dataclass
class Tables:
    """The input tables in a folder, each stored as a file or dataset named `<table>.parquet`.

    Tables are loaded lazily, so the folder only needs to contain those that its jobs read.
    """

    spark: SparkSession
    folder: str

    jurisdictions = _lazy_table("jurisdictions", schemas.JURISDICTIONS)
    job_requests = _lazy_table("job_requests", schemas.JOB_REQUESTS)
    task_configs = _lazy_table("task_configs", schemas.TASK_CONFIGS)
    stored_files = _lazy_table("stored_files", schemas.STORED_FILES)
    site_files = _lazy_table("site_files", schemas.SITE_FILES)
    input_files = _lazy_table("input_files", schemas.INPUT_FILES)
    point_exclusions = _lazy_table("point_exclusions", schemas.POINT_EXCLUSIONS)
    review_sheets = _lazy_table("review_sheets", schemas.REVIEW_SHEETS)
    pmf_updates = _lazy_table("pmf_updates", schemas.PMF_UPDATES)
    fit_draws = _lazy_table("fit_draws", schemas.FIT_DRAWS)
    fit_dates = _lazy_table("fit_dates", schemas.FIT_DATES)
    sampler_steps = _lazy_table("sampler_steps", schemas.SAMPLER_STEPS)

    @cached_property
    def facility_counts(self) -> DataFrame:
        """The facility feed, loaded with `read_with_small_splits`."""
        path = self.path("facility_counts")
        schema = schemas.FACILITY_COUNTS
        return read_with_small_splits(
            self.spark, lambda spark: read_parquet(spark, path, schema)
        )

    @cached_property
    def count_splits(self) -> int:
        """The number of input splits in the facility feed; a size estimate that reads no rows."""
        return self.facility_counts.select().rdd.getNumPartitions()

    @cached_property
    def parameter_pmfs(self) -> DataFrame:
        """The version history of the distributions; see `read_parameters`."""
        return read_parameters(self.spark, self.path("parameter_pmfs"))

    @property
    def fits(self) -> FitTables:
        """The three sampler output tables."""
        return FitTables(self.fit_draws, self.fit_dates, self.sampler_steps)

    def files(self, folder: str | None = None) -> DataFrame:
        """Read the text files under `folder`, or return `stored_files` if no folder is given."""
        return (
            self.stored_files if folder is None else read_text_files(self.spark, folder)
        )

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return join(self.folder, f"{table_name}.parquet")
