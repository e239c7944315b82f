"""Helpers for reading corpus tables and joining per-row results back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    xxhash64,
)

from epitide.sources.storage import join
from epitide.sources.tables import reading

WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet file or dataset `<name>.parquet` in `data_dir`."""
    path = join(data_dir, f"{name}.parquet")
    with reading(path):
        return spark.read.parquet(path)


def text_or_empty(column: str | Column = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(column, lit(""))


def valid_text(column: str = "text") -> Column:
    """Apply `text_or_empty` and replace invalid UTF-8 with U+FFFD, as Python workers require."""
    return make_valid_utf8(text_or_empty(column)).alias(column)


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def row_key(docs: DataFrame, *context_cols: str) -> Column:
    """Build a join key from `doc_id` and a text hash, so it works with null or duplicate ids.

    The hash also covers `context_cols`, for results that depend on more than the text.
    """
    content_hash = xxhash64(
        text_or_empty(docs["text"]), *(docs[name] for name in context_cols)
    )
    return struct(docs["doc_id"], content_hash.alias("content_hash"))


def exclude_by_row_key(
    docs: DataFrame, exclusions: DataFrame, *context_cols: str
) -> DataFrame:
    """Anti-join `docs` against `exclusions` on `row_key`, preserving all columns.

    The keys grow with the corpus, so they are never broadcast. A hash join avoids sorting texts.
    """
    keys = exclusions.select("row_key").hint("shuffle_hash")
    return docs.join(keys, row_key(docs, *context_cols) == keys["row_key"], "left_anti")


def quality_labels(labels: DataFrame) -> DataFrame:
    """Return one (doc_id, quality) row per document whose valid (0 or 1) labels all agree."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("highest")
    )
    return label_ranges.filter(col("quality") == col("highest")).drop("highest")
