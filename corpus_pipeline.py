"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. All
but the last preserve the schema of `docs`. Each stage's output is materialized as Parquet in the
cluster's shared checkpoint directory, so losing an executor recomputes at most the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from epitide.llm.corpus import read_table
from epitide.llm.decontamination import drop_contaminated
from epitide.llm.quality_rules import drop_low_quality
from epitide.llm.queries import token_digests
from epitide.llm.secret_scan import redact_secrets
from epitide.llm.simhash import drop_near_duplicates
from epitide.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, using thresholds certified against the `labels` table."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars`. No documents are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and compute a digest of the decoded text for round-trip checks."""
    return token_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", remove_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` in order to the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
