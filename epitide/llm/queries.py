"""Queries that run each operator with production settings on the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from epitide.llm import (
    bpe,
    decontamination,
    pii,
    quality_classifier,
    quality_rules,
    quotations,
    secret_scan,
    simhash,
    token_store,
    warc,
)
from epitide.llm.corpus import read_table
from epitide.llm.encoders import LibraryEncoder, tokenizer_file
from epitide.llm.pii_examples import generate_synthetic_examples
from epitide.llm.spans import filter_by_kind, format_spans
from epitide.sources.scratch import create_scratch_folder

QUALITY_SCORE_THRESHOLD = 0.7
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2

# DuckDB SQL equivalent of `archived_pages`.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT
        page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY html) AS first_id
    FROM pages
)
SELECT
    page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 100 AND first_id < page_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM payloads
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on a 75% split of the labels and score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = quality_classifier.train_classifier(docs, labels.filter(~held_out))
    return quality_classifier.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int").alias("predicted"),
        size("attention").alias("n_passages"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, then read it back and return each record's metadata."""
    archive_dir = output_dir or create_scratch_folder(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archive(spark, archive_dir).select(
        "page_id",
        coalesce(octet_length("payload"), "payload_bytes").alias("payload_bytes"),
        coalesce(sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def bpe_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with the BPE automaton and hash both results."""
    return token_digests(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store and return their offsets, token counts and checksums."""
    store_dir = output_dir or create_scratch_folder(spark, "tokens")
    encoder = LibraryEncoder(tokenizer_file(WORD_TOKENIZER, tokenizer_dir))
    token_store.write_token_store(
        read_table(spark, data_dir, "documents"), store_dir, encoder, END_ID
    )
    return token_store.read_token_store(spark, store_dir).select(
        "doc_id",
        "start",
        bpe.id_count("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and spans of the secrets detected in each document."""
    findings = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return _summarize_spans(findings, list(secret_scan.BASE_PATTERNS))


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and spans of the PII detected in each document."""
    tagger = pii.train_tagger(generate_synthetic_examples(spark))
    findings = pii.find_personal_data(read_table(spark, data_dir, "documents"), tagger)
    return _summarize_spans(findings, pii.BASE_KINDS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality_rules.evaluate_quality(docs, labels).drop("row_key")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, items)


def reply_ordered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each conversation's messages into reply order and strip quoted text."""
    return quotations.build_conversations(read_table(spark, data_dir, "conversations"))


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's packed `ids`, token count, and digests of the ids and decoded text."""
    codec = bpe.AutomatonCodec(tokenizer_file(BYTE_TOKENIZER, tokenizer_dir))
    return bpe.round_trip(docs, codec).select(
        "doc_id",
        bpe.id_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def _summarize_spans(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return per-kind counts and a digest of the pattern-matched spans, plus all spans as text."""
    spans = col("spans")
    return findings.select(
        "doc_id",
        *(
            size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(spans, *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
