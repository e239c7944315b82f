"""The pipeline on planted cases, and the queries on the sample tables."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from epitide.llm import queries
from epitide.llm.encoders import tokenizer_file
from tests.comparison import assert_same_rows
from tests.llm.corpora import create_documents_df, sort_nulls_first, prose
from tests.results import Rows, collect_concurrently

BENCHMARK_ITEM = prose(500, 30)
CLEAN_DOCS = [
    *((n, prose(n)) for n in range(70)),
    (None, prose(70)),
    (71, prose(71, 30_000)),
]
# The password is made up for the test.
DOC_WITH_SECRET = (100, f"{prose(100)} password=hunter2hunter2 end")
REJECTED_DOCS_BY_STEP = {
    "quality_rules": [
        (201, None),
        (202, ""),
        (203, prose(203).replace(" ", "$$ ")),
        (None, "x"),
    ],
    "simhash_near_dedup": [
        (204, prose(1)),
        (205, prose(2).replace("\n", " ") + " "),
        CLEAN_DOCS[3],
    ],
    "benchmark_decontamination": [(206, f"{prose(206)} {BENCHMARK_ITEM}")],
    "secret_scans": [],
}


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def read_output_table(folder: str, name: str) -> Rows:
    return Rows(pq.read_table(Path(folder, f"{name}.parquet")).to_pylist())


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = [
        *CLEAN_DOCS,
        DOC_WITH_SECRET,
        *(row for rows in REJECTED_DOCS_BY_STEP.values() for row in rows),
    ]
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(str(folder / "documents.parquet"))
    marks = pa.table({"doc_id": [*range(70), 203], "quality": [1] * 70 + [0]})
    pq.write_table(marks, folder / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    def maker(query):
        return lambda: query(spark, sample_dir)

    chosen = (
        queries.quality_scores,
        queries.quality_verdicts,
        queries.bpe_round_trips,
        queries.stored_tokens,
        queries.benchmark_leaks,
        queries.secret_findings,
        queries.personal_data_findings,
        queries.near_duplicates,
        queries.reply_ordered_conversations,
    )
    return collect_concurrently(**{query.__name__: maker(query) for query in chosen})


def test_each_stage_drops_its_own_cases_and_keeps_the_columns(
    spark, planted_dir, tmp_path
):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, planted_dir).write.parquet(str(tmp_path / name))
        kept = spark.read.parquet(str(tmp_path / name))
        assert kept.schema == docs.schema
        dropped = docs.select("doc_id").exceptAll(kept.select("doc_id"))
        assert Rows(dropped).pick("doc_id") == [
            row[0] for row in sort_nulls_first(REJECTED_DOCS_BY_STEP[name])
        ]
        docs = kept
    assert all(row["n_chars"] == len(row["text"]) for row in Rows(docs))


def test_the_pipeline_encodes_what_is_left(spark, planted_dir):
    left = [*CLEAN_DOCS, (100, f"{prose(100)} <secret> end")]
    found = Rows(corpus_pipeline.run(spark, planted_dir)).pick(
        "doc_id", "decoded_sha256"
    )
    assert found == sort_nulls_first(
        (doc_id, sha256(text.encode())) for doc_id, text in left
    )


def test_every_stage_takes_an_empty_table(spark, planted_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, create_documents_df(spark, []), planted_dir).isEmpty()


def test_quality_is_judged_as_the_labels_say(sample, sample_dir):
    quality = dict(read_output_table(sample_dir, "labels").pick("doc_id", "quality"))
    scores = sample["quality_scores"]
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2) for r in scores
    )
    unseen = [row for row in scores.where(held_out=True) if row["doc_id"] in quality]
    assert (
        np.mean([row["predicted"] == quality[row["doc_id"]] for row in unseen]) > 0.97
    )
    verdicts = sample["quality_verdicts"].where(base_failed=False)
    judged = [row for row in verdicts if row["doc_id"] in quality]
    assert np.mean([row["kept"] == quality[row["doc_id"]] for row in judged]) > 0.97


def test_token_digests_are_those_of_the_library(sample, sample_dir):
    names = queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER
    by_bytes, by_words = (
        Tokenizer.from_file(str(tokenizer_file(name))) for name in names
    )
    trips, places, start = [], [], 0
    for doc_id, text in read_output_table(sample_dir, "documents").pick(
        "doc_id", "text"
    ):
        ids = np.array(by_bytes.encode(text, add_special_tokens=False).ids, "<u4")
        trips.append((doc_id, len(ids), sha256(ids.tobytes()), sha256(text.encode())))
        ids = np.array([*by_words.encode(text, add_special_tokens=False).ids, 2], "<u4")
        places.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(tuple(row.values()) for row in sample["bpe_round_trips"]) == trips
    assert sorted(tuple(row.values()) for row in sample["stored_tokens"]) == places


def test_verbatim_leaks_and_copies_are_all_found(sample, sample_dir):
    texts = dict(read_output_table(sample_dir, "documents").pick("doc_id", "text"))
    items = read_output_table(sample_dir, "benchmark").pick("text")
    verbatim = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged = set(sample["benchmark_leaks"].where(contaminated=True).pick("doc_id"))
    assert verbatim <= flagged and 0 < len(flagged) <= 1.1 * len(verbatim)
    groups = sample["near_duplicates"]
    assert len({(texts[r["doc_id"]], r["component_id"]) for r in groups}) == len(
        {*texts.values()}
    )
    assert all(
        row["fingerprint"] == f"{int(row['fingerprint'], 16):016x}" for row in groups
    )


@pytest.mark.parametrize("name", ["secret_findings", "personal_data_findings"])
def test_span_reports_count_and_digest_their_base_spans(sample, name):
    assert any(row["spans"] for row in sample[name])
    for row in sample[name]:
        base = [
            span for span in row["spans"].split(",") if f"n_{span.split(':')[0]}" in row
        ]
        assert row["base_sha256"] == sha256(",".join(base).encode())
        assert sum(row[column] for column in row if column.startswith("n_")) == len(
            base
        )


def test_conversations_without_quotes_come_back_as_they_are(sample, sample_dir):
    parts = sample["reply_ordered_conversations"]
    found = [
        (row["conv_id"], m["position"], m["text"])
        for row in parts
        for m in row["messages"]
    ]
    assert sorted(found) == read_output_table(sample_dir, "conversations").pick(
        "conv_id", "turn", "text"
    )


def test_archived_pages_equal_their_statement(spark, sample_dir):
    database = duckdb.connect()
    database.register("pages", pq.read_table(Path(sample_dir, "pages.parquet")))
    expected = database.sql(queries.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_same_rows(queries.archived_pages(spark, sample_dir), expected)
