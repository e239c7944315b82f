"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names used by the operators, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "row_key row words lines hashes fingerprint component_id group kept step stratum quality "
    "spans score ids start token hits matches item_id n_words digest payload record node position"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two Words",
    "ÉCOLE İstanbul ΣΊΣΥΦΟΣ straße no break\u0085here\x00nul\x1cfile",
    "😀 emoji 😀😀 and 漢字かな交じり文 beside é marks",
    "line\r\nline\r\nline\n\n \nline",
]

_SYLLABLES = "ba ke li mo nu pra ste tho vin wer ös ña dé zu chi ol an es ur ix".split()


def prose(seed: int, words: int = 80) -> str:
    """Generate seeded text of pseudo-words with punctuation and line breaks."""
    rng = Random(seed)
    parts, is_sentence_start = [], True
    for _ in range(words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        separator = rng.choices((" ", ", ", ". ", ".\n"), (20, 2, 2, 1))[0]
        parts.append((word.title() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(parts).strip()


def build_edge_case_rows(*texts: str) -> list[tuple[int | None, str | None]]:
    """Build (doc_id, text) rows: `texts`, edge-case and long texts, then duplicate and null IDs."""
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, prose(900, 40_000), "x" * 100_000])
    )
    duplicate_id_rows = [(9000, prose(901))] * 2 + [(9000, prose(902))]
    return [*rows, *duplicate_id_rows, (None, prose(903)), (None, None)]


def table(
    spark: SparkSession, rows: Sequence[tuple], **dtypes: pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame, adding any missing `CONFLICTING_COLUMNS` as literals."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(dtypes, row)) for row in rows], pa.schema(dtypes)
    )
    extra_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in dtypes
    }
    return spark.createDataFrame(arrow_table).repartition(3).withColumns(extra_columns)


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def create_labels_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a labels DataFrame from (doc_id, quality) tuples."""
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def sort_nulls_first(rows) -> list:
    """Sort tuples with nulls first, matching the order returned by `Rows.pick`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
