"""Find and remove documents that contain exact or near matches of benchmark items.

The search never shuffles the corpus. The benchmark is split into blocks of bounded size, and each
block's index is sent to the executors that scan the documents.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    inline,
    length,
    sort_array,
    struct,
    xxhash64,
)

from epitide.llm.batches import map_texts
from epitide.llm.benchmark_index import BenchmarkIndex, MatchSettings
from epitide.llm.corpus import row_key, valid_text, exclude_by_row_key
from epitide.llm.ordering import with_running_total
from epitide.sources.scratch import materialize

BLOCK_CHARS = 2_000_000

_HITS = pa.list_(pa.struct({"item_key": pa.int64(), "distance": pa.int32()}))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return `row_key`, `item_id` and edit `distance` for each benchmark item found in `docs`.

    `benchmark` has columns (item_id, text). Null or empty texts and items never match. Items with
    duplicate text are searched once and reported under each id. Each block has at most
    `block_chars` characters plus one item, and requires one pass over the documents.
    """
    items = benchmark.select("item_id", valid_text()).withColumn(
        "item_key", xxhash64("text")
    )
    texts = docs.select(row_key(docs).alias("row_key"), valid_text())
    hits = [
        _search_block(texts, block, settings)
        for block in _iter_item_blocks(items, block_chars)
    ]
    matches = reduce(DataFrame.union, hits).join(items.drop("text"), "item_key")
    return matches.select("row_key", "item_id", "distance").distinct()


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return `doc_id`, `contaminated` and `matches` (item_id, distance) for each row of `docs`."""
    match_list = sort_array(collect_list(struct("item_id", "distance"))).alias(
        "matches"
    )
    matches = materialize(
        find_contamination(docs, benchmark, settings).groupBy("row_key").agg(match_list)
    )
    joined = docs.select(row_key(docs).alias("row_key")).join(
        matches, "row_key", "left"
    )
    return joined.select(
        "row_key.doc_id",
        col("matches").isNotNull().alias("contaminated"),
        coalesce("matches", array()).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows of `docs` that contain a benchmark item, preserving all columns."""
    return exclude_by_row_key(
        docs,
        materialize(find_contamination(docs, benchmark, settings).select("row_key")),
    )


def _iter_item_blocks(items: DataFrame, block_chars: int) -> Iterator[pa.Table]:
    """Yield deduplicated items in blocks. Always yields at least one block, which may be empty."""
    distinct_items = items.select("item_key", "text").distinct()
    with_offsets = with_running_total(
        distinct_items, ["item_key"], length("text") + 1, "chars_before"
    )
    block_col = floor(col("chars_before") / block_chars)
    for block_id in range((with_offsets.agg(F.max(block_col)).first()[0] or 0) + 1):
        yield with_offsets.filter(block_col == block_id).toArrow().sort_by("item_key")


def _search_block(
    texts: DataFrame, block: pa.Table, settings: MatchSettings
) -> DataFrame:
    index = BenchmarkIndex(block["text"].to_pylist(), settings)
    keys = block["item_key"].to_pylist()

    def search_batch(batch: pa.Array) -> list[pa.Array]:
        results = index.search(batch.to_pylist())
        return [
            pa.array(
                [[(keys[i], matches[i]) for i in matches] for matches in results], _HITS
            )
        ]

    hits = map_texts(
        texts, search_batch, "hits array<struct<item_key: long, distance: int>>"
    )
    return materialize(hits.select("row_key", inline("hits")))
