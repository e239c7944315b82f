"""Reconstruct conversations from message threads and strip quoted text.

A quote is a block of lines prefixed with one `>` per nesting level. Its normalised lines and
sentences are hashed and joined to the earlier messages where they first appeared. A message's
parent is the message it quotes most directly, falling back to the previous message.
"""

import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from epitide.llm.batches import map_texts
from epitide.llm.corpus import valid_text
from epitide.llm.ordering import depth_first_order, with_row_number
from epitide.sources.scratch import materialize

MESSAGES_PER_PART = 256

_MARKERS = re.compile(r" {0,3}>(?:[ \t]*>)*+")
_FENCE = re.compile(r" {0,3}(```|~~~)[^`]*$")
# Attribution lines that email clients add before a quote, in English, German, French and Spanish.
_ATTRIBUTION = re.compile(
    r"\b(wrote|writes|said|schrieb\b.{0,120}|a écrit|escribió)\s?:\s*$"
)
_SENTENCE_END = re.compile(r"[.!?]\s|[。！？]|\n[ \t\r]*\n")
_WORD = re.compile(r"\w+")
_QUOTED_PASSAGE_TYPE = pa.struct(
    dict.fromkeys(("quote", "level", "passage", "length"), pa.int64())
)


class ParsedMessage(NamedTuple):
    """Unquoted `text`, its passage hashes, and (quote, level, passage, length) per quoted passage."""

    text: str
    passages: list[int]
    quoted: list[tuple[int, int, int, int]]


def build_conversations(
    messages: DataFrame, part_messages: int = MESSAGES_PER_PART
) -> DataFrame:
    """Group the output of `thread_messages` by `conv_id` and `part`, with `messages` in reply order.

    Conversations are split into parts of at most `part_messages` messages to bound row size.
    """
    threaded = thread_messages(messages)
    message = struct(*(name for name in threaded.columns if name != "conv_id"))
    part = floor(col("position") / part_messages).alias("part")
    return threaded.groupBy("conv_id", part).agg(
        count("*").alias("n_messages"),
        F.sum("n_quotes").alias("n_quotes"),
        F.sum(size("links")).alias("n_linked_quotes"),
        sort_array(collect_list(message)).alias("messages"),
    )


def thread_messages(messages: DataFrame) -> DataFrame:
    """Assign each row of `messages` (conv_id, turn, role, text) its `position` in reply order.

    Reply order is a depth-first traversal of the reply tree, visiting earlier replies first, and
    `depth` is the number of ancestors. `text` has quotes and attribution lines removed; null text
    becomes empty. `links` lists the nesting level and source turn of each resolved quote, starting
    with the quote that determined the parent.

    Quotes are resolved within a conversation, and a null `conv_id` is its own conversation. Null
    turns sort last; ties are broken by role and text hash. Duplicate rows are preserved.
    """
    parsed = _parse_messages(messages)
    sort_keys = ["conv_id", col("turn").asc_nulls_last(), "role", "text_hash", "copy"]
    nodes = with_row_number(parsed, sort_keys, "node")
    links = materialize(_resolve_quote_sources(nodes))

    roots = nodes.groupBy("conv_id").agg(F.min("node").alias("node"))
    roots = roots.select("node", lit(True).alias("opens"))
    parent = when(col("opens").isNull(), coalesce("source", col("node") - 1))
    tree = nodes.select("node").join(roots, "node", "left").join(links, "node", "left")
    positions = depth_first_order(
        materialize(tree.select("node", parent.alias("parent")))
    )
    threaded = nodes.join(positions, "node").join(links, "node", "left")
    return threaded.select(
        "conv_id",
        "position",
        "depth",
        "turn",
        "role",
        "text",
        size(array_distinct("quoted.quote")).alias("n_quotes"),
        coalesce("links", array()).alias("links"),
    )


def parse_message(text: str) -> ParsedMessage:
    """Split a message into unquoted text and quotes. Text without quotes is left unchanged."""
    blocks = [
        (level, [line for _, line in lines])
        for level, lines in groupby(_parse_quote_levels(text), itemgetter(0))
    ]
    for (level, lines), (next_level, _) in zip(blocks, blocks[1:]):
        if next_level > level:
            while lines and not lines[-1].strip():
                lines.pop()
            if lines and _ATTRIBUTION.search(lines[-1]):
                lines.pop()
    unquoted = ["\n".join(lines) for level, lines in blocks if level == 0]
    if len(blocks) > 1:
        unquoted = [block.strip("\r\n") for block in unquoted if block.strip()]
    quoted = [
        (block_index, level, passage_hash, length)
        for block_index, (level, lines) in enumerate(blocks)
        if level > 0
        for passage_hash, length in _hash_passages("\n".join(lines)).items()
    ]
    text = "\n\n".join(unquoted)
    return ParsedMessage(text, list(_hash_passages(text)), quoted)


def _parse_quote_levels(text: str) -> Iterator[tuple[int, str]]:
    """Yield each line's quote level and content. Fenced code is never treated as a quote."""
    in_code = False
    for line in text.split("\n"):
        markers = None if in_code else _MARKERS.match(line)
        in_code ^= bool(_FENCE.match(line))
        yield (markers[0].count(">"), line[markers.end() :]) if markers else (0, line)


def _hash_passages(text: str) -> dict[int, int]:
    """Return {hash: length} for all lines and sentences. Sentences still match when re-wrapped."""
    normalized = unicodedata.normalize("NFKC", text).casefold()
    segments = {*normalized.split("\n"), *_SENTENCE_END.split(normalized)}
    passages = sorted({" ".join(_WORD.findall(segment)) for segment in segments} - {""})
    return {
        xxh64_intdigest(passage.encode()) - 2**63: len(passage) for passage in passages
    }


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse and materialize messages. The unique `copy` id lets duplicate rows span partitions."""

    def parse_batch(texts: pa.Array) -> list[pa.Array]:
        columns = zip(*map(parse_message, texts.to_pylist()))
        return list(
            map(
                pa.array,
                columns,
                (pa.string(), pa.list_(pa.int64()), pa.list_(_QUOTED_PASSAGE_TYPE)),
            )
        )

    quoted_type = "array<struct<quote: long, level: long, passage: long, length: long>>"
    text_hash = xxhash64("text").alias("text_hash")
    rows = messages.select("conv_id", "turn", "role", text_hash, valid_text())
    parsed = map_texts(
        rows, parse_batch, f"text string, passages array<long>, quoted {quoted_type}"
    )
    return materialize(parsed.withColumn("copy", monotonically_increasing_id()))


def _resolve_quote_sources(nodes: DataFrame) -> DataFrame:
    """Return the parent (`source`) and all `links` for each `node` with a resolved quote.

    Each passage is attributed to the first message containing it, so the join is many-to-one.
    A quote's source is the message that accounts for the most matched characters.
    """
    join_key = struct("conv_id", "passage").alias("key")
    by_passage = nodes.withColumn("passage", explode("passages")).groupBy(join_key)
    sources = by_passage.agg(
        F.min("node").alias("source"), min_by("turn", "node").alias("turn")
    )
    quoted = nodes.select("conv_id", "node", inline("quoted")).withColumn(
        "key", join_key
    )
    matched_sources = materialize(
        sources.join(quoted.select("key").distinct(), "key", "left_semi")
    )
    candidates = (
        quoted.join(matched_sources, "key")
        .filter(col("source") < col("node"))
        .groupBy("node", "quote", "level", "source", "turn")
        .agg(F.sum("length").alias("length"))
    )
    sort_key = struct("level", -col("length"), -col("source"), "source", "turn")
    resolved = candidates.groupBy("node", "quote").agg(F.min(sort_key).alias("link"))
    ranked = resolved.groupBy("node").agg(
        sort_array(collect_list("link")).alias("ranked")
    )
    links = transform(
        "ranked",
        lambda link: struct(link["level"].alias("level"), link["turn"].alias("turn")),
    )
    return ranked.select(
        "node", col("ranked")[0]["source"].alias("source"), links.alias("links")
    )
