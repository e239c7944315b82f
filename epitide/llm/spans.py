"""Text spans as arrays of (start, end, kind), with zero-based, end-exclusive code point offsets."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    ceil,
    coalesce,
    concat,
    concat_ws,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from epitide.functions.arrays import bind, index_range

_BLOCK = 512


def prefix_scan(values: Column, combine) -> Column:
    """Compute an inclusive prefix scan with `combine` in log2(n) passes over the array."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc, lambda value, i: coalesce(combine(get(acc, i - stride), value), value)
        )

    def scan(array: Column) -> Column:
        num_passes = ceil(log2(size(array) + 1)).cast("int")
        return aggregate(index_range(num_passes), array, scan_step)

    return bind(values, scan)


def find_regex_spans(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as (start, end, text). Matches must be non-empty."""

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = when(
            size(matches) > 0, prefix_scan(strides, lambda a, b: a + b)
        ).otherwise(F.array())
        return zip_with(
            matches,
            ends,
            lambda match, end: struct(
                (end - length(match)).alias("start"),
                end.alias("end"),
                match.alias("text"),
            ),
        )

    return bind(regexp_extract_all(text, lit(pattern), 0), to_spans)


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans of the given kinds, preserving order."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format the spans as comma-separated `kind:start:end` entries."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def redact(text: Column, spans: Column, marker: str) -> Column:
    """Replace each run of overlapping spans with `marker`. Spans must be sorted by start.

    Text without spans, including null text, is returned unchanged.
    """

    def slice_text(blocks: Column, start: Column, end: Column) -> Column:
        # Indexing UTF-8 by code point requires a scan, so only scan the blocks covering the range.
        first_block = floor(start / _BLOCK)
        last_block = floor(end / _BLOCK)
        block_text = array_join(
            F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
        )
        return substring(block_text, start % _BLOCK + 1, end - start)

    def rebuild_text(sorted_spans: Column, blocks: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            start = coalesce(get(max_ends, i - 1), lit(0))
            segment = concat(slice_text(blocks, start, span["start"]), lit(marker))
            return when(span["start"] >= start, segment)

        suffix = slice_text(blocks, array_max(max_ends), length(text))
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def replace_spans(sorted_spans: Column) -> Column:
        blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK}}}"), 0)
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        redacted = bind(
            blocks,
            lambda b: bind(max_ends, lambda ends: rebuild_text(sorted_spans, b, ends)),
        )
        return when(size(sorted_spans) > 0, redacted).otherwise(text)

    return bind(spans, replace_spans)
