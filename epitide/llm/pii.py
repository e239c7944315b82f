"""PII detection using validated regex matches and a conditional random field over word shapes.

The regexes detect strictly formatted values. The CRF tagger adds entities that are recognizable
only by shape and context, such as names, street addresses and numbers in local formats. Each line
is tagged as a separate sequence of words.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8, xxhash64

from epitide.llm import crf
from epitide.llm.batches import (
    flatten,
    map_texts,
    sizes_to_offsets,
    slice_batches,
    unflatten,
    word_bounds,
)
from epitide.llm.corpus import valid_text
from epitide.llm.spans import redact

BASE_KINDS = ("email", "ip", "card", "phone")
SPANS = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
)
MAX_EXAMPLES = 20_000
MAX_EXAMPLE_CHARS = 1000

Span = tuple[int, int, str]

# The email regex consumes a local part even without a domain, and the IP regex never starts
# mid-number. This keeps the search linear on long alphanumeric runs without changing the results.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

_SPANS_DDL = "array<struct<start: int, end: int, kind: string>>"
_CLOSING_MARKS = ".,;:!?"
_MIN_WORD_COUNT = 5
_SHAPE_LENGTH = 32


class Tagger(NamedTuple):
    """A trained CRF with BIO labels: 0 is outside, 2k + 1 begins kind k and 2k + 2 continues it."""

    kinds: list[str]
    vocabulary: list[str]
    feature_ids: dict[str, int]
    weights: crf.Weights


class _WordBatch(NamedTuple):
    """A batch of texts split into words. Positions are code point offsets into the batch."""

    spelling: pa.DictionaryArray
    starts: np.ndarray
    ends: np.ndarray
    line_offsets: np.ndarray
    text_starts: np.ndarray


def train_tagger(examples_df: DataFrame, max_examples: int = MAX_EXAMPLES) -> Tagger:
    """Train a tagger on `text` labelled with `spans` of (start, end, kind) in code points.

    At most `max_examples` rows are used, sampled by hash. No text may exceed `MAX_EXAMPLE_CHARS`
    characters. A tagger trained on no examples predicts no spans.
    """
    df = examples_df.select(valid_text(), "spans").orderBy(xxhash64("text", "spans"))
    if not df.filter(F.length("text") > MAX_EXAMPLE_CHARS).isEmpty():
        raise ValueError(
            f"cut the examples into pieces of at most {MAX_EXAMPLE_CHARS} characters"
        )
    table = df.limit(max_examples).toArrow()
    spans = [
        [span for span in row_spans or [] if span and None not in span.values()]
        for row_spans in table["spans"].to_pylist()
    ]
    kinds = sorted({span["kind"] for row_spans in spans for span in row_spans})
    if set(kinds) & set(BASE_KINDS):
        raise ValueError(f"the kinds {BASE_KINDS} are reserved for the patterns")

    words = _split_words(table["text"].combine_chunks())
    labels = np.zeros(len(words.starts), np.int64)
    for text_start, row_spans in zip(words.text_starts, spans):
        for span in row_spans:
            start = np.searchsorted(words.ends, text_start + span["start"], "right")
            end = np.searchsorted(words.starts, text_start + span["end"])
            labels[start:end] = 2 * kinds.index(span["kind"]) + 2
            labels[start:end][:1] -= 1
    prev_labels = np.roll(labels, 1)
    prev_labels[words.line_offsets[:-1]] = 0
    allowed = _allowed_transitions(len(kinds))
    labels -= ~allowed[prev_labels, labels]

    counts = pc.value_counts(
        _normalize_words(words.spelling.dictionary_decode())
    ).to_pylist()
    frequent_words = (
        entry["values"] for entry in counts if entry["counts"] >= _MIN_WORD_COUNT
    )
    vocabulary = sorted(word for word in frequent_words if not _DIGIT.search(word))
    tokens, features = _featurize_words(words.spelling, vocabulary)
    feature_names = sorted({name for row in features for name in row})
    feature_ids = {name: feature_id for feature_id, name in enumerate(feature_names, 1)}
    sequences = crf.Sequences(
        tokens, words.line_offsets, _encode_features(features, feature_ids)
    )
    weights = crf.fit(sequences, labels, allowed, len(feature_names) + 1)
    return Tagger(kinds, vocabulary, feature_ids, weights)


def find_personal_data(df: DataFrame, tagger: Tagger) -> DataFrame:
    """Return `doc_id` and PII `spans`, sorted by start and kind, for each (doc_id, text) row.

    Spans of the `BASE_KINDS` come from the regexes and may overlap each other. Tagger spans are
    added unless they overlap a regex span. Null and empty texts have no spans.
    """
    texts_df = df.select("doc_id", valid_text())
    return map_texts(
        texts_df, lambda batch: [_detect_spans(tagger, batch)], f"spans {_SPANS_DDL}"
    )


def redact_personal_data(
    df: DataFrame, tagger: Tagger, marker: str = "<personal>"
) -> DataFrame:
    """Replace the spans `find_personal_data` detects with `marker`, keeping all rows and columns.

    Overlapping spans share one marker. Null texts stay null, and invalid UTF-8 bytes become
    U+FFFD. Only the text column is sent to the Python workers, and no shuffle is needed.
    """

    def detect_pii(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays(
            [_detect_spans(tagger, batch["text"]) for batch in batches]
        )

    spans = arrow_udf(detect_pii, _SPANS_DDL)(valid_text())
    return df.withColumn("text", redact(make_valid_utf8("text"), spans, marker))


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's validated leftmost non-overlapping matches, sorted by start and kind."""
    spans = []
    if "@" in text:
        spans += [
            (*match.span(), "email") for match in _EMAIL.finditer(text) if match[1]
        ]
    if _DIGIT.search(text):
        checks = (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        )
        for kind, pattern, is_valid in checks:
            spans += [
                (*m.span(), kind) for m in pattern.finditer(text) if is_valid(m[0])
            ]
    return sorted(spans, key=lambda span: span[0])


def predict_spans(tagger: Tagger, texts: pa.Array) -> list[list[Span]]:
    """Predict each text's spans by Viterbi decoding, stripping trailing punctuation."""
    words = _split_words(texts)
    tokens, features = _featurize_words(words.spelling, tagger.vocabulary)
    sequences = crf.Sequences(
        tokens, words.line_offsets, _encode_features(features, tagger.feature_ids)
    )
    labels = crf.viterbi(tagger.weights, sequences)
    next_labels = np.append(labels[1:], 0)
    first_indices = np.flatnonzero(labels % 2)
    last_indices = np.flatnonzero(
        (labels > 0) & ((next_labels == 0) | (next_labels % 2 == 1))
    )
    rows = np.searchsorted(words.text_starts, words.starts[first_indices], "right") - 1
    spans = [[] for _ in range(len(texts))]
    for row, first, last in zip(rows, first_indices, last_indices):
        last_word = words.spelling[last].as_py()
        start = words.starts[first] - words.text_starts[row]
        length = words.starts[last] - words.starts[first]
        length += len(last_word.rstrip(_CLOSING_MARKS) or last_word)
        spans[row].append(
            (int(start), int(start + length), tagger.kinds[labels[first] // 2])
        )
    return spans


def _detect_spans(tagger: Tagger, texts: pa.Array) -> pa.Array:
    regex_spans = map(pattern_spans, texts.to_pylist())
    return pa.array(
        list(map(_merge_spans, regex_spans, predict_spans(tagger, texts))), SPANS
    )


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    digits = _DIGIT.findall(match)[::-1]
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (
        12 <= len(digits) <= 19
        and (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0
    )


def _is_phone(match: str) -> bool:
    return 9 <= len(_DIGIT.findall(match)) <= 15


def _merge_spans(based: list[Span], tagged: list[Span]) -> list[Span]:
    starts = [start for start, _, _ in based]
    max_ends = [0, *accumulate((end for _, end, _ in based), max)]
    non_overlapping = [
        span for span in tagged if max_ends[bisect_left(starts, span[1])] <= span[0]
    ]
    return sorted(based + non_overlapping, key=lambda span: span[0])


def _allowed_transitions(num_kinds: int) -> np.ndarray:
    """Build the BIO transition mask: an inside label may only follow a label of the same kind."""
    labels = np.arange(2 * num_kinds + 1)
    kind_ids = (labels + 1) // 2
    return (labels == 0) | (labels % 2 == 1) | (kind_ids[:, None] == kind_ids)


def _split_words(texts: pa.Array) -> _WordBatch:
    data, offsets = flatten(texts)
    starts, ends = word_bounds(data, offsets)
    words_and_gaps = unflatten(
        data, np.append(np.c_[starts, ends], len(data)), pa.string()
    )
    words = words_and_gaps.take(np.arange(0, 2 * len(starts), 2)).dictionary_encode()
    line_starts = np.concatenate([offsets, np.flatnonzero(data == ord("\n"))])
    char_offsets = sizes_to_offsets(data & 0xC0 != 0x80)
    line_offsets = np.unique(np.searchsorted(starts, line_starts))
    return _WordBatch(
        words,
        char_offsets[starts],
        char_offsets[ends],
        line_offsets,
        char_offsets[offsets[:-1]],
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_rtrim(pc.utf8_lower(words), _CLOSING_MARKS)


def _featurize_words(
    words: pa.DictionaryArray, vocabulary: list[str]
) -> tuple[np.ndarray, list[list[str]]]:
    """Return dictionary-encoded features: an index per word and the distinct feature lists."""
    shapes = words.dictionary
    for pattern, symbol in (
        (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
        (r"\p{Lu}", "A"),
        (r"\p{N}", "9"),
    ):
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shapes = shapes.dictionary_encode()
    term_ids = pc.index_in(
        _normalize_words(words.dictionary), pa.array(vocabulary, pa.string())
    )
    terms = [*vocabulary, "?"]
    unique_shapes = shapes.dictionary.to_pylist()
    pairs = shapes.indices.to_numpy().astype(np.int64) * len(terms)
    pairs += term_ids.fill_null(len(vocabulary)).to_numpy()
    pairs, pair_indices = np.unique(pairs, return_inverse=True)
    features = [
        list(
            _word_features(unique_shapes[pair // len(terms)], terms[pair % len(terms)])
        )
        for pair in pairs.tolist()
    ]
    return pair_indices[words.indices.to_numpy()], features


def _word_features(shape: str, term: str) -> Iterator[str]:
    short_shape = re.sub("AA+", "AA", shape.rstrip(_CLOSING_MARKS))
    yield f"word={term}"
    yield f"shape={short_shape[:_SHAPE_LENGTH]}"
    yield "outline=" + re.sub(r"(.)\1++", r"\1", short_shape)[:_SHAPE_LENGTH]
    yield "marks=" + "".join(sorted(set(short_shape) - set("Aa9")))[:_SHAPE_LENGTH]
    yield f"first={shape[0]}"
    yield f"last={shape[-1]}"
    yield "bias"


def _encode_features(
    features: list[list[str]], feature_ids: dict[str, int]
) -> np.ndarray:
    """Map feature names to ids. Features unseen in training map to 0, which has no weight."""
    encoded = [[feature_ids.get(name, 0) for name in row] for row in features]
    return np.array(encoded or np.zeros((0, 1)), np.int64)
