"""Batch text encoders. Token ids are serialized as little-endian unsigned 32-bit integers."""

import json
import os
import re
import struct
from collections.abc import Iterator
from copy import copy
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from string import ascii_letters, digits
from types import SimpleNamespace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from epitide.llm.batches import flatten, chunk_bounds, unflatten

ID_TYPE = np.dtype("<u4")

# Vocabulary files keep printable Latin-1 bytes as is and map the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SYMBOLS = [
    chr(0x100 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
]

_CUT_BEFORE, _CUT_BETWEEN = 1, 2
_CHARS_PER_CALL = 2048
_MAX_CACHED_CHUNKS = 690_000
_MAX_CACHED_CHUNK_LENGTH = 40
_LATIN_WORD = re.compile(r"[ \t\n\r]?([A-Za-zÀ-ÖØ-öø-ÿ]+)")
# Pre-tokenizer step that keeps words, digits and punctuation, and drops whitespace.
_WORD_SPLIT_CONFIG = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return Path(directory, name)


class CachingEncoder:
    """Base encoder that caches token ids per word, up to about 100 MB.

    Texts are split into chunks where the tokenizer would split them anyway: before the whitespace
    preceding a word, and between letters and a digit, period or comma. Texts are left unsplit for
    tokenizers not known to split at those boundaries. The tokenizer file is read on the driver.
    """

    def __init__(self, path: str | Path):
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        self.vocabulary_size = (
            max(Tokenizer.from_str(self.definition).get_vocab().values()) + 1
        )
        self._cuts = _build_split_table(config) * _splits_at_words(config)
        self._known = SimpleNamespace(value={})

    def for_job(self, spark: SparkSession) -> Self:
        """Return a copy whose cache is a broadcast variable, so workers reuse it across tasks."""
        encoder = copy(self)
        encoder._known = spark.sparkContext.broadcast({})
        return encoder

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text. Texts must not be null."""
        data, offsets = flatten(texts)
        split_types = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = split_types == _CUT_BEFORE
        # Ignore byte pairs that span two adjacent texts.
        is_boundary[offsets - 1] = False
        is_boundary[1:-1] |= split_types == _CUT_BETWEEN
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        chunks = unflatten(data, bounds, pa.string()).dictionary_encode()
        ids, id_offsets = flatten(self._look_up(chunks.dictionary).take(chunks.indices))
        return unflatten(ids, id_offsets[np.searchsorted(bounds, offsets)], pa.binary())

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Return the packed token ids of each chunk."""
        raise NotImplementedError

    def _look_up(self, unique_chunks: pa.Array) -> pa.Array:
        chunks = unique_chunks.to_numpy(zero_copy_only=False).tolist()
        cache = self._known.value
        encoded = list(map(cache.get, chunks))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        if cache_misses:
            for i, ids in zip(
                cache_misses, self.encode_chunks([chunks[i] for i in cache_misses])
            ):
                encoded[i] = ids
            for i in cache_misses[: _MAX_CACHED_CHUNKS - len(cache)]:
                if len(chunks[i]) <= _MAX_CACHED_CHUNK_LENGTH:
                    cache[chunks[i]] = encoded[i]
        return pa.array(encoded, pa.binary())


class LibraryEncoder(CachingEncoder):
    """Encoder backed by the `tokenizers` library, without special tokens, truncation or padding."""

    def __init__(self, path: str | Path):
        super().__init__(path)
        config = json.loads(self.definition)
        self._lower_cases = {"type": "Lowercase"} in _flatten_steps(
            config["normalizer"]
        )
        self._drops_spaces = (
            _splits_at_words(config)
            and _WORD_SPLIT_CONFIG in _flatten_steps(config["pre_tokenizer"])
            and not any(
                token.isspace() or _LATIN_WORD.fullmatch(token) for token in self.added
            )
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        matches = [
            self._drops_spaces and _LATIN_WORD.fullmatch(chunk) for chunk in chunks
        ]
        other_ids = self._through_all_steps(
            [c for c, match in zip(chunks, matches) if not match]
        )
        latin_ids = self._through_the_model([match[1] for match in matches if match])
        return [next(latin_ids if match else other_ids) for match in matches]

    def _through_all_steps(self, chunks: list[str]) -> Iterator[bytes]:
        for start, end in chunk_bounds(
            [len(chunk) for chunk in chunks], _CHARS_PER_CALL
        ):
            words = chunks[start:end]
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            yield from pack_ids(np.array(encoding.ids), offsets)

    def _through_the_model(self, words: list[str]) -> Iterator[bytes]:
        """Fast path for Latin-1 words: skip NFC and pre-tokenization, which dominate runtime."""
        tokenize = self._tokenizer.model.tokenize
        text = " ".join(words).lower() if self._lower_cases else " ".join(words)
        byte_level_text = text.encode().decode("latin-1").translate(BYTE_SYMBOLS)
        for word in byte_level_text.split(BYTE_SYMBOLS[ord(" ")]):
            ids = [token.id for token in tokenize(word)]
            yield struct.pack(f"<{len(ids)}I", *ids)


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Serialize the token ids between each pair of consecutive offsets to bytes."""
    packed = ids.astype(ID_TYPE).tobytes()
    return [
        packed[start:end]
        for start, end in pairwise((offsets * ID_TYPE.itemsize).tolist())
    ]


def _build_split_table(config: dict) -> np.ndarray:
    """Build a lookup table of splits by byte pair, excluding any in or next to an added token."""
    letters = list(ascii_letters.encode())
    numerals = list(digits.encode())
    # Non-ASCII whitespace starts with one of the UTF-8 lead bytes C2, E1, E2 and E3.
    word_starts = [*letters, *numerals, *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
    table = np.zeros((256, 256), np.uint8)
    table[np.ix_(list(b" \t\n\r"), word_starts)] = _CUT_BEFORE
    table[np.ix_(letters, [*b".,", *numerals])] = table[np.ix_(numerals, letters)] = (
        _CUT_BETWEEN
    )
    if _WORD_SPLIT_CONFIG in _flatten_steps(config["pre_tokenizer"]):
        table[np.ix_(numerals, numerals)] = _CUT_BETWEEN
    for token in config["added_tokens"]:
        encoded = list(token["content"].encode())
        table[:, encoded[0]] = table[encoded[:-1], encoded[1:]] = table[encoded[-1]] = 0
    return table


def _flatten_steps(stage: dict | None) -> list[dict]:
    """List the steps of a normalizer or pre-tokenizer given as a sequence, one step or None."""
    return (
        stage.get("normalizers", stage.get("pretokenizers", [stage])) if stage else []
    )


def _splits_at_words(config: dict) -> bool:
    """Return whether a tokenizer is known to encode chunks identically alone and in context."""

    def is_chunk_safe(step: dict) -> bool:
        collapse_whitespace = {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        }
        return step["type"] in ("NFC", "Lowercase") or step == collapse_whitespace

    normalizers = _flatten_steps(config["normalizer"])
    *split_steps, last_step = _flatten_steps(config["pre_tokenizer"]) or [
        {"type": None}
    ]
    boundary_flags = ("lstrip", "rstrip", "single_word")
    if (
        last_step["type"] != "ByteLevel"
        or last_step["add_prefix_space"]
        or config["model"].get("dropout")
        or any(
            token[flag] for token in config["added_tokens"] for flag in boundary_flags
        )
        or (
            normalizers and any(token["normalized"] for token in config["added_tokens"])
        )
    ):
        return False
    if split_steps == [_WORD_SPLIT_CONFIG]:
        return all(map(is_chunk_safe, normalizers))
    return not split_steps and not normalizers and last_step.get("use_regex", True)
