"""Byte-level BPE encoding and decoding of a corpus using a tokenization automaton."""

import json
import re
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length
from tokenizers import Regex, normalizers

from epitide.llm.batches import flatten, map_texts, sizes_to_offsets, unflatten
from epitide.llm.corpus import valid_text
from epitide.llm.encoders import BYTE_SYMBOLS, ID_TYPE, CachingEncoder, pack_ids
from epitide.llm.token_automaton import NO_TOKEN, Merge, compile_merges

# Standard byte-level pre-tokenization, applied to one class byte per character: ASCII letters,
# space and apostrophe map to themselves, other letters to `a`, numbers to `0`, other whitespace to
# a line feed and everything else to `!`. `<-` marks an added token and `|` separates chunks.
_WORD = re.compile(
    rb"<-*|'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?0+| ?[!']+|[ \n]+(?![A-Za-z0!'])|[ \n]+"
)
# A lone surrogate, which cannot occur in valid text.
_CHUNK_BREAK = "\ud800"


class AutomatonCodec(CachingEncoder):
    """A byte-level BPE tokenizer file from the `tokenizers` library, compiled to an automaton.

    Token ids and decoded text match the library's output. Added tokens are encoded and decoded.
    """

    def __init__(self, path: str | Path):
        super().__init__(path)
        config = json.loads(self.definition)
        _validate_byte_level_config(config)
        vocabulary = config["model"]["vocab"]
        symbol_to_byte = dict(zip(BYTE_SYMBOLS, range(256)))
        labels = [b""] * self.vocabulary_size
        for token in vocabulary.keys() - self.added.keys():
            labels[vocabulary[token]] = bytes(map(symbol_to_byte.__getitem__, token))
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [
            Merge(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs
        ]
        self.automaton = compile_merges(labels, merges)
        for token, token_id in self.added.items():
            labels[token_id] = token.encode()
        self._labels = pa.array([*labels, b""], pa.binary())
        self._stand_in = _build_char_class_table()
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added_token = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        data, offsets = flatten(pa.array(chunks, pa.string()))
        joined = _CHUNK_BREAK.join(chunks)
        classes = self._stand_in[
            np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        ]
        added_matches = list(self._added_token.finditer(joined))
        for match in added_matches:
            classes[match.start()], classes[match.start() + 1 : match.end()] = b"<-"
        bounds = sizes_to_offsets(list(map(len, _WORD.findall(classes.tobytes()))))
        is_added = classes[classes != ord("|")][bounds[:-1]] == ord("<")
        bounds = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))[bounds]
        tokens = self.automaton.encode(
            data, bounds[:-1][~is_added], bounds[1:][~is_added]
        )
        tokens[bounds[1:][is_added] - 1] = [
            self.added[match[0]] for match in added_matches
        ]
        token_ends = np.flatnonzero(tokens != NO_TOKEN)
        return pack_ids(tokens[token_ends], np.searchsorted(token_ends, offsets))

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each row by concatenating the arc labels of its ids. Unknown ids are skipped."""
        data, offsets = flatten(encoded)
        ids = np.minimum(data.view(ID_TYPE), self.vocabulary_size)
        token_bytes, token_offsets = flatten(self._labels.take(ids))
        texts = unflatten(
            token_bytes, token_offsets[offsets // ID_TYPE.itemsize], pa.binary()
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def encode_documents(docs: DataFrame, encoder: CachingEncoder) -> DataFrame:
    """Return `doc_id` and packed token `ids` for each row; null or empty text yields no ids."""
    texts, encoder = docs.select("doc_id", valid_text()), encoder.for_job(
        docs.sparkSession
    )
    return map_texts(texts, lambda batch: [encoder.encode(batch)], "ids binary")


def decode_documents(encoded: DataFrame, codec: AutomatonCodec) -> DataFrame:
    """Return `doc_id` and decoded `text`; null ids become empty text and invalid UTF-8 U+FFFD."""
    ids = encoded.select("doc_id", coalesce("ids", lit(b"")).alias("ids"))
    return map_texts(ids, lambda batch: [codec.decode(batch)], "text string")


def round_trip(docs: DataFrame, codec: AutomatonCodec) -> DataFrame:
    """Encode and decode `docs` in one pass, returning `doc_id`, `ids` and the decoded `text`."""
    codec = codec.for_job(docs.sparkSession)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return map_texts(
        docs.select("doc_id", valid_text()),
        encode_and_decode,
        "ids binary, text string",
    )


def id_count(ids: str | Column) -> Column:
    """Return the number of token ids in each row of a packed column."""
    return (octet_length(ids) / ID_TYPE.itemsize).cast("long")


def unpack_ids(ids: str | Column) -> Column:
    """Convert packed token ids to an integer array; null becomes an empty array."""

    @arrow_udf("array<int>")
    def unpacked(packed_ids: pa.Array) -> pa.Array:
        data, offsets = flatten(packed_ids)
        list_offsets = pa.array(offsets // ID_TYPE.itemsize, pa.int32())
        return pa.ListArray.from_arrays(list_offsets, data.view("<i4"))

    return unpacked(ids)


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    boundary_flags = ("lstrip", "rstrip", "single_word")
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[flag] for token in config["added_tokens"] for flag in boundary_flags
        )
        or not set(BYTE_SYMBOLS) <= model["vocab"].keys()
    ):
        raise ValueError(
            "only plain byte-level BPE can be compiled; use LibraryEncoder for others"
        )


def _build_char_class_table() -> np.ndarray:
    """Map each code point to its class byte, using the same Unicode version as `tokenizers`."""
    all_chars = (
        np.r_[0:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    table = np.full(0x110000, ord("!"), np.uint8)
    for pattern, class_char in ((r"\p{L}", "a"), (r"\p{N}", "0"), (r"\s", "\n")):
        members = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        table[np.frombuffer(members.encode("utf-32-le"), "<u4")] = ord(class_char)
    literal_bytes = list(f"{ascii_letters} '".encode())
    table[literal_bytes] = literal_bytes
    table[ord(_CHUNK_BREAK)] = ord("|")
    return table
