"""Split texts into passages and extract a fixed-length feature vector for each."""

from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa

from epitide.llm.batches import flatten, sizes_to_offsets, word_bounds

PASSAGE_WORDS = 48

_ASCII_CLASSES = (ascii_lowercase, ascii_uppercase, digits, " ", "\n", *punctuation)
_BYTE_CLASSES = [*map(str.encode, _ASCII_CLASSES), bytes(range(0x80, 0x100))]
_BYTE_CLASS = np.zeros(256, np.uint8)
for _number, _members in enumerate(_BYTE_CLASSES, 1):
    _BYTE_CLASS[list(_members)] = _number
_WORD_LENGTHS = 16
_WORD_BUCKET_BITS = 6
_REPEAT_KINDS = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

NUM_FEATURES = (
    len(_BYTE_CLASSES) + 1 + _WORD_LENGTHS + 2**_WORD_BUCKET_BITS + _REPEAT_KINDS + 1
)


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage feature matrix and the row offsets of each text's passages.

    Each text is split evenly into passages of at most `PASSAGE_WORDS` words; a text with no words
    yields one passage. The features are the passage length and the square roots of the relative
    frequencies of byte classes, word lengths, word hash buckets and repetition flags.
    """
    data, offsets = flatten(texts)
    starts, ends = word_bounds(data, offsets)
    first_word = np.searchsorted(starts, offsets)
    n_words = np.diff(first_word)
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    passage_offsets = sizes_to_offsets(n_passages)

    text_ids = np.repeat(np.arange(len(texts)), n_passages)
    positions = np.arange(passage_offsets[-1]) - passage_offsets[text_ids]
    word_offsets = (
        first_word[text_ids] + positions * n_words[text_ids] // n_passages[text_ids]
    )
    byte_offsets = np.where(
        positions == 0, offsets[text_ids], np.append(starts, 0)[word_offsets]
    )
    word_counts = np.diff(word_offsets, append=len(starts))
    byte_counts = np.diff(byte_offsets, append=len(data))

    hashes = _word_hashes(data, starts, ends)
    buckets = (hashes >> 64 - _WORD_BUCKET_BITS).astype(np.int64)
    features = [
        _sqrt_frequencies(_BYTE_CLASS[data], len(_BYTE_CLASSES) + 1, byte_counts),
        _sqrt_frequencies(
            np.minimum(ends - starts, _WORD_LENGTHS) - 1, _WORD_LENGTHS, word_counts
        ),
        _sqrt_frequencies(buckets, 2**_WORD_BUCKET_BITS, word_counts),
        _sqrt_frequencies(
            _repetition_flags(hashes, n_words), _REPEAT_KINDS, word_counts
        ),
        word_counts[:, None] / PASSAGE_WORDS,
    ]
    return np.hstack(features, dtype=np.float32), passage_offsets


def _sqrt_frequencies(
    bin_ids: np.ndarray, n_bins: int, sizes: np.ndarray
) -> np.ndarray:
    flat_indices = np.repeat(np.arange(len(sizes)) * n_bins, sizes)
    flat_indices += bin_ids
    counts = np.bincount(flat_indices, minlength=len(sizes) * n_bins).reshape(
        -1, n_bins
    )
    return np.sqrt(counts / np.maximum(sizes, 1)[:, None])


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by its length and its first and last eight bytes."""
    padded = np.append(data, np.zeros(8, np.uint8))
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = (ends - starts).astype(np.uint64)
    unused_bits = 64 - 8 * np.minimum(lengths, 8)
    head, tail = (
        windows[pos] << unused_bits for pos in (starts, np.maximum(ends - 8, starts))
    )
    return _mix_hash(_mix_hash(head + lengths) + tail)


def _repetition_flags(hashes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return a bitmask per word: 1 = same as previous, 2 = ends a trigram repeated in its text."""
    text_ids = np.repeat(np.arange(len(n_words), dtype=np.uint64), n_words)
    flags = np.zeros(len(hashes), np.int64)
    flags[1:] = (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ends = np.flatnonzero(text_ids[2:] == text_ids[:-2]) + 2
    trigrams = (
        _mix_hash(_mix_hash(hashes[ends - 2] + text_ids[ends]) + hashes[ends - 1])
        + hashes[ends]
    )
    order = np.argsort(trigrams)
    duplicates = np.flatnonzero(np.diff(trigrams[order]) == 0)
    flags[ends[order[np.concatenate([duplicates, duplicates + 1])]]] |= 2
    return flags


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> 32) * _HASH_MULTIPLIER
