"""In-memory index that a task uses to search a batch of texts for a block of benchmark items.

Item-sized windows slide over the texts. A window that shares too few character n-grams with the
items of its size cannot match any of them and is skipped. The rest are embedded and hashed; each
key collision yields a candidate item, which is then verified by exact edit distance.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from epitide.llm.batches import sizes_to_offsets, concat_ranges
from epitide.llm.edit_embedding import PADDING, Walks, infix_distance, walks_for_recall

# Longer items are hashed in pieces: if an item is within the edit rate, so is at least one piece.
PIECE_LENGTH = 512

_SPACE = ord(" ")
# Many scripts from the Thai Unicode block onward do not separate words with spaces.
_UNSPACED_SCRIPTS_START = 0x0E00
_GRAM_BASE = np.uint32(0x9E3779B1)
_SIZE_FLAGS = 31
_PIECE_START_FLAG = np.uint32(1 << _SIZE_FLAGS)


@dataclass(frozen=True)
class MatchSettings:
    """Settings for fuzzy matching of benchmark items in texts.

    Both are lowercased, and each run of non-alphanumeric characters becomes a single space. A
    substring matches if it differs from the item by at most `max_edit_rate` edits per item
    character. Exact matches are always found; matches at the edit limit are found with probability
    `recall`. Items shorter than `min_chars`, such as "yes" or "42", are ignored because they occur
    by chance.
    """

    max_edit_rate: float = 0.05
    recall: float = 0.95
    min_chars: int = 10
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.max_edit_rate <= 0.25
            and 0 < self.recall < 1
            and self.min_chars > 0
        ):
            raise ValueError(
                "need 0 < max_edit_rate <= 0.25, 0 < recall < 1 and min_chars > 0"
            )

    def edits(self, length: int) -> int:
        """Return the maximum number of edits allowed for a string of this length."""
        return int(length * self.max_edit_rate + 1e-9)


class _PieceIndex(NamedTuple):
    """Sorted hash `keys` of pieces with the same edit limit, with each key's item and offset."""

    edits: int
    length: int
    walks: Walks
    keys: np.ndarray
    item: np.ndarray
    offset: np.ndarray

    @property
    def flag(self) -> np.uint32:
        return np.uint32(1 << self.edits % _SIZE_FLAGS)


class BenchmarkIndex:
    """Hash key and n-gram index of benchmark items, identified by their position in the input."""

    def __init__(self, texts: Sequence[str], settings: MatchSettings):
        self.settings = settings
        self._folded = _build_normalization_table()
        self._gram = min(settings.min_chars, int(0.5 / settings.max_edit_rate))
        symbols, offsets = self._normalise(texts)
        self._items = [item[:-1] for item in np.split(symbols, offsets[1:-1])]
        self._slot_bits = min(max((32 * len(symbols)).bit_length(), 16), 23)
        self._gram_flags = np.zeros(1 << self._slot_bits, np.uint32)
        by_edits = defaultdict(list)
        for item_idx, item in enumerate(self._items):
            if len(item) >= settings.min_chars:
                pieces = np.array_split(item, -(-len(item) // PIECE_LENGTH))
                for offset, piece in zip(
                    sizes_to_offsets(list(map(len, pieces))), pieces
                ):
                    by_edits[settings.edits(len(piece))].append(
                        (item_idx, offset, piece)
                    )
        self.sizes = [
            self._add_size(edits, *zip(*by_edits[edits])) for edits in sorted(by_edits)
        ]

    def search(self, texts: Sequence[str]) -> list[dict[int, int]]:
        """Return a mapping from matched item index to edit distance for each text."""
        symbols, offsets = self._normalise(texts)
        candidates = defaultdict(set)
        for piece_index, starts, rows in self._windows(symbols, offsets):
            for chunk in piece_index.walks.portions(len(starts)):
                positions = starts[chunk, None] + np.arange(piece_index.length)
                windows = symbols.take(positions, mode="clip")
                windows[positions >= offsets[rows[chunk, None] + 1]] = PADDING
                for window, item_idx, offset in _find_key_collisions(
                    piece_index, windows
                ):
                    row = rows[chunk][window]
                    candidates[row, item_idx].add(
                        int(starts[chunk][window] - offsets[row]) - offset
                    )
        matches: list[dict[int, int]] = [{} for _ in texts]
        for (row, item_idx), starts in candidates.items():
            pattern = self._items[item_idx]
            distance = _min_distance_near(
                pattern, symbols[offsets[row] : offsets[row + 1]], starts
            )
            if distance <= self.settings.edits(len(pattern)):
                matches[row][item_idx] = distance
        return matches

    def _add_size(
        self, edits: int, items: tuple, offsets: tuple, pieces: tuple
    ) -> _PieceIndex:
        length = min(map(len, pieces))
        prefixes = np.array([piece[:length] for piece in pieces])
        walks = walks_for_recall(
            prefixes, edits, self.settings.recall, self.settings.seed
        )
        keys = walks.keys(prefixes)
        order = np.argsort(keys, axis=None)
        key_sources = (
            np.array(column, np.int32)[order // keys.shape[1]]
            for column in (items, offsets)
        )
        piece_index = _PieceIndex(
            edits, length, walks, keys.ravel()[order], *key_sources
        )
        for slots in map(self._gram_slots, pieces):
            self._gram_flags[slots] |= piece_index.flag
            self._gram_flags[slots[0]] |= _PIECE_START_FLAG
        return piece_index

    def _normalise(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return normalized UTF-16 code units, with one space after each word, and text offsets."""
        encoded = [f"{text} ".encode("utf-16-le") for text in texts]
        symbols = self._folded.take(np.frombuffer(b"".join(encoded), "<u2"))
        keep_mask = symbols != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        offsets = sizes_to_offsets([len(text) // 2 for text in encoded])
        return symbols[keep_mask], offsets - np.searchsorted(
            np.flatnonzero(~keep_mask), offsets
        )

    def _gram_slots(self, symbols: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(symbols) - self._gram + 1, 0), np.uint32)
        for shift in range(self._gram):
            hashes += symbols[shift : shift + len(hashes)]
            hashes *= _GRAM_BASE
        return hashes >> 32 - self._slot_bits

    def _windows(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[_PieceIndex, np.ndarray, np.ndarray]]:
        """Yield each piece index with the start offsets and text rows of its candidate windows.

        Windows start at word boundaries and wherever a piece's first n-gram occurs. One edit
        changes at most n n-grams, which gives a lower bound on the n-grams a match must share.
        """
        flags = self._gram_flags.take(self._gram_slots(symbols))
        hit_positions = np.flatnonzero(flags != 0)
        hit_flags = flags[hit_positions]
        for piece_index in self.sizes:
            last_gram_offset = piece_index.length - self._gram
            min_hits = last_gram_offset + 1 - piece_index.edits * self._gram
            hits = hit_positions[hit_flags & piece_index.flag != 0]
            earliest = hits[min_hits - 1 :] - last_gram_offset
            latest = hits[: max(len(hits) - min_hits + 1, 0)]
            earliest, latest = earliest[earliest <= latest], latest[earliest <= latest]
            starts = concat_ranges(
                np.maximum(earliest, np.r_[0, latest + 1][:-1]), latest + 1
            )
            is_word_start = (symbols[starts - 1] == _SPACE) | (
                symbols[starts] >= _UNSPACED_SCRIPTS_START
            )
            starts = starts[is_word_start | (flags[starts] & _PIECE_START_FLAG != 0)]
            rows = np.searchsorted(offsets, starts, "right") - 1
            last_gram = np.minimum(
                starts + last_gram_offset, offsets[rows + 1] - self._gram
            )
            hit_counts = np.searchsorted(hits, last_gram, "right") - np.searchsorted(
                hits, starts
            )
            yield piece_index, starts[hit_counts >= min_hits], rows[
                hit_counts >= min_hits
            ]


def _find_key_collisions(
    piece_index: _PieceIndex, windows: np.ndarray
) -> set[tuple[int, int, int]]:
    """Return (window, item, piece offset) for every window and piece that share a hash key."""
    keys = piece_index.walks.keys(windows)
    starts = np.searchsorted(piece_index.keys, keys)
    window_idx, key_idx = np.nonzero(piece_index.keys.take(starts, mode="clip") == keys)
    starts = starts[window_idx, key_idx]
    ends = np.searchsorted(piece_index.keys, keys[window_idx, key_idx], "right")
    entries = concat_ranges(starts, ends)
    columns = (
        np.repeat(window_idx, ends - starts),
        piece_index.item[entries],
        piece_index.offset[entries],
    )
    return set(zip(*(column.tolist() for column in columns)))


def _min_distance_near(pattern: np.ndarray, text: np.ndarray, starts: set[int]) -> int:
    """Return the minimum edit distance from `pattern` to a substring near the candidate starts."""
    margin, regions = len(pattern) // 2, []
    for start in sorted(starts):
        low, high = max(start - margin, 0), start + len(pattern) + margin
        if regions and low <= regions[-1][1]:
            low = regions.pop()[0]
        regions.append((low, high))
    query = _decode_code_points(pattern)
    substrings = [_decode_code_points(text[low:high]) for low, high in regions]
    if any(query in substring for substring in substrings):
        return 0
    return min(infix_distance(query, substring) for substring in set(substrings))


def _decode_code_points(symbols: np.ndarray) -> str:
    return symbols.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def _build_normalization_table() -> np.ndarray:
    """Map letters, marks, numbers and surrogates to lowercase, and everything else to a space."""
    characters = map(chr, range(2**16))
    word_categories = ("L", "M", "N", "Cs")
    normalized = (
        c.lower()[0] if unicodedata.category(c).startswith(word_categories) else " "
        for c in characters
    )
    return np.fromiter(map(ord, normalized), np.uint16)
