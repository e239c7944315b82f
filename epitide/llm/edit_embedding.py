"""Locality-sensitive hashing for edit distance, plus an exact distance to verify candidates.

The CGK embedding is a random walk that emits the current symbol at each step, and advances based
on a random bit derived from the step and the symbol. After an edit, the walks over two strings
diverge until they resynchronize, which maps edit distance to Hamming distance (Chakraborty,
Goldenberg and Koucky 2016). Each LSH key hashes a few sampled coordinates of the embedding.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

PADDING = 0

_KEYS_PER_WALK = 12
_SAMPLES_PER_KEY = 6
_WALK_COUNTS = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 128, 192, 256, 384, 512)
_RECALL_SAMPLES = 300
_CELLS_PER_BATCH = 2**23


class Walks(NamedTuple):
    """Random walk parameters: `coins` per step and walk, sampled `steps` and `weights` per key."""

    coins: np.ndarray
    steps: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, length: int, num_walks: int, rng: np.random.Generator) -> "Walks":
        """Sample random walks of twice the string length; further steps emit mostly padding."""
        shape = (num_walks, _KEYS_PER_WALK, _SAMPLES_PER_KEY)
        coins = rng.integers(2**16, size=(2 * length, num_walks, 1), dtype=np.uint16)
        weights = rng.integers(2**64, size=shape, dtype=np.uint64)
        return cls(coins, rng.integers(2 * length, size=shape), weights)

    def embed(self, strings: np.ndarray) -> np.ndarray:
        """Embed rows of 16-bit symbols into an array indexed by (step, walk, string)."""
        padded = np.pad(strings, ((0, 0), (0, 1)), constant_values=PADDING)
        positions = np.tile(
            np.arange(len(strings)) * padded.shape[1], (len(self.steps), 1)
        )
        embeddings = np.empty((len(self.coins), *positions.shape), np.uint16)
        for coin, symbols in zip(self.coins, embeddings):
            padded.take(positions, out=symbols, mode="clip")
            positions += symbols * coin >> 15
        return embeddings

    def keys(self, strings: np.ndarray) -> np.ndarray:
        """Return one row of LSH keys per string. Keys from different columns do not collide."""
        ids = np.arange(len(self.steps))[:, None, None]
        key_batches = [
            np.einsum(
                "wksr,wks->rwk",
                self.embed(strings[batch])[self.steps, ids],
                self.weights,
            )
            for batch in self.portions(len(strings))
        ]
        return np.concatenate(key_batches).reshape(len(strings), -1)

    def portions(self, num_strings: int) -> Iterator[slice]:
        """Return batch slices small enough to embed in a few megabytes of memory."""
        batch_size = max(_CELLS_PER_BATCH // (self.coins.size + self.steps.size), 1)
        return (
            slice(start, start + batch_size)
            for start in range(0, num_strings, batch_size)
        )


def walks_for_recall(
    strings: np.ndarray, num_edits: int, recall: float, seed: int
) -> Walks:
    """Return the fewest walks that reach the target recall on randomly edited samples.

    Each sample gets the full `num_edits` edits. The fraction that still shares a key with its
    original must exceed `recall` by one standard error.
    """
    rng = np.random.default_rng([seed, num_edits])
    originals = strings[rng.integers(len(strings), size=_RECALL_SAMPLES)]
    edited = np.array(
        [_apply_random_edits(row, num_edits, rng) for row in originals], np.uint16
    )
    min_recall = min(recall + (recall * (1 - recall) / _RECALL_SAMPLES) ** 0.5, 1)
    for num_walks in _WALK_COUNTS:
        walks = Walks.draw(strings.shape[1], num_walks, rng)
        if (walks.keys(originals) == walks.keys(edited)).any(
            axis=1
        ).mean() >= min_recall:
            return walks
    raise ValueError(
        f"no recall of {recall} at {num_edits} edits in {strings.shape[1]} characters"
    )


def infix_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance from `pattern` to any substring of `text` (Myers 1999)."""
    match_masks: dict = {}
    for i, symbol in enumerate(pattern):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << i
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) >> 1
    v_pos, v_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        eq = match_masks.get(symbol, 0) | v_neg
        diag_zero = ((eq & v_pos) + v_pos ^ v_pos) | eq
        h_pos = v_neg | ~(diag_zero | v_pos) & full_mask
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        min_distance = min(min_distance, distance)
        v_neg = h_pos << 1 & diag_zero & full_mask
        v_pos = (h_neg << 1 | ~(h_pos << 1 | diag_zero)) & full_mask
    return min_distance


def _apply_random_edits(
    string: np.ndarray, num_edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply random edits, then truncate or pad with random symbols to the original length."""
    symbols = string.tolist()
    noise = rng.choice(string, 2 * num_edits).tolist()
    for symbol, op, fraction in zip(
        noise, rng.integers(3, size=num_edits), rng.random(num_edits)
    ):
        pos = int(fraction * len(symbols))
        symbols[pos : pos + 1] = ([], [symbol], [symbol, symbols[pos]])[op]
    return (symbols + noise[num_edits:])[: len(string)]
