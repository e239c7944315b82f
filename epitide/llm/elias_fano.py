"""Elias-Fano coding: store n sorted integers up to u in about 2 + log2(u / n) bits each.

The low bits of each value are bit-packed. Its high bits plus its index give the position of a set
bit in a bit vector. The position of every 256th set bit is sampled, so a select query, and hence a
value lookup, scans only a short range of that vector.
"""

import struct

import numpy as np

_HEADER = "<IIB"
_HEADER_BYTES = struct.calcsize(_HEADER)
_SAMPLE_STEP = 256


def encode_sorted(values: np.ndarray) -> bytes:
    """Encode non-decreasing unsigned integers as header, select samples, high bits and low bits."""
    values = np.asarray(values, np.uint64)
    if (values[1:] < values[:-1]).any():
        raise ValueError("the values must not decrease")
    count = len(values)
    low_bits = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
    low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64) & 1).astype(bool)
    positions = (values >> low_bits).astype(np.int64) + np.arange(count)
    high = np.zeros(positions.max(initial=0) + 1, bool)
    high[positions] = True
    high, low = (np.packbits(bits, bitorder="little").tobytes() for bits in (high, low))
    samples = positions[::_SAMPLE_STEP].astype("<u4").tobytes()
    return struct.pack(_HEADER, count, len(high), low_bits) + samples + high + low


class EliasFanoSequence:
    """Random access to the output of `encode_sorted` without decoding the whole sequence."""

    def __init__(self, encoded: bytes):
        self._count, high_bytes, self._low_bits = struct.unpack_from(_HEADER, encoded)
        num_samples = -(-self._count // _SAMPLE_STEP)
        self._samples = np.frombuffer(encoded, "<u4", num_samples, _HEADER_BYTES)
        bits = np.frombuffer(
            encoded, np.uint8, offset=_HEADER_BYTES + self._samples.nbytes
        )
        self._high = bits[:high_bytes]
        self._low = bits[high_bytes:]

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.between(index, index + 1)[0])

    def between(self, start: int, end: int) -> np.ndarray:
        """Decode the values from index `start` (inclusive) to `end` (exclusive)."""
        if not 0 <= start <= end <= self._count:
            raise IndexError(f"{start}:{end} of {self._count} numbers")
        if start == end:
            return np.zeros(0, np.uint64)
        high = (self._select(start, end) - np.arange(start, end)).astype(np.uint64)
        low = _unpack_bit_range(self._low, start * self._low_bits, end * self._low_bits)
        weights = np.uint64(1) << np.arange(self._low_bits, dtype=np.uint64)
        return (
            high << self._low_bits | low.reshape(end - start, self._low_bits) @ weights
        )

    def _select(self, start: int, end: int) -> np.ndarray:
        """Return the positions of the set bits with ranks in `[start, end)`."""
        lower = start // _SAMPLE_STEP
        upper = -(-end // _SAMPLE_STEP)
        start_bit = int(self._samples[lower])
        end_bit = (
            int(self._samples[upper])
            if upper < len(self._samples)
            else 8 * len(self._high)
        )
        positions = start_bit + np.flatnonzero(
            _unpack_bit_range(self._high, start_bit, end_bit)
        )
        return positions[start % _SAMPLE_STEP :][: end - start]


def _unpack_bit_range(packed: np.ndarray, start: int, end: int) -> np.ndarray:
    bits = np.unpackbits(packed[start // 8 : -(-end // 8)], bitorder="little")
    return bits[start % 8 :][: end - start]
