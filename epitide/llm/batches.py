"""Utilities for processing Arrow text batches as flat NumPy arrays, a few megabytes at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 2**21

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def map_texts(
    df: DataFrame, kernel: Callable[[pa.Array], Sequence[pa.Array]], output_ddl: str
) -> DataFrame:
    """Replace the last column (string or binary) with the columns `kernel` computes from it."""
    *passthrough_fields, input_field = df.schema.fields
    schema = StructType([*passthrough_fields, *StructType.fromDDL(output_ddl).fields])

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_field.name):
            *passthrough_columns, texts = batch.columns
            yield pa.record_batch([*passthrough_columns, *kernel(texts)], schema.names)

    return df.mapInArrow(apply_kernel, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `SLICE_BYTES` of `column` data, plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in chunk_bounds(sizes, SLICE_BYTES):
            yield batch.slice(start, end - start)


def chunk_bounds(sizes: Sequence[int], limit: int) -> list[tuple[int, int]]:
    """Return (start, end) of consecutive chunks with a total size up to `limit`, plus one item."""
    starts = np.unique(sizes_to_offsets(sizes)[:-1] // limit, return_index=True)[
        1
    ].tolist()
    return list(zip(starts, [*starts[1:], len(sizes)]))


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the cumulative sum of `sizes` with a leading 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, end) into one array."""
    offsets = sizes_to_offsets(ends - starts)
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, and the offsets that delimit them."""
    is_large_type = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if is_large_type else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from `data`; `offsets` are in elements, not bytes."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets, splitting on ASCII whitespace and text boundaries."""
    is_word_byte = ~_IS_SPACE[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )


def packed_batch_sizes(lengths: np.ndarray) -> list[int]:
    """Return the number of active sequences at each time step; `lengths` must be descending."""
    return np.searchsorted(-lengths, -np.arange(lengths.max(initial=0))).tolist()
