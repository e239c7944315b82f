"""Store a corpus as one concatenated token id array, in shards with Elias-Fano encoded boundaries.

A store is a folder with `shards/*.ids` and a Parquet `manifest`, which is written last and records
each shard's offset in the global array. A shard contains, in order:

* its documents' token ids, as little-endian 16-bit integers, or 32-bit if the vocabulary needs it;
* the n + 1 boundaries of its n documents, Elias-Fano encoded;
* the non-null doc_ids, as offsets from the first doc_id, Elias-Fano encoded;
* a footer with the sizes of those three sections, the first doc_id and the token id width.
"""

import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from epitide.errors import OutputExists
from epitide.llm.batches import (
    SLICE_BYTES,
    flatten,
    sizes_to_offsets,
    slice_batches,
    chunk_bounds,
    unflatten,
)
from epitide.llm.corpus import valid_text
from epitide.llm.elias_fano import EliasFanoSequence, encode_sorted
from epitide.llm.encoders import ID_TYPE, CachingEncoder
from epitide.llm.files import created, repartition_per_file, open_input_file
from epitide.sources.scratch import materialize
from epitide.sources.storage import Storage, join
from epitide.sources.tables import reading

SHARD_TOKENS = 2**27
SHARD_DOCUMENTS = 2**18

_MAGIC = b"EFIDS001"
_FOOTER = "<QIIqB8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_MANIFEST_SCHEMA = (
    "file string, n_docs long, n_tokens long, first_id long, last_id long"
)


def write_token_store(
    docs: DataFrame,
    folder: str,
    encoder: CachingEncoder,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize `docs` (doc_id, text) into a new folder in doc_id order, appending `end_id` to each.

    Null and empty texts are stored as just `end_id`. Null ids sort last, and rows with the same id
    are ordered by a hash of their text. A shard is closed once it reaches `shard_tokens` tokens;
    documents are never split.
    """
    storage = Storage(docs.sparkSession)
    if storage.names(folder):
        raise OutputExists(folder)
    shard_folder = join(storage.qualified(folder), "shards")
    storage_dtype = np.dtype(
        "<u2" if max(encoder.vocabulary_size - 1, end_id) < 2**16 else "<u4"
    )
    encoder = encoder.for_job(docs.sparkSession)

    def encode_batch(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        data, offsets = flatten(encoder.encode(batch["text"]))
        offsets = offsets // ID_TYPE.itemsize
        token_ids = np.insert(
            data.view(ID_TYPE).astype(storage_dtype), offsets[1:], end_id
        )
        return batch["doc_id"], token_ids, np.diff(offsets) + 1

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = map(encode_batch, slice_batches(batches, "text"))
        for shard_index, first_batch in enumerate(encoded_batches):
            filename = f"{TaskContext.get().partitionId():08d}-{shard_index:06d}.ids"
            with created(join(shard_folder, filename)) as stream:
                stats = _write_shard(
                    stream, chain([first_batch], encoded_batches), shard_tokens
                )
            columns = {
                key: pa.array([value], pa.int64()) for key, value in stats.items()
            }
            yield pa.record_batch({"file": [filename]} | columns)

    sort_keys = col("doc_id").asc_nulls_last(), xxhash64("text")
    input_df = docs.select(col("doc_id").cast("long"), valid_text())
    sorted_df = input_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    manifest_df = materialize(sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA))
    shard_start = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    manifest_df.withColumn("start", shard_start).write.parquet(join(folder, "manifest"))


def read_token_store(
    spark: SparkSession, folder: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each stored document's `doc_id`, global `start` offset and packed token `ids`.

    If an inclusive `id_range` is given, only the matching shards and byte ranges are read.
    """
    shard_folder = join(Storage(spark).qualified(folder), "shards")
    with reading(folder):
        manifest_df = spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
            join(folder, "manifest")
        )
    if id_range:
        min_id, max_id = id_range
        manifest_df = manifest_df.filter(
            (col("last_id") >= min_id) & (col("first_id") <= max_id)
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_input_file(join(shard_folder, entry["file"])) as file:
                reader = ShardReader(file)
                start, end = reader.locate(*id_range) if id_range else (0, len(reader))
                yield from reader.read(start, end, entry["start"])

    return repartition_per_file(manifest_df).mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


class ShardReader:
    """Random-access reader for the documents of an open shard, indexed by position."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(_FOOTER_BYTES, max(file.size() - _FOOTER_BYTES, 0))
        if not footer.endswith(_MAGIC):
            raise ValueError("not a complete token shard")
        *section_sizes, self._first_id, token_width, _ = struct.unpack(_FOOTER, footer)
        token_bytes, boundary_bytes, doc_id_bytes = section_sizes
        self._file = file
        self._stored_as = np.dtype(f"<u{token_width}")
        self.boundaries = EliasFanoSequence(file.read_at(boundary_bytes, token_bytes))
        self._doc_ids = EliasFanoSequence(
            file.read_at(doc_id_bytes, token_bytes + boundary_bytes)
        )

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def locate(self, min_id: int, max_id: int) -> tuple[int, int]:
        """Return the half-open range of positions whose doc_ids are in [min_id, max_id]."""
        start = bisect_left(self._doc_ids, min_id - self._first_id)
        return start, bisect_right(self._doc_ids, max_id - self._first_id, start)

    def read(
        self, start: int, end: int, shard_start: int = 0
    ) -> Iterator[pa.RecordBatch]:
        """Yield the documents at positions [start, end) in batches of a few megabytes."""
        offsets = self.boundaries.between(start, end + 1).astype(np.int64)
        relative_ids = self._doc_ids.between(
            *(min(pos, len(self._doc_ids)) for pos in (start, end))
        )
        null_ids = pa.nulls(end - start - len(relative_ids), pa.int64())
        doc_ids = pa.concat_arrays(
            [pa.array(relative_ids.view(np.int64) + self._first_id), null_ids]
        )
        token_width = self._stored_as.itemsize
        for chunk_start, chunk_end in chunk_bounds(
            np.diff(offsets) * token_width, SLICE_BYTES
        ):
            bounds = offsets[chunk_start : chunk_end + 1]
            data = self._file.read_at(
                (bounds[-1] - bounds[0]) * token_width, bounds[0] * token_width
            )
            token_ids = np.frombuffer(data, self._stored_as).astype(ID_TYPE)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[chunk_start:chunk_end],
                    "start": shard_start + bounds[:-1],
                    "ids": unflatten(token_ids, bounds - bounds[0], pa.binary()),
                }
            )


def _write_shard(
    stream: pa.NativeFile,
    batches: Iterator[tuple[pa.Array, np.ndarray, np.ndarray]],
    shard_tokens: int,
) -> dict[str, int | None]:
    """Write (doc_ids, token ids, lengths) until the shard is full and return its manifest entry."""
    doc_ids, lengths, n_tokens = [], [], 0
    for doc_id_data, token_ids, sizes in batches:
        stream.write(token_ids.tobytes())
        doc_ids += doc_id_data.drop_null().to_pylist()
        lengths += sizes.tolist()
        n_tokens += len(token_ids)
        if n_tokens >= shard_tokens or len(lengths) >= SHARD_DOCUMENTS:
            break
    first_id = min(doc_ids, default=None)
    last_id = max(doc_ids, default=None)
    boundaries = encode_sorted(sizes_to_offsets(lengths))
    doc_id_data = encode_sorted(
        (np.array(doc_ids, np.int64) - (first_id or 0)).view(np.uint64)
    )
    sizes = n_tokens * token_ids.itemsize, len(boundaries), len(doc_id_data)
    footer = struct.pack(_FOOTER, *sizes, first_id or 0, token_ids.itemsize, _MAGIC)
    stream.write(boundaries + doc_id_data + footer)
    return {
        "n_docs": len(lengths),
        "n_tokens": n_tokens,
        "first_id": first_id,
        "last_id": last_id,
    }
