"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a folder with `bundles/*.warc.zst` and a Parquet `index`. Records are grouped into
independent frames, and the index maps each record's id to its bundle, frame and offset within the
frame, so fetching one record decompresses one frame. The index is committed last.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from epitide.errors import OutputExists
from epitide.llm.batches import SLICE_BYTES, flatten, chunk_bounds
from epitide.llm.corpus import text_or_empty
from epitide.llm.files import created, repartition_per_file, open_input_file
from epitide.llm.seekable_zstd import FrameReader, FrameWriter
from epitide.sources.scratch import materialize
from epitide.sources.storage import Storage, join
from epitide.sources.tables import reading

UNKNOWN_URL = "about:invalid"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX_SCHEMA = "record_id string, page_id long, bundle string, frame long, offset long, length long"
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class ArchiveSettings:
    """Write options. Target sizes are `frame_bytes` (uncompressed) and `bundle_bytes` (compressed)."""

    min_revisit_bytes: int = 100
    frame_bytes: int = 2**18
    bundle_bytes: int = 2**30
    level: int = 3


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    settings: ArchiveSettings = ArchiveSettings(),
) -> None:
    """Write one record per row of `pages` (page_id, url, html) into a new folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the smallest page_id gets a response
    record and the rest get revisit records. Null ids sort last, and a hash of the url breaks ties.
    Identical rows produce identical records with the same id. Null html becomes an empty payload.
    A null url is stored as `UNKNOWN_URL`; spaces, tabs and line breaks in urls are percent-encoded.
    """
    storage = Storage(pages.sparkSession)
    if storage.names(folder):
        raise OutputExists(folder)
    bundle_folder = join(storage.qualified(folder), "bundles")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = _split_into_frames(batches, settings.frame_bytes)
        for bundle_index, first_frame in enumerate(frames):
            filename = (
                f"{TaskContext.get().partitionId():08d}-{bundle_index:06d}.warc.zst"
            )
            with created(join(bundle_folder, filename)) as stream:
                writer = FrameWriter(stream, settings.level)
                for records in chain([first_frame], frames):
                    yield _write_frame(writer, filename, records)
                    if stream.tell() >= settings.bundle_bytes:
                        break
                writer.finish()

    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    # A deterministic sort makes task retries write the same bundles and keeps a site's pages together.
    sorted_df = _with_revisit_references(pages, settings).sortWithinPartitions(
        "url", "record_id"
    )
    records_df = sorted_df.select(
        "record_id", "page_id", _serialize_record(warc_date).alias("record")
    )
    records_df.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        join(folder, "index")
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of each record's bundle, frame, and offset and length within the frame."""
    with reading(folder):
        return spark.read.schema(_INDEX_SCHEMA).parquet(join(folder, "index"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records. Revisits have a null `payload` but carry the original's size and digest."""
    bundle_folder = join(Storage(spark).qualified(folder), "bundles")

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for filename in chain.from_iterable(
            batch["bundle"].to_pylist() for batch in batches
        ):
            with open_input_file(join(bundle_folder, filename)) as file:
                for frame in FrameReader(file):
                    offset = 0
                    while offset < len(frame):
                        record, offset = _parse_record(frame, offset)
                        yield record

    bundles_df = repartition_per_file(
        read_index(spark, folder).select("bundle").distinct()
    )
    return bundles_df.mapInArrow(
        lambda batches: _to_record_batches(read_records(batches)),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def fetch_records(keys_df: DataFrame, folder: str, by: str = "record_id") -> DataFrame:
    """Fetch records whose `record_id` or `page_id` is in `keys_df`, reading only their frames."""
    spark = keys_df.sparkSession
    bundle_folder = join(Storage(spark).qualified(folder), "bundles")

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for filename, bundle_entries in groupby(entries, itemgetter("bundle")):
            with open_input_file(join(bundle_folder, filename)) as file:
                frames = FrameReader(file)
                for frame_index, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = frames[frame_index]
                    yield from (
                        _parse_record(frame, entry["offset"])[0]
                        for entry in frame_entries
                    )

    matched_df = read_index(spark, folder).join(keys_df.select(by), by, "left_semi")
    sorted_df = matched_df.repartition("bundle").sortWithinPartitions(
        "bundle", "frame", "offset"
    )
    return sorted_df.mapInArrow(
        lambda batches: _to_record_batches(read_records(batches)),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _with_revisit_references(pages: DataFrame, settings: ArchiveSettings) -> DataFrame:
    """Add each page's `record_id` and, for revisits, a reference to the `original` record."""
    payload = text_or_empty("html").cast("binary").alias("payload")
    page_id = col("page_id").cast("long")
    record_hash = md5(concat_ws(" ", "digest", "page_id", "url"))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})", "urn:uuid:$1-$2-3$3-8$4-"
    )
    url = coalesce("url", lit(UNKNOWN_URL))
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    records_df = (
        pages.select(page_id, url.alias("url"), payload)
        .withColumn("digest", sha2("payload", 256))
        .withColumn("record_id", record_id)
    )
    sort_key = struct(col("page_id").isNull().alias("unnamed"), "page_id", "record_id")
    duplicates_df = (
        records_df.filter(octet_length("payload") >= settings.min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    is_revisit = col("original.record_id") != col("record_id")
    joined_df = records_df.join(
        materialize(duplicates_df.drop("copies")), "digest", "left"
    )
    return joined_df.withColumn("original", when(is_revisit, col("original")))


def _serialize_record(warc_date: str) -> Column:
    """Serialize a row as a binary WARC record, omitting header fields with null values."""

    def format_header(first_line: str, fields: dict[str, Column]) -> Column:
        lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
        return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")

    def add_angle_brackets(column: str) -> Column:
        return concat(lit("<"), column, lit(">"))

    is_revisit = col("original").isNotNull()
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": octet_length("payload"),
    }
    http_header = format_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": add_angle_brackets("record_id"),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": add_angle_brackets("original.record_id"),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": col("original.page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    return concat(
        format_header("WARC/1.1", warc_fields), http_header, body, lit(_BLANK_LINE)
    )


def _split_into_frames(
    batches: Iterable[pa.RecordBatch], frame_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = flatten(batch["record"])[1]
        for start, end in chunk_bounds(offsets[1:] - offsets[:-1], frame_bytes):
            yield batch.slice(start, end - start)


def _write_frame(
    writer: FrameWriter, bundle: str, records: pa.RecordBatch
) -> pa.RecordBatch:
    """Write the records as one frame and return their index entries."""
    content, offsets = flatten(records["record"])
    return pa.record_batch(
        {
            "record_id": records["record_id"],
            "page_id": records["page_id"],
            "bundle": pa.repeat(bundle, records.num_rows),
            "frame": pa.repeat(writer.add(content.tobytes()), records.num_rows),
            "offset": offsets[:-1],
            "length": offsets[1:] - offsets[:-1],
        }
    )


def _parse_record(frame: bytes, offset: int) -> tuple[dict, int]:
    """Parse the record at `offset` and return it with the offset of the next record."""

    def parse_header(start: int) -> tuple[dict[str, str], int]:
        end = frame.index(_BLANK_LINE, start)
        lines = frame[start:end].decode(errors="replace").split("\r\n")[1:]
        return dict(line.split(": ", 1) for line in lines), end + len(_BLANK_LINE)

    def get_int_field(name: str) -> int | None:
        return int(warc_fields[name]) if name in warc_fields else None

    if not frame.startswith(b"WARC/", offset):
        raise ValueError(f"no record starts at offset {offset}")
    warc_fields, block_start = parse_header(offset)
    http_fields, payload_start = parse_header(block_start)
    end = block_start + int(warc_fields["Content-Length"])
    url = warc_fields["WARC-Target-URI"]
    record = {
        "record_id": warc_fields["WARC-Record-ID"][1:-1],
        "page_id": get_int_field("Page-ID"),
        "url": None if url == UNKNOWN_URL else url,
        "record_type": warc_fields["WARC-Type"],
        "refers_to": get_int_field("Refers-To-Page-ID"),
        "refers_to_record": warc_fields.get("WARC-Refers-To", "")[1:-1] or None,
        "payload_bytes": int(http_fields["Content-Length"]),
        "payload_digest": warc_fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": (
            frame[payload_start:end] if warc_fields["WARC-Type"] == "response" else None
        ),
    }
    return record, end + len(_BLANK_LINE)


def _to_record_batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record["payload"] or b"")
        if buffered_bytes >= SLICE_BYTES or len(buffer) >= 4096:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
