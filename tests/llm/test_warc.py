"""Tests for WARC round trips, the file format and frame-level reads. All pages are synthetic."""

import hashlib
import re
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from epitide.errors import OutputExists
from epitide.llm.seekable_zstd import FrameReader
from epitide.llm.warc import (
    ArchiveSettings,
    fetch_records,
    read_archive,
    read_index,
    write_archive,
)
from tests.llm.corpora import sort_nulls_first, prose, table
from tests.results import Rows

URL = "https://site.example/page"
HUNDRED_BYTES, SHORTER = "é" * 50, "x" * 99
PAGES = [
    *((page_id, URL, HUNDRED_BYTES) for page_id in (7, 3, 3, 5, None)),
    *((page_id, URL, SHORTER) for page_id in (10, 11)),
    (12, None, None),
    (13, "", ""),
    (14, URL, "WARC/1.1\r\nContent-Length: 1\r\n\r\n\x00😀"),
    (15, URL, prose(1, 100_000)),
    *(
        (page_id, f"{URL}/{page_id}", prose(page_id, 200))
        for page_id in range(100, 160)
    ),
]


def create_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    settings = ArchiveSettings(frame_bytes=5000, bundle_bytes=12_000)
    write_archive(
        create_pages_df(spark, PAGES),
        str(archive_dir),
        datetime(2026, 1, 7, tzinfo=UTC),
        settings,
    )
    return archive_dir


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, archive):
    actual = Rows(read_archive(spark, str(archive)))
    payloads = [(page_id, url, (html or "").encode()) for page_id, url, html in PAGES]
    expected = (
        (*row[:2], len(row[2]), hashlib.sha256(row[2]).hexdigest()) for row in payloads
    )
    assert actual.pick(
        "page_id", "url", "payload_bytes", "payload_digest"
    ) == sort_nulls_first(expected)
    revisits = actual.where(record_type="revisit", payload=None)
    assert revisits.pick("page_id", "refers_to") == [(None, 3), (5, 3), (7, 3)]
    assert set(revisits.pick("refers_to_record")) == set(
        actual.where(page_id=3).pick("record_id")
    )
    responses = actual.where(record_type="response", refers_to=None)
    expected_responses = (row for row in payloads if row[0] not in (None, 5, 7))
    assert responses.pick("page_id", "url", "payload") == sort_nulls_first(
        expected_responses
    )


def test_bundles_are_valid_zstd_and_index_points_to_complete_records(spark, archive):
    index = Rows(read_index(spark, str(archive)))
    files = list((archive / "bundles").iterdir())
    assert len(index) == len(PAGES) and len(files) > 2 and max(index.pick("frame")) > 2
    for file in files:
        frames = list(FrameReader(pa.BufferReader(file.read_bytes())))
        with zstandard.open(file) as stream:
            assert stream.read() == b"".join(frames)
        for entry in index.where(bundle=file.name):
            record = frames[entry["frame"]][entry["offset"] :][: entry["length"]]
            header, block = record.split(b"\r\n\r\n", 1)
            assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
            assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
            assert (
                f"ID: <{entry['record_id']}>\r\nWARC-Date: 2026-01-07T00:00:00Z"
                in header.decode()
            )
            assert re.fullmatch(r"urn:uuid:\w{8}(-\w{4}){3}-\w{12}", entry["record_id"])


def test_fetch_records_reads_only_required_frames(spark, tmp_path):
    write_archive(
        create_pages_df(spark, PAGES[-30:]),
        str(tmp_path),
        None,
        ArchiveSettings(frame_bytes=5000),
    )
    requested_df = read_index(spark, str(tmp_path)).where("frame > 0 AND offset > 0")
    for file in (tmp_path / "bundles").iterdir():
        # Deliberately corrupt each bundle's first frame, which the fetch should never read.
        file.write_bytes(b"damage" + file.read_bytes()[6:])
    expected = [(n, prose(n, 200).encode()) for n in Rows(requested_df).pick("page_id")]
    assert len(expected) > 5
    for key in ("record_id", "page_id"):
        actual = Rows(fetch_records(requested_df, str(tmp_path), by=key))
        assert actual.pick("page_id", "payload") == expected


def test_url_is_escaped_to_prevent_header_injection(spark, tmp_path):
    write_archive(create_pages_df(spark, [(1, "a\r\nPage-ID: 2", "x")]), str(tmp_path))
    actual = Rows(read_archive(spark, str(tmp_path)))
    assert actual.pick("page_id", "url") == [(1, "a%0D%0APage-ID:%202")]


def test_handles_empty_input_existing_output_and_truncated_files(
    spark, archive, tmp_path
):
    write_archive(create_pages_df(spark, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).isEmpty()
    with pytest.raises(OutputExists):
        write_archive(create_pages_df(spark, PAGES), str(archive))
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(pa.BufferReader(b"cut"))
