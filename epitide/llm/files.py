"""Direct binary file I/O from Spark tasks, on a shared disk, HDFS or an object store."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_input_file(uri: str) -> pa.NativeFile:
    """Open the file at a Spark-style URI for random access."""
    filesystem, path = _locate(uri)
    return filesystem.open_input_file(path)


@contextmanager
def created(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so task retries are safe."""
    filesystem, path = _locate(uri)
    directory, name = posixpath.split(path)
    temp_path = posixpath.join(directory, f".{name}.{uuid.uuid4().hex}")
    filesystem.create_dir(directory)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def repartition_per_file(files_df: DataFrame) -> DataFrame:
    """Create one partition per listed file, since Spark would treat the listing as a tiny table."""
    return files_df.repartition(max(files_df.count(), 1))


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, '/:@')}"
    )
