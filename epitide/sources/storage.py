"""Hadoop file system utilities for paths and small metadata files, not table data."""

import posixpath
import uuid

from pyspark.sql import SparkSession

from epitide.errors import OutputExists, OutputsNotWritten


def join(root: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return posixpath.join(str(root), *segments)


class Storage:
    """A Hadoop FileSystem wrapper that uses a Spark session's configuration and credentials."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(str(path))
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of a path, in the format Spark reports."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/")

    def mounted_path(self, path: str) -> str | None:
        """Return the local OS path, or None if `path` is not on a locally mounted file system."""
        fs, hadoop_path = self._locate(path)
        uri = fs.makeQualified(hadoop_path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def make_folder(self, path: str) -> None:
        """Create a folder and any missing parents."""
        fs, hadoop_path = self._locate(path)
        if not fs.mkdirs(hadoop_path):
            raise OutputsNotWritten(f"could not make {path}")

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted non-hidden entry names, or an empty list if it is missing."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        entry_names = (
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file without a local checksum file. Fail if it already exists."""
        fs, hadoop_path = self._locate(path)
        if fs.getScheme() == "file":
            fs = self._hadoop.FileSystem.getLocal(self._conf).getRawFileSystem()
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move(self, source: str, target: str, overwrite: bool = False) -> None:
        """Rename atomically so that readers never see a partial target."""
        fs, target_path = self._locate(target)
        source_path = self._path(source)
        if not fs.exists(target_path):
            fs.mkdirs(target_path.getParent())
            if not fs.rename(source_path, target_path):
                raise OutputsNotWritten(f"could not move {source} to {target}")
        elif overwrite:
            options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(fs.getUri(), self._conf)
            context.rename(source_path, target_path, options)
        else:
            raise OutputExists(target)

    def temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder in `parent` that is deleted on application exit."""
        folder = join(parent, f"{prefix}-{uuid.uuid4().hex}")
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return folder
