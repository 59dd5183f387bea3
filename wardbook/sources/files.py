"""Small-file I/O and directory listings on whichever file system Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        return self._system.getFileStatus(self._path).getLen()

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves identically for every reader."""
        return self._system.makeQualified(self._path).toString()

    def paths_of(self, uris: Iterable[str]) -> list[str]:
        """Convert Spark's URIs for files under this directory to paths prefixed with `self.path`."""
        base_path = self._system.makeQualified(self._path).toUri().getPath().rstrip("/")
        return [
            self.path + unquote(urlsplit(uri).path).removeprefix(base_path)
            for uri in uris
        ]

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or [] if this directory does not exist."""
        if not self.exists():
            return []
        glob_filter = self._java("org.apache.hadoop.fs.GlobFilter")(pattern)
        statuses = self._system.listStatus(self._path, glob_filter)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch the whole listing in one JVM call; a loop would need several round trips per entry.
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, content: bytes) -> None:
        """Create this file atomically. It must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self.path)

    def make_temporary_folder(self) -> None:
        """Create this directory and mark it for deletion on exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)
