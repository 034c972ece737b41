"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A handle to a folder that may not exist yet. Existing contents are never overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def full_path(self) -> str:
        """The fully qualified path, independent of the working directory."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    @property
    def uri(self) -> str:
        """`full_path` with special characters percent-encoded, for libraries that take URIs."""
        return (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )

    def create(self) -> None:
        self._files.mkdirs(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def matches(self, pattern: str) -> bool:
        """Return whether any path under the folder matches a glob pattern."""
        return bool(self._files.globStatus(self._child(pattern)))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children."""
        folder = self._hadoop_path(self.path)
        if not self._files.exists(folder):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(folder)
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a text file atomically. Raises FileExistsError if it already exists.

        A race between two writers is only guaranteed to be detected where rename does not overwrite, as on HDFS.
        """
        temp_path = self._child(f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a temporary subfolder, yield its path and delete it on exit."""
        name = f"temporary-{uuid.uuid4().hex}"
        self._files.mkdirs(self._child(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
