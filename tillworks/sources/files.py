"""Basic file operations for any storage that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wraps the Hadoop file system for `root`: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, path: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if `path` is not a directory."""
        if not self._system.isDirectory(self._path(path)):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(path))
        ]

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        if not self.exists(path):
            return None
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._system.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def working_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named temporary directory and yield its path.

        The directory is deleted on success, and kept for recovery if the block raises.
        """
        temp_dir = f"{prefix}-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        yield temp_dir
        self._system.delete(self._path(temp_dir), True)
