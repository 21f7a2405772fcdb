"""Metadata operations on any Hadoop-compatible file system. Data I/O goes through Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on the cluster's file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def full_path(self) -> str:
        """Return the fully qualified path, which resolves identically in every process."""
        return self._files.makeQualified(self._path_class(self.path)).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory called ``name`` exists."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """List the names of direct children, excluding those that start with a dot."""
        return [
            entry.getPath().getName()
            for entry in self._files.globStatus(self._child("[^.]*"))
        ]

    def first_match(self, pattern: str) -> str | None:
        """Return the name of the first file matching a glob pattern, or None if there is none."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[0].getPath().getName() if len(matches) else None

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        """Atomically create a small text file unless it already exists."""
        if self.has(name):
            return
        temp_path = self._child(f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._child(name)):
            raise OSError(f"cannot create {self.path}/{name}")

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")
