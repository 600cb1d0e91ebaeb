"""Small-file I/O through the Hadoop FileSystem API, supporting any path that Spark can read."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._system.exists(self._locate(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in sorted order."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._locate(pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._system.getContentSummary(self._locate(name)).getLength()

    def read(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._locate(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job.")
