"""Directory and small-file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at().getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_own = False

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI of the directory."""
        return self._fs.makeQualified(self._at()).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._fs.isDirectory(self._at())

    def names(self) -> list[str]:
        """Return the sorted names of the directory entries."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at())
        )

    def texts(self) -> list[str]:
        """Read all top-level files in name order. The files must be small."""
        return [
            self.read_text(name)
            for name in self.names()
            if self._fs.isFile(self._at(name))
        ]

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file, or ``None`` if it does not exist."""
        if not self._fs.exists(self._at(name)):
            return None
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._at(name)):
            raise OSError(f"could not publish {self.path}/{name}")

    @contextmanager
    def new_subfolder(self, prefix: str, keep: bool) -> Iterator[Folder]:
        """Yield a unique subdirectory, deleted on exit if the block fails or ``keep`` is false."""
        subfolder = self / f"{prefix}-{uuid.uuid4().hex[:12]}"
        succeeded = False
        subfolder._is_own = True
        try:
            yield subfolder
            succeeded = True
        finally:
            if not (succeeded and keep):
                subfolder.remove()

    def remove(self) -> None:
        """Recursively delete the directory. Only allowed if it came from ``new_subfolder``."""
        if not self._is_own:
            raise PermissionError(f"{self.path} was not made by this run")
        self._fs.delete(self._at(), True)

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")
