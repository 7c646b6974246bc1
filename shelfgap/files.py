"""File system utilities for operations that Spark's readers and writers do not cover.

They use the session's Hadoop FileSystem API, so they work on any storage that Spark can access.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession


@cache
def _get_hadoop_handles(context: SparkContext) -> tuple:
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


class Folder:
    """A directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
        self._fs = self._to_path(self.path).getFileSystem(hadoop_conf)

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def qualified_path(self) -> str:
        """Return the fully qualified path, which is independent of the working directory and default file system."""
        return self._fs.makeQualified(self._to_path(self.path)).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._child(pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def exists(self, name: str) -> bool:
        """Return whether this directory contains an entry with the given name."""
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new text file atomically by writing a temporary file and renaming it."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def folder_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = self._new_subfolder(prefix)
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        name = self._new_subfolder(prefix)
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(self._child(name), True)

    def _new_subfolder(self, prefix: str) -> str:
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        return name


class VersionedTextFile:
    """A small versioned text file. Each version is written atomically as a new numbered file."""

    def __init__(self, spark: SparkSession, path: str, suffix: str = "txt"):
        self._folder = Folder(spark, path)
        self._suffix = suffix
        self._last_seen = 0

    def last_number(self) -> int:
        """Return the latest version, or 0. Versions are contiguous, so exponential search avoids listing files."""
        version, step = self._last_seen, 1
        while step:
            found = self._folder.exists(self._file(version + step))
            version, step = (
                (version + step, 2 * step) if found else (version, step // 2)
            )
        self._last_seen = version
        return version

    def read(self, version: int | None = None) -> str | None:
        """Read the given version, defaulting to the latest. Return None for version 0 (before the first write)."""
        version = self.last_number() if version is None else version
        return self._folder.read_text(self._file(version)) if version else None

    def write(self, version: int, text: str) -> None:
        """Write `text` as the given version. Fails if another writer has already created that version."""
        self._folder.create_text(self._file(version), text)

    def update(self, text: str) -> None:
        """Write `text` as a new version if it differs from the latest one."""
        version = self.last_number()
        if self.read(version) != text:
            self.write(version + 1, text)

    def _file(self, version: int) -> str:
        return f"{version:010d}.{self._suffix}"
