"""Filesystem operations that Spark has no API for, on any Hadoop-compatible storage."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """The Hadoop filesystem for ``location``, using the session's credentials and configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._storage = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._storage.exists(self._path(path))

    def require(self, path: str) -> None:
        """Raise ``FileNotFoundError`` if ``path`` does not exist."""
        if not self.exists(path):
            raise FileNotFoundError(f"No such file or folder: {path}")

    def depth(self, path: str) -> int:
        """Return the number of path components from the filesystem root to ``path``."""
        return self._storage.makeQualified(self._path(path)).depth()

    def subfolders(self, folder: str) -> list[str]:
        """Return the sorted names of direct subfolders, or ``[]`` if ``folder`` does not exist."""
        if not self.exists(folder):
            return []
        entries = self._storage.listStatus(self._path(folder))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._storage.getContentSummary(self._path(path)).getLength()

    def fingerprint(self, paths: Iterable[str]) -> str:
        """Hash the path, size and modification time of every file at or under ``paths``."""
        digest = 0
        for path in paths:
            files = self._storage.listFiles(self._path(path), True)
            while files.hasNext():
                file = files.next()
                state = f"{file.getPath().toString()} {file.getLen()} {file.getModificationTime()}"
                digest ^= int.from_bytes(hashlib.sha256(state.encode()).digest())
        return f"{digest:064x}"

    def make_folder(self, folder: str) -> None:
        """Create a folder and any missing parents."""
        self._storage.mkdirs(self._path(folder))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary folder under ``parent`` and delete it on exit."""
        folder = f"{parent}/temporary-{uuid.uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._storage.delete(self._path(folder), True)

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._storage.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder."""
        if not self._storage.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")
