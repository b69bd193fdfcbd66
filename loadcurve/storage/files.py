"""Hadoop file system helpers for operations that the DataFrame API does not provide."""

from __future__ import annotations

import datetime as dt
import re
import uuid
from functools import partial

from pyspark.sql import SparkSession


def unique_name() -> str:
    """Return a name that is unique across runs and sorts chronologically."""
    return f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that a name or path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", name)


class Folder:
    """A directory on the cluster's file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._java_class = partial(getattr, spark._jvm)
        self._hadoop_path = self._java_class("org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._hadoop_path(escape_glob(self.path), pattern))

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._root).toString()

    def contains(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob such as ``month=*/part-*``."""
        if not (statuses := self._glob(pattern)):
            return []
        # Fetch all paths in one Py4J call; a write can create tens of thousands of directories.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        paths = self._java_class("scala.collection.immutable.ArraySeq").unsafeWrapArray(
            paths
        )
        lines = paths.mkString("\n").split("\n")
        depth = pattern.count("/") + 1
        return sorted("/".join(line.split("/")[-depth:]) for line in lines)

    def modified(self, pattern: str) -> dict[str, int]:
        """Return each glob match's modification time in epoch milliseconds. For small listings."""
        statuses = self._glob(pattern) or ()
        return {
            status.getPath().getName(): status.getModificationTime()
            for status in statuses
        }

    def size(self, pattern: str) -> int:
        """Return the total recursive size of the glob matches in bytes. For small listings."""
        statuses = self._glob(pattern) or ()
        return sum(
            self._fs.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def last(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob, without fetching the others."""
        statuses = self._glob(pattern)
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"_draft-{unique_name()}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        # A local rename into a missing directory falls back to a copy, which is not atomic.
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())
