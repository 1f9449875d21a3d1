"""Folder listing and storage of small JSON documents on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox.errors import ConcurrentWriteError
from pressbox.operators.reshaping import empty_dataframe

_FILES_SCHEMA = "path string, modified_at timestamp_ltz, n_bytes bigint, content binary"


def as_pattern(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """An append-only folder that may not exist yet. Files are never overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsc.hadoopConfiguration()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)
        self._qualified = self._files.makeQualified(self._hadoop_path(self.path))
        self.uri = self._qualified.toString()

    def child(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self.path}/{name}"

    def holds(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._files.exists(self._hadoop_path(self.child(name)))

    def holds_file(self, name: str) -> bool:
        """Return whether the named entry exists and is a file."""
        return self._files.isFile(self._hadoop_path(self.child(name)))

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding hidden files."""
        root = self._hadoop_path(self.path)
        if not self._files.exists(root):
            return []
        names = (status.getPath().getName() for status in self._files.listStatus(root))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def files(self, *patterns: str) -> DataFrame:
        """List files recursively, with relative ``path``, ``modified_at``, ``n_bytes`` and ``content``.

        If glob ``patterns`` are given, a file must match at least one. Filters on ``path`` are
        pushed down to the listing, and files are opened only if ``content`` is used.
        """
        globs = [f"{as_pattern(self.path)}/{pattern}" for pattern in patterns or [""]]
        matched_globs = [
            glob for glob in globs if self._files.globStatus(self._hadoop_path(glob))
        ]
        if not matched_globs:
            return empty_dataframe(self.spark, _FILES_SCHEMA)
        root = self._qualified.toUri().getRawPath()
        absolute_path = F.regexp_replace(
            "_metadata.file_path", r"\A[^:]+:(//[^/]*)?", ""
        )
        relative_path = F.substr(absolute_path, F.lit(len(root.rstrip("/")) + 2))
        return self.spark.read.load(
            matched_globs, "binaryFile", recursiveFileLookup=True
        ).select(
            F.url_decode(F.regexp_replace(relative_path, r"\+", "%2B")).alias("path"),
            F.col("modificationTime").alias("modified_at"),
            F.col("length").alias("n_bytes"),
            "content",
        )

    def read_document(self, name: str) -> dict[str, Any]:
        """Read and parse a JSON document."""
        stream = self._files.open(self._hadoop_path(self.child(name)))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_document(self, name: str, document: dict[str, Any]) -> None:
        """Atomically write a new JSON document."""
        temp_path = self._hadoop_path(self.child(f"_draft-{uuid.uuid4().hex}"))
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(
            temp_path, self._hadoop_path(self.child(name))
        ):
            raise ConcurrentWriteError(
                f"Another writer has created {self.child(name)}."
            )


class Commit(NamedTuple):
    """A version of a store's metadata. Version 0 is the empty store."""

    number: int
    state: dict[str, Any]


class CommitLog:
    """A versioned log of a small metadata document. The highest version is the current one.

    A store writes data to new folders first, then commits a version that references them. A job
    that fails in between therefore leaves no changes visible to readers.
    """

    def __init__(self, spark: SparkSession, path: str, prefix: str = ""):
        self.folder = Folder(spark, path)
        self.prefix = prefix

    def latest(self) -> Commit:
        """Find the latest commit by binary search, which relies on contiguous version numbers."""
        low, high = 0, 1
        while self.folder.holds(self.file_name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self.folder.holds(self.file_name(mid)):
                low = mid
            else:
                high = mid
        state = self.folder.read_document(self.file_name(low)) if low else {}
        return Commit(low, state)

    def advance(self, base_commit: Commit, state: dict[str, Any]) -> None:
        """Commit ``state`` as the version after ``base_commit``, failing on a write conflict."""
        self.folder.create_document(self.file_name(base_commit.number + 1), state)

    def file_name(self, version: int) -> str:
        """Return the commit file name for a version."""
        return f"{self.prefix}{version:010d}.json"
