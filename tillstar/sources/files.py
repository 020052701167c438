"""Utilities for any file system Spark is configured to use. None of them delete or overwrite data."""

from __future__ import annotations

import copy
import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentLoadError(RuntimeError):
    """A concurrent load committed first. The failed attempt has no visible effect and is safe to retry."""


class Folder:
    """A folder on a Hadoop file system. The folder does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._file_system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._file_system.makeQualified(hadoop_path).toString()

    def child(self, name: str) -> str:
        """Return the full path of an entry in this folder."""
        return f"{self.path}/{name}"

    def subfolder(self, name: str) -> Folder:
        child_folder = copy.copy(self)
        child_folder.path = self.child(name)
        return child_folder

    def exists(self) -> bool:
        return self._file_system.exists(self._new_path(self.path))

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._hadoop_path(name))

    def is_file(self) -> bool:
        """Return whether this path is a single file rather than a folder."""
        return (
            self.exists()
            and self._file_system.getFileStatus(self._new_path(self.path)).isFile()
        )

    def total_bytes(self) -> int:
        return self._file_system.getContentSummary(
            self._new_path(self.path)
        ).getLength()

    def next_numbered(self, prefix: str) -> str:
        """Return the next entry name in the sequence `<prefix>000001`, `<prefix>000002` and so on."""
        suffixes = (name.removeprefix(prefix) for name in self.matching(f"{prefix}*"))
        return f"{prefix}{max(map(int, filter(str.isdecimal, suffixes)), default=0) + 1:06d}"

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of the entries that match a glob pattern."""
        escaped_path = "".join(
            f"\\{char}" if char in "*?[]{}\\" else char for char in self.path
        )
        statuses = (
            self._file_system.globStatus(self._new_path(f"{escaped_path}/{pattern}"))
            or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def read_json(self, name: str) -> Any:
        stream = self._file_system.open(self._hadoop_path(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        self.write_bytes(name, json.dumps(value, indent=1).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._file_system.create(self._hadoop_path(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    @staticmethod
    def staging_name() -> str:
        """Generate a unique name for a staging subfolder. Spark's readers skip names that start with `_`."""
        return f"_staging-{uuid.uuid4().hex}"

    def reveal(self, src: str, dst: str) -> None:
        """Commit the staging subfolder `src` as `dst` in a single rename. Only one concurrent writer can succeed."""
        renamed = not self.has(dst) and self._file_system.rename(
            self._hadoop_path(src), self._hadoop_path(dst)
        )
        # If the destination was created concurrently, the rename moves the source inside it, where it stays hidden.
        if not renamed or self.has(f"{dst}/{src.rsplit('/', 1)[-1]}"):
            raise ConcurrentLoadError(f"{self.child(dst)} was written by another load")

    def _hadoop_path(self, name: str):
        return self._new_path(self.child(name))
