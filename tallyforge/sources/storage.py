"""Helpers for small control files on any Spark-accessible file system. Files are never deleted or overwritten."""

import uuid
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import SparkSession


class StoragePath:
    """A path on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = self._path.getFileSystem(self._settings)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def names(self) -> list[str]:
        """List the directory's entry names in sorted order. Not intended for large directories."""
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
        return self._system.makeQualified(self._path).toString()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"another writer published {self._path.toString()}")


def count_numbered_paths(spark: SparkSession, build_path: Callable[[int], str]) -> int:
    """Count paths numbered consecutively from 1, using exponential search to avoid listing a large directory."""

    def is_missing(number: int) -> bool:
        return not StoragePath(spark, build_path(number)).exists()

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )


def next_version_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path for a report's next version: `summary.csv` becomes `summary-00001.csv`, then `-00002`, ..."""
    stem, dot, extension = name.partition(".")

    def build_path(version: int) -> str:
        return f"{folder}/{stem}-{version:05d}{dot}{extension}"

    return build_path(count_numbered_paths(spark, build_path) + 1)
