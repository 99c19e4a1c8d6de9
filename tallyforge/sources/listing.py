"""List and read files from executor tasks, on mounted disks, HDFS, S3 and Google Cloud Storage.

Spark's built-in file sources skip empty files and names that start with '.' or '_'. These are valid data in uploads
and logs, so this module uses Arrow's filesystems instead.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tallyforge.operators.folds import expand_rows
from tallyforge.operators.reshape import union_all
from tallyforge.plans.lineage import checkpoint_and_count
from tallyforge.session import configure
from tallyforge.sources.storage import StoragePath

_ENTRY_SCHEMA = "path STRING, is_folder BOOLEAN, modified_at TIMESTAMP"


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list the full `path` and `modified_at` of all files at or under `paths`, following symlinks."""
    num_partitions = configure(spark).sparkContext.defaultParallelism
    roots = [StoragePath(spark, path) for path in paths]
    if missing := [root.qualified() for root in roots if not root.exists()]:
        raise FileNotFoundError(", ".join(missing))
    frontier = spark.createDataFrame(
        [(root.qualified(),) for root in roots], "path STRING"
    )
    files_by_level = []
    has_subdirs = True
    while has_subdirs:
        entries = expand_rows(
            frontier.repartition(num_partitions), [], _list_entries, _ENTRY_SCHEMA
        )
        level_entries, has_subdirs = checkpoint_and_count(entries, "is_folder")
        files_by_level.append(level_entries.where("NOT is_folder").drop("is_folder"))
        frontier = level_entries.where("is_folder").select("path")
    return union_all(files_by_level).repartition(num_partitions, "path").distinct()


def open_file(path: str) -> pa.NativeFile:
    """Open a path returned by `list_files` for reading."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    authority, _, relative_path = rest.removeprefix("//").partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{relative_path}"


def _list_entries(path: str) -> Iterator[tuple]:
    filesystem, fs_path = _resolve_filesystem(path)
    if (file_info := filesystem.get_file_info(fs_path)).is_file:
        yield path, False, file_info.mtime
        return
    for entry in filesystem.get_file_info(fs.FileSelector(fs_path)):
        yield f"{path.rstrip('/')}/{entry.base_name}", entry.type == fs.FileType.Directory, entry.mtime
