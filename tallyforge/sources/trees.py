"""Convert between file tables and directory trees on a volume mounted on all executors."""

import os
from collections.abc import Collection, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from tallyforge.operators.folds import expand_rows
from tallyforge.operators.reshape import union_all
from tallyforge.plans.lineage import checkpoint_and_count
from tallyforge.session import configure

_FILES_PER_BATCH = 16


def scan_trees(
    spark: SparkSession, roots: Mapping[str, str], skip: Collection[str] = ()
) -> DataFrame:
    """Scan directory trees into a file table. `roots` maps each folder name to its root directory.

    Hidden and empty files are included, symlinks are recorded but never followed, and directories named in `skip` are
    not traversed. An unreadable file or directory produces a row with null content. The executors list the trees
    breadth-first, so one very large tree is parallelized as well as many small ones.
    """
    if missing := [str(root) for root in roots.values() if not os.path.isdir(root)]:
        raise NotADirectoryError(", ".join(missing))
    num_partitions = configure(spark).sparkContext.defaultParallelism
    root_rows = [
        (name, os.path.abspath(root), "", True) for name, root in roots.items()
    ]
    levels = [
        spark.createDataFrame(
            root_rows, "folder STRING, root STRING, path STRING, enter BOOLEAN"
        )
    ]
    pending_dir_count = len(root_rows)
    while pending_dir_count:
        parents = (
            levels[-1]
            .where("enter")
            .repartition(num_partitions)
            .selectExpr("folder", "root", "root AS top", "path")
        )
        children = expand_rows(
            parents,
            ["folder", "root"],
            partial(_list_children, skip=set(skip)),
            "path STRING, enter BOOLEAN",
        )
        level, pending_dir_count = checkpoint_and_count(children, "enter")
        levels.append(level)
    file_paths = (
        union_all(levels)
        .where("NOT enter")
        .repartition(num_partitions)
        .selectExpr("folder", "path", "root || '/' || path AS file")
    )
    schema = "modified_at TIMESTAMP, link_target STRING, content BINARY"
    return expand_rows(file_paths, ["folder", "path"], _read, schema, _FILES_PER_BATCH)


def write_trees(files: DataFrame, root: str) -> None:
    """Extract a file table into the new directory `root`, skipping symlinks. A path outside `root` fails the job."""
    os.makedirs(root)
    regular_files = files.where(
        "link_target IS NULL AND content IS NOT NULL"
    ).selectExpr("folder", "path", "content")
    regular_files.foreach(partial(_write, root=os.path.abspath(root)))


def _decode_file_name(name: str) -> str:
    return os.fsencode(name).decode(errors="replace")


def _list_children(
    top: str, directory: str, skip: set[str]
) -> Iterator[tuple[str, bool]]:
    try:
        with os.scandir(os.path.join(top, directory)) as entries:
            for entry in entries:
                should_traverse = (
                    entry.is_dir(follow_symlinks=False) and entry.name not in skip
                )
                if (
                    should_traverse
                    or entry.is_symlink()
                    or entry.is_file(follow_symlinks=False)
                ):
                    yield os.path.join(
                        directory, _decode_file_name(entry.name)
                    ), should_traverse
    except OSError:
        yield directory, False


def _read(file: str) -> Iterator[tuple]:
    try:
        modified_at = datetime.fromtimestamp(os.lstat(file).st_mtime, UTC)
        if os.path.islink(file):
            yield modified_at, _decode_file_name(os.readlink(file)), b""
        else:
            with open(
                file,
                "rb",
                opener=lambda name, flags: os.open(name, flags | os.O_NOFOLLOW),
            ) as handle:
                yield modified_at, None, handle.read()
    except OSError:
        yield None, None, None


def _write(file: Row, root: str) -> None:
    target = os.path.normpath(os.path.join(root, file.folder, file.path))
    if not target.startswith(root + os.sep):
        raise ValueError(f"{file.path!r} of {file.folder!r} lies outside the tree")
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "wb") as handle:
        handle.write(file.content)
