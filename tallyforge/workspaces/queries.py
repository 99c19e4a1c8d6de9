"""Workspace jobs over the `workspace` area of a data folder's `stored_files`."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.plans.lineage import scratch_folder
from tallyforge.sources.tables import read_table
from tallyforge.workspaces import changes, inventory

SOURCE_FILE_GLOB = "**/*.{py,md}"
TODO_PATTERN = r"\b(todo|fixme)\b"


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "stored_files")
    return files.where("area = 'workspace' AND version IN ('before', 'after')").drop(
        "area"
    )


def workspace_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare each workspace before and after a run, and save the changed files with line counts and diffs."""
    return changes.report_changes(
        _read_snapshots(spark, data_dir), output or scratch_folder(spark, "changes")
    ).drop("diff")


def workspace_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workspace files with size and hash, telling text from binary, large, sensitive and linked files."""
    return inventory.build_inventory(_read_snapshots(spark, data_dir)).drop("text")


def workspace_grep(
    spark: SparkSession,
    data_dir: str,
    pattern: str = TODO_PATTERN,
    glob: str = SOURCE_FILE_GLOB,
    is_literal: bool = False,
    case_sensitive: bool = False,
) -> DataFrame:
    """Each workspace's first matching lines after its run; by default the open items in source files."""
    files = _read_snapshots(spark, data_dir).where("version = 'after'")
    return inventory.grep_files(
        files, pattern, glob, is_literal=is_literal, case_sensitive=case_sensitive
    )


def workspace_glob(
    spark: SparkSession, data_dir: str, glob: str = SOURCE_FILE_GLOB
) -> DataFrame:
    """The paths that fit a glob in each workspace after its run. No content is read."""
    files = _read_snapshots(spark, data_dir).where("version = 'after'")
    return inventory.glob_files(files, glob).selectExpr("folder", "path")
