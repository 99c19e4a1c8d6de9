"""Detect the file changes a run made in a workspace."""

from collections.abc import Iterator, Sequence
from difflib import unified_diff
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions.expressions import (
    first_matching_label,
    literal,
    aliased_columns,
)
from tallyforge.operators.folds import expand_rows
from tallyforge.sources.saved import save
from tallyforge.sources.trees import scan_trees
from tallyforge.workspaces.inventory import UNTRACKED_DIRECTORIES, build_inventory

# File kinds whose diff is withheld. The first kind that matches either version is reported as the reason.
WITHHELD_KINDS = ["symlink", "sensitive", "binary", "large"]
STATUSES = ["created", "modified", "deleted", "symlink_created"]

_STRIP_LINES = 8192


def common_line_count(old: Sequence[str], new: Sequence[str]) -> int:
    """Return the longest common subsequence length, using the bit-vector algorithm of Crochemore et al. (2001).

    `old` is processed in chunks with carries propagated between them, which keeps memory usage low for large files.
    """
    carries, lcs_length = [0] * len(new), 0
    for chunk in batched(old, _STRIP_LINES):
        line_masks: dict[str, int] = {}
        for position, line in enumerate(chunk):
            line_masks[line] = line_masks.get(line, 0) | 1 << position
        unmatched = full_mask = (1 << len(chunk)) - 1
        for index, line in enumerate(new):
            matched = unmatched & line_masks.get(line, 0)
            total = unmatched + matched + carries[index]
            carries[index], unmatched = (
                total >> len(chunk),
                (total | unmatched - matched) & full_mask,
            )
        lcs_length += len(chunk) - unmatched.bit_count()
    return lcs_length


def _split_lines(text: str | None) -> list[str]:
    return text.replace("\r\n", "\n").removesuffix("\n").split("\n") if text else []


def _diff(
    name: str, text_before: str | None, text_after: str | None
) -> Iterator[tuple]:
    old = _split_lines(text_before)
    new = _split_lines(text_after)
    lcs_length = common_line_count(old, new)
    patch = "\n".join(unified_diff(old, new, f"a/{name}", f"b/{name}", lineterm=""))
    yield len(new) - lcs_length, len(old) - lcs_length, (
        None if text_before is None and text_after is None else patch
    )


def compare_snapshots(files: DataFrame) -> DataFrame:
    """Return paths that changed between the 'before' and 'after' `version`, with line counts and a unified `diff`.

    Files are compared by hash, falling back to size and modification time if either hash is missing. Only the text of
    changed files is sent to Python workers.
    """
    version_aggs = {
        version: f"first(struct(size, modified_at, kind, sha256, text)) FILTER (WHERE version = '{version}')"
        for version in ("before", "after")
    }
    pairs = (
        build_inventory(files.where("version IN ('before', 'after')"))
        .groupBy("folder", "path")
        .agg(*aliased_columns(**version_aggs))
    )
    same_size_and_time = (
        "before.size = after.size AND before.modified_at = after.modified_at"
    )
    unchanged = f"coalesce(before.sha256 = after.sha256, {same_size_and_time}, false)"
    changes = pairs.where(f"NOT {unchanged}").selectExpr(
        "folder",
        "path",
        """CASE
            WHEN after.kind = 'symlink' AND before.kind IS DISTINCT FROM 'symlink' THEN 'symlink_created'
            WHEN before IS NULL THEN 'created'
            WHEN after IS NULL THEN 'deleted'
            ELSE 'modified'
        END AS status""",
        "before.size AS size_before",
        "after.size AS size_after",
        f"{first_matching_label((f'{kind!r} IN (before.kind, after.kind)', kind) for kind in WITHHELD_KINDS)} AS withheld",
        "path AS name",
        "if(withheld IS NULL, before.text, NULL) AS text_before",
        "if(withheld IS NULL, after.text, NULL) AS text_after",
    )
    return expand_rows(
        changes,
        changes.columns[:-3],
        _diff,
        "additions BIGINT, deletions BIGINT, diff STRING",
    )


def summarize_changes(changes: DataFrame) -> DataFrame:
    """Count files by status and sum added and deleted lines for each workspace."""
    status_counts = {status: f"count_if(status = '{status}')" for status in STATUSES}
    return changes.groupBy("folder").agg(
        *aliased_columns(
            **status_counts, additions="sum(additions)", deletions="sum(deletions)"
        )
    )


def report_changes(files: DataFrame, output: str) -> DataFrame:
    """Save the changes with their diffs, and the totals per workspace, under `output`; return the changes."""
    changes = save(compare_snapshots(files), f"{output}/changes")
    save(summarize_changes(changes), f"{output}/totals")
    return changes


def snapshot_trees(
    spark: SparkSession, before: str, after: str, name: str = "workspace"
) -> DataFrame:
    """Scan two directories as the before and after snapshots of workspace `name`, for use with `report_changes`."""
    files = scan_trees(spark, {"before": before, "after": after}, UNTRACKED_DIRECTORIES)
    return files.withColumnRenamed("folder", "version").selectExpr(
        f"{literal(name)} AS folder", "*"
    )
