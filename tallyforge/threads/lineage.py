"""Traverse checkpoint lineage to find the checkpoint a message can be regenerated from."""

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import aliased_columns
from tallyforge.operators.graphs import find_ancestors


def find_replay_bases(checkpoints: DataFrame, max_depth: int = 400) -> DataFrame:
    """For each message in a thread's latest checkpoint, find the nearest ancestor that does not contain it.

    Duration-only ancestors are skipped. If no ancestor qualifies, `status` reports why the traversal ended:
    no_parent, broken, cycle or too_deep. The traversal returns at most `max_depth` rows per thread, regardless of
    its checkpoint count, and only those rows are grouped.
    """
    node_keys = ["thread_id", "node"]
    heads = checkpoints.groupBy("thread_id").agg(
        *aliased_columns(
            node="max(checkpoint_id)", held="max_by(size(message_ids), checkpoint_id)"
        )
    )
    edges = checkpoints.selectExpr(
        "thread_id", "checkpoint_id AS node", "parent_id AS parent"
    )
    ancestor_path = find_ancestors(
        heads.where("held > 0").selectExpr(*node_keys), edges, ["thread_id"], max_depth
    )
    details = checkpoints.selectExpr(
        "thread_id",
        "checkpoint_id AS node",
        "parent_id",
        "duration_only",
        "message_ids",
    )

    thread_window = "PARTITION BY thread_id ORDER BY depth ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    stop_reason = f"""CASE
        WHEN last(duration_only) OVER ({thread_window}) IS NULL THEN 'broken'
        WHEN last(depth) OVER ({thread_window}) = {max_depth:d} THEN 'too_deep'
        WHEN last(parent_id) OVER ({thread_window}) IS NULL THEN 'no_parent'
        ELSE 'cycle'
    END"""
    ancestors = ancestor_path.join(details, node_keys, "left").selectExpr(
        "*",
        f"first(message_ids) OVER ({thread_window}) AS wanted",
        f"{stop_reason} AS ending",
    )
    # The head (depth 0) emits each message ID once; an ancestor emits only the IDs it is missing.
    missing_ids = "array_except(wanted, array_append(if(depth = 0, array(), coalesce(message_ids, array())), NULL))"
    return (
        ancestors.where("depth = 0 OR NOT duration_only")
        .selectExpr(
            *node_keys, "depth", "ending", f"explode({missing_ids}) AS message_id"
        )
        .groupBy("thread_id", "message_id", "ending")
        .agg(*aliased_columns(base="min(struct(depth, node)) FILTER (WHERE depth > 0)"))
        .selectExpr(
            "thread_id",
            "message_id",
            "nvl2(base, 'found', ending) AS status",
            "base.node AS base_checkpoint_id",
            "base.depth",
        )
    )
