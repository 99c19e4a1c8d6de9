"""Iterative graph operators. Each iteration is a join, and lineage is truncated with reliable checkpoints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.expressions import literal, aliased_columns
from tallyforge.operators.joins import null_safe_join
from tallyforge.plans.lineage import checkpoint, checkpoint_and_count, save_and_count

BROADCAST_LIMIT_BYTES = 64 << 20
_BYTES_PER_RANK = 48
_ITERATIONS_PER_CHECKPOINT = 4


def resolve_roots(links: DataFrame) -> DataFrame:
    """Follow `name` -> `parent` links (one per name) to their roots, and return (`name`, `root`, `hops`).

    `root` and `hops` are null if the path enters a cycle. Pointer jumping doubles the distance covered per iteration,
    so a chain of n links takes about log2(n) joins. Once an iteration resolves no paths, only cycles remain.
    """
    paths, num_unresolved = checkpoint_and_count(
        links.selectExpr("name", "parent AS reached", "1L AS hops", "false AS done"),
        "NOT done",
    )
    while num_unresolved:
        next_hops = paths.selectExpr(
            "name AS reached", "struct(reached, hops, done) AS ahead"
        )
        extended_paths = (
            paths.where("NOT done")
            .join(next_hops, "reached", "left")
            .selectExpr(
                "name",
                "coalesce(ahead.reached, reached) AS reached",
                "hops + coalesce(ahead.hops, 0) AS hops",
                "coalesce(ahead.done, true) AS done",
            )
        )
        paths, num_remaining = checkpoint_and_count(
            paths.where("done").union(extended_paths), "NOT done"
        )
        num_unresolved = num_remaining if num_remaining < num_unresolved else 0
    return paths.selectExpr(
        "name", "if(done, reached, NULL) AS root", "if(done, int(hops), NULL) AS hops"
    )


def _relabel_edges(links: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Return the distinct edges between different components, as (`low`, `high`)."""
    links = links.toDF("one", "other")
    for endpoint in ("one", "other") if labels else ():
        endpoint_labels = labels.toDF(endpoint, "component")
        links = (
            links.join(endpoint_labels, endpoint, "left")
            .withColumn(endpoint, F.coalesce("component", endpoint))
            .drop("component")
        )
    return (
        links.where("one != other")
        .selectExpr("least(one, other) low", "greatest(one, other) high")
        .distinct()
    )


def connected_components(
    links: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Return (`node`, `component`), labelling each component by its smallest node, which is itself omitted.

    `links` has two columns of the same orderable type; edges with a null endpoint are ignored. Pass a previous result
    as `labels` to update it incrementally. Each pass attaches every node to its smallest neighbour, contracts the
    resulting trees, and drops edges within a tree. This takes a logarithmic number of passes over a shrinking table,
    and a single pass for a group of duplicates of any size.
    """
    edges, num_edges = save_and_count(_relabel_edges(links, labels))
    while num_edges:
        parent_links = edges.groupBy(*aliased_columns(name="high")).agg(
            *aliased_columns(parent="min(low)")
        )
        roots = resolve_roots(parent_links).selectExpr(
            "name AS node", "root AS component"
        )
        if labels:
            labels_with_roots = labels.join(
                roots.toDF("component", "root"), "component", "left"
            )
            labels, _ = save_and_count(
                roots.union(
                    labels_with_roots.selectExpr("node", "coalesce(root, component)")
                )
            )
        else:
            labels = roots
        edges, num_edges = save_and_count(_relabel_edges(edges, roots))
    return labels or edges.toDF("node", "component")


def find_ancestors(
    starts: DataFrame, links: DataFrame, keys: Sequence[str], max_depth: int
) -> DataFrame:
    """Return (`keys`, `node`, `depth`) for each key's single start `node` (depth 0) and ancestors up to `max_depth`.

    `links` maps each `node` to its `parent` within a key. A node revisited through a cycle keeps its minimum depth.
    Paths and links share one jump table. Each self-join doubles the distance covered by both and drops links that
    overshoot a root, so a chain of 400 links takes nine joins over a shrinking table.
    """
    paths = starts.selectExpr(*keys, "string(NULL) AS origin", "node", "0 AS depth")
    jumps = links.where("parent IS NOT NULL").selectExpr(
        *keys, "node AS origin", "parent AS node", "1 AS depth"
    )
    # Rows with a null origin are visited nodes. Other rows point from their origin to the ancestor `stride` hops up.
    jump_table = checkpoint(paths.union(jumps))
    stride = 1
    frontier_size = True
    while frontier_size and stride <= max_depth:
        next_hops = jump_table.where("origin IS NOT NULL").selectExpr(
            *keys, "origin AS node", "node AS reached"
        )
        extended_paths = jump_table.join(next_hops, [*keys, "node"]).selectExpr(
            *keys, "origin", "reached AS node", f"depth + {stride} AS depth"
        )
        jump_table, frontier_size = checkpoint_and_count(
            jump_table.where("origin IS NULL").union(extended_paths),
            f"origin IS NULL AND depth = {2 * stride - 1}",
        )
        stride *= 2
    visited = jump_table.where(f"origin IS NULL AND depth <= {max_depth:d}")
    return visited.groupBy(*keys, "node").agg(*aliased_columns(depth="min(depth)"))


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge (`node_a`, `node_b`) into two directed edges (`node`, `partner`)."""
    both_directions = "inline(array(struct(node_a AS node, node_b AS partner), struct(node_b AS node, node_a AS partner)))"
    return edges.selectExpr("* EXCEPT (node_a, node_b)", both_directions)


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank on undirected edges (`node_a`, `node_b`, `weight`).

    Returns `node`, `partners`, `strength` and `rank`. Every broadcast passes through the driver, so ranks are broadcast
    only if their measured size over all iterations is within BROADCAST_LIMIT_BYTES. Otherwise sort-merge joins are
    used, and adaptive execution splits partitions skewed by high-degree nodes. Iterations use numeric IDs, not names.
    """
    directed_edges = checkpoint(symmetrize_edges(edges))
    degrees = directed_edges.groupBy("node").agg(
        *aliased_columns(partners="count(*)", strength="sum(weight)")
    )
    nodes = checkpoint(degrees.selectExpr("*", "monotonically_increasing_id() AS id"))
    num_nodes, name_bytes = nodes.selectExpr(
        "count(*)", "coalesce(sum(octet_length(node)), 0)"
    ).first()
    broadcast_bytes = 2 * name_bytes + (iterations + 2) * num_nodes * _BYTES_PER_RANK
    join_hint = "broadcast" if broadcast_bytes <= BROADCAST_LIMIT_BYTES else "merge"
    normalized_edges = null_safe_join(
        directed_edges, nodes.hint(join_hint), ["node"]
    ).selectExpr("id", "partner", "weight / strength AS share")
    destination_ids = nodes.selectExpr("node AS partner", "id AS receiver")
    transitions = checkpoint(
        null_safe_join(
            normalized_edges, destination_ids.hint(join_hint), ["partner"]
        ).drop("partner")
    )

    uniform_rank = 1 / max(num_nodes, 1)
    ranks = nodes.selectExpr("id", f"{literal(uniform_rank)} AS rank")
    destination_key = aliased_columns(id="receiver")
    rank_update = aliased_columns(
        rank=f"{literal((1 - damping) * uniform_rank)} + {literal(damping)} * sum(rank * share)"
    )
    for iteration in range(1, iterations + 1):
        ranks = (
            null_safe_join(transitions, ranks.hint(join_hint), ["id"])
            .groupBy(*destination_key)
            .agg(*rank_update)
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            ranks = checkpoint(ranks)
    return nodes.join(ranks.hint("merge"), "id").drop("id")
