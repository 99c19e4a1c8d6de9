"""Cluster near-duplicate embeddings by cosine similarity.

Identical vectors are deduplicated into one node. Nodes are hashed into cross-polytope LSH buckets, and a pair is a
candidate if, in any hash table, the node with the higher id probes the other's bucket. Candidates are verified by exact
cosine similarity, using one matrix product per tile. Each tile returns one row per vector, with its link count and
local component, so pairs are never materialized as rows.

Dense clusters of near duplicates skip pairwise comparison. By the triangle inequality, vectors within half the
threshold angle of the centroid form a *clique*, so they are only compared with vectors outside it.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.expressions import literal, aliased_columns
from tallyforge.llm.cross_polytope import CrossPolytope
from tallyforge.operators.buckets import compare_in_tiles, get_tile_indices
from tallyforge.operators.graphs import connected_components
from tallyforge.operators.joins import null_safe_join, with_group_aggregates
from tallyforge.plans.lineage import checkpoint
from tallyforge.plans.sharing import with_columns_once

HOT_BUCKET_NODES = 64

_IS_VALID_EMBEDDING = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"""
_FINGERPRINT = "struct(xxhash64(0, label, embedding), xxhash64(1, label, embedding))"


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to float64 rows, scaled losslessly to avoid overflow or underflow when squared."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _probed_buckets(family: CrossPolytope) -> Callable[[str, str], Column]:
    @F.arrow_udf("ARRAY<BIGINT>")
    def compute_buckets(vectors: pa.Array, spaces: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        buckets_per_vector = family.tables * family.probes
        bucket_ids = np.empty((len(vectors), family.tables, family.probes), np.int64)
        for length in np.unique(lengths):
            row_indices = np.flatnonzero(lengths == length)
            for batch_indices in np.array_split(
                row_indices, 1 + len(row_indices) // 1024
            ):
                matrix = _to_scaled_matrix(vectors.take(batch_indices))
                unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                bucket_ids[batch_indices] = family.buckets(
                    unit_vectors, spaces.to_numpy()[batch_indices].view(np.uint64)
                )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * buckets_per_vector, bucket_ids.ravel()
        )

    return compute_buckets


def local_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its component, so that a task can emit one link per node."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed_labels := labels[labels], labels):
            labels = compressed_labels
        src, dst = labels[src], labels[dst]
        src, dst = src[src != dst], dst[src != dst]
    return labels


def _verify_candidate_pairs(
    family: CrossPolytope, cosine: float, tile: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return the linked nodes of a tile, with each node's linked vector count and smallest connected node."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = _to_scaled_matrix(tile["embedding"])
    (left, right), norms = get_tile_indices(tile), np.linalg.norm(vectors, axis=1)
    similarities = vectors[left] @ vectors[right].T / (norms[left, None] * norms[right])
    cliques = tile["clique"].to_numpy()
    is_candidate = (nodes[left, None] < nodes[right]) & (
        cliques[left, None] != cliques[right]
    )
    rows, columns = np.nonzero(is_candidate & (similarities >= cosine))
    src, dst = left[rows], right[columns]
    # Deduplicate pairs across hash tables by counting each only in the first table where it collides.
    buckets = (
        tile["buckets"]
        .flatten()
        .to_numpy()
        .reshape(len(tile), family.tables, family.probes)
    )
    for table in range(tile["table"][0].as_py()):
        if not len(src):
            break
        is_new = (buckets[src, table, :1] != buckets[dst, table]).all(axis=1)
        src, dst = src[is_new], dst[is_new]
    link_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    linked = np.flatnonzero(link_counts)
    return (
        nodes[linked],
        link_counts[linked].astype(np.int64),
        nodes[local_components(len(tile), src, dst)[linked]],
    )


def _shared_buckets(hashed_nodes: DataFrame, num_probes: int) -> DataFrame:
    """Return the members and `size` of each bucket that holds multiple nodes and is the `home` of at least one."""
    members = hashed_nodes.selectExpr(
        "node", "posexplode(buckets) AS (probe, bucket)"
    ).selectExpr(
        "bucket",
        "node",
        f"probe DIV {num_probes} AS table",
        f"probe % {num_probes} = 0 AS home",
    )
    bucket_sizes = members.groupBy("bucket").agg(
        *aliased_columns(size="count(*)", lived_in="bool_or(home)")
    )
    return null_safe_join(
        members,
        bucket_sizes.where("lived_in AND size > 1").drop("lived_in"),
        ["bucket"],
    )


def _dot(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (x, y) -> double(x) * y), 0D, (sum, product) -> sum + product)"


def _find_cliques(members: DataFrame, nodes: DataFrame, cosine: float) -> DataFrame:
    """Return nodes near a dense cluster's centroid, with their `clique` (its smallest node) and its `vectors` count.

    Each node is assigned to its largest bucket, then to the largest bucket of any member of that bucket.
    """
    hot_members = members.where(f"size > {HOT_BUCKET_NODES}")
    largest_buckets = hot_members.groupBy("node").agg(
        *aliased_columns(fullest="max(struct(size, bucket))")
    )
    clusters = (
        hot_members.join(largest_buckets, "node")
        .groupBy("bucket")
        .agg(*aliased_columns(crowd="max(fullest).bucket"))
    )
    clustered_nodes = null_safe_join(
        largest_buckets.select("node", "fullest.bucket"), clusters, ["bucket"]
    ).join(nodes, "node")
    unit_vectors = checkpoint(
        with_columns_once(
            clustered_nodes, norm=f"sqrt({_dot('embedding', 'embedding')})"
        ).selectExpr(
            "node",
            "copies",
            "struct(crowd, space) AS crowd",
            "transform(embedding, x -> try_divide(x, norm)) AS unit",
        )
    )
    centroids = (
        unit_vectors.selectExpr("crowd", "posexplode(unit) AS (axis, x)")
        .groupBy("crowd", "axis")
        .agg(*aliased_columns(x="sum(x)"))
        .groupBy("crowd")
        .agg(*aliased_columns(centre="sort_array(collect_list(struct(axis, x))).x"))
    )
    similarity = f"try_divide({_dot('unit', 'centre')}, sqrt({_dot('unit', 'unit')} * {_dot('centre', 'centre')}))"
    half_angle_cosine = literal(math.sqrt((1 + cosine) / 2) + 1e-9)
    clique_nodes = null_safe_join(unit_vectors, centroids, ["crowd"]).where(
        f"nanvl({similarity}, 0D) >= {half_angle_cosine}"
    )
    cliques = with_group_aggregates(
        clique_nodes.drop("unit", "centre"),
        ["crowd"],
        clique="min(node)",
        vectors="sum(copies)",
    )
    return cliques.select("node", "clique", "vectors")


def _split_buckets_by_clique(members: DataFrame, cliques: DataFrame) -> DataFrame:
    """Split each bucket in two, so members of its largest clique are compared with all others but not each other."""
    with_cliques = members.join(cliques, "node", "left")
    largest_cliques = (
        members.join(cliques, "node")
        .groupBy("bucket")
        .agg(*aliased_columns(main="max(struct(vectors, clique)).clique"))
    )
    flagged = null_safe_join(
        with_cliques, largest_cliques, ["bucket"], "left"
    ).selectExpr("*", "(clique = main) <=> true AS inside")
    split_expr = """inline(array(struct(bucket, home AND NOT inside AS leads, true AS follows),
        struct(~bucket AS bucket, home AND inside AS leads, main IS NOT NULL AND NOT inside AS follows)))"""
    return flagged.selectExpr("node", "table", split_expr).where("leads OR follows")


def embedding_components(
    embeddings: DataFrame, cosine: float, recall: float = 0.999, seed: int = 0
) -> DataFrame:
    """Return one row per `vec_id`: `n_links`, `component_id` (smallest connected id) and `kept` (true for that id).

    Two vectors are linked if they have the same non-null `label` and the double-precision cosine similarity of their
    `embedding` is at least `cosine`. There are no false positives, and a pair exactly at the threshold is found with
    probability `recall` regardless of table size. Vectors that are null, zero, contain a null or non-finite element, or
    have a null id are never linked, nor are vectors of different lengths. Rows that share an id are deduplicated to the
    greatest by label and embedding. Other columns are ignored.
    """
    if not (0 < cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "cosine must be above 0 and at most 1, and recall between 0 and 1"
        )
    vectors = checkpoint(
        embeddings.groupBy(*aliased_columns(vec_id="bigint(vec_id)"))
        .agg(*aliased_columns(row="max(struct(label, embedding))"))
        .select("vec_id", "row.*")
        .selectExpr("*", f"if({_IS_VALID_EMBEDDING}, {_FINGERPRINT}, NULL) AS twin")
    )
    nodes = checkpoint(
        vectors.where("twin IS NOT NULL")
        .groupBy("twin", *aliased_columns(space="xxhash64(label, size(embedding))"))
        .agg(
            *aliased_columns(
                node="min(vec_id)", copies="count(*)", embedding="first(embedding)"
            )
        )
    )
    num_nodes, dimension = nodes.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 1)"
    ).first()
    family = CrossPolytope.for_search(num_nodes, dimension, cosine, recall, seed)

    hashed_nodes = checkpoint(
        nodes.drop("twin").withColumn(
            "buckets", _probed_buckets(family)("embedding", "space")
        )
    )
    members = checkpoint(_shared_buckets(hashed_nodes, family.probes))
    cliques = checkpoint(_find_cliques(members, nodes, cosine))
    payloads = hashed_nodes.join(cliques, "node", "left").selectExpr(
        *hashed_nodes.columns, "coalesce(clique, node) AS clique"
    )
    split_members = checkpoint(_split_buckets_by_clique(members, cliques))
    verify = partial(_verify_candidate_pairs, family, cosine)
    matches = checkpoint(
        compare_in_tiles(
            split_members,
            payloads,
            verify,
            ["node", "links", "root"],
            ["space", "table"],
        )
    )
    node_components = (
        nodes.select("twin", "node", "copies")
        .join(cliques, "node", "left")
        .join(
            matches.groupBy("node").agg(*aliased_columns(links="sum(links)")),
            "node",
            "left",
        )
        .join(
            connected_components(
                matches.select("node", "root").union(cliques.drop("vectors"))
            ),
            "node",
            "left",
        )
    )
    return (
        vectors.select("vec_id", "twin")
        .join(node_components, "twin", "left")
        .selectExpr(
            "vec_id",
            "coalesce(vectors, copies, 1) - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, node, vec_id) AS component_id",
            "vec_id <=> component_id AS kept",
        )
    )
