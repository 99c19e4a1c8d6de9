"""Cluster exact and near-duplicate documents.

Texts with the same word sequence are deduplicated into one node. Nodes that share enough Order MinHash buckets are
candidates, and are linked if their alignment meets the threshold. A cluster is a connected component, so pairs that are
already connected need no alignment, which keeps the cost linear for large clusters:

1. Each node skips as many of its largest buckets as possible while every candidate pair still shares a bucket. This
   avoids comparisons caused by boilerplate common to many unrelated documents.
2. Every member of a bucket is aligned with the bucket's most central member.
3. In buckets that remain hot, such as those of templated pages, k-mers are counted and members with too many unique
   k-mers to match any other are pruned.
4. In buckets that still span several components, members are compared using small bitmaps, which give a lower bound on
   the alignment gaps. The closest pairs are aligned first, with more in each pass, until all pairs are resolved.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.expressions import literal, aliased_columns, quoted
from tallyforge.llm.order_minhash import OrderMinHash, parity_bitmap
from tallyforge.llm.rows import broadcast_if_small, matching
from tallyforge.llm.words import tokenize_normalized, map_text_batches
from tallyforge.operators.buckets import compare_in_tiles, get_tile_indices
from tallyforge.operators.graphs import connected_components
from tallyforge.operators.joins import join_skewed_groups, with_group_aggregates
from tallyforge.plans.lineage import checkpoint, checkpoint_and_count, save_and_count

CROWD_LEADERS = 256

_FIRST_BREADTH, _BREADTH_GROWTH = 8, 16


def _word_sequences(texts: pa.Array) -> list[np.ndarray]:
    words = tokenize_normalized(texts)
    return np.split(words.hashes(), words.bounds[1:-1])


def _compute_sketches(docs: DataFrame, scheme: OrderMinHash) -> DataFrame:
    """Return each row's `doc_id`, a 128-bit `fingerprint` of its words, and its LSH `buckets`."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sequences = _word_sequences(texts)
        fingerprints = pa.array(map(xxhash.xxh3_128_digest, sequences), pa.binary())
        buckets = pa.array(
            [scheme.sketch(scheme.kmers(words)) for words in sequences],
            pa.list_(pa.int64()),
        )
        return pa.StructArray.from_arrays(
            [fingerprints, buckets], ["fingerprint", "buckets"]
        )

    sketch_col = map_text_batches(
        lambda: sketch_batch, "fingerprint BINARY, buckets ARRAY<BIGINT>"
    )
    return docs.select("doc_id", sketch_col.alias("found")).selectExpr(
        "bigint(doc_id) AS doc_id", "found.*"
    )


def _bucket_memberships(sketches: DataFrame, scheme: OrderMinHash) -> DataFrame:
    """Return the shared buckets to search for each `node`, with its centrality (`central`): their summed size."""
    nodes = sketches.groupBy("fingerprint").agg(
        *aliased_columns(node="min(doc_id)", buckets="first(buckets)")
    )
    members = nodes.where("node IS NOT NULL").selectExpr(
        "node", "explode(buckets) AS bucket"
    )
    bucket_sizes = (
        members.groupBy("bucket")
        .agg(*aliased_columns(size="count(node)"))
        .where("size > 1")
    )
    return (
        join_skewed_groups(members, bucket_sizes, ["bucket"], "size")
        .selectExpr(
            "bucket",
            "node",
            "sum(size) OVER (PARTITION BY node) AS central",
            "row_number() OVER (PARTITION BY node ORDER BY size DESC, bucket) AS place",
        )
        .where(f"place >= {scheme.agreements}")
        .drop("place")
    )


def _build_node_sequences(
    docs: DataFrame, nodes: DataFrame, scheme: OrderMinHash
) -> DataFrame:
    """Return each `node` with its `words` as 32-bit hashes, its k-mer count as `length`, and its parity `bitmap`."""

    def encode_batch(texts: pa.Array) -> pa.Array:
        sequences = [words.astype(np.uint32) for words in _word_sequences(texts)]
        kmers = list(map(scheme.kmers, sequences))
        columns = (
            [words.tobytes() for words in sequences],
            list(map(len, kmers)),
            list(map(parity_bitmap, kmers)),
        )
        return pa.StructArray.from_arrays(columns, ["words", "length", "bitmap"])

    sequence_col = map_text_batches(
        lambda: encode_batch, "words BINARY, length BIGINT, bitmap BINARY"
    )
    node_docs = matching(
        docs.select("doc_id", "text"),
        "doc_id",
        broadcast_if_small(nodes.distinct(), "16"),
        "left_semi",
    )
    return (
        node_docs.select("doc_id", sequence_col.alias("found"))
        .selectExpr("bigint(doc_id) AS node", "found.*")
        .distinct()
    )


def _filter_aligned_pairs(
    pairs: DataFrame, sequences: DataFrame, scheme: OrderMinHash
) -> DataFrame:
    """Return the (`node`, `partner`) pairs whose alignment meets the similarity threshold."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_words = (
                (np.frombuffer(words.as_py(), np.uint32) for words in batch[col])
                for col in ("words", "others")
            )
            yield batch.select(["node", "partner"]).filter(
                pa.array(map(scheme.are_near, *pair_words), pa.bool_())
            )

    words = sequences.select("node", "words")
    pairs_with_words = pairs.join(words.toDF("partner", "others"), "partner").join(
        words, "node"
    )
    return pairs_with_words.mapInArrow(filter_batches, "node BIGINT, partner BIGINT")


def _closest_pairs(
    scheme: OrderMinHash, breadth: int, tile: pa.RecordBatch
) -> np.ndarray:
    """Return up to `breadth` closest bitmap matches in other components per left row, and whether more remain."""
    nodes, components, lengths = (
        tile[name].to_numpy() for name in ("node", "component", "length")
    )
    bitmaps = [
        np.frombuffer(bitmap, np.uint64) for bitmap in tile["bitmap"].to_pylist()
    ]
    sizes, (left, right), pairs = (
        np.array(list(map(len, bitmaps))),
        get_tile_indices(tile),
        [],
    )
    distances = np.zeros((len(left), len(right)), np.int64)
    # Compute Hamming distances at the size of each pair's smaller bitmap, and only if the lengths are close enough.
    max_gaps = scheme.max_gaps(lengths[left, None] + lengths[right])
    is_candidate = (components[left, None] != components[right]) & (
        abs(lengths[left, None] - lengths[right]) <= max_gaps
    )
    min_sizes = np.where(is_candidate, np.minimum(sizes[left, None], sizes[right]), 0)
    for size in np.unique(min_sizes[is_candidate]):
        folded = np.zeros((len(bitmaps), size), np.uint64)
        for row in np.flatnonzero(sizes >= size):
            folded[row] = np.bitwise_xor.reduce(bitmaps[row].reshape(-1, size))
        for i in np.flatnonzero((min_sizes == size).any(axis=1)):
            columns = np.flatnonzero(min_sizes[i] == size)
            distances[i, columns] = np.bitwise_count(
                folded[right[columns]] ^ folded[left[i]]
            ).sum(axis=1)
    is_candidate &= distances <= max_gaps
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        columns = np.flatnonzero(is_candidate[i])
        closest = columns[
            np.lexsort((nodes[right[columns]], distances[i, columns]))[:breadth]
        ]
        pairs.extend(
            (nodes[left[i]], partner, len(columns) > breadth)
            for partner in nodes[right[closest]]
        )
    return np.array(pairs, np.int64).reshape(-1, 3).T


def _unresolved_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return members of multi-component buckets. `leads` flags those outside the most central member's component."""
    labeled = members.join(labels, "node", "left").selectExpr(
        "bucket", "node", "central", "coalesce(component, node) AS component"
    )
    aggregates = aliased_columns(
        main="max_by(component, struct(central, node))",
        mixed="min(component) < max(component)",
    )
    mixed_buckets = (
        labeled.groupBy("bucket")
        .agg(*aggregates, *aliased_columns(size="count(*)"))
        .where("mixed")
    )
    return join_skewed_groups(labeled, mixed_buckets, ["bucket"], "size").selectExpr(
        *labeled.columns, "component != main AS leads"
    )


def _compute_gap_bounds(texts: DataFrame, scheme: OrderMinHash) -> DataFrame:
    """Compute match bounds for each `node` from the k-mers unique to it among `texts`, which are guaranteed gaps.

    Two nodes can be near duplicates only if their `slack` sums to at least 0 and neither's `length` exceeds the other's
    `reach`.
    """

    @F.arrow_udf("ARRAY<BIGINT>")
    def extract_kmers(sequences: pa.Array) -> pa.Array:
        hashes = (
            scheme.kmers(np.frombuffer(words, np.uint32)).view(np.int64)
            for words in sequences.to_pylist()
        )
        return pa.array(list(hashes), pa.list_(pa.int64()))

    texts = texts.selectExpr("*", "xxhash64(node, words) AS text")
    unique_kmer_counts = (
        texts.select("text", F.explode(extract_kmers("words")).alias("kmer"))
        .groupBy("kmer")
        .agg(
            *aliased_columns(
                text="min(text)", alone="min(text) = max(text)", uses="count(*)"
            )
        )
        .where("alone")
        .groupBy("text")
        .agg(*aliased_columns(own="sum(uses)"))
    )
    match_ratio = literal(scheme.threshold / (1 + scheme.threshold) - 1e-9)
    num_shared = "(length - coalesce(own, 0))"
    bounds = aliased_columns(
        slack=f"max({num_shared} - 2 * {match_ratio} * length)",
        reach=f"max({num_shared} / {match_ratio} - length)",
    )
    return (
        texts.join(unique_kmer_counts, "text", "left")
        .groupBy("node")
        .agg(*bounds, *aliased_columns(length="min(length)"))
    )


def _prune_hot_buckets(
    members: DataFrame, sequences: DataFrame, scheme: OrderMinHash
) -> DataFrame:
    """In hot buckets (those with many `leads` rows), drop the members that cannot match any other member."""
    leader_counts = (
        members.where("leads")
        .groupBy("bucket")
        .agg(*aliased_columns(leaders="count(*)"))
    )
    hot_buckets, num_hot_buckets = checkpoint_and_count(
        leader_counts.where(f"leaders > {CROWD_LEADERS}"), "true"
    )
    if not num_hot_buckets:
        return members
    hot_members = members.join(hot_buckets, "bucket", "left_semi")
    with_bounds = checkpoint(
        hot_members.join(
            _compute_gap_bounds(
                sequences.join(hot_members, "node", "left_semi"), scheme
            ),
            "node",
        )
    )
    with_bucket_stats = with_group_aggregates(
        with_bounds, ["bucket"], most_slack="max(slack)", shortest="min(length)"
    )
    candidates = with_bucket_stats.where(
        "slack + most_slack >= 0 AND reach >= shortest"
    ).select(members.columns)
    return checkpoint(
        members.join(hot_buckets, "bucket", "left_anti").unionByName(candidates)
    )


def _near_duplicate_components(
    docs: DataFrame, sketches: DataFrame, copies: DataFrame, scheme: OrderMinHash
) -> DataFrame:
    members = checkpoint(_bucket_memberships(sketches, scheme))
    sequences = checkpoint(_build_node_sequences(docs, members.select("node"), scheme))
    central_nodes = members.groupBy("bucket").agg(
        *aliased_columns(partner="max_by(node, struct(central, node))", size="count(*)")
    )
    initial_pairs = (
        join_skewed_groups(members, central_nodes, ["bucket"], "size")
        .where("node != partner")
        .select("node", "partner")
    )
    labels = connected_components(
        _filter_aligned_pairs(initial_pairs.distinct(), sequences, scheme).union(copies)
    )

    breadth, has_more = _FIRST_BREADTH, True
    while has_more:
        members = checkpoint(
            _unresolved_members(members.select("bucket", "node", "central"), labels)
        )
        members = _prune_hot_buckets(members, sequences, scheme)
        find_closest = partial(_closest_pairs, scheme, breadth)
        candidates = compare_in_tiles(
            members.drop("central"),
            sequences.drop("words"),
            find_closest,
            ["one", "other", "more"],
        )
        grouped_pairs = candidates.groupBy(
            *aliased_columns(node="least(one, other)", partner="greatest(one, other)")
        )
        pairs, has_more = save_and_count(
            grouped_pairs.agg(*aliased_columns(more="max(more)")), "more > 0"
        )
        pair_nodes = broadcast_if_small(
            pairs.selectExpr("explode(array(node, partner))"), "16"
        )
        edges = _filter_aligned_pairs(
            pairs.drop("more"),
            matching(sequences, "node", pair_nodes, "left_semi"),
            scheme,
        )
        labels = connected_components(edges, labels)
        breadth = breadth * _BREADTH_GROWTH
    return labels


def cluster_duplicates(
    docs: DataFrame, scheme: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return one row per `doc_id`: `class_id` (smallest id in its cluster), `kept` (true for that id) and `n_rows`.

    Whole texts are compared as word sequences, where a word is a run of ASCII letters, digits and non-ASCII characters
    with A to Z lowercased. Texts without words, including nulls, form one cluster. Rows that share an id are treated as
    one document, which can be linked through any of their texts. A null id is never linked and is kept with a null
    `class_id`. Other columns are ignored.
    """
    sketches = checkpoint(_compute_sketches(docs, scheme))
    fingerprints = sketches.select("doc_id", "fingerprint").where("doc_id IS NOT NULL")
    canonical_ids = fingerprints.groupBy("fingerprint").agg(
        *aliased_columns(original="min(doc_id)", last="max(doc_id)", size="count(*)")
    )
    exact_duplicates = join_skewed_groups(
        fingerprints, canonical_ids.where("original < last"), ["fingerprint"], "size"
    )
    labels = _near_duplicate_components(
        docs, sketches, exact_duplicates.select("doc_id", "original"), scheme
    ).toDF("doc_id", "component")
    return (
        sketches.groupBy("doc_id")
        .agg(*aliased_columns(n_rows="count(*)"))
        .join(labels, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "coalesce(component, doc_id) AS class_id",
            "component IS NULL AS kept",
            "n_rows",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return the rows, with all columns, of the documents that `cluster_duplicates` keeps.

    Rows that share a kept id are deduplicated to one with the greatest text. All rows with a null id are kept.
    """
    duplicates = cluster_duplicates(docs, scheme).where(
        "doc_id IS NOT NULL AND (NOT kept OR n_rows > 1)"
    )
    duplicate_ids, num_repeated_ids = save_and_count(duplicates, "kept")
    unique_docs = matching(
        docs,
        "doc_id",
        broadcast_if_small(duplicate_ids.select("doc_id"), "16"),
        "left_anti",
    )
    if not num_repeated_ids:
        return unique_docs
    repeated_id_docs = matching(
        docs,
        "doc_id",
        broadcast_if_small(duplicate_ids.where("kept").select("doc_id"), "16"),
        "left_semi",
    )
    max_text_row = aliased_columns(
        row=f"max_by(struct({', '.join(map(quoted, docs.columns))}), struct(text))"
    )
    return unique_docs.union(
        repeated_id_docs.groupBy("doc_id").agg(*max_text_row).select("row.*")
    )
