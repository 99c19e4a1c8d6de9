"""Tests for text and embedding deduplication against brute-force, all-pairs reference implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyforge.llm import near_duplicates
from tallyforge.llm.cross_polytope import CrossPolytope, hadamard_transform
from tallyforge.llm.embedding_duplicates import embedding_components, local_components
from tallyforge.llm.near_duplicates import drop_near_duplicates, cluster_duplicates
from tallyforge.llm.order_minhash import OrderMinHash, aligns_within, parity_bitmap
from tallyforge.operators import buckets
from tallyforge.operators.graphs import connected_components
from tests.llm.corpora import (
    documents,
    edited,
    make_edge_case_documents,
    prose,
    find_connected_components,
    words_of,
)
from tests.support.compare import assert_same_rows, to_tuples

SEQUENCES = st.lists(st.integers(0, 4), max_size=18)


def lcs_length(left, right) -> int:
    row = [0] * (len(right) + 1)
    for element in left:
        prev_row = row[:]
        for i, candidate in enumerate(right):
            row[i + 1] = (
                prev_row[i] + 1
                if element == candidate
                else max(row[i], prev_row[i + 1])
            )
    return row[-1]


def compute_expected_clusters(rows) -> dict:
    words = {doc_id: words_of(text) for doc_id, text in rows}
    kmers = {
        doc_id: [hash(tuple(w[i : i + 5])) for i in range(max(len(w) - 4, 1))]
        for doc_id, w in words.items()
    }
    kmer_sets = {doc_id: set(doc_kmers) for doc_id, doc_kmers in kmers.items()}

    def is_near_duplicate(left_id, right_id):
        total = len(kmers[left_id]) + len(kmers[right_id])
        is_candidate = (
            9 * sum(kmer in kmer_sets[right_id] for kmer in kmers[left_id]) >= 4 * total
        )
        return (
            is_candidate
            and 9 * lcs_length(kmers[left_id], kmers[right_id]) >= 4 * total
        )

    return find_connected_components(
        kmers, (pair for pair in combinations(kmers, 2) if is_near_duplicate(*pair))
    )


@settings(deadline=None, max_examples=500)
@given(SEQUENCES, SEQUENCES)
def test_banded_alignment_is_exact_and_parity_bitmap_gives_lower_bound(left, right):
    gaps = len(left) + len(right) - 2 * lcs_length(left, right)
    left = np.array(left, np.uint64)
    right = np.array(right, np.uint64)
    assert aligns_within(left, right, gaps) and aligns_within(left, right, gaps + 3)
    assert not aligns_within(left, right, gaps - 1)
    assert (
        int.from_bytes(parity_bitmap(left)) ^ int.from_bytes(parity_bitmap(right))
    ).bit_count() <= gaps


def test_sketches_are_order_sensitive_and_match_pairs_at_threshold():
    minhash = OrderMinHash()
    rng = np.random.default_rng(0)
    shuffled_match_rates = []
    for _ in range(300):
        kmers = rng.integers(1 << 63, size=200, dtype=np.uint64)
        assert (
            minhash.sketch(kmers[:180]) == minhash.sketch(kmers[20:])
        ).sum() >= minhash.agreements
        shuffled_match_rates.append(
            (minhash.sketch(kmers) == minhash.sketch(rng.permutation(kmers))).mean()
        )
    assert np.mean(shuffled_match_rates) == pytest.approx(1 / 6, abs=0.02)


def test_connected_components_on_chain_and_star_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (70, 70),
        (80, 81),
        (81, 80),
    ]
    expected = find_connected_components(range(200), edges)
    assert local_components(200, *np.array(edges).T).tolist() == list(expected.values())
    edge_dfs = (
        spark.createDataFrame([*half, (None, 5)], "a LONG, b LONG")
        for half in (edges[::2], edges[1::2])
    )
    result_df = connected_components(
        next(edge_dfs), connected_components(next(edge_dfs))
    )
    assert_same_rows(
        result_df, [pair for pair in expected.items() if pair[0] != pair[1]]
    )


def test_clusters_match_brute_force_with_tiled_buckets_and_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(buckets, "TILE_ROWS", 16)
    monkeypatch.setattr(near_duplicates, "_FIRST_BREADTH", 1)
    monkeypatch.setattr(near_duplicates, "CROWD_LEADERS", 20)
    base = prose(10, 90)
    passage = prose(11, 60)
    edit_chain = [prose(12, 70)]
    for step in range(25):
        edit_chain.append(edited(edit_chain[-1], step, 1))
    texts = [edited(base, seed, seed % 6) for seed in range(100)] + edit_chain
    texts += [f"{passage} {prose(100 + seed, 3 + seed)}" for seed in range(50)]
    texts += [
        f"{base} {passage}",
        f"{passage} {base}",
        "la " * 50,
        "la " * 45,
        "la " * 20,
        "Two words",
        "two, WORDS!",
    ]
    rows = list(zip(random.Random(4).sample(range(-50, 500), len(texts)), texts))
    expected = [
        (doc_id, class_id, doc_id == class_id, 1)
        for doc_id, class_id in compute_expected_clusters(rows).items()
    ]
    assert_same_rows(cluster_duplicates(documents(spark, rows)), expected)


def test_template_pages_with_too_much_unique_content_are_pruned_before_comparison(
    spark, monkeypatch
):
    compared_ids = []

    def spy_compare_in_tiles(members_df, *args):
        compared_ids.extend(
            row.node for row in members_df.select("node").distinct().collect()
        )
        return buckets.compare_in_tiles(members_df, *args)

    monkeypatch.setattr(near_duplicates, "compare_in_tiles", spy_compare_in_tiles)
    monkeypatch.setattr(near_duplicates, "CROWD_LEADERS", 0)
    rows = [
        (doc_id, prose(0, 104) + f" own{doc_id}" * (doc_id % 40))
        for doc_id in range(600)
    ]
    result_df = cluster_duplicates(documents(spark, rows)).select("doc_id", "class_id")
    assert_same_rows(
        result_df,
        [(doc_id, 0 if doc_id % 40 <= 25 else doc_id) for doc_id in range(600)],
    )
    assert all(doc_id % 40 <= 25 for doc_id in compared_ids)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    edge_cases = make_edge_case_documents(10)
    rows = [
        *edge_cases,
        (30, edited(edge_cases[6][1], 1, 200)),
        (40, "one text"),
        (40, "another text under that id"),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [edge_cases[0], *edge_cases[4:7], edge_cases[-1], (40, "one text")],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
    assert embedding_components(make_vectors_df(spark, []), 0.93).isEmpty()


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(
        rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"
    )
    return df.selectExpr("*", "1 AS node", "2 AS twin", "3 AS row")


def test_hadamard_transform_is_orthogonal():
    transformed = hadamard_transform(np.eye(32, dtype=np.float32))
    assert (
        np.allclose(transformed @ transformed.T, np.eye(32), atol=1e-6)
        and len(np.unique(abs(transformed))) == 1
    )


def test_larger_datasets_use_more_lsh_hashes_and_tables():
    small, large = (
        CrossPolytope.for_search(count, 64, 0.93, 0.99) for count in (10**3, 10**10)
    )
    assert small.hashes < large.hashes and small.tables < large.tables < 60


def test_embedding_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(buckets, "TILE_ROWS", 32)
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(150, 50))[
        [*[0] * 200, *range(150), *range(150), *range(50)]
    ]
    # The first cluster has a dense core that forms a clique, plus noisier points where only some pairs match.
    noise = np.where(
        np.arange(len(centroids)) < 110, np.linspace(0.01, 1, len(centroids)), 0.26
    )[:, None]
    vectors = centroids + noise * rng.normal(size=centroids.shape)
    labels = rng.choice(2, len(noise), p=[0.9, 0.1])
    vectors[:20] = vectors[20]
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    df = make_vectors_df(
        spark, list(zip(range(len(normalized)), vectors.tolist(), labels.tolist()))
    )

    degrees = np.array(sorted(to_tuples(embedding_components(df, 0.93))))[:, 1]
    assert (
        degrees <= adjacency.sum(axis=1)
    ).all() and degrees.sum() >= 0.995 * adjacency.sum() > 5000
    roots = find_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    assert_same_rows(embedding_components(df, 0.93, recall=1 - 1e-9), expected)


def test_invalid_or_incomparable_vectors_are_singletons(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [1e300, 1e299], 1),
        (32, [1e-310, 0.0], 1),
    ]
    clustered = [(vec_id, 2, 30, vec_id == 30) for vec_id in (30, 31, 32)]
    assert_same_rows(
        embedding_components(make_vectors_df(spark, rows), 0.93), singletons + clustered
    )
