"""Tests comparing batched LDA with a per-document reference implementation."""

import math

import numpy as np
import pytest

from tallyforge.operators import lda

TOPICS, FEATURES = 3, 60


@np.vectorize
def exp_digamma(x: float) -> float:
    return math.exp(
        (math.lgamma(x * (1 + 1e-5)) - math.lgamma(x * (1 - 1e-5))) / (2e-5 * x)
    )


def infer_topics(model, indices, values):
    """Return a document's topic pseudo-counts (gamma) and its expected counts per topic and feature."""
    term_weights = (
        exp_digamma(model[:, indices]) / exp_digamma(model.sum(axis=1))[:, None]
    )
    gamma = np.ones(TOPICS)
    mean_change = math.inf
    while True:
        topic_term_counts = term_weights * exp_digamma(gamma)[:, None]
        topic_term_counts *= values / topic_term_counts.sum(axis=0)
        if mean_change <= 1e-3:
            return gamma, topic_term_counts
        new_gamma = topic_term_counts.sum(axis=1) + 1 / TOPICS
        gamma, mean_change = new_gamma, np.abs(new_gamma - gamma).mean()


def test_batched_inference_matches_per_document_inference(spark, monkeypatch):
    monkeypatch.setattr(lda, "_ENTRIES_AT_ONCE", 40)
    rng = np.random.default_rng(1)
    rows = [
        (
            doc_id,
            rng.choice(FEATURES, size, replace=False).tolist(),
            (rng.integers(1, 5, size) * 1.0).tolist(),
        )
        for doc_id, size in enumerate([0, 1, 50, *rng.integers(2, 12, 40)])
    ]
    expected = lda.initialize_topics(spark, FEATURES, TOPICS, seed=9)
    for iteration in (1, 2):
        target = np.full_like(expected, 1 / TOPICS)
        for _, indices, values in rows[1:]:
            target[:, indices] += infer_topics(expected, indices, values)[1]
        expected += (1 + iteration) ** -0.51 * (target - expected)

    documents = spark.createDataFrame(
        rows, "number INT, indices ARRAY<INT>, values ARRAY<DOUBLE>"
    ).repartition(2)
    model = lda.fit_topics(documents, FEATURES, TOPICS, iterations=2, seed=9)
    assert model == pytest.approx(expected, rel=1e-4)
    distributions = dict(lda.with_topic_distribution(documents, model).collect())
    assert len(distributions) == len(rows) and distributions[0] == [1 / TOPICS] * TOPICS
    for doc_id, indices, values in rows[1:]:
        gamma, _ = infer_topics(model, indices, values)
        assert distributions[doc_id] == pytest.approx(gamma / gamma.sum(), rel=1e-4)


def test_fit_reads_each_document_once_and_is_independent_of_batching_and_partitioning(
    spark, settings, monkeypatch
):
    rng = np.random.default_rng(2)
    rows_read = spark.sparkContext.accumulator(0)
    rows = [
        (
            rng.choice(FEATURES, size, replace=False).tolist(),
            (rng.integers(1, 5, size) * 1.0).tolist(),
        )
        for size in [0, 0, 0, *rng.integers(4, 6, 90)]
    ]
    documents = spark.createDataFrame(
        rows, "indices ARRAY<INT>, values ARRAY<DOUBLE>"
    ).coalesce(1)
    expected = lda.fit_topics(documents, FEATURES, TOPICS, iterations=2, seed=9)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    monkeypatch.setattr(lda, "_ENTRIES_AT_ONCE", 20)
    model = lda.fit_topics(
        documents.mapInArrow(count_rows_read, documents.schema),
        FEATURES,
        TOPICS,
        iterations=2,
        seed=9,
    )
    assert model == pytest.approx(expected, rel=1e-9)
    assert rows_read.value == len(rows)
