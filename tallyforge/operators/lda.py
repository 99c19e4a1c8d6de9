"""Latent Dirichlet allocation using online variational Bayes, with the full corpus in every iteration.

Short documents need little computation per step, so each task vectorizes inference over thousands of them. Documents
are bags of words: distinct features in column `indices` and their counts in `values`. Both priors are 1 / `topics`.
"""

from bisect import bisect
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.expressions import aliased_columns
from tallyforge.plans.lineage import checkpoint

LEARNING_OFFSET = 1.0
LEARNING_DECAY = 0.51
# A document has converged once the mean absolute change in its topic counts is at most this value.
TOLERANCE = 1e-3
_BLOCKS_AT_ONCE = 12
_ENTRIES_AT_ONCE = 1 << 14
_REFILL_BELOW = 0.875
_BLOCK_TYPES = {"sizes": "<i4", "features": "<i4", "counts": "<f8"}


def initialize_topics(
    spark: SparkSession, features: int, topics: int, seed: int
) -> np.ndarray:
    """Return Spark ML LDA's random initial topics, so that a seed gives the same initialization in both."""
    dummy_df = spark.range(0, 1, 1, 1).select(
        array_to_vector(F.array_repeat(F.col("id"), features)).alias("features")
    )
    return (
        LDA(k=topics, maxIter=0, seed=seed)
        .fit(dummy_df)
        .topicsMatrix()
        .toArray()
        .T.copy()
    )


def fit_topics(
    documents: DataFrame, features: int, topics: int, iterations: int, seed: int
) -> np.ndarray:
    """Fit the expected feature counts per topic. `documents` is read once and checkpointed in blocks for reuse."""
    model = initialize_topics(documents.sparkSession, features, topics, seed)
    blocks = checkpoint(_blocks(documents))
    topic_columns = [f"topic_{topic}" for topic in range(topics)]
    schema = ", ".join(
        ["feature BIGINT", *(f"{name} DOUBLE" for name in topic_columns)]
    )
    sum_exprs = aliased_columns(**{name: f"sum({name})" for name in topic_columns})
    for iteration in range(1, iterations + 1):
        partition_stats = blocks.mapInArrow(
            partial(
                _compute_sufficient_stats, _compute_topic_weights(model), topic_columns
            ),
            schema,
        )
        totals = partition_stats.groupBy("feature").agg(*sum_exprs).toArrow()
        estimate = np.full_like(model, 1 / topics)
        estimate[:, totals["feature"].to_numpy()] += [
            totals[name].to_numpy() for name in topic_columns
        ]
        model += (LEARNING_OFFSET + iteration) ** -LEARNING_DECAY * (estimate - model)
    return model


def with_topic_distribution(documents: DataFrame, model: np.ndarray) -> DataFrame:
    """Replace each bag of words with its topic distribution (`shares`) under a `fit_topics` model; uniform if empty."""
    affinities = _compute_topic_weights(model)

    def infer_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_topics = _infer_document_topics(affinities, *_flatten_bags(batch))
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(affinities)
            distributions = pa.ListArray.from_arrays(
                offsets, (doc_topics / doc_topics.sum(axis=0)).T.ravel()
            )
            yield batch.drop_columns(["indices", "values"]).append_column(
                "shares", distributions
            )

    return documents.mapInArrow(
        infer_partition,
        documents.selectExpr(
            "* EXCEPT (indices, `values`)", "array(double(NULL)) AS shares"
        ).schema,
    )


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to seven digits, using the asymptotic series at x + 4 and the digamma recurrence.

    This runs on every inference step for every document, so intermediate arrays are updated in place.
    """
    product = x + 3
    product *= x
    result = x * -4
    result -= 6
    series = product + 1
    result *= series
    series += 1
    series *= product
    result /= series
    np.exp(result, out=result)
    shifted = np.add(x, 3.5, out=product)
    result *= shifted
    shifted *= shifted
    inverse = np.divide(1, shifted, out=shifted)
    np.multiply(inverse, 10313 / 2903040, out=series)
    for coefficient in (-37 / 5760, 1 / 24):
        series += coefficient
        series *= inverse
    series += 1
    result *= series
    return result


def _compute_topic_weights(model: np.ndarray) -> np.ndarray:
    """Return the geometric mean of each feature's probability in each topic."""
    return _exp_digamma(model) / _exp_digamma(model.sum(axis=1, keepdims=True))


def _flatten_bags(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of distinct features per document, and the flattened feature indices and counts."""
    indices = batch["indices"]
    return (
        indices.value_lengths().to_numpy(),
        indices.flatten().to_numpy(),
        batch["values"].flatten().to_numpy(),
    )


def _blocks(documents: DataFrame) -> DataFrame:
    """Serialize each batch's flattened arrays into one row of raw bytes, which Python can read without conversion."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = zip(_BLOCK_TYPES.items(), _flatten_bags(batch))
            yield pa.record_batch(
                {
                    name: [array.astype(dtype).tobytes()]
                    for (name, dtype), array in arrays
                }
            )

    return documents.select("indices", "values").mapInArrow(
        serialize_batches, ", ".join(f"{name} BINARY" for name in _BLOCK_TYPES)
    )


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Deserialize each block into its flattened arrays."""
    for batch in batches:
        for block in batch.to_pylist():
            yield [
                np.frombuffer(block[name], dtype)
                for name, dtype in _BLOCK_TYPES.items()
            ]


def _infer_document_topics(
    affinities: np.ndarray, sizes: np.ndarray, features: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Infer the expected topic counts for each document, including the prior.

    Documents of similar size are padded into the slots of one batch. Converged documents are replaced by queued ones
    to limit wasted work. Once the queue is empty and half the slots have converged, the rest are rebatched. A
    document's values are frozen at convergence, so its result does not depend on the other documents in its batch.
    """
    num_topics = len(affinities)
    doc_offsets = np.cumsum(sizes) - sizes
    doc_topics = np.ones((num_topics, len(sizes)))
    weights_by_feature = affinities.T.copy()

    def build_padded_batch(
        doc_ids: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = sizes[doc_ids]
        flat_indices = doc_offsets[doc_ids] + np.minimum(positions, lengths - 1)
        word_weights = weights_by_feature.take(
            features.take(flat_indices), axis=0
        ).transpose(0, 2, 1)
        return (
            word_weights,
            counts.take(flat_indices) * (positions < lengths),
            doc_topics.take(doc_ids, axis=1),
        )

    def infer_batch(doc_ids: np.ndarray, queue: np.ndarray) -> np.ndarray:
        positions = np.arange(sizes[doc_ids[-1]])[:, None]
        is_active = np.ones(len(doc_ids), bool)
        word_weights, word_counts, gamma = map(
            np.ascontiguousarray, build_padded_batch(doc_ids, positions)
        )
        while 2 * np.count_nonzero(is_active) > len(doc_ids):
            weights = _exp_digamma(gamma)
            normalizers = np.einsum("wtd,td->wd", word_weights, weights)
            weights *= np.einsum(
                "wtd,wd->td",
                word_weights,
                np.divide(word_counts, normalizers, out=normalizers),
            )
            weights += 1 / num_topics
            new_gamma = np.where(is_active, weights, gamma)
            gamma -= new_gamma
            gamma, is_active = (
                new_gamma,
                np.abs(gamma, out=gamma).sum(axis=0) > num_topics * TOLERANCE,
            )
            if len(queue) and np.count_nonzero(is_active) < _REFILL_BELOW * len(
                doc_ids
            ):
                free_slots = np.flatnonzero(~is_active)[: len(queue)]
                doc_topics[:, doc_ids[free_slots]] = gamma.take(free_slots, axis=1)
                doc_ids[free_slots], is_active[free_slots], queue = (
                    queue[: len(free_slots)],
                    True,
                    queue[len(free_slots) :],
                )
                (
                    word_weights[:, :, free_slots],
                    word_counts[:, free_slots],
                    gamma[:, free_slots],
                ) = build_padded_batch(doc_ids[free_slots], positions)
        doc_topics[:, doc_ids] = gamma
        return doc_ids[is_active]

    pending = np.flatnonzero(sizes)
    while len(pending):
        pending = pending[np.argsort(sizes[pending], kind="stable")]
        unconverged = []
        pending_sizes = sizes[pending]
        while len(pending):
            batch_size = max(
                bisect(
                    range(len(pending_sizes)),
                    _ENTRIES_AT_ONCE,
                    key=lambda i: int(pending_sizes[i]) * (i + 1),
                ),
                1,
            )
            queue_end = np.searchsorted(
                pending_sizes, pending_sizes[batch_size - 1], "right"
            )
            unconverged.append(
                infer_batch(pending[:batch_size], pending[batch_size:queue_end])
            )
            pending, pending_sizes = pending[queue_end:], pending_sizes[queue_end:]
        pending = np.concatenate(unconverged)
    return doc_topics


def _compute_sufficient_stats(
    affinities: np.ndarray, names: list[str], rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the expected count of each feature per topic for one partition."""
    totals = np.zeros(affinities.shape)
    for blocks in batched(_unpack_blocks(rows), _BLOCKS_AT_ONCE):
        doc_topics = _infer_document_topics(
            affinities, *map(np.concatenate, zip(*blocks))
        )
        for sizes, features, counts in blocks:
            weights, doc_topics = (
                _exp_digamma(doc_topics[:, : len(sizes)]),
                doc_topics[:, len(sizes) :],
            )
            features = features.astype(np.intp)
            normalizers = sum(
                topic.take(features) * weight.repeat(sizes)
                for topic, weight in zip(affinities, weights)
            )
            normalized_counts = counts / normalizers
            for total, weight in zip(totals, weights):
                total += np.bincount(
                    features, normalized_counts * weight.repeat(sizes), len(total)
                )
    (observed_features,) = np.nonzero(totals.any(axis=0))
    yield pa.record_batch(
        [observed_features, *(totals * affinities).take(observed_features, axis=1)],
        ["feature", *names],
    )
