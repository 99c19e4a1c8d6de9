"""Exact k-nearest-neighbour search over sparse count vectors by cosine similarity.

If two vectors share exactly one feature, their cosine is the product of its two weights, so only the vectors with the
highest weights for that feature can reach the top k. If they share more, both appear in the posting list of their first
two shared features, and their cosine is bounded by the product of their suffix norms (`tails`): the norm of each unit
vector over those two features and all later ones. A posting list is scanned only while that bound reaches the current
top-k threshold. Vectors with more than MAX_PAIRED_FEATURES features (`broad`, as opposed to `narrow`) have too many
pairs to index and are scored directly by dot product.
"""

from collections.abc import Iterator
from functools import partial
from types import SimpleNamespace as Arrays

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyforge.functions.values import round_for_comparison
from tallyforge.operators.buckets import compare_in_blocks
from tallyforge.operators.ranking import top_k

MAX_PAIRED_FEATURES = 64
_PROBE_BATCH_SIZE = 1024
_VALUES_PER_BATCH = 1 << 19
_BILLION = 10**9
# Exceeds the rounding error of both a single-precision bound and a cosine rounded to nine decimals.
_TOLERANCE = 1e-6


def nearest_by_cosine(vectors: DataFrame, keep: int) -> DataFrame:
    """Return the top `keep` neighbours of each vector as (`node`, `other`, `similarity`, `shared`) rows.

    Neighbours must share at least one feature, and self-matches are included. `vectors` must be materialized rows
    (`node`, `name`, `features`, `counts`, `norm`) with positive integer counts. All vectors must list their distinct
    features in the same order, ideally with the most frequent last. Similarities are rounded to nine decimals, and
    ties are broken by ascending name.
    """
    pair_count_expr = f"if(size(features) > {MAX_PAIRED_FEATURES}, 0, size(features) * size(features) DIV 2)"
    (num_entries,) = vectors.selectExpr(
        f"coalesce(sum(2 * size(features) + {pair_count_expr}), 0)"
    ).first()
    schema = "node BIGINT, other BIGINT, name STRING, cosine DOUBLE, shared BIGINT"
    candidates_df = compare_in_blocks(
        vectors,
        num_entries,
        partial(_build_index, keep),
        partial(_find_nearest_neighbours, keep),
        schema,
    )
    scored_df = candidates_df.selectExpr(
        "node",
        "other",
        "name",
        f"{round_for_comparison('cosine')} AS similarity",
        "shared",
    )
    return top_k(scored_df, ["node"], "similarity DESC, name", keep).drop(
        "name", "position"
    )


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand [start, stop) ranges into parallel arrays of range IDs and positions."""
    sizes = stops - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return range_ids, np.arange(len(range_ids)) + (stops - np.cumsum(sizes))[range_ids]


def _to_sparse_arrays(vectors: pa.RecordBatch) -> Arrays:
    """Flatten a batch of vectors into CSR-style arrays, with the row offsets in `starts`."""
    rows = vectors["features"].value_parent_indices().to_numpy()
    norms = vectors["norm"].to_numpy()
    flat_features = vectors["features"].flatten()
    counts = vectors["counts"].flatten().to_numpy()
    features = pc.unique(flat_features).sort()
    starts = np.searchsorted(rows, np.arange(len(vectors) + 1))
    return Arrays(
        labels=vectors.select(["node", "name"]),
        norms=norms,
        starts=starts,
        is_broad=np.diff(starts) > MAX_PAIRED_FEATURES,
        features=features,
        rows=rows.astype(np.int32),
        columns=pc.index_in(flat_features, features).to_numpy(),
        counts=counts.astype(np.min_scalar_type(int(counts.max()))),
        weights=counts / norms[rows],
    )


def _build_feature_pairs(matrix: Arrays) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both entry indices and the suffix norm of each feature pair in the narrow vectors.

    For an entry paired with itself, the suffix norm is just its weight.
    """
    (narrow_entries,) = np.nonzero(~matrix.is_broad[matrix.rows])
    range_ids, second = _expand_ranges(
        narrow_entries, matrix.starts[matrix.rows[narrow_entries] + 1]
    )
    order = np.lexsort(
        (matrix.columns[second], matrix.columns[narrow_entries[range_ids]])
    )
    first = narrow_entries[range_ids[order]]
    second = second[order]
    squares = matrix.counts.astype(np.int64) ** 2
    rows = matrix.rows[first]
    prefix_sums = np.append(0, np.cumsum(squares))
    suffix_sums = (prefix_sums[matrix.starts[rows + 1]] - prefix_sums[second]) * (
        first != second
    )
    return first, second, np.sqrt(squares[first] + suffix_sums) / matrix.norms[rows]


def _build_postings(matrix: Arrays, row_mask: np.ndarray) -> Arrays:
    """Build an inverted index over the rows selected by `row_mask`.

    `starts` holds the offset of each feature's posting list in `places`, whose values are indices into `rows`.
    """
    (entries,) = np.nonzero(row_mask[matrix.rows])
    entries = entries[np.argsort(matrix.columns[entries], kind="stable")]
    starts = np.searchsorted(
        matrix.columns[entries], np.arange(len(matrix.features) + 2)
    )
    row_positions = (np.cumsum(row_mask, dtype=np.int32) - 1)[matrix.rows[entries]]
    return Arrays(
        rows=np.flatnonzero(row_mask),
        starts=starts,
        places=row_positions,
        weights=matrix.weights[entries],
    )


def _build_index(keep: int, vectors: pa.RecordBatch) -> Arrays:
    """Index a block's vectors in name order, with one posting list per feature pair sorted by descending suffix norm."""
    index = _to_sparse_arrays(vectors.sort_by("name"))
    first, second, suffix_norms = _build_feature_pairs(index)
    keys = (
        index.columns[first] * np.int64(len(index.features) + 1) + index.columns[second]
    )
    order = np.lexsort((-suffix_norms.round(12), keys))
    order = order[(first != second)[order] | (_ranks(keys[order]) < keep)]
    keys, starts = np.unique(
        np.append(keys[order], np.iinfo(np.int64).max), return_index=True
    )
    posting_rows = index.rows[first[order]]
    suffix_norms = suffix_norms[order].astype(np.float32)
    index.lists = Arrays(
        keys=keys,
        starts=starts.astype(np.int32),
        holders=posting_rows,
        tails=suffix_norms,
    )
    index.narrow, index.broad = _build_postings(
        index, ~index.is_broad
    ), _build_postings(index, index.is_broad)
    return index


def _ranks(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _find_candidates_by_pairs(
    probes: Arrays, columns: np.ndarray, index: Arrays
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs of narrow vectors by scanning the posting lists incrementally.

    The caller raises the similarity thresholds in `probes.floors` between batches, which prunes the remaining scan.
    """
    (first, second, suffix_norms), postings = probes.pairs, index.lists
    (eligible,) = np.nonzero(suffix_norms >= probes.floors[probes.rows[first]])
    keys = (
        columns[first[eligible]] * np.int64(len(index.features) + 1)
        + columns[second[eligible]]
    )
    list_ids = np.searchsorted(postings.keys, keys)
    is_indexed = postings.keys[list_ids] == keys
    eligible = eligible[is_indexed]
    list_ids = list_ids[is_indexed]
    step = 2
    rows = probes.rows[first[eligible]]
    suffix_norms = suffix_norms[eligible]
    starts = postings.starts[list_ids]
    ends = postings.starts[list_ids + 1]
    while len(rows):
        is_active = (starts < ends) & (
            suffix_norms * postings.tails[np.minimum(starts, ends - 1)]
            >= probes.floors[rows]
        )
        rows = rows[is_active]
        suffix_norms = suffix_norms[is_active]
        starts = starts[is_active]
        ends = ends[is_active]
        stops = np.minimum(starts + step, ends)
        range_ids, positions = _expand_ranges(starts, stops)
        is_candidate = (
            postings.tails[positions] >= (probes.floors[rows] / suffix_norms)[range_ids]
        )
        yield rows[range_ids[is_candidate]], postings.holders[positions[is_candidate]]
        starts = stops
        step = min(4 * step, _VALUES_PER_BATCH // (len(rows) + 1) + 1)


def _find_candidates_by_dot_product(
    keep: int,
    probes: Arrays,
    columns: np.ndarray,
    probe_rows: np.ndarray,
    postings: Arrays,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs from the dot products of `probe_rows` with every vector in `postings`."""
    num_vectors = len(postings.rows)
    costs = (
        num_vectors
        + np.bincount(
            probes.rows, postings.starts[columns + 1] - postings.starts[columns]
        )[probe_rows]
    )
    for batch in (
        _split_by_cost(probe_rows, costs) if num_vectors and len(probe_rows) else ()
    ):
        batch_positions, entries = _expand_ranges(
            probes.starts[batch], probes.starts[batch + 1]
        )
        range_ids, positions = _expand_ranges(
            postings.starts[columns[entries]], postings.starts[columns[entries] + 1]
        )
        flat_indices = (batch_positions * num_vectors)[range_ids] + postings.places[
            positions
        ]
        products = probes.weights[entries][range_ids] * postings.weights[positions]
        cosines = np.bincount(flat_indices, products, len(batch) * num_vectors).reshape(
            -1, num_vectors
        )
        has_candidates = cosines.max(axis=1) >= probes.floors[batch]
        batch = batch[has_candidates]
        cosines = cosines[has_candidates]
        kth = max(num_vectors - keep, 0)
        thresholds = np.maximum(
            probes.floors[batch], np.partition(cosines, kth)[:, kth] - _TOLERANCE
        )
        batch_positions, row_positions = np.nonzero(cosines > thresholds[:, None])
        yield batch[batch_positions], postings.rows[row_positions]


def _split_by_cost(items: np.ndarray, costs: np.ndarray) -> list[np.ndarray]:
    return np.split(
        items, np.flatnonzero(np.diff(np.cumsum(costs) // _VALUES_PER_BATCH)) + 1
    )


def _search_index(keep: int, probes: Arrays, index: Arrays) -> pa.RecordBatch:
    """Return each probe's top `keep` matches in one index, skipping those below its running top-k threshold."""
    columns = (
        pc.index_in(probes.features, index.features)
        .fill_null(len(index.features))
        .to_numpy()[probes.columns]
    )
    num_columns = len(probes.features) + 1
    num_vectors = len(index.norms)
    index_to_probe_column = np.full(len(index.features) + 1, num_columns - 1)
    index_to_probe_column[columns] = probes.columns
    dense_counts = np.zeros(len(probes.norms) * num_columns, probes.counts.dtype)
    dense_counts[probes.rows * np.int64(num_columns) + probes.columns] = probes.counts

    def score_pairs(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = index.starts[right]
        stops = index.starts[right + 1]
        dot_products = np.zeros(len(left))
        shared_counts = np.zeros(len(left), np.int64)
        for batch in _split_by_cost(np.arange(len(left)), stops - starts):
            range_ids, positions = _expand_ranges(starts[batch], stops[batch])
            probe_counts = dense_counts[
                (left[batch] * num_columns)[range_ids]
                + index_to_probe_column.take(index.columns[positions])
            ]
            (overlap,) = np.nonzero(probe_counts > 0)
            dot_products[batch] = np.bincount(
                range_ids[overlap],
                probe_counts[overlap].astype(float) * index.counts[positions[overlap]],
                len(batch),
            )
            shared_counts[batch] = np.bincount(range_ids[overlap], minlength=len(batch))
        return dot_products / (probes.norms[left] * index.norms[right]), shared_counts

    def generate_candidates() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield from _find_candidates_by_pairs(probes, columns, index)
        yield from _find_candidates_by_dot_product(
            keep, probes, columns, np.arange(len(probes.norms)), index.broad
        )
        yield from _find_candidates_by_dot_product(
            keep, probes, columns, np.flatnonzero(probes.is_broad), index.narrow
        )

    # Encode each match as one integer that sorts by probe, cosine distance (scaled by 1e9) and name.
    top_matches = np.zeros(0, np.int64)
    shape = (len(probes.norms), _BILLION + 1, num_vectors)
    for left, right in generate_candidates():
        right, left = np.divmod(
            _sorted_unique(right * np.int64(len(probes.norms)) + left),
            len(probes.norms),
        )
        cosines, _ = score_pairs(left, right)
        if (meets_threshold := cosines >= probes.floors[left]).any():
            distances = _BILLION - (_BILLION * cosines[meets_threshold] + 0.5).astype(
                np.int64
            )
            top_matches = _sorted_unique(
                np.append(
                    top_matches,
                    np.ravel_multi_index(
                        (left[meets_threshold], distances, right[meets_threshold]),
                        shape,
                    ),
                )
            )
            left, distances, _ = np.unravel_index(top_matches, shape)
            ranks = _ranks(left)
            top_matches = top_matches[ranks < keep]
            is_kth = ranks == keep - 1
            np.maximum.at(
                probes.floors,
                left[is_kth],
                1 - distances[is_kth] / _BILLION - _TOLERANCE,
            )

    left, _, right = np.unravel_index(top_matches, shape)
    cosines, shared_counts = score_pairs(left, right)
    new_cosines = np.zeros_like(probes.cosines)
    new_cosines[left, _ranks(left)] = cosines
    probes.cosines = np.sort(np.hstack([probes.cosines, new_cosines]))[:, keep:]
    probes.floors = np.maximum(probes.floors, probes.cosines[:, 0] - _TOLERANCE)
    result_columns = [
        probes.labels["node"].take(left),
        *index.labels.take(right).columns,
        cosines,
        shared_counts,
    ]
    return pa.record_batch(
        result_columns, ["node", "other", "name", "cosine", "shared"]
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) > 0]


def _find_nearest_neighbours(
    keep: int, block: pa.RecordBatch, indexes: Iterator[Arrays]
) -> Iterator[pa.RecordBatch]:
    """Search each index in turn, using the running top-k `cosines` to set the thresholds (`floors`) for later matches."""
    probe_batches = [
        _to_sparse_arrays(block[start : start + _PROBE_BATCH_SIZE])
        for start in range(0, len(block), _PROBE_BATCH_SIZE)
    ]
    for probes in probe_batches:
        probes.pairs = _build_feature_pairs(probes)
        probes.cosines, probes.floors = np.zeros((len(probes.norms), keep)), np.zeros(
            len(probes.norms)
        )
    for index in indexes:
        yield from (_search_index(keep, probes, index) for probes in probe_batches)
