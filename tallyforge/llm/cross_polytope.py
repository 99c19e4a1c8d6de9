"""Multiprobe cross-polytope LSH (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015)."""

import math
from dataclasses import dataclass, replace

import numpy as np

from tallyforge.llm.words import combine_hashes

_MIN_WIDTH = 16
_NUM_ALTERNATIVE_AXES = 3
_BUCKETS_PER_VECTOR = 8
_TRIAL_PAIRS, _TRIAL_TABLES = 1000, 4


def _padded_dimension(dimension: int) -> int:
    return max(_MIN_WIDTH, 1 << (dimension - 1).bit_length())


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the fast Walsh-Hadamard transform to each column, scaled to preserve its L2 norm."""
    dimension, stride = len(columns), 1
    while stride < dimension:
        pairs = columns.reshape(dimension // (2 * stride), 2, -1)
        columns = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
        stride = 2 * stride
    return columns.reshape(dimension, -1) * np.float32(dimension**-0.5)


@dataclass(frozen=True)
class CrossPolytope:
    """Cross-polytope LSH with `tables` hash tables and `probes` bucket lookups per table.

    A bucket key combines the nearest signed axes from `hashes` random rotations.
    """

    hashes: int
    probes: int
    tables: int
    seed: int = 0

    @classmethod
    def for_search(
        cls,
        num_vectors: int,
        dimension: int,
        cosine: float,
        recall: float,
        seed: int = 0,
    ) -> "CrossPolytope":
        """Choose enough hashes to keep false collisions rare and enough tables to reach `recall` for pairs at `cosine`.

        After a random rotation, collision probability depends only on the angle, so it is estimated from random pairs.
        """
        num_hashes = max(
            1,
            math.ceil(
                math.log(
                    max(num_vectors, 1) * _BUCKETS_PER_VECTOR,
                    2 * _padded_dimension(dimension),
                )
            ),
        )
        trial_lsh = cls(num_hashes, 2 * num_hashes, _TRIAL_TABLES, seed)
        planes = np.linalg.qr(
            np.random.default_rng(seed).normal(
                size=(_TRIAL_PAIRS, max(dimension, 2), 2)
            )
        ).Q
        left = planes @ [1, 0]
        right = planes @ [cosine, math.sqrt(1 - cosine**2)]
        namespaces = np.zeros(_TRIAL_PAIRS, np.uint64)
        collisions = (
            trial_lsh.buckets(left, namespaces)[:, :, :1]
            == trial_lsh.buckets(right, namespaces)
        ).any(axis=2)
        collision_prob = (collisions.sum() + 1) / (collisions.size + 2)
        return replace(
            trial_lsh,
            tables=math.ceil(math.log(1 - recall) / math.log(1 - collision_prob)),
        )

    def buckets(self, vectors: np.ndarray, namespaces: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by unit vector, table and probe. The first probe is the vector's own bucket; the
        rest are the most likely to hold its neighbours. Vectors in different `namespaces` get different buckets.
        """
        num_vectors = len(vectors)
        padded_dim = _padded_dimension(vectors.shape[1])
        padded = np.zeros((padded_dim, num_vectors), np.float32)
        padded[: vectors.shape[1]] = vectors.T
        signs = np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), (self.tables, self.hashes, 3, padded_dim, 1)
        )
        bucket_keys = np.empty((num_vectors, self.tables, self.probes), np.uint64)
        for table, rotations in enumerate(signs):
            keys = combine_hashes(namespaces, np.uint64(table))[:, None]
            costs = np.zeros((num_vectors, 1), np.float32)
            for signs1, signs2, signs3 in rotations:
                axes, gaps = _nearest_axes(
                    hadamard_transform(
                        signs3
                        * hadamard_transform(
                            signs2 * hadamard_transform(signs1 * padded)
                        )
                    )
                )
                keys = combine_hashes(keys[:, :, None], axes[:, None, :]).reshape(
                    num_vectors, -1
                )
                costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(
                    num_vectors, -1
                )
                best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
                keys = np.take_along_axis(keys, best_probes, 1)
                costs = np.take_along_axis(costs, best_probes, 1)
            bucket_keys[:, table] = keys
        return bucket_keys.view(np.int64)


def _nearest_axes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest signed axes for each column and each axis's gap from the largest coordinate magnitude."""
    magnitudes = np.abs(rotated.T, order="C")
    vector_indices = np.arange(rotated.shape[1])
    axes = []
    top_magnitudes = []
    for _ in range(_NUM_ALTERNATIVE_AXES):
        axis = magnitudes.argmax(axis=1)
        axes.append(2 * axis + (rotated[axis, vector_indices] < 0))
        top_magnitudes.append(magnitudes[vector_indices, axis])
        magnitudes[vector_indices, axis] = -1
    return np.column_stack(axes).astype(np.uint64), top_magnitudes[0][
        :, None
    ] - np.column_stack(top_magnitudes)
