"""Order MinHash sketches (Marçais et al., 2019) and pairwise alignment of word sequences.

Texts are compared as sequences of k-mers (shingles of k words). Their *sequence identity* is the fraction of matching
columns in their optimal alignment. It equals the Jaccard similarity of the k-mers when their order is preserved, and
decreases when passages are reordered.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np

from tallyforge.llm.words import combine_hashes, shingle_hashes

_HASH_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class OrderMinHash:
    """Order-sensitive MinHash for near-duplicate detection.

    Each of `sketches` independent hash functions selects a text's `samples` lowest-hashing k-mers, in text order.
    Two texts are a candidate pair if at least `agreements` sketches match. That is the highest cutoff with a false
    negative rate of at most `miss_rate` for pairs of long texts whose sequence identity is exactly `threshold`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 3
    sketches: int = 48
    miss_rate: float = 1e-4
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.samples, self.sketches) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def agreements(self) -> int:
        match_prob = self.threshold**self.samples
        n = self.sketches
        binomial_pmf = (
            math.comb(n, k) * match_prob**k * (1 - match_prob) ** (n - k)
            for k in range(n)
        )
        return max(
            1,
            sum(miss_prob <= self.miss_rate for miss_prob in accumulate(binomial_pmf)),
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=(self.sketches, 1), dtype=np.uint32
            )
            | 1
        )

    def kmers(self, word_hashes: np.ndarray) -> np.ndarray:
        """Compute k-mer hashes from word hashes. A text shorter than k words forms a single k-mer."""
        return shingle_hashes(
            word_hashes.astype(np.uint64), min(self.shingle_words, len(word_hashes))
        )

    def sketch(self, kmers: np.ndarray) -> np.ndarray:
        """Return one LSH bucket per sketch, or an empty array for a text with no words."""
        if not len(kmers):
            return np.empty(0, np.int64)
        labelled = label_occurrences(kmers)
        hashes32 = (labelled >> np.uint64(32)).astype(np.uint32)
        sample_indices = np.empty(
            (self.sketches, min(self.samples, len(kmers))), np.int64
        )
        batch_size = max(1, _HASH_BATCH_SIZE // len(kmers))
        for start in range(0, self.sketches, batch_size):
            permuted = self._multipliers[start : start + batch_size] * hashes32
            for column in sample_indices[start : start + batch_size].T:
                column[:] = permuted.argmin(axis=1)
                permuted[np.arange(len(permuted)), column] = 0xFFFFFFFF
        buckets = np.arange(1, self.sketches + 1, dtype=np.uint64)
        for sampled in labelled[np.sort(sample_indices, axis=1)].T:
            buckets = combine_hashes(buckets, sampled)
        return buckets.view(np.int64)

    def max_gaps(self, total_length: np.ndarray | int) -> np.ndarray:
        """Return the maximum number of unmatched k-mers the threshold allows for two sequences of this total length."""
        return np.floor(
            total_length * (1 - self.threshold) / (1 + self.threshold) + 1e-9
        ).astype(np.int64)

    def are_near(self, left_words: np.ndarray, right_words: np.ndarray) -> bool:
        """Return whether the sequence identity of two texts meets the threshold."""
        left = self.kmers(left_words)
        right = self.kmers(right_words)
        return aligns_within(left, right, int(self.max_gaps(len(left) + len(right))))


def label_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Hash each k-mer with its occurrence index so that repeated k-mers become distinct."""
    order = np.argsort(kmers, kind="stable")
    sorted_kmers = kmers[order]
    occurrences = np.zeros(len(kmers), np.uint64)
    repeat_indices = np.flatnonzero(sorted_kmers[1:] == sorted_kmers[:-1]) + 1
    occurrences[order[repeat_indices]] = repeat_indices - np.searchsorted(
        sorted_kmers, sorted_kmers[repeat_indices]
    )
    return combine_hashes(kmers, occurrences)


def parity_bitmap(kmers: np.ndarray) -> bytes:
    """Build an XOR bitmap of the labelled k-mers, with at least four bits per k-mer (Sandes et al., 2020).

    The Hamming distance between two bitmaps is a lower bound on the number of gaps in the alignment of their texts.
    The size is a power of two, so a longer bitmap can be folded to the size of a shorter one.
    """
    num_bits = max(256, 1 << (4 * len(kmers)).bit_length())
    bit_indices = (label_occurrences(kmers) >> np.uint64(32)).astype(
        np.int64
    ) % num_bits
    return np.packbits(np.bincount(bit_indices, minlength=num_bits) & 1).tobytes()


def _shared_kmers(kmers: np.ndarray, others: np.ndarray) -> np.ndarray:
    lookup = np.sort(others)
    return (
        kmers[lookup.take(np.searchsorted(lookup, kmers), mode="clip") == kmers]
        if len(others)
        else others
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix, in time proportional to that length."""
    start, limit = 0, min(len(left), len(right))
    while start < limit:
        stop = min(2 * start + 64, limit)
        mismatches = np.flatnonzero(left[start:stop] != right[start:stop])
        if len(mismatches):
            return start + int(mismatches[0])
        start = stop
    return limit


def aligns_within(left: np.ndarray, right: np.ndarray, max_gaps: int) -> bool:
    """Return whether two sequences can be aligned with at most `max_gaps` unmatched elements. The result is exact.

    Elements found in only one sequence are gaps in any alignment, so they are removed first. The rest are aligned
    along the furthest-reaching diagonals (Myers, 1986), in a band that widens by one diagonal for each gap allowed.
    """
    left, right, total_length = (
        _shared_kmers(left, right),
        _shared_kmers(right, left),
        len(left) + len(right),
    )
    gap_budget = max_gaps - (total_length - len(left) - len(right))
    delta = len(left) - len(right)
    if abs(delta) > gap_budget:
        return False
    left_pos = np.zeros(1, np.int64)
    for gaps in range(gap_budget + 1):
        right_pos = left_pos - np.arange(-gaps, gaps + 1, 2)
        in_bounds = np.flatnonzero((left_pos < len(left)) & (right_pos < len(right)))
        for diagonal in in_bounds[
            left[left_pos[in_bounds]] == right[right_pos[in_bounds]]
        ]:
            left_pos[diagonal] += _common_prefix_length(
                left[left_pos[diagonal] :], right[right_pos[diagonal] :]
            )
        if (
            abs(delta) <= gaps
            and (gaps + delta) % 2 == 0
            and left_pos[(gaps + delta) // 2] >= len(left)
        ):
            return True
        left_pos = np.maximum(np.append(left_pos, 0), np.insert(left_pos + 1, 0, 0))
    return False
