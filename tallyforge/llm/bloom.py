"""A size-bounded Bloom filter for dropping non-matching keys before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tallyforge.functions.expressions import aliased_columns

MAX_WORDS = 1 << 22

# Bit offsets into a key that select its word in the filter and the bits to set within that word.
_WORD_SHIFT, _BIT_SHIFTS = 42, (18, 24, 30, 36)


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter. Each key sets four bits in one 64-bit word, so a lookup takes a single memory read."""

    words: Broadcast

    @classmethod
    def of(cls, keys: DataFrame) -> "BloomFilter":
        """Build and broadcast a filter from a single column of 64-bit hashes.

        The size is capped at MAX_WORDS words (32 MB). Beyond a few million keys, only the false positive rate grows.
        """
        num_words = min(1 << (2 * keys.count()).bit_length(), MAX_WORDS)
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        nonzero_words = (
            keys.toDF("key")
            .groupBy(
                *aliased_columns(
                    word=f"shiftrightunsigned(key, {_WORD_SHIFT}) & {num_words - 1}"
                )
            )
            .agg(*aliased_columns(bits=f"bit_or({bitmask})"))
            .toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(keys.sparkSession.sparkContext.broadcast(words.view(np.uint64)))

    def admitted(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that might be in the filter."""
        words = self.words.value
        selected_words = words[
            (hashes >> np.uint64(_WORD_SHIFT)).view(np.int64) & (len(words) - 1)
        ]
        indices = np.flatnonzero(selected_words)
        for shift in _BIT_SHIFTS:
            bit = hashes[indices] >> np.uint64(shift) & np.uint64(63)
            indices = indices[selected_words[indices] >> bit & np.uint64(1) != 0]
        return indices
