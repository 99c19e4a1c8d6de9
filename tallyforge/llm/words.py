"""Texts as arrays of word codes, for the steps that run in NumPy inside tasks.

Words repeat so much that most work is done once per distinct word of a slice of texts, and then spread by indexing.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# How tasks receive a document's text: null as empty, and bytes that are not UTF-8 as replacement characters.
TEXT = "coalesce(make_valid_utf8(text), '')"

SLICE_BYTES = 4 << 20

_KEPT = (string.ascii_letters + string.digits).encode()
_FOLDED = bytes(
    byte if byte > 127 or byte in _KEPT else ord(" ") for byte in range(256)
).lower()
# The odd multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts in a row. Text `i` has `codes[bounds[i]:bounds[i + 1]]`, places in `vocabulary`."""

    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def owners(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task."""
        distinct = map(
            xxhash.xxh3_64_intdigest,
            self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
        return np.fromiter(distinct, np.uint64, len(self.vocabulary))[self.codes]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Each text's sum of whole numbers that are given per entry of the vocabulary."""
        return np.diff(lengths_to_offsets(values[self.codes])[self.bounds])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive lists starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """What stands between ASCII white space, unchanged."""
    lists = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(lists.values)
    bounds = lists.offsets.to_numpy()
    codes = encoded.indices.to_numpy()
    # White space at either end of a text leaves an empty string, which is not a word.
    empty = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        bounds - np.searchsorted(empty, bounds),
        np.delete(codes, empty),
        encoded.dictionary,
    )


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Runs of ASCII letters, digits and non-ASCII characters, with A to Z in lower case."""
    texts = pa.concat_arrays([texts])
    _, offsets, data = texts.buffers()
    folded = pa.py_buffer(data.to_pybytes().translate(_FOLDED))
    return tokenize_whitespace(
        pa.Array.from_buffers(texts.type, len(texts), [None, offsets, folded])
    )


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of ordered pairs of unsigned 64-bit numbers."""
    mixed = first * _GOLDEN + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIXER
    return mixed


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of `width` consecutive word hashes, in the order of their first words."""
    count = max(len(hashes) - width + 1, 0)
    shingles = hashes[:count]
    for offset in range(1, width):
        shingles = combine_hashes(shingles, hashes[offset : offset + count])
    return shingles


def slice_batch(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut a batch into runs of whole texts of about SLICE_BYTES, which bounds the arrays that are derived from one."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    return (
        texts[start:stop] for start, stop in pairwise([0, *cuts.tolist(), len(texts)])
    )


def map_text_batches(
    prepare: Callable[[], Callable[[pa.Array], pa.Array]], result_type: str
) -> Column:
    """A column computed from `text`. Each task calls `prepare` once, for a function from a slice to its results."""

    @F.arrow_udf(result_type)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = prepare()
        return (function(texts) for batch in batches for texts in slice_batch(batch))

    return compute(F.expr(TEXT))
