"""Term extraction and supervised feature selection. A term is a lowercase word or a prefix stem such as `idio*`.

A term's *emphasis* is its term frequency, normalized for text length as in BM25. It reaches 1 at one occurrence in a
short comment, four in a 400-word text or about one per 130 words in a book, and is capped at 2.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyforge.functions.expressions import aliased_columns
from tallyforge.llm.words import (
    TEXT,
    TokenizedTexts,
    tokenize_normalized,
    map_text_batches,
    slice_batch,
)

STEM_LENGTHS = range(3, 9)

_USUAL_WORDS = 400
_LENGTH_SHARE = 0.75
_USUAL_USES = 4
# Sum prominence as integer thousandths, which compress well and make the result independent of summation order.
_EMPHASIS_SCALE = 1000
_ENTRIES_SCHEMA = "ARRAY<STRUCT<number: BIGINT, emphasis: DOUBLE>>"
# Non-ASCII punctuation to trim from both ends of a word.
_PUNCTUATION = "“”„‘’«»‹›…—–¡¿·• "


def _terms_by_kind(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the normalized words, then one array of stems per stem length (null where the word is too short)."""
    words = pc.utf8_trim(pc.utf8_lower(vocabulary.cast(pa.string())), _PUNCTUATION)
    lengths = pc.utf8_length(words)
    eligible_words = {
        length: pc.if_else(pc.greater_equal(lengths, length), words, None)
        for length in STEM_LENGTHS
    }
    return [
        words,
        *(
            pc.utf8_replace_slice(values, length, 1 << 30, "*")
            for length, values in eligible_words.items()
        ),
    ]


def _aggregate_emphasis(
    words: TokenizedTexts, text_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate term occurrences into (text, term, emphasis) arrays, sorted by text. Negative codes are ignored."""
    pairs, counts = np.unique((text_ids << 32 | codes)[codes >= 0], return_counts=True)
    length_norms = _USUAL_USES * (
        1 - _LENGTH_SHARE + _LENGTH_SHARE * np.diff(words.bounds) / _USUAL_WORDS
    )
    return (
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        np.minimum(counts / length_norms[pairs >> 32], 2),
    )


def prominence(emphasis: np.ndarray) -> np.ndarray:
    """Convert emphasis to a relevance score from 0 to 1, squared so that incidental mentions score close to 0."""
    return np.minimum(emphasis, 1) ** 2


def find_terms(
    words: TokenizedTexts, terms: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, term index, emphasis) arrays for the `terms` found in each text, sorted by text index."""
    value_set = pa.array(terms, pa.string())
    variants = _terms_by_kind(words.vocabulary)
    term_ids = np.stack(
        [
            pc.index_in(variant, value_set).fill_null(-1).to_numpy()
            for variant in variants
        ]
    )
    positions = np.flatnonzero((term_ids >= 0).any(axis=0)[words.codes])
    return _aggregate_emphasis(
        words,
        np.searchsorted(words.bounds, positions, "right") - 1,
        term_ids[:, words.codes[positions]],
    )


@dataclass(frozen=True)
class TermMatrix:
    """Sparse document-term matrix and `targets` of a bounded sample. Maps each term to (text indices, emphases)."""

    targets: np.ndarray
    columns: dict[str, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(
        cls, targets: np.ndarray, terms: Sequence[str], matches: tuple[np.ndarray, ...]
    ) -> "TermMatrix":
        """Build the matrix from the output of `find_terms`."""
        text_ids, term_ids, emphases = matches
        indices_by_term = np.split(
            np.argsort(term_ids), np.cumsum(np.bincount(term_ids, minlength=len(terms)))
        )
        return cls(
            targets,
            {
                term: (text_ids[idx], emphases[idx])
                for term, idx in zip(terms, indices_by_term)
            },
        )


def _term_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        targets = batch["target"].to_numpy()
        for texts in slice_batch(batch["text"]):
            words = tokenize_normalized(texts)
            text_ids = words.owners()
            for variant in map(pc.dictionary_encode, _terms_by_kind(words.vocabulary)):
                rows, term_ids, emphases = _aggregate_emphasis(
                    words,
                    text_ids,
                    variant.indices.fill_null(-1).to_numpy()[words.codes],
                )
                weights = np.rint(
                    _EMPHASIS_SCALE
                    * prominence(emphases)
                    * [np.ones(len(rows)), targets[rows]]
                )
                total, target_mass = (
                    np.bincount(term_ids, w, len(variant.dictionary)).astype(np.int64)
                    for w in weights
                )
                yield pa.record_batch(
                    {"term": variant.dictionary, "total": total, "mass": target_mass}
                ).filter(total > 0)
            targets = targets[len(texts) :]


def select_predictive_terms(sample_df: DataFrame, max_terms: int) -> TermMatrix:
    """Select the `max_terms` terms most predictive of a high `target` (0 to 1) in a bounded sample of `text`.

    Prominence is aggregated in Spark for all terms. Only the selected terms, which are rare outside high-target texts,
    are collected to the driver, after deduplicating rows by `key`.
    """
    top_terms_df = (
        sample_df.selectExpr(f"{TEXT} AS text", "target")
        .mapInArrow(_term_totals, "term STRING, total BIGINT, mass BIGINT")
        .groupBy("term")
        .agg(*aliased_columns(total="sum(total)", mass="sum(mass)"))
        .where("term != '' AND 2 * mass > total")
        .selectExpr("term", "mass * mass / total AS strength")
        .orderBy(["strength", "term"], ascending=[False, True])
        .limit(max_terms)
    )
    terms = top_terms_df.toArrow()["term"].to_pylist()

    def extract_features(texts: pa.Array) -> pa.Array:
        text_ids, term_ids, emphases = find_terms(tokenize_normalized(texts), terms)
        entries = pa.StructArray.from_arrays(
            [term_ids, emphases], ["number", "emphasis"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_ids, np.arange(len(texts) + 1)), entries
        )

    features_df = sample_df.select(
        "key",
        "target",
        map_text_batches(lambda: extract_features, _ENTRIES_SCHEMA).alias("held"),
    )
    targets, features = (
        features_df.groupBy("key")
        .agg(*aliased_columns(row="max(struct(target, held))"))
        .select("row.*")
        .toArrow()
        .columns
    )
    matches = (
        column.to_numpy()
        for column in (
            pc.list_parent_indices(features),
            *pc.list_flatten(features).flatten(),
        )
    )
    return TermMatrix.of(targets.to_numpy(), terms, tuple(matches))
