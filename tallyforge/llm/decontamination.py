"""Detect benchmark contamination with a prefix-filtered set similarity join (Xiao et al., "PPJoin", 2008).

Each sliding window of a benchmark item is a set of word shingles tagged with their offsets. A document span containing
`needed` of a window's `n` shingles must contain at least one of any `n - needed + 1` of them, so only that many of the
rarest shingles (the window's prefix) are used as join keys. Each match gives a candidate position for the window, which
must fit inside the document and leave enough shingles to reach `needed`. Candidates are then verified word by word.

Neither table is broadcast and the full text is never shuffled. Size-bounded Bloom filters restrict the join to the
shingles that might match, each with a few words of context.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyforge.functions.expressions import literal, aliased_columns
from tallyforge.llm.bloom import BloomFilter
from tallyforge.llm.rows import IDENTITY, broadcast_if_small, matching
from tallyforge.llm.words import (
    TEXT,
    TokenizedTexts,
    tokenize_normalized,
    lengths_to_offsets,
    map_text_batches,
    shingle_hashes,
    slice_batch,
)
from tallyforge.plans.lineage import checkpoint
from tallyforge.plans.sharing import with_columns_once, share_exchange


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds for contamination detection.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It matches a document
    span of the same length that has at least `min_containment` of its shingles at the same offsets (1 requires an exact
    match). A document is contaminated if it has a match and matches cover at least `min_hit_percent` of its words.
    """

    window_words: int = 13
    shingle_words: int = 3
    min_containment: float = 1.0
    min_hit_percent: float = 5

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "windows and shingles need a word, and containment must be above 0 and at most 1"
            )


def _extract_shingles(
    words: TokenizedTexts, widths: Sequence[int], bloom_filter: BloomFilter
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text indices, start positions and hashes of shingles of the given widths that pass the Bloom filter.

    Results are sorted by position. Shingles that cross a text boundary are excluded.
    """
    hashes = words.hashes()
    candidates = [np.empty((3, 0), np.int64)]
    for width in widths:
        shingles = shingle_hashes(hashes, width)
        positions = bloom_filter.admitted(shingles)
        text_indices = np.searchsorted(words.bounds, positions, "right") - 1
        columns = np.stack(
            [text_indices, positions, shingles[positions].view(np.int64)]
        )
        candidates.append(
            columns[:, positions + width <= words.bounds[text_indices + 1]]
        )
    candidates = np.hstack(candidates)
    return tuple(candidates[:, np.argsort(candidates[1])])


def _item_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return the distinct (`item_id`, `words`) sliding windows, with their shingle `width` and hashed `shingles`."""
    window_size = config.window_words
    width = min(config.shingle_words, config.window_words)

    def tokenize_and_shingle(texts: pa.Array) -> pa.Array:
        words = tokenize_normalized(texts)
        shingles = [
            shingle_hashes(hashes, min(width, len(hashes))).view(np.int64)
            for hashes in np.split(words.hashes(), words.bounds[1:-1])
        ]
        word_lists = pa.ListArray.from_arrays(
            words.bounds, words.vocabulary.take(words.codes)
        )
        return pa.StructArray.from_arrays(
            [word_lists, pa.array(shingles, pa.list_(pa.int64()))],
            ["words", "shingles"],
        )

    item_col = map_text_batches(
        lambda: tokenize_and_shingle, "words ARRAY<STRING>, shingles ARRAY<BIGINT>"
    )
    windows = f"""transform(sequence(1, greatest(size(item.words) - {window_size - 1}, 1)), start -> named_struct(
        'words', slice(item.words, start, {window_size}), 'shingles', slice(item.shingles, start, {window_size - width + 1})))"""
    return (
        benchmark.select("item_id", item_col.alias("item"))
        .selectExpr("string(item_id) AS item_id", f"inline({windows})")
        .where("size(words) > 0")
        .selectExpr("*", f"least(size(words), {width}) AS width")
        .distinct()
    )


def _count_corpus_shingles(
    docs: DataFrame, widths: Sequence[int], bloom_filter: BloomFilter
) -> DataFrame:
    """Count corpus occurrences of each `shingle` that passes the Bloom filter, pre-aggregating before the shuffle."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slice_batch(batch["text"]):
                shingles, counts = np.unique(
                    _extract_shingles(tokenize_normalized(texts), widths, bloom_filter)[
                        2
                    ],
                    return_counts=True,
                )
                yield pa.record_batch({"shingle": shingles, "occurrences": counts})

    partial_counts = docs.selectExpr(f"{TEXT} AS text").mapInArrow(
        count_shingles, "shingle BIGINT, occurrences BIGINT"
    )
    return partial_counts.groupBy("shingle").agg(
        *aliased_columns(occurrences="sum(occurrences)")
    )


def _select_prefix_tokens(
    tokens: DataFrame, counts: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Select each distinct window's prefix tokens. `rarer` holds the offsets of the shingles ranked before a token."""
    min_overlap = f"greatest(1, int(ceil({literal(float(config.min_containment))} * size(ranked) - 1e-9)))"
    return (
        tokens.join(counts, "shingle", "left")
        .groupBy("words", "width")
        .agg(
            *aliased_columns(
                ranked="sort_array(collect_list(struct(occurrences, offset, shingle)))"
            )
        )
        .selectExpr("*", f"{min_overlap} AS needed")
        .selectExpr(
            "*",
            "posexplode(slice(ranked, 1, size(ranked) - needed + 1)) AS (place, token)",
        )
        .where("token.occurrences > 0")
        .selectExpr(
            "token.shingle",
            "token.offset",
            "words",
            "width",
            "needed",
            "slice(ranked.offset, 1, place) rarer",
        )
    )


def _build_probes(
    docs: DataFrame,
    widths: Sequence[int],
    bloom_filter: BloomFilter,
    context_words: int,
) -> DataFrame:
    """Return each document's word count and candidate shingles, with up to `context_words` words on either side.

    `origin` and `position` are the word offsets in the document at which a probe's `context` and shingle start.
    """

    def extract_probes(texts: pa.Array) -> pa.Array:
        words = tokenize_normalized(texts)
        text_indices, positions, shingles = _extract_shingles(
            words, widths, bloom_filter
        )
        text_starts = words.bounds[text_indices]
        starts = np.maximum(positions - context_words, text_starts)
        stops = np.minimum(
            positions + context_words + 1, words.bounds[text_indices + 1]
        )
        offsets = lengths_to_offsets(stops - starts)
        context_indices = np.arange(offsets[-1]) + np.repeat(
            starts - offsets[:-1], stops - starts
        )
        contexts = pa.ListArray.from_arrays(
            offsets, words.vocabulary.take(words.codes[context_indices])
        )
        fields = {
            "shingle": shingles,
            "position": positions - text_starts,
            "origin": starts - text_starts,
            "context": contexts,
        }
        probes = pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)),
            pa.record_batch(fields).to_struct_array(),
        )
        return pa.StructArray.from_arrays(
            [np.diff(words.bounds), probes], ["n_words", "probes"]
        )

    probe_type = "STRUCT<shingle: BIGINT, position: BIGINT, origin: BIGINT, context: ARRAY<STRING>>"
    probes_col = map_text_batches(
        lambda: extract_probes, f"n_words BIGINT, probes ARRAY<{probe_type}>"
    )
    return docs.select(
        "doc_id", *aliased_columns(doc=IDENTITY), probes_col.alias("found")
    ).select("doc_id", "doc", "found.*")


def _find_occurrences(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the `starts` of each window's `words` per `doc`, matching each occurrence on its rarest shared shingle."""
    candidates = (
        doc_probes.selectExpr("doc", "n_words", "inline(probes)")
        .join(prefixes, "shingle")
        .selectExpr("*", "position - offset AS start")
        .where("size(words) <= n_words AND start BETWEEN 0 AND n_words - size(words)")
    )
    matched_offsets = """filter(sequence(0, size(words) - width),
        at -> slice(words, at + 1, width) = slice(context, int(start - origin) + at + 1, width))"""
    verified = with_columns_once(candidates, shared=matched_offsets).where(
        "size(shared) >= needed AND NOT arrays_overlap(shared, rarer)"
    )
    return verified.groupBy("doc", "words").agg(
        *aliased_columns(starts="collect_set(start)")
    )


def _build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    windows = checkpoint(_item_windows(benchmark, config))
    widths, max_window_size = windows.selectExpr(
        "collect_set(width)", "coalesce(max(size(words)), 1)"
    ).first()
    tokens = (
        windows.drop("item_id")
        .distinct()
        .selectExpr("*", "posexplode(shingles) AS (offset, shingle)")
    )
    counts = _count_corpus_shingles(
        docs, widths, BloomFilter.of(windows.selectExpr("explode(shingles)"))
    )
    prefixes = checkpoint(_select_prefix_tokens(tokens, counts, config))
    doc_probes = checkpoint(
        _build_probes(
            docs,
            widths,
            BloomFilter.of(prefixes.select("shingle")),
            max_window_size - 1,
        )
    )

    occurrences = share_exchange(_find_occurrences(doc_probes, prefixes))
    doc_window = (
        "PARTITION BY doc ORDER BY start, stop ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    spans = (
        occurrences.selectExpr(
            "doc", "explode(starts) AS start", "size(words) AS length"
        )
        .selectExpr("doc", "start", "start + length AS stop")
        .selectExpr(
            "*",
            f"if(start <= max(stop) OVER ({doc_window} 1 PRECEDING), NULL, start) AS opening",
        )
        .selectExpr(
            "doc", f"max(opening) OVER ({doc_window} CURRENT ROW) AS start", "stop"
        )
        .groupBy("doc", "start")
        .agg(*aliased_columns(stop="max(stop)"))
        .groupBy("doc")
        .agg(
            *aliased_columns(
                n_hit="sum(stop - start)",
                spans="sort_array(collect_list(struct(start, stop)))",
            )
        )
    )
    matched_items = (
        occurrences.join(windows, "words")
        .groupBy("doc")
        .agg(*aliased_columns(items="sort_array(collect_set(item_id))"))
    )
    return (
        doc_probes.drop("probes")
        .join(spans.join(matched_items, "doc"), "doc", "left")
        .selectExpr(
            "doc",
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0L) AS n_hit",
            "coalesce(items, array()) AS items",
            "coalesce(spans, array()) AS spans",
            f"coalesce(100 * n_hit >= {literal(config.min_hit_percent)} * n_words, false) AS contaminated",
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `items`, `spans` and `contaminated` for each row of `docs`.

    `benchmark` must have `item_id` and `text`. Words are runs of ASCII letters, digits and non-ASCII characters, with
    ASCII letters lowercased. `spans` holds the matched words as 0-based [start, stop) ranges, and `items` holds the IDs
    of items with a matching window, as sorted strings. Null and empty texts have no words and match nothing. An item
    with a null ID counts toward matches but is omitted from `items`. Duplicate documents are preserved, duplicate items
    count once, and other columns are ignored.
    """
    return _build_contamination_report(docs, benchmark, config).drop("doc")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags as contaminated, preserving all columns."""
    contaminated = (
        _build_contamination_report(docs, benchmark, config)
        .where("contaminated")
        .select("doc")
        .distinct()
    )
    return matching(docs, IDENTITY, broadcast_if_small(contaminated), "left_anti")
