"""Distributed generalized suffix array, with repeat detection based on longest common prefixes (LCP).

Each row is one sequence element and represents the suffix starting there. It has `doc` (an IDENTITY key), `pos`, and
the position range [`start`, `stop`) of its sequence. Suffixes never cross sequence boundaries.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyforge.functions.expressions import aliased_columns
from tallyforge.operators.sequences import preceding_sum, look_back, look_back_by_range
from tallyforge.plans.lineage import save_and_count

BLOCK_SLOTS = 4096

_PLACE = ("doc", "pos", "start", "stop")
_IN_DOC = "PARTITION BY doc ORDER BY pos"


def sort_suffixes(elements: DataFrame) -> DataFrame:
    """Assign each suffix its suffix array index, `slot`, by prefix doubling (Manber and Myers, 1993) on `value`.

    A suffix's `rank` is the number of suffixes that are smaller in their first h elements. Breaking ties by the rank
    h positions ahead doubles h. Only counts of distinct rank pairs are sorted, so frequent elements cause no skew, and
    a sequence leaves the loop once it is shorter than h. Equal suffixes are ordered by document and position.

    Also adds `symbol` (an integer encoding of the value), `before` (the preceding symbol) and `bound` (the h that
    first distinguished the suffix from the next smaller one).
    """
    counts = elements.groupBy("value").agg(*aliased_columns(count="count(*)"))
    symbols = look_back_by_range(counts, [], ["value"], symbol=preceding_sum("count"))
    ranked = elements.join(symbols, "value").selectExpr(
        *_PLACE,
        "symbol",
        f"if(pos > start, lag(symbol) OVER ({_IN_DOC}), NULL) AS before",
        "symbol AS rank",
        "1 AS bound",
        "count > 1 AS tied",
    )
    (suffixes, num_tied), prefix_len, finished_dfs = (
        save_and_count(ranked, "tied"),
        1,
        [],
    )
    while num_tied:
        finished_dfs.append(suffixes.where(f"stop - start < {prefix_len}"))
        rank_pairs = suffixes.where(f"stop - start >= {prefix_len}").selectExpr(
            "*",
            f"if(pos + {prefix_len} < stop, lead(rank, {prefix_len}) OVER ({_IN_DOC}), -1L) AS next",
        )
        counts = (
            rank_pairs.where("tied")
            .groupBy("rank", "next")
            .agg(*aliased_columns(count="count(*)"))
        )
        prefix_len *= 2
        rank_offsets = look_back(
            counts, ["rank"], ["next"], smaller=preceding_sum("count")
        )
        ranked = rank_pairs.join(rank_offsets, ["rank", "next"], "left")
        suffixes, num_tied = save_and_count(
            ranked.selectExpr(
                *_PLACE,
                "symbol",
                "before",
                "rank + coalesce(smaller, 0) AS rank",
                f"if(smaller > 0, {prefix_len}, bound) AS bound",
                f"coalesce(count > 1, false) AND stop - pos >= {prefix_len} AS tied",
            ),
            "tied",
        )
    all_suffixes = reduce(DataFrame.union, finished_dfs, suffixes).drop("tied")
    return look_back_by_range(
        all_suffixes, [], ["rank", "doc", "pos"], slot=preceding_sum("1")
    )


def compute_lcp(suffixes: DataFrame) -> DataFrame:
    """Return (`doc`, `pos`, `slot`, `lcp`), where `lcp` is the LCP length with the suffix in the previous slot.

    If two adjacent suffixes are preceded by the same symbol, their LCP is one less than that of the suffixes starting
    at that symbol. Only the remaining, irreducible pairs are compared (Kärkkäinen et al., 2009), each over
    less than twice its LCP length.
    """
    predecessors = suffixes.selectExpr(
        "slot + 1 AS slot", "before AS other_before", "struct(doc, start, pos) AS other"
    )
    agg_exprs = aliased_columns(
        symbols="sort_array(collect_list(struct(pos, symbol))).symbol"
    )
    sequences = suffixes.groupBy("doc", "start").agg(*agg_exprs)
    irreducible_lcps = (
        suffixes.where("slot = rank AND bound > 1")
        .join(predecessors, "slot")
        .where("NOT coalesce(before = other_before, false)")
        .selectExpr("slot", "bound", "inline(array(struct(doc, start, pos), other))")
        .join(sequences, ["doc", "start"])
        .groupBy("slot")
        .agg(
            *aliased_columns(
                both="collect_list(slice(symbols, pos - start + 1, bound))"
            )
        )
        .selectExpr(
            "slot",
            "array_position(zip_with(both[0], both[1], (x, y) -> x <=> y), false) - 1 AS shared",
        )
    )
    match_end_expr = "if(slot > rank, stop, pos + coalesce(shared, 0))"
    return suffixes.join(irreducible_lcps, "slot", "left").selectExpr(
        "doc",
        "pos",
        "slot",
        f"bigint(max({match_end_expr}) OVER ({_IN_DOC}) - pos) AS lcp",
    )


def _sweep_lcp(
    corpus_ranks: list[int], lcps: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each suffix's LCP with the nearest lower-slot suffix that occurs earlier in the corpus.

    Returns those LCPs and, for suffixes with no such match, a second array of LCPs up to the block boundary.
    """
    stack, match_lengths, has_match = [], [], []
    for corpus_rank, lcp in zip(corpus_ranks, lcps):
        while stack and stack[-1][0] > corpus_rank:
            lcp = min(lcp, stack.pop()[1])
        has_match.append(bool(stack))
        match_lengths.append(lcp)
        stack.append((corpus_rank, lcp))
    return np.where(has_match, match_lengths, 0), np.where(has_match, 0, match_lengths)


def _close_intervals(block: pa.Table) -> pa.Table:
    """Update `repeated` from a block's LCP intervals and flag suffixes whose interval is still `open` at a boundary."""
    block = block.sort_by("slot")
    flattened = block.flatten()
    lcps = block["lcp"].to_numpy().copy()
    corpus_ranks = np.argsort(
        np.lexsort(
            [flattened[key].to_numpy() for key in ("pos", "doc.version", "doc.id")]
        )
    )
    left_lcps, open_left_lcps = _sweep_lcp(corpus_ranks.tolist(), lcps.tolist())
    right_lcps, open_right_lcps = _sweep_lcp(
        corpus_ranks[::-1].tolist(), [np.iinfo(np.int64).max, *lcps[:0:-1].tolist()]
    )
    repeat_lengths = np.maximum.reduce(
        [block["repeated"].to_numpy(), left_lcps, right_lcps[::-1]]
    )
    is_open = np.maximum(open_left_lcps, open_right_lcps[::-1]) > repeat_lengths
    lcps[is_open] = np.minimum.reduceat(
        lcps, np.append(0, np.flatnonzero(is_open)[:-1] + 1)
    )
    updated_columns = {"lcp": lcps, "repeated": repeat_lengths, "open": is_open}
    return pa.table(
        {name: block[name] for name in ("doc", "pos", "slot")} | updated_columns
    )


def longest_earlier_repeats(elements: DataFrame) -> DataFrame:
    """Return (`doc`, `pos`, `repeated`): the length of the longest substring at each position that also starts earlier.

    Suffixes that share a prefix occupy an interval of slots in which every LCP is at least that prefix's length. All
    but the earliest occurrence are duplicates. Intervals are resolved block by block; only the earliest suffix of each
    interval that touches a boundary is passed to a wider block, so even a substring with a billion occurrences is never
    processed in a single task.
    """
    suffixes, num_slots = save_and_count(sort_suffixes(elements))
    pending_df = compute_lcp(suffixes).selectExpr("*", "0L AS repeated", "true AS open")
    block_size, closed_dfs = 1, []
    while block_size < num_slots:
        block_size *= BLOCK_SLOTS
        blocks = pending_df.groupBy(*aliased_columns(block=f"slot DIV {block_size}"))
        updated_df, _ = save_and_count(
            blocks.applyInArrow(_close_intervals, pending_df.schema.toNullable())
        )
        closed_dfs.append(updated_df.where("NOT open"))
        pending_df = updated_df.where("open")
    return reduce(DataFrame.union, closed_dfs, pending_df).select(
        "doc", "pos", "repeated"
    )
