"""Resample sources to target sizes by entropy balancing (Hainmueller, 2012), using only DataFrame operations.

Among all sampling rates that meet every source's target, entropy balancing picks those closest in relative entropy to a
uniform rate of 1. They have the form `min(max_copies, exp(tilt * size))`, where the per-source multiplier `tilt`
minimizes a convex dual. Rates depend only on source and size, so documents are first aggregated into *cells* by source
and size. Regardless of skew, a source has no more cells than its longest document has words.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import (
    first_matching_label,
    literal,
    aliased_columns,
    quoted,
)
from tallyforge.llm.rows import broadcast_if_small
from tallyforge.operators.joins import null_safe_join
from tallyforge.operators.sequences import preceding_sum, look_back
from tallyforge.plans.lineage import checkpoint, checkpoint_and_count

WORD_COUNT = r"bigint(coalesce(regexp_count(text, '[^\\x20\\x09-\\x0D]+'), 0))"

_CELL = ["source", "size"]
_ROW_BYTES = "96 + coalesce(octet_length(source), 0)"
_DRAWS_PER_BLOCK = 256
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class MixConfig:
    """Settings to sample `total_share` times the corpus, split by weight, with at most `max_copies` per document.

    `weights` maps sources to weights, and unlisted sources get weight 0. A sequence is assigned round-robin to the
    sources in code point order, nulls last. `size` is a SQL expression for a document's token count.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_copies: int = 4
    size: str = WORD_COUNT
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(weights) < 0
            or self.total_share < 0
            or self.max_copies < 1
        ):
            raise ValueError(
                "a mix needs weights and a share that are not negative, and at least one copy"
            )


def source_targets(cells: DataFrame, config: MixConfig) -> DataFrame:
    """Return each `source` with its `source_size` and `target` token count.

    Targets are capped at `max_copies` times the source's size, and the excess is redistributed by weight
    (water-filling). The final level, in tokens per unit of weight, is the maximum over all numbers of capped sources.
    """
    if isinstance(config.weights, Mapping):
        weight_expr = first_matching_label(
            (
                (f"source <=> {literal(name)}", float(w))
                for name, w in config.weights.items()
            ),
            0.0,
        )
    else:
        weight_index = f"(row_number() OVER (ORDER BY source NULLS LAST) - 1) % {len(config.weights)}"
        weight_expr = f"{literal([float(w) for w in config.weights])}[{weight_index}]"
    window_prefix = "ORDER BY try_divide(room, weight), source ROWS BETWEEN"
    capped_tokens = f"coalesce(sum(room) OVER ({window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    uncapped_weight = f"sum(weight) OVER () - sum(weight) OVER ({window_prefix} UNBOUNDED PRECEDING AND CURRENT ROW) + weight"
    budget = f"{literal(float(config.total_share))} * sum(source_size) OVER ()"
    return (
        cells.groupBy("source")
        .agg(*aliased_columns(source_size="sum(size * docs)"))
        .selectExpr("*", f"{weight_expr} AS weight")
        .selectExpr(
            "*", f"if(weight > 0, {config.max_copies:d} * source_size, 0) AS room"
        )
        .selectExpr(
            "*", f"try_divide({budget} - {capped_tokens}, {uncapped_weight}) AS level"
        )
        .selectExpr(
            "source",
            "source_size",
            "least(double(room), weight * max(level) OVER ()) AS target",
        )
    )


def balanced_rates(cells: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Return the cells with their `source_size`, `target` and document sampling `rate`.

    The dual's gradient is the expected size minus the target. Sources are disjoint, so its Hessian is diagonal and one
    aggregation computes a Newton step for all of them. Steps use the logarithm of the expected size, which is nearly
    linear, and fall back to bisection if they leave the interval that brackets the solution.
    """
    log_cap = literal(math.log(max_copies))
    rate_expr = f"if(target = 0 OR size = 0, 0D, if(tilt * size >= {log_cap}, {max_copies:d}, exp(tilt * size)))"
    moments = aliased_columns(
        expected=f"sum(docs * size * {rate_expr})",
        curvature=f"sum(if(tilt * size <= {log_cap}, docs * size * {rate_expr} * size, 0))",
    )
    # At the upper bound every document is capped; at the lower bound even one-word documents undershoot the target.
    sources = targets.selectExpr(
        "*",
        f"if(target >= {max_copies:d} * source_size, {log_cap}, 0D) AS tilt",
        "least(0D, ln(try_divide(target, source_size))) - 1 AS low",
        f"{log_cap} AS high",
    )
    for _ in range(_MAX_ITERATIONS):
        updated_sources = (
            null_safe_join(cells, sources, ["source"])
            .groupBy(*targets.columns, "tilt", "low", "high")
            .agg(*moments)
            .selectExpr(
                *targets.columns,
                "tilt",
                f"abs(expected - target) <= {_TOLERANCE} * target AS solved",
                "if(expected < target, tilt, low) AS low",
                "if(expected > target, tilt, high) AS high",
                "tilt + try_divide(expected * ln(try_divide(target, expected)), curvature) AS newton",
            )
            .selectExpr(
                "* EXCEPT (tilt, newton)",
                "if(solved, tilt, if(low < newton AND newton < high, newton, (low + high) / 2)) AS tilt",
            )
        )
        sources, num_unconverged = checkpoint_and_count(updated_sources, "NOT solved")
        if not num_unconverged:
            converged_cells = null_safe_join(cells, sources, ["source"])
            return converged_cells.selectExpr(
                *cells.columns, "source_size", "target", f"{rate_expr} AS rate"
            )
    raise RuntimeError(f"the rates of {num_unconverged} sources did not converge")


def round_rates(cell_rates: DataFrame) -> DataFrame:
    """Add `extra`, the number of documents in each cell that get `floor(rate) + 1` copies.

    Fractions are rounded systematically in descending size order, so that errors cancel between similar sizes.
    Any remaining gap to the target is closed by rounding the shortest documents the other way.
    """
    by_source = "PARTITION BY source"
    fractional_copies = "docs * (rate - floor(rate))"
    return (
        cell_rates.selectExpr(
            "*",
            f"floor(sum({fractional_copies}) OVER ({by_source} ORDER BY size DESC) + 0.5) AS due",
        )
        .selectExpr(
            "*",
            f"least(docs, due - lag(due, 1, 0) OVER ({by_source} ORDER BY size DESC)) AS drawn",
        )
        .selectExpr(
            "*",
            f"target - sum(size * (docs * floor(rate) + drawn)) OVER ({by_source}) AS gap",
        )
        .selectExpr(
            "*",
            "CASE WHEN rate = floor(rate) THEN 0 WHEN gap > 0 THEN docs - drawn ELSE drawn END AS movable",
        )
        .selectExpr(
            "*",
            f"abs(gap) + movable * size - sum(movable * size) OVER ({by_source} ORDER BY size) AS open",
        )
        .selectExpr(
            *cell_rates.columns,
            "drawn + bigint(sign(gap)) * greatest(0, least(movable, floor(try_divide(open, size) + 0.5))) AS extra",
        )
    )


def _assign_cells(
    docs: DataFrame, config: MixConfig, *passthrough_cols: str
) -> DataFrame:
    """Return each document's cell key and its `draw`, a deterministic pseudo-random number."""
    size_expr = f"greatest(bigint({config.size}), 0L) AS size"
    return docs.selectExpr(
        *passthrough_cols,
        "source",
        size_expr,
        f"xxhash64({config.seed:d}, doc_id, text) AS draw",
    )


def _build_sampling_rules(doc_cells: DataFrame, config: MixConfig) -> DataFrame:
    """Return each cell's rate and `cut`, the highest draw given an extra copy. Skewed cells are ranked in blocks."""
    cells = checkpoint(doc_cells.groupBy(*_CELL).agg(*aliased_columns(docs="count(*)")))
    rounded_rates = checkpoint(
        round_rates(
            balanced_rates(cells, source_targets(cells, config), config.max_copies)
        )
    )
    draw_counts = doc_cells.groupBy(*_CELL, "draw").agg(
        *aliased_columns(rows="count(*)")
    )
    candidates = null_safe_join(
        draw_counts,
        rounded_rates.where("extra > 0").select(*_CELL, "docs", "extra"),
        _CELL,
    )
    block_expr = f"floor((draw / power(2, 64) + 0.5) * ceil(docs / {_DRAWS_PER_BLOCK}))"
    cutoffs = (
        look_back(
            candidates, _CELL, ["draw"], block=block_expr, earlier=preceding_sum("rows")
        )
        .where("earlier + rows / 2 <= extra")
        .groupBy(*_CELL)
        .agg(*aliased_columns(cut="max(draw)"))
    )
    return broadcast_if_small(
        null_safe_join(rounded_rates.drop("docs", "extra"), cutoffs, _CELL, "left"),
        _ROW_BYTES,
    )


def _with_copy_counts(doc_cells: DataFrame, rules: DataFrame) -> DataFrame:
    return null_safe_join(doc_cells, rules, _CELL).selectExpr(
        "*", "int(floor(rate)) + if(draw <= cut, 1, 0) AS copies"
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per input row: `doc_id`, `size`, `source_size`, `target`, `taken`, `source`, `rate` and `copies`.

    `copies` is the rate rounded up or down, and `taken` is `copies * size`. Each source's sampled token count is within
    half a document of its target. Results are deterministic and independent of row order. Null is treated as a regular
    source. A null or empty text has size 0 and is never sampled. Rows with the same id, source and text are each
    counted and are rounded the same way. Other columns are ignored.
    """
    doc_cells = checkpoint(_assign_cells(docs, config, "doc_id"))
    return _with_copy_counts(
        doc_cells, _build_sampling_rules(doc_cells, config)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "rate",
        "copies",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of `docs` with all columns, each repeated according to its `copies` in `plan_mix`.

    Texts are joined only to the cell table, so they are not shuffled as long as it is small enough to broadcast.
    """
    rules = _build_sampling_rules(checkpoint(_assign_cells(docs, config)), config)
    doc_cells = _assign_cells(
        docs, config, f"struct({', '.join(map(quoted, docs.columns))}) AS original"
    )
    return _with_copy_counts(doc_cells, rules).selectExpr(
        "inline(array_repeat(original, copies))"
    )
