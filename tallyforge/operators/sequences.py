"""Skew-resistant window functions that spread each key's rows across tasks.

A plain window partitioned by thread sorts all of a thread's rows on one core, and a single scheduled thread can account
for a third of a log. `look_back` instead splits each key into ordered blocks. Each block is windowed independently and
aggregated to one summary row. Only the summaries are windowed per key, then joined back to carry state across blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.expressions import quoted
from tallyforge.plans.lineage import checkpoint
from tallyforge.plans.sharing import shuffle_once

BLOCK_BITS = 12

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class WindowMeasure:
    """A per-key window calculation, defined as SQL templates over the input value `{x}`.

    `summary` aggregates a block, `across` is the window over block summaries, `within` is the window over the rows of
    one block, and `merge` combines the two window results.
    """

    value: str
    summary: str
    across: str
    within: str
    merge: str


def preceding_sum(value: str) -> WindowMeasure:
    """Return a measure for the sum over preceding rows, which is 0 for the first row."""
    window_expr = f"sum({{x}}) OVER ({{window}} {_PRECEDING_FRAME})"
    return WindowMeasure(
        value,
        "sum({x})",
        window_expr,
        window_expr,
        "coalesce({across}, 0) + coalesce({within}, 0)",
    )


def running_sum(value: str) -> WindowMeasure:
    """Return a measure for the cumulative sum, including the current row."""
    preceding = preceding_sum(value)
    within_expr = f"sum({{x}}) OVER ({{window}} {_RUNNING_FRAME})"
    return WindowMeasure(
        value, preceding.summary, preceding.across, within_expr, preceding.merge
    )


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within each key."""
    return running_sum("1")


def preceding_max(value: str) -> WindowMeasure:
    """Return a measure for the maximum over preceding rows."""
    window_expr = f"max({{x}}) OVER ({{window}} {_PRECEDING_FRAME})"
    return WindowMeasure(
        value, "max({x})", window_expr, window_expr, "greatest({across}, {within})"
    )


def first_value(value: str) -> WindowMeasure:
    """Return a measure for the value in each key's first row. `value` must not be null."""
    window_expr = f"first({{x}}) OVER ({{window}} {_RUNNING_FRAME})"
    return WindowMeasure(
        value,
        "min_by({x}, struct({order}))",
        window_expr,
        window_expr,
        "coalesce({across}, {within})",
    )


def previous_value(value: str) -> WindowMeasure:
    """Return a measure for the last non-null value in the preceding rows."""
    window_expr = f"last({{x}}, true) OVER ({{window}} {_PRECEDING_FRAME})"
    summary_expr = "max_by({x}, struct({order})) FILTER (WHERE {x} IS NOT NULL)"
    return WindowMeasure(
        value, summary_expr, window_expr, window_expr, "coalesce({within}, {across})"
    )


def preceding_values(value: str, count: int) -> WindowMeasure:
    """Return a measure collecting up to `count` immediately preceding values, newest first. `value` must not be null."""
    window_expr = f"reverse(collect_list({{x}}) OVER ({{window}} ROWS BETWEEN {count} PRECEDING AND 1 PRECEDING))"
    return WindowMeasure(
        value,
        summary=f"slice(sort_array(collect_list(struct({{order}}, {{x}})), false).{{x}}, 1, {count})",
        across=f"slice(flatten({window_expr}), 1, {count})",
        within=window_expr,
        merge=f"slice(concat({{within}}, coalesce({{across}}, array())), 1, {count})",
    )


def key_total(value: str) -> WindowMeasure:
    """Return a measure for the sum over all rows with the same key."""
    window_expr = f"sum({{x}}) OVER ({{window}} {_UNBOUNDED_FRAME})"
    return WindowMeasure(
        value, "sum({x})", window_expr, window_expr, "coalesce({across}, {within})"
    )


def look_back(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    block: str | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by `keys` and sorted ascending by `order`. Null keys form groups too.

    `block` is an expression that must be non-decreasing in the sort order and should keep blocks small. By default the
    first order expression is assumed to be an integer, such as a sequence number, and is split into ranges of
    2**BLOCK_BITS values. For other types use `look_back_by_range`.

        look_back(steps, ["thread_id"], ["seq"], position=row_number(), spent=running_sum("tokens"))
    """
    block = block or f"shiftright({order[0]}, {BLOCK_BITS})"
    block_id = (
        f"named_struct('key', struct({', '.join(keys) or '0'}), 'number', {block})"
    )
    order_cols = {f"_order{index}": expr for index, expr in enumerate(order)}
    block_window = f"PARTITION BY _hash, _block ORDER BY {', '.join(order_cols)}"
    key_window = "PARTITION BY _key ORDER BY _number"

    value_exprs = []
    summary_exprs = []
    across_exprs = []
    within_exprs = []
    merge_exprs = []
    for name, measure in measures.items():
        value_col = f"_value_{name}"
        value_exprs.append(f"{measure.value} AS {value_col}")
        summary_exprs.append(
            F.expr(
                f"{measure.summary.format(x=value_col, order=', '.join(order_cols))} AS {value_col}"
            )
        )
        across_exprs.append(
            f"{measure.across.format(x=value_col, window=key_window)} AS _across_{name}"
        )
        within_exprs.append(
            f"{measure.within.format(x=value_col, window=block_window)} AS _within_{name}"
        )
        merge_exprs.append(
            f"{measure.merge.format(across=f'_across_{name}', within=f'_within_{name}')} AS {name}"
        )

    # Put the hash first in the sort key because Spark sorts by a number much faster than by a struct.
    blocked_df = df.selectExpr(
        "*", f"{block_id} AS _block", f"xxhash64({block_id}) AS _hash"
    )
    shuffled_df = shuffle_once(blocked_df, "_hash", "_block").selectExpr(
        "*",
        *(f"{expr} AS {order_col}" for order_col, expr in order_cols.items()),
        *value_exprs,
    )
    # Most keys fit in one block and need no cross-block state, so this side of the join stays small.
    cross_block_df = (
        shuffled_df.groupBy("_hash", "_block")
        .agg(*summary_exprs)
        .selectExpr("*", "_block.key AS _key", "_block.number AS _number")
        .selectExpr(
            "_hash",
            "_block",
            f"count(*) OVER ({key_window} {_UNBOUNDED_FRAME}) AS _blocks",
            *across_exprs,
        )
        .where("_blocks > 1")
    )
    within_block_df = shuffled_df.selectExpr("*", *within_exprs)
    return within_block_df.join(cross_block_df, ["_hash", "_block"], "left").selectExpr(
        *map(quoted, df.columns), *merge_exprs
    )


def look_back_by_range(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Apply `look_back` to sort keys of any type, using Spark's sampled range partitions as the blocks.

    Sampled partition boundaries are nondeterministic, so the block numbers are checkpointed before use.
    """
    partitioned_df = df.repartitionByRange(*map(F.expr, [*keys, *order])).selectExpr(
        "*", "spark_partition_id() AS _range"
    )
    return look_back(
        checkpoint(partitioned_df), keys, order, block="_range", **measures
    ).drop("_range")
