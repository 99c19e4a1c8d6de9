"""Dataset builders, one per chart type. Column arguments are column names or SQL expressions over the input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import (
    all_matching_labels,
    first_matching_label,
    literal,
    aliased_columns,
)
from tallyforge.functions.patterns import extract_all
from tallyforge.functions.values import finite_or_null, round_for_comparison
from tallyforge.operators.joins import (
    null_safe_join,
    with_group_aggregates,
    with_global_aggregates,
)
from tallyforge.operators.quantiles import exact_quantiles
from tallyforge.operators.ranking import top_k
from tallyforge.plans.sharing import with_columns_once, share_exchange


def histogram(df: DataFrame, value: str, bins: int = 20) -> DataFrame:
    """Count finite values in equal-width bins between their minimum and maximum, including empty bins."""
    finite_values = df.selectExpr(f"{finite_or_null(f'double({value})')} AS x").where(
        "x IS NOT NULL"
    )
    scaled = f"{bins:d} * (x - lo) / (hi - lo)"
    # Rounding is expensive, so apply it only just below a bin edge, where it can change the bin.
    bin_index = f"if({scaled} % 1 > 0.999999D, floor({round_for_comparison(scaled)}), floor({scaled}))"
    return (
        with_global_aggregates(finite_values, finite_values, lo="min(x)", hi="max(x)")
        .groupBy(
            "lo",
            "hi",
            *aliased_columns(
                bin=f"int(if(hi = lo, 1, least({bins:d}, 1 + {bin_index})))"
            ),
        )
        .agg(*aliased_columns(frequency="count(*)"))
        .groupBy("lo", "hi")
        .agg(
            *aliased_columns(
                frequencies="map_from_entries(collect_list(struct(bin, frequency)))"
            )
        )
        .selectExpr("*", f"explode(sequence(1, {bins:d})) AS bin")
        .selectExpr(
            "bin",
            f"lo + (bin - 1) * (hi - lo) / {bins:d} AS lower_edge",
            f"lo + bin * (hi - lo) / {bins:d} AS upper_edge",
            "coalesce(frequencies[bin], 0) AS frequency",
        )
    )


def box_summary(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the exact five-number summary of each group, for box and violin plots."""
    stats = exact_quantiles(
        df.selectExpr(*keys, f"{value} AS value"), keys, [25, 50, 75]
    )
    return stats.selectExpr(
        *keys,
        "n",
        "min_value",
        "quantiles[0] AS q25",
        "quantiles[1] AS median",
        "quantiles[2] AS q75",
        "max_value",
    )


def daily_shares(df: DataFrame, timestamp: str, category: str) -> DataFrame:
    """Count rows per `day` and `category`, with the share of the daily total and the day-over-day ratio."""
    counts = (
        df.where(f"{timestamp} IS NOT NULL")
        .groupBy(*aliased_columns(day=f"date({timestamp})", category=category))
        .agg(*aliased_columns(total="count(*)"))
    )
    window = "OVER (PARTITION BY category ORDER BY day)"
    return with_group_aggregates(counts, ["day"], day_total="sum(total)").selectExpr(
        *counts.columns,
        "total / day_total AS day_share",
        f"if(datediff(day, lag(day) {window}) = 1, total / lag(total) {window}, NULL) AS step_ratio",
    )


def count_set_overlaps(
    df: DataFrame, member: str, set_label: str, sets: Sequence[str], max_sets: int = 12
) -> DataFrame:
    """Compute exclusive (`exactly`) and inclusive (`at_least`) Venn counts for each observed combination of `sets`.

    Each additional set can triple the work, so passing more than `max_sets` raises ValueError.
    """
    if len(sets) > min(max_sets, 30):
        raise ValueError(f"a Venn chart takes at most {min(max_sets, 30)} sets")
    bits = {name: 1 << index for index, name in enumerate(sorted(set(sets)))}
    bit_expr = first_matching_label(
        ((f"{set_label} = {literal(name)}", bit) for name, bit in bits.items())
    )
    combinations = (
        df.selectExpr(f"{member} AS member", f"{bit_expr} AS bit")
        .groupBy("member")
        .agg(*aliased_columns(mask="bit_or(bit)"))
        .groupBy("mask")
        .agg(*aliased_columns(members="count(*)"))
    )
    return (
        combinations.selectExpr(
            "*",
            "explode(filter(sequence(1, mask), part -> part & mask = part)) AS part",
        )
        .groupBy("part")
        .agg(
            *aliased_columns(
                exactly="sum(if(part = mask, members, 0))", at_least="sum(members)"
            )
        )
        .where("exactly > 0")
        .selectExpr(
            f"array_join({all_matching_labels((f'part & {bit} > 0', name) for name, bit in bits.items())}, ',') AS sets",
            "exactly",
            "at_least",
        )
    )


def top_terms_by_group(
    df: DataFrame, keys: Sequence[str], text: str, top: int = 100, min_length: int = 3
) -> DataFrame:
    """Return each group's most frequent alphabetic terms with their term and document frequencies, for word clouds.

    Each document also emits its distinct terms, so one map-side sum yields both counts without a distinct shuffle.
    """
    tokenized = with_columns_once(
        df, terms=extract_all(f"lower({text})", rf"\p{{L}}{{{min_length:d},}}")
    )
    term_arrays = tokenized.selectExpr(
        *keys, "posexplode(array(terms, array_distinct(terms))) AS (once, listed)"
    )
    counts = (
        term_arrays.selectExpr(*keys, "once", "explode(listed) AS term")
        .groupBy(*keys, "term")
        .agg(*aliased_columns(frequency="sum(1 - once)", doc_count="sum(once)"))
    )
    return top_k(counts, keys, "frequency DESC, term", top).selectExpr(
        *keys, "term", "position", "frequency", "doc_count"
    )


def hierarchy_totals(
    df: DataFrame, levels: Sequence[str], measure: str = "count(*)"
) -> DataFrame:
    """Roll up `measure` over `levels` for a treemap, with each node's `depth` and share of its parent."""
    depth_expr = " + ".join(f"1 - grouping({level})" for level in levels)
    nodes = share_exchange(
        df.rollup(*levels).agg(
            *aliased_columns(depth=f"int({depth_expr})", value=measure)
        )
    )
    path = f"array({', '.join(f'string({level})' for level in levels)})"
    parents = nodes.where(f"depth < {len(levels)}").selectExpr(
        f"slice({path}, 1, depth) AS parent", "value AS whole"
    )
    children = nodes.selectExpr(
        "*", f"if(depth > 0, slice({path}, 1, depth - 1), NULL) AS parent"
    )
    return null_safe_join(children, parents, ["parent"], "left").selectExpr(
        *nodes.columns, "try_divide(value, whole) AS parent_share"
    )
