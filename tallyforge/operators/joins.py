"""Null-safe joins, and skew-tolerant joins of rows to their group aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.expressions import all_of, aliased_columns, quoted
from tallyforge.plans.sharing import share_exchange

HOT_GROUPS = 1024
HOT_GROUP_ROWS = 256


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join, keeping the left side's key columns.

    Each side gets its own exchange, even after an aggregation on the same keys. This plan shape lets adaptive
    execution split a skewed partition, or broadcast a side that is small at runtime.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def join_skewed_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join `rows` to `groups`, which has one narrow row per key with its row count in column `size`.

    Up to HOT_GROUPS of the largest groups are broadcast. Their rows need no match in the shuffle join and are salted
    across its tasks, so no key sends more than 1 / HOT_GROUPS of the rows (or HOT_GROUP_ROWS) to one task. The
    result is the same as a regular join: null keys never match.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"groups are joined by an inner or a left join, not {how}")
    value_columns = ", ".join(
        quoted(name) for name in groups.columns if name not in keys
    )
    group_structs = share_exchange(
        groups.selectExpr(*keys, "0L AS _salt", f"struct({value_columns}) AS _group")
    )
    largest_groups = group_structs.where(f"_group.{size} > {HOT_GROUP_ROWS}").orderBy(
        F.desc(f"_group.{size}"), *keys
    )
    hot_groups = F.broadcast(
        largest_groups.limit(HOT_GROUPS).selectExpr(*keys, "_group AS _hot")
    )
    columns = list(map(quoted, rows.columns))
    joined = (
        rows.join(hot_groups, list(keys), "left")
        .selectExpr(
            "*", f"if(_hot IS NULL, 0L, xxhash64({', '.join(columns)})) AS _salt"
        )
        .join(group_structs, [*keys, "_salt"], "left")
        .selectExpr(*columns, "coalesce(_hot, _group) AS _group")
    )
    return (joined if how == "left" else joined.where("_group IS NOT NULL")).selectExpr(
        *columns, "_group.*"
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add each group's aggregates to its rows. Unlike a window, this never moves a whole group into one task.

    Two plan branches recompute the input from its last shuffle, so pass the result of an aggregation or `shuffle_once`.
    """
    df = share_exchange(df)
    if keys:
        return null_safe_join(
            df, df.groupBy(*keys).agg(*aliased_columns(**aggregates)), keys, "left"
        )
    return with_global_aggregates(df, df, **aggregates)


def with_global_aggregates(
    df: DataFrame, source: DataFrame, **aggregates: str
) -> DataFrame:
    """Add global aggregates of `source` to every row, using a single scalar subquery."""
    subquery = (
        source.agg(*aliased_columns(**aggregates)).selectExpr("struct(*)").scalar()
    )
    return (
        df.withColumn("_scalars", subquery).select("*", "_scalars.*").drop("_scalars")
    )
