"""Common analytical reports: top-N, pivots, running totals and ranks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import aliased_columns, quoted
from tallyforge.functions.values import finite_or_null
from tallyforge.operators.ranking import top_k
from tallyforge.operators.sequences import (
    preceding_sum,
    look_back_by_range,
    running_sum,
)


def get_top_customers(
    orders: DataFrame, customers: DataFrame, nations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` customers by revenue. Orders are aggregated before the join, and nations are joined last."""
    price_expr = finite_or_null("o_totalprice")
    revenue = orders.groupBy(*aliased_columns(c_custkey="o_custkey")).agg(
        *aliased_columns(
            order_count=f"count({price_expr})", revenue=f"sum({price_expr})"
        )
    )
    top_customers = top_k(
        revenue.where("order_count > 0").join(customers, "c_custkey"),
        [],
        "round(revenue, 2) DESC, c_custkey",
        top_n,
    )
    return top_customers.join(
        nations.selectExpr("n_nationkey AS c_nationkey", "n_name"),
        "c_nationkey",
        "left",
    ).selectExpr(
        "c_custkey",
        "position",
        "c_name",
        "n_name",
        "order_count",
        "revenue",
        "revenue / order_count AS mean_order",
    )


def pivot_by_month(
    df: DataFrame, date_col: str, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Sum `value_col` by year and `group_cols` into the columns m01 to m12; months with no values are null."""
    month_aggregates = {
        f"m{m:02d}": f"sum(if(month({quoted(date_col)}) = {m}, {finite_or_null(quoted(value_col))}, NULL))"
        for m in range(1, 13)
    }
    return (
        df.where(f"{quoted(date_col)} IS NOT NULL")
        .groupBy(*aliased_columns(year=f"year({quoted(date_col)})"), *group_cols)
        .agg(*aliased_columns(**month_aggregates))
    )


def running_totals(df: DataFrame, order_col: str, value_col: str) -> DataFrame:
    """Return each distinct value of `order_col` with its `running_total`.

    Joining the result back gives SUM(value_col) OVER (ORDER BY order_col) without shuffling all rows to one partition.
    """
    subtotals = df.groupBy(order_col).agg(
        *aliased_columns(step=f"sum({quoted(value_col)})")
    )
    return look_back_by_range(
        subtotals, [], [quoted(order_col)], running_total=running_sum("step")
    ).drop("step")


def descending_ranks(df: DataFrame, value_col: str) -> DataFrame:
    """Return each distinct value with its `rank`; joining it back gives RANK() OVER (ORDER BY value_col DESC)."""
    value_counts = df.groupBy(value_col).agg(*aliased_columns(ties="count(*)"))
    ranks = look_back_by_range(
        value_counts, [], [f"-{quoted(value_col)}"], higher=preceding_sum("ties")
    )
    return ranks.selectExpr(quoted(value_col), "higher + 1 AS rank")


def compare_membership(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label the distinct rows of two same-schema DataFrames with their `membership`: 'kept', 'lost' or 'gained'.

    A single aggregation replaces an INTERSECT and two EXCEPTs.
    """
    combined = before.selectExpr("*", "false AS _after").unionByName(
        after.selectExpr("*", "true AS _after")
    )
    membership_expr = "CASE WHEN bool_and(_after) THEN 'gained' WHEN bool_or(_after) THEN 'kept' ELSE 'lost' END"
    return combined.groupBy(*map(quoted, before.columns)).agg(
        *aliased_columns(membership=membership_expr)
    )
