"""Unpivot columns into rows, so several measures can be computed with one scan and one shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import literal


def melt(
    df: DataFrame,
    keys: Sequence[str],
    expressions: Mapping[str, str],
    name_col: str = "name",
    value_col: str = "value",
) -> DataFrame:
    """Unpivot to one name/value row per input row and expression. All expressions must have the same type."""
    struct_exprs = (
        f"named_struct('{name_col}', {literal(label)}, '{value_col}', {expr})"
        for label, expr in expressions.items()
    )
    return df.selectExpr(*keys, f"inline(array({', '.join(struct_exprs)}))")


def explode_facets(
    df: DataFrame, keys: Sequence[str], facets: Mapping[str, str]
) -> DataFrame:
    """Explode each named array expression into one (`keys`, `facet`, `label`) row per element."""
    return melt(df, keys, facets, "facet", "labels").selectExpr(
        "* EXCEPT (labels)", "explode(labels) AS label"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
