"""Helpers that reuse expensive expressions and shuffles without caching."""

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import quoted


def with_columns_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns that are evaluated once per row; each may reference the ones before it.

    Catalyst inlines a projected expression into every filter that references it, which would parse the same JSON or
    run the same regular expression several times. It does not inline through a generator, so each value is exploded
    from a single-element array.
    """
    for name, expression in expressions.items():
        df = df.selectExpr("*", f"explode(array({expression})) AS {quoted(name)}")
    return df


def share_exchange(df: DataFrame) -> DataFrame:
    """Add an optimization barrier after a shuffle, such as an aggregation, so that query branches reuse its exchange.

    Spark reuses an exchange only if every branch needs the same columns and filters from it; otherwise it rescans
    and reparses the input for each branch. Passing the rows through a generator blocks column pruning and predicate
    pushdown.
    """
    return df.selectExpr("inline(array(struct(*)))")


def shuffle_once(df: DataFrame, *keys: str) -> DataFrame:
    """Like `share_exchange`, but for unshuffled input: add one shuffle whose output all branches reuse.

    The result is partitioned by `keys`, which must not be skewed. Without keys, it is rebalanced evenly.
    """
    non_key_columns = ", ".join(quoted(name) for name in df.columns if name not in keys)
    packed = df.selectExpr(*keys, f"struct({non_key_columns}) AS _row")
    shuffled = packed.repartition(*keys) if keys else packed.hint("rebalance")
    return shuffled.selectExpr(*keys, "inline(array(_row))")
