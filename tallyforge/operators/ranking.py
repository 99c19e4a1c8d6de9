"""Select the top k rows per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Up to this k, Spark keeps each task's top k per group before the shuffle (see windowGroupLimitThreshold).
_MAP_SIDE_LIMIT = 1000
_SALT_BUCKETS = 256


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first `k` rows of each group by an ORDER BY clause, numbered from 1 in `rank_col`.

    To handle skew, groups are first pruned in parallel: by Spark's map-side limit for small k, and by salting for
    larger k.
    """
    if k > _MAP_SIDE_LIMIT:
        salted_df = df.selectExpr("*", f"pmod(xxhash64(*), {_SALT_BUCKETS}) AS _salt")
        df = _rank_and_limit(salted_df, [*keys, "_salt"], order_by, k, rank_col).drop(
            "_salt", rank_col
        )
    return _rank_and_limit(df, keys, order_by, k, rank_col)


def _rank_and_limit(
    df: DataFrame, keys: Sequence[str], order_by: str, k: int, rank_col: str
) -> DataFrame:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    ranked_df = df.selectExpr(
        "*", f"row_number() OVER ({partition_clause} ORDER BY {order_by}) AS {rank_col}"
    )
    return ranked_df.where(f"{rank_col} <= {k}")
