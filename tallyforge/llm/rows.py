"""Helpers for joining results computed on narrow rows back to the full documents."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyforge.functions.expressions import aliased_columns
from tallyforge.plans.lineage import checkpoint

# Sortable composite document key that handles duplicate and null ids. Rows with the same id and text share a key.
IDENTITY = "named_struct('id', coalesce(bigint(doc_id), 9223372036854775807L), 'version', xxhash64(text))"

BROADCAST_LIMIT_BYTES = 48 << 20


def broadcast_if_small(df: DataFrame, row_bytes: str = "64") -> DataFrame:
    """Materialize the narrow side of a join and broadcast it if its measured size is within BROADCAST_LIMIT_BYTES.

    `row_bytes` is a SQL expression for the size of a row. Adaptive query execution would choose the same plan, but only
    after starting to shuffle the wide side. Above the limit, the join falls back to a regular shuffle join.
    """
    observation = Observation()
    saved_df = checkpoint(
        df.observe(
            observation,
            *aliased_columns(bytes=f"coalesce(sum(bigint({row_bytes})), 0L)"),
        )
    )
    return (
        F.broadcast(saved_df)
        if observation.get.get("bytes", 0) <= BROADCAST_LIMIT_BYTES
        else saved_df
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def matching(docs: DataFrame, key: str, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join `docs` to the single column of `keys` on the expression `key`, avoiding name collisions."""
    name = unique_column_name(docs, "_key")
    return docs.join(keys.toDF(name), F.expr(f"{key} = {name}"), how)
