"""Generate edges between names that co-occur in a record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import aliased_columns
from tallyforge.plans.sharing import with_columns_once

TILE_SIZE = 64


def _split_into_tiles(array_expr: str) -> str:
    return f"transform(sequence(1, size({array_expr}), {TILE_SIZE}), start -> slice({array_expr}, start, {TILE_SIZE}))"


def explode_pairs(
    df: DataFrame, keys: Sequence[str], sources: str, targets: str | None = None
) -> DataFrame:
    """Explode each record's cross product of two array expressions into (`keys`, `source`, `target`, `copies`) rows.

    Without `targets`, the distinct elements of `sources` are paired with each other, with source < target. Every pair
    is required in the output, so long arrays are not truncated. Instead they are split into tiles that are shuffled
    before being exploded, so no row yields more than TILE_SIZE * TILE_SIZE pairs. Duplicate tile pairs are exploded
    once, with their count in `copies`.
    """
    if targets is None:
        arrays_df = with_columns_once(
            df, _sources=f"sort_array(array_distinct({sources}))"
        ).where("size(_sources) > 1")
        arrays_df = arrays_df.selectExpr(*keys, "_sources", "_sources AS _targets")
    else:
        arrays_df = with_columns_once(df, _sources=sources, _targets=targets).where(
            "size(_sources) > 0 AND size(_targets) > 0"
        )
    tiles_df = arrays_df.selectExpr(
        *keys, f"explode({_split_into_tiles('_sources')}) AS sources", "_targets"
    ).selectExpr(
        *keys, "sources", f"explode({_split_into_tiles('_targets')}) AS targets"
    )
    if targets is None:
        tiles_df = tiles_df.where("sources[0] <= targets[0]")
    pairs_df = (
        tiles_df.groupBy(*keys, "sources", "targets")
        .agg(*aliased_columns(copies="count(*)"))
        .selectExpr(*keys, "explode(sources) AS source", "targets", "copies")
        .selectExpr(*keys, "source", "explode(targets) AS target", "copies")
    )
    return pairs_df.where("source < target") if targets is None else pairs_df
