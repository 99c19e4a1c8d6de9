"""Pairwise row comparison in bounded chunks: tiles for hash buckets, and blocks for a whole table."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from math import ceil
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyforge.functions.expressions import aliased_columns
from tallyforge.operators.joins import null_safe_join
from tallyforge.plans.lineage import checkpoint

T = TypeVar("T")

TILE_ROWS = 256
LANES = 4


def compare_in_tiles(
    members: DataFrame,
    payloads: DataFrame,
    compare: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    columns: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Compare each left-side member of a bucket with each right-side member exactly once, using `compare`.

    `members` has narrow rows (`bucket`, `node`, `leads`). `leads` marks the left side, and the optional `follows`
    column (default true) marks the right. Buckets with no pairs are dropped before joining `payloads` on node. Large
    buckets are split into a grid of tiles with about TILE_ROWS rows per side, distributed across tasks.
    `compare` receives the rows of one tile that share the same values in the integer columns `within`, flagged
    `on_left` and `on_right`. It returns one integer array for each of `columns`. Pairs exist only inside that call
    and are never materialized as rows.
    """
    keys = ["bucket", "tile", *within]
    if "follows" not in members.columns:
        members = members.selectExpr("*", "true AS follows")

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield key_values[start].tolist(), batch[start:stop]

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = (
            pa.concat_batches([rows for _, rows in slices])
            for _, slices in groupby(split_by_key(batches), itemgetter(0))
        )
        for results in batched(map(compare, tiles), 64):
            yield pa.record_batch(
                [np.concatenate(arrays, dtype=np.int64) for arrays in zip(*results)],
                list(columns),
            )

    grid_sizes = (
        members.groupBy("bucket")
        .agg(
            *aliased_columns(
                leaders="count_if(leads)",
                followers="count_if(follows)",
                rows="count(*)",
            )
        )
        .where("leaders > 0 AND followers > 0 AND rows > 1")
        .selectExpr(
            "bucket",
            f"ceil(leaders / {TILE_ROWS}) AS height",
            f"ceil(followers / {TILE_ROWS}) AS width",
        )
    )
    grid_row = "pmod(xxhash64(0, node), height)"
    grid_column = "pmod(xxhash64(1, node), width)"
    tile_ids = f"""array_union(if(follows, sequence({grid_column}, height * width - 1, width), array()),
        if(leads, sequence({grid_row} * width, {grid_row} * width + width - 1), array()))"""
    return (
        null_safe_join(members, grid_sizes, ["bucket"])
        .join(payloads, "node")
        .selectExpr("*", f"explode({tile_ids}) AS tile")
        .selectExpr(
            "* EXCEPT (leads, follows, height, width)",
            f"leads AND tile DIV width = {grid_row} AS on_left",
            f"follows AND tile % width = {grid_column} AS on_right",
        )
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(compare_partition, ", ".join(f"{name} BIGINT" for name in columns))
    )


def get_tile_indices(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left and right sides."""
    left, right = (
        np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
        for side in ("on_left", "on_right")
    )
    return left, right


def compare_in_blocks(
    rows: DataFrame,
    num_entries: int,
    build_index: Callable[[pa.RecordBatch], T],
    compare: Callable[[pa.RecordBatch, Iterator[T]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Compare every row with every row exactly once, passing `compare` one block and a stream of block indexes.

    Use this when rows fall into so many large buckets that replicating them across tiles would fill the disk.
    `num_entries` is the size of an index over all rows; a block has about as many entries as a few dozen tiles have
    pairs. Each block is checkpointed once and read by the tasks that need it. The indexes are split across LANES tasks
    per block and processed sequentially, so a `top_k` of the results shuffles at most LANES times its output,
    regardless of the number of blocks.
    """

    def checkpoint_blocks(
        num_partitions: int, transform: Callable[[pa.RecordBatch], object], column: str
    ) -> DataFrame:
        def serialize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if non_empty := [batch for batch in batches if len(batch)]:
                yield pa.record_batch(
                    {column: [pickle.dumps(transform(pa.concat_batches(non_empty)))]}
                )

        return checkpoint(
            rows.repartition(num_partitions).mapInArrow(
                serialize_partition, f"{column} BINARY"
            )
        )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair
            for batch in batches
            for pair in zip(batch["block"].to_pylist(), batch["index"])
        )
        for block, block_pairs in groupby(pairs, itemgetter(0)):
            yield from compare(
                pickle.loads(block),
                (pickle.loads(index.as_buffer()) for _, index in block_pairs),
            )

    pairs_per_tile = TILE_ROWS**2
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    blocks = checkpoint_blocks(
        max(ceil(num_entries / (24 * pairs_per_tile)), ceil(parallelism / LANES)),
        lambda block: block,
        "block",
    )
    indexes = checkpoint_blocks(
        LANES * max(ceil(num_entries / (LANES * 32 * pairs_per_tile)), 1),
        build_index,
        "index",
    )
    return (
        indexes.coalesce(LANES)
        .crossJoin(blocks.hint("shuffle_replicate_nl"))
        .mapInArrow(compare_partition, schema)
    )
