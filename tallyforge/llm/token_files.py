"""Read and write a tokenized corpus as ORC files sorted by document id.

Each row is one document: `doc_id`, `shard` (its file), `shard_offset` (token offset in the file), `n_tokens` and `ids`.
ORC stores all five with integer run-length encoding, which packs token ids to the vocabulary's bit width and reduces
the other columns to runs and deltas. Stripes are read independently, so files are splittable across tasks. Sorting
gives every stripe and row group a narrow `doc_id` range, and a Bloom filter rules out missing ids within that range.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.expressions import aliased_columns, is_in
from tallyforge.llm.encoding import Encoder
from tallyforge.llm.rows import broadcast_if_small
from tallyforge.llm.words import TEXT, slice_batch

SCHEMA = (
    "doc_id BIGINT, shard INT, shard_offset BIGINT, n_tokens BIGINT, ids ARRAY<INT>"
)


@dataclass(frozen=True)
class TokenFileLayout:
    """Sharding and indexing options. If `shards` is unset, at most one file is written per shuffle partition."""

    shards: int | None = None
    stripe_bytes: int = 16 << 20
    index_stride: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "orc.stripe.size": self.stripe_bytes,
            "orc.create.index": True,
            "orc.row.index.stride": self.index_stride,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
            # Each row is a full document, so use small write batches and check the stripe size frequently.
            "orc.row.batch.size": 128,
            "orc.rows.between.memory.checks": 128,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each full `text`, append `eos_id`, and write the ids to the new directory `path`, sorted by `doc_id`.

    Null or empty text yields only the EOS token. Duplicate rows are preserved; rows with the same `doc_id` are ordered
    by text hash, and null ids sort last. Other columns are ignored. Texts are sorted before encoding because they are
    smaller than their token ids, and so that the range partitioner's sampling pass does not trigger encoding.
    """
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for texts in slice_batch(batch["text"]):
                rows = batch[: len(texts)]
                batch = batch[len(texts) :]
                encoded = encoder.value.encode(texts)
                offsets = encoded.offsets.to_numpy()
                ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "shard": rows["shard"],
                        "shard_offset": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pa.ListArray.from_arrays(offsets, ids),
                    }
                )
                tokens_written += len(ids)

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"{TEXT} AS text", "xxhash64(text) AS version"
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.asc("version")]
    partitioned_df = (
        texts.repartitionByRange(layout.shards, *sort_keys)
        if layout.shards
        else texts.repartitionByRange(*sort_keys)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).selectExpr(
        "doc_id", "spark_partition_id() AS shard", "text"
    )
    sorted_df.mapInArrow(encode_partition, SCHEMA).write.options(
        **layout.options()
    ).orc(path)


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read token files as `doc_id`, `start` (the document's global token offset), `n_tokens` and `ids`.

    If `doc_ids` is given, statistics and Bloom filters are used to skip stripes and row groups that cannot match.
    Global offsets are computed from per-file token totals, without reading the `ids` column.
    """
    tokens_df = spark.read.schema(SCHEMA).orc(path)
    shard_totals = tokens_df.groupBy("shard").agg(
        *aliased_columns(tokens="sum(n_tokens)")
    )
    shard_starts = shard_totals.selectExpr(
        "shard", "sum(tokens) OVER (ORDER BY shard) - tokens AS shard_start"
    )
    filtered_df = (
        tokens_df if doc_ids is None else tokens_df.where(is_in("doc_id", doc_ids))
    )
    return filtered_df.join(broadcast_if_small(shard_starts), "shard").selectExpr(
        "doc_id", "shard_start + shard_offset AS start", "n_tokens", "ids"
    )


def ids_crc32(ids_col: str) -> Column:
    """Compute the CRC-32 of each row's token ids as little-endian uint32 values, as a trainer would load them."""

    @F.arrow_udf("BIGINT")
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<u4")
        offsets = id_lists.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(values[start:stop]) for start, stop in pairwise(offsets)],
            pa.int64(),
        )

    return compute_checksums(ids_col)
