"""Tests for how reading a table configures an externally created SparkSession."""

from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyforge.session import configure
from tallyforge.sources.tables import read_table

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_arrow_batch_size_is_limited_without_truncating_long_strings(spark, tmp_path):
    lengths = [100_000] * 120 + [6_000_000] + [100_000] * 30
    pq.write_table(
        pa.table({"text": ["a" * length for length in lengths]}),
        tmp_path / "texts.parquet",
    )
    session = spark.newSession()
    session.conf.unset(MAX_BATCH_BYTES_KEY)
    texts = read_table(session, str(tmp_path), "texts")
    schema = "length BIGINT, bytes_ahead BIGINT"

    def measure_batch(batch: pa.Array) -> pa.Array:
        sizes = [len(text) for text in batch.to_pylist()]
        return pa.StructArray.from_arrays(
            [sizes, [0, *accumulate(sizes[:-1])]], ["length", "bytes_ahead"]
        )

    def measure_batches(batches):
        return (
            pa.RecordBatch.from_struct_array(measure_batch(batch["text"]))
            for batch in batches
        )

    udf_result_df = texts.select(
        F.arrow_udf(measure_batch, schema)("text").alias("seen")
    ).select("seen.*")
    for measurements in (
        udf_result_df.collect(),
        texts.mapInArrow(measure_batches, schema).collect(),
    ):
        assert [row.length for row in measurements] == lengths
        assert max(row.bytes_ahead for row in measurements) <= 4_000_000


def test_configure_preserves_explicit_batch_size(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "1000")
    assert configure(session).conf.get(MAX_BATCH_BYTES_KEY) == "1000"
