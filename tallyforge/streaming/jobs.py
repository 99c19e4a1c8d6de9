"""Streaming job runner and shared sources and sinks."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyforge.plans.lineage import checkpoint
from tallyforge.session import configure
from tallyforge.sources.saved import SavedTable
from tallyforge.sources.storage import StoragePath
from tallyforge.sources.tables import SCHEMAS, read_parquet


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start. `result()` reads the output written so far."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, trigger_interval: str = "30 seconds") -> StreamingQuery:
        """Start a long-running query that triggers a micro-batch every `trigger_interval`."""
        return self.writer.trigger(processingTime=trigger_interval).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.result()


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream, using the schema of `table`."""
    # By default Spark ignores new files whose modification time is over a week older than the latest file's.
    reader = (
        configure(spark)
        .readStream.schema(SCHEMAS[table])
        .option("maxFileAge", "36500d")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if StoragePath(spark, path).is_folder():
        return reader.parquet(str(path))
    parent_dir, _, file_name = str(path).rpartition("/")
    return reader.parquet(f"{parent_dir}/{{{file_name}}}")


def replay_table(
    spark: SparkSession, path: str, table: str, num_batches: int, staging_dir: str
) -> DataFrame:
    """Replay a stored table as several micro-batches so that a long backfill commits incrementally.

    Batches consist of whole files, so a directory is streamed as is. A single file is range-partitioned into
    `staging_dir` by its first column, which must be a unique key. The stream then always reads from that directory,
    and each start appends the rows that are not yet staged.
    """
    source_df = read_parquet(spark, path, table)
    if (is_staged := StoragePath(spark, staging_dir).exists()) or not StoragePath(
        spark, path
    ).is_folder():
        key = source_df.columns[0]
        new_rows = (
            source_df.join(read_parquet(spark, staging_dir, table), key, "anti")
            if is_staged
            else source_df
        )
        new_rows.repartitionByRange(
            num_batches * spark.sparkContext.defaultParallelism, key
        ).write.parquet(staging_dir, "append")
        source_df = read_parquet(spark, staging_dir, table)
        path = staging_dir
    return read_stream(
        spark,
        path,
        table,
        files_per_batch=math.ceil(len(source_df.inputFiles()) / num_batches),
    )


def foreach_batch(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Call `process_batch(batch, batch_id)` for every micro-batch, storing the stream's checkpoint under `output`.

    Each batch is checkpointed first, so it is parsed and Spark's state is committed exactly once, however often
    `process_batch` reads it. The last batch can be replayed after a restart. For idempotency, pass the batch ID to
    each `SavedTable` write and write results before state: a batch whose state was not saved then recomputes the same
    results, and the duplicate write is skipped.
    """
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output}/_progress"
    )
    return writer.foreachBatch(
        lambda batch, batch_id: process_batch(checkpoint(batch), batch_id)
    )


def append_to_files(
    stream: DataFrame, output: str, table_name: str, *partition_by: str
) -> StreamJob:
    """Append the rows exactly once to the Parquet table `table_name` under `output`."""
    writer = stream.writeStream.format("parquet").partitionBy(*partition_by)
    return StreamJob(
        writer.options(
            path=f"{output}/{table_name}", checkpointLocation=f"{output}/_progress"
        ),
        lambda: stream.sparkSession.read.schema(stream.schema)
        .parquet(f"{output}/{table_name}")
        .selectExpr(*stream.columns),
    )


def upsert_into(
    aggregated: DataFrame, output: str, table_name: str, keys: list[str]
) -> StreamJob:
    """Upsert a streaming aggregation into the saved table `table_name`; each batch writes only the changed groups."""
    table = SavedTable(aggregated.sparkSession, f"{output}/{table_name}", keys)
    return StreamJob(
        foreach_batch(aggregated, output, table.upsert, "update"),
        lambda: table.read_or_empty(aggregated.schema),
    )
