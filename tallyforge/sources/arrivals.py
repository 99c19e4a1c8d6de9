"""Incremental ingestion: read only the files of a table that a batch job has not yet processed."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyforge.session import configure
from tallyforge.sources.saved import SavedTable
from tallyforge.sources.tables import SCHEMAS


@contextmanager
def new_rows(
    spark: SparkSession, path: str, table: str, journal: str
) -> Iterator[DataFrame]:
    """Yield the rows of files at `path` that were added or modified since the last run recorded in `journal`.

    Files are marked as processed only if the `with` block succeeds, so the same rows are replayed after a failure.
    """
    processed_files = SavedTable(spark, journal)
    files = (
        configure(spark)
        .read.load(str(path), "binaryFile")
        .select("path", "length", "modificationTime")
    )
    paths = [str(path)]
    if processed_files.exists():
        files = files.subtract(processed_files.read())
        # Safe to collect: Spark's file listing for the table already holds these paths on the driver.
        paths = files.toArrow()["path"].to_pylist()
    yield spark.read.schema(SCHEMAS[table]).parquet(*paths)
    processed_files.append(files)
