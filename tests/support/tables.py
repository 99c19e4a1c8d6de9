"""Helpers for reading Parquet tables as Python rows and writing small test datasets."""

from collections.abc import Iterable, Mapping
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyforge.sources.tables import SCHEMAS

ALL_SCHEMAS = SCHEMAS | {
    "orders": """o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE,
        o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING""",
    "lineitem": "l_orderkey BIGINT, l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE",
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey INT",
    "nation": "n_nationkey INT, n_name STRING",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, event_type STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


class Row(dict):
    """A row whose columns can be read as attributes."""

    __getattr__ = dict.__getitem__


class DataFolder:
    """A directory of Parquet tables: `data.runs` returns a list of rows, and `data.sql(...)` runs a DuckDB query."""

    # True if every query must return rows for this dataset, so comparisons cannot pass vacuously.
    has_every_case = False

    def __init__(self, path: Path):
        self.path = str(path)

    def __getattr__(self, table_name: str) -> list[Row]:
        if table_name not in ALL_SCHEMAS:
            raise AttributeError(table_name)
        setattr(
            self,
            table_name,
            [
                Row(row)
                for row in pq.read_table(
                    f"{self.path}/{table_name}.parquet"
                ).to_pylist()
            ],
        )
        return getattr(self, table_name)

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect()
        for file in Path(self.path).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection

    def sql(self, statement: str) -> pa.Table:
        return self._database.sql(statement).to_arrow_table()


def to_arrow(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Convert rows to an Arrow table using the named input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(ALL_SCHEMAS[table_name]))
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(to_arrow(table_name, rows))


def write_tables(path: Path, **tables: Iterable[Mapping]) -> DataFolder:
    path.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(to_arrow(table_name, rows), path / f"{table_name}.parquet")
    return DataFolder(path)


def write_tree(root: Path, files: Mapping[str, str | bytes]) -> Path:
    for relative_path, content in files.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return root


def read_exported_text(export_dir: Path) -> str:
    """Concatenate an export's part files in filename order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(export_dir.glob("part-*"))
    )
