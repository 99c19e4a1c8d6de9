"""Run ad hoc SQL over tables or uploaded files."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions.expressions import quoted
from tallyforge.sources.delimited import parse_csv_columns
from tallyforge.sources.exports import validate_export_path, export
from tallyforge.sources.files import filter_by_file_name
from tallyforge.tabular.uploads import CsvUploads, WorkbookUploads

log = logging.getLogger(__name__)

MAX_TABLES = 1000

# With both enabled, "unit price" is parsed as an identifier, as in standard SQL, rather than a string literal.
_ANSI_QUOTING_SETTINGS = (
    "spark.sql.ansi.enabled",
    "spark.sql.ansi.doubleQuotedIdentifiers",
)


class QueryError(ValueError):
    """The SQL has a syntax error or an unresolved reference. The message lists the available tables and columns."""


def run_sql(
    spark: SparkSession, tables: Mapping[str, DataFrame], sql: str
) -> DataFrame:
    """Plan a SQL query over `tables`, registering them as temporary views only while it is analyzed."""
    original_settings = {
        setting: spark.conf.get(setting) for setting in _ANSI_QUOTING_SETTINGS
    }
    try:
        for name, table in tables.items():
            table.createOrReplaceTempView(quoted(name))
        for setting in _ANSI_QUOTING_SETTINGS:
            spark.conf.set(setting, "true")
        return spark.sql(sql)
    except AnalysisException as error:
        available_tables = "".join(
            f"\n  {name}: {', '.join(table.columns)}" for name, table in tables.items()
        )
        raise QueryError(
            f"{error.getMessage()}\nAvailable tables:{available_tables}"
        ) from error
    finally:
        for setting, value in original_settings.items():
            spark.conf.set(setting, value)
        for name in tables:
            spark.catalog.dropTempView(name)


def pooled_uploads(
    files: DataFrame, columns_by_table: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Combine NAME.csv from every folder into one table per name, with `folder` and the listed string columns."""
    return {
        name: parse_csv_columns(filter_by_file_name(files, f"{name}.csv"), columns)
        for name, columns in columns_by_table.items()
    }


def load_file_tables(
    spark: SparkSession,
    paths: Sequence[str],
    cache_dir: str,
    detect: bool = True,
    max_tables: int = MAX_TABLES,
) -> dict[str, DataFrame]:
    """Load every CSV file and worksheet under `paths` as a typed table. Table names are unique, ignoring case.

    Unchanged CSV files are reused from `cache_dir`. Inputs that cannot be loaded are counted in a warning and listed
    in the cache's `problems` tables. Raises ValueError if there are more than `max_tables` tables.
    """
    tables = {}
    for uploads_cls, uploads_dir in (
        (CsvUploads, f"{cache_dir}/csv"),
        (WorkbookUploads, f"{cache_dir}/workbooks"),
    ):
        uploads = uploads_cls(spark, uploads_dir, detect)
        table_names = (
            uploads.ingest_paths(paths)
            .select("table_name")
            .distinct()
            .take(max_tables + 1)
        )
        if len(tables) + len(table_names) > max_tables:
            raise ValueError(
                f"over {max_tables} tables; pool files of one layout with pooled_uploads instead"
            )
        skipped = uploads.problems().where(
            "NOT (problem = 'unsupported' AND endswith(lower(path), '.xlsx'))"
        )
        skipped_count, example = skipped.selectExpr(
            "count(*)", "min(path || ' (' || problem || ')')"
        ).first()
        if skipped_count:
            log.warning(
                "skipped %d, such as %s; all are listed in %s/problems",
                skipped_count,
                example,
                uploads_dir,
            )
        for (name,) in sorted(table_names):
            table = uploads.table("", name)
            while name.lower() in map(str.lower, tables):
                name += "_"
            tables[name] = table
    return tables


def query_files(
    spark: SparkSession,
    paths: Sequence[str],
    sql: str,
    cache_dir: str,
    export_path: str | None = None,
    **options,
) -> DataFrame:
    """Run SQL over the files under `paths` and optionally export the result. `options` go to `load_file_tables`."""
    if export_path:
        validate_export_path(export_path)
    result = run_sql(spark, load_file_tables(spark, paths, cache_dir, **options), sql)
    if export_path:
        export(result, export_path)
    return result
