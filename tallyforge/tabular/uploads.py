"""Ingest uploaded CSV files and workbooks as named, typed tables.

Millions of small uploads, each with its own schema, are stored in two large tables: a records table and a catalog
with one row per column. Schemas are inferred for all uploads at once, and typed views are built on demand.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from tallyforge.functions.expressions import (
    all_of,
    first_matching_label,
    literal,
    aliased_columns,
    is_in,
    quoted,
)
from tallyforge.functions.patterns import substitute, full_match
from tallyforge.functions.values import parse_iso_date_or_timestamp, parse_iso_date
from tallyforge.operators.folds import fold_in_order
from tallyforge.operators.joins import null_safe_join
from tallyforge.operators.reshape import union_all
from tallyforge.plans.actions import run_concurrently
from tallyforge.plans.sharing import share_exchange
from tallyforge.sources.delimited import (
    PIECE_BYTES,
    files_as_splits,
    parse_csv_records,
    read_splits,
)
from tallyforge.sources.files import FILE_NAME, HAS_TEXT, read_listed_files
from tallyforge.sources.listing import list_files
from tallyforge.sources.saved import SavedTable
from tallyforge.sources.storage import StoragePath
from tallyforge.sources.workbooks import parse_workbook_cells

SAMPLE_ROWS = 5

# A CSV column is inferred as the first of these types that matches all of its non-empty cells.
CELL_TYPES = {
    "bigint": full_match("cell", r"-?\d{1,18}"),
    "double": full_match("cell", r"-?\d+(?:\.\d+)?"),
    "date": f"{parse_iso_date('cell')} IS NOT NULL",
    "boolean": full_match("cell", "true|false", any_case=True),
}
DETECTED_CELL_TYPES = CELL_TYPES | {
    "timestamp": f"{parse_iso_date_or_timestamp('cell')} IS NOT NULL"
}

_IS_CSV = "endswith(lower(path), '.csv')"
_CSV_STEM = f"left({FILE_NAME}, length({FILE_NAME}) - 4)"
_FILE_VERSION_KEYS = ["folder", "path", "fingerprint"]
_SHEET_KEYS = ["folder", "path", "sheet"]
_IS_WORKBOOK = "endswith(lower(path), '.xlsx')"


def sanitize_identifier(name_expr: str) -> str:
    """Build a valid unquoted SQL identifier: replace invalid characters with '_' and prefix a leading digit with 't_'."""
    return substitute(
        substitute(name_expr, r"[^\p{L}\p{N}_]", "_"), r"^(?=\p{Nd})", "t_"
    )


def _assign_unique_names(tables: Iterator) -> Iterator[tuple]:
    used_names, last_suffix = set(), {}
    for *order_values, stem in tables:
        name = stem
        while name.lower() in used_names:
            last_suffix[stem.lower()] = last_suffix.get(stem.lower(), 0) + 1
            name = f"{stem}_{last_suffix[stem.lower()]}"
        used_names.add(name.lower())
        yield *order_values, name


def with_table_names(
    tables: DataFrame, name_expr: str, order_by: Sequence[str]
) -> DataFrame:
    """Add the sanitized `name_expr` as `table_name`, processing each folder sorted by the string columns `order_by`.

    Case-insensitive collisions are resolved with the first available suffix (_1, _2, ...). Names can only collide if
    they are equal once such suffixes are stripped, so only those names are assigned sequentially.
    """
    tables = share_exchange(tables)
    root_expr = substitute("lower(stem)", r"(?:_\d++)*+\z", "")
    stems = tables.selectExpr(
        "folder",
        *order_by,
        f"{sanitize_identifier(name_expr)} AS stem",
        f"{root_expr} AS root",
    )
    schema = ", ".join(f"{column} STRING" for column in [*order_by, "table_name"])
    names = fold_in_order(
        stems, ["folder", "root"], order_by, _assign_unique_names, schema
    )
    return null_safe_join(tables, names.drop("root"), ["folder", *order_by])


class Uploads(ABC):
    """Base class for ingesting one file format into records, catalog and problems tables under `output`.

    With `detect`, delimiters, timestamps and workbook dates are auto-detected, and the catalog also includes each
    file's `file_format` and the `earliest` and `latest` value of its date and timestamp columns. Reading a table with
    more than `max_columns` columns raises an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        detect: bool = False,
        max_columns: int = 16_384,
    ):
        self.spark = spark
        self.detect = detect
        self.max_columns = max_columns
        self._records = SavedTable(
            spark, f"{output}/{'detected_records' if detect else 'records'}"
        )
        self._catalog = SavedTable(spark, f"{output}/catalog")
        self._problems = SavedTable(spark, f"{output}/problems")

    def ingest(self, files: DataFrame) -> DataFrame:
        """Ingest a DataFrame of files and return the catalog: one row per column, with its type and counts."""
        return self._publish(*self._load(files))

    def ingest_paths(self, paths: Sequence[str]) -> DataFrame:
        """Ingest files and directories from storage, with `folder` set to ''. Missing paths are reported as problems."""
        missing_paths = [
            str(path) for path in paths if not StoragePath(self.spark, path).exists()
        ]
        missing_path_problems = self.spark.sql(
            f"SELECT explode(CAST({literal(missing_paths)} AS ARRAY<STRING>)) AS path, 'missing' problem"
        )
        listing = list_files(
            self.spark, [path for path in paths if str(path) not in missing_paths]
        )
        return self._publish(*self._load_listed(listing), missing_path_problems)

    def _publish(self, catalog: DataFrame, *problems: DataFrame) -> DataFrame:
        writes = lambda: self._catalog.replace(catalog), lambda: self._problems.replace(
            union_all(problems)
        )
        return run_concurrently(self.spark, *writes)[0].drop("fingerprint")

    def problems(self) -> DataFrame:
        """Return the inputs skipped by the last ingest, with the reason for each."""
        return self._problems.read()

    def table(self, folder: str, table_name: str) -> DataFrame:
        """Return an uploaded table with its inferred schema."""
        return self._typed(folder, table_name).drop("_record_number")

    def sample(self, folder: str, table_name: str) -> DataFrame:
        """Return the first five rows of an uploaded table."""
        return (
            self._typed(folder, table_name)
            .orderBy("_record_number")
            .limit(SAMPLE_ROWS)
            .drop("_record_number")
        )

    def register(self, folder: str, *table_names: str) -> None:
        """Register uploads as temporary views under their table names, for use with `spark.sql`."""
        for name in table_names:
            self.table(folder, name).createOrReplaceTempView(quoted(name))

    def _typed(self, folder: str, table_name: str) -> DataFrame:
        catalog_rows = self._catalog.read().where(
            f"folder = {literal(folder)} AND table_name = {literal(table_name)}"
        )
        columns = catalog_rows.orderBy("position").take(self.max_columns + 1)
        if (
            len({column.path for column in columns}) != 1
            or len(columns) > self.max_columns
        ):
            raise LookupError(
                f"{folder!r} has no single table {table_name!r} of up to {self.max_columns} columns"
            )

        def cast_column(column: Row) -> str:
            cell = f"nullif(try_element_at(cells, {column.position}), '')"
            return (
                parse_iso_date_or_timestamp(cell)
                if column.column_type == "timestamp"
                else f"CAST({cell} AS {column.column_type})"
            )

        casts = (
            f"{cast_column(column)} AS {quoted(column.column_name or f'column{column.position}')}"
            for column in columns
        )
        return self._rows_of(columns[0]).selectExpr(
            "record_number AS _record_number", *casts
        )

    @abstractmethod
    def _load(self, files: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Save the files' records and return the catalog and problems DataFrames."""

    @abstractmethod
    def _load_listed(self, listing: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Load the files in a `list_files` result, as `_load` does."""

    @abstractmethod
    def _rows_of(self, column: Row) -> DataFrame:
        """Return `record_number` and `cells` (indexed by position) for the table that a catalog row belongs to."""


class CsvUploads(Uploads):
    """Ingest each CSV file, of any size, as one table. A file is reparsed only when its content changes."""

    piece_bytes = PIECE_BYTES

    def ragged_records(self) -> DataFrame:
        """Return the records rejected because their field count differs from the header's."""
        current_versions = self._catalog.read().selectExpr(*_FILE_VERSION_KEYS)
        ragged = null_safe_join(
            self._records.read().where("ragged"),
            current_versions,
            _FILE_VERSION_KEYS,
            "semi",
        )
        return ragged.drop("fingerprint", "ragged")

    def _load(self, files: DataFrame) -> tuple[DataFrame, DataFrame]:
        return self._load_pieces(
            files_as_splits(files.where(_IS_CSV), self.detect),
            files.where(f"NOT {_IS_CSV}"),
        )

    def _load_listed(self, listing: DataFrame) -> tuple[DataFrame, DataFrame]:
        unsupported_files = listing.where(f"NOT {_IS_CSV}").selectExpr(
            "'' AS folder", "path"
        )
        return self._load_pieces(
            read_splits(listing.where(_IS_CSV), self.detect, self.piece_bytes),
            unsupported_files,
        )

    def _load_pieces(
        self, splits: DataFrame, unsupported_files: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        problem_expr = f"CASE WHEN length(content) = 0 THEN 'empty' WHEN {HAS_TEXT} THEN NULL ELSE 'unreadable' END"
        problems = splits.selectExpr(
            "folder", "path", f"{problem_expr} AS problem"
        ).where("problem IS NOT NULL")
        changed_splits = splits
        file_keys = (
            [*_FILE_VERSION_KEYS, "file_format"] if self.detect else _FILE_VERSION_KEYS
        )
        if has_cache := self._records.exists():
            loaded_versions = (
                self._records.read()
                .where("record_number = 0")
                .selectExpr(*_FILE_VERSION_KEYS)
            )
            changed_splits = null_safe_join(
                splits, loaded_versions, _FILE_VERSION_KEYS, "anti"
            )
        parsed = parse_csv_records(
            changed_splits, [*file_keys, "records_before"]
        ).where("record_number > 0 OR records_before = 0")
        numbered = parsed.selectExpr(
            *file_keys,
            "records_before + record_number AS record_number",
            "cells",
            "ragged",
        )
        records = self._records.append(numbered)
        if has_cache:
            records = null_safe_join(
                records,
                splits.selectExpr(*_FILE_VERSION_KEYS),
                _FILE_VERSION_KEYS,
                "semi",
            )
        return _describe_csv(records, file_keys), problems.union(
            unsupported_files.selectExpr("folder", "path", "'unsupported'")
        )

    def _rows_of(self, column: Row) -> DataFrame:
        file_filter = all_of(
            f"{key} = {literal(column[key])}" for key in _FILE_VERSION_KEYS
        )
        return self._records.read().where(
            f"{file_filter} AND record_number > 0 AND NOT ragged"
        )


class WorkbookUploads(Uploads):
    """Ingest each workbook sheet as one table."""

    def _load(self, files: DataFrame) -> tuple[DataFrame, DataFrame]:
        cells = self._records.replace(
            parse_workbook_cells(files.where(_IS_WORKBOOK), self.detect)
        )
        problems = cells.where("problem IS NOT NULL").selectExpr(
            *_SHEET_KEYS, "problem"
        )
        return _describe_sheets(cells.where("problem IS NULL"), self.detect), problems

    def _load_listed(self, listing: DataFrame) -> tuple[DataFrame, DataFrame]:
        return self._load(read_listed_files(listing.where(_IS_WORKBOOK)))

    def _rows_of(self, column: Row) -> DataFrame:
        sheet_filter = all_of(f"{key} = {literal(column[key])}" for key in _SHEET_KEYS)
        cells = self._records.read().where(f"{sheet_filter} AND record_number > 0")
        cells_by_position = aliased_columns(
            cells="map_from_entries(collect_list(struct(position, text)))"
        )
        return cells.groupBy("record_number").agg(*cells_by_position)


def ingest_with_detection(files: DataFrame, output: str) -> DataFrame:
    """Ingest all CSV files and workbooks, detecting formats from content and extension, and return a combined catalog.

    Read the typed tables with `CsvUploads` at `output/csv` and `WorkbookUploads` at `output/workbooks`.
    """
    spark = files.sparkSession
    csv_uploads = CsvUploads(spark, f"{output}/csv", True)
    workbook_uploads = WorkbookUploads(spark, f"{output}/workbooks", True)
    return union_all(
        run_concurrently(
            spark,
            lambda: csv_uploads.ingest(files),
            lambda: workbook_uploads.ingest(files),
        )
    )


def _time_range_aggregates(text: str, is_data: str) -> dict[str, str]:
    timestamp_expr = f"if({is_data}, {parse_iso_date_or_timestamp(text)}, NULL)"
    return {"earliest": f"min({timestamp_expr})", "latest": f"max({timestamp_expr})"}


def _null_unless_temporal(columns: Sequence[str]) -> list[str]:
    return [
        f"if(column_type IN ('date', 'timestamp'), {column}, NULL) AS {column}"
        for column in columns
    ]


def _describe_csv(records: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    # Ragged records are counted in one placeholder column at position 0.
    cells = records.selectExpr(
        *file_keys,
        "record_number > 0 AS is_data",
        "posexplode_outer(if(ragged, NULL, cells)) AS (index, cell)",
    )
    has_value = "is_data AND cell != ''"
    cell_types, time_range_aggs = (
        (DETECTED_CELL_TYPES, _time_range_aggregates("cell", has_value))
        if "file_format" in file_keys
        else (CELL_TYPES, {})
    )
    type_checks = (
        (f"bool_and(if({has_value}, {predicate}, NULL))", name)
        for name, predicate in cell_types.items()
    )
    aggregates = {
        "column_name": "nullif(max(if(is_data, NULL, cell)), '')",
        "column_type": first_matching_label(type_checks, "string"),
        "row_count": "count_if(is_data)",
        "non_null": f"count_if({has_value})",
        **time_range_aggs,
    }
    column_stats = cells.groupBy(
        *file_keys, *aliased_columns(position="coalesce(index + 1, 0)")
    ).agg(*aliased_columns(**aggregates))
    columns_expr = f"collect_list(struct(position, {', '.join(aggregates)}))"
    tables = column_stats.groupBy(*file_keys).agg(
        *aliased_columns(
            rejected="sum(if(position = 0, row_count, 0))", columns=columns_expr
        )
    )
    output_columns = [
        "position",
        "table_name",
        "column_name",
        "column_type",
        "row_count",
        "rejected",
        "non_null",
    ]
    return (
        with_table_names(tables, _CSV_STEM, ["path"])
        .selectExpr("*", "inline(columns)")
        .where("position > 0")
        .selectExpr(
            *file_keys, *output_columns, *_null_unless_temporal(time_range_aggs)
        )
    )


def _describe_sheets(cells: DataFrame, detect: bool) -> DataFrame:
    data_filter = "FILTER (WHERE record_number > 0)"
    time_range_aggs = (
        _time_range_aggregates("text", "record_number > 0") if detect else {}
    )
    kinds_by_type = {
        "double": ["double"],
        "boolean": ["boolean"],
        "date": ["date"],
        "timestamp": ["date", "timestamp"],
    }
    type_checks = (
        (f"bool_and({is_in('kind', allowed)}) {data_filter}", name)
        for name, allowed in kinds_by_type.items()
    )
    aggregates = {
        "column_name": "max(text) FILTER (WHERE record_number = 0)",
        "column_type": first_matching_label(type_checks, "string"),
        "non_null": f"count(*) {data_filter}",
        "number_sum": f"sum(if(kind = 'double', try_cast(text AS DOUBLE), NULL)) {data_filter}",
        "min_text": f"min(if(kind = 'string', text, NULL)) {data_filter}",
        **time_range_aggs,
    }
    column_stats = cells.groupBy(*_SHEET_KEYS, "position").agg(
        *aliased_columns(rows_opened=f"count_if(opens_row) {data_filter}", **aggregates)
    )
    columns_expr = f"collect_list(struct(position, {', '.join(aggregates)})) FILTER (WHERE column_name != '')"
    sheets = column_stats.groupBy(*_SHEET_KEYS).agg(
        *aliased_columns(row_count="sum(rows_opened)", columns=columns_expr)
    )
    output_columns = [
        "position",
        "table_name",
        "column_name",
        "column_type",
        "row_count",
        "non_null",
    ]
    detection_columns = (
        ["'workbook' AS file_format", *_null_unless_temporal(time_range_aggs)]
        if detect
        else []
    )
    return (
        with_table_names(sheets, "sheet", ["path", "sheet"])
        .selectExpr("*", "inline(columns)")
        .selectExpr(
            *_SHEET_KEYS,
            *output_columns,
            "if(column_type = 'double', number_sum, NULL) number_sum",
            "min_text",
            *detection_columns,
        )
    )
