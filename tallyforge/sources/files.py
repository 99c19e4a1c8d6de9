"""File tables: one row per file with `folder`, `path`, `modified_at`, `link_target` and `content`.

Every file job uses this schema, whether the content comes from a stored table or from a filesystem.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions import text
from tallyforge.functions.expressions import literal, aliased_columns
from tallyforge.operators.folds import expand_rows
from tallyforge.plans.sharing import with_columns_once
from tallyforge.sources.listing import list_files, open_file
from tallyforge.sources.storage import StoragePath
from tallyforge.sources.tables import read_table

FILE_NAME = "substring_index(path, '/', -1)"
HAS_TEXT = "(link_target IS NULL AND is_valid_utf8(string(content)) AND NOT contains(content, X'00'))"
TEXT = f"if({HAS_TEXT}, string(if(startswith(content, X'EFBBBF'), substring(content, 4), content)), NULL)"


def read_stored_files(spark: SparkSession, data_dir: str, area: str) -> DataFrame:
    """Read the current version of the files in one area of the `stored_files` table."""
    files = read_table(spark, data_dir, "stored_files")
    return files.where(f"area = {literal(area)} AND version = 'current'").drop(
        "area", "version"
    )


def filter_by_file_name(files: DataFrame, file_name: str) -> DataFrame:
    """Return the files named `file_name`, in any directory."""
    return files.where(
        f"endswith(path, {literal(file_name)}) AND {FILE_NAME} = {literal(file_name)}"
    )


def with_text(files: DataFrame) -> DataFrame:
    """Add `text`: the content as UTF-8 without a BOM, or null for symlinks, invalid UTF-8 and content with a NUL."""
    return with_columns_once(files, text=TEXT)


def explode_lines(
    files: DataFrame, keys: Sequence[str] = ("folder", "path")
) -> DataFrame:
    """Explode each text file into one row (`keys`, `line_number`, `line`) per line."""
    exploded = files.selectExpr(
        *keys, f"posexplode({text.lines(TEXT)}) AS (index, line)"
    )
    return exploded.selectExpr(*keys, "index + 1 AS line_number", "line")


def join_lines(
    lines: DataFrame,
    order_by: str,
    line_expr: str,
    keys: Sequence[str] = ("folder", "path"),
) -> DataFrame:
    """Concatenate `line_expr`, sorted by `order_by`, into one file per `keys` group; the inverse of `explode_lines`.

    Each file becomes a single row, so the caller must bound the number of lines per file.
    """
    text_expr = rf"array_join(sort_array(collect_list(struct({order_by}, {line_expr} AS line))).line, '\n') || '\n'"
    columns = aliased_columns(
        modified_at="current_timestamp()",
        link_target="string(NULL)",
        content=f"binary({text_expr})",
    )
    return lines.groupBy(*keys).agg(*columns)


def read_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under `root`, including hidden and empty ones. Each top-level directory becomes a `folder`.

    Symlinks are followed. Where that matters, as in security scans, use `trees.scan_trees`.
    """
    prefix = StoragePath(spark, root).qualified().rstrip("/") + "/"
    relative_path = f"substring(path, {len(prefix) + 1})"
    return read_listed_files(list_files(spark, [root])).selectExpr(
        f"left({relative_path}, instr({relative_path}, '/') - 1) AS folder",
        f"substring({relative_path}, instr({relative_path}, '/') + 1) AS path",
        "* EXCEPT (folder, path)",
    )


def read_listed_files(listing: DataFrame) -> DataFrame:
    """Read the files from `list_files`, with full paths and `folder` set to ''. Unreadable files have null content."""
    contents = expand_rows(
        listing.selectExpr("*", "path AS file"),
        listing.columns,
        _read_content,
        "content BINARY",
        16,
    )
    return contents.selectExpr(
        "'' AS folder", "path", "modified_at", "string(NULL) AS link_target", "content"
    )


def _read_content(path: str) -> Iterator[tuple[bytes | None]]:
    try:
        with open_file(path) as file:
            yield (file.read(),)
    except OSError:
        yield (None,)
