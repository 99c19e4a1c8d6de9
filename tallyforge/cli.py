"""Run a named query on a directory of NAME.parquet tables, or run a job on raw files and directories."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pkgutil import resolve_name
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tallyforge.catalog import get_all_queries
from tallyforge.packages.review import review_packages
from tallyforge.plans.lineage import scratch_folder
from tallyforge.session import create_session
from tallyforge.sources.exports import validate_export_path, export
from tallyforge.sources.trees import scan_trees
from tallyforge.tabular.analyst import MAX_TABLES, QueryError, query_files
from tallyforge.workspaces.changes import report_changes, snapshot_trees


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _argparse_kwargs(annotation: object) -> dict:
    """Return the `add_argument` keyword arguments for a query parameter's type annotation."""
    if isinstance(annotation, UnionType):
        (annotation,) = (
            member for member in get_args(annotation) if member is not NoneType
        )
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) in (list, Sequence):
        return {"nargs": "*"}
    if get_origin(annotation) is Callable:
        return {"type": resolve_name, "metavar": "MODULE:FUNCTION"}
    return {
        "type": {date: date.fromisoformat, datetime: _instant}.get(
            annotation, annotation
        )
    }


def sql(
    spark: SparkSession,
    statement: str,
    files: Sequence[str],
    cache: str | None = None,
    detect: bool = True,
    max_tables: int = MAX_TABLES,
) -> DataFrame:
    """Run SQL on CSV files, workbooks or directories of them; each file or sheet becomes a table named after it."""
    cache = cache or scratch_folder(spark, "uploads")
    return query_files(
        spark, files, statement, cache, detect=detect, max_tables=max_tables
    )


def compare_folders(
    spark: SparkSession, before: str, after: str, output: str | None = None
) -> DataFrame:
    """Report the files that differ between two mounted directories, with line counts and diffs."""
    return report_changes(
        snapshot_trees(spark, before, after), output or scratch_folder(spark, "changes")
    )


def review_folders(
    spark: SparkSession, packages: Sequence[str], output: str | None = None
) -> DataFrame:
    """Review the skill packages in the given mounted directories."""
    files = scan_trees(spark, {package: package for package in packages})
    return review_packages(files, output or scratch_folder(spark, "reviews"))


def _build_parser(commands: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyforge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in commands.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for param in list(inspect.signature(function).parameters.values())[1:]:
            if param.default is param.empty:
                subparser.add_argument(param.name, **_argparse_kwargs(param.annotation))
            else:
                flag = "--" + param.name.replace("_", "-")
                help_text = None if param.default is None else "default: %(default).60s"
                subparser.add_argument(
                    flag,
                    default=param.default,
                    help=help_text,
                    **_argparse_kwargs(param.annotation)
                )
        subparser.add_argument(
            "--export",
            metavar="PATH",
            help="write the result to a new .csv, .json or .md folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print if not exporting",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, commands: dict[str, Callable] | None = None
) -> None:
    """Run a command. Its function parameters become CLI arguments, such as `--output` for jobs that save tables."""
    commands = (
        commands
        or {job.__name__: job for job in (sql, compare_folders, review_folders)}
        | get_all_queries()
    )
    options = vars(_build_parser(commands).parse_args(argv))
    command = commands[options.pop("command")]
    export_path = options.pop("export")
    num_rows = options.pop("show")
    if export_path:
        validate_export_path(export_path)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyforge").setLevel(logging.INFO)
    try:
        result = command(SparkSession.getActiveSession() or create_session(), **options)
    except QueryError as error:
        raise SystemExit(str(error)) from None
    if export_path:
        export(result, export_path)
    else:
        result.show(num_rows, truncate=60)
