"""Export results as CSV, JSON or Markdown. Executors write the files, and existing paths are never overwritten."""

from collections.abc import Sequence
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructField, StructType

from tallyforge.functions.expressions import literal, quoted
from tallyforge.functions.patterns import substitute
from tallyforge.plans.actions import run_concurrently
from tallyforge.plans.lineage import checkpoint
from tallyforge.sources.storage import next_version_path


def _prepare_for_export(df: DataFrame, flatten: bool) -> DataFrame:
    """Hex-encode binary columns and, for flat formats, serialize nested columns as JSON."""

    def convert_field(field: StructField) -> str:
        name = quoted(field.name)
        if isinstance(field.dataType, BinaryType):
            return f"lower(hex({name})) AS {name}"
        is_nested = isinstance(field.dataType, ArrayType | MapType | StructType)
        return f"to_json({name}) AS {name}" if flatten and is_nested else name

    return df.selectExpr(*map(convert_field, df.schema))


def _write_csv(df: DataFrame, path: str) -> None:
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    _prepare_for_export(df, flatten=True).write.csv(
        path, header=True, escape='"', **whitespace_options
    )


def _write_json(df: DataFrame, path: str) -> None:
    timestamp_options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    _prepare_for_export(df, flatten=False).write.json(
        path, ignoreNullFields=False, **timestamp_options
    )


def _markdown_row(cells: Sequence[str]) -> str:
    escaped = (
        substitute(substitute(cell, r"[\\|]", r"\\$0"), r"\r?\n|\r", "<br>")
        for cell in cells
    )
    return f"'| ' || concat_ws(' | ', {', '.join(escaped)}) || ' |'"


def _write_markdown(df: DataFrame, path: str) -> None:
    """Write a Markdown table. The first part file holds the header, so the parts can be concatenated in name order."""
    header_rows = [
        _markdown_row([literal(name) for name in df.columns]),
        _markdown_row(["'---'"] * len(df.columns)),
    ]
    body_df = _prepare_for_export(df, flatten=True).selectExpr(
        _markdown_row([f"coalesce(string({quoted(name)}), '')" for name in df.columns])
    )
    header_df = df.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        f"explode(array({', '.join(header_rows)}))"
    )
    header_df.union(body_df).write.text(path)


_WRITERS = {".csv": _write_csv, ".json": _write_json, ".md": _write_markdown}


def validate_export_path(path: str) -> str:
    """Return the lowercase extension of an export path, raising ValueError unless it is .csv, .json or .md."""
    extension = PurePosixPath(path).suffix.lower()
    if extension not in _WRITERS:
        raise ValueError(
            f"cannot export to {path}: the path must end in one of {', '.join(_WRITERS)}"
        )
    return extension


def export(df: DataFrame, path: str) -> None:
    """Write `df` as part files in the new directory `path`, inferring the format from its extension."""
    _WRITERS[validate_export_path(path)](df, str(path))


def export_reports(df: DataFrame, output_dir: str, *names: str) -> DataFrame:
    """Checkpoint `df`, export a new version of each named report under `output_dir`, and return the checkpoint."""
    spark = df.sparkSession
    for name in names:
        validate_export_path(name)
    checkpointed = checkpoint(df)
    run_concurrently(
        spark,
        *(
            partial(export, checkpointed, next_version_path(spark, output_dir, name))
            for name in names
        ),
    )
    return checkpointed


def quarantine_invalid_rows(
    df: DataFrame, output_dir: str, keys: Sequence[str]
) -> DataFrame:
    """Export the `keys` and `problem` of invalid rows to `problems.json` under `output_dir`; return the valid rows."""
    checkpointed = checkpoint(df)
    invalid_rows = checkpointed.where("problem IS NOT NULL").selectExpr(
        *keys, "problem"
    )
    export(
        invalid_rows, next_version_path(df.sparkSession, output_dir, "problems.json")
    )
    return checkpointed.where("problem IS NULL").drop("problem")
