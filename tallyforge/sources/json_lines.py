"""Parse JSON Lines files stored in a file table."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tallyforge.functions import json
from tallyforge.functions.expressions import first_matching_label
from tallyforge.functions.patterns import matches
from tallyforge.plans.sharing import with_columns_once
from tallyforge.sources.files import explode_lines

LINE_KEYS = ["folder", "path", "line_number"]


def parse_json_lines(
    files: DataFrame, fields: Mapping[str, Callable[[str, str], str]]
) -> DataFrame:
    """Parse each line into a row with its location, fields and `problem`, skipping blank lines and '#' comments.

    `fields` defines the schema by mapping names to extractors from `functions.json`, e.g. `{"success": json.boolean}`.
    `problem` is malformed, not_an_object, or null for a valid record.
    """
    lines = with_columns_once(
        explode_lines(files).where(matches("line", r"^\s*+[^#]")),
        record=json.parse("line"),
    )
    parse_error = first_matching_label(
        [
            ("record IS NULL", "malformed"),
            (f"NOT {json.is_object('record')}", "not_an_object"),
        ]
    )
    columns = (
        f"{extractor('record', f'$.{name}')} AS {name}"
        for name, extractor in fields.items()
    )
    return lines.selectExpr(*LINE_KEYS, *columns, f"{parse_error} AS problem")
