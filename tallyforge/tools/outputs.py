"""Truncate oversized tool results and profile result sizes and formats."""

from pyspark.sql import DataFrame

from tallyforge.functions import json
from tallyforge.functions.expressions import literal
from tallyforge.functions.patterns import extract, matches, regex
from tallyforge.functions.text import is_blank, lines
from tallyforge.plans.sharing import with_columns_once
from tallyforge.runs.messages import TOOL, parse_messages

MAX_PROFILED_BYTES = 5_000_000

_CONTROL_CHARACTER = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"
_BLANK_LINES = r"^(?:[^\S\n]*+\n)*+"
_FIRST_LINE = _BLANK_LINES + r"([^\r\n]*)"
_TAB = "\t"
_COLUMN_NAME = r"\w[\w.-]*+"
_JSON_START = r"^\s*[\[{]"
_XML_SHAPE = r"(?s)^\s*<.*>\s*\z"
_YAML_KEY = r"(?m)^[\w.-]++:(?= |\r?\n|\z)"
_CODE_LINE = r"(?m)^[^\S\n]*+(?:import|from[^\S\n]+\S+[^\S\n]+import|class|def|function)[^\S\n]+\w"


def truncate_oversized_outputs(
    events: DataFrame,
    max_chars: int = 30_000,
    head_chars: int = 8000,
    tail_chars: int = 3000,
) -> DataFrame:
    """Return the head and tail of each result longer than `max_chars`.

    Each part is trimmed to a line boundary if there is one in the half nearest the omitted text.
    """
    results = with_columns_once(
        parse_messages(events.where(f"octet_length(content) > {max_chars:d}"), TOOL),
        said="text",
    )
    excerpts = with_columns_once(
        results.where(f"length(said) > {max_chars:d}"),
        opening=f"left(said, {head_chars:d})",
        closing=f"right(said, {tail_chars:d})",
        from_end=rf"instr(reverse(substring(opening, {head_chars // 2 + 1})), '\n')",
    )
    return excerpts.selectExpr(
        "event_id",
        "tool",
        "bigint(length(said)) AS total_chars",
        f"left(opening, {head_chars:d} - greatest(from_end - 1, 0)) AS head",
        rf"substring(closing, instr(left(closing, {tail_chars // 2}), '\n') + 1) AS tail",
        "total_chars - length(head) - length(tail) AS omitted_chars",
    )


def _is_delimited_table(delimiter: str) -> str:
    """Build a SQL predicate that detects delimited tabular text.

    Requires a header of plain column names, with the same field count in at least five of the next ten non-blank rows.
    """
    rows = f"slice(filter({lines('said')}, line -> NOT {is_blank('line')}), 1, 11)"
    field_counts = f"transform({rows}, line -> size(split(line, {literal(delimiter)})))"
    header = rf"{_BLANK_LINES}{_COLUMN_NAME}(?:{delimiter}{_COLUMN_NAME})++\r?\n"
    return f"""{matches("said", header)}
        AND exists(array({field_counts}), widths -> size(widths) - size(array_remove(widths, widths[0])) > 5)"""


def profile_outputs(events: DataFrame) -> DataFrame:
    """Return each result's `kind` (unknown, json, xml, tsv, csv, yaml, code or text), size, and keys or column names."""
    looks_binary = f"20 * regexp_count(left(said, 1000), {regex(_CONTROL_CHARACTER)}) > length(left(said, 1000))"
    newline_count = r"octet_length(said) - octet_length(replace(said, '\n', ''))"
    kind = f"""CASE
        WHEN said = '' OR octet_length(said) > {MAX_PROFILED_BYTES} OR contains(said, chr(0))
            OR {looks_binary} THEN 'unknown'
        WHEN {matches("said", _JSON_START)} AND {json.parse("said")} IS NOT NULL THEN 'json'
        WHEN {matches("said", _XML_SHAPE)} THEN 'xml'
        WHEN {_is_delimited_table(_TAB)} THEN 'tsv'
        WHEN {_is_delimited_table(",")} THEN 'csv'
        WHEN regexp_count(said, {regex(_YAML_KEY)}) >= 3 THEN 'yaml'
        WHEN {matches("said", _CODE_LINE)} THEN 'code'
        ELSE 'text'
    END"""
    return with_columns_once(
        parse_messages(events, TOOL), said="text", kind=kind
    ).selectExpr(
        "event_id",
        "kind",
        "bigint(length(said)) AS char_count",
        rf"{newline_count} + bigint(right(said, 1) NOT IN ('', '\n')) AS line_count",
        f"""CASE
            WHEN kind = 'json' THEN sort_array(coalesce(map_keys({json.members(json.parse("said"))}), array()))
            WHEN kind IN ('tsv', 'csv') THEN split({extract("said", _FIRST_LINE)}, '[\\t,]')
            ELSE array()
        END AS field_names""",
    )
