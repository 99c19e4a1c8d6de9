"""Parse Excel workbooks (.xlsx) from a file table into one row per cell."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from functools import partial, reduce
from xml.etree import ElementTree

from pyspark.sql import DataFrame

from tallyforge.operators.folds import expand_rows

_CELL_SCHEMA = "sheet STRING, problem STRING, record_number INT, opens_row BOOLEAN, position INT, kind STRING, text STRING"
_NULL_CELL = (None,) * 5
_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    RuntimeError,
    OSError,
    EOFError,
)

# Built-in date formats for Western and East Asian locales, plus the date-time format (22).
_DATE_FORMAT_IDS = (14, 15, 16, 17, 27, 28, 29, 30, 31, 36, 50, 51, 52, 53, 54, 57, 58)
_BUILT_IN_FORMAT_CODES = {str(format_id): "d" for format_id in _DATE_FORMAT_IDS} | {
    "22": "d h"
}


def parse_workbook_cells(files: DataFrame, dates: bool = False) -> DataFrame:
    """Return the non-empty cells of every sheet: `sheet`, `record_number`, `position`, `kind` and `text`.

    A sheet's first row is record 0, `opens_row` marks a row's first non-empty cell, and `kind` is double, boolean or
    string. With `dates`, date-formatted numbers have kind date or timestamp and ISO 8601 text.
    An unreadable sheet or workbook produces a single row with the error message in `problem`.
    """
    parse = partial(_parse_workbook, dates=dates)
    return expand_rows(
        files.selectExpr("folder", "path", "content"),
        ["folder", "path"],
        parse,
        _CELL_SCHEMA,
    )


def _parse_workbook(content: bytes | None, dates: bool) -> Iterator[tuple]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        parts = _read_relationships(archive)
        shared_strings = [
            _extract_text(item)
            for part in parts.values()
            if "sharedStrings" in part
            for item in _read_xml(archive, part)
        ]
        workbook = _read_xml(archive, "xl/workbook.xml")
        styles = [
            _read_xml(archive, part)
            for part in parts.values()
            if dates and part.endswith("styles.xml")
        ]
        parse_number = _make_number_parser(workbook, *styles[:1])
    except _READ_ERRORS as error:
        yield None, f"unreadable workbook: {error}", *_NULL_CELL
        return
    for sheet in workbook.findall("{*}sheets/{*}sheet"):
        try:
            relationship_id = next(
                (value for key, value in sheet.items() if key.endswith("}id")), None
            )
            cells = list(
                _parse_sheet_cells(
                    _read_xml(archive, parts[relationship_id]),
                    shared_strings,
                    parse_number,
                )
            )
        except _READ_ERRORS as error:
            yield sheet.get("name"), f"unreadable sheet: {error}", *_NULL_CELL
        else:
            yield from ((sheet.get("name"), None, *cell) for cell in cells)


def _read_xml(archive: zipfile.ZipFile, part: str) -> ElementTree.Element:
    return ElementTree.fromstring(archive.read(part))


def _read_relationships(archive: zipfile.ZipFile) -> dict[str, str]:
    relationships = _read_xml(archive, "xl/_rels/workbook.xml.rels")
    return {
        r.get("Id"): posixpath.normpath(
            posixpath.join("/xl", r.get("Target", ""))
        ).lstrip("/")
        for r in relationships
    }


def _extract_text(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _make_number_parser(
    workbook: ElementTree.Element, styles: ElementTree.Element | None = None
) -> Callable:
    """Build a parser that maps a numeric cell's style ID and value to its `kind` and `text`."""
    format_chars_by_style = {}
    if styles is not None:
        custom_formats = {
            fmt.get("numFmtId"): fmt.get("formatCode", "")
            for fmt in styles.findall("{*}numFmts/{*}numFmt")
        }
        format_codes = [
            (_BUILT_IN_FORMAT_CODES | custom_formats).get(style.get("numFmtId"), "")
            for style in styles.findall("{*}cellXfs/{*}xf")
        ]
        format_chars_by_style = {
            str(i): set(re.sub(r'"[^"]*"|\[[^]]*]|[\\_*].', "", code).lower())
            for i, code in enumerate(format_codes)
        }
    uses_1904_epoch = any(
        properties.get("date1904") in ("1", "true")
        for properties in workbook.findall("{*}workbookPr")
    )

    def parse_number(style_id: str, value: str) -> tuple[str, str]:
        format_chars = format_chars_by_style.get(style_id, set())
        if (
            format_chars.isdisjoint("dy")
            or not 0 <= (serial := float(value)) < 2_957_000
        ):
            return "double", value
        # Excel's default date system incorrectly treats 1900 as a leap year.
        epoch = (
            datetime(1904, 1, 1)
            if uses_1904_epoch
            else datetime(1899, 12, 31 if serial < 60 else 30)
        )
        timestamp = epoch + timedelta(milliseconds=round(serial * 86_400_000))
        is_date_only = format_chars.isdisjoint("hs") and serial.is_integer()
        return (
            ("date", timestamp.date().isoformat())
            if is_date_only
            else ("timestamp", timestamp.isoformat())
        )

    return parse_number


def _parse_sheet_cells(
    sheet: ElementTree.Element, shared_strings: list[str], parse_number: Callable
) -> Iterator[tuple]:
    namespace = sheet.tag.removesuffix("worksheet")
    for record_number, row in enumerate(sheet.iter(f"{namespace}row")):
        for index, cell in enumerate(
            _parse_row_cells(row, namespace, shared_strings, parse_number)
        ):
            yield record_number, index == 0, *cell


def _parse_row_cells(
    row: ElementTree.Element,
    namespace: str,
    shared_strings: list[str],
    parse_number: Callable,
) -> Iterator[tuple]:
    position = 0
    for cell in row:
        column_letters = re.match("[A-Z]{0,3}", cell.get("r", ""))[0]
        position = (
            reduce(lambda acc, letter: acc * 26 + ord(letter) - 64, column_letters, 0)
            or position + 1
        )
        cell_type = cell.get("t", "n")
        value = cell.findtext(f"{namespace}v")
        inline_string = cell.find(f"{namespace}is")
        if inline_string is not None:
            yield position, "string", _extract_text(inline_string)
        elif value and cell_type == "s":
            yield position, "string", shared_strings[int(value)]
        elif value and cell_type == "n":
            yield position, *parse_number(cell.get("s", "0"), value)
        elif value:
            yield position, "boolean" if cell_type == "b" else "string", value
