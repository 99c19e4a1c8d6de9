"""Parse CSV stored in a file table. Each file has its own header, which Spark's CSV reader does not support.

All input goes through one parser. Files in storage, whatever their size, are first divided at record boundaries into
*splits*. Each split starts with a copy of the header and is parsed like a small file.
"""

import hashlib
import io
import re
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.expressions import literal, quoted
from tallyforge.functions.patterns import extract, extract_all
from tallyforge.operators.folds import expand_rows, fold_in_order
from tallyforge.plans.lineage import checkpoint
from tallyforge.plans.sharing import with_columns_once
from tallyforge.sources.files import TEXT
from tallyforge.sources.listing import open_file

SEPARATORS = {"comma": ",", "semicolon": ";", "tab": "\t"}
PIECE_BYTES = 8 << 20

_SNIFFED_BYTES = 1 << 16
_SUMMARY = "digest STRING, readings ARRAY<STRUCT<records: BIGINT, starts: ARRAY<BIGINT>, in_quotes: BOOLEAN>>"
# Only a quote at the start of a cell opens a quoted section; an unterminated one extends to the end of the file.
_QUOTED_BODY = r'(?:[^"]++|"")*+'
_QUOTED_CELL = rf'(?s)^"({_QUOTED_BODY})"?+(.*)'


def _cell_pattern(separator: str) -> str:
    return rf'(?:"{_QUOTED_BODY}"?+)?+(?:[^{separator}\r\n]++|\r(?!\n))*+'


def _record(separator: str) -> str:
    return f"{_cell_pattern(separator)}(?:{separator}{_cell_pattern(separator)})*+"


def _records(separator: str) -> str:
    return extract_all(TEXT, rf"\G(?:\r?\n)*+(?!\z)({_record(separator)})", 1)


def _split_cells(record: str, separator: str) -> str:
    unquoted = f"""replace({extract("cell", _QUOTED_CELL, 1)}, '""', '"') || {extract("cell", _QUOTED_CELL, 2)}"""
    raw_cells = extract_all(
        f"{literal(separator)} || {record}",
        rf"\G{separator}({_cell_pattern(separator)})",
        1,
    )
    return f"""if(contains({record}, '"'),
        transform({raw_cells}, cell -> if(startswith(cell, '"'), {unquoted}, cell)),
        split({record}, {literal(separator)}))"""


def parse_csv_records(
    files: DataFrame, keys: Sequence[str] = ("folder", "path")
) -> DataFrame:
    """Return one row per CSV record, with `keys`, `header`, `record_number`, `cells` and `ragged`.

    The header is record 0. Empty lines are skipped, and a record is ragged if its cell count differs from the header's.
    The separator is a comma, unless `files` has a `file_format` column that names one of the SEPARATORS.
    """

    def dispatch_by_format(build_expr) -> str:
        branches = (
            f"WHEN '{name}' THEN {build_expr(separator)}"
            for name, separator in SEPARATORS.items()
        )
        return (
            f"CASE file_format {' '.join(branches)} END"
            if "file_format" in files.columns
            else build_expr(",")
        )

    parsed = with_columns_once(
        files,
        records=dispatch_by_format(_records),
        header=dispatch_by_format(partial(_split_cells, "get(records, 0)")),
    )
    records = parsed.selectExpr(
        "* EXCEPT (records)", "posexplode(records) AS (record_number, record)"
    )
    return with_columns_once(
        records, cells=dispatch_by_format(partial(_split_cells, "record"))
    ).selectExpr(
        *keys,
        "header",
        "record_number",
        "cells",
        "size(cells) != size(header) AS ragged",
    )


def parse_csv_columns(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select `folder` and the named string columns of well-formed records. Empty cells and missing columns are null."""
    records = parse_csv_records(files).where("record_number > 0 AND NOT ragged")
    columns = (
        f"nullif(get(cells, int(array_position(header, {literal(n)})) - 1), '') AS {quoted(n)}"
        for n in names
    )
    return records.selectExpr("folder", *columns)


def detect_format(opening: bytes | None) -> str:
    """Infer which of the SEPARATORS a file uses from its first bytes.

    Choose the one with the highest share of records matching the header's column count. Break ties by most columns.
    """
    text = (opening or b"").decode("utf-8-sig", errors="replace")

    def score_format(name: str) -> tuple[float, int]:
        separator = SEPARATORS[name]
        records = filter(None, re.findall(_record(separator), text))
        widths = [
            len(re.findall(separator + _cell_pattern(separator), separator + record))
            for record in records
        ]
        return (
            (widths.count(widths[0]) / len(widths), widths[0])
            if widths and widths[0] > 1
            else (0, 0)
        )

    return max(SEPARATORS, key=score_format)


def files_as_splits(files: DataFrame, detect: bool = False) -> DataFrame:
    """Convert each row of a file table to a single split; see `read_splits`."""
    splits = files.selectExpr(
        "*", "sha2(content, 256) AS fingerprint", "0L AS records_before"
    )
    if not detect:
        return splits
    format_udf = F.arrow_udf(
        lambda samples: pa.array(map(detect_format, samples.to_pylist()), pa.string()),
        "STRING",
    )
    return splits.withColumn(
        "file_format", format_udf(F.substring("content", 1, _SNIFFED_BYTES))
    )


def read_splits(
    listed: DataFrame, detect: bool = False, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Read the CSV files from `list_files` into a file table with one row per split of about `piece_bytes`.

    Each row also has its file's `fingerprint`, the number of preceding data records (`records_before`) and, if `detect`
    is set, the `file_format`. Split boundaries are planned from small summaries of fixed byte ranges, so a file is both
    scanned and read in parallel. The fingerprint of a multi-range file is a hash of the range digests, so it depends on
    `piece_bytes`. An unreadable or non-text file produces one row with null content.
    """
    num_partitions = listed.sparkSession.sparkContext.defaultParallelism
    ranges = expand_rows(
        listed.selectExpr("path", "path AS file"),
        ["path"],
        partial(_plan_ranges, detect=detect, piece_bytes=piece_bytes),
        "file_format STRING, start BIGINT, stop BIGINT",
    )
    partitioned_ranges = ranges.repartition(num_partitions, "path", "start").selectExpr(
        "*", "struct(*) AS span"
    )
    summaries = expand_rows(
        partitioned_ranges, ranges.columns, lambda span: [_scan_range(**span)], _SUMMARY
    )
    split_plan = fold_in_order(
        summaries,
        ["path"],
        ["start"],
        _plan_splits,
        "fingerprint STRING, file_format STRING, header_bytes BIGINT, start BIGINT, records_before BIGINT, stop BIGINT",
    )
    partitioned_plan = checkpoint(split_plan).repartition(
        num_partitions, "path", "start"
    )
    keys = ["path", "fingerprint", "file_format", "records_before"]
    splits = expand_rows(
        partitioned_plan.selectExpr("*", "path AS file"),
        keys,
        _read_split,
        "content BINARY",
        batch_rows=4,
    )
    file_table = splits.selectExpr("'' AS folder", "string(NULL) AS link_target", "*")
    return file_table if detect else file_table.drop("file_format")


def _plan_ranges(path: str, detect: bool, piece_bytes: int) -> list[tuple]:
    try:
        with open_file(path) as file:
            file_format = (
                detect_format(file.read(_SNIFFED_BYTES)) if detect else "comma"
            )
            size = file.size()
    except (OSError, UnicodeError):
        return [(None, 0, 0)]
    return [
        (file_format, start, min(start + piece_bytes, size))
        for start in range(0, max(size, 1), piece_bytes)
    ]


def _scan_range(
    path: str, file_format: str | None, start: int, stop: int
) -> tuple[str | None, list[dict] | None]:
    """Summarize the lines that start within a byte range, or return nulls if they cannot be read as text."""
    if file_format is None:
        return None, None
    try:
        with open_file(path) as file:
            file.seek(max(start - 1, 0))
            reader = io.BufferedReader(file, 1 << 20)
            offset = start - 1 + len(reader.readline(stop - start + 1)) if start else 0
            return _summarize_range(reader, SEPARATORS[file_format], offset, stop)
    except (OSError, UnicodeError):
        return None, None


def _summarize_range(
    lines: io.BufferedReader, separator: str, offset: int, stop: int
) -> tuple[str, list[dict]]:
    """Return the digest of a range's lines and two speculative parses, starting outside and inside quotes.

    Each parse holds the number of `records` that start in the range, the byte offsets of the first two (`starts`),
    and the final quote state (`in_quotes`).
    """
    closed_cell = rf'(?:"{_QUOTED_BODY}"|(?!"))[^{separator}]*+'
    is_complete_record = re.compile(
        f"{closed_cell}(?:{separator}{closed_cell})*+".encode()
    ).fullmatch
    digest = hashlib.sha256()
    parses = [
        {"records": 0, "starts": [], "in_quotes": state} for state in (False, True)
    ]
    while offset < stop and (raw_line := lines.readline()):
        if "\0" in raw_line.decode():
            raise UnicodeError("a NUL is not text")
        line = raw_line if offset else raw_line.removeprefix(BOM_UTF8)
        for parse in parses:
            if not parse["in_quotes"] and line not in (b"\n", b"\r\n"):
                parse["records"] += 1
                if parse["records"] <= 2:
                    parse["starts"].append(offset)
            if b'"' in line:
                parse["in_quotes"] = not is_complete_record(
                    b'"' + line if parse["in_quotes"] else line
                )
        digest.update(raw_line)
        offset += len(raw_line)
    return digest.hexdigest(), parses


def _plan_splits(summaries: Iterator) -> list[tuple]:
    """Track the quote state across a file's range summaries, and split before the first record of each range."""
    digests = []
    record_starts = []
    boundaries = [(0, 0)]
    record_count = 0
    in_quotes = False
    for summary in summaries:
        if summary.digest is None:
            return [(None,) * 6]
        parse = summary.readings[in_quotes]
        if record_count > 1 and parse["starts"]:
            boundaries.append((parse["starts"][0], record_count - 1))
        digests.append(summary.digest)
        record_starts = [*record_starts, *parse["starts"]][:2]
        record_count = record_count + parse["records"]
        in_quotes = parse["in_quotes"]
        file_format, size = summary.file_format, summary.stop
    fingerprint = (
        hashlib.sha256("".join(digests).encode()).hexdigest()
        if len(digests) > 1
        else digests[0]
    )
    header_bytes = record_starts[1] if record_count > 1 else size
    stops = [*(start for start, _ in boundaries[1:]), size]
    return [
        (fingerprint, file_format, header_bytes, *boundary, stop)
        for boundary, stop in zip(boundaries, stops)
    ]


def _read_split(
    header_bytes: int | None, start: int | None, stop: int | None, path: str
) -> Iterator[tuple]:
    if header_bytes is None:
        yield (None,)
        return
    with open_file(path) as file:
        yield (
            (file.read_at(header_bytes, 0) if start else b"")
            + file.read_at(stop - start, start),
        )
