"""Brute-force reference implementations of the CSV and XLSX upload jobs, using the standard library."""

import io
import re
import zipfile
from collections import defaultdict
from statistics import fmean
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.brute_force.reading import (
    read_csv_records,
    read_csv_dicts,
    files,
    group_by,
    parse_date,
)

NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
TYPE_VALIDATORS = {
    "bigint": lambda cell: re.fullmatch("-?[0-9]{1,18}", cell),
    "double": lambda cell: re.fullmatch(NUMBER_PATTERN, cell),
    "date": lambda cell: parse_date(cell, ["%Y-%m-%d"]),
    "boolean": lambda cell: cell.lower() in ("true", "false"),
}


def upload_ingest(data):
    used_names = set()
    for file in files(data, "upload"):
        if not file.path.lower().endswith(".csv") or not read_csv_records(file):
            continue
        header, *records = read_csv_records(file)
        valid_records = [record for record in records if len(record) == len(header)]
        stem = re.sub(r"^(?=\d)", "t_", re.sub(r"\W", "_", file.name[:-4]))
        candidate_names = (
            f"{stem}_{suffix}" if suffix else stem
            for suffix in range(len(used_names) + 1)
        )
        table_name = next(
            name
            for name in candidate_names
            if (file.folder, name.lower()) not in used_names
        )
        used_names.add((file.folder, table_name.lower()))
        for index, column in enumerate(cell or None for cell in header):
            cells = [record[index] for record in valid_records if record[index]]
            data_type = next(
                (
                    data_type
                    for data_type, validator in TYPE_VALIDATORS.items()
                    if cells and all(map(validator, cells))
                ),
                "string",
            )
            yield file.folder, file.path, index + 1, table_name, column, data_type, len(
                valid_records
            ), len(records) - len(valid_records), len(cells)


def _extract_text(element, tag):
    return "".join(
        node.data
        for descendant in element.getElementsByTagName(tag)
        for node in descendant.childNodes
    )


def _read_cell_values(row, shared_strings):
    for cell in row.getElementsByTagName("c"):
        column_letters = cell.getAttribute("r").rstrip("0123456789")
        position = sum(
            (ord(letter) - 64) * 26**power
            for power, letter in enumerate(reversed(column_letters))
        )
        parsers = {
            "s": lambda v: shared_strings[int(v)],
            "b": lambda v: v == "1",
            "": float,
            "n": float,
        }
        if cell.getAttribute("t") == "inlineStr":
            yield position, _extract_text(cell, "t")
        elif value := _extract_text(cell, "v"):
            yield position, parsers.get(cell.getAttribute("t"), str)(value)


def workbook_ingest(data):
    for file in files(data, "upload"):
        if not file.path.lower().endswith(".xlsx") or not zipfile.is_zipfile(
            io.BytesIO(file.content)
        ):
            continue
        archive = zipfile.ZipFile(io.BytesIO(file.content))

        def read_elements(part, tag, archive=archive):
            try:
                return minidom.parseString(
                    archive.read(f"xl/{part.removeprefix('/xl/')}")
                ).getElementsByTagName(tag)
            except (KeyError, ExpatError):
                return []

        shared_strings = [
            _extract_text(item, "t")
            for item in read_elements("sharedStrings.xml", "si")
        ]
        part_paths = {
            r.getAttribute("Id"): r.getAttribute("Target")
            for r in read_elements("_rels/workbook.xml.rels", "Relationship")
        }
        for sheet in read_elements("workbook.xml", "sheet"):
            header, *rows = [
                dict(_read_cell_values(row, shared_strings))
                for row in read_elements(part_paths[sheet.getAttribute("r:id")], "row")
            ] or [{}]
            for position, column in header.items():
                values = [row[position] for row in rows if position in row]
                data_type = {(float,): "double", (bool,): "boolean"}.get(
                    tuple(set(map(type, values))), "string"
                )
                min_string = min(
                    (value for value in values if isinstance(value, str)), default=None
                )
                stats = (
                    sum(map(bool, rows)),
                    len(values),
                    sum(values) if data_type == "double" else None,
                )
                if column != "":
                    yield file.folder, file.path, sheet.getAttribute(
                        "name"
                    ), position, column, data_type, *stats, min_string


def upload_query_export(data):
    account_rows = [
        (file.folder, row)
        for file in files(data, "upload", "accounts.csv")
        for row in read_csv_dicts(file)
    ]
    accounts_by_key = group_by(
        account_rows, lambda pair: (pair[0], pair[1].get("account_id"))
    )
    groups = defaultdict(list)
    for file in files(data, "upload", "ledger.csv"):
        for row in read_csv_dicts(file):
            key = (file.folder, row.get("account_id"))
            booked_on = parse_date(row.get("booked_on"), ["%Y-%m-%d"])
            for _, account in accounts_by_key[key] if booked_on and key[1] else []:
                groups[
                    booked_on.replace(day=1),
                    account.get("segment"),
                    row.get("category"),
                ].append((key, row.get("amount")))
    for key, entries in groups.items():
        amounts = [
            float(amount)
            for _, amount in entries
            if re.fullmatch(NUMBER_PATTERN, amount or "")
        ]
        aggregates = [
            agg_func(amounts) if amounts else None
            for agg_func in (sum, fmean, min, max)
        ]
        yield *key, len(entries), len({account for account, _ in entries}), *aggregates
