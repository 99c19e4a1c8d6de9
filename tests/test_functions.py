"""Edge-case tests for scalar SQL expressions."""

import re
import sys
import unicodedata
from datetime import UTC, date, datetime

import pytest

from tallyforge.functions import json, paths, patterns, text, values
from tallyforge.functions.expressions import (
    all_matching_labels,
    first_matching_label,
    literal,
    is_in,
    quoted,
)
from tests.brute_force import reading
from tests.odd_rows.values import BAD_DATES, BAD_TIMESTAMPS, BLANKS, TIMESTAMPS
from tests.support.compare import to_tuples


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a SQL expression on each input string, exposed as column `x`."""

    def evaluate_expression(expression, texts):
        df = spark.createDataFrame(enumerate(texts), "n INT, x STRING").selectExpr(
            "n", expression
        )
        return [value for _, value in sorted(to_tuples(df))]

    return evaluate_expression


def test_literals_round_trip_quotes_escapes_and_variable_syntax(spark):
    edge_cases = [
        "it's",
        "\\'; DROP",
        "${env:HOME}",
        "\\u0041 \\n \\%",
        "😀\n\0",
        1.5,
        -3,
        True,
        ["a", "b"],
        date(1, 1, 1),
    ]
    edge_cases.append(datetime(2026, 4, 1, 0, 0, 0, 5, UTC))
    (row,) = to_tuples(
        spark.range(1).selectExpr(
            *(f"{literal(v)} AS {quoted(f'a`.{n}')}" for n, v in enumerate(edge_cases))
        )
    )
    assert list(row) == edge_cases


def test_empty_lists_produce_valid_expressions(spark):
    assert to_tuples(
        spark.range(1).selectExpr(
            is_in("id", []), first_matching_label([], "none"), all_matching_labels([])
        )
    ) == [(False, "none", [])]


@pytest.mark.parametrize(
    "pattern", [r"\bab\b", r"\b(ab|b)", r"\ba?-", r"\b(ab)*-", r"-\b", r"\\b", r"^a.b$"]
)
def test_patterns_follow_python_ascii_regex_semantics(evaluate, pattern):
    texts = [
        "ab",
        "中ab中",
        "cab",
        "é-",
        "c-",
        "-é",
        "-c",
        "\\b",
        "a\rb",
        "a b",
        "a\nb",
        "a-b\r",
    ]
    assert evaluate(patterns.matches("x", pattern), texts) == [
        bool(re.search(pattern, t, re.ASCII)) for t in texts
    ]


def test_parse_integer(evaluate):
    texts = [
        "007",
        "+5",
        "-2147483648",
        "2147483648",
        "3.5",
        " 12",
        "12\n",
        "١",
        "",
        None,
    ]
    assert evaluate(values.parse_integer("x"), texts) == [7, 5, -(2**31)] + [None] * 7


def test_parse_date_and_timestamp(evaluate):
    dates = [
        "2024-02-29",
        "20240229",
        "2024/02/29",
        "2024.02.29",
        "2024年02月29日",
        "2024-02-29 10:00:00",
    ]
    assert (
        evaluate(values.parse_date("x"), dates + BAD_DATES + BLANKS)
        == [date(2024, 2, 29)] * 6 + [None] * 12
    )
    assert evaluate(values.parse_timestamp("x"), TIMESTAMPS + BAD_TIMESTAMPS) == list(
        map(reading.read_time, TIMESTAMPS + BAD_TIMESTAMPS)
    )


def test_split_lines_and_entries(evaluate):
    texts = [
        "",
        "\n",
        "a",
        "a\n",
        "a\r\n\r\nb",
        "a\rb\r\r\n",
        "a\n\n",
        " a ;; b\tc\v; ",
    ]
    assert evaluate(text.lines("x"), texts) == list(map(reading.lines, texts))
    assert evaluate(text.split_entries("x", ";"), texts) == [
        reading.split_and_trim(t, ";") for t in texts
    ]


def test_utf8_prefix_never_splits_a_character(evaluate):
    texts = ["x" * n + "é中😀�z" for n in range(14)]
    assert evaluate(text.utf8_prefix("x", 13), texts) == [
        t.encode()[:13].decode(errors="ignore") for t in texts
    ]


def test_casefold_key_agrees_with_python_casefold_for_all_cased_characters(evaluate):
    cased_chars = [
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.category(c) != "Cs" and c.lower() != c.upper()
    ]
    texts = sorted({*cased_chars, *map(str.casefold, cased_chars)})
    keys = evaluate(text.casefold_key("x"), texts)
    casefolded = list(map(str.casefold, texts))
    assert len(set(keys)) == len(set(casefolded)) == len(set(zip(keys, casefolded)))


def test_json_fields_are_not_coerced(evaluate):
    documents = [
        f'{{"a": {value}}}' for value in ("1", "1.0", '"1"', "true", "null")
    ] + [
        "{}",
        '{"a": 1} x',
        '{"a": 1}}',
    ]
    nulls = [None] * 4
    assert evaluate(json.integer(json.parse("x"), "$.a"), documents) == [
        1,
        None,
        None,
        None,
        *nulls,
    ]
    assert evaluate(json.number(json.parse("x"), "$.a"), documents) == [
        1,
        1,
        None,
        None,
        *nulls,
    ]
    assert evaluate(json.string(json.parse("x"), "$.a"), documents) == [
        None,
        None,
        "1",
        None,
        *nulls,
    ]
    assert evaluate(json.boolean(json.parse("x"), "$.a"), documents) == [
        None,
        None,
        None,
        True,
        *nulls,
    ]


def test_json_parse_requires_exactly_one_value(evaluate):
    suffixes = [
        "",
        " ",
        ',"k":1',
        ',"v":{}',
        "}}]]",
        "}]]",
        "]",
        ",1",
        ",1]",
        ',"',
        " 1",
        ",",
    ]
    texts = [
        value + suffix
        for value in ('{"a":1}', "[1]", "1", '"x"', "[", "", '{"a":')
        for suffix in suffixes
    ]
    assert evaluate(f"{json.parse('x')} IS NOT NULL", texts) == [
        reading.load(text) is not None for text in texts
    ]


@pytest.mark.parametrize(
    ("glob", "expected"),
    [
        ("*.py", ["a.py"]),
        ("**/*.{py,md}", ["a.py", "src/b.md", "src/x/c.py"]),
        ("src/**", ["src/b.md", "src/x/c.py"]),
        ("**/[!a-b].??", ["src/x/c.py"]),
        ("a+(1)", ["a+(1)"]),
    ],
)
def test_matches_glob(evaluate, glob, expected):
    names = ["a.py", "axpy", "src/b.md", "src/x/c.py", "a+(1)"]
    assert [
        name
        for name, is_match in zip(names, evaluate(paths.matches_glob("x", glob), names))
        if is_match
    ] == expected
