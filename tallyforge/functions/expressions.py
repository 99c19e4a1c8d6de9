"""Spark SQL expression builders. Parameter values must be interpolated through `literal` or `quoted`."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(value: object) -> str:
    """Render a Python scalar or list as a SQL literal."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value).lower()
        case float():
            return f"double('{value!r}')"
        case datetime():
            return f"TIMESTAMP '{value.isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case str():
            # Escape "${" to prevent Spark's variable substitution.
            return (
                "'"
                + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
                + "'"
            )
        case list() | tuple():
            return f"array({', '.join(map(literal, value))})"
    raise TypeError(f"no SQL literal for {value!r}")


def quoted(name: str) -> str:
    """Quote a column name, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns from SQL expressions, e.g. `df.groupBy("k").agg(*aliased_columns(rows="count(*)"))`."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR; return false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND; return true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def is_in(expression: str, values: Iterable[object]) -> str:
    """Build an IN predicate from Python values; return false if there are none."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def first_matching_label(
    cases: Iterable[tuple[str, object]], default: object = None
) -> str:
    """Return the label of the first true condition, or `default` if none match."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}" for condition, label in cases
    )
    return (
        f"CASE {branches} ELSE {literal(default)} END" if branches else literal(default)
    )


def all_matching_labels(cases: Iterable[tuple[str, str]]) -> str:
    """Return an array of the labels whose conditions are true, in input order."""
    label_exprs = ", ".join(
        f"if({condition}, {literal(label)}, NULL)" for condition, label in cases
    )
    return f"array_except(CAST(array({label_exprs}) AS ARRAY<STRING>), array(string(NULL)))"
