"""Strictly typed JSON accessors for Spark's VARIANT type.

Logs come from many producers, so a field of the wrong type returns null instead of being coerced: the string "1"
is not an integer and 1 is not true. Parse once with `plans.sharing.with_columns_once`, then extract fields as needed.
"""

import uuid

from tallyforge.functions.expressions import literal

# Spark's JSON parser rejects documents containing a string longer than this.
MAX_STRING_CHARS = 20_000_000

# Randomized so that input data cannot spoof the sentinel.
_END_SENTINEL = uuid.uuid4().int >> 66


def parse(text: str) -> str:
    """Parse text as a VARIANT, returning null unless it is exactly one JSON value.

    Spark ignores anything after the first value. To detect trailing content, wrap the text in a JSON array with a
    sentinel appended and check that the sentinel is the second element.
    """
    parsed_array = f"try_parse_json(concat('[', {text}, ',{_END_SENTINEL}]'))"
    validated = f"if(try_variant_get(_list, '$[1]', 'BIGINT') = {_END_SENTINEL}, try_variant_get(_list, '$[0]'), NULL)"
    return f"transform(array({parsed_array}), _list -> {validated})[0]"


def field(value: str, path: str = "$") -> str:
    """Extract the VARIANT at a path; return SQL null only if it is missing."""
    return value if path == "$" else f"try_variant_get({value}, {literal(path)})"


def type_name(value: str, path: str = "$") -> str:
    """Return the Spark type name at a path, e.g. STRING, BIGINT, BOOLEAN, or VOID for JSON null."""
    return f"schema_of_variant({field(value, path)})"


def _cast(value: str, path: str, sql_type: str) -> str:
    return f"try_variant_get({value}, {literal(path)}, '{sql_type}')"


def _strict_cast(value: str, path: str, sql_type: str) -> str:
    return f"if({type_name(value, path)} = '{sql_type}', {_cast(value, path, sql_type)}, NULL)"


def string(value: str, path: str = "$") -> str:
    """Extract a JSON string."""
    return _strict_cast(value, path, "STRING")


def integer(value: str, path: str = "$") -> str:
    """Extract a JSON number written without a fractional part or exponent."""
    return _strict_cast(value, path, "BIGINT")


def boolean(value: str, path: str = "$") -> str:
    """Extract a JSON boolean."""
    return _strict_cast(value, path, "BOOLEAN")


def is_true(value: str, path: str = "$") -> str:
    """Check whether the value is JSON true. Never returns null."""
    return f"({boolean(value, path)} <=> true)"


def number(value: str, path: str = "$") -> str:
    """Extract any JSON number as a double."""
    is_number = f"substring_index({type_name(value, path)}, '(', 1) IN ('BIGINT', 'DOUBLE', 'DECIMAL')"
    return f"if({is_number}, {_cast(value, path, 'DOUBLE')}, NULL)"


def is_null(value: str, path: str = "$") -> str:
    """Check whether the value is missing or JSON null."""
    return f"({field(value, path)} IS NULL OR is_variant_null({field(value, path)}))"


def is_object(value: str, path: str = "$") -> str:
    """Check whether the value is a JSON object. Never returns null."""
    return f"({_cast(value, path, 'STRUCT<>')} IS NOT NULL)"


def array(value: str, path: str = "$") -> str:
    """Extract a JSON array as ARRAY<VARIANT>; return null for anything else."""
    return _cast(value, path, "ARRAY<VARIANT>")


def items(value: str, path: str = "$") -> str:
    """Extract a JSON array as ARRAY<VARIANT>; return an empty array for anything else."""
    return f"coalesce({array(value, path)}, array())"


def strings(value: str, path: str = "$", item_path: str = "$") -> str:
    """Extract the strings in a JSON array, or at `item_path` in each element, skipping non-string values."""
    return f"array_compact(transform({items(value, path)}, item -> {string('item', item_path)}))"


def members(value: str, path: str = "$") -> str:
    """Extract a JSON object as MAP<STRING, VARIANT>; return null for anything else."""
    return _cast(value, path, "MAP<STRING, VARIANT>")
