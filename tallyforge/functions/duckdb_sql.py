"""DuckDB SQL fragments shared by the `duckdb_sql` modules, which define independent reference queries for tests."""

_WHITE_SPACE = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def trim(text: str) -> str:
    """Strip leading and trailing ASCII whitespace."""
    return f"trim({text}, {_WHITE_SPACE})"


def non_blank(text: str) -> str:
    """Trim the text, returning null if the result is empty."""
    return f"nullif({trim(text)}, '')"


def split_entries(text: str, delimiter: str) -> str:
    """Split a delimited string into trimmed, non-empty entries."""
    return f"[{trim('e')} FOR e IN string_split(coalesce({text}, ''), '{delimiter}') IF {trim('e')} <> '']"


def parse_integer(text: str) -> str:
    """Parse digits with an optional sign as an integer; return null if invalid."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS INTEGER) END"


def parse_date(text: str) -> str:
    """Parse a date in any supported vendor format; return null if invalid."""
    date_pattern = r"\d{4}(-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?|\d{4}|/\d\d/\d\d|\.\d\d\.\d\d|年\d\d月\d\d日)"
    digits = rf"left(regexp_replace({text}, '\D', '', 'g'), 8)"
    return f"""CASE WHEN regexp_full_match({text}, '{date_pattern}') AND {text} NOT LIKE '0000%'
        THEN try_strptime({digits}, '%Y%m%d')::DATE END"""
