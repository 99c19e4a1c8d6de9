"""Parse numbers, dates and timestamps from dirty text. Malformed input returns null instead of raising an error."""

from tallyforge.functions.patterns import substitute, full_match

# 2024-03-09 (with an optional time), 20240309, 2024/03/09, 2024.03.09 and 2024年03月09日.
_DATE_PATTERN = (
    r"(?!0000)\d{4}(?:-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    r"|\d{4}|/\d\d/\d\d|\.\d\d\.\d\d|年\d\d月\d\d日)"
)
_ISO_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIME = _ISO_DAY + r"T\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_EPOCH_SECONDS = r"\d{10}(?:\.\d+)?"
_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"-?\d+(?:\.\d+)?"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def parse_integer(text: str) -> str:
    """Parse digits with an optional sign as a 32-bit integer; '3.5' and ' 12' return null."""
    return f"if({full_match(text, _INTEGER_PATTERN)}, try_cast({text} AS INT), NULL)"


def parse_decimal(text: str) -> str:
    """Parse digits with an optional minus sign and fractional part as a double."""
    return f"if({full_match(text, _DECIMAL_PATTERN)}, try_cast({text} AS DOUBLE), NULL)"


def parse_iso_date(text: str) -> str:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return f"if({full_match(text, _ISO_DAY)}, try_cast({text} AS DATE), NULL)"


def parse_date(text: str) -> str:
    """Parse a valid calendar date in any of the patent vendors' export formats."""
    iso_date = substitute(text, r"^(\d{4})\D?(\d\d)\D?(\d\d).*", "$1-$2-$3")
    return f"if({full_match(text, _DATE_PATTERN)}, try_cast({iso_date} AS DATE), NULL)"


def parse_timestamp(text: str) -> str:
    """Parse an ISO timestamp (UTC unless it has an offset) or 10-digit epoch seconds."""
    return f"""CASE
        WHEN {full_match(text, _ISO_TIME + _ZONE)} THEN try_cast({text} AS TIMESTAMP)
        WHEN {full_match(text, _ISO_TIME)} THEN try_cast({text} || 'Z' AS TIMESTAMP)
        WHEN {full_match(text, _EPOCH_SECONDS)} THEN timestamp_seconds(try_cast(left({text}, 17) AS DECIMAL(16, 6)))
    END"""


def parse_iso_date_or_timestamp(text: str) -> str:
    """Parse an ISO date as midnight UTC, or an ISO timestamp with either 'T' or a space as the separator."""
    normalized = f"if(length({text}) = 10, {text} || 'T00:00:00', overlay({text} PLACING 'T' FROM 11))"
    return f"if({full_match(text, _ISO_DAY + '(?:[ T].+)?')}, {parse_timestamp(normalized)}, NULL)"


def to_local_time(timestamp: str, offset_minutes: int = 0) -> str:
    """Convert a timestamp to TIMESTAMP_NTZ at the given UTC offset, regardless of the session time zone."""
    micros = f"unix_micros({timestamp}) + {offset_minutes * 60 * MICROS_PER_SECOND:d}"
    return f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01')"


def format_iso_timestamp(timestamp: str) -> str:
    """Format a timestamp as an ISO UTC string that round-trips through `parse_timestamp`."""
    return f"replace(string({to_local_time(timestamp)}), ' ', 'T') || 'Z'"


def micros_between(start: str, end: str) -> str:
    """Return the number of microseconds from `start` to `end`."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def round_for_comparison(number: str) -> str:
    """Round to nine decimal places so that floating-point summation order does not affect comparisons."""
    return f"round({number}, 9)"
