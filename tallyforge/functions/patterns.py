r"""Regex helpers with consistent behavior across JVM versions.

`\b`, `\w`, `\s`, `\d` and case-insensitive matching are ASCII-only, and LF is the only line terminator.
"""

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import SparkSession

from tallyforge.functions.expressions import literal

# Before Java 19, \b treats every Unicode letter as a word character although \w does not.
_ASCII_BOUNDARY = r"(?:(?<!\w)(?=\w)|(?<=\w)(?!\w))"
# Before a literal word or an alternation of words, a negative lookbehind is sufficient and several times faster.
_WORD_AHEAD = re.compile(r"(?:\w|\((?:\?:)?\w+(?:\|\w+)*\))(?![?*{])", re.ASCII)


def _to_java_regex(pattern: str, any_case: bool) -> str:
    def translate_escape(escape: re.Match) -> str:
        if escape[0] != r"\b":
            return escape[0]
        return (
            r"(?<!\w)" if _WORD_AHEAD.match(pattern, escape.end()) else _ASCII_BOUNDARY
        )

    return ("(?di)" if any_case else "(?d)") + re.sub(r"\\.", translate_escape, pattern)


def regex(pattern: str, any_case: bool = False) -> str:
    """Render the pattern as a SQL literal for Spark's regexp functions."""
    return literal(_to_java_regex(pattern, any_case))


def matches(text: str, pattern: str, any_case: bool = False) -> str:
    """Check whether the pattern matches anywhere in the text."""
    return f"regexp_like({text}, {regex(pattern, any_case)})"


def full_match(text: str, pattern: str, any_case: bool = False) -> str:
    """Check whether the pattern matches the entire text."""
    return matches(text, rf"^(?:{pattern})\z", any_case)


def extract(text: str, pattern: str, group: int = 1, any_case: bool = False) -> str:
    """Extract a capture group from the first match; return '' if there is no match."""
    return f"regexp_extract({text}, {regex(pattern, any_case)}, {group})"


def extract_all(text: str, pattern: str, group: int = 0, any_case: bool = False) -> str:
    """Extract a capture group from every match."""
    return f"regexp_extract_all({text}, {regex(pattern, any_case)}, {group})"


def substitute(
    text: str, pattern: str, replacement: str, any_case: bool = False
) -> str:
    """Replace every match. The replacement can reference capture groups, e.g. `$1`."""
    return f"regexp_replace({text}, {regex(pattern, any_case)}, {literal(replacement)})"


def escape_regex(text: str) -> str:
    """Escape regex metacharacters so that the text is matched literally."""
    return re.escape(text)


def is_valid_pattern(pattern: str) -> bool:
    """Check that the pattern compiles on the JVM, so invalid patterns are caught before any task starts."""
    try:
        SparkSession.active()._jvm.java.util.regex.Pattern.compile(pattern)
    except (IllegalArgumentException, Py4JJavaError):
        return False
    return True
