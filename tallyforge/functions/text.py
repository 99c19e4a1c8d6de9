"""SQL expressions for text processing. Whitespace is ASCII-only, and lengths are measured in code points."""

import re
from collections.abc import Iterable

from tallyforge.functions.expressions import any_of, literal
from tallyforge.functions.patterns import extract_all, substitute

_WHITE_SPACE = literal(" \t\n\v\f\r")

# Han, kana and Hangul, which use about twice as many tokens as other characters.
_CJK_PATTERN = r"[\u4E00-\u9FFF\u3040-\u30FF\uAC00-\uD7A3]+"


def trim(text: str) -> str:
    """Strip leading and trailing ASCII whitespace; Spark's built-in `trim` strips only spaces."""
    return f"btrim({text}, {_WHITE_SPACE})"


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or whitespace-only."""
    return f"coalesce(trim(LEADING {_WHITE_SPACE} FROM {text}) = '', true)"


def trim_to_null(text: str) -> str:
    """Trim the text, returning null if the result is empty."""
    return f"nullif({trim(text)}, '')"


def first_non_empty(*texts: str) -> str:
    """Return the first string that is neither null nor empty."""
    return "coalesce(" + ", ".join(f"nullif({text}, '')" for text in texts) + ")"


def normalize_whitespace(text: str) -> str:
    """Collapse consecutive whitespace to a single space and trim the result."""
    collapsed = substitute(text, r"\s+", " ")
    return f"trim({collapsed})"


def split_entries(text: str, delimiter: str) -> str:
    """Split on a single-character delimiter into trimmed, non-empty entries; null input yields an empty array."""
    delimiter = re.escape(delimiter)
    return extract_all(
        f"coalesce({text}, '')",
        rf"[^{delimiter}\s](?:[^{delimiter}]*[^{delimiter}\s])?",
    )


def lines(text: str) -> str:
    """Split text on LF or CRLF. A trailing newline adds no extra line, and empty text yields an empty array."""
    return extract_all(rf"replace({text}, '\r\n', '\n')", r"(?!\z)(.*)\n?", 1)


def contains_any(text: str, phrases: Iterable[str]) -> str:
    """Check whether any phrase is a substring of the text."""
    return any_of(f"contains({text}, {literal(phrase)})" for phrase in phrases)


def starts_with_any(text: str, prefixes: Iterable[str]) -> str:
    """Check whether the text starts with any of the prefixes."""
    return any_of(f"startswith({text}, {literal(prefix)})" for prefix in prefixes)


def escape_html(text: str) -> str:
    """Escape &, < and > so that stored text cannot inject closing tags into a prompt."""
    return f"replace(replace(replace({text}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


def casefold_key(text: str) -> str:
    """Build a comparison key that two strings share if and only if their Unicode case foldings are equal.

    Lowercasing then uppercasing compares the same as case folding except for the dotless i, which is left unchanged.
    """
    return (
        f"array_join(transform(split(lower({text}), 'ı'), piece -> upper(piece)), 'ı')"
    )


def count_cjk_characters(text: str) -> str:
    """Count the Chinese, Japanese and Korean characters in the text."""
    return f"if(octet_length({text}) = length({text}), 0, length({text}) - length({substitute(text, _CJK_PATTERN, '')}))"


def estimate_tokens(char_count: str, cjk_count: str) -> str:
    """Estimate model tokens from the total character count and the CJK count (see `count_cjk_characters`)."""
    return f"(({cjk_count}) div 2 + (({char_count}) - ({cjk_count})) div 4)"


def utf8_prefix(text: str, max_bytes: int) -> str:
    """Truncate text to at most `max_bytes` of UTF-8 without splitting a character.

    Slice `max_bytes + 1` bytes: the last character that starts in that slice is the first to exceed the limit.
    """
    slice_char_count = f"length(make_valid_utf8(string(substring(binary({text}), 1, {max_bytes + 1}))))"
    return f"if(octet_length({text}) > {max_bytes}, left({text}, {slice_char_count} - 1), {text})"
