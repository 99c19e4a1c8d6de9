"""SQL expressions for matching and resolving '/'-separated relative paths."""

import re
from collections.abc import Iterable

from tallyforge.functions.patterns import matches, full_match

_GLOB_PARTS = {"**/": "(?:.*/)?", "**": ".*", "*": "[^/]*", "?": "[^/]"}


def _names_pattern(names: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, names)) or '(?!)'})"


def is_under_directory(path: str, names: Iterable[str]) -> str:
    """Check whether any directory name in the path is in `names`."""
    return matches(path, f"(?:^|/){_names_pattern(names)}/")


def has_segment(path: str, names: Iterable[str]) -> str:
    """Check whether any path segment, including the file name, is in `names`."""
    return matches(path, rf"(?:^|/){_names_pattern(names)}(?:/|\z)")


def matches_glob(path: str, glob: str) -> str:
    """Check whether the path matches a glob. Supports `*`, `?`, `[a-z]`, `{py,md}` and recursive `**`."""

    def translate_token(token: re.Match) -> str:
        if token["choices"] is not None:
            return _names_pattern(token["choices"].split(","))
        if token["range"] is not None:
            return (
                "["
                + re.sub("^!", "^/", re.sub(r"[\\\[&^]", r"\\\g<0>", token["range"]))
                + "]"
            )
        return _GLOB_PARTS.get(token[0]) or re.escape(token[0])

    return full_match(
        path,
        "(?s)"
        + re.sub(
            r"\{(?P<choices>[^}]*)\}|\[(?P<range>[^\]]+)\]|\*\*/?|.",
            translate_token,
            glob,
        ),
    )


def resolve(source: str, target: str) -> str:
    """Resolve `target` relative to the file `source`, normalizing '.', '..' and empty segments.

    Return null if `target` is absolute or escapes the root.
    """
    segments = f"concat(split({source}, '/'), array('..'), split({target}, '/'))"
    return f"""if(startswith({target}, '/'), NULL, array_join(aggregate({segments}, CAST(array() AS ARRAY<STRING>),
        (kept, segment) -> CASE
            WHEN segment IN ('', '.') THEN kept
            WHEN segment != '..' THEN array_append(kept, segment)
            WHEN size(kept) > 0 THEN slice(kept, 1, size(kept) - 1)
        END), '/'))"""
