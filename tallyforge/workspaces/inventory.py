"""Workspace file inventory, glob and grep."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyforge.functions import paths
from tallyforge.functions.expressions import any_of, literal
from tallyforge.functions.patterns import (
    is_valid_pattern,
    matches,
    escape_regex,
    full_match,
)
from tallyforge.operators.ranking import top_k
from tallyforge.plans.sharing import with_columns_once
from tallyforge.sources.files import HAS_TEXT, TEXT, explode_lines

MAX_HASHED_BYTES = 262_144
MAX_SEARCHED_BYTES = 1_000_000
MAX_SEARCHED_LINE_CHARS = 2000
LINE_PREVIEW_CHARS = 200

# Tooling and build directories excluded from inventories and searches.
UNTRACKED_DIRECTORIES = (
    ".git",
    ".hg",
    ".svn",
    ".cache",
    ".next",
    ".venv",
    ".browser-frames",
    "__pycache__",
    "build",
    "dist",
    "node_modules",
)
SEARCH_IGNORE_NAMES = (
    ".git",
    ".hg",
    ".svn",
    "node_modules",
    "__pycache__",
    ".venv",
    "venv",
    "dist",
    "build",
    "target",
    "out",
    "logs",
)

BINARY_EXTENSIONS = (
    ".png",
    ".jpg",
    ".gif",
    ".pdf",
    ".zip",
    ".gz",
    ".exe",
    ".docx",
    ".xlsx",
)

# Matches the lowercased paths of sensitive files. Neither their content nor their hash is exposed.
SENSITIVE_PATH = r"(?:^|/)\.env(?:[./]|\z)|\.(?:key|pem)(?:/|\z)|api_key|apikey|credential|password|private_key|secret|token"

# Matches hex-encoded, well-formed UTF-16 with a big- or little-endian BOM. Surrogates must be paired.
_UTF16_HEX = r"FEFF(?:(?!D[89A-F])....|D[89AB]..D[C-F]..)*+|FFFE(?:..(?!D[89A-F])..|..D[89AB]..D[C-F])*+"
_HAS_UTF16_BOM = "substring(content, 1, 2) IN (X'FEFF', X'FFFE')"


def build_inventory(
    files: DataFrame, binary_extensions: Sequence[str] = BINARY_EXTENSIONS
) -> DataFrame:
    """Replace each file's content with `size`, `kind`, `sha256` and `text` columns.

    `kind` is one of text, symlink, sensitive, binary or large. `text` is NULL unless `kind` is 'text'.
    """
    is_utf16 = f"{_HAS_UTF16_BOM} AND {full_match('hex(content)', _UTF16_HEX)}"
    kind = f"""CASE
        WHEN link_target IS NOT NULL THEN 'symlink'
        WHEN {matches("lower(path)", SENSITIVE_PATH)} THEN 'sensitive'
        WHEN {any_of(f"endswith(lower(path), {literal(e.lower())})" for e in binary_extensions)} THEN 'binary'
        WHEN ({HAS_TEXT} OR {is_utf16}) IS NOT TRUE THEN 'binary'
        WHEN length(content) > {MAX_HASHED_BYTES} THEN 'large'
        ELSE 'text'
    END"""
    return with_columns_once(
        files.where(f"NOT {paths.is_under_directory('path', UNTRACKED_DIRECTORIES)}"),
        kind=kind,
    ).selectExpr(
        "* EXCEPT (modified_at, link_target, content, kind)",
        "bigint(length(content)) AS size",
        "modified_at",
        "kind",
        f"if(kind IN ('symlink', 'sensitive') OR size > {MAX_HASHED_BYTES}, NULL, sha2(content, 256)) AS sha256",
        f"if(kind = 'text', if({_HAS_UTF16_BOM}, decode(content, 'UTF-16'), {TEXT}), NULL) AS text",
    )


def glob_files(
    files: DataFrame, glob: str, ignore: Sequence[str] = SEARCH_IGNORE_NAMES
) -> DataFrame:
    """Return the files whose path matches `glob` and contains no ignored segment."""
    return files.where(
        f"{paths.matches_glob('path', glob)} AND NOT {paths.has_segment('path', ignore)}"
    )


def grep_files(
    files: DataFrame,
    pattern: str,
    glob: str = "**",
    ignore: Sequence[str] = SEARCH_IGNORE_NAMES,
    is_literal: bool = False,
    case_sensitive: bool = False,
    per_folder: int = 100,
) -> DataFrame:
    """Return the first matching lines per folder, skipping binary or oversized files and long (minified) lines."""
    pattern = escape_regex(pattern) if is_literal else pattern
    if not is_valid_pattern(pattern):
        raise ValueError(f"invalid pattern {pattern!r}")
    lines = explode_lines(
        glob_files(files, glob, ignore).where(
            f"length(content) <= {MAX_SEARCHED_BYTES}"
        )
    )
    is_match = f"length(line) <= {MAX_SEARCHED_LINE_CHARS} AND {matches('line', pattern, not case_sensitive)}"
    matched_lines = lines.where(is_match).selectExpr(
        "folder",
        "path",
        "line_number",
        f"if(length(line) > {LINE_PREVIEW_CHARS}, left(line, {LINE_PREVIEW_CHARS - 3}) || '...', line) AS line",
    )
    return top_k(matched_lines, ["folder"], "path, line_number", per_folder).drop(
        "position"
    )
