"""Reference implementations of the workspace jobs, using textbook dynamic-programming LCS for diffs."""

import hashlib
import re

from tests.brute_force.reading import IGNORE_CASE_FLAGS, files, group_by, lines
from tests.support.tables import Row

INVENTORY_EXCLUDED_DIRS = set(
    ".git .hg .svn .cache .next .venv .browser-frames __pycache__ build dist node_modules".split()
)
SEARCH_EXCLUDED_DIRS = set(
    ".git .hg .svn node_modules __pycache__ .venv venv dist build target out logs".split()
)
SENSITIVE_KEYWORDS = (
    "api_key apikey credential password private_key secret token".split()
)


def _is_sensitive(segment):
    return (
        (segment + ".").startswith(".env.")
        or segment.endswith((".key", ".pem"))
        or any(keyword in segment for keyword in SENSITIVE_KEYWORDS)
    )


def _build_inventory(data):
    for file in files(data, "workspace"):
        if INVENTORY_EXCLUDED_DIRS & set(file.path.split("/")[:-1]):
            continue
        try:
            text = (
                file.content.decode("utf-16")
                if file.content[:2] in (b"\xff\xfe", b"\xfe\xff")
                else file.text
            )
        except UnicodeDecodeError:
            text = None
        kinds = {
            "symlink": file.link_target is not None,
            "sensitive": any(map(_is_sensitive, file.path.lower().split("/"))),
            "binary": text is None
            or re.search(
                r"\.(png|jpg|gif|pdf|zip|gz|exe|docx|xlsx)$", file.path.lower()
            ),
            "large": len(file.content) > 262_144,
        }
        digest = (
            None
            if kinds["symlink"] or kinds["sensitive"] or kinds["large"]
            else hashlib.sha256(file.content).hexdigest()
        )
        yield Row(
            file,
            size=len(file.content),
            kind=next((k for k in kinds if kinds[k]), "text"),
            sha256=digest,
            text=text,
        )


def workspace_inventory(data):
    return [
        (f.folder, f.version, f.path, f.size, f.modified_at, f.kind, f.sha256)
        for f in _build_inventory(data)
    ]


def lcs_length(old_lines, new_lines):
    prev_row = [0] * (len(new_lines) + 1)
    for old_line in old_lines:
        row = [0]
        for index, new_line in enumerate(new_lines):
            row.append(
                prev_row[index] + 1
                if old_line == new_line
                else max(prev_row[index + 1], row[index])
            )
        prev_row = row
    return prev_row[-1]


def workspace_changes(data):
    missing_file = Row(size=None, modified_at=None, kind=None, sha256=None, text="")
    for key, entries in group_by(
        _build_inventory(data), lambda file: (file.folder, file.path)
    ).items():
        old, new = (
            {file.version: file for file in entries}.get(version, missing_file)
            for version in ("before", "after")
        )
        if (
            old.sha256 == new.sha256
            if old.sha256 and new.sha256
            else (old.size, old.modified_at)
            == (
                new.size,
                new.modified_at,
            )
        ):
            continue
        status = (
            "created"
            if old is missing_file
            else "deleted" if new is missing_file else "modified"
        )
        skip_reason = next(
            (
                k
                for k in ("symlink", "sensitive", "binary", "large")
                if k in (old.kind, new.kind)
            ),
            None,
        )
        old_lines, new_lines = (
            ([], []) if skip_reason else (lines(old.text), lines(new.text))
        )
        num_common = lcs_length(old_lines, new_lines)
        status = "symlink_created" if new.kind == "symlink" != old.kind else status
        yield *key, status, old.size, new.size, skip_reason, len(
            new_lines
        ) - num_common, len(old_lines) - num_common


def _source_files(data):
    candidates = [
        file
        for file in files(data, "workspace")
        if file.version == "after" and file.path.endswith((".py", ".md"))
    ]
    return [
        file
        for file in candidates
        if not SEARCH_EXCLUDED_DIRS & set(file.path.split("/"))
    ]


def workspace_glob(data):
    return [(file.folder, file.path) for file in _source_files(data)]


def workspace_grep(data):
    hits = [
        (
            file.folder,
            file.path,
            line_number,
            line if len(line) <= 200 else line[:197] + "...",
        )
        for file in _source_files(data)
        for line_number, line in enumerate(
            lines(file.text) if len(file.content) <= 1_000_000 else [], 1
        )
        if len(line) <= 2000 and re.search(r"\b(todo|fixme)\b", line, IGNORE_CASE_FLAGS)
    ]
    return [
        hit
        for folder_hits in group_by(hits, lambda hit: hit[0]).values()
        for hit in folder_hits[:100]
    ]
