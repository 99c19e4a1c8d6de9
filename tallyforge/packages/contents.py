"""Compute package digests and audit the links between a package's files."""

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame

from tallyforge.functions import paths
from tallyforge.functions.expressions import first_matching_label, is_in
from tallyforge.functions.patterns import extract_all, matches
from tallyforge.functions.text import trim
from tallyforge.operators.folds import fold_in_order
from tallyforge.operators.joins import null_safe_join
from tallyforge.operators.reshape import union_all
from tallyforge.packages.manifests import IS_FIXTURE
from tallyforge.plans.sharing import with_columns_once, share_exchange, shuffle_once
from tallyforge.sources.files import HAS_TEXT, with_text

RESOURCE_DIRECTORY = "(?:references|scripts|templates|assets|evals)/"

# Discovered by convention, so nothing needs to link to them.
TEST_SUITES = ["evals/evals.json", "evals/trigger_eval_set.json"]

_MARKDOWN_LINK = r"\[[^\[\]]*+\]\(([^)\s]++)\)"
_CODE_SPAN = r"`([^`]++)`"
_BARE_PATH = rf"(?<![\w./-]){RESOURCE_DIRECTORY}[\w.~/%+-]+"
_NON_FILE_LINK = r"^(?:\z|#|[A-Za-z][A-Za-z0-9+.-]*:)"

# References in a file's `text`: Markdown links, paths in code spans, and bare resource paths.
FILE_REFERENCES = f"""array_distinct(concat(
    transform({extract_all("text", _MARKDOWN_LINK, 1)}, link -> substring_index(link, '#', 1)),
    filter(transform({extract_all("text", _CODE_SPAN, 1)}, span -> {trim("span")}), span -> contains(span, '/')),
    {extract_all("text", _BARE_PATH)}))"""

# Per-file input to the package digest: kind, path, size and hash, separated by NUL bytes.
FILE_RECORD = f"""binary(concat_ws(chr(0),
    CASE WHEN link_target IS NOT NULL THEN 'symlink' WHEN {HAS_TEXT} THEN 'text' ELSE 'binary' END,
    path,
    string(nvl2(link_target, 0, length(content))),
    sha2(coalesce(binary(link_target), content), 256)))"""


def digest_packages(files: DataFrame) -> DataFrame:
    """Compute a `digest` per package that depends only on its files' kinds, paths and contents."""
    return digest_records(files.selectExpr("folder", f"{FILE_RECORD} AS record"))


def digest_records(records_df: DataFrame) -> DataFrame:
    """Compute package digests from FILE_RECORD values. Only these are shuffled and streamed through the final hash."""
    schema = "file_count BIGINT, digest STRING"
    return fold_in_order(
        records_df.selectExpr("folder", "record"),
        ["folder"],
        ["record"],
        _hash_in_order,
        schema,
    )


def _hash_in_order(files: Iterator) -> Iterator[tuple]:
    digest, file_count = hashlib.sha256(), 0
    for file in files:
        digest.update(len(file.record).to_bytes(8, "big") + file.record)
        file_count += 1
    yield file_count, f"sha256:{digest.hexdigest()}"


def audit_links(files: DataFrame) -> DataFrame:
    """Classify each file link as 'edge', 'missing' or 'escaping', and report unreferenced resources as 'orphan'."""
    return resolve_file_references(
        shuffle_once(
            with_text(files).selectExpr(
                "folder", "path", f"{FILE_REFERENCES} AS mentions"
            )
        )
    )


def resolve_file_references(files: DataFrame) -> DataFrame:
    """Resolve `mentions` (FILE_REFERENCES) against each file's `path` into (`folder`, `source`, `target`, `status`)."""
    references_df = files.where(f"NOT {IS_FIXTURE}").selectExpr(
        "folder", "path AS source", "explode(mentions) AS mention"
    )
    resolved_df = with_columns_once(
        references_df.where(f"NOT {matches('mention', _NON_FILE_LINK)}"),
        path=paths.resolve("source", "mention"),
    )
    links_df = share_exchange(
        resolved_df.selectExpr(
            "folder", "source", "path", "coalesce(path, mention) AS target"
        ).distinct()
    )
    joined_df = null_safe_join(
        links_df,
        files.selectExpr("folder", "path", "true AS present"),
        ["folder", "path"],
        "left",
    )
    status_expr = first_matching_label(
        [("path IS NULL", "escaping"), ("present", "edge")], "missing"
    )

    is_exempt = f"{IS_FIXTURE} OR {is_in('path', TEST_SUITES)}"
    resources_df = files.where(
        f"{matches('path', f'^{RESOURCE_DIRECTORY}')} AND NOT ({is_exempt})"
    )
    orphans_df = resources_df.join(
        links_df.selectExpr("folder", "path").distinct(), ["folder", "path"], "anti"
    )
    return union_all(
        [
            joined_df.selectExpr(
                "folder", "source", "target", f"{status_expr} AS status"
            ),
            orphans_df.selectExpr("folder", "path AS target", "'orphan' AS status"),
        ]
    )
