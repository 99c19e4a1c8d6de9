"""Check whether packages are ready to publish."""

from pyspark.sql import DataFrame

from tallyforge.functions import json
from tallyforge.functions.expressions import (
    all_matching_labels,
    first_matching_label,
    aliased_columns,
    is_in,
)
from tallyforge.functions.patterns import full_match
from tallyforge.functions.text import is_blank
from tallyforge.operators.joins import null_safe_join
from tallyforge.operators.reshape import union_all
from tallyforge.packages.contents import (
    FILE_RECORD,
    FILE_REFERENCES,
    digest_records,
    resolve_file_references,
)
from tallyforge.packages.manifests import IS_FIXTURE, MANIFEST, parse_manifests
from tallyforge.packages.scanning import package_findings
from tallyforge.plans.actions import run_concurrently
from tallyforge.plans.lineage import checkpoint
from tallyforge.plans.sharing import with_columns_once
from tallyforge.security.scanning import with_searchable_text
from tallyforge.sources.files import TEXT
from tallyforge.sources.saved import save

TEST_SUITE = "evals/evals.json"

# Rule ID -> predicate on a parsed manifest. Without a header all fields are null, so no later check fires.
BLOCKING_PROBLEMS = {
    "no_manifest": "readable IS NULL",
    "no_header": "readable AND header IS NULL",
    "no_name": "name = ''",
    "no_description": "description = ''",
}
OTHER_PROBLEMS = {
    "bad_name": f"name != '' AND (length(name) > 64 OR NOT {full_match('name', '[a-z0-9]++(?:-[a-z0-9]++)*+')})",
    "long_description": "length(description) > 1024",
    "empty_body": f"header IS NOT NULL AND {is_blank('body')}",
}

# Security finding severity -> review level.
LEVELS = {"CRITICAL": "blocker", "HIGH": "error", "MEDIUM": "warning", "LOW": "note"}


def _inspect_files(files: DataFrame) -> DataFrame:
    """Extract the per-file inputs for all checks, so file contents are read only once."""
    return with_searchable_text(files).selectExpr(
        "folder",
        "path",
        "link_target",
        f"if({is_in('path', [MANIFEST, TEST_SUITE])}, content, NULL) AS content",
        f"{package_findings()} AS findings",
        f"{FILE_REFERENCES} AS mentions",
        f"{FILE_RECORD} AS record",
    )


def _manifest_findings(inspected: DataFrame) -> DataFrame:
    manifests_df = parse_manifests(inspected).selectExpr("*", "true AS readable")
    packages_df = (
        inspected.selectExpr("folder").distinct().join(manifests_df, "folder", "left")
    )
    violations_expr = all_matching_labels(
        (condition, rule_id)
        for rule_id, condition in (BLOCKING_PROBLEMS | OTHER_PROBLEMS).items()
    )
    level_expr = f"if({is_in('rule_id', BLOCKING_PROBLEMS)}, 'blocker', 'error')"
    findings_df = packages_df.selectExpr(
        "folder", f"'{MANIFEST}' AS path", f"explode({violations_expr}) AS rule_id"
    )
    return findings_df.selectExpr("*", "'manifest' AS check", f"{level_expr} AS level")


def _security_findings(inspected: DataFrame) -> DataFrame:
    findings_df = inspected.where(f"NOT {IS_FIXTURE}").selectExpr(
        "folder", "path", "inline(findings)"
    )
    level_expr = first_matching_label(
        (f"severity = '{severity}'", level) for severity, level in LEVELS.items()
    )
    return findings_df.selectExpr(
        "* EXCEPT (severity)", "'security' AS check", f"{level_expr} AS level"
    )


def _link_findings(inspected: DataFrame) -> DataFrame:
    findings_df = (
        resolve_file_references(inspected)
        .where("status != 'edge'")
        .toDF("folder", "path", "target", "rule_id")
    )
    return findings_df.selectExpr("*", "'links' AS check", "'warning' AS level")


def _count_test_cases(inspected: DataFrame) -> DataFrame:
    suites_df = with_columns_once(
        inspected.where(f"path = '{TEST_SUITE}'"), suite=json.parse(TEXT)
    )
    cases_expr = f"coalesce({json.array('suite')}, {json.items('suite', '$.evals')})"
    return suites_df.selectExpr("folder", f"size({cases_expr}) AS test_cases")


def review_packages(files: DataFrame, output_dir: str) -> DataFrame:
    """Write each package's findings and review to `output_dir`, both with its digest, and return the reviews.

    Each finding has a `check` (manifest, security or links) and a `level`. A package's readiness is 'blocked' if it has
    any blockers, 'revise' if it has any errors, and 'publish_candidate' otherwise.
    """
    spark = files.sparkSession
    inspected = checkpoint(_inspect_files(files))
    checks = (_manifest_findings, _security_findings, _link_findings)
    findings_df, digests_df = run_concurrently(
        spark,
        lambda: checkpoint(union_all(check(inspected) for check in checks)),
        lambda: checkpoint(digest_records(inspected).drop("file_count")),
    )
    summary_exprs = aliased_columns(
        problems="sort_array(collect_list(rule_id) FILTER (WHERE check = 'manifest'))",
        **{
            f"{level}s": f"count_if(level = '{level}')"
            for level in ("blocker", "error", "warning")
        },
        test_cases="coalesce(sum(test_cases), 0)",
        digest="max(digest)",
    )
    readiness_expr = first_matching_label(
        [("blockers > 0", "blocked"), ("errors > 0", "revise")], "publish_candidate"
    )
    reviews_df = (
        union_all([findings_df, digests_df, _count_test_cases(inspected)])
        .groupBy("folder")
        .agg(*summary_exprs)
    )
    saved_reviews_df, _ = run_concurrently(
        spark,
        lambda: save(
            reviews_df.selectExpr("*", f"{readiness_expr} AS readiness"),
            f"{output_dir}/reviews",
        ),
        lambda: save(
            null_safe_join(findings_df, digests_df, ["folder"]),
            f"{output_dir}/findings",
        ),
    )
    return saved_reviews_df
