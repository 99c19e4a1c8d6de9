"""Tests for scanning and reviewing packages on disk. The scripts are inert, synthetic samples."""

import pytest

from tallyforge.packages import contents, review, scanning
from tallyforge.security.scanning import LineRule
from tallyforge.sources.saved import load
from tallyforge.sources.trees import scan_trees
from tests.support.compare import assert_same_rows
from tests.support.tables import write_tree

VALID_PACKAGE = {
    "SKILL.md": "---\nname: tidy\ndescription: Tidies\n---\nRun `scripts/run.sh`.\n",
    "scripts/run.sh": "ls\n",
}


@pytest.fixture
def packages(spark, tmp_path):
    trees = {
        "clean": VALID_PACKAGE,
        "copy": VALID_PACKAGE,
        "risky": VALID_PACKAGE | {"scripts/run.sh": "ls\ntelnet x\n", ".npmrc": ""},
    }
    return scan_trees(
        spark,
        {name: write_tree(tmp_path / name, files) for name, files in trees.items()},
    )


def test_security_report_applies_custom_rules_and_saves_verdict_per_package(
    spark, packages, tmp_path
):
    findings = scanning.report_security(
        packages,
        tmp_path / "out",
        [LineRule("telnet", r"\btelnet\b", severity="CRITICAL")],
    )
    assert_same_rows(
        findings.select("rule_id", "line_number", "blocked"),
        [("telnet", 2, True), ("hidden_file", None, True)],
    )
    assert_same_rows(
        load(spark, tmp_path / "out" / "verdicts"),
        [("clean", 0, False), ("copy", 0, False), ("risky", 2, True)],
    )
    with pytest.raises(ValueError, match="invalid pattern"):
        scanning.scan_packages(packages, [LineRule("broken", "[", severity="LOW")])


def test_unreadable_package_does_not_abort_review(spark, packages, tmp_path):
    unreadable = spark.createDataFrame(
        [("locked", "SKILL.md", None, None, None)], packages.schema
    )
    reviews = review.review_packages(packages.union(unreadable), tmp_path / "out")
    expected = [
        ("clean", "publish_candidate"),
        ("copy", "publish_candidate"),
        ("risky", "revise"),
        ("locked", "blocked"),
    ]
    assert_same_rows(reviews.select("folder", "readiness"), expected)
    digests = {
        row.folder: row.digest for row in contents.digest_packages(packages).collect()
    }
    assert digests["clean"] == digests["copy"] != digests["risky"]
    findings = load(spark, tmp_path / "out" / "findings")
    assert_same_rows(
        findings.where("folder = 'risky'").select("rule_id", "digest"),
        [("hidden_file", digests["risky"])],
    )
    assert_same_rows(
        findings.where("folder = 'locked'").select("rule_id"),
        [("no_manifest",), ("unreadable",)],
    )
