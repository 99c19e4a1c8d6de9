"""Tests for diffing on-disk directory trees and for file search options. The secret used here is fake."""

import hashlib
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyforge.sources.saved import load
from tallyforge.workspaces import changes, inventory
from tests.brute_force.workspaces import lcs_length
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.tables import make_df, write_tree

LINES = st.lists(st.sampled_from("abcd"), max_size=30)


@settings(database=None, deadline=None)
@given(LINES, LINES, st.integers(1, 40))
def test_bit_vector_lcs_length_matches_brute_force(old_lines, new_lines, strip_lines):
    with patch.object(changes, "_STRIP_LINES", strip_lines):
        assert changes.common_line_count(old_lines, new_lines) == lcs_length(
            old_lines, new_lines
        )


def test_tree_diff_reports_changes_without_leaking_secrets(spark, tmp_path):
    before_dir = write_tree(
        tmp_path / "before",
        {"a.py": "1\n2\n", "gone.md": "x\n", ".env": "KEY=hunter1", "same": ""},
    )
    after_dir = write_tree(
        tmp_path / "after",
        {
            "a.py": "1\n3\n",
            ".env": "KEY=hunter22",
            "same": "",
            "node_modules/x.js": "1",
        },
    )
    (after_dir / "link").symlink_to(after_dir / ".env")
    report = changes.report_changes(
        changes.snapshot_trees(spark, before_dir, after_dir), tmp_path / "out"
    )
    assert_same_rows(
        report.select("path", "status", "withheld", "diff"),
        [
            (
                "a.py",
                "modified",
                None,
                "--- a/a.py\n+++ b/a.py\n@@ -1,2 +1,2 @@\n 1\n-2\n+3",
            ),
            (
                "gone.md",
                "deleted",
                None,
                "--- a/gone.md\n+++ b/gone.md\n@@ -1 +0,0 @@\n-x",
            ),
            (".env", "modified", "sensitive", None),
            ("link", "symlink_created", "symlink", None),
        ],
    )
    assert_same_rows(
        load(spark, tmp_path / "out" / "totals"), [("workspace", 0, 2, 1, 1, 1, 2)]
    )
    report_text = str(to_tuples(report))
    assert (
        "hunter" not in report_text
        and hashlib.sha256(b"KEY=hunter22").hexdigest() not in report_text
    )


def test_search_and_inventory_options(spark):
    files = make_df(
        spark,
        "stored_files",
        [
            {"folder": "w", "path": path, "content": b"f(x\\b)\nF(X\\b)"}
            for path in ("a.c", "gen/b.c", "c.h")
        ],
    )
    matches = inventory.grep_files(
        files, "f(x\\b", "**/*.c", ignore=["gen"], is_literal=True, case_sensitive=True
    )
    assert_same_rows(matches, [("w", "a.c", 1, "f(x\\b)")])
    assert inventory.grep_files(files, "^f", per_folder=5).count() == 5
    with pytest.raises(ValueError, match="invalid pattern"):
        inventory.grep_files(files, "f(x")
    file_types = inventory.build_inventory(files, binary_extensions=[".H"]).select(
        "path", "kind"
    )
    assert_same_rows(
        file_types, [("a.c", "text"), ("gen/b.c", "text"), ("c.h", "binary")]
    )
