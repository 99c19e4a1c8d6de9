"""Tests for security audits with non-default parameters. Credentials are fake and commands are never executed."""

import json

from tallyforge.security import calls, messages, redaction
from tallyforge.sources.files import read_folders
from tallyforge.sources.saved import load
from tallyforge.sources.trees import write_trees
from tests.support.compare import assert_same_rows
from tests.support.dialogues import make_message_log_df, step, user
from tests.support.tables import read_exported_text, make_df, write_tree


def test_redaction_masks_secrets_and_preserves_lines(spark, tmp_path):
    lines = [f"line {n} --token=hunter{n}" for n in range(30)] + [
        "",
        "at /home/hunter/x",
    ]
    write_tree(tmp_path / "in", {"host/app.log": "\r\n".join(lines)})
    redaction.redact_logs(read_folders(spark, tmp_path / "in"), tmp_path / "out")
    write_trees(load(spark, tmp_path / "out" / "logs"), tmp_path / "shared")

    expected = [f"line {n} --token=<redacted>" for n in range(30)] + [
        "",
        "at /home/<user>/x",
    ]
    assert (
        tmp_path / "shared" / "host" / "app.log"
    ).read_text().splitlines() == expected
    report = map(
        json.loads,
        read_exported_text(tmp_path / "out" / "mask_hits-00001.json").splitlines(),
    )
    assert [entry for entry in report if entry["hits"]] == [
        {"mask": "home_path", "hits": 1},
        {"mask": "command_flag", "hits": 30},
    ]


def test_audits_json_escaped_tool_names(spark):
    events = make_message_log_df(spark, [step(("bash", {"command": "mkfs"}))])
    escaped_events = events.selectExpr(
        "* EXCEPT (content)", r"replace(content, 'bash', 'b\\u0061sh') AS content"
    )
    assert_same_rows(calls.audit_commands(escaped_events), [(1, 1, "block")])


def test_blocked_hosts_policies_and_reserved_tags_are_configurable(spark):
    events = make_message_log_df(
        spark,
        [
            user("<a.b> <axb> <system>"),
            step(("web_fetch", {"url": "https://Wiki.example./x"}), ("ls", {})),
        ],
    )
    assert calls.screen_urls(events, ["WIKI.example"]).first().verdict == "blocked_host"
    runs = make_df(spark, "runs", [{"run_id": "r", "assistant_id": "intern"}])
    verdicts = calls.audit_policies(
        events, runs, {"intern": calls.Policy(allow=["ls"])}
    )
    assert_same_rows(
        verdicts.select("tool", "verdict"),
        [("web_fetch", "not_allowed"), ("ls", "allowed")],
    )
    assert (
        messages.escape_untrusted(events, ["a.b"]).first().safe_text
        == "&lt;a.b&gt; <axb> <system>"
    )
