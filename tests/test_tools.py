"""Tests for tool-use audits on short synthetic conversations with known results."""

import pytest

from tallyforge.tools import loops, progress, steps
from tests.support.compare import assert_same_rows
from tests.support.dialogues import make_message_log_df, result, step, user


@pytest.mark.parametrize(
    ("pause", "second_warning"), [(19, []), (20, [(28, "warn", 3)])]
)
def test_repeated_call_warns_again_only_after_leaving_window(
    spark, pause, second_warning
):
    repeated_step = step(("ls", {"path": "."}))
    events = make_message_log_df(
        spark,
        [repeated_step] * 5
        + [step(("ls", {"path": str(n)})) for n in range(pause)]
        + [repeated_step] * 3,
    )
    alerts = loops.find_repeat_alerts(loops.compute_step_signatures(events)).select(
        "seq", "level", "repeats"
    )
    assert_same_rows(alerts, [(3, "warn", 3), (5, "stop", 5), *second_warning])


def test_frequency_limits_support_per_tool_overrides(spark):
    calls = loops.explode_named_calls(
        loops.compute_step_signatures(
            make_message_log_df(
                spark, [step((tool, {})) for tool in ["ls"] * 3 + ["bash"] * 6]
            )
        )
    )
    alerts = loops.find_frequency_alerts(
        calls, loops.FrequencyLimits(2, 3, {"bash": (4, 6)})
    )
    assert_same_rows(
        alerts.select("seq", "level"),
        [(2, "warn"), (3, "stop"), (7, "warn"), (9, "stop")],
    )


def test_budget_counts_only_token_increase_for_duplicate_steps(spark):
    token_counts = [
        ("a", 70),
        ("a", 70),
        ("a", 85),
        ("a", 10),
        (None, 500),
        ("b", 15),
        ("c", 1),
    ]
    usage = loops.extract_step_usage(
        make_message_log_df(
            spark,
            [
                step(message_id=message_id, tokens=tokens)
                for message_id, tokens in token_counts
            ],
        )
    )
    assert_same_rows(
        loops.find_budget_alerts(usage, loops.Budget(80, 100)),
        [("t", "r", "warn", 3, 85), ("t", "r", "stop", 6, 100)],
    )


def test_only_unrecoverable_errors_block_a_tool(spark):
    errors = {
        "missing": "Error: not found",
        "slow": "Error: timeout",
        "locked": "Error: 401",
    }
    events = make_message_log_df(
        spark, [result(text, tool) for tool, text in errors.items() for _ in range(5)]
    )
    phases = progress.track_progress(progress.extract_progress_features(events)).select(
        "tool", "phase", "warnings", "skipped"
    )
    assert_same_rows(
        phases,
        [
            ("missing", "warned", 3, 0),
            ("slow", "blocked", 2, 0),
            ("locked", "blocked", 0, 4),
        ],
    )


def test_keyword_routes_are_configurable(spark):
    routes = [
        steps.Route("maps", 1, ["Route"]),
        steps.Route("trains", 5, ["rail"]),
        steps.Route("never", 9, []),
    ]
    matched_routes = steps.route_by_keywords(
        make_message_log_df(spark, [user("sql"), user("A ROUTE by railway")]),
        routes,
        per_run=1,
    )
    assert_same_rows(matched_routes, [("t", "r", "trains", 5, 1)])


def test_signatures_ignore_key_order_but_distinguish_int_from_float(spark):
    arguments = [{"a": 1, "b": 2}, {"b": 2, "a": 1}, {"a": 1.0, "b": 2}]
    rows = (
        loops.compute_step_signatures(
            make_message_log_df(spark, [step(("plot", args)) for args in arguments])
        )
        .orderBy("seq")
        .collect()
    )
    assert rows[0].signature == rows[1].signature != rows[2].signature
