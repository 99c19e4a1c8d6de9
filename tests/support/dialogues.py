"""Helpers for building event logs from short synthetic conversations."""

import json

from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import make_df


def user(text: str) -> tuple:
    return "llm.human.input", {"content": text}, {}


def step(
    *calls: tuple[str, dict],
    text: str = "",
    message_id: str | None = None,
    tokens: int = 0
) -> tuple:
    tool_calls = [
        {"id": "call_0", "name": name, "args": arguments} for name, arguments in calls
    ]
    return (
        "llm.ai.response",
        {"id": message_id, "content": text, "tool_calls": tool_calls},
        {"usage": {"input_tokens": tokens}},
    )


def result(text: str, tool_name: str = "ls") -> tuple:
    return (
        "llm.tool.result",
        {"content": text, "name": tool_name, "tool_call_id": "call_0"},
        {},
    )


def make_message_log_df(spark: SparkSession, messages: list[tuple]) -> DataFrame:
    """Build a `run_events` DataFrame for a single run of thread 't', with `seq` starting at 1."""
    rows = [
        {
            "event_id": seq,
            "thread_id": "t",
            "run_id": "r",
            "seq": seq,
            "event_type": event_type,
            "content": json.dumps(payload),
            "event_metadata": json.dumps(metadata | {"content_is_json": True}),
        }
        for seq, (event_type, payload, metadata) in enumerate(messages, 1)
    ]
    return make_df(spark, "run_events", rows)
