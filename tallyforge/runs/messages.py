"""Parse the raw event log into the typed messages and tool calls used by all conversation jobs."""

from pyspark.sql import DataFrame

from tallyforge.functions import json
from tallyforge.functions.expressions import (
    first_matching_label,
    aliased_columns,
    is_in,
)
from tallyforge.functions.text import contains_any, first_non_empty
from tallyforge.plans.sharing import with_columns_once

HUMAN, AI, TOOL = "human", "ai", "tool"
EVENT_TYPES = {HUMAN: "llm.human.input", AI: "llm.ai.response", TOOL: "llm.tool.result"}

RUN_KEYS = ["thread_id", "run_id"]
COUNTERS = ["input_tokens", "output_tokens", "total_tokens"]

# A delegated task in one of these states has ended.
TERMINAL_STATUSES = [
    "completed",
    "failed",
    "cancelled",
    "timed_out",
    "polling_timed_out",
]

_BLOCK_TEXT = f"coalesce({json.string('block', '$.text')}, {json.string('block')})"
_TEXT = f"""CASE
    WHEN NOT {json.is_object("body")} THEN content
    ELSE coalesce(
        array_join(array_remove(transform({json.array("body", "$.content")}, block -> {_BLOCK_TEXT}), ''), '\\n'),
        {json.string("body", "$.content")},
        '')
END"""

_FIELDS = {
    "message_id": json.string("body", "$.id"),
    "text": _TEXT,
    "model": first_non_empty(
        json.string("body", "$.response_metadata.model_name"),
        json.string("body", "$.response_metadata.model"),
        "'unknown'",
    ),
    "calls": f"if(role = 'ai', {json.items('body', '$.tool_calls')}, array())",
    "tool": json.string("body", "$.name"),
    "tool_call_id": json.string("body", "$.tool_call_id"),
    "status": json.string("body", "$.status"),
    "hidden": json.is_true("body", "$.additional_kwargs.hide_from_ui"),
}


def prefilter_by_keywords(events: DataFrame, *keywords: str) -> DataFrame:
    """Filter out events that cannot contain any of the ASCII keywords, to avoid parsing them.

    JSON can encode any character as a Unicode escape, so content with an escaped ASCII character is always kept.
    """
    return events.where(contains_any("content", [*keywords, "\\u00"]))


def parse_message_metadata(events: DataFrame, *roles: str) -> DataFrame:
    """Select message events for the given roles (default: all) and parse only their lightweight metadata.

    Adds `role`, `caller`, `caller_kind`, `latency_ms` and the usage counters. Missing counters default to 0.
    """
    event_types = {role: EVENT_TYPES[role] for role in roles or EVENT_TYPES}
    caller_kind_cases = (
        (f"startswith(caller, '{kind}:')", kind) for kind in ("subagent", "middleware")
    )
    usage_paths = {counter: counter for counter in COUNTERS} | {
        "cache_read_tokens": "input_token_details.cache_read"
    }
    return with_columns_once(
        events.where(is_in("event_type", event_types.values())),
        meta=json.parse("event_metadata"),
    ).selectExpr(
        "*",
        f"{first_matching_label((f'event_type = {name!r}', role) for role, name in event_types.items())} AS role",
        f"coalesce({json.string('meta', '$.caller')}, 'lead_agent') AS caller",
        f"{first_matching_label(caller_kind_cases, 'lead_agent')} AS caller_kind",
        f"{json.integer('meta', '$.latency_ms')} AS latency_ms",
        *(
            f"coalesce({json.integer('meta', f'$.usage.{path}')}, 0) AS {name}"
            for name, path in usage_paths.items()
        ),
    )


def parse_messages(events: DataFrame, *roles: str) -> DataFrame:
    """Extend `parse_message_metadata` with the parsed `body` and its fields. Spark evaluates only selected fields.

    Adds `message_id`, `text`, `model`, `calls` (ARRAY<VARIANT>), `hidden` and, for tool results, `tool`,
    `tool_call_id` and `status`. Fields are extracted only from JSON objects flagged with `content_is_json`;
    any other content is passed through as `text`.
    """
    body_expr = f"if({json.is_true('meta', '$.content_is_json')}, {json.parse('content')}, NULL)"
    return with_columns_once(
        parse_message_metadata(events, *roles), body=body_expr
    ).selectExpr(
        "*", *(f"{expression} AS {name}" for name, expression in _FIELDS.items())
    )


def count_parse_failures(events: DataFrame) -> DataFrame:
    """Count events whose metadata or JSON-flagged content fails to parse, per event type.

    `oversized` counts unparseable content that exceeds Spark's parser limit and so may still be valid JSON.
    """
    is_flagged_json = json.is_true("meta", "$.content_is_json")
    parsed_events = with_columns_once(
        events,
        meta=json.parse("event_metadata"),
        broken=f"{is_flagged_json} AND {json.parse('content')} IS NULL",
    )
    return parsed_events.groupBy("event_type").agg(
        *aliased_columns(
            events="count(*)",
            broken_metadata="count_if(meta IS NULL)",
            broken_content="count_if(broken)",
            oversized=f"count_if(broken AND length(content) > {json.MAX_STRING_CHARS})",
        )
    )


def parse_lead_messages(events: DataFrame, *roles: str) -> DataFrame:
    """Parse the messages in the lead agent's conversation. Its AI messages are called steps."""
    return parse_messages(events, *roles).where("caller = 'lead_agent'")


def call_fields(path: str) -> str:
    """Build SQL that extracts the string at `path` (e.g. '$.name') from each element of `calls`, or null if missing."""
    return f"transform(calls, call -> {json.string('call', path)})"


def tool_calls(events: DataFrame) -> DataFrame:
    """Return one row per lead agent tool call, with `call_position`, `tool` and the full `call` as a VARIANT."""
    id_columns = ["event_id", *RUN_KEYS, "seq"]
    calls = parse_lead_messages(events, AI).selectExpr(
        *id_columns,
        f"posexplode({json.array('body', '$.tool_calls')}) AS (index, call)",
    )
    return with_columns_once(
        calls.selectExpr(*id_columns, "index + 1 AS call_position", "call"),
        tool=json.string("call", "$.name"),
    )
