"""Parse and validate raw model replies that propose memory updates."""

import re
from collections.abc import Iterator
from json import JSONDecoder

from pyspark.sql import DataFrame

from tallyforge.functions import json
from tallyforge.functions.text import trim_to_null
from tallyforge.functions.values import finite_or_null, parse_decimal
from tallyforge.operators.folds import expand_rows
from tallyforge.plans.sharing import with_columns_once

UPDATE_KEYS = frozenset({"user", "history", "newFacts"})


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _extract_update_json(reply: str | None) -> Iterator[tuple[str | None]]:
    """Yield one row with the text of the first JSON object containing all UPDATE_KEYS, or None if not found.

    Models wrap JSON in prose and code fences, so decoding is attempted wherever a non-empty object could start.
    """
    decoder = JSONDecoder(parse_constant=_reject_json_constant)
    for brace_match in re.finditer(r'\{(?=\s*")', reply or ""):
        try:
            candidate, end = decoder.raw_decode(reply, brace_match.start())
        except (ValueError, RecursionError):
            continue
        if UPDATE_KEYS <= candidate.keys():
            yield (reply[brace_match.start() : end],)
            return
    yield (None,)


def _proposal_struct(entry: str, position: str) -> str:
    confidence_expr = f"""if({json.field(entry, "$.confidence")} IS NULL, 0.5D,
        coalesce({json.number(entry, "$.confidence")}, {parse_decimal(json.string(entry, "$.confidence"))}))"""
    lifetime_path = "$.expected_valid_days"
    days_expr = f"coalesce({json.integer(entry, lifetime_path)}, floor({json.number(entry, lifetime_path)}))"
    return f"""struct({position} AS position, {trim_to_null(json.string(entry, "$.content"))} AS content,
        coalesce({trim_to_null(json.string(entry, "$.category"))}, 'context') AS category,
        {confidence_expr} AS confidence, nullif(greatest({days_expr}, 0), 0) AS expected_valid_days)"""


def parse_replies(updates: DataFrame) -> DataFrame:
    """Replace the `reply` column with the parsed `update` (VARIANT), valid `proposals`, `removals` and `status`.

    The status is no_update, unsafe or accepted. A reply is unsafe if it removes facts while some of their
    replacements are invalid, since applying it would lose data.
    """
    passthrough_columns = [column for column in updates.columns if column != "reply"]
    new_facts_expr = json.array("update", "$.newFacts")
    parsed = with_columns_once(
        expand_rows(
            updates, passthrough_columns, _extract_update_json, "update_text STRING"
        ),
        update="try_parse_json(update_text)",
        proposals=f"""filter(transform({new_facts_expr}, (entry, index) -> {_proposal_struct("entry", "index + 1")}),
            proposal -> proposal.content IS NOT NULL AND {finite_or_null("proposal.confidence")} IS NOT NULL)""",
        removals=json.strings("update", "$.factsToRemove"),
    )
    status_expr = f"""CASE
        WHEN update IS NULL THEN 'no_update'
        WHEN size(removals) > 0 AND (proposals IS NULL OR size(proposals) < size({new_facts_expr})) THEN 'unsafe'
        ELSE 'accepted'
    END"""
    return parsed.selectExpr(
        *passthrough_columns,
        "update",
        "coalesce(proposals, array()) AS proposals",
        "removals",
        f"{status_expr} AS status",
    )


def parse_accepted_replies(updates: DataFrame) -> DataFrame:
    """Parse queued replies and return the accepted ones with their `update_id` and memory keys."""
    return parse_replies(
        updates.selectExpr("update_id", "user_id", "agent_name", "reply")
    ).where("status = 'accepted'")


def proposed_facts(updates: DataFrame) -> DataFrame:
    """Return one row per proposal for accepted replies, and one status row at position 0 for every other reply."""
    replies = parse_replies(updates.selectExpr("update_id", "reply"))
    exploded = replies.selectExpr(
        "update_id", "status", "inline_outer(if(status = 'accepted', proposals, NULL))"
    )
    return exploded.selectExpr(
        "update_id",
        "coalesce(position, 0) AS position",
        "status",
        "content",
        "category",
        "confidence",
        "expected_valid_days",
    )
