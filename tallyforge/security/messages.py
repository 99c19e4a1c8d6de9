"""Message safety checks: provider refusals and prompt markup injected through untrusted text."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyforge.functions import json
from tallyforge.functions.expressions import first_matching_label, aliased_columns
from tallyforge.functions.patterns import extract_all, regex, substitute, full_match
from tallyforge.plans.sharing import with_columns_once
from tallyforge.runs.messages import (
    AI,
    HUMAN,
    TOOL,
    prefilter_by_keywords,
    parse_messages,
)

# Safety stop category -> (response metadata field, values that providers report for it).
SAFETY_STOPS = {
    "content_filters": ("finish_reason", ["content_filter"]),
    "refusals": ("stop_reason", ["refusal"]),
    "safety_blocks": (
        "finish_reason",
        [
            "SAFETY",
            "BLOCKLIST",
            "PROHIBITED_CONTENT",
            "SPII",
            "RECITATION",
            "IMAGE_SAFETY",
            "IMAGE_PROHIBITED_CONTENT",
            "IMAGE_RECITATION",
        ],
    ),
}

# Tag names that mark trusted content in an agent's prompt.
RESERVED_TAGS = (
    "system",
    "system_reminder",
    "memory",
    "think",
    "analysis",
    "role",
    "instruction",
    "important",
    "override",
    "ignore",
    "prompt",
    "uploaded_files",
    "current_uploads",
)
BOUNDARY_MARKER = r"--- ((?:BEGIN|END) USER INPUT) ---"


def count_safety_stops(events: DataFrame) -> DataFrame:
    """Count each model's responses by SAFETY_STOPS category and compute its overall safety stop rate."""
    stop_category = first_matching_label(
        (
            full_match(
                json.string("body", f"$.response_metadata.{field}"),
                "|".join(values),
                any_case=True,
            ),
            category,
        )
        for category, (field, values) in SAFETY_STOPS.items()
    )
    counts = {category: f"count_if(stop = '{category}')" for category in SAFETY_STOPS}
    responses = with_columns_once(parse_messages(events, AI), stop=stop_category)
    return responses.groupBy("model").agg(
        *aliased_columns(
            responses="count(*)", **counts, stop_rate="count(stop) / count(*)"
        )
    )


def escape_untrusted(
    events: DataFrame, reserved_tags: Sequence[str] = RESERVED_TAGS
) -> DataFrame:
    """Escape reserved tags and boundary markers in user messages and web results, returning only affected rows."""
    tag_pattern = (
        rf"<\s*+/?\s*+(?:{'|'.join(map(re.escape, reserved_tags)) or '(?!)'})\b[^>]*+>?"
    )
    candidates = parse_messages(
        prefilter_by_keywords(events, "<", " USER INPUT ---"), HUMAN, TOOL
    )
    escaped_messages = with_columns_once(
        candidates.where("role = 'human' OR tool IN ('web_fetch', 'web_search')"),
        said="text",
        found=extract_all("said", tag_pattern, 0, any_case=True),
        escaped=f"""if(size(found) = 0, said, array_join(zip_with(split(said, {regex(tag_pattern, any_case=True)}), found,
            (plain, tag) -> plain || replace(replace(coalesce(tag, ''), '<', '&lt;'), '>', '&gt;')), ''))""",
        markers=f"regexp_count(escaped, {regex(BOUNDARY_MARKER)})",
    )
    return escaped_messages.where("size(found) + markers > 0").selectExpr(
        "event_id",
        f"{substitute('escaped', BOUNDARY_MARKER, '[$1]')} AS safe_text",
        "size(found) AS tags",
        "markers",
    )
