"""Search stored facts and pack them into a prompt's token budget."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import all_matching_labels, literal
from tallyforge.functions.text import (
    count_cjk_characters,
    escape_html,
    estimate_tokens,
    is_blank,
    trim_to_null,
    trim,
)
from tallyforge.functions.values import finite_or_null
from tallyforge.operators.ranking import top_k
from tallyforge.plans.sharing import with_columns_once

MEMORY_KEYS = ["user_id", "agent_name"]
FACT_KEYS = [*MEMORY_KEYS, "fact_id"]
STORED_ORDER = "seq, fact_id"

# Corrections never expire, are never merged, and appear first in the prompt.
PROTECTED_CATEGORY = "correction"

DEFAULT_LIFETIME_DAYS = 90
MAX_NEW_LIFETIME_DAYS = 1800
MIN_CONFIDENCE = 0.7

# Cap lifetimes to avoid overflow. No two parseable timestamps are further apart, so comparisons are unaffected.
_LIFETIME_CAP_DAYS = 10_000_000
LIFETIME_DAYS = f"if(expected_valid_days > 0, least(expected_valid_days, {_LIFETIME_CAP_DAYS}), {DEFAULT_LIFETIME_DAYS})"

# Token count of the shortest possible line, "- [c | 0.00] x". Bounds the number of facts that fit in a budget.
_MIN_TOKENS_PER_LINE = 3


def clamp_confidence(default: float = 0.5) -> str:
    """Return a SQL expression that clamps `confidence` to [0, 1], using `default` for null, NaN and infinity."""
    return f"least(greatest(coalesce({finite_or_null('confidence')}, {literal(default)}), 0D), 1D)"


@dataclass(frozen=True)
class FactQuery:
    """A case-insensitive phrase search with an optional category filter. A blank phrase matches nothing."""

    phrase: str
    category: str | None = None

    def condition(self) -> str:
        """Return the SQL predicate that selects matching facts."""
        phrase = self.phrase.strip().lower()
        in_category = (
            "true" if self.category is None else f"category = {literal(self.category)}"
        )
        return (
            f"{in_category} AND contains(lower(content), {literal(phrase)})"
            if phrase
            else "false"
        )


def search_facts(
    facts: DataFrame, searches: Mapping[str, FactQuery], limit: int = 5
) -> DataFrame:
    """Return the top `limit` matches by confidence for each memory and named search, in a single pass."""
    matching_searches = all_matching_labels(
        (query.condition(), name) for name, query in searches.items()
    )
    matches = facts.selectExpr(
        f"explode({matching_searches}) AS search_name",
        *FACT_KEYS,
        "seq",
        f"{clamp_confidence()} AS confidence",
    )
    top_matches = top_k(
        matches,
        ["search_name", *MEMORY_KEYS],
        f"confidence DESC, {STORED_ORDER}",
        limit,
    )
    return top_matches.selectExpr("search_name", *FACT_KEYS, "position", "confidence")


def pack_for_prompt(
    facts: DataFrame, budget: int = 2000, correction_budget: int = 500
) -> DataFrame:
    """Format each memory's facts as prompt lines within a token budget: corrections first, then by confidence.

    Corrections and other facts are ranked separately. Each group is cut off at the first fact that exceeds its budget,
    so a short, low-confidence fact never displaces a long, high-confidence one. One token is reserved for the
    separator between the groups.
    """
    line_expr = f"""concat('- [', {escape_html(f"coalesce({trim_to_null('category')}, 'context')")}, ' | ',
        string(CAST(weight AS DECIMAL(3, 2))), '] ', {escape_html(trim("content"))},
        coalesce(if(protected, ' (avoid: ' || {escape_html(trim_to_null("source_error"))} || ')', NULL), ''))"""
    candidates = facts.where(f"NOT {is_blank('content')}").selectExpr(
        "*",
        f"{clamp_confidence(0.0)} AS weight",
        f"{trim('category')} <=> '{PROTECTED_CATEGORY}' AS protected",
    )
    max_lines = max(budget, correction_budget) // _MIN_TOKENS_PER_LINE
    top_candidates = top_k(
        candidates,
        [*MEMORY_KEYS, "protected"],
        f"weight DESC, {STORED_ORDER}",
        max_lines,
        "place",
    )
    partition_clause = f"PARTITION BY {', '.join(MEMORY_KEYS)}"
    is_selected_correction = f"protected AND spent <= {correction_budget:d}"
    return (
        with_columns_once(top_candidates, line=line_expr)
        .selectExpr(
            "*",
            f"int({estimate_tokens('length(line) + int(place > 1)', count_cjk_characters('line'))}) AS tokens",
        )
        .selectExpr(
            "*",
            f"sum(tokens) OVER ({partition_clause}, protected ORDER BY place) AS spent",
        )
        .selectExpr(
            "*",
            f"max(if({is_selected_correction}, spent, 0)) OVER ({partition_clause}) AS spent_first",
            f"max(if({is_selected_correction}, place, 0)) OVER ({partition_clause}) AS placed_first",
        )
        .where(
            f"spent <= if(protected, {correction_budget:d}, {budget - 1:d} - spent_first)"
        )
        .selectExpr(
            *FACT_KEYS,
            "place + if(protected, 0, placed_first) AS position",
            "line",
            "tokens",
        )
    )
