"""Classify tool results by outcome and error type, and detect error pages returned as successes."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyforge.functions import json
from tallyforge.functions.expressions import first_matching_label, is_in
from tallyforge.functions.patterns import extract, extract_all, matches, substitute
from tallyforge.functions.text import contains_any, trim
from tallyforge.operators.joins import with_group_aggregates
from tallyforge.plans.sharing import with_columns_once, shuffle_once
from tallyforge.runs.messages import TOOL, prefilter_by_keywords, parse_messages

# Values of an "error" field that indicate no error.
NO_ERROR_VALUES = ["", "none", "null", "false", "no", "ok", "success", "n/a"]

# Phrases that indicate an incomplete result.
PARTIAL_PHRASES = [
    "partial results",
    "limited results",
    "truncated",
    "results may be incomplete",
    "no results found",
    "no content found",
    "no images found",
]


@dataclass(frozen=True)
class ErrorClass:
    """An error category, its recommended next action, and whether the agent can recover on its own."""

    name: str
    next_action: str
    recoverable: bool
    keywords: Sequence[str] = ()


# Order matters: an error is assigned to the first class with a keyword in its text.
ERROR_CLASSES = (
    ErrorClass(
        "auth",
        "stop",
        False,
        ["401", "403", "unauthorized", "authentication", "invalid api key"],
    ),
    ErrorClass("rate_limited", "summarize", False, ["rate limit", "rate_limit"]),
    ErrorClass(
        "transient",
        "try_alternative",
        False,
        [
            "timeout",
            "timed out",
            "connection",
            "network error",
            "temporarily unavailable",
        ],
    ),
    ErrorClass(
        "config",
        "stop",
        False,
        [
            "not configured",
            "not installed",
            "missing required",
            "disabled",
            "no api key",
        ],
    ),
    ErrorClass(
        "permission",
        "try_alternative",
        True,
        ["permission denied", "access denied", "path traversal", "forbidden"],
    ),
    ErrorClass(
        "no_results",
        "rewrite_query",
        True,
        ["no results", "no content found", "no images found"],
    ),
    ErrorClass(
        "not_found",
        "rewrite_query",
        True,
        ["not found", "no such file", "does not exist", "404"],
    ),
    ErrorClass(
        "internal", "stop", False, ["unexpected error", "internal error", "500"]
    ),
)
UNKNOWN_ERROR = ErrorClass("unknown", "try_alternative", True)

# Error class -> HTTP reason phrases found in error page titles. The prefix matches words that may precede them.
ERROR_PAGE_PHRASES = {
    "auth": ["unauthorized", "proxy authentication required"],
    "permission": ["forbidden", "access denied", "permission denied"],
    "not_found": ["not found"],
    "rate_limited": ["too many requests"],
    "internal": ["internal server error", "not implemented"],
    "transient": [
        "bad gateway",
        "service unavailable",
        "service temporarily unavailable",
        "gateway timeout",
    ],
}
ERROR_PAGE_PREFIX = (
    r"^(?:(?:http|error|page|the|file|or|directory|url|resource|[45]\d\d) )*+"
)

_OBJECT_START = r"^\s*\{"
_FIRST_LINE = r"\S.*"


def with_outcomes(messages: DataFrame) -> DataFrame:
    """Add `outcome` (success, partial or error) and `error_text` to the tool results in parsed messages."""
    error_message = json.string("reported")
    outcome_cases = [
        ("said IS NULL", None),
        ("error_text IS NOT NULL", "error"),
        (contains_any("lowered", PARTIAL_PHRASES), "partial"),
    ]
    return with_columns_once(
        messages,
        said="if(role = 'tool', text, NULL)",
        reported=f"if({matches('said', _OBJECT_START)}, {json.field(json.parse('said'), '$.error')}, NULL)",
        error_text=f"""CASE
            WHEN NOT {is_in(f"lower({trim(error_message)})", NO_ERROR_VALUES)} THEN {error_message}
            WHEN startswith(said, 'Error:') OR status = 'error' THEN said
        END""",
        lowered="if(error_text IS NULL, lower(said), NULL)",
        outcome=first_matching_label(outcome_cases, "success"),
    )


def classify_results(events: DataFrame) -> DataFrame:
    """Parse the tool results in an event log and classify them using `with_outcomes`."""
    return with_outcomes(parse_messages(events, TOOL))


def outcomes_with_error_rates(events: DataFrame) -> DataFrame:
    """Return each result's outcome along with its tool's error rate."""
    outcomes = classify_results(events).selectExpr(
        "event_id", "tool", "outcome", "error_text"
    )
    return with_group_aggregates(
        shuffle_once(outcomes), ["tool"], tool_error_rate="avg(int(outcome = 'error'))"
    )


def error_type(error_text: str) -> str:
    """Build a SQL expression that maps error text to a class name in ERROR_CLASSES.

    Status codes match on word boundaries, so '4040 rows' does not match 404.
    """

    def build_pattern(keywords: Sequence[str]) -> str:
        return "|".join(
            rf"\b{word}\b" if word.isdigit() else re.escape(word) for word in keywords
        )

    cases = (
        (
            matches(error_text, build_pattern(error_class.keywords), any_case=True),
            error_class.name,
        )
        for error_class in ERROR_CLASSES
    )
    return first_matching_label(cases, UNKNOWN_ERROR.name)


def classify_errors(events: DataFrame) -> DataFrame:
    """Return failed results with their error class, next action and recoverability."""

    def attribute_expr(attribute: str) -> str:
        cases = (
            (f"error_type = '{error_class.name}'", getattr(error_class, attribute))
            for error_class in ERROR_CLASSES
        )
        return f"{first_matching_label(cases, getattr(UNKNOWN_ERROR, attribute))} AS {attribute}"

    errors = with_columns_once(
        classify_results(events).where("error_text IS NOT NULL"),
        error_type=error_type("error_text"),
    )
    return errors.selectExpr(
        "event_id",
        "tool",
        "error_type",
        attribute_expr("next_action"),
        attribute_expr("recoverable"),
    )


def find_error_pages(events: DataFrame) -> DataFrame:
    """Return fetched pages whose first line contains only an HTTP error, such as '# 404 Not Found'."""
    words = extract_all(f"lower({extract('text', _FIRST_LINE, 0)})", "[a-z0-9]+")
    pages = with_columns_once(
        parse_messages(prefilter_by_keywords(events, "web_fetch"), TOOL).where(
            "tool = 'web_fetch'"
        ),
        phrase=substitute(f"array_join({words}, ' ')", ERROR_PAGE_PREFIX, ""),
        error_type=first_matching_label(
            (is_in("phrase", phrases), class_name)
            for class_name, phrases in ERROR_PAGE_PHRASES.items()
        ),
    )
    return pages.where("error_type IS NOT NULL").selectExpr(
        "event_id", "phrase", "error_type"
    )
