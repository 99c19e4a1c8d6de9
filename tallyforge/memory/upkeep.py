"""Memory maintenance: review stale facts and merge fragmented ones to keep memories small and current."""

from datetime import datetime

from pyspark.sql import DataFrame

from tallyforge.functions import json
from tallyforge.functions.expressions import literal, aliased_columns
from tallyforge.functions.text import trim_to_null, trim
from tallyforge.functions.values import (
    MICROS_PER_DAY,
    format_iso_timestamp,
    micros_between,
    parse_timestamp,
)
from tallyforge.memory.facts import (
    FACT_KEYS,
    LIFETIME_DAYS,
    MAX_NEW_LIFETIME_DAYS,
    MEMORY_KEYS,
    MIN_CONFIDENCE,
    PROTECTED_CATEGORY,
    STORED_ORDER,
    clamp_confidence,
)
from tallyforge.memory.replies import parse_accepted_replies
from tallyforge.operators.joins import null_safe_join
from tallyforge.operators.ranking import top_k
from tallyforge.operators.reshape import union_all
from tallyforge.plans.lineage import checkpoint
from tallyforge.plans.sharing import with_columns_once, share_exchange

MAX_EXTENDED_DAYS = 3650

MIN_FRAGMENTED_GROUP_SIZE = 8
MAX_SOURCES = 8
MAX_GROUPS = 3
DEFAULT_MERGE_CONFIDENCE = 0.9


def review_stale_facts(
    facts: DataFrame, updates: DataFrame, now: datetime, max_removals: int = 10
) -> DataFrame:
    """Return each expired fact with an `action` (remove, extend or keep) derived from its memory's replies.

    To stop a model from emptying a memory, only stale facts are affected, and at most `max_removals` are removed per
    memory, lowest confidence first.
    """
    facts_with_age = with_columns_once(
        facts, age=micros_between(parse_timestamp("created_at"), literal(now))
    )
    stale_facts = facts_with_age.where(
        f"category IS DISTINCT FROM '{PROTECTED_CATEGORY}' AND age > {LIFETIME_DAYS} * {MICROS_PER_DAY}"
    )
    to_remove, to_extend = (
        json.items("update", f"$.staleFactsTo{action}")
        for action in ("Remove", "Extend")
    )
    requested_days = json.number("entry", "$.extend_by_days")
    capped_days = f"floor(least({requested_days}, {MAX_EXTENDED_DAYS}))"
    requests = (
        parse_accepted_replies(updates)
        .selectExpr(
            *MEMORY_KEYS,
            "update_id",
            f"size({to_remove}) AS removing",
            f"posexplode(concat({to_remove}, {to_extend})) AS (index, entry)",
        )
        .groupBy(*MEMORY_KEYS, *aliased_columns(fact_id=json.string("entry", "$.id")))
        .agg(
            *aliased_columns(
                unwanted="bool_or(index < removing)",
                extra_days=f"max_by({capped_days}, struct(update_id, index)) FILTER (WHERE {requested_days} >= 1)",
            )
        )
    )
    fact_ages = stale_facts.selectExpr(
        *FACT_KEYS,
        "seq",
        f"{clamp_confidence()} AS confidence",
        f"age div {MICROS_PER_DAY} AS age_days",
    )
    reviewed = share_exchange(fact_ages.join(requests, FACT_KEYS, "left"))
    least_confident = top_k(
        reviewed.where("unwanted"),
        MEMORY_KEYS,
        f"confidence, {STORED_ORDER}",
        max_removals,
    )
    removals = least_confident.selectExpr(*FACT_KEYS, "position")
    should_extend = "NOT unwanted AND extra_days IS NOT NULL"
    return reviewed.join(removals, FACT_KEYS, "left").selectExpr(
        *FACT_KEYS,
        "age_days",
        f"CASE WHEN position IS NOT NULL THEN 'remove' WHEN {should_extend} THEN 'extend' ELSE 'keep' END AS action",
        f"if({should_extend}, least(age_days + extra_days, {MAX_EXTENDED_DAYS}), NULL) AS new_valid_days",
    )


def _find_mergeable_facts(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return facts in non-blank, unprotected categories, and the fragmented categories with their `group_size`."""
    eligible_facts = facts.selectExpr(
        "* EXCEPT (category)", f"{trim('category')} AS category"
    )
    eligible_facts = eligible_facts.where(
        f"category NOT IN ('', '{PROTECTED_CATEGORY}')"
    )
    group_sizes = eligible_facts.groupBy(*MEMORY_KEYS, "category").agg(
        *aliased_columns(group_size="count(*)")
    )
    return eligible_facts, group_sizes.where(
        f"group_size >= {MIN_FRAGMENTED_GROUP_SIZE}"
    )


def select_merge_candidates(facts: DataFrame) -> DataFrame:
    """Select the first facts in each memory's most fragmented categories as merge candidates for a model."""
    eligible_facts, fragmented_groups = _find_mergeable_facts(facts)
    largest_groups = top_k(
        fragmented_groups,
        MEMORY_KEYS,
        "group_size DESC, category",
        MAX_GROUPS,
        "group_rank",
    )
    candidates = top_k(
        eligible_facts.selectExpr(*FACT_KEYS, "category", "seq"),
        [*MEMORY_KEYS, "category"],
        STORED_ORDER,
        MAX_SOURCES,
    )
    return candidates.join(largest_groups, [*MEMORY_KEYS, "category"]).selectExpr(
        *FACT_KEYS, "category", "group_rank", "group_size", "position"
    )


def _validate_merges(facts: DataFrame, updates: DataFrame, now: datetime) -> DataFrame:
    """Return the individually valid merge proposals, with confidence and lifetime capped by their source facts."""
    entries = parse_accepted_replies(updates).selectExpr(
        *MEMORY_KEYS,
        "update_id",
        f"posexplode({json.array('update', '$.factsToConsolidate')}) AS (index, entry)",
    )
    proposals = (
        with_columns_once(
            entries,
            source_ids=f"sort_array(array_except({json.strings('entry', '$.sourceIds')}, array('')))",
        )
        .selectExpr(
            "update_id",
            "index + 1 AS position",
            *MEMORY_KEYS,
            "source_ids",
            f"{trim_to_null(json.string('entry', '$.consolidated.content'))} AS content",
            f"{trim_to_null(json.string('entry', '$.consolidated.category'))} AS category",
            f"{json.number('entry', '$.consolidated.confidence')} AS asked",
        )
        .where(f"content IS NOT NULL AND size(source_ids) BETWEEN 2 AND {MAX_SOURCES}")
    )
    eligible_facts, fragmented_groups = _find_mergeable_facts(facts)
    source_facts = null_safe_join(
        eligible_facts, fragmented_groups, [*MEMORY_KEYS, "category"], "semi"
    ).selectExpr(
        *FACT_KEYS,
        f"{clamp_confidence()} AS confidence",
        f"unix_micros(coalesce({parse_timestamp('created_at')}, {literal(now)})) AS born",
        f"born + {LIFETIME_DAYS} * {MICROS_PER_DAY} AS deadline",
    )
    days_to_expiry = f"(min(deadline) - max(born)) div {MICROS_PER_DAY}"
    return (
        null_safe_join(
            proposals.selectExpr("*", "explode(source_ids) AS fact_id"),
            source_facts,
            FACT_KEYS,
        )
        .groupBy(*proposals.columns)
        .agg(
            *aliased_columns(
                found="count(*)",
                confidence=f"least(coalesce(asked, {literal(DEFAULT_MERGE_CONFIDENCE)}), max(confidence))",
                created_at="timestamp_micros(max(born))",
                expected_valid_days=f"least(greatest({days_to_expiry}, 1), {MAX_NEW_LIFETIME_DAYS})",
            )
        )
        .where(f"found = size(source_ids) AND confidence >= {literal(MIN_CONFIDENCE)}")
        .drop("found", "asked")
    )


def plan_merges(facts: DataFrame, updates: DataFrame, now: datetime) -> DataFrame:
    """Select each memory's first MAX_GROUPS valid merge proposals with disjoint source facts.

    A merged fact's confidence is capped at the maximum of its sources. It inherits their latest creation time and
    earliest expiry. Each pass selects the earliest proposal per memory and discards those that overlap it.
    """
    remaining = checkpoint(_validate_merges(facts, updates, now))
    merges = []
    for _ in range(MAX_GROUPS):
        earliest = share_exchange(
            remaining.groupBy(*MEMORY_KEYS).agg(
                *aliased_columns(merge=f"min(struct({', '.join(remaining.columns)}))")
            )
        )
        merges.append(earliest.selectExpr("merge.*"))
        remaining = (
            null_safe_join(remaining, earliest, MEMORY_KEYS)
            .where("NOT arrays_overlap(source_ids, merge.source_ids)")
            .drop("merge")
        )
    return union_all(merges)


def apply_merges(facts: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each merge's source facts with the merged fact, which inherits their lowest `seq`."""
    merges = checkpoint(merges)
    merge_sources = merges.selectExpr(
        *MEMORY_KEYS, "update_id", "position", "explode(source_ids) AS fact_id"
    )
    first_seqs = (
        facts.join(merge_sources, FACT_KEYS)
        .groupBy("update_id", "position")
        .agg(*aliased_columns(seq="min(seq)"))
    )
    merged_facts = merges.join(first_seqs, ["update_id", "position"]).selectExpr(
        *MEMORY_KEYS,
        "format_string('fact_m%d_%d', update_id, position) AS fact_id",
        "seq",
        "content",
        "coalesce(category, 'context') AS category",
        "confidence",
        f"{format_iso_timestamp('created_at')} AS created_at",
        "expected_valid_days",
        "1L AS revision",
    )
    return union_all(
        [facts.join(merge_sources, FACT_KEYS, "anti"), merged_facts]
    ).selectExpr(*facts.columns)
