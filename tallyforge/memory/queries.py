"""Memory jobs that read `memory_facts`, `memory_updates` and `run_events` from a data directory."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyforge.memory import extraction, facts, replies, transcripts, updating, upkeep
from tallyforge.memory.facts import FactQuery
from tallyforge.memory.learning import LearningPipeline
from tallyforge.plans.lineage import scratch_folder
from tallyforge.sources.tables import read_table

NOW = datetime(2026, 4, 1, tzinfo=UTC)

SAVED_SEARCHES = {
    "any": FactQuery(" Python "),
    "preference": FactQuery("PYTHON", category="preference"),
    "blank": FactQuery(" "),
}


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "memory_facts")


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "memory_updates")


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_events", spread=True)


def memory_update(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply queued model replies to every memory, save the result, and report the kept, deleted and added facts."""
    store = updating.FactStore(spark, output or scratch_folder(spark, "memory"))
    stored_facts = _facts(spark, data_dir)
    store.process(stored_facts, _read_updates(spark, data_dir))
    return updating.describe_changes(stored_facts, store.changes())


def memory_reply_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract validated fact proposals from raw model replies, flagging invalid and unsafe replies."""
    return replies.proposed_facts(_read_updates(spark, data_dir))


def model_fact_extraction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: Callable[[str], str] = extraction.quote_user_requests,
    lines_per_part: int = transcripts.LINES_PER_PART,
) -> DataFrame:
    """Send every transcript to a model (a built-in baseline by default) and collect the replies."""
    transcript_parts = thread_transcripts(spark, data_dir, lines_per_part)
    return extraction.extract_with_model(
        transcript_parts, model, output or scratch_folder(spark, "replies")
    )


def memory_learning_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: Callable[[str], str] = extraction.repeat_user_lines,
    lines_per_part: int = transcripts.LINES_PER_PART,
) -> DataFrame:
    """Send every conversation to a model, validate the proposed facts and merge them into the saved memories."""
    pipeline = LearningPipeline(spark, output or scratch_folder(spark, "learnt"))
    threads = read_table(spark, data_dir, "threads_meta")
    return pipeline.run(
        _read_events(spark, data_dir),
        threads,
        _facts(spark, data_dir),
        model,
        lines_per_part,
    )


def memory_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transcript lines used for fact extraction: user-authored turns and final agent responses."""
    return transcripts.build_transcript_lines(_read_events(spark, data_dir)).drop(
        "length"
    )


def thread_transcripts(
    spark: SparkSession, data_dir: str, lines_per_part: int = transcripts.LINES_PER_PART
) -> DataFrame:
    """Build a prompt-ready transcript for each thread, splitting long threads into numbered parts."""
    return transcripts.build_thread_transcripts(
        _read_events(spark, data_dir), lines_per_part
    )


def memory_signals(
    spark: SparkSession, data_dir: str, rules_dir: str | None = None
) -> DataFrame:
    """Detect whether each conversation ends with a correction or positive reinforcement from the user."""
    return transcripts.detect_closing_signals(
        _read_events(spark, data_dir), transcripts.load_signal_rules(spark, rules_dir)
    )


def stale_fact_review(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Review expired facts, applying proposed removals and lifetime extensions within safety limits."""
    return upkeep.review_stale_facts(
        _facts(spark, data_dir), _read_updates(spark, data_dir), now
    )


def consolidation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select merge candidates from the most fragmented categories of each memory."""
    return upkeep.select_merge_candidates(_facts(spark, data_dir))


def fact_consolidation(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Merge proposed groups of facts into single facts, without inflating confidence or lifetime."""
    return upkeep.plan_merges(
        _facts(spark, data_dir), _read_updates(spark, data_dir), now
    ).drop("category")


def consolidation_change_set(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return the upserts and deletes needed to consolidate the fact table, with their expected revisions."""
    stored_facts = _facts(spark, data_dir)
    return updating.diff_facts(
        stored_facts,
        upkeep.apply_merges(
            stored_facts,
            upkeep.plan_merges(stored_facts, _read_updates(spark, data_dir), now),
        ),
    )


def memory_injection(
    spark: SparkSession, data_dir: str, budget: int = 2000, correction_budget: int = 500
) -> DataFrame:
    """Select the facts from each memory that fit a prompt's token budget, prioritizing corrections."""
    return facts.pack_for_prompt(_facts(spark, data_dir), budget, correction_budget)


def fact_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each memory's highest-confidence matches for the three saved searches."""
    return facts.search_facts(_facts(spark, data_dir), SAVED_SEARCHES)
