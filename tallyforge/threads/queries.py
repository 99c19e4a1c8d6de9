"""Conversation jobs that read `run_events`, `threads_meta` and `thread_checkpoints` from a data directory."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions.expressions import is_in
from tallyforge.plans.lineage import scratch_folder
from tallyforge.sources.tables import read_table
from tallyforge.threads import export, history, lineage, search, state, structure
from tallyforge.threads.search import ThreadFilter

SAVED_SEARCHES = {
    "pinned": ThreadFilter({"pinned": True}),
    "priority_int": ThreadFilter({"priority": 1}),
    "priority_number": ThreadFilter({"priority": 1.0}),
    "priority_null": ThreadFilter({"priority": None}),
    "idle_web": ThreadFilter({"source": "web"}, status="idle"),
}


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_events", spread=True)


def _read_history_page(
    spark: SparkSession,
    data_dir: str,
    paginate: Callable[[DataFrame], DataFrame],
    threads: Sequence[str] | None = None,
) -> DataFrame:
    thread_filter = "true" if threads is None else is_in("thread_id", threads)
    events = _read_events(spark, data_dir).where(thread_filter)
    runs, feedback_log = (
        read_table(spark, data_dir, table).where(thread_filter)
        for table in ("runs", "feedback_log")
    )
    return history.with_message_text(
        paginate(history.get_visible_messages(events, runs, feedback_log)), events
    )


def thread_search(
    spark: SparkSession, data_dir: str, limit: int = 100, offset: int = 0
) -> DataFrame:
    """Return each user's most recent threads for five saved, type-strict metadata searches."""
    return search.search_threads(
        read_table(spark, data_dir, "threads_meta"), SAVED_SEARCHES, limit, offset
    )


def thread_history(
    spark: SparkSession, data_dir: str, page_size: int = 50
) -> DataFrame:
    """Return each thread's visible messages with page numbers, run durations and feedback."""
    pages = _read_history_page(
        spark, data_dir, partial(history.number_pages, page_size=page_size)
    )
    return pages.selectExpr(
        "thread_id",
        "seq",
        "run_id",
        "role",
        "text",
        "page",
        "duration_seconds",
        "rating",
    )


def thread_history_page(
    spark: SparkSession,
    data_dir: str,
    limit: int = 50,
    before_seq: int | None = None,
    after_seq: int | None = None,
    threads: list[str] | None = None,
) -> DataFrame:
    """Return one page of history (the latest by default) for some or all threads, with a `has_more` flag."""
    return _read_history_page(
        spark,
        data_dir,
        lambda df: history.paginate_messages(df, limit, before_seq, after_seq),
        threads,
    )


def thread_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts per thread and role, with the seq of the last visible AI message."""
    return history.count_messages(read_table(spark, data_dir, "run_events"))


def subtask_timelines(
    spark: SparkSession,
    data_dir: str,
    page_size: int = 500,
    user_id: str | None = None,
    event_types: Sequence[str] = history.SUBTASK_EVENTS,
    task_id: str | None = None,
    after_seq: int | None = None,
) -> DataFrame:
    """Return the ordered, paginated events of each delegated subtask."""
    events = read_table(spark, data_dir, "run_events")
    return history.paginate_subtask_events(
        events, page_size, user_id, event_types, task_id, after_seq
    )


def chat_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    turns_per_record: int = export.TURNS_PER_RECORD,
) -> DataFrame:
    """Export each thread's title and cleaned turns as JSON, splitting long threads into numbered records."""
    threads = read_table(spark, data_dir, "threads_meta")
    output = output or scratch_folder(spark, "chats")
    return export.export_chats(
        _read_events(spark, data_dir), threads, output, turns_per_record
    )


def citation_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sources cited in each thread's AI messages, with counts, domains and titles."""
    return export.extract_cited_sources(_read_events(spark, data_dir))


def turn_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each conversation into human, processing, subagent, files, clarification and answer groups."""
    return structure.group_turns(_read_events(spark, data_dir))


def compaction_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split oversized conversations into turns to summarize and turns to keep."""
    return structure.split_for_compaction(_read_events(spark, data_dir))


def checkpoint_replay_bases(
    spark: SparkSession, data_dir: str, max_depth: int = 400
) -> DataFrame:
    """Return the ancestor checkpoint to replay each message from, or the reason none was found."""
    return lineage.find_replay_bases(
        read_table(spark, data_dir, "thread_checkpoints"), max_depth
    )


def message_state_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each conversation from its log of message inserts, updates and deletes."""
    return state.replay_messages(read_table(spark, data_dir, "thread_checkpoints"))


def thread_state_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each thread's current artifacts, images, to-dos, goal, tools and skills."""
    return state.replay_state(read_table(spark, data_dir, "thread_checkpoints"))


def delegation_state_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the state of each thread's delegated tasks. Tasks with a terminal status are never reopened."""
    return state.replay_delegations(read_table(spark, data_dir, "thread_checkpoints"))
