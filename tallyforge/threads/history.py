"""User-facing thread history: paginated messages and subtask timelines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyforge.functions import json
from tallyforge.functions.expressions import all_of, literal, aliased_columns, is_in
from tallyforge.functions.values import MICROS_PER_SECOND, micros_between
from tallyforge.operators.joins import null_safe_join
from tallyforge.operators.ranking import top_k
from tallyforge.operators.reshape import union_all
from tallyforge.operators.sequences import first_value, look_back, row_number
from tallyforge.plans.sharing import with_columns_once
from tallyforge.runs.feedback import FEEDBACK_KEYS, get_latest_ratings
from tallyforge.runs.messages import (
    AI,
    EVENT_TYPES,
    RUN_KEYS,
    parse_message_metadata,
    parse_messages,
)

SUBTASK_EVENTS = ("subagent.start", "subagent.step", "subagent.end")

_IS_VISIBLE = "caller_kind != 'middleware'"


def _summarize_runs(
    events: DataFrame, runs: DataFrame, feedback_log: DataFrame
) -> DataFrame:
    """Return one narrow row per run with its superseded flag, duration and rating."""
    superseded_run_id = json.string(
        json.parse("metadata_json"), "$.regenerate_from_run_id"
    )
    answers = (
        parse_message_metadata(events, AI)
        .where(_IS_VISIBLE)
        .groupBy(*RUN_KEYS)
        .agg(*aliased_columns(last="max(struct(seq, user_id))"))
    )
    last_answers = answers.selectExpr(
        *RUN_KEYS, "last.user_id", "last.seq AS rated_seq"
    )
    run_attributes = union_all(
        [
            runs.where("status = 'success'").selectExpr(
                "thread_id",
                f"nullif({superseded_run_id}, '') AS run_id",
                "true AS superseded",
            ),
            runs.selectExpr(
                *RUN_KEYS,
                f"{micros_between('created_at', 'updated_at')} div {MICROS_PER_SECOND} AS seconds",
            ),
            null_safe_join(
                last_answers, get_latest_ratings(feedback_log), FEEDBACK_KEYS
            ).drop("user_id"),
        ]
    )
    return run_attributes.groupBy(*RUN_KEYS).agg(
        *aliased_columns(
            **{
                name: f"max({name})"
                for name in run_attributes.columns
                if name not in RUN_KEYS
            }
        )
    )


def get_visible_messages(
    events: DataFrame, runs: DataFrame, feedback_log: DataFrame
) -> DataFrame:
    """Return each thread's messages, excluding middleware messages and runs superseded by a successful regeneration.

    AI messages include the run's duration, and the last one in a run also includes its user's rating. Message bodies
    are not read, so pagination works on narrow rows; use `with_message_text` to fetch text for the selected rows.
    """
    messages = (
        parse_message_metadata(events)
        .where(_IS_VISIBLE)
        .selectExpr("event_id", "thread_id", "seq", "run_id", "role")
    )
    return (
        null_safe_join(
            messages, _summarize_runs(events, runs, feedback_log), RUN_KEYS, "left"
        )
        .where("superseded IS NULL")
        .selectExpr(
            *messages.columns,
            "if(role = 'ai', seconds, NULL) AS duration_seconds",
            "if(seq = rated_seq, rating, NULL) AS rating",
        )
    )


def with_message_text(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Replace `event_id` with `text` in rows from `get_visible_messages`, parsing only those messages' bodies."""
    bodies = events.select("event_id", "event_type", "event_metadata", "content")
    joined = messages.drop("role").join(
        bodies.where(is_in("event_type", EVENT_TYPES.values())), "event_id"
    )
    leading_columns = ["thread_id", "seq", "run_id", "role"]
    return parse_messages(joined).select(
        *leading_columns, "text", *messages.drop("event_id", *leading_columns).columns
    )


def number_pages(messages: DataFrame, page_size: int = 50) -> DataFrame:
    """Add a `page` number to each message, where page 1 holds the thread's newest messages."""
    numbered = look_back(messages, ["thread_id"], ["-seq"], place=row_number())
    return numbered.selectExpr(
        *messages.columns, f"(place - 1) div {page_size:d} + 1 AS page"
    )


def paginate_messages(
    messages: DataFrame,
    limit: int = 50,
    before_seq: int | None = None,
    after_seq: int | None = None,
) -> DataFrame:
    """Return one page of messages per thread, with a `has_more` flag.

    The page holds the earliest matches if `after_seq` is given, otherwise the latest. Both cursors are exclusive.
    """
    bounds = [
        f"seq {op} {cursor:d}"
        for op, cursor in (("<", before_seq), (">", after_seq))
        if cursor is not None
    ]
    ranked = top_k(
        messages.where(all_of(bounds)),
        ["thread_id"],
        "seq DESC" if after_seq is None else "seq",
        limit + 1,
    )
    flagged = ranked.selectExpr(
        "*", f"max(position) OVER (PARTITION BY thread_id) > {limit:d} AS has_more"
    )
    return flagged.where(f"position <= {limit:d}").drop("position")


def count_messages(events: DataFrame) -> DataFrame:
    """Return each thread's message counts by role and the seq of its last visible AI message, without reading bodies."""
    role_counts = {
        f"{role}_messages": f"count_if(role = '{role}')"
        for role in ("human", "ai", "tool")
    }
    last_ai_seq = f"max(if(role = 'ai' AND {_IS_VISIBLE}, seq, NULL))"
    return (
        parse_message_metadata(events)
        .groupBy("thread_id")
        .agg(
            *aliased_columns(
                messages="count(*)", **role_counts, last_ai_seq=last_ai_seq
            )
        )
    )


def filter_events(
    events: DataFrame,
    user_id: str | None = None,
    event_types: Sequence[str] | None = None,
    task_id: str | None = None,
    after_seq: int | None = None,
) -> DataFrame:
    """Return events matching all given filters, with `task_id` extracted from metadata. `after_seq` is exclusive."""
    comparisons = {"user_id =": user_id, "task_id =": task_id, "seq >": after_seq}
    conditions = [
        f"{comparison} {literal(value)}"
        for comparison, value in comparisons.items()
        if value is not None
    ]
    conditions += [] if event_types is None else [is_in("event_type", event_types)]
    return with_columns_once(
        events, task_id=json.string(json.parse("event_metadata"), "$.task_id")
    ).where(all_of(conditions))


def paginate_subtask_events(
    events: DataFrame,
    page_size: int = 500,
    user_id: str | None = None,
    event_types: Sequence[str] = SUBTASK_EVENTS,
    task_id: str | None = None,
    after_seq: int | None = None,
) -> DataFrame:
    """Paginate each subtask's events in order, with the time elapsed since the first. Filters apply before pagination."""
    columns = ["thread_id", "seq", "run_id", "task_id", "event_type"]
    filtered = filter_events(events, user_id, event_types, task_id, after_seq)
    task_events = filtered.where("task_id != ''").selectExpr(*columns, "created_at")
    numbered = look_back(
        task_events,
        [*RUN_KEYS, "task_id"],
        ["seq"],
        position=row_number(),
        began=first_value("created_at"),
    )
    return numbered.selectExpr(
        *columns,
        "position",
        f"(position - 1) div {page_size:d} + 1 AS page",
        f"{micros_between('began', 'created_at')} div 1000 AS elapsed_ms",
    )
