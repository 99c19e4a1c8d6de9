"""Write the durable event log from streaming sources."""

from functools import partial

from pyspark.sql import DataFrame

from tallyforge.functions import json
from tallyforge.functions.expressions import (
    first_matching_label,
    literal,
    aliased_columns,
    is_in,
)
from tallyforge.functions.text import utf8_prefix
from tallyforge.functions.values import to_local_time
from tallyforge.operators.joins import null_safe_join
from tallyforge.operators.reshape import union_all
from tallyforge.operators.sequences import look_back_by_range, row_number
from tallyforge.plans.actions import run_concurrently
from tallyforge.plans.sharing import with_columns_once
from tallyforge.sources.saved import SavedTable
from tallyforge.streaming.jobs import StreamJob, append_to_files, foreach_batch

MAX_TRACE_BYTES = 10_240
MAX_SUBTASK_CHARS = 8192
TERMINAL_CHUNK_TYPES = [
    "task_completed",
    "task_failed",
    "task_cancelled",
    "task_timed_out",
]

_SUBTASK_CONTENT_SCHEMA = (
    "task_id STRING, status STRING, text STRING, truncated BOOLEAN"
)
_HIGH_WATER_MARKS = {
    "last_seq": "max(seq)",
    "last_record_id": "max(record_id)",
    "last_event_id": "max(event_id)",
}


def log_events(
    events: DataFrame, output: str, max_trace_bytes: int = MAX_TRACE_BYTES
) -> StreamJob:
    """Append all events, including late ones, to a date-partitioned log. Only oversized traces are truncated."""
    log_entries = events.selectExpr(
        "* EXCEPT (content)",
        f"date({to_local_time('created_at')}) AS event_date",
        f"category = 'trace' AND octet_length(content) > {max_trace_bytes:d} AS truncated",
        f"if(truncated, {utf8_prefix('content', max_trace_bytes)}, content) AS content",
        "if(truncated, bigint(octet_length(content)), NULL) AS original_bytes",
    )
    return append_to_files(log_entries, output, "log", "event_date")


def get_events_after(
    log: DataFrame, thread_id: str, last_seen_seq: int, limit: int = 500
) -> DataFrame:
    """Return up to `limit` of a thread's events after `last_seen_seq`, so a reconnecting reader can resume."""
    return (
        log.where(f"thread_id = {literal(thread_id)} AND seq > {last_seen_seq:d}")
        .orderBy("seq")
        .limit(limit)
    )


def parse_subtask_chunks(records: DataFrame) -> DataFrame:
    """Parse valid sub-task chunks from captured records into log events, without assigning `seq` or `event_id`."""

    def string_field(path: str) -> str:
        return json.string("chunk", f"$.{path}")

    chunk_type = string_field("type")
    is_description_valid = f"({json.is_null('chunk', '$.description')} OR {string_field('description')} IS NOT NULL)"
    has_message = f"{json.integer('chunk', '$.message_index')} >= 0 AND {json.is_object('chunk', '$.message')}"
    chunks = with_columns_once(
        records.where(
            "topic = 'run' AND event_name = 'custom' AND thread_id IS NOT NULL AND run_id IS NOT NULL"
        ),
        chunk=json.parse("payload"),
        event_type=first_matching_label(
            [
                (
                    f"{chunk_type} = 'task_started' AND {is_description_valid}",
                    "subagent.start",
                ),
                (f"{chunk_type} = 'task_running' AND {has_message}", "subagent.step"),
                (is_in(chunk_type, TERMINAL_CHUNK_TYPES), "subagent.end"),
            ]
        ),
    ).selectExpr(
        "*",
        f"{string_field('task_id')} AS task_id",
        f"if(event_type = 'subagent.end', substring({chunk_type}, 6), NULL) AS status",
        f"""CASE event_type
            WHEN 'subagent.start' THEN {string_field("description")}
            WHEN 'subagent.step' THEN {string_field("message.content")}
            ELSE coalesce({string_field("result")}, {string_field("error")})
        END AS said""",
        f"event_type != 'subagent.start' AND (length(said) > {MAX_SUBTASK_CHARS}) <=> true AS truncated",
        f"if(truncated, left(said, {MAX_SUBTASK_CHARS}), said) AS text",
    )
    return chunks.where("event_type IS NOT NULL AND task_id != ''").selectExpr(
        "record_id",
        "thread_id",
        "run_id",
        "string(NULL) AS user_id",
        "event_type",
        "'subagent' AS category",
        "to_json(struct(task_id, status, text, truncated)) AS content",
        "to_json(struct(task_id, true AS content_is_json)) AS event_metadata",
        "received_at AS created_at",
    )


def append_subtask_events(
    records: DataFrame, events: DataFrame, output: str
) -> StreamJob:
    """Append streamed sub-task chunks to a saved copy of the `events` log, continuing each thread's `seq` without gaps.

    First deliveries are ordered within a thread, so a record at or below the thread's last `record_id` is a duplicate.
    Per-thread high-water marks are kept in a small state table, so micro-batches never scan the log itself.
    """
    spark = records.sparkSession
    log_table = SavedTable(spark, f"{output}/log")
    state_table = SavedTable(spark, f"{output}/thread_heads", ["thread_id"])
    existing_events = events.selectExpr("*", "bigint(NULL) AS record_id")
    initial_data = {
        log_table: existing_events,
        state_table: existing_events.groupBy("thread_id").agg(
            *aliased_columns(**_HIGH_WATER_MARKS)
        ),
    }
    run_concurrently(
        spark,
        *(
            partial(table.replace, df)
            for table, df in initial_data.items()
            if not table.exists()
        ),
    )

    def process_batch(chunks: DataFrame, batch_id: int) -> None:
        high_water_marks = state_table.read()
        joined = null_safe_join(
            chunks.distinct(), high_water_marks, ["thread_id"], "left"
        )
        new_chunks = joined.where(
            "last_record_id IS NULL OR record_id > last_record_id"
        )
        # Offset the batch's record IDs past the latest event ID to get unique event IDs in arrival order.
        ids = union_all(
            [
                high_water_marks.selectExpr("last_event_id"),
                chunks.selectExpr("record_id"),
            ]
        )
        (id_offset,) = ids.selectExpr(
            "coalesce(max(last_event_id), 0) + 1 - coalesce(min(record_id), 0)"
        ).first()
        new_events = (
            look_back_by_range(
                new_chunks, ["thread_id"], ["record_id"], nth=row_number()
            )
            .selectExpr(
                "*",
                "coalesce(last_seq, 0) + nth AS seq",
                f"record_id + {id_offset} AS event_id",
            )
            .selectExpr(*existing_events.columns)
        )
        log_table.append(new_events, batch_id)
        state_table.upsert(
            new_events.groupBy("thread_id").agg(*aliased_columns(**_HIGH_WATER_MARKS)),
            batch_id,
        )

    def read_appended_events() -> DataFrame:
        content_expr = f"inline(array(from_json(content, '{_SUBTASK_CONTENT_SCHEMA}')))"
        return (
            log_table.read()
            .where("record_id IS NOT NULL")
            .selectExpr(
                "record_id", "thread_id", "run_id", "seq", "event_type", content_expr
            )
        )

    return StreamJob(
        foreach_batch(parse_subtask_chunks(records), output, process_batch),
        read_appended_events,
    )
