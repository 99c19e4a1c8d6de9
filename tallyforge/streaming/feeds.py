"""Streaming jobs over captured feeds: memory requests, answer deltas, chat messages and webhooks."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tallyforge.functions import json
from tallyforge.functions.expressions import (
    all_of,
    first_matching_label,
    literal,
    aliased_columns,
    is_in,
)
from tallyforge.functions.patterns import matches, escape_regex
from tallyforge.functions.values import MICROS_PER_SECOND, micros_between
from tallyforge.operators.folds import fold_in_order
from tallyforge.operators.joins import null_safe_join, with_group_aggregates
from tallyforge.operators.reshape import union_all
from tallyforge.plans.sharing import with_columns_once, share_exchange
from tallyforge.sources.saved import SavedTable
from tallyforge.streaming.jobs import StreamJob, append_to_files, foreach_batch

REQUESTER_KEYS = ["thread_id", "user_id", "agent_name"]
DELIVERY_KEYS = ["channel_name", "workspace_id", "chat_id", "message_id"]


@dataclass(frozen=True)
class WebhookTrigger:
    """Conditions for a webhook to trigger the agent. `subject` is the payload field holding the author and body."""

    subject: str
    actions: Sequence[str] | None = None
    mention: str | None = None
    allowed_authors: Sequence[str] = ()


WEBHOOK_TRIGGERS = {
    "pull_request": WebhookTrigger(
        "pull_request", ["opened"], None, ["maintainer-one"]
    ),
    "issue_comment": WebhookTrigger(
        "comment", ["created"], "helper-bot", ["maintainer-one"]
    ),
    "pull_request_review_comment": WebhookTrigger(
        "comment", None, "helper-bot", ["maintainer-one"]
    ),
}


def _parse_topic(records: DataFrame, topic: str) -> DataFrame:
    return with_columns_once(
        records.where(f"topic = {literal(topic)}"), data=json.parse("payload")
    )


def _string_field(name: str) -> str:
    return f"{json.string('data', f'$.{name}')} AS {name}"


def _deduplicate_records(records: DataFrame, horizon: str | None) -> DataFrame:
    """Deduplicate by `record_id`. A watermark `horizon` such as '7 days' bounds the state but drops late rows."""
    if horizon is None:
        return records.dropDuplicates(["record_id"])
    return records.withWatermark("received_at", horizon).dropDuplicatesWithinWatermark(
        ["record_id"]
    )


def debounce_memory_requests(
    records: DataFrame, output: str, gap_seconds: int = 30, horizon: str | None = None
) -> StreamJob:
    """Sessionize memory requests into one row per burst; a gap longer than `gap_seconds` ends a burst.

    A late request can extend a saved burst or merge two, which a watermarked session window does not support. Requests
    are pre-aggregated into `gap_seconds` buckets, so each requester's window partition is bounded by time, not volume.
    """
    bursts_table = SavedTable(
        records.sparkSession,
        f"{output}/bursts",
        [*REQUESTER_KEYS, "first_at"],
        bucket_by=REQUESTER_KEYS,
    )
    requests = _parse_topic(records, "memory").selectExpr(
        "record_id",
        "received_at",
        "thread_id",
        _string_field("user_id"),
        _string_field("agent_name"),
        f"{json.integer('data', '$.message_count')} AS message_count",
        f"{json.is_true('data', '$.correction_detected')} AS correction",
        f"{json.is_true('data', '$.reinforcement_detected')} AS reinforcement",
    )
    initial_bursts = _deduplicate_records(requests, horizon).selectExpr(
        *REQUESTER_KEYS,
        "received_at AS first_at",
        "struct(received_at, record_id, message_count) AS last",
        "1L AS requests",
        "correction",
        "reinforcement",
    )
    burst_aggregates = aliased_columns(
        first_at="min(first_at)",
        last="max(last)",
        requests="sum(requests)",
        correction="bool_or(correction)",
        reinforcement="bool_or(reinforcement)",
    )
    time_bucket = aliased_columns(
        slot=f"floor(unix_seconds(first_at) / {gap_seconds:d})"
    )
    window_spec = f"PARTITION BY {', '.join(REQUESTER_KEYS)} ORDER BY first_at"
    gap_expr = micros_between(
        f"max(last.received_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        "first_at",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        bucketed_requests = batch.groupBy(*REQUESTER_KEYS, *time_bucket).agg(
            *burst_aggregates
        )
        sessionized = share_exchange(
            union_all(
                [bursts_table.matching(batch, initial_bursts.schema), bucketed_requests]
            )
            .selectExpr(
                "*",
                f"if({gap_expr} <= {gap_seconds * MICROS_PER_SECOND}, NULL, first_at) AS opening",
            )
            .selectExpr("*", f"max(opening) OVER ({window_spec}) AS burst")
        )
        updated_bursts = (
            sessionized.groupBy(*REQUESTER_KEYS, "burst")
            .agg(*burst_aggregates, *aliased_columns(new_slots="count(slot)"))
            .where("new_slots > 0")
        )
        bursts_table.upsert(
            updated_bursts.selectExpr(*initial_bursts.columns),
            batch_id,
            deletes=sessionized.where("slot IS NULL AND first_at != burst"),
        )

    def read_result() -> DataFrame:
        return bursts_table.read_or_empty(initial_bursts.schema).selectExpr(
            *REQUESTER_KEYS,
            "first_at",
            "last.received_at AS last_at",
            "requests",
            "last.message_count",
            "correction",
            "reinforcement",
        )

    return StreamJob(foreach_batch(initial_bursts, output, process_batch), read_result)


def assemble_answers(records: DataFrame, output: str) -> StreamJob:
    """Concatenate each message's text deltas in send order; the message with a run's last delta is its answer.

    No text is kept in Spark's state store. Deltas are upserted by run, message and record to handle duplicates and late
    arrivals, and each batch reassembles only the affected messages.
    """
    spark = records.sparkSession
    message_keys = ["run_id", "message_id"]
    deltas_table = SavedTable(
        spark, f"{output}/deltas", [*message_keys, "record_id"], bucket_by=message_keys
    )
    messages_table = SavedTable(spark, f"{output}/messages", message_keys)
    deltas = (
        _parse_topic(
            records.where("event_name = 'messages-tuple' AND run_id IS NOT NULL"), "run"
        )
        .selectExpr(
            "run_id",
            "record_id",
            _string_field("type"),
            _string_field("id"),
            _string_field("content"),
        )
        .where("type = 'ai' AND content != ''")
        .selectExpr("run_id", "coalesce(id, '') AS message_id", "record_id", "content")
    )

    def assemble_messages(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*message_keys)
            .agg(
                *aliased_columns(
                    parts="sort_array(collect_set(struct(record_id, content)))",
                    last_record_id="max(record_id)",
                )
            )
            .selectExpr(
                "* EXCEPT (parts)",
                "array_join(parts.content, '') AS text",
                "bigint(size(parts)) AS deltas",
            )
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        messages_table.upsert(
            assemble_messages(deltas_table.matching(batch, deltas.schema).union(batch)),
            batch_id,
        )
        deltas_table.upsert(batch.distinct(), batch_id)

    def read_result() -> DataFrame:
        messages = messages_table.read_or_empty(assemble_messages(deltas).schema)
        with_latest_id = with_group_aggregates(
            messages, ["run_id"], newest="max(last_record_id)"
        )
        return with_latest_id.selectExpr(
            "run_id",
            "message_id",
            "text",
            "deltas",
            "last_record_id = newest AS is_answer",
        )

    return StreamJob(foreach_batch(deltas, output, process_batch), read_result)


def _deduplicate_within_window(deliveries: Iterator, window: int) -> Iterator[tuple]:
    last_accepted_at = None
    for delivery in deliveries:
        if last_accepted_at is None or delivery.at > last_accepted_at + window:
            last_accepted_at = delivery.at
            yield delivery.at, delivery.record_id


def drop_redeliveries(
    records: DataFrame, output: str, window_seconds: int = 600
) -> StreamJob:
    """Append chat messages, dropping any whose key was already accepted within the last `window_seconds`.

    Records first arrive in order, so the accepted messages are the only state needed. An aggregation handles each key's
    first delivery and the duplicates within its window; only deliveries after that window are processed sequentially.
    """
    accepted_table = SavedTable(records.sparkSession, f"{output}/passed")
    inbound = _parse_topic(records, "inbound").selectExpr(
        "record_id", *map(_string_field, DELIVERY_KEYS), "received_at"
    )
    window_micros = window_seconds * MICROS_PER_SECOND
    # Messages with an incomplete key fall back to record_id, so only duplicates of the same record are dropped.
    dedup_keys = [*DELIVERY_KEYS, "lone_record"]
    has_complete_key = all_of(f"{column} != ''" for column in DELIVERY_KEYS)
    delivery_exprs = [
        *DELIVERY_KEYS,
        f"if({has_complete_key}, NULL, record_id) AS lone_record",
        "unix_micros(received_at) AS at",
        "record_id",
    ]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deliveries = batch.selectExpr(*delivery_exprs)
        if (
            accepted_table.exists()
            and (earliest_micros := deliveries.selectExpr("min(at)").first()[0])
            is not None
        ):
            recently_accepted = (
                accepted_table.read()
                .where(
                    f"received_at >= timestamp_micros({earliest_micros - window_micros})"
                )
                .selectExpr(*delivery_exprs)
            )
            deliveries = null_safe_join(
                deliveries,
                recently_accepted.groupBy(*dedup_keys).agg(
                    *aliased_columns(passed_at="max(at)")
                ),
                dedup_keys,
                "left",
            )
            deliveries = deliveries.where(
                f"passed_at IS NULL OR at > passed_at + {window_micros}"
            ).drop("passed_at")
        first_deliveries = share_exchange(
            deliveries.groupBy(*dedup_keys).agg(
                *aliased_columns(first="min(struct(at, record_id))")
            )
        )
        after_window = null_safe_join(deliveries, first_deliveries, dedup_keys).where(
            f"at > first.at + {window_micros}"
        )
        first_per_timestamp = after_window.groupBy(*dedup_keys, "at").agg(
            *aliased_columns(record_id="min(record_id)")
        )
        accepted_after_window = fold_in_order(
            first_per_timestamp,
            dedup_keys,
            ["at"],
            partial(_deduplicate_within_window, window=window_micros),
            "at BIGINT, record_id BIGINT",
        )
        accepted = first_deliveries.selectExpr(*dedup_keys, "first.*").union(
            accepted_after_window
        )
        accepted_table.append(
            accepted.selectExpr(
                "record_id", *DELIVERY_KEYS, "timestamp_micros(at) AS received_at"
            ),
            batch_id,
        )

    return StreamJob(
        foreach_batch(inbound, output, process_batch),
        lambda: accepted_table.read_or_empty(inbound.schema),
    )


def _reason(trigger: WebhookTrigger) -> str:
    author = f"lower({json.string('data', f'$.{trigger.subject}.user.login')})"
    cases = [
        (
            is_in(author, [login.lower() for login in trigger.allowed_authors]),
            "allowed_author",
        )
    ]
    if trigger.actions is not None:
        cases.insert(
            0,
            (
                f"{is_in(json.string('data', '$.action'), trigger.actions)} IS NOT TRUE",
                "wrong_action",
            ),
        )
    if trigger.mention is not None:
        mention_pattern = (
            rf"(?<![A-Za-z0-9-])@{escape_regex(trigger.mention)}(?![A-Za-z0-9-])"
        )
        body = json.string("data", f"$.{trigger.subject}.body")
        cases.append(
            (
                f"{matches(body, mention_pattern, any_case=True)} IS NOT TRUE",
                "no_mention",
            )
        )
    return first_matching_label(cases, "matched")


def evaluate_webhook_triggers(
    records: DataFrame,
    output: str,
    triggers: Mapping[str, WebhookTrigger] = WEBHOOK_TRIGGERS,
    horizon: str | None = None,
) -> StreamJob:
    """Append one row per webhook recording whether it triggers the agent (`fires`) and why (`reason`)."""
    event_reasons_sql = "".join(
        f"if(event_name = {literal(event)}, {_reason(trigger)}, NULL), "
        for event, trigger in triggers.items()
    )
    reasons = _parse_topic(records, "webhook").selectExpr(
        "record_id",
        "received_at",
        "event_name",
        f"coalesce({event_reasons_sql}'no_rule') AS reason",
    )
    decisions = _deduplicate_records(reasons, horizon).selectExpr(
        "record_id",
        "event_name",
        "reason IN ('allowed_author', 'matched') AS fires",
        "reason",
    )
    return append_to_files(decisions, output, "decisions")
