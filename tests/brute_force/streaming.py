"""Expected sink contents for each streaming job after all input has been processed."""

import re
from collections import Counter
from datetime import timedelta

from tests.brute_force import runs, tools
from tests.brute_force.reading import IGNORE_CASE_FLAGS, get, group_by, load
from tests.support.tables import Row

TERMINAL_EVENT_TYPES = (
    "task_completed",
    "task_failed",
    "task_cancelled",
    "task_timed_out",
)


def _records(data, topic, sort_key=lambda record: record.record_id):
    records_by_id = {
        record.record_id: record
        for record in data.stream_records
        if record.topic == topic
    }
    return sorted(
        (Row(record, data=load(record.payload)) for record in records_by_id.values()),
        key=sort_key,
    )


def _arrival_sort_key(record):
    return record.received_at, record.record_id


def stream_event_log(data):
    for e in data.run_events:
        is_truncated = e.category == "trace" and len(e.content.encode()) > 10_240
        content = (
            e.content.encode()[:10_240].decode(errors="ignore")
            if is_truncated
            else e.content
        )
        original_size = len(e.content.encode()) if is_truncated else None
        event_date = e.created_at.date()
        yield e.event_id, e.thread_id, e.run_id, e.seq, e.event_type, e.category, event_date, content, is_truncated, original_size


def _parse_subtask_event(chunk):
    event_type = get(chunk, "type")
    index = get(chunk, "message_index", int)
    if event_type == "task_started" and isinstance(
        chunk.get("description"), str | None
    ):
        return "subagent.start", None, chunk.get("description")
    if (
        event_type == "task_running"
        and index is not None
        and index >= 0
        and get(chunk, "message", dict) is not None
    ):
        return "subagent.step", None, get(chunk, "message.content")
    if event_type in TERMINAL_EVENT_TYPES:
        return (
            "subagent.end",
            event_type[5:],
            get(chunk, "error") if get(chunk, "result") is None else chunk["result"],
        )
    return None


def stream_subtask_append(data):
    last_seq_by_thread = Counter(
        {
            event.thread_id: event.seq
            for event in sorted(data.run_events, key=lambda event: event.seq)
        }
    )
    for r in _records(data, "run"):
        task_id, event = get(r.data, "task_id"), _parse_subtask_event(r.data)
        if (
            r.event_name == "custom"
            and None not in (r.thread_id, r.run_id)
            and task_id
            and event
        ):
            event_type, status, text = event
            is_truncated = event_type != "subagent.start" and len(text or "") > 8192
            last_seq_by_thread[r.thread_id] += 1
            yield r.record_id, r.thread_id, r.run_id, last_seq_by_thread[
                r.thread_id
            ], event_type, task_id, status, (
                text[:8192] if is_truncated else text
            ), is_truncated


def stream_usage_totals(data):
    return [rollup[:9] for rollup in runs.run_rollup(data) if rollup[2]]


def stream_loop_alerts(data):
    yield from (
        (thread, seq, "repeat", 0, level, hits)
        for thread, seq, level, hits in tools.loop_alerts(data)
    )
    yield from (
        (*alert[:2], "frequency", alert[2], *alert[4:])
        for alert in tools.tool_frequency_alerts(data)
    )


def stream_budget_alerts(data):
    return tools.token_budget_audit(data)


def stream_tool_progress(data):
    return tools.tool_progress_audit(data)


def stream_memory_debounce(data):
    requests = _records(data, "memory", _arrival_sort_key)
    for key, key_requests in group_by(
        requests,
        lambda r: (r.thread_id, get(r.data, "user_id"), get(r.data, "agent_name")),
    ).items():
        sessions = []
        for request in key_requests:
            if not sessions or request.received_at - sessions[-1][
                -1
            ].received_at > timedelta(seconds=30):
                sessions.append([])
            sessions[-1].append(request)
        for session in sessions:
            flags = (
                any(get(r.data, f"{flag}_detected", bool) for r in session)
                for flag in ("correction", "reinforcement")
            )
            yield *key, session[0].received_at, session[-1].received_at, len(
                session
            ), get(session[-1].data, "message_count", int), *flags


def stream_answer_assembly(data):
    records = [
        r
        for r in _records(data, "run")
        if r.event_name == "messages-tuple" and r.run_id is not None
    ]
    deltas = [
        r for r in records if get(r.data, "type") == "ai" and get(r.data, "content")
    ]
    last_delta_by_run = {delta.run_id: delta for delta in deltas}
    for (run_id, message_id), message_deltas in group_by(
        deltas, lambda delta: (delta.run_id, get(delta.data, "id") or "")
    ).items():
        yield run_id, message_id, "".join(
            delta.data["content"] for delta in message_deltas
        ), len(message_deltas), message_deltas[-1] is last_delta_by_run[run_id]


def stream_inbound_dedup(data):
    last_accepted_at = {}
    for record in _records(data, "inbound", _arrival_sort_key):
        key = tuple(
            get(record.data, field)
            for field in ("channel_name", "workspace_id", "chat_id", "message_id")
        )
        if (
            not all(key)
            or key not in last_accepted_at
            or record.received_at - last_accepted_at[key] > timedelta(seconds=600)
        ):
            last_accepted_at[key] = record.received_at
            yield record.record_id, *key, record.received_at


def _webhook_reason(event, payload):
    if event not in ("pull_request", "issue_comment", "pull_request_review_comment"):
        return "no_rule"
    if event != "pull_request_review_comment" and get(payload, "action") != (
        "opened" if event == "pull_request" else "created"
    ):
        return "wrong_action"
    subject = get(
        payload, "pull_request" if event == "pull_request" else "comment", dict
    )
    if (get(subject, "user.login") or "").lower() == "maintainer-one":
        return "allowed_author"
    bot_mention = re.search(
        "(?<![a-z0-9-])@helper-bot(?![a-z0-9-])",
        get(subject, "body") or "",
        IGNORE_CASE_FLAGS,
    )
    return "matched" if bot_mention or event == "pull_request" else "no_mention"


def stream_webhook_triggers(data):
    for record in _records(data, "webhook"):
        reason = _webhook_reason(record.event_name, record.data)
        yield record.record_id, record.event_name, reason in (
            "allowed_author",
            "matched",
        ), reason
