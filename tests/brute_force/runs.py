"""Brute-force reference implementations of token accounting from the event log."""

from collections import Counter

from tallyforge.runs import duckdb_sql
from tests.brute_force import tools
from tests.brute_force.reading import get, group_by, load, messages, trim
from tests.support.compare import to_tuples

MODEL_PRICES = {
    "heron-large": (8, 32, 0.8),
    "big": (8, 32, 0.8),
    "tern-pro": (3, 15, 0.3),
    "heron-mini": (1, 4, 1),
}


def _get_total_tokens(message):
    return message.usage[2] or message.usage[0] + message.usage[1]


def _get_dedup_key(message):
    return message.run, (
        message.id if message.role == "ai" and message.id is not None else message.seq
    )


def _deduplicate_llm_calls(data):
    return [
        group[0]
        for group in group_by(
            [m for m in messages(data, "ai") if _get_total_tokens(m) > 0],
            _get_dedup_key,
        ).values()
    ]


def run_rollup(data):
    messages_by_run = group_by(messages(data), lambda m: m.run)
    calls_by_run = group_by(_deduplicate_llm_calls(data), lambda m: m.run)
    for run in {(event.thread_id, event.run_id) for event in data.run_events}:
        calls, tokens_by_model = calls_by_run[run], Counter()
        for call in calls:
            tokens_by_model[call.model] += _get_total_tokens(call)
        delegated_tokens = [
            sum(_get_total_tokens(c) for c in calls if c.caller.startswith(prefix))
            for prefix in ("subagent:", "middleware:")
        ]
        prompts = [
            m.text[:2000] for m in messages_by_run[run] if m.role == "human" and m.text
        ]
        answers = [
            trim(m.text)[:2000]
            for m in messages_by_run[run]
            if (m.role, m.caller) == ("ai", "lead_agent") and trim(m.text)
        ]
        yield (
            *(
                *run,
                len(calls),
                sum(c.usage[0] for c in calls),
                sum(c.usage[1] for c in calls),
                tokens_by_model.total(),
            ),
            *(
                tokens_by_model.total() - sum(delegated_tokens),
                *delegated_tokens,
                sorted(tokens_by_model),
                [tokens_by_model[name] for name in sorted(tokens_by_model)],
            ),
            *(
                len(set(map(_get_dedup_key, messages_by_run[run]))),
                prompts[0] if prompts else None,
                answers[-1] if answers else None,
            ),
        )


def event_usage_report(data):
    first_event_by_run = {
        (e.thread_id, e.run_id): e
        for e in sorted(data.run_events, key=lambda event: -event.seq)
    }
    groups = group_by(
        _deduplicate_llm_calls(data),
        lambda m: (
            first_event_by_run[m.run].user_id,
            first_event_by_run[m.run].created_at.date(),
            m.model.lower(),
        ),
    )
    for key, calls in groups.items():
        input_tokens = sum(c.usage[0] for c in calls)
        output_tokens = sum(c.usage[1] for c in calls)
        cached_tokens = sum(
            min(
                max(get(c.meta, "usage.input_token_details.cache_read", int) or 0, 0),
                max(c.usage[0], 0),
            )
            for c in calls
        )
        rates = MODEL_PRICES.get(key[2])
        cost = (
            rates
            and (
                (input_tokens - cached_tokens) * rates[0]
                + output_tokens * rates[1]
                + cached_tokens * rates[2]
            )
            / 1e6
        )
        yield *key, len({c.run for c in calls}), len(
            calls
        ), input_tokens, output_tokens, cached_tokens, sum(
            map(_get_total_tokens, calls)
        ), cost


def agent_health_report(data):
    costs = {
        run_id: cost or 0
        for run_id, _, cost in to_tuples(data.sql(duckdb_sql.RUN_COSTS))
    }
    ratings = {
        row[:2]: row[3:] for row in to_tuples(data.sql(duckdb_sql.FEEDBACK_STATS))
    }
    error_event_ids = {
        row[0] for row in tools.tool_result_outcomes(data) if row[2] == "error"
    }
    alert_keys = {alert[:2] for alert in tools.loop_alerts(data)}
    messages_by_run = group_by(messages(data), lambda message: message.run)

    def compute_run_metrics(run):
        run_messages = messages_by_run[run.thread_id, run.run_id]
        return (
            *(1, run.status in ("error", "timeout"), costs[run.run_id]),
            *(
                sum(m.role == "tool" for m in run_messages),
                sum(m.event_id in error_event_ids for m in run_messages),
            ),
            *(
                any((m.thread_id, m.seq) in alert_keys for m in run_messages),
                *ratings.get((run.thread_id, run.run_id), (0, 0)),
            ),
        )

    for key, runs in group_by(
        data.runs,
        lambda run: (run.assistant_id, run.model_name and run.model_name.lower()),
    ).items():
        yield *key, *map(sum, zip(*map(compute_run_metrics, runs)))


def event_parse_failures(data):
    def is_malformed_json(text):
        return load(text) is None and text.strip() != "null"

    for event_type, events in group_by(
        data.run_events, lambda event: event.event_type
    ).items():
        json_contents = [
            event.content
            for event in events
            if get(load(event.event_metadata), "content_is_json", bool)
        ]
        failure_is_oversized = [
            len(content) > 20_000_000
            for content in json_contents
            if is_malformed_json(content)
        ]
        yield event_type, len(events), sum(
            is_malformed_json(e.event_metadata) for e in events
        ), len(failure_is_oversized), sum(failure_is_oversized)
