"""Generators for a synthetic event log and its runs, threads, feedback, checkpoints and stream records."""

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from itertools import count
from random import Random

from tests.odd_rows import texts
from tests.odd_rows.values import (
    BAD_TIMESTAMPS,
    START_TIME,
    TIMESTAMPS,
    to_corrupted_json,
)

USERS = ["ann", "ann", "bo", None]
MODELS = [
    "heron-large",
    "Heron-Large",
    "BIG",
    "tern-pro",
    "heron-mini",
    " tern-pro",
    "other",
    "",
]
STATUSES = ["completed", "failed", "timed_out", "running", "in_progress"]
CALL_IDS = ["call_0", "call_0", "call_1", "call_2", ""]
THREADS = [f"t{number}" for number in range(14)]
APRIL = datetime(2026, 4, 1, tzinfo=UTC)


def _generate_usage(rng: Random) -> dict:
    input_tokens = rng.choice([0, -5, 900, 30_000, 80_000, 250_000])
    output_tokens = rng.choice([0, 40, 700])
    return {
        "input_tokens": input_tokens,
        "output_tokens": output_tokens,
        "total_tokens": rng.choice([input_tokens + output_tokens] * 3 + [0, -1]),
    }


def _generate_tool_call(rng: Random, tools: list[str]) -> dict:
    choice = rng.choice
    todos = [
        {
            "content": choice(["a", "b", "c", "d", ""]),
            "status": choice(["open", "open", "done"]),
        }
        for _ in range(rng.randrange(5))
    ]
    args_by_tool = {
        "bash": {"command": choice(texts.COMMANDS)},
        "web_fetch": {"url": choice(texts.URLS)},
        "web_search": {
            "query": choice(["a", "b"]),
            "max_results": rng.randrange(9),
            "url": None,
        },
        "read_file": {
            "path": "a.py",
            "start_line": choice([-3, 1, 200, 201]),
            "end_line": choice([1, 400]),
        },
        "write_file": {"path": "a.py", "content": choice(["x", {"b": 1, "a": [2]}])},
        "task": {
            "description": choice(["", "dig", "😀" * 250]),
            "prompt": "fallback",
            "subagent_type": "general",
        },
        "write_todos": {"todos": todos},
    }
    name = choice(tools)
    return {"id": choice(CALL_IDS), "name": name, "args": args_by_tool.get(name, {})}


def _generate_message(rng: Random, tools: list[str]) -> tuple[str, dict, dict]:
    choice = rng.choice
    additional_kwargs = {
        "hide_from_ui": rng.random() < 0.1,
        "human_input_response": {"value": choice(["yes", " "])},
    }
    role = choice(["human", "ai", "ai", "ai", "tool", "tool", "tool"])
    text = choice(
        {
            "human": texts.HUMAN_MESSAGES,
            "ai": texts.AI_RESPONSES,
            "tool": choice(
                [texts.TOOL_RESULTS] * 4
                + [texts.TOOL_RESULTS[:4], texts.TOOL_RESULTS[5:9]]
            ),
        }[role]
    )
    text = (
        choice(texts.LONG_TOOL_RESULTS)
        if role == "tool" and rng.random() < 0.02
        else text
    )
    content = choice(
        [text] * 6 + [[{"type": "text", "text": text}, "", "tail", {"type": "image"}]]
    )
    body = {
        "id": choice([f"m{rng.randrange(12)}"] * 6 + ["", None]),
        "content": content,
        "additional_kwargs": additional_kwargs,
    }
    metadata = {
        "content_is_json": True,
        "caller": choice(
            ["lead_agent"] * 14 + [None, "subagent:a", "middleware:title", "subagent"]
        ),
    }
    if role == "ai":
        stop_reasons = {
            "finish_reason": choice(
                ["stop", "Content_Filter", "spii", "IMAGE_SAFETY", "safety "]
            ),
            "stop_reason": choice(["end", "REFUSAL"]),
        }
        body["response_metadata"] = {
            "model_name": choice(MODELS),
            "model": choice(MODELS),
        } | stop_reasons
        body["tool_calls"] = [
            _generate_tool_call(rng, tools)
            for _ in range(choice([0, 0, 1, 1, 1, 1, 2, 5]))
        ]
        metadata["usage"] = _generate_usage(rng) | {
            "input_token_details": {"cache_read": choice([-1, 100, 10**6])}
        }
        metadata["latency_ms"] = rng.randrange(-10, 20_000)
    if role == "tool":
        body |= {
            "name": choice(tools),
            "tool_call_id": choice(CALL_IDS),
            "status": choice(["success"] * 9 + ["error"]),
        }
        additional_kwargs |= {
            "subagent_status": choice(STATUSES),
            "subagent_result_brief": choice(["", "ok", "é😀" * 1001]),
            "subagent_error": choice(["", "bad"]),
        }
        additional_kwargs["subagent_token_usage"] = choice([_generate_usage(rng), None])
    return (
        {
            "human": "llm.human.input",
            "ai": "llm.ai.response",
            "tool": "llm.tool.result",
        }[role],
        body,
        metadata,
    )


def _generate_thread_events(
    rng: Random, thread_id: str, size: int, tools: list[str]
) -> Iterator[dict]:
    """Yield a thread's events with sequence gaps, so even short threads span multiple blocks in ordered operators."""
    seq = rng.choice([-20, 0, 4090])
    for index in range(size):
        seq += rng.choice([1] * 12 + [2, 700, 9000])
        event_type, body, metadata = _generate_message(rng, tools)
        content = to_corrupted_json(rng, body, 0.015)
        category = "message"
        if rng.random() < 0.08:
            event_type = rng.choice(
                ["subagent.start", "subagent.step", "subagent.end", "subagent.x"]
            )
            category = "subagent"
            metadata = {"task_id": rng.choice(CALL_IDS)}
        elif rng.random() < 0.03:
            event_type = "llm.error"
            category = "trace"
            content = "x" * rng.randrange(10_233, 10_242) + rng.choice(
                ["", "é😀", "😀中"]
            )
        yield {
            "thread_id": thread_id,
            "run_id": f"{thread_id}-r{(index + rng.randrange(3)) // 40}",
            "user_id": rng.choice(USERS),
            "event_type": event_type,
            "category": category,
            "content": content,
            "event_metadata": to_corrupted_json(rng, metadata, 0.015),
            "seq": seq,
            "created_at": START_TIME
            + timedelta(microseconds=rng.randrange(2 * 10**11)),
        }


def _generate_run(rng: Random, thread_id: str, number: int) -> dict:
    choice = rng.choice
    created_at = choice(
        [
            START_TIME,
            START_TIME - timedelta(microseconds=1),
            APRIL,
            APRIL + timedelta(hours=16),
            START_TIME + timedelta(days=3.5),
        ]
    )
    usage_by_model = {
        choice(MODELS): _generate_usage(rng)
        | {"cache_read_tokens": choice([-4, 50, 10**6])}
        for _ in range(rng.randrange(3))
    }
    token_columns = "total_input_tokens total_output_tokens total_tokens lead_agent_tokens subagent_tokens middleware_tokens"
    return {column: choice([0, 0, -3, 1200]) for column in token_columns.split()} | {
        "run_id": f"{thread_id}-r{number}",
        "thread_id": choice([thread_id] * 12 + ["elsewhere"]),
        "assistant_id": choice(
            ["lead_agent", "analyst", "reviewer", "greeter", "other", None]
        ),
        "user_id": choice(USERS),
        "status": choice(
            ["success"] * 4 + ["pending", "running", "error", "timeout", "Running"]
        ),
        "model_name": choice([*MODELS, None]),
        "metadata_json": to_corrupted_json(
            rng,
            {
                "regenerate_from_run_id": choice(
                    [f"{thread_id}-r{number - 1}", "", "", "", ""]
                )
            },
        ),
        "error": choice([None, "", "😀" * 301]),
        "token_usage_by_model": to_corrupted_json(rng, usage_by_model),
        "lease_expires_at": choice(
            [
                None,
                APRIL - timedelta(seconds=10),
                APRIL - timedelta(seconds=10.000001),
                APRIL,
            ]
        ),
        "created_at": created_at,
        "updated_at": created_at + timedelta(seconds=choice([-1.5, 0.25, 61.9])),
    }


def _generate_thread(rng: Random, thread_id: str) -> dict:
    choice = rng.choice
    pinned = choice(["true", "1", '"true"'])
    priority = choice(["1", "1.0", "1e0", "true", '"1"', "null", "2"])
    metadata = f'{{"pinned": {pinned}, "priority": {priority}, "source": "web"}}'
    return {
        "thread_id": thread_id,
        "user_id": choice([*USERS, "only-threads"]),
        "display_name": choice(["Title", "", " ", None]),
        "status": choice(["idle", "idle", "busy"]),
        "metadata_json": choice(
            [metadata] * 6
            + ["{}", "[1]", "null", metadata[:-1], f'{{"inner": {metadata}}}']
        ),
        "created_at": START_TIME,
        "updated_at": datetime(2026, 2, 1, tzinfo=UTC)
        - timedelta(seconds=choice([0, 1])),
    }


def _write(rng: Random) -> dict | None:
    choice = rng.choice
    names = [f"p{rng.randrange(12)}" for _ in range(rng.randrange(4))]
    ids = [choice([name] * 8 + ["", "__remove_all__"]) for name in names]
    payloads = {
        "messages": [
            {
                "id": message_id,
                "type": choice(["human", "ai", "ai", "remove"]),
                "content": choice("abc"),
            }
            for message_id in ids
        ],
        "delegations": [
            {
                "id": f"d{rng.randrange(70)}",
                "status": choice(STATUSES),
                "description": choice("abc"),
            }
            for _ in range(8)
        ],
        "artifacts": names,
        "viewed_images": {name: choice(["png", "gif", None]) for name in names},
        "todos": [{"content": name} for name in names],
        "goal": {"objective": choice("abc")},
        "promoted": {"catalog_hash": choice(["h1", "h1", "h2", None]), "names": names},
        "skill_context": [{"path": name} for name in names],
    }
    channel = choice([*payloads, "messages"])
    state_write = {
        "channel": channel,
        "payload": to_corrupted_json(rng, payloads[channel]),
    }
    return choice([state_write] * 20 + [None, {"channel": channel, "payload": None}])


def _generate_checkpoints(rng: Random) -> Iterator[dict]:
    choice = rng.choice
    for thread_index, size in enumerate([400, 401, 402, 403, *range(1, 30)]):
        for index in range(size):
            parent_id = f"c{index - 1:04d}" if index else None
            message_ids = (
                [f"m{n}" for n in range(index // 100 if size > 99 else min(index, 3))]
                + ["always"]
                + ["deep"] * min(index, 1)
            )
            yield {
                "checkpoint_id": f"c{index:04d}",
                "thread_id": f"t{thread_index}",
                "parent_id": (
                    parent_id
                    if size > 99
                    else choice(
                        [parent_id] * 12 + [f"c{rng.randrange(size):04d}", "lost"]
                    )
                ),
                "duration_only": index > 0 and rng.random() < 0.2,
                "message_ids": (
                    message_ids
                    if size > 99
                    else choice(
                        [message_ids] * 16 + [[*message_ids, None, *message_ids], None]
                    )
                ),
                "state_writes": (
                    [_write(rng) for _ in range(rng.randrange(4))]
                    if size < 401
                    else None
                ),
                "saved_at": choice(TIMESTAMPS + BAD_TIMESTAMPS * 3),
            }


def _record(rng: Random) -> tuple[str, str, dict]:
    choice = rng.choice
    text = choice(["text", "", "😀" * 8193])
    webhook_subject = {
        "user": {"login": choice(["Maintainer-One", "dev", "dev"])},
        "body": choice(
            ["@Helper-Bot, hi", "a@helper-bot", "@helper-bot-2", "é@helper-bot_"]
        ),
    }
    chunk_type = choice(
        [
            "task_started",
            "task_running",
            "task_completed",
            "task_timed_out",
            "task_other",
        ]
    )
    chunk = {
        "type": chunk_type,
        "task_id": choice(CALL_IDS),
        "description": text,
        "message_index": choice([0, 3, -1]),
        "message": {"content": text},
    }
    flags = {
        "correction_detected": rng.random() < 0.2,
        "reinforcement_detected": rng.random() < 0.2,
    }
    webhook_event = choice(
        ["pull_request", "issue_comment", "pull_request_review_comment", "issues"]
    )
    return choice(
        [
            (
                "run",
                "messages-tuple",
                {
                    "type": choice(["ai", "ai", "tool"]),
                    "id": choice(["m1", "m2", "", None]),
                    "content": choice(["a ", " b", ""]),
                },
            ),
            (
                "run",
                "custom",
                chunk | {"result": choice([text, None]), "error": "failed"},
            ),
            (
                "memory",
                "queued",
                {
                    "user_id": choice(USERS),
                    "agent_name": "default",
                    "message_count": choice([1, 2, None]),
                }
                | flags,
            ),
            (
                "inbound",
                "message",
                {
                    "channel_name": "chat",
                    "workspace_id": "w",
                    "chat_id": "c",
                    "message_id": choice(CALL_IDS),
                },
            ),
            (
                "webhook",
                webhook_event,
                {
                    "action": choice(["opened", "created"]),
                    choice(["comment", "comment", "pull_request"]): webhook_subject,
                },
            ),
        ]
    )


def _records(rng: Random) -> list[dict]:
    records, record_ids = [], count(1, 211)
    for _ in range(700):
        topic, event_name, payload = _record(rng)
        records.append(
            {
                "record_id": next(record_ids),
                "topic": topic,
                "thread_id": rng.choice(["t0", "t1", "unlogged", None]),
                "run_id": rng.choice(["r0", "r1", "r2", None]),
                "event_name": event_name,
                "payload": (
                    to_corrupted_json(rng, payload) if rng.random() > 0.02 else None
                ),
                "received_at": START_TIME
                + timedelta(
                    seconds=rng.randrange(80) * (30 if topic == "inbound" else 10)
                ),
            }
        )
    return records + records[:60]


def build(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    tool_names = "bash web_fetch web_search read_file write_file task write_todos present_files ask_clarification ls str_replace"
    thread_specs = [
        (500, [*tool_names.split(), ""]),
        (260, ["bash"]),
        (400, ["web_search"] * 3 + ["read_file", "write_file"]),
    ]
    thread_specs += [
        (120, ["write_todos"]),
        (120, ["task"]),
        (300, ["web_fetch"]),
        *[(size, tool_names.split()) for size in range(1, 30, 4)],
    ]
    events = [
        event
        for thread_id, spec in zip(THREADS, thread_specs)
        for event in _generate_thread_events(rng, thread_id, *spec)
    ]
    feedback_rows = [
        {
            "feedback_id": f"f{number}",
            "thread_id": (thread_id := choice(THREADS[:4])),
            "run_id": f"{thread_id}-r{rng.randrange(8)}",
            "user_id": choice(USERS),
            "rating": choice([1, 1, -1, -1, 0, None]),
            "comment_text": choice(["fine", None]),
            "created_at": START_TIME + timedelta(seconds=rng.randrange(3)),
        }
        for number in range(200)
    ]
    return {
        "run_events": [
            event | {"event_id": event_id} for event_id, event in enumerate(events)
        ],
        "runs": [
            _generate_run(rng, thread_id, number)
            for thread_id in THREADS
            for number in range(7)
        ],
        "threads_meta": [
            _generate_thread(rng, f"t{number}") for number in range(1, 90)
        ],
        "feedback_log": feedback_rows + feedback_rows[:30],
        "thread_checkpoints": list(_generate_checkpoints(rng)),
        "stream_records": _records(rng),
    }
