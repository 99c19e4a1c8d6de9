"""Brute-force reference implementations of the thread jobs, processing messages and state writes sequentially."""

import re
from collections import Counter
from datetime import timedelta
from urllib.parse import urlsplit

from tests.brute_force.reading import (
    IGNORE_CASE_FLAGS,
    TERMINAL_STATUSES,
    group_by_thread,
    lead_agent_messages,
    get,
    group_by,
    load,
    messages,
    read_time,
    normalize_whitespace,
    tokens,
    trim,
)


def thread_search(data):
    predicates = {
        "pinned": lambda thread, meta: get(meta, "pinned", bool),
        "priority_int": lambda thread, meta: get(meta, "priority", int) == 1,
        "priority_number": lambda thread, meta: get(meta, "priority", int, float) == 1,
        "priority_null": lambda thread, meta: isinstance(meta, dict)
        and meta.get("priority", 0) is None,
        "idle_web": lambda thread, meta: get(meta, "source") == "web"
        and thread.status == "idle",
    }
    sorted_threads = sorted(
        data.threads_meta,
        key=lambda thread: (thread.updated_at, thread.thread_id),
        reverse=True,
    )
    for name, predicate in predicates.items():
        for user, threads in group_by(
            [t for t in sorted_threads if predicate(t, load(t.metadata_json))],
            lambda t: t.user_id,
        ).items():
            yield from (
                (name, thread.thread_id, user, rank)
                for rank, thread in enumerate(threads[:100], 1)
            )


def thread_history(data):
    superseded_runs = {
        (r.thread_id, get(load(r.metadata_json), "regenerate_from_run_id") or None)
        for r in data.runs
        if r.status == "success"
    }
    duration_seconds = {
        (r.thread_id, r.run_id): int((r.updated_at - r.created_at).total_seconds())
        for r in data.runs
    }
    votes = sorted(
        (f for f in data.feedback_log if f.rating in (1, -1)),
        key=lambda f: (f.created_at, f.feedback_id),
    )
    ratings = {
        (vote.thread_id, vote.run_id, vote.user_id): vote.rating for vote in votes
    }
    visible_messages = [
        m
        for m in messages(data)
        if not m.caller.startswith("middleware:") and m.run not in superseded_runs
    ]
    last_answer_seqs = {m.run: m.seq for m in visible_messages if m.role == "ai"}
    for thread, thread_messages in group_by_thread(visible_messages):
        for offset, m in enumerate(reversed(thread_messages)):
            rating = (
                ratings.get((*m.run, m.user_id))
                if last_answer_seqs.get(m.run) == m.seq
                else None
            )
            yield thread, m.seq, m.run_id, m.role, m.text, offset // 50 + 1, (
                duration_seconds.get(m.run) if m.role == "ai" else None
            ), rating


def thread_history_page(data):
    history = list(thread_history(data))
    multi_page_threads = {row[0] for row in history if row[5] > 1}
    return [
        (*row[:5], *row[6:], row[0] in multi_page_threads)
        for row in history
        if row[5] == 1
    ]


def thread_message_counts(data):
    for thread, thread_messages in group_by_thread(messages(data)):
        role_counts = Counter(message.role for message in thread_messages)
        answer_seqs = [
            m.seq
            for m in thread_messages
            if m.role == "ai" and not m.caller.startswith("middleware:")
        ]
        yield thread, len(thread_messages), role_counts["human"], role_counts[
            "ai"
        ], role_counts["tool"], max(answer_seqs, default=None)


def subtask_timelines(data):
    events = sorted(
        (
            e
            for e in data.run_events
            if re.fullmatch(r"subagent\.(start|step|end)", e.event_type)
        ),
        key=lambda e: e.seq,
    )
    for (thread, run, task), task_events in group_by(
        events,
        lambda e: (e.thread_id, e.run_id, get(load(e.event_metadata), "task_id")),
    ).items():
        for index, event in enumerate(task_events if task else []):
            elapsed_ms = int(
                (event.created_at - task_events[0].created_at)
                / timedelta(milliseconds=1)
            )
            yield thread, event.seq, run, task, event.event_type, index + 1, index // 500 + 1, elapsed_ms


def _clean_answer(text):
    stripped_text = re.sub(
        r"(?s)<think\b[^>]*>.*?</think\s*>", "", text, flags=IGNORE_CASE_FLAGS
    )
    lines = trim(
        re.split(r"<think\b[^>]*>", stripped_text, flags=IGNORE_CASE_FLAGS)[0]
    ).split("\n")
    is_fenced = (
        len(lines) >= 3 and lines[0].startswith("```") and lines[-1].startswith("```")
    )
    return trim("\n".join(lines[1:-1] if is_fenced else lines))


def chat_export(data):
    titles = {thread.thread_id: thread.display_name for thread in data.threads_meta}
    for thread, thread_messages in group_by_thread(lead_agent_messages(data)):
        position = 0
        for m in thread_messages:
            content = _clean_answer(m.text) if m.role == "ai" else trim(m.text)
            tool_names = [
                get(call, "name") for call in m.calls if get(call, "name") is not None
            ]
            if not m.hidden and (content or tool_names):
                position += 1
                role = {"human": "user", "ai": "assistant", "tool": "tool"}[m.role]
                call_id = get(m.body, "tool_call_id") if role == "tool" else None
                yield thread, position, titles.get(
                    thread
                ) or "Untitled", role, content, tool_names, call_id


def _strip_code(text):
    output_lines, in_code_block = [], False
    for line in text.split("\n"):
        output_lines.append(" " if in_code_block or line.startswith("```") else line)
        in_code_block ^= line.startswith("```")
    return re.sub("`[^`]*`", " ", "\n".join(output_lines))


def citation_sources(data):
    pattern = r"(?<!!)\[citation:([^\]]+)\]\((https?://(?:[^\s()]|\([^\s()]*\))+)\)"
    all_citations = [
        (m.thread_id, url, normalize_whitespace(title), m.seq)
        for m in lead_agent_messages(data, "ai")
        for title, url in re.findall(pattern, _strip_code(m.text), IGNORE_CASE_FLAGS)
    ]
    for (thread, url), citations in group_by(
        all_citations, lambda citation: citation[:2]
    ).items():
        domain, (_, _, title, seq) = (urlsplit(url).hostname or "").removeprefix(
            "www."
        ), citations[0]
        yield thread, url, domain, (
            domain if title.lower() in ("", "source", "来源") else title
        ), len(citations), seq


def _classify_message_group(message):
    tool_names = [get(call, "name") for call in message.calls]
    if message.role != "ai":
        return (
            "human"
            if message.role == "human"
            else "clarification" if message.tool == "ask_clarification" else "result"
        )
    return (
        "files"
        if "present_files" in tool_names
        else (
            "subagent"
            if "task" in tool_names
            else "processing" if tool_names else "answer"
        )
    )


def turn_groups(data):
    for thread, thread_messages in group_by_thread(lead_agent_messages(data)):
        groups = []
        for message in thread_messages:
            group_type, previous_type = _classify_message_group(message), (
                groups[-1][0] if groups else None
            )
            if message.hidden or (group_type == "answer" and not trim(message.text)):
                continue
            continues_group = (
                group_type == "result" and previous_type
            ) or group_type == previous_type == "processing"
            if continues_group or (
                group_type == "clarification"
                and previous_type in ("processing", "files", "subagent")
            ):
                groups[-1][1].append(message.seq)
            if not continues_group:
                groups.append(
                    (
                        "processing" if group_type == "result" else group_type,
                        [message.seq],
                    )
                )
        yield from (
            (thread, n, group_type, seqs[0], seqs[-1], len(seqs))
            for n, (group_type, seqs) in enumerate(groups, 1)
        )


def compaction_split(data):
    for thread, thread_messages in group_by_thread(lead_agent_messages(data)):
        token_counts = [tokens(message.text) for message in thread_messages]
        split_index = max(len(thread_messages) - 20, 0)
        while split_index and thread_messages[split_index].role == "tool":
            split_index -= 1
        if len(token_counts) >= 50 or sum(token_counts) >= 32_000:
            yield thread, len(token_counts), sum(token_counts), thread_messages[
                split_index
            ].seq, len(token_counts) - split_index, sum(
                token_counts[split_index:]
            ), split_index


def _find_replay_base(checkpoints_by_id, message_id):
    visited = [max(checkpoints_by_id)]
    for depth in range(1, 401):
        parent = checkpoints_by_id[visited[-1]].parent_id
        if parent not in checkpoints_by_id or parent in visited:
            return (
                (
                    "no_parent"
                    if parent is None
                    else "cycle" if parent in visited else "broken"
                ),
                None,
                None,
            )
        if not checkpoints_by_id[parent].duration_only and message_id not in (
            checkpoints_by_id[parent].message_ids or []
        ):
            return "found", parent, depth
        visited.append(parent)
    return "too_deep", None, None


def checkpoint_replay_bases(data):
    for thread, checkpoints in group_by_thread(data.thread_checkpoints):
        checkpoints_by_id = {
            checkpoint.checkpoint_id: checkpoint for checkpoint in checkpoints
        }
        for message_id in set(
            checkpoints_by_id[max(checkpoints_by_id)].message_ids or []
        ) - {None}:
            yield thread, message_id, *_find_replay_base(checkpoints_by_id, message_id)


def _parse_channel_payloads(checkpoints, channel, payload_type):
    writes = [
        w
        for c in sorted(checkpoints, key=lambda c: c.checkpoint_id)
        for w in [(c, w) for w in c.state_writes or []]
    ]
    parsed = [
        (c.checkpoint_id, load(write["payload"]))
        for c, write in writes
        if write and write["channel"] == channel
    ]
    return [
        (checkpoint_id, payload)
        for checkpoint_id, payload in parsed
        if isinstance(payload, payload_type)
    ]


def message_state_replay(data):
    for thread, checkpoints in group_by_thread(data.thread_checkpoints):
        messages_by_id = {}
        for entry in (
            entry
            for _, payload in _parse_channel_payloads(checkpoints, "messages", list)
            for entry in payload
            if get(entry, "id")
        ):
            if get(entry, "type") != "remove":
                messages_by_id[entry["id"]] = get(entry, "type"), get(entry, "content")
            elif entry["id"] == "__remove_all__":
                messages_by_id.clear()
            else:
                messages_by_id.pop(entry["id"], None)
        yield from (
            (thread, message_id, position, *messages_by_id[message_id])
            for position, message_id in enumerate(messages_by_id, 1)
        )


def delegation_state_replay(data):
    for thread, checkpoints in group_by_thread(data.thread_checkpoints):
        tasks, first_checkpoint_ids = {}, {}
        for checkpoint_id, payload in _parse_channel_payloads(
            checkpoints, "delegations", list
        ):
            for entry in payload:
                if (task_id := get(entry, "id")) and (
                    get(entry, "status") in TERMINAL_STATUSES
                    or get(tasks.get(task_id), "status") not in TERMINAL_STATUSES
                ):
                    tasks[task_id] = entry
                    first_checkpoint_ids.setdefault(task_id, checkpoint_id)
        for position, task_id in enumerate(list(tasks)[-50:], 1):
            yield thread, task_id, position, get(tasks[task_id], "status"), get(
                tasks[task_id], "description"
            ), first_checkpoint_ids[task_id]


def _distinct_strings(values):
    return list(dict.fromkeys(value for value in values if isinstance(value, str)))


def thread_state_replay(data):
    payload_types = {
        "artifacts": list,
        "viewed_images": dict,
        "todos": list,
        "goal": dict,
        "promoted": dict,
        "skill_context": list,
    }
    for thread, checkpoints in group_by_thread(data.thread_checkpoints):
        payloads_by_channel = {
            channel: [
                p
                for _, p in _parse_channel_payloads(checkpoints, channel, payload_type)
            ]
            for channel, payload_type in payload_types.items()
        }
        images, tools, catalog_hash = {}, [], None
        for payload in payloads_by_channel["viewed_images"]:
            images = (
                images
                | {
                    path: image_type
                    for path, image_type in payload.items()
                    if isinstance(image_type, str)
                }
                if payload
                else {}
            )
        for payload in payloads_by_channel["promoted"]:
            tools = (tools if get(payload, "catalog_hash") == catalog_hash else []) + (
                get(payload, "names", list) or []
            )
            catalog_hash = get(payload, "catalog_hash")
        skill_paths = [
            get(entry, "path")
            for payload in payloads_by_channel["skill_context"]
            for entry in payload
        ]
        yield (
            thread,
            _distinct_strings(
                path for payload in payloads_by_channel["artifacts"] for path in payload
            ),
            sorted(f"{path}={image_type}" for path, image_type in images.items()),
            [
                get(todo, "content")
                for payload in payloads_by_channel["todos"][-1:]
                for todo in payload
                if get(todo, "content") is not None
            ],
            (
                get(payloads_by_channel["goal"][-1], "objective")
                if payloads_by_channel["goal"]
                else None
            ),
            _distinct_strings(tools),
            _distinct_strings(reversed(skill_paths))[:8][::-1],
            max(
                filter(
                    None, (read_time(checkpoint.saved_at) for checkpoint in checkpoints)
                ),
                default=None,
            ),
        )
