"""Brute-force reference implementations of the tool-use audits, looping over each thread."""

import hashlib
import itertools
import json
import re
from collections import Counter

from tests.brute_force.reading import (
    IGNORE_CASE_FLAGS,
    TERMINAL_STATUSES,
    group_by_thread,
    calls,
    lead_agent_messages,
    get,
    group_by,
    lines,
    load,
    messages,
    trim,
)

PARTIAL_RESULT_PATTERN = "partial results|limited results|truncated|results may be incomplete|no (results|content|images) found"
ERROR_RULES = [
    ("auth", "stop", r"\b40[13]\b|unauthorized|authentication|invalid api key"),
    ("rate_limited", "summarize", "rate[ _]limit"),
    (
        "transient",
        "try_alternative",
        "timeout|timed out|connection|network error|temporarily unavailable",
    ),
    (
        "config",
        "stop",
        "not configured|not installed|missing required|disabled|no api key",
    ),
    (
        "permission",
        "try_alternative",
        "permission denied|access denied|path traversal|forbidden",
    ),
    ("no_results", "rewrite_query", "no results|no content found|no images found"),
    ("not_found", "rewrite_query", r"not found|no such file|does not exist|\b404\b"),
    ("internal", "stop", r"unexpected error|internal error|\b500\b"),
    ("unknown", "try_alternative", ""),
]
ERROR_PAGE_PATTERNS = {
    "auth": "unauthorized|proxy authentication required",
    "permission": "forbidden|access denied|permission denied",
    "not_found": "not found",
    "rate_limited": "too many requests",
    "internal": "internal server error|not implemented",
    "transient": "bad gateway|service (temporarily )?unavailable|gateway timeout",
}
ROUTING_RULES = [
    ("db_query", 90, "sql|database|数据库"),
    ("chart_maker", 50, "chart|plot"),
    ("ticket_desk", 50, "ticket"),
    ("billing", 20, "invoice"),
    ("planner", 10, "calendar|meeting"),
]


def _group_results_by_call(data):
    return group_by(
        messages(data, "tool"),
        lambda result: (result.thread_id, get(result.body, "tool_call_id")),
    )


def tool_call_pairs(data):
    unmatched_results = _group_results_by_call(data)
    for call in filter(lambda call: call.call_id, calls(data)):
        queue = unmatched_results[call.thread_id, call.call_id]
        result_fields = (
            (queue[0].seq, get(queue.pop(0).body, "status"), False)
            if queue
            else (None, "error", True)
        )
        yield call.thread_id, call.seq, call.position, call.call_id, call.name, *result_fields


def repaired_message_order(data):
    pairs_by_step = group_by(tool_call_pairs(data), lambda pair: pair[:2])
    for thread_id, turns in group_by_thread(lead_agent_messages(data, "human", "ai")):
        ordered = []
        for turn in turns:
            ordered.append((turn.role, turn.seq, None, False))
            ordered += [
                ("tool", pair[5], pair[3], pair[7])
                for pair in pairs_by_step[thread_id, turn.seq]
            ]
        yield from (
            (thread_id, position, *message)
            for position, message in enumerate(ordered, 1)
        )


def delegation_ledger(data):
    results = _group_results_by_call(data)
    for key, call in {
        (c.thread_id, c.call_id): c
        for c in calls(data)
        if c.name == "task" and c.call_id
    }.items():
        reports = [
            get(result.body, "additional_kwargs", dict) for result in results[key]
        ]
        outcome = next(
            (
                report
                for report in reversed(reports)
                if get(report, "subagent_status") in TERMINAL_STATUSES
            ),
            None,
        )
        text = (
            get(outcome, "subagent_result_brief")
            or get(outcome, "subagent_error")
            or None
        )
        yield (
            *key,
            get(call.args, "subagent_type") or "",
            (get(call.args, "description") or get(call.args, "prompt") or "")[:200],
            get(outcome, "subagent_status") or "in_progress",
            f"{text[:1333]}\n...\n{text[-662:]}" if text and len(text) > 2000 else text,
            text and hashlib.sha256(text.encode()).hexdigest(),
        )


def subagent_usage_attribution(data):
    calls_by_id = group_by(calls(data), lambda call: (call.thread_id, call.call_id))
    charges = []
    for key, results in _group_results_by_call(data).items():
        for result in results if key[1] else []:
            usage = get(result.body, "additional_kwargs.subagent_token_usage", dict)
            if usage is not None and (
                prior_calls := [
                    call for call in calls_by_id[key] if call.seq < result.seq
                ]
            ):
                charges.append(
                    (
                        prior_calls[-1],
                        [
                            get(usage, f"{kind}_tokens", int) or 0
                            for kind in ("input", "output", "total")
                        ],
                    )
                )
    for key, step_charges in group_by(
        charges, lambda charge: (charge[0].thread_id, charge[0].seq)
    ).items():
        usages = [usage for _, usage in step_charges]
        yield *key, len(step_charges), sum(usage[2] for usage in usages), *map(
            sum, zip(step_charges[0][0].usage, *usages)
        )


def subagent_quota_audit(data):
    step_counts, admitted = Counter(), Counter()
    for call in filter(lambda call: call.name == "task", calls(data)):
        step_counts[call.event_id] += 1
        verdict = (
            "step_limit"
            if step_counts[call.event_id] > 3
            else "run_limit" if admitted[call.run] == 6 else "admitted"
        )
        admitted[call.run] += verdict == "admitted"
        yield call.thread_id, call.seq, call.position, call.run_id, verdict


def _count_todo_changes(old_todos, new_todos):
    unmatched, changes = dict(enumerate(old_todos)), 0
    for position, todo in enumerate(new_todos):
        if any(old_todo[0] == todo[0] for old_todo in old_todos):
            position = next(
                (
                    index
                    for index, old_todo in unmatched.items()
                    if old_todo[0] == todo[0]
                ),
                None,
            )
        changes += unmatched.pop(position, None) != todo
    return changes + len(unmatched)


def step_attribution(data):
    for thread_id, steps in group_by_thread(lead_agent_messages(data, "ai")):
        todos = []
        for step in steps:
            changes = 0
            for call in filter(
                lambda call: get(call, "name") == "write_todos", step.calls
            ):
                new_todos = [
                    (t["content"], get(t, "status"))
                    for t in get(call, "args.todos", list) or []
                    if get(t, "content")
                ]
                changes = changes + _count_todo_changes(todos, new_todos)
                todos = new_todos
            kinds = {
                "final_answer" if step.text else "thinking": not step.calls,
                "todo_update": len(step.calls) == 1 and changes == 1,
                "subagent_dispatch": [get(call, "name") for call in step.calls]
                == ["task"],
            }
            yield thread_id, step.seq, next(
                (kind for kind in kinds if kinds[kind]), "tool_batch"
            ), changes, step.usage[2]


def tool_transitions(data):
    counts = Counter()
    for run_calls in group_by(
        [call for call in calls(data) if call.name], lambda call: call.run
    ).values():
        counts.update(
            itertools.pairwise(["(start)", *(call.name for call in run_calls), "(end)"])
        )
    return [
        (*edge, n, n / sum(m for other, m in counts.items() if other[0] == edge[0]))
        for edge, n in counts.items()
    ]


def keyword_routing(data):
    for run, message in {
        m.run: m for m in messages(data, "human") if not m.hidden
    }.items():
        matched_routes = [
            route[:2]
            for route in ROUTING_RULES
            if re.search(route[2], message.text.lower())
        ]
        yield from (
            (*run, *route, position)
            for position, route in enumerate(matched_routes[:3], 1)
        )


def _call_key(call):
    name, args = get(call, "name"), get(call, "args", dict) or {}
    if name == "read_file":
        start = 1 if get(args, "start_line", int) is None else args["start_line"]
        end = start if get(args, "end_line", int) is None else args["end_line"]
        args = [
            get(args, "path"),
            sorted((max(line, 1) - 1) // 200 for line in (start, end)),
        ]
    elif name not in ("write_file", "str_replace"):
        args = {
            key: args[key]
            for key in "path url query command pattern glob cmd".split()
            if args.get(key) is not None
        } or args
    return json.dumps([name, args], sort_keys=True)


def loop_alerts(data):
    for thread_id, steps in group_by_thread(
        step for step in lead_agent_messages(data, "ai") if step.calls
    ):
        window, warned = [], set()
        for step in steps:
            signature = tuple(sorted(map(_call_key, step.calls)))
            window = [*window, signature][-20:]
            warned &= set(window)
            if (repeats := window.count(signature)) >= 5:
                yield thread_id, step.seq, "stop", repeats
            elif repeats >= 3 and signature not in warned:
                warned.add(signature)
                yield thread_id, step.seq, "warn", repeats


def tool_frequency_alerts(data):
    for thread_id, thread_calls in group_by_thread(
        call for call in calls(data) if call.name
    ):
        window, previous_counts = [], Counter()
        for call in thread_calls:
            window = [*window, call.name][-50:]
            count = window.count(call.name)
            if count == 50 or (count >= 30 and previous_counts[call.name] < 30):
                yield thread_id, call.seq, call.position, call.name, (
                    "stop" if count == 50 else "warn"
                ), count
            previous_counts[call.name] = count


def token_budget_audit(data):
    for run, steps in group_by(
        [step for step in lead_agent_messages(data, "ai") if step.id],
        lambda step: step.run,
    ).items():
        max_usage, first_alerts = Counter(), {}
        for step in steps:
            max_usage |= Counter(
                {(step.id, "in"): step.usage[0], (step.id, "out"): step.usage[1]}
            )
            if (total_tokens := max_usage.total()) >= 160_000:
                first_alerts.setdefault(
                    "stop" if total_tokens >= 200_000 else "warn",
                    (step.seq, total_tokens),
                )
        yield from ((*run, level, *first_alerts[level]) for level in first_alerts)


def _classify_result(result):
    reported_error = get(load(result.text), "error")
    if trim(reported_error).lower() not in (
        "",
        "none",
        "null",
        "false",
        "no",
        "ok",
        "success",
        "n/a",
    ):
        return "error", reported_error
    if result.text.startswith("Error:") or get(result.body, "status") == "error":
        return "error", result.text
    return (
        "partial"
        if re.search(PARTIAL_RESULT_PATTERN, result.text, IGNORE_CASE_FLAGS)
        else "success"
    ), None


def _classify_error(text):
    return next(
        rule[:2] for rule in ERROR_RULES if re.search(rule[2], text, IGNORE_CASE_FLAGS)
    )


def tool_result_outcomes(data):
    for tool, results in group_by(
        messages(data, "tool"), lambda result: result.tool
    ).items():
        classified = [_classify_result(result) for result in results]
        error_rate = sum(outcome == "error" for outcome, _ in classified) / len(
            classified
        )
        yield from (
            (result.event_id, tool, *fields, error_rate)
            for result, fields in zip(results, classified)
        )


def tool_error_classes(data):
    for event_id, tool, outcome, text, _ in tool_result_outcomes(data):
        if outcome == "error":
            kind, action = _classify_error(text)
            yield event_id, tool, kind, action, kind in (
                "permission",
                "no_results",
                "not_found",
                "unknown",
            )


def fetched_error_pages(data):
    for result in filter(
        lambda result: result.tool == "web_fetch", messages(data, "tool")
    ):
        words = re.findall(
            "[a-z0-9]+", next(filter(trim, lines(result.text)), "").lower()
        )
        phrase = " ".join(
            itertools.dropwhile(
                re.compile(
                    r"http|error|page|the|file|or|directory|url|resource|[45]\d\d"
                ).fullmatch,
                words,
            )
        )
        yield from (
            (result.event_id, phrase, kind)
            for kind, pattern in ERROR_PAGE_PATTERNS.items()
            if re.fullmatch(pattern, phrase)
        )


def _jaccard_similarity(left, right):
    a, b = (
        set(re.findall(r"\w{3,}", result.text[:8192].lower()))
        for result in (left, right)
    )
    return len(a & b) / len(a | b) if min(len(a), len(b)) >= 10 else 0


def _group_results_by_tool(data):
    return group_by(
        messages(data, "tool"), lambda result: (*result.run, result.tool)
    ).items()


def near_duplicate_results(data):
    for (thread_id, _, tool), results in _group_results_by_tool(data):
        for index, result in enumerate(results):
            max_similarity, seq = max(
                (
                    (_jaccard_similarity(result, prev), prev.seq)
                    for prev in results[max(index - 3, 0) : index]
                ),
                default=(0, 0),
            )
            if max_similarity >= 0.8:
                yield thread_id, result.seq, tool, seq, max_similarity


def tool_progress_audit(data):
    for key, results in _group_results_by_tool(data):
        phase, streak, warnings, successes, skipped, blocked_seq = (
            "active",
            0,
            0,
            [],
            0,
            None,
        )
        for num_processed, result in enumerate(results, 1):
            outcome, text = _classify_result(result)
            if outcome == "success" and all(
                _jaccard_similarity(result, prev) < 0.8 for prev in successes[-3:]
            ):
                phase, streak, successes = "active", 0, [*successes, result]
                continue
            streak = streak + 1
            kind = _classify_error(text)[0] if outcome == "error" else None
            if kind in ("auth", "config", "internal") or (
                kind in ("rate_limited", "transient") and streak >= 5
            ):
                phase = "blocked"
                skipped = len(results) - num_processed
                blocked_seq = result.seq
                break
            if streak >= 3:
                phase, warnings = "warned", warnings + 1
        yield *key, phase, streak, warnings, len(results), skipped, blocked_seq


def tool_output_budget(data):
    for result in filter(
        lambda result: len(result.text) > 30_000, messages(data, "tool")
    ):
        head = result.text[:8000]
        tail = result.text[-3000:]
        head = head[: head.rindex("\n") + 1] if "\n" in head[4000:] else head
        tail = tail[tail.find("\n", 0, 1500) + 1 :]
        yield result.event_id, result.tool, len(result.text), head, tail, len(
            result.text
        ) - len(head) - len(tail)


def _profile_output(text):
    num_control_chars = sum(c < " " and c not in "\t\r\n" for c in text[:1000])
    if (
        not text
        or len(text.encode()) > 5_000_000
        or "\0" in text
        or num_control_chars * 100 > 5 * len(text[:1000])
    ):
        return "unknown", []
    if isinstance(parsed := load(text), dict | list):
        return "json", sorted(parsed) if isinstance(parsed, dict) else []
    if trim(text).startswith("<") and trim(text).endswith(">"):
        return "xml", []
    for kind, delimiter in (("tsv", "\t"), ("csv", ",")):
        header, *rows = [
            line.split(delimiter) for line in lines(text) if trim(line)
        ] or [[]]
        has_header = len(header) > 1 and all(
            re.fullmatch(r"\w[\w.-]*", cell, re.ASCII) for cell in header
        )
        if has_header and sum(len(row) == len(header) for row in rows[:10]) >= 5:
            return kind, header
    if (
        sum(bool(re.match(r"[\w.-]+:( |$)", line, re.ASCII)) for line in lines(text))
        >= 3
    ):
        return "yaml", []
    code_pattern = r"\s*(import|from\s+\S+\s+import|class|def|function)\s+\w"
    return (
        "code"
        if any(re.match(code_pattern, line, re.ASCII) for line in lines(text))
        else "text"
    ), []


def tool_output_profiles(data):
    for result in messages(data, "tool"):
        kind, field_names = _profile_output(result.text)
        yield result.event_id, kind, len(result.text), len(
            lines(result.text)
        ), field_names
