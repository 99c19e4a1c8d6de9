"""Reference implementations of the memory jobs, processing one (user, agent) memory at a time."""

import json
import math
import re
from collections import Counter
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from importlib.resources import files

from tests.brute_force.reading import (
    IGNORE_CASE_FLAGS,
    NOW,
    group_by_thread,
    lead_agent_messages,
    escape,
    get,
    group_by,
    load,
    read_time,
    tokens,
    trim,
)
from tests.support.tables import Row

UPLOAD_PATTERN = (
    r"\b(upload(ed|ing)?(\s+\w+){0,3}\s+(file|document|attachment)|file\s+upload)"
)
MICROSECOND = timedelta(microseconds=1)
MICROSECONDS_PER_DAY = timedelta(days=1) // MICROSECOND


def _group_facts_by_memory(data):
    return group_by(
        sorted(data.memory_facts, key=lambda f: (f.seq, f.fact_id)),
        lambda f: (f.user_id, f.agent_name),
    )


def _normalize_confidence(fact, default=0.5):
    return (
        min(max(fact.confidence, 0), 1)
        if fact.confidence is not None and math.isfinite(fact.confidence)
        else default
    )


def _get_ttl_days(fact):
    return fact.expected_valid_days if (fact.expected_valid_days or 0) > 0 else 90


def _extract_update(reply):
    for start in (match.start() for match in re.finditer("{", reply or "")):
        for end in (match.end() for match in re.finditer("}", reply)):
            if (
                isinstance(parsed := load(reply[start:end]), dict)
                and {"user", "history", "newFacts"} <= parsed.keys()
            ):
                return parsed
    return None


def _parse_proposed_fact(position, entry):
    confidence = entry.get("confidence", 0.5) if isinstance(entry, dict) else None
    if isinstance(confidence, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", confidence):
        confidence = float(confidence)
    if type(confidence) not in (int, float) or not trim(get(entry, "content")):
        return None
    ttl_days = max(int(get(entry, "expected_valid_days", int, float) or 0), 0) or None
    category = trim(get(entry, "category")) or "context"
    return Row(
        position=position,
        content=trim(entry["content"]),
        category=category,
        confidence=confidence,
        days=ttl_days,
    )


def _parse_replies(data):
    for row in sorted(data.memory_updates, key=lambda row: row.update_id):
        update = _extract_update(row.reply)
        raw_facts = get(update, "newFacts", list)
        proposals = [
            _parse_proposed_fact(position, entry)
            for position, entry in enumerate(raw_facts or [], 1)
        ]
        removals = [
            fact_id
            for fact_id in get(update, "factsToRemove", list) or []
            if isinstance(fact_id, str)
        ]
        is_unsafe = removals and (raw_facts is None or None in proposals)
        status = (
            "no_update" if update is None else "unsafe" if is_unsafe else "accepted"
        )
        yield Row(
            row,
            body=update,
            status=status,
            removals=removals,
            proposals=[] if is_unsafe else list(filter(None, proposals)),
        )


def _group_accepted_replies(data):
    return group_by(
        [reply for reply in _parse_replies(data) if reply.status == "accepted"],
        lambda r: (r.user_id, r.agent_name),
    )


def memory_reply_facts(data):
    for reply in _parse_replies(data):
        rows = [
            (p.position, reply.status, p.content, p.category, p.confidence, p.days)
            for p in reply.proposals
        ]
        yield from (
            (reply.update_id, *row)
            for row in rows or [(0, reply.status, None, None, None, None)]
        )


def _apply_updates(facts, replies):
    for reply in replies:
        facts = [fact for fact in facts if fact.fact_id not in reply.removals]
        for p in reply.proposals:
            if p.confidence >= 0.7 and all(
                trim(fact.content).casefold() != p.content.casefold() for fact in facts
            ):
                facts.append(Row(p, fact_id=None, update_id=reply.update_id))
        top_object_ids = {
            id(fact)
            for fact in sorted(facts, key=_normalize_confidence, reverse=True)[:100]
        }
        facts = [
            fact
            for fact in facts
            if id(fact) in top_object_ids
            and not re.search(UPLOAD_PATTERN, fact.content or "", IGNORE_CASE_FLAGS)
        ]
    return facts


def memory_learning_run(data):
    memories = _group_facts_by_memory(data)
    transcripts = group_by(memory_transcripts(data), lambda line: line[0])
    replies = {}
    for thread in sorted(
        data.threads_meta, key=lambda thread: (thread.updated_at, thread.thread_id)
    ):
        lines = transcripts[thread.thread_id]
        if thread.user_id is None or len({line[3] for line in lines}) < 2:
            continue
        user_lines = (
            text
            for line in lines
            for text in (line[4] or "").split("\n")
            if text.startswith("User: ")
        )
        utterances = enumerate(filter(None, (trim(text[6:]) for text in user_lines)), 1)
        proposals = [
            Row(position=n, content=text, confidence=min(len(text), 100) / 100)
            for n, text in utterances
        ]
        agent = thread.assistant_id.lower() if trim(thread.assistant_id) else "default"
        memory_key = thread.user_id, "default" if agent == "lead_agent" else agent
        replies.setdefault(memory_key, []).append(
            Row(update_id=thread.thread_id, removals=[], proposals=proposals)
        )
    for memory_key in {*memories, *replies}:
        for f in _apply_updates(memories[memory_key], replies.get(memory_key, [])):
            yield *memory_key, f.fact_id, f.get("update_id"), f.get(
                "position"
            ), f.content, _normalize_confidence(f)


def memory_update(data):
    memories = _group_facts_by_memory(data)
    accepted_replies = _group_accepted_replies(data)
    for memory_key in {*memories, *accepted_replies}:
        updated_facts = _apply_updates(
            memories[memory_key], accepted_replies[memory_key]
        )
        for f in memories[memory_key]:
            change = "kept" if any(fact is f for fact in updated_facts) else "deleted"
            yield *memory_key, f.fact_id, None, None, change, f.content, f.expected_valid_days, f.revision
        for f in filter(lambda fact: fact.fact_id is None, updated_facts):
            yield *memory_key, None, f.update_id, f.position, "added", f.content, f.days and min(
                f.days, 1800
            ), None


def stale_fact_review(data):
    accepted_replies = _group_accepted_replies(data)
    for memory_key, facts in _group_facts_by_memory(data).items():
        candidates = [
            fact
            for fact in facts
            if fact.category != "correction" and read_time(fact.created_at)
        ]
        stale_facts = [
            fact
            for fact in candidates
            if (NOW - read_time(fact.created_at)) // MICROSECOND
            > _get_ttl_days(fact) * MICROSECONDS_PER_DAY
        ]
        removals, extensions = (
            [
                entry
                for reply in accepted_replies[memory_key]
                for entry in get(reply.body, f"staleFactsTo{action}", list) or []
            ]
            for action in ("Remove", "Extend")
        )
        requested_removal_ids = {get(entry, "id") for entry in removals}
        removed_ids = [
            fact.fact_id
            for fact in sorted(
                (fact for fact in stale_facts if fact.fact_id in requested_removal_ids),
                key=_normalize_confidence,
            )
        ][:10]
        extension_days = {
            get(e, "id"): int(days)
            for e in extensions
            if (days := get(e, "extend_by_days", int, float) or 0) >= 1
        }
        for fact in stale_facts:
            fact_id = fact.fact_id
            age_days = (NOW - read_time(fact.created_at)).days
            if fact_id in extension_days and fact_id not in requested_removal_ids:
                yield *memory_key, fact_id, age_days, "extend", min(
                    age_days + extension_days[fact_id], 3650
                )
            else:
                yield *memory_key, fact_id, age_days, (
                    "remove" if fact_id in removed_ids else "keep"
                ), None


def fact_consolidation(data):
    memories = _group_facts_by_memory(data)
    for memory_key, replies in _group_accepted_replies(data).items():
        category_counts = Counter(
            trim(fact.category)
            for fact in memories[memory_key]
            if trim(fact.category) not in ("", "correction")
        )
        candidates, merge_count = {
            fact.fact_id: fact
            for fact in memories[memory_key]
            if category_counts[trim(fact.category)] >= 8
        }, 0
        entries = [
            (r.update_id, *e)
            for r in replies
            for e in enumerate(get(r.body, "factsToConsolidate", list) or [], 1)
        ]
        for update_id, position, entry in entries:
            ids = sorted(
                {
                    key
                    for key in get(entry, "sourceIds", list) or []
                    if isinstance(key, str) and key
                }
            )
            content = trim(get(entry, "consolidated.content"))
            proposed_confidence = get(entry, "consolidated.confidence", int, float)
            if (
                merge_count == 3
                or not content
                or not 2 <= len(ids) <= 8
                or not all(key in candidates for key in ids)
            ):
                continue
            if (
                confidence := min(
                    0.9 if proposed_confidence is None else proposed_confidence,
                    max(_normalize_confidence(candidates[key]) for key in ids),
                )
            ) < 0.7:
                continue
            sources, merge_count = [candidates.pop(key) for key in ids], merge_count + 1
            timestamps = [read_time(fact.created_at) or NOW for fact in sources]
            ttl_days = min(
                (ts - max(timestamps)).days + _get_ttl_days(fact)
                for ts, fact in zip(timestamps, sources)
            )
            yield update_id, position, *memory_key, ids, content, confidence, max(
                timestamps
            ), min(max(ttl_days, 1), 1800)


def _format_prompt_line(fact):
    confidence = Decimal(repr(abs(_normalize_confidence(fact, 0)))).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )
    line = f"- [{escape(trim(fact.category) or 'context')} | {confidence}] {escape(trim(fact.content))}"
    source_error = (
        trim(fact.source_error) if trim(fact.category) == "correction" else ""
    )
    return f"{line} (avoid: {escape(source_error)})" if source_error else line


def memory_injection(data):
    for memory_key, facts in _group_facts_by_memory(data).items():
        ranked_facts, tokens_used, position = (
            sorted(
                (f for f in facts if trim(f.content)),
                key=lambda f: -_normalize_confidence(f, 0),
            ),
            0,
            0,
        )
        for is_correction, token_budget in ((True, 500), (False, 1999)):
            for index, fact in enumerate(
                f
                for f in ranked_facts
                if (trim(f.category) == "correction") == is_correction
            ):
                if (
                    tokens_used
                    + (
                        token_count := tokens(
                            _format_prompt_line(fact), extra=min(index, 1)
                        )
                    )
                    > token_budget
                ):
                    break
                tokens_used = tokens_used + token_count
                position = position + 1
                yield *memory_key, fact.fact_id, position, _format_prompt_line(
                    fact
                ), token_count


def _filter_messages(data):
    for thread, thread_messages in group_by_thread(
        lead_agent_messages(data, "human", "ai")
    ):
        filtered, skip_answer = [], False
        for m in thread_messages:
            if m.role == "ai" and not m.calls:
                filtered = (
                    filtered
                    if skip_answer
                    else [*filtered, (m.seq, "Assistant", m.text)]
                )
                skip_answer = False
            elif m.role == "human" and (
                not m.hidden
                or trim(get(m.body, "additional_kwargs.human_input_response.value"))
            ):
                text, upload_block_count = re.subn(
                    r"(?s)<(uploaded_files|current_uploads)>.*?</\1>\n*",
                    "",
                    m.text,
                    flags=IGNORE_CASE_FLAGS,
                )
                if not (skip_answer := upload_block_count > 0 and not trim(text)):
                    filtered.append((m.seq, "User", trim(text)))
        if filtered:
            yield thread, filtered


def memory_transcripts(data):
    for thread, messages in _filter_messages(data):
        for position, (seq, role, text) in enumerate(messages, 1):
            line = (
                f"{role}: {escape(text[:1000] + '...' if len(text) > 1000 else text)}"
            )
            yield thread, seq, position, role, (
                line if text or role == "Assistant" else None
            )


def thread_transcripts(data):
    chunks = group_by(
        memory_transcripts(data), lambda line: (line[0], (line[2] - 1) // 200 + 1)
    )
    chunk_counts = Counter(thread for thread, _ in chunks)
    return [
        (*key, chunk_counts[key[0]], "\n\n".join(line[4] for line in rows if line[4]))
        for key, rows in chunks.items()
    ]


def memory_signals(data):
    rule_sets = [
        json.loads(
            files("tallyforge.memory").joinpath(f"rules/{name}.json").read_bytes()
        )
        for name in ("correction", "reinforcement")
    ]
    for thread, messages in _filter_messages(data):
        user_texts = [text for _, role, text in messages[-6:] if role == "User"]
        has_correction, has_reinforcement = (
            any(
                re.search(rule["pattern"], text, IGNORE_CASE_FLAGS)
                for rule in rules
                for text in user_texts
            )
            for rules in rule_sets
        )
        yield thread, len(
            user_texts
        ), has_correction, has_reinforcement and not has_correction
