"""Shared helpers for parsing values, messages and files."""

import csv
import io
import json
import math
import re
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta

from tests.support.tables import Row

NOW = datetime(2026, 4, 1, tzinfo=UTC)
TERMINAL_STATUSES = {
    "completed",
    "failed",
    "cancelled",
    "timed_out",
    "polling_timed_out",
}
ROLE_BY_EVENT_TYPE = {
    "llm.human.input": "human",
    "llm.ai.response": "ai",
    "llm.tool.result": "tool",
}
IGNORE_CASE_FLAGS = re.ASCII | re.IGNORECASE


def trim(text):
    return (text or "").strip(" \t\n\v\f\r")


def normalize_whitespace(text):
    return trim(re.sub(r"\s+", " ", text, flags=re.ASCII))


def split_and_trim(text, delimiter):
    return [trim(entry) for entry in (text or "").split(delimiter) if trim(entry)]


def lines(text):
    parts = re.split(r"\r?\n", text or "")
    return parts[:-1] if parts[-1] == "" else parts


def escape(text):
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def tokens(text, extra=0):
    cjk_count = sum(
        0x4E00 <= c <= 0x9FFF or 0x3040 <= c <= 0x30FF or 0xAC00 <= c <= 0xD7A3
        for c in map(ord, text)
    )
    return cjk_count // 2 + (len(text) - cjk_count + extra) // 4


def parse_date(
    text,
    formats=(
        "%Y-%m-%d",
        "%Y%m%d",
        "%Y/%m/%d",
        "%Y.%m.%d",
        "%Y年%m月%d日",
        "%Y-%m-%d %H:%M:%S",
    ),
):
    for fmt in formats:
        try:
            parsed = datetime.strptime(text or "", fmt)
        except ValueError:
            continue
        if parsed.strftime(fmt.replace("%Y", f"{parsed.year:04d}")) == text:
            return date(parsed.year, parsed.month, parsed.day)
    return None


def read_time(text):
    if epoch := re.fullmatch(r"(\d{10})(?:\.(\d+))?", text or "", re.ASCII):
        return datetime.fromtimestamp(int(epoch[1]), UTC) + timedelta(
            microseconds=int(f"{epoch[2] or ''}000000"[:6])
        )
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?",
        text or "",
        re.ASCII,
    ):
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    return parsed.replace(tzinfo=parsed.tzinfo or UTC).astimezone(UTC)


def _reject_json_constant(constant):
    raise ValueError(constant)


def load(text):
    try:
        return json.loads(text, parse_constant=_reject_json_constant)
    except (TypeError, ValueError):
        return None


def get(value, path, *types):
    """Return the field at a dotted path if its type is one of `types` (default: str), otherwise None."""
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value if type(value) in (types or (str,)) else None


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def quantile(values, p):
    values = sorted(values)
    position = p * (len(values) - 1)
    low = values[math.floor(position)]
    high = values[math.ceil(position)]
    return low + (high - low) * (position % 1)


def messages(data, *roles):
    """Return parsed message events ordered by thread and seq, optionally filtered by role."""
    parsed_messages = []
    for event in sorted(
        data.run_events, key=lambda event: (event.thread_id, event.seq)
    ):
        role = ROLE_BY_EVENT_TYPE.get(event.event_type)
        if role is None or (roles and role not in roles):
            continue
        meta = load(event.event_metadata)
        body = load(event.content) if get(meta, "content_is_json", bool) else None
        content = (
            get(body, "content", str, list) if isinstance(body, dict) else event.content
        )
        if isinstance(content, list):
            content = "\n".join(
                filter(
                    None, (b if isinstance(b, str) else get(b, "text") for b in content)
                )
            )
        parsed_messages.append(
            Row(
                event,
                role=role,
                meta=meta,
                body=body,
                text=content or "",
                id=get(body, "id"),
                tool=get(body, "name"),
                caller="lead_agent" if get(meta, "caller") is None else meta["caller"],
                model=get(body, "response_metadata.model_name")
                or get(body, "response_metadata.model")
                or "unknown",
                calls=(get(body, "tool_calls", list) or []) if role == "ai" else [],
                hidden=bool(get(body, "additional_kwargs.hide_from_ui", bool)),
                usage=[
                    get(meta, f"usage.{token_type}_tokens", int) or 0
                    for token_type in ("input", "output", "total")
                ],
                run=(event.thread_id, event.run_id),
            )
        )
    return parsed_messages


def lead_agent_messages(data, *roles):
    return [
        message for message in messages(data, *roles) if message.caller == "lead_agent"
    ]


def group_by_thread(rows):
    return group_by(rows, lambda row: row.thread_id).items()


def calls(data):
    """Return one row per lead agent tool call: the message fields plus `position`, `call_id`, `name` and `args`."""
    return [
        Row(
            step,
            position=position,
            call_id=get(call, "id"),
            name=get(call, "name"),
            args=get(call, "args", dict) or {},
        )
        for step in lead_agent_messages(data, "ai")
        for position, call in enumerate(step.calls, 1)
    ]


def with_text(file):
    try:
        text = (
            None
            if file.link_target is not None or 0 in file.content
            else file.content.decode("utf-8-sig")
        )
    except UnicodeDecodeError:
        text = None
    return Row(file, text=text, name=file.path.rpartition("/")[2])


def files(data, area, name=None):
    versions = ("before", "after") if area == "workspace" else ("current",)
    area_files = [
        with_text(file)
        for file in data.stored_files
        if file.area == area and file.version in versions
    ]
    return sorted(
        (file for file in area_files if name in (None, file.name)),
        key=lambda file: (file.folder, file.path),
    )


def read_csv_records(file):
    return [
        record
        for record in csv.reader(io.StringIO(file.text or "", newline=""))
        if record
    ]


def read_csv_dicts(file):
    header, *records = read_csv_records(file) or [[]]
    return [
        {name: cell or None for name, cell in zip(header, record)}
        for record in records
        if len(record) == len(header)
    ]


def read_jsonl_records(file):
    return [
        record for record in map(load, lines(file.text)) if isinstance(record, dict)
    ]
