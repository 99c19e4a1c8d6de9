"""Brute-force reference implementations of the security audits, using Python's `re` and `ipaddress` modules."""

import ipaddress
import re
from collections import Counter

from tests.brute_force.reading import (
    IGNORE_CASE_FLAGS,
    calls,
    files,
    get,
    group_by,
    lines,
    messages,
    normalize_whitespace,
    trim,
    with_text,
)

SECRET_KEY_PATTERN = (
    "(?:api[_-]?key|token|secret|password|passwd|authorization|cookie|credential)"
)
REDACTION_PATTERNS = [
    r"(?<![\w.-])(/Users/|/home/)[^/\s:]+",
    r"(?i)([A-Z]:\\Users\\)[^\\\s:]+",
    r"(?i)([a-z][\w+.-]*://)[^/?#\s@]+(?=@)",
    rf"(?i)([?&][\w.-]*{SECRET_KEY_PATTERN}[\w.-]*=)[^&\s#]+",
    rf"(?i)(--?[\w.-]*{SECRET_KEY_PATTERN}[\w.-]*=)\S+",
    rf"(?i)^(\w*{SECRET_KEY_PATTERN}\w*\s*=\s*).+",
    rf"(?i)^(\s*[\w.-]*(?:{SECRET_KEY_PATTERN}|private[_-]?key)[\w.-]*\s*:\s*).+",
    r"(?i)(Bearer\s+)[\w.~+/=-]+",
    r"\b(sk-)[\w-]{8,}\b",
]
SECRET_RULES = [
    ("private_key", "CRITICAL", r"()-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----"),
    (
        "cloud_token",
        "CRITICAL",
        r"\b((?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_\w{20,}|xox[baprs]-[A-Za-z0-9-]{20,}|sk-[A-Za-z0-9]{20,})\b",
    ),
    (
        "assignment",
        "HIGH",
        r"""(?i)\b(?:token|password|passwd|api[_-]?key|secret|credential)s?\b\s*[:=]\s*["']?([^"'\s#]+)""",
    ),
]
BLOCKED_COMMAND_PATTERNS = (
    r"""rm\s+-\S*r\S*\s+(/\*?|~/?\*?|/home|/root)$ dd\s+if= mkfs cat\s+/etc/shadow
    >\s*(/etc/|/usr/bin/|/bin/|/sbin/) \|\s*(ba)?sh\b
    [`$]\(?\s*(curl|wget|bash|sh|python|ruby|perl|base64) base64\s+.*-d.*\|
    >\s*~/?\.(bashrc|profile|zshrc|bash_profile) /proc/[^/]+/environ \b(LD_PRELOAD|LD_LIBRARY_PATH)\s*= /dev/tcp/
    \S+\(\)\s*\{[^}]*\|\s*\S+\s*& while\s+true.*&\s*done""".split()
)
WARNING_COMMAND_PATTERNS = (
    r"chmod\s+777 pip3?\s+install apt(-get)?\s+install \b(sudo|su)\b \bPATH\s*=".split()
)
PRIVATE_NETWORKS = "0.0.0.0/8 10.0.0.0/8 127.0.0.0/8 169.254.0.0/16 172.16.0.0/12 192.168.0.0/16 224.0.0.0/3".split()
RESERVED_TAGS = """system system_reminder memory think analysis role instruction important override ignore prompt
    uploaded_files current_uploads""".split()


def _redact(line):
    for rule_number, pattern in enumerate(REDACTION_PATTERNS, 1):

        def mask(match, rule_number=rule_number):
            if (
                rule_number == 7
                and "authorization" in match[1].lower()
                and match[0][len(match[1]) :].lower().startswith("bearer ")
            ):
                return match[0]
            return match[1] + ("<user>" if rule_number <= 2 else "<redacted>")

        line = re.sub(pattern, mask, line, flags=re.ASCII)
    return line


def log_redaction(data):
    for file in files(data, "log"):
        for line_no, line in enumerate(lines(file.text), 1):
            yield file.folder, file.path, line_no, _redact(line), _redact(line) != line


def _is_placeholder(value):
    placeholders = (
        "x",
        "xx",
        "xxx",
        "xxxx",
        "changeme",
        "change-me",
        "placeholder",
        "test",
        "dummy",
    )
    return (
        value.startswith(("<", "${"))
        or "your" in value
        or "example" in value
        or value in placeholders
    )


def find_secrets(text):
    for rule, severity, pattern in SECRET_RULES:
        for line_no, line in enumerate(lines(text), 1):
            if any(
                not _is_placeholder(value.lower())
                for value in re.findall(pattern, line, re.ASCII)
            ):
                yield rule, severity, line_no
                break


def secret_scan(data):
    return [
        (f.folder, f.version, f.path, *finding)
        for f in map(with_text, data.stored_files)
        for finding in find_secrets(f.text)
    ]


def command_audit(data):
    for call in filter(lambda call: call.name == "bash", calls(data)):
        command = get(call.args, "command") or ""
        normalized = normalize_whitespace(command.replace("'", "").replace('"', ""))
        parts = [normalized, *map(trim, re.split(r"&&|\|\||;", normalized))]
        should_block, should_warn = (
            any(re.search(p, part, re.ASCII) for p in patterns for part in parts)
            for patterns in (BLOCKED_COMMAND_PATTERNS, WARNING_COMMAND_PATTERNS)
        )
        is_invalid = not trim(command) or len(command) > 10_000 or "\0" in command
        yield call.event_id, call.position, (
            "block" if is_invalid or should_block else "warn" if should_warn else "pass"
        )


def _screen_url(url):
    if not (authority := re.match("https?://([^/?#]*)", url or "", IGNORE_CASE_FLAGS)):
        return None, "bad_scheme"
    host = authority[1].rpartition("@")[2].lower()
    host = (
        host[1:].partition("]")[0] if host.startswith("[") else host.partition(":")[0]
    ).rstrip(".")
    try:
        address = ipaddress.ip_address(host)
    except ValueError:
        return host or None, {"": "no_host", "localhost": "blocked_host"}.get(
            host, "allowed"
        )
    if address.version == 6:
        return host, (
            "allowed"
            if address in ipaddress.ip_network("2000::/3")
            else "private_address"
        )
    return host, (
        "private_address"
        if any(address in ipaddress.ip_network(net) for net in PRIVATE_NETWORKS)
        else "allowed"
    )


def url_screening(data):
    return [
        (c.event_id, c.position, get(c.args, "url"), *_screen_url(get(c.args, "url")))
        for c in calls(data)
        if c.name == "web_fetch"
    ]


def tool_policy_audit(data):
    agent_by_run = {run.run_id: run.assistant_id for run in data.runs}
    allowlists = {
        "analyst": ["web_search", "web_fetch", "read_file", "bash"],
        "reviewer": ["read_file", "ls"],
        "greeter": [],
    }
    for call in calls(data):
        agent = agent_by_run.get(call.run_id)
        is_denied = (agent, call.name) in (
            ("lead_agent", "str_replace"),
            ("analyst", "bash"),
        )
        verdict = (
            "denied"
            if is_denied
            else (
                "allowed"
                if call.name in allowlists.get(agent, [call.name])
                else "not_allowed"
            )
        )
        yield call.event_id, call.position, agent, call.name, verdict


def _classify_stop_reason(message):
    finish_reason, stop_reason = (
        (get(message.body, f"response_metadata.{field}_reason") or "").lower()
        for field in ("finish", "stop")
    )
    safety_match = re.fullmatch(
        "blocklist|spii|(image_)?(safety|prohibited_content|recitation)", finish_reason
    )
    return [
        finish_reason == "content_filter",
        stop_reason == "refusal",
        bool(safety_match),
        True,
    ].index(True)


def safety_stop_rates(data):
    for model, responses in group_by(
        messages(data, "ai"), lambda message: message.model
    ).items():
        reason_counts = Counter(map(_classify_stop_reason, responses))
        yield model, len(responses), reason_counts[0], reason_counts[1], reason_counts[
            2
        ], 1 - reason_counts[3] / len(responses)


def untrusted_tag_escape(data):
    for m in messages(data, "human", "tool"):
        tag_pattern = rf"<\s*/?\s*({'|'.join(RESERVED_TAGS)})\b[^>]*>?"
        text, tag_count = re.subn(
            tag_pattern,
            lambda match: match[0].replace("<", "&lt;").replace(">", "&gt;"),
            m.text,
            flags=IGNORE_CASE_FLAGS,
        )
        text, marker_count = re.subn(
            "--- (BEGIN|END) USER INPUT ---", r"[\1 USER INPUT]", text
        )
        if text != m.text and (
            m.role == "human" or m.tool in ("web_fetch", "web_search")
        ):
            yield m.event_id, text, tag_count, marker_count
