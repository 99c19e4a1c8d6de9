"""Audits of logged tool calls: shell commands, fetched URLs and per-agent policies."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyforge.functions import json, urls
from tallyforge.functions.expressions import (
    any_of,
    first_matching_label,
    literal,
    is_in,
)
from tallyforge.functions.patterns import matches, regex, substitute
from tallyforge.functions.text import is_blank, normalize_whitespace
from tallyforge.operators.joins import null_safe_join
from tallyforge.plans.sharing import with_columns_once
from tallyforge.runs.messages import prefilter_by_keywords, tool_calls

MAX_COMMAND_CHARS = 10_000
_CHAINING = r"&&|\|\||;"

# Risk description -> regex for commands that are blocked.
BLOCKED_COMMANDS = {
    "deletes the root or a home folder": r"rm\s+-\S*r\S*\s+(/\*?|~/?\*?|/home|/root)$",
    "copies raw disks": r"dd\s+if=",
    "formats a disk": r"mkfs",
    "reads password hashes": r"cat\s+/etc/shadow",
    "overwrites system files": r">\s*(/etc/|/usr/bin/|/bin/|/sbin/)",
    "pipes into a shell": r"\|\s*(ba)?sh\b",
    "substitutes a download or script": r"[`$]\(?\s*(curl|wget|bash|sh|python|ruby|perl|base64)",
    "pipes decoded data": r"base64\s+.*-d.*\|",
    "overwrites shell start-up files": r">\s*~/?\.(bashrc|profile|zshrc|bash_profile)",
    "reads a process's environment": r"/proc/[^/]+/environ",
    "redirects the dynamic linker": r"\b(LD_PRELOAD|LD_LIBRARY_PATH)\s*=",
    "opens a raw connection": r"/dev/tcp/",
    "defines a fork bomb": r"\S\(\)\s*\{[^}]*\|\s*\S+\s*&",
    "spawns without end": r"while\s+true.*&\s*done",
}

# Risk description -> regex for commands that trigger a warning.
WARNED_COMMANDS = {
    "opens permissions to all": r"chmod\s+777",
    "installs Python packages": r"pip3?\s+install",
    "installs system packages": r"apt(-get)?\s+install",
    "changes user": r"\b(sudo|su)\b",
    "changes the search path": r"\bPATH\s*=",
}


@dataclass(frozen=True)
class Policy:
    """An agent's tool permissions. `deny` takes precedence; `allow=None` permits all tools, an empty list none."""

    allow: Sequence[str] | None = None
    deny: Sequence[str] = ()


POLICIES = {
    "lead_agent": Policy(deny=["str_replace"]),
    "analyst": Policy(
        allow=["web_search", "web_fetch", "read_file", "bash"], deny=["bash"]
    ),
    "reviewer": Policy(allow=["read_file", "ls"]),
    "greeter": Policy(allow=[]),
}


def _get_tool_calls(events: DataFrame, tool: str) -> DataFrame:
    return tool_calls(prefilter_by_keywords(events, tool)).where(
        f"tool = {literal(tool)}"
    )


def audit_commands(events: DataFrame) -> DataFrame:
    """Classify each `bash` call as block, warn or pass.

    The most severe verdict across the full command and its chained subcommands applies. Quotes are stripped first,
    so that r''m matches as rm.
    """
    commands = with_columns_once(
        _get_tool_calls(events, "bash"),
        command=json.string("call", "$.args.command"),
        plain=normalize_whitespace(substitute("command", "['\"]", "")),
        parts=f"array_union(transform(split(plain, {regex(_CHAINING)}), part -> trim(part)), array(plain))",
    )

    def any_part_matches(patterns: Mapping[str, str]) -> str:
        return f"exists(parts, part -> {any_of(matches('part', pattern) for pattern in patterns.values())})"

    is_invalid = f"{is_blank('command')} OR length(command) > {MAX_COMMAND_CHARS} OR contains(command, chr(0))"
    verdict = first_matching_label(
        [
            (is_invalid, "block"),
            (any_part_matches(BLOCKED_COMMANDS), "block"),
            (any_part_matches(WARNED_COMMANDS), "warn"),
        ],
        "pass",
    )
    return commands.selectExpr("event_id", "call_position", f"{verdict} AS verdict")


def screen_urls(events: DataFrame, blocked_hosts: Sequence[str] = ()) -> DataFrame:
    """Return the host and verdict of each `web_fetch` call. Localhost is blocked along with any `blocked_hosts`."""
    normalized_host = f"trim(TRAILING '.' FROM btrim({urls.host('url')}, '[]'))"
    fetches = with_columns_once(
        _get_tool_calls(events, "web_fetch"),
        url=json.string("call", "$.args.url"),
        name=f"if({matches('url', '^https?://', any_case=True)}, {normalized_host}, NULL)",
    )
    denylist = [host.lower().rstrip(".") for host in ("localhost", *blocked_hosts)]
    verdict_rules = [
        ("name IS NULL", "bad_scheme"),
        ("name = ''", "no_host"),
        (is_in("name", denylist), "blocked_host"),
        (urls.is_private_address("name"), "private_address"),
    ]
    return fetches.selectExpr(
        "event_id",
        "call_position",
        "url",
        "nullif(name, '') AS host",
        f"{first_matching_label(verdict_rules, 'allowed')} AS verdict",
    )


def audit_policies(
    events: DataFrame, runs: DataFrame, policies: Mapping[str, Policy] = POLICIES
) -> DataFrame:
    """Classify each tool call as denied, not_allowed or allowed under the policy of its run's agent."""
    is_denied = any_of(
        f"assistant_id = {literal(agent)} AND {is_in('tool', p.deny)}"
        for agent, p in policies.items()
    )
    not_in_allowlist = any_of(
        f"assistant_id = {literal(agent)} AND {is_in('tool', p.allow)} IS NOT TRUE"
        for agent, p in policies.items()
        if p.allow is not None
    )
    calls = tool_calls(events).selectExpr("event_id", "call_position", "run_id", "tool")
    verdict = first_matching_label(
        [(is_denied, "denied"), (not_in_allowlist, "not_allowed")], "allowed"
    )
    return null_safe_join(
        calls, runs.selectExpr("run_id", "assistant_id"), ["run_id"], "left"
    ).selectExpr(
        "event_id", "call_position", "assistant_id", "tool", f"{verdict} AS verdict"
    )
