"""Line-by-line text file scanning and secret detection rules."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import literal
from tallyforge.functions.patterns import extract_all, matches
from tallyforge.functions.text import contains_any, lines
from tallyforge.operators.rules import Rule
from tallyforge.plans.sharing import with_columns_once
from tallyforge.sources.files import TEXT

# Placeholder values used instead of real secrets in documentation and templates.
PLACEHOLDER = (
    r"^(?:<|\$\{)|your|example|^(?:x{1,4}|changeme|change-me|placeholder|test|dummy)\z"
)


@dataclass(frozen=True, kw_only=True)
class LineRule(Rule):
    """A rule that reports the first matching line of a file.

    `applies` is a SQL predicate on the file's `path` and `text`. `hints` are lowercase keywords used as a prefilter:
    every match must contain one, and files with none are skipped. If `value_group` is set, matches are ignored when
    that capture group is a placeholder.
    """

    severity: str
    applies: str = "true"
    hints: Sequence[str] = ()
    value_group: int | None = None

    def hits(self, text: str) -> str:
        if self.value_group is None:
            return super().hits(text)
        values = extract_all(text, self.pattern, self.value_group, self.any_case)
        return f"exists({values}, value -> NOT {matches('lower(value)', PLACEHOLDER)})"

    def finding(self) -> str:
        """Build an expression that returns this rule's finding, or null, for a row of `with_searchable_text`."""
        has_hint = contains_any("lowered", self.hints) if self.hints else "true"
        line_number = f"int(array_position(transform({lines('text')}, line -> {self.hits('line')}), true))"
        finding_array = f"transform(array({line_number}), number -> if(number > 0, {finding(self.name, self.severity, 'number')}, NULL))"
        return f"if(({self.applies}) AND {has_hint}, {finding_array}[0], NULL)"


SECRET_RULES = (
    LineRule(
        "private_key",
        r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----",
        severity="CRITICAL",
        hints=["private key-----"],
    ),
    LineRule(
        "cloud_token",
        r"\b((AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_\w{20,}|xox[baprs]-[A-Za-z0-9-]{20,}|sk-[A-Za-z0-9]{20,})\b",
        severity="CRITICAL",
        hints=["akia", "asia", "ghp_", "gho_", "ghu_", "ghs_", "ghr_", "xox", "sk-"],
        value_group=1,
    ),
    LineRule(
        "assignment",
        r"""\b(?:token|password|passwd|api[_-]?key|secret|credential)s?\b\s*[:=]\s*["']?([^"'\s#]+)""",
        any_case=True,
        severity="HIGH",
        hints=["token", "passw", "key", "secret", "credential"],
        value_group=1,
    ),
)


def finding(rule_id: str, severity: str, line_number: str = "int(NULL)") -> str:
    """Build a struct expression for a finding. It includes the match location but never the matched text."""
    return f"struct({literal(rule_id)} AS rule_id, {literal(severity)} AS severity, {line_number} AS line_number)"


def with_searchable_text(files: DataFrame) -> DataFrame:
    """Add the `text` and `lowered` columns required by line rules."""
    return with_columns_once(files, text=TEXT, lowered="lower(text)")


def non_null_findings(findings: Iterable[str]) -> str:
    """Combine finding expressions into an array, dropping nulls."""
    return f"array_compact(array({', '.join(findings)}))"


def find_secrets(
    files: DataFrame, keys: Sequence[str] = ("folder", "path")
) -> DataFrame:
    """Find the first private key, cloud token and hard-coded secret in each text file, without a shuffle."""
    findings = non_null_findings(rule.finding() for rule in SECRET_RULES)
    return with_searchable_text(files).selectExpr(*keys, f"inline({findings})")
