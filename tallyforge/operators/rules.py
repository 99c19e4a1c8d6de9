"""User-configurable regex rules, compiled into a single projection."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import any_of, quoted
from tallyforge.functions.patterns import is_valid_pattern, matches


@dataclass(frozen=True)
class Rule:
    """A named Java regular expression. Several rules may share a name."""

    name: str
    pattern: str
    any_case: bool = False

    def hits(self, text_expr: str) -> str:
        """Build a predicate that tests whether the pattern occurs in `text_expr`."""
        return matches(text_expr, self.pattern, self.any_case)


def validate_rules(rules: Iterable[Rule]) -> None:
    """Raise ValueError if a pattern does not compile, to fail fast rather than mid-job."""
    for rule in rules:
        if not is_valid_pattern(rule.pattern):
            raise ValueError(
                f"rule {rule.name!r} has the invalid pattern {rule.pattern!r}"
            )


def parse_rule_pack(name: str, rules_json: str) -> list[Rule]:
    """Parse and validate a rule pack: a JSON list of objects with `pattern` and optionally `any_case`."""
    rules = [Rule(name, **entry) for entry in json.loads(rules_json)]
    validate_rules(rules)
    return rules


def tag_rows(
    df: DataFrame,
    text_expr: str,
    rules: Sequence[Rule],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Add a boolean column for each of `names` (default: all rule names), true if any rule with that name matches."""
    names = names or list(dict.fromkeys(rule.name for rule in rules))
    flag_exprs = (
        f"{any_of(rule.hits(text_expr) for rule in rules if rule.name == name)} <=> true AS {quoted(name)}"
        for name in names
    )
    return df.selectExpr("*", *flag_exprs)
