"""Parse package manifests (SKILL.md) and search the resulting skill catalog."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import is_in
from tallyforge.functions.patterns import (
    extract,
    is_valid_pattern,
    matches,
    regex,
    escape_regex,
)
from tallyforge.functions.text import trim
from tallyforge.operators.ranking import top_k
from tallyforge.operators.reshape import melt, union_all
from tallyforge.operators.sequences import look_back_by_range, row_number
from tallyforge.plans.sharing import with_columns_once
from tallyforge.sources.files import TEXT

MANIFEST = "SKILL.md"
IS_FIXTURE = "startswith(path, 'evals/fixtures/')"

_FENCE = r"---(?:\r?\n|\z)"
_HEADER = rf"^---\r?\n(?:(?!{_FENCE}).*+\n)*+{_FENCE}"


def parse_manifests(files: DataFrame) -> DataFrame:
    """Parse each package's readable root manifest into `header` (null if absent), `body`, `name` and `description`."""
    manifests_df = with_columns_once(
        files.where(f"path = '{MANIFEST}'"),
        text=TEXT,
        header=f"regexp_substr(text, {regex(_HEADER)})",
    )
    field_exprs = (
        f"{trim(extract('header', f'(?m)^{field}:(.*)'))} AS {field}"
        for field in ("name", "description")
    )
    return manifests_df.where("text IS NOT NULL").selectExpr(
        "folder", "header", "substring(text, length(header) + 1) AS body", *field_exprs
    )


def _regex_or_literal(pattern: str) -> str:
    """Fall back to a literal match if the pattern does not compile, since search patterns are model-generated."""
    return pattern if is_valid_pattern(pattern) else escape_regex(pattern)


@dataclass(frozen=True)
class ByNames:
    """Match skills by exact name."""

    names: Sequence[str]

    def score(self) -> str:
        return f"if({is_in('name', self.names)}, 0, NULL)"


@dataclass(frozen=True)
class ByRequiredToken:
    """Match skills whose name contains the token, ranked by how often the pattern occurs in name and description."""

    token: str
    pattern: str

    def score(self) -> str:
        occurrences = f"regexp_count(haystack, {regex(_regex_or_literal(self.pattern), any_case=True)})"
        return f"if({matches('name', escape_regex(self.token), any_case=True)}, {occurrences}, NULL)"


@dataclass(frozen=True)
class ByPattern:
    """Match the pattern against skill names and descriptions, ranking name matches first."""

    pattern: str

    def score(self) -> str:
        matches_name, matches_anywhere = (
            matches(column, _regex_or_literal(self.pattern), any_case=True)
            for column in ("name", "haystack")
        )
        return f"if({matches_anywhere}, if({matches_name}, 2, 1), NULL)"


def search_catalog(
    files: DataFrame,
    searches: Mapping[str, ByNames | ByRequiredToken | ByPattern],
    limit: int = 5,
) -> DataFrame:
    """Return the top `limit` skills for each named search. `ByNames` searches ignore the limit."""
    skills_df = (
        parse_manifests(files)
        .where("name != ''")
        .selectExpr("folder", "name", "name || ' ' || description AS haystack")
    )

    def find_matches(by_names: bool) -> DataFrame | None:
        score_exprs = {
            search_name: search.score()
            for search_name, search in searches.items()
            if isinstance(search, ByNames) == by_names
        }
        return (
            melt(
                skills_df, ["folder", "name"], score_exprs, "search_name", "score"
            ).where("score IS NOT NULL")
            if score_exprs
            else None
        )

    results = []
    if scored_matches_df := find_matches(by_names=False):
        results.append(
            top_k(scored_matches_df, ["search_name"], "score DESC, folder", limit)
        )
    if exact_matches_df := find_matches(by_names=True):
        results.append(
            look_back_by_range(
                exact_matches_df, ["search_name"], ["folder"], position=row_number()
            )
        )
    return union_all(results).selectExpr(
        "search_name", "folder", "name", "score", "int(position) AS position"
    )
