"""Run Boolean search strategies for multiple studies in one pass and evaluate them against relevance labels."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import (
    all_matching_labels,
    literal,
    aliased_columns,
    is_in,
)
from tallyforge.landscape.retrieval import (
    FIBRE_SEARCH,
    SEARCH_TEXT,
    Search,
    has_applicant,
    has_code,
    mentions,
)
from tallyforge.operators.reshape import union_all
from tallyforge.patents.corpus import CODES, FAMILY, INVENTORS
from tallyforge.plans.sharing import with_columns_once, share_exchange


@dataclass(frozen=True)
class Strategy:
    """A SQL predicate on a corpus row.

    Combine strategies with &, | and ~, for example `keyword("resin") & ~(code("A61") | inventor("lo"))`.
    """

    condition: str

    def __and__(self, other: "Strategy") -> "Strategy":
        return Strategy(f"({self.condition} AND {other.condition})")

    def __or__(self, other: "Strategy") -> "Strategy":
        return Strategy(f"({self.condition} OR {other.condition})")

    def __invert__(self) -> "Strategy":
        return Strategy(f"(NOT {self.condition})")


def keyword(*phrases: str) -> Strategy:
    """Match filings whose title or abstract contains any of `phrases`, ignoring case."""
    return Strategy(mentions("wording", phrases))


def code(*prefixes: str) -> Strategy:
    """Match filings with a class code that starts with any of `prefixes`."""
    return Strategy(has_code(CODES, prefixes))


def applicant(*parts: str) -> Strategy:
    """Match filings with an applicant name that contains any of the given substrings, ignoring case."""
    return Strategy(has_applicant(parts))


def inventor(*parts: str) -> Strategy:
    """Match filings with an inventor name that contains any of the given substrings, ignoring case."""
    return Strategy(f"exists({INVENTORS}, name -> {mentions('lower(name)', parts)})")


def from_search(search: Search) -> Strategy:
    """Convert a `Search` to a strategy that matches the same filings as `search_filings`."""
    strategy = ~keyword(*search.exclusions)
    for factory, terms in (
        (keyword, search.keywords),
        (code, search.classes),
        (applicant, search.applicants),
    ):
        strategy = factory(*terms) & strategy if terms else strategy
    return strategy


STUDIES = {
    "battery": keyword("battery", "electrode", "anode", "电池") | code("H01"),
    "resin": (
        keyword("resin", "epoxy", "polymer", "树脂")
        & keyword("curing", "hardener", "prepreg", "固化")
        & ~keyword("dental")
    ),
    "moulding": code("B29")
    & (applicant("大学", "university") | inventor("bra", "tha", "lel")),
}
LABELLED_STUDIES = {"fibre": from_search(FIBRE_SEARCH)} | STUDIES


def _match_studies(corpus: DataFrame, studies: Mapping[str, Strategy]) -> DataFrame:
    matched_studies_expr = all_matching_labels(
        (strategy.condition, study) for study, strategy in studies.items()
    )
    return with_columns_once(
        corpus, wording=SEARCH_TEXT, studies=matched_studies_expr
    ).selectExpr("application_num", f"{FAMILY} AS family", "studies")


def deduplicate_hits(corpus: DataFrame, studies: Mapping[str, Strategy]) -> DataFrame:
    """Return one row per matched application. `hits` lists each matching study with its minimum family key."""
    return (
        _match_studies(corpus, studies)
        .selectExpr("*", "explode(studies) AS study")
        .groupBy("application_num", "study")
        .agg(*aliased_columns(family="min(family)"))
        .groupBy("application_num")
        .agg(*aliased_columns(hits="sort_array(collect_list(struct(study, family)))"))
    )


def study_hits(corpus: DataFrame, studies: Mapping[str, Strategy]) -> DataFrame:
    """Return one row per study and matched application, with the application's `study_count`."""
    hits = deduplicate_hits(corpus, studies).selectExpr("*", "inline(hits)")
    return hits.selectExpr(
        "study", "application_num", "family", "size(hits) AS study_count"
    )


def evaluate_search_quality(
    corpus: DataFrame,
    labels: DataFrame,
    studies: Mapping[str, Strategy],
    min_precision: float = 0.85,
    min_recall: float = 0.85,
) -> DataFrame:
    """Compute each study's hit count, precision and recall using the latest relevance label per application.

    `labels` has the columns (`label_id`, `study`, `application_num`, `relevant`). Labels with a null `relevant` are
    ignored, and labels for applications missing from the corpus count only towards `unknown_labels`.
    """
    matched_studies_expr = all_matching_labels(
        (f"bool_or(array_contains(studies, {literal(study)}))", study)
        for study in studies
    )
    applications = share_exchange(
        _match_studies(corpus, studies)
        .groupBy("application_num")
        .agg(*aliased_columns(studies=matched_studies_expr))
    )
    labelled = (
        labels.where(
            f"{is_in('study', studies)} AND application_num IS NOT NULL AND relevant IS NOT NULL"
        )
        .groupBy("study", "application_num")
        .agg(*aliased_columns(relevant="max_by(relevant, label_id)"))
        .join(applications, "application_num", "left")
        .selectExpr("study", "relevant", "array_contains(studies, study) AS hit")
    )
    retrieved = applications.selectExpr(
        "explode(studies) AS study", "true AS retrieved"
    )
    all_studies = corpus.sparkSession.sql(
        f"SELECT explode(CAST({literal(list(studies))} AS ARRAY<STRING>)) AS study"
    )
    count_exprs = aliased_columns(
        retrieved="count(retrieved)",
        unknown_labels="count(relevant) - count(hit)",
        tp="count_if(hit AND relevant)",
        fp="count_if(hit AND NOT relevant)",
        fn="count_if(NOT hit AND relevant)",
        tn="count_if(NOT hit AND NOT relevant)",
    )
    meets_target = f"precision_rate >= {literal(min_precision)} AND recall_rate >= {literal(min_recall)}"
    return (
        union_all([labelled, retrieved, all_studies])
        .groupBy("study")
        .agg(*count_exprs)
        .selectExpr(
            "*",
            "try_divide(tp, tp + fp) AS precision_rate",
            "try_divide(tp, tp + fn) AS recall_rate",
        )
        .selectExpr("*", f"({meets_target}) <=> true AS meets_target")
    )
