"""Patent search and taxonomy-based tagging of filings."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import (
    all_matching_labels,
    all_of,
    first_matching_label,
    aliased_columns,
    is_in,
)
from tallyforge.functions.text import contains_any, starts_with_any
from tallyforge.operators.reshape import explode_facets
from tallyforge.patents.corpus import CODES, COUNTRY, FILED_ON, LOWER_APPLICANTS
from tallyforge.plans.sharing import with_columns_once

# Search phrases never contain NUL, so this separator prevents matches that span the title and abstract.
SEARCH_TEXT = "concat_ws(chr(0), lower(title), lower(abstract))"


@dataclass(frozen=True)
class Branch:
    """A supply-chain branch that matches filings by class code prefix or keyword."""

    prefixes: Sequence[str] = ()
    keywords: Sequence[str] = ()


@dataclass(frozen=True)
class Taxonomy:
    """Labelling rules per facet. An applicant is assigned the first type with a substring match on its name."""

    branches: Mapping[str, Branch]
    effects: Mapping[str, Sequence[str]]
    applicant_types: Mapping[str, Sequence[str]]
    countries: Mapping[str, Sequence[str]]
    other_applicants: str = "individual"


@dataclass(frozen=True)
class Search:
    """Patent search criteria.

    A filing must match at least one term in each of `keywords`, `classes` and `applicants`, and none of the
    `exclusions`. Empty lists are ignored.
    """

    keywords: Sequence[str] = ()
    classes: Sequence[str] = ()
    applicants: Sequence[str] = ()
    exclusions: Sequence[str] = ()


FIBRE_TAXONOMY = Taxonomy(
    branches={
        "upstream": Branch(["D01", "C08"], ["precursor", "原丝"]),
        "midstream": Branch(["B29"], ["prepreg", "成型"]),
        "downstream": Branch(["H01", "A61"], ["implant", "电池"]),
    },
    effects={
        "cost": ["lower cost", "降低成本"],
        "strength": ["higher strength", "提高强度"],
        "life": ["longer life"],
        "energy": ["less energy"],
    },
    applicant_types={
        "company": ["公司", " ltd", " inc"],
        "university": ["大学", "university"],
        "institute": ["研究院", "institute"],
    },
    countries={
        "CN": ["中国", "china", "cn"],
        "US": ["美国", "us"],
        "JP": ["日本", "jp"],
        "DE": ["德国", "de"],
        "KR": ["韩国", "kr"],
    },
)

FIBRE_SEARCH = Search(
    keywords=("fibre", "precursor", "纤维"),
    classes=("D01", "C08"),
    applicants=("公司", "ltd", "inc"),
    exclusions=("dental", "implant"),
)


def mentions(text_expr: str, phrases: Sequence[str]) -> str:
    """Build a SQL predicate that checks whether lowercase text contains any of `phrases`, ignoring their case."""
    return contains_any(text_expr, [phrase.lower() for phrase in phrases])


def has_code(codes_expr: str, prefixes: Sequence[str]) -> str:
    """Build a SQL predicate that checks whether any class code starts with one of `prefixes`."""
    return f"exists({codes_expr}, code -> {starts_with_any('code', prefixes)})"


def has_applicant(substrings: Sequence[str]) -> str:
    """Build a SQL predicate that checks whether any applicant name contains one of `substrings`, ignoring case."""
    return f"exists({LOWER_APPLICANTS}, name -> {mentions('name', substrings)})"


def effect_labels(taxonomy: Taxonomy) -> str:
    """Build a SQL expression for the technical effects matched in the `wording` column (see `SEARCH_TEXT`)."""
    return all_matching_labels(
        (mentions("wording", phrases), effect)
        for effect, phrases in taxonomy.effects.items()
    )


def country_labels(country_expr: str, taxonomy: Taxonomy) -> str:
    """Build a SQL expression that maps a lowercase country name to an array of standard country codes."""
    return all_matching_labels(
        (is_in(country_expr, map(str.lower, names)), code)
        for code, names in taxonomy.countries.items()
    )


def index_filings(
    corpus: DataFrame,
    taxonomy: Taxonomy,
    key_column: str = "application_num",
    facets: Sequence[str] = ("branch", "effect", "applicant_type", "country"),
) -> DataFrame:
    """Tag filings and return distinct (`key_column`, `facet`, `label`) rows.

    The taxonomy is compiled into a single projection.
    """
    applicant_type_expr = first_matching_label(
        (
            (mentions("name", substrings), applicant_type)
            for applicant_type, substrings in taxonomy.applicant_types.items()
        ),
        taxonomy.other_applicants,
    )
    label_exprs = {
        "branch": all_matching_labels(
            (
                f"{has_code('codes', branch.prefixes)} OR {mentions('wording', branch.keywords)}",
                name,
            )
            for name, branch in taxonomy.branches.items()
        ),
        "effect": effect_labels(taxonomy),
        "applicant_type": f"array_distinct(transform({LOWER_APPLICANTS}, name -> {applicant_type_expr}))",
        "country": country_labels("place", taxonomy),
    }
    normalized = with_columns_once(
        corpus, wording=SEARCH_TEXT, codes=CODES, place=f"lower({COUNTRY})"
    )
    return explode_facets(
        normalized, [key_column], {facet: label_exprs[facet] for facet in facets}
    ).distinct()


def search_filings(corpus: DataFrame, search: Search) -> DataFrame:
    """Return one row per matching application, with its matched `keywords` and earliest filing date."""
    prefilters = [has_code(CODES, search.classes)] if search.classes else []
    prefilters += [has_applicant(search.applicants)] if search.applicants else []
    keywords = sorted({keyword.lower() for keyword in search.keywords})
    keyword_filter = mentions("wording", keywords) if keywords else "true"
    hits = with_columns_once(
        corpus.where(all_of(prefilters)), wording=SEARCH_TEXT
    ).where(f"{keyword_filter} AND NOT {mentions('wording', search.exclusions)}")
    matched_keywords_expr = all_matching_labels(
        (f"bool_or({mentions('wording', [keyword])})", keyword) for keyword in keywords
    )
    return hits.groupBy("application_num").agg(
        *aliased_columns(keywords=matched_keywords_expr, filed_on=f"min({FILED_ON})")
    )
