"""Clean raw patent filings: deduplicate by family, resolve entity names and run data quality checks."""

from string import ascii_lowercase

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyforge.functions.expressions import aliased_columns
from tallyforge.functions.patterns import extract, substitute, full_match
from tallyforge.functions.text import is_blank, trim
from tallyforge.functions.values import parse_date
from tallyforge.operators.graphs import resolve_roots
from tallyforge.operators.joins import null_safe_join
from tallyforge.operators.ranking import top_k
from tallyforge.operators.reshape import melt, union_all
from tallyforge.patents.corpus import (
    APPLICANTS,
    CODES,
    FAMILY,
    FILED_ON,
    INVENTORS,
    IS_INVENTION,
    LOWER_APPLICANTS,
)
from tallyforge.plans.sharing import with_columns_once, share_exchange, shuffle_once
from tallyforge.sources.tables import SCHEMAS

CLASS_CODE_PATTERN = r"[A-H]\d{2}[A-Z]\d{1,4}/\d{2,6}"

# Maps each row-level check name to its failure condition.
ROW_CHECKS = {
    "missing_title": is_blank("title"),
    "missing_country": is_blank("country_name_stat_ch"),
    "missing_applicant": f"size({APPLICANTS}) = 0",
    "bad_date": f"{FILED_ON} IS NULL",
    "bad_code": f"NOT coalesce({full_match('ipc_main', CLASS_CODE_PATTERN)}, false)",
}


def collapse_families(corpus: DataFrame) -> DataFrame:
    """Deduplicate filings to one record per family, so an invention filed in several countries counts once.

    Prefer invention patents, then the most complete row. Break ties on the raw columns in ascending order.
    """
    columns = StructType.fromDDL(SCHEMAS["patent_corpus"]).names
    blank_count = " + ".join(f"int({is_blank(column)})" for column in columns)
    filings = corpus.selectExpr(
        "*",
        f"{FAMILY} AS family",
        f"{IS_INVENTION} AS is_invention",
        f"{blank_count} AS blanks",
    )
    # Skip `abstract`: it would be the last tie-breaker and is not returned, so it cannot affect the output.
    tie_breakers = ", ".join(
        f"{column} NULLS LAST" for column in columns if column != "abstract"
    )
    top_filings = top_k(
        filings, ["family"], f"is_invention DESC, blanks, {tie_breakers}", 1
    )
    family_aggs = aliased_columns(
        first_date=f"min(least({parse_date('priority_date')}, {FILED_ON}))",
        filing_count="count(DISTINCT application_num)",
    )
    representatives = top_filings.selectExpr(
        "family", "application_num", "patent_type", "title"
    )
    return filings.groupBy("family").agg(*family_aggs).join(representatives, "family")


def resolve_ultimate_parents(aliases: DataFrame) -> DataFrame:
    """Resolve each lowercase `applicant` in the alias map to its ultimate parent (`root`) and distance (`hops`).

    If a name has multiple parents, use the one that sorts first. Both columns are null if the chain contains a cycle.
    """
    edges = (
        aliases.selectExpr(
            f"lower({trim('alias_name')}) AS name",
            f"lower({trim('parent_name')}) AS parent",
        )
        .where("name != '' AND parent != '' AND name != parent")
        .groupBy("name")
        .agg(*aliased_columns(parent="min(parent)"))
    )
    return resolve_roots(edges).withColumnRenamed("name", "applicant")


def with_owners(mentions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `owner`, `hops` and `status` (resolved, unmapped or cycle) columns for each lowercase `applicant`."""
    parents = resolve_ultimate_parents(aliases).selectExpr("*", "true AS mapped")
    return null_safe_join(mentions, parents, ["applicant"], "left").selectExpr(
        *mentions.columns,
        "coalesce(root, applicant) AS owner",
        "if(mapped, hops, 0) AS hops",
        "CASE WHEN mapped IS NULL THEN 'unmapped' WHEN root IS NULL THEN 'cycle' ELSE 'resolved' END AS status",
    )


def resolve_applicants(corpus: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve each applicant to its ultimate owner and count the distinct families for both."""
    mentions = corpus.selectExpr(
        f"explode({LOWER_APPLICANTS}) AS applicant", f"{FAMILY} AS family"
    )
    resolved = with_owners(mentions, aliases).distinct()
    applicant_counts = resolved.groupBy("applicant", "owner", "hops", "status").agg(
        *aliased_columns(family_count="count(*)")
    )
    owner_counts = resolved.groupBy("owner").agg(
        *aliased_columns(owner_family_count="count(DISTINCT family)")
    )
    return null_safe_join(applicant_counts, owner_counts, ["owner"])


def inventor_affiliations(corpus: DataFrame, aliases: DataFrame) -> DataFrame:
    """Compute family counts and active years per inventor and organisation.

    Organisation is part of the key because different inventors often share a name. Filings do not record affiliations,
    so inventors are attributed to the ultimate owner of each applicant. `organisation` is null if a filing has no
    applicants.
    """
    mentions = corpus.selectExpr(
        f"explode_outer({LOWER_APPLICANTS}) AS applicant",
        f"{FAMILY} AS family",
        f"year({FILED_ON}) AS year",
        "inventors",
    )
    return (
        with_owners(mentions, aliases)
        .selectExpr(f"explode({INVENTORS}) AS name", "owner", "family", "year")
        .groupBy(*aliased_columns(inventor="lower(name)", organisation="owner"))
        .agg(
            *aliased_columns(
                families="count(DISTINCT family)",
                first_year="min(year)",
                last_year="max(year)",
            )
        )
    )


def _normalize_code(code: str) -> str:
    """Remove whitespace from an IPC code and uppercase its ASCII letters; return null if the result is malformed."""
    cleaned = f"translate({substitute(code, r'\s+', '')}, '{ascii_lowercase}', '{ascii_lowercase.upper()}')"
    return f"nullif({extract(cleaned, rf'^{CLASS_CODE_PATTERN}\z', 0)}, '')"


def backfill_main_codes(corpus: DataFrame) -> DataFrame:
    """Backfill each application's `main_code` and record its provenance in `code_source`.

    In order of precedence, use the original main code, the normalized main code, the first valid code in the code
    list, or a code resolved by those three rules for another application in any of the same families. Within a
    source, select the code that sorts first.
    """
    first_valid_code = (
        f"get(array_compact(transform({CODES}, code -> {_normalize_code('code')})), 0)"
    )
    filings = with_columns_once(
        corpus,
        main=_normalize_code("ipc_main"),
        code=f"coalesce(main, {first_valid_code})",
    )
    source = "CASE WHEN main = ipc_main THEN (1, 'given') WHEN main = code THEN (2, 'cleaned') ELSE (3, 'list') END"
    best_code_agg = aliased_columns(
        own=f"min(struct({source} AS source, code)) FILTER (WHERE code IS NOT NULL)"
    )
    family_members = share_exchange(
        filings.groupBy("application_num", *aliased_columns(family=FAMILY)).agg(
            *best_code_agg
        )
    )
    application_codes = family_members.groupBy("application_num").agg(
        *aliased_columns(own="min(own)")
    )
    member_codes = shuffle_once(
        family_members.drop("own").join(application_codes, "application_num")
    )
    family_codes = member_codes.groupBy("family").agg(
        *aliased_columns(inherited="min(own.code)")
    )
    return (
        null_safe_join(member_codes, family_codes, ["family"])
        .groupBy("application_num", "own")
        .agg(*aliased_columns(inherited="min(inherited)"))
        .selectExpr(
            "application_num",
            "coalesce(own.code, inherited) AS main_code",
            "coalesce(own.source.col2, nvl2(inherited, 'family', 'missing')) AS code_source",
        )
    )


def quality_report(corpus: DataFrame) -> DataFrame:
    """Run eight data quality checks on the corpus and return the `checked` and `failed` counts for each."""
    applicant_names = corpus.selectExpr(f"explode({APPLICANTS}) AS name").distinct()
    duplicate_check_inputs = {
        "repeated_application": corpus.selectExpr("application_num AS item"),
        "repeated_family": corpus.selectExpr(
            f"{FAMILY} AS item", "application_num"
        ).distinct(),
        "name_variants": applicant_names.selectExpr("lower(name) AS item"),
    }
    duplicate_counts = [
        df.groupBy("item")
        .agg(*aliased_columns(variants="count(*)"))
        .selectExpr(
            f"'{check_name}' AS check_name",
            "count(*) AS checked",
            "count_if(variants > 1) AS failed",
        )
        for check_name, df in duplicate_check_inputs.items()
    ]
    totals = corpus.selectExpr(
        "count(*) AS checked",
        *(f"count_if({c}) AS {name}" for name, c in ROW_CHECKS.items()),
    )
    return union_all(
        [
            *duplicate_counts,
            melt(
                totals,
                ["checked"],
                {name: name for name in ROW_CHECKS},
                "check_name",
                "failed",
            ),
        ]
    )
