"""Applicant analyses: concentration, profiles, co-occurrence networks and patent transfers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import aliased_columns
from tallyforge.functions.values import parse_integer
from tallyforge.operators.graphs import symmetrize_edges, page_rank
from tallyforge.operators.joins import null_safe_join, with_group_aggregates
from tallyforge.operators.pairs import explode_pairs
from tallyforge.operators.ranking import top_k
from tallyforge.operators.reshape import melt
from tallyforge.patents.corpus import (
    APPLICANTS,
    COUNTRY,
    FAMILY,
    FILED_ON,
    INVENTORS,
    IS_INVENTION,
    IS_VALID,
    SUBCLASSES,
)
from tallyforge.patents.portfolios import extract_company_names
from tallyforge.plans.sharing import with_columns_once, share_exchange

NETWORKS = {"applicant": APPLICANTS, "subclass": SUBCLASSES}


def concentration(
    corpus: DataFrame, top: int = 20, ratios: Sequence[int] = (3, 5, 10)
) -> DataFrame:
    """Rank the top applicants by family count, worldwide (null country) and per country, with concentration ratios."""
    counts = (
        corpus.selectExpr(
            f"{COUNTRY} AS country",
            f"{FAMILY} AS family",
            f"explode({APPLICANTS}) AS applicant",
        )
        .selectExpr(
            "explode(array_distinct(array(country, NULL))) AS country",
            "family",
            "applicant",
        )
        .groupBy("country", "applicant")
        .agg(*aliased_columns(families="count(DISTINCT family)"))
    )
    top_applicants = top_k(
        counts, ["country"], "families DESC, applicant", max(top, *ratios)
    )
    country_totals = counts.groupBy("country").agg(
        *aliased_columns(total="sum(families)")
    )
    ratio_exprs = (
        f"sum(if(position <= {n:d}, families, 0)) OVER (PARTITION BY country) / total AS cr{n}"
        for n in ratios
    )
    return (
        null_safe_join(top_applicants, country_totals, ["country"])
        .selectExpr(
            "country",
            "applicant",
            "position",
            "families",
            "families / total AS share",
            *ratio_exprs,
        )
        .where(f"position <= {top:d}")
    )


def profile_applicants(corpus: DataFrame, new_since: int = 2023) -> DataFrame:
    """Summarize each applicant's filing volume, quality metrics, new subclasses and most frequent inventor.

    A subclass is new if the applicant first filed in it in the year `new_since` or later.
    """
    applicant_rows = corpus.selectExpr(
        "*",
        f"year({FILED_ON}) AS year",
        f"{parse_integer('cited_count')} AS cited",
        f"{parse_integer('family_count')} AS family_size",
    ).selectExpr("*", f"explode(array_distinct({APPLICANTS})) AS applicant")
    filings = applicant_rows.groupBy("applicant", "application_num").agg(
        *aliased_columns(
            valid=f"bool_or({IS_VALID})",
            invention=f"bool_or({IS_INVENTION})",
            cited="max(cited)",
            family_size="max(family_size)",
            first_year="min(year)",
            last_year="max(year)",
        )
    )
    filing_stats = filings.groupBy("applicant").agg(
        *aliased_columns(
            filings="count(*)",
            valid_share="avg(int(valid))",
            invention_share="avg(int(invention))",
            total_cited="coalesce(sum(cited), 0)",
            avg_family="avg(family_size)",
            first_year="min(first_year)",
            last_year="max(last_year)",
        )
    )
    new_subclasses = (
        applicant_rows.selectExpr(
            "applicant", "year", f"explode({SUBCLASSES}) AS subclass"
        )
        .groupBy("applicant", "subclass")
        .agg(*aliased_columns(entered="min(year)"))
        .where(f"entered >= {new_since:d}")
        .groupBy("applicant")
        .agg(*aliased_columns(new_fields="sort_array(collect_list(subclass))"))
    )
    core_inventors = (
        explode_pairs(
            corpus,
            ["application_num"],
            f"array_distinct({APPLICANTS})",
            f"array_distinct({INVENTORS})",
        )
        .groupBy(*aliased_columns(applicant="source", inventor="target"))
        .agg(*aliased_columns(shared="count(DISTINCT application_num)"))
        .groupBy("applicant")
        .agg(*aliased_columns(core_inventor="min(struct(-shared, inventor)).inventor"))
    )
    return (
        filing_stats.join(new_subclasses, "applicant", "left")
        .join(core_inventors, "applicant", "left")
        .selectExpr(
            *filing_stats.columns,
            "coalesce(new_fields, array()) AS new_fields",
            "core_inventor",
        )
    )


def _build_edges(corpus: DataFrame, networks: Sequence[str]) -> DataFrame:
    node_lists = melt(
        corpus,
        ["application_num"],
        {name: NETWORKS[name] for name in networks},
        "network",
        "nodes",
    )
    return (
        explode_pairs(node_lists, ["network", "application_num"], "nodes")
        .groupBy("network", *aliased_columns(node_a="source", node_b="target"))
        .agg(*aliased_columns(weight="count(DISTINCT application_num)"))
    )


def cooccurrence(corpus: DataFrame) -> DataFrame:
    """Build the co-applicant and co-classification networks.

    Each edge is weighted by the number of shared filings and includes the weighted degree of both endpoints.
    """
    edges = share_exchange(_build_edges(corpus, list(NETWORKS)))
    degrees = (
        symmetrize_edges(edges)
        .groupBy("network", "node")
        .agg(*aliased_columns(degree="sum(weight)"))
    )
    for endpoint in "ab":
        endpoint_degrees = degrees.selectExpr(
            "network", f"node AS node_{endpoint}", f"degree AS degree_{endpoint}"
        )
        edges = null_safe_join(edges, endpoint_degrees, ["network", f"node_{endpoint}"])
    return edges


def compute_centrality(corpus: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute weighted PageRank on the co-applicant network. Applicants with no joint filings are excluded."""
    ranks = page_rank(_build_edges(corpus, ["applicant"]).drop("network"), iterations)
    return ranks.selectExpr(
        "node AS applicant", "partners", "strength", "rank AS centrality"
    )


def transfer_flows(portfolios: DataFrame) -> DataFrame:
    """Count patents transferred from an applicant who no longer holds them to a patentee who was not an applicant."""
    with_companies = with_columns_once(
        portfolios,
        applied=extract_company_names("applicants"),
        holding=extract_company_names("patentees"),
    )
    transfers = explode_pairs(
        with_companies,
        ["dataset"],
        "array_except(applied, holding)",
        "array_except(holding, applied)",
    )
    flows = transfers.groupBy("dataset", "source", "target").agg(
        *aliased_columns(patents="sum(copies)")
    )
    return with_group_aggregates(
        flows, ["dataset", "source"], outflow="sum(patents)"
    ).selectExpr(*flows.columns, "patents / outflow AS source_share")
