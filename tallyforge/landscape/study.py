"""Landscape jobs that build the cleaned family table and the datasets for a technology report."""

from functools import partial

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import aliased_columns
from tallyforge.landscape import cleaning, geography, players, trends, value
from tallyforge.landscape.retrieval import (
    Search,
    Taxonomy,
    index_filings,
    search_filings,
)
from tallyforge.operators.joins import null_safe_join
from tallyforge.operators.reshape import union_all
from tallyforge.patents.corpus import FAMILY, LOWER_APPLICANTS
from tallyforge.plans.actions import run_concurrently
from tallyforge.sources.saved import save

# Array column in the family table -> source facet.
_FAMILY_LISTS = {
    "owners": "owner",
    "countries": "country",
    "branches": "branch",
    "effects": "effect",
}


def build_family_table(
    corpus: DataFrame, aliases: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Return each family's representative record with the owners, countries, branches and effects of all its filings."""
    filings = corpus.selectExpr("*", f"{FAMILY} AS family")
    applicants = filings.selectExpr(
        "family", f"explode({LOWER_APPLICANTS}) AS applicant"
    )
    owners = cleaning.with_owners(applicants, aliases).selectExpr(
        "family", "'owner' AS facet", "owner AS label"
    )
    labels = index_filings(
        filings, taxonomy, "family", ["country", "branch", "effect"]
    ).union(owners.distinct())
    agg_exprs = {
        name: f"collect_list(if(facet = '{facet}', label, NULL))"
        for name, facet in _FAMILY_LISTS.items()
    }
    families = cleaning.collapse_families(corpus).drop("patent_type")
    return families.join(
        labels.groupBy("family").agg(*aliased_columns(**agg_exprs)), "family", "left"
    ).selectExpr(
        *families.columns,
        *(f"sort_array(coalesce({name}, array())) AS {name}" for name in _FAMILY_LISTS),
    )


def build_dataset(
    corpus: DataFrame, aliases: DataFrame, taxonomy: Taxonomy, output_dir: str
) -> DataFrame:
    """Overwrite the family table and quality report under `output_dir`, then validate that family keys are unique."""
    families, _ = run_concurrently(
        corpus.sparkSession,
        lambda: save(
            build_family_table(corpus, aliases, taxonomy), f"{output_dir}/families"
        ),
        lambda: save(
            cleaning.quality_report(corpus), f"{output_dir}/patent_quality_checks"
        ),
    )
    if duplicate := families.groupBy("family").count().where("count > 1").first():
        raise RuntimeError(f"family {duplicate.family!r} was saved more than once")
    return families


def run_study(
    corpus: DataFrame, search: Search, taxonomy: Taxonomy, output_dir: str
) -> DataFrame:
    """Save the filings matching `search` and their eight analysis tables, overwriting any previous study output.

    Returns each analysis table's row count and a control total for reconciling report figures.
    """
    matched_ids = search_filings(corpus, search).selectExpr("application_num")
    filings = save(
        null_safe_join(corpus, matched_ids, ["application_num"], "semi"),
        f"{output_dir}/filings",
    )
    analyses = {
        "patent_families": (cleaning.collapse_families, "filing_count"),
        "filing_lifecycle": (trends.lifecycle, "families"),
        "geographic_funnel": (geography.funnel, "families"),
        "applicant_concentration": (players.concentration, "families"),
        "technology_effect_matrix": (
            partial(trends.effect_matrix, taxonomy=taxonomy),
            "families",
        ),
        "applicant_profiles": (players.profile_applicants, "filings"),
        "patent_value_tiers": (value.value_tiers, "tier"),
        "cooccurrence_network": (players.cooccurrence, "weight"),
    }

    def run_analysis(name: str) -> DataFrame:
        analysis_fn, control_column = analyses[name]
        return save(analysis_fn(filings), f"{output_dir}/{name}").selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"coalesce(sum({control_column}), 0) AS control_total",
        )

    return union_all(
        run_concurrently(
            corpus.sparkSession, *(partial(run_analysis, name) for name in analyses)
        )
    )
