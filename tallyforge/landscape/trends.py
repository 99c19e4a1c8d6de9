"""Technology trends: life cycles, technical effects by period, and correlation between policies and filings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import literal, aliased_columns
from tallyforge.functions.text import trim_to_null
from tallyforge.functions.values import parse_date, round_for_comparison
from tallyforge.landscape.retrieval import SEARCH_TEXT, Taxonomy, effect_labels
from tallyforge.operators.joins import with_global_aggregates
from tallyforge.operators.reshape import explode_facets
from tallyforge.patents.corpus import (
    APPLICANTS,
    COUNTRY,
    FAMILY,
    FILED_ON,
    IPC_CLASS,
    SUBCLASSES,
)
from tallyforge.plans.sharing import with_columns_once, share_exchange

POLICY_COLUMNS = ["title", "country", "issued_on", "policy_type"]


@dataclass(frozen=True)
class StageThresholds:
    """Fractions of a class's peak yearly count that it must reach (growth, mature) or stay below (declining)."""

    growth: float = 0.25
    mature: float = 0.8
    declining: float = 0.6


def _classes_with_filing_year(corpus: DataFrame) -> DataFrame:
    filings = with_columns_once(
        corpus, ipc_class=IPC_CLASS, filing_year=f"year({FILED_ON})"
    )
    return filings.where("ipc_class IS NOT NULL AND filing_year IS NOT NULL")


def _fill_missing_years(counts: DataFrame, key_col: str, year_col: str) -> DataFrame:
    """Add zero-count rows for the missing years between each key's first and last year."""
    gap = f"coalesce(lead({year_col}) OVER (PARTITION BY {key_col} ORDER BY {year_col}) - {year_col}, 1) AS gap"
    measures = [
        column for column in counts.columns if column not in (key_col, year_col)
    ]
    return (
        counts.selectExpr("*", gap)
        .selectExpr("*", "explode(sequence(0, gap - 1)) AS later")
        .selectExpr(
            key_col,
            f"{year_col} + later AS {year_col}",
            *(f"if(later = 0, {m}, 0) AS {m}" for m in measures),
        )
    )


def lifecycle(
    corpus: DataFrame, thresholds: StageThresholds = StageThresholds()
) -> DataFrame:
    """Count families and applicants per class and year, and derive turning points and the S-curve stage.

    Missing years are zero-filled. The stage compares the running maximum and the maximum of the remaining years with
    the overall peak, so it never regresses. The window functions process only one row per class and year.
    """
    facets = explode_facets(
        _classes_with_filing_year(corpus),
        ["ipc_class", "filing_year"],
        {"family": f"array({FAMILY})", "applicant": APPLICANTS},
    )
    year_window = "PARTITION BY ipc_class ORDER BY filing_year"
    count_aggs = aliased_columns(
        families="count_if(facet = 'family')",
        applicants="count_if(facet = 'applicant')",
    )
    yearly_counts = _fill_missing_years(
        facets.distinct().groupBy("ipc_class", "filing_year").agg(*count_aggs),
        "ipc_class",
        "filing_year",
    )
    trends = yearly_counts.selectExpr(
        "*",
        f"families - lag(families) OVER ({year_window}) AS change",
        f"lead(families) OVER ({year_window}) - families AS next_change",
        f"max(families) OVER ({year_window}) AS best_so_far",
        f"max(families) OVER ({year_window} DESC) AS best_to_come",
    )
    peak = "greatest(best_so_far, best_to_come)"
    return trends.selectExpr(
        *yearly_counts.columns,
        "change",
        "coalesce(sign(change) * sign(next_change) < 0, false) AS turning_point",
        f"""CASE
            WHEN change IS NULL THEN 'emerging'
            WHEN best_to_come < {literal(thresholds.declining)} * {peak} THEN 'declining'
            WHEN best_so_far >= {literal(thresholds.mature)} * {peak} THEN 'mature'
            WHEN best_so_far >= {literal(thresholds.growth)} * {peak} THEN 'growth'
            ELSE 'emerging'
        END AS stage""",
    )


def effect_matrix(
    corpus: DataFrame, taxonomy: Taxonomy, period_years: int = 5
) -> DataFrame:
    """Count distinct families over a cube of class, technical effect and period. Rolled-up dimensions are null."""
    family_effects = with_columns_once(
        _classes_with_filing_year(corpus), wording=SEARCH_TEXT
    ).selectExpr(
        "ipc_class",
        f"explode({effect_labels(taxonomy)}) AS effect",
        f"filing_year - filing_year % {period_years:d} AS period",
        f"{FAMILY} AS family",
    )
    return family_effects.cube("ipc_class", "effect", "period").agg(
        *aliased_columns(families="count(DISTINCT family)")
    )


def class_density(corpus: DataFrame, period_years: int = 5) -> DataFrame:
    """Build a zero-filled heat map of distinct family counts by subclass and period, with totals for both."""
    dated_filings = with_columns_once(corpus, filing_year=f"year({FILED_ON})").where(
        "filing_year IS NOT NULL"
    )
    exploded = dated_filings.selectExpr(
        f"explode({SUBCLASSES}) AS subclass",
        f"filing_year - filing_year % {period_years:d} period",
        f"{FAMILY} family",
    )
    grouped = exploded.groupingSets(
        [["subclass", "period"], ["subclass"], ["period"]], "subclass", "period"
    )
    counts = share_exchange(
        grouped.agg(*aliased_columns(families="count(DISTINCT family)"))
    )
    subclass_aggs = aliased_columns(
        subclass_families="max(families)",
        filled="map_from_entries(collect_list(struct(period, families)) FILTER (WHERE period IS NOT NULL))",
    )
    # Years have four digits, so the list of periods is small enough to collect into one array.
    grid = with_global_aggregates(
        counts.where("subclass IS NOT NULL").groupBy("subclass").agg(*subclass_aggs),
        counts.where("subclass IS NULL"),
        periods="collect_list(struct(period, families AS period_families))",
    )
    return grid.selectExpr("*", "inline(periods)").selectExpr(
        "subclass",
        "period",
        "coalesce(filled[period], 0) AS families",
        "subclass_families",
        "period_families",
        "families / period_families AS period_share",
    )


def policy_activity(policies: DataFrame, corpus: DataFrame) -> DataFrame:
    """Count policies per country, year and type, and correlate each country's yearly policy and filing counts.

    The correlation covers every year from the country's first policy to its last, and is null for a constant series.
    """
    join_keys = ["country", "policy_year"]
    policy_keys = aliased_columns(
        country=trim_to_null("country"), policy_year=f"year({parse_date('issued_on')})"
    )
    policy_counts = (
        policies.selectExpr(*POLICY_COLUMNS)
        .distinct()
        .groupBy(*policy_keys, "policy_type")
        .agg(*aliased_columns(policies="count(*)"))
    )
    counts_by_type = share_exchange(policy_counts).where(
        "country IS NOT NULL AND policy_year IS NOT NULL"
    )
    filing_keys = aliased_columns(country=COUNTRY, policy_year=f"year({FILED_ON})")
    filing_counts = corpus.groupBy(*filing_keys).agg(
        *aliased_columns(filings="count(DISTINCT application_num)")
    )
    yearly_counts = (
        _fill_missing_years(
            counts_by_type.groupBy(*join_keys).agg(
                *aliased_columns(year_policies="sum(policies)")
            ),
            *join_keys,
        )
        .join(filing_counts, join_keys, "left")
        .selectExpr(*join_keys, "year_policies", "coalesce(filings, 0) AS year_filings")
    )
    country_window = "OVER (PARTITION BY country)"
    pearson = f"""try_divide(covar_pop(year_policies, year_filings) {country_window},
        stddev_pop(year_policies) {country_window} * stddev_pop(year_filings) {country_window})"""
    return counts_by_type.join(
        yearly_counts.selectExpr(
            "*", f"{round_for_comparison(pearson)} AS correlation"
        ),
        join_keys,
    )
