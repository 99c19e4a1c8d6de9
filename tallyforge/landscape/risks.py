"""Patent barrier analysis: valid patents that may block entry to each market and technology."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import (
    first_matching_label,
    literal,
    aliased_columns,
)
from tallyforge.landscape.cleaning import with_owners
from tallyforge.landscape.value import value_tiers
from tallyforge.patents.corpus import (
    COUNTRY,
    FAMILY,
    FILED_ON,
    IS_VALID,
    LOWER_APPLICANTS,
    SUBCLASSES,
)
from tallyforge.plans.actions import run_concurrently
from tallyforge.plans.lineage import checkpoint
from tallyforge.sources.saved import save

_MARKET_KEYS = ["country", "subclass"]


@dataclass(frozen=True)
class RiskWatchConfig:
    """Patent terms in years by patent type, and the inclusive year range for expiry warnings."""

    terms: Mapping[str, int] = field(
        default_factory=lambda: {"实用新型": 10, "外观设计": 15}
    )
    usual_term: int = 20
    warning_years: Sequence[int] = (2026, 2028)


def barriers(
    corpus: DataFrame, aliases: DataFrame, config: RiskWatchConfig = RiskWatchConfig()
) -> DataFrame:
    """Explode valid filings that have a country by subclass and `owner`. The owner may be null."""
    term_cases = (
        (f"patent_type = {literal(patent_type)}", years)
        for patent_type, years in config.terms.items()
    )
    valid_filings = corpus.where(f"{IS_VALID} AND {COUNTRY} IS NOT NULL").selectExpr(
        "application_num",
        f"{COUNTRY} AS country",
        f"{FAMILY} AS family",
        f"year({FILED_ON}) + {first_matching_label(term_cases, config.usual_term)} AS last_year",
        f"{SUBCLASSES} AS subclasses",
        f"explode_outer({LOWER_APPLICANTS}) AS applicant",
    )
    top_tier = (
        value_tiers(corpus)
        .where("tier = 1")
        .selectExpr("application_num", "true AS high_value")
    )
    owner_filings = with_owners(valid_filings, aliases).join(
        top_tier, "application_num", "left"
    )
    return owner_filings.selectExpr(
        "* EXCEPT (subclasses, applicant, hops, status)",
        "explode(subclasses) AS subclass",
    )


def barrier_map(
    barrier_filings: DataFrame, config: RiskWatchConfig = RiskWatchConfig()
) -> DataFrame:
    """Aggregate `barriers` by country and subclass: valid, high-value and expiring family counts, and the top owner."""
    first_year, last_year = config.warning_years
    counts = (
        barrier_filings.groupBy(*_MARKET_KEYS, "family")
        .agg(
            *aliased_columns(
                high_value="bool_or(high_value)", last_year="max(last_year)"
            )
        )
        .groupBy(*_MARKET_KEYS)
        .agg(
            *aliased_columns(
                valid_families="count(*)",
                high_value_families="count(high_value)",
                expiring_families=f"count_if(last_year BETWEEN {first_year:d} AND {last_year:d})",
            )
        )
    )
    top_owners = (
        barrier_filings.where("owner IS NOT NULL")
        .groupBy(*_MARKET_KEYS, "owner")
        .agg(*aliased_columns(families="count(DISTINCT family)"))
        .groupBy(*_MARKET_KEYS)
        .agg(
            *aliased_columns(
                top_owner="min(struct(-families, owner)).owner",
                families="max(families)",
            )
        )
    )
    return counts.join(top_owners, _MARKET_KEYS, "left").selectExpr(
        "* EXCEPT (families)", "families / valid_families AS top_owner_share"
    )


def write_risk_report(
    corpus: DataFrame,
    aliases: DataFrame,
    output_dir: str,
    config: RiskWatchConfig = RiskWatchConfig(),
) -> DataFrame:
    """Overwrite the `barrier_map` and `high_value_barriers` tables under `output_dir`, and return the barrier map."""
    barrier_filings = checkpoint(barriers(corpus, aliases, config))
    grouped_filings = barrier_filings.where("high_value").groupBy(
        *_MARKET_KEYS, "application_num"
    )
    high_value_barriers = grouped_filings.agg(
        *aliased_columns(
            owners="sort_array(collect_set(owner))", last_year="max(last_year)"
        )
    )
    saved_barrier_map, _ = run_concurrently(
        corpus.sparkSession,
        lambda: save(barrier_map(barrier_filings, config), f"{output_dir}/barrier_map"),
        lambda: save(high_value_barriers, f"{output_dir}/high_value_barriers"),
    )
    return saved_barrier_map
