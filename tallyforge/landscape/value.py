"""Patent valuation: a weighted score per filing, bucketed into quantile tiers."""

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import aliased_columns
from tallyforge.functions.values import round_for_comparison, parse_integer
from tallyforge.landscape.retrieval import has_applicant
from tallyforge.operators.joins import null_safe_join, with_group_aggregates
from tallyforge.operators.sequences import preceding_sum, key_total, look_back
from tallyforge.patents.corpus import COUNTRY, IS_INVENTION, IS_VALID

COMPANY_MARKERS = ["公司", " ltd", " inc"]

# Weights sum to 100. Numeric columns are min-max scaled over the corpus; a flag scores if any row of a filing meets it.
SCALED_POINTS = {
    "cited_count": 20,
    "family_count": 15,
    "maintained_years": 15,
    "claims_num": 15,
}
FLAG_POINTS = {IS_VALID: 15, IS_INVENTION: 10, has_applicant(COMPANY_MARKERS): 10}


def value_tiers(corpus: DataFrame, tiers: int = 5) -> DataFrame:
    """Return each application's `score` and `tier`. Tier 1 is the highest, and tied scores get the same tier.

    Ranks are derived from the filing count per distinct score, which avoids a single-partition sort.
    """
    filings = corpus.groupBy("application_num").agg(
        *aliased_columns(
            **{
                column: f"double(max({parse_integer(column)}))"
                for column in SCALED_POINTS
            },
            flag_points=" + ".join(
                f"max(if({flag}, {points}, 0))" for flag, points in FLAG_POINTS.items()
            ),
            country=f"min({COUNTRY})",
        )
    )
    min_max_aggs = {
        f"{agg}_{column}": f"{agg}({column})"
        for column in SCALED_POINTS
        for agg in ("min", "max")
    }
    scaled_score = " + ".join(
        f"{points} * coalesce(try_divide({column} - min_{column}, max_{column} - min_{column}), 0)"
        for column, points in SCALED_POINTS.items()
    )
    scored = with_group_aggregates(filings, [], **min_max_aggs).selectExpr(
        "application_num",
        f"{scaled_score} + flag_points AS score",
        f"{round_for_comparison('score')} AS mark",
        "country",
    )
    score_tiers = look_back(
        scored.groupBy("mark").agg(*aliased_columns(filings="count(*)")),
        [],
        ["-mark"],
        block="floor(-mark * 64)",
        higher=preceding_sum("filings"),
        total=key_total("filings"),
    ).selectExpr("mark", f"int(1 + {tiers:d} * higher div total) AS tier")
    return null_safe_join(scored, score_tiers, ["mark"]).selectExpr(
        "application_num", "score", "tier", "country"
    )


def tier_counts(tiers: DataFrame) -> DataFrame:
    """Count filings per country and tier."""
    return tiers.groupBy("country", "tier").agg(*aliased_columns(filings="count(*)"))
