"""Industry benchmarks: distributions of five metrics per technology subclass, globally and in China."""

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import literal, aliased_columns
from tallyforge.functions.text import split_entries
from tallyforge.functions.values import round_for_comparison
from tallyforge.operators.quantiles import exact_quantiles

PERCENTS = range(1, 100)

# Benchmark measure -> source column in the typed filings.
_FILING_MEASURES = {
    "cited": "cited",
    "family": "family",
    "claims": "claims",
    "value": "value_score",
}
_DISTRIBUTIONS = ["density", *_FILING_MEASURES]
_INDUSTRY = ["scope", "subclass"]


def _explode_scopes(filings: DataFrame) -> DataFrame:
    scopes = "if(country <=> '中国', array('global', 'china'), array('global'))"
    return filings.where("subclass != ''").selectExpr(
        "*", f"explode({scopes}) AS scope"
    )


def applicant_density(filings: DataFrame) -> DataFrame:
    """Count each applicant's occurrences (`density`) in the typed filings, per scope and subclass."""
    applicants = _explode_scopes(filings).selectExpr(
        *_INDUSTRY, f"explode({split_entries('applicants', ',')}) AS applicant"
    )
    return applicants.groupBy(*_INDUSTRY, "applicant").agg(
        *aliased_columns(density="count(*)")
    )


def exact_benchmark(filings: DataFrame) -> DataFrame:
    """Compute counts, means and 99 exact percentiles for each scope and subclass with at least one applicant.

    All measures are pre-aggregated to value counts to handle skew: after the first shuffle, a subclass with a third
    of the corpus costs no more than any other.
    """
    stack_args = ", ".join(
        f"'{measure}', bigint({column})" for measure, column in _FILING_MEASURES.items()
    )
    filing_values = _explode_scopes(filings).selectExpr(
        *_INDUSTRY, f"stack(5, 'filings', 0L, {stack_args}) AS (measure, value)"
    )
    density_values = applicant_density(filings).selectExpr(
        *_INDUSTRY, "'density' AS measure", "density AS value"
    )
    measure_stats = exact_quantiles(
        filing_values.union(density_values), [*_INDUSTRY, "measure"], PERCENTS
    )
    stats_map_expr = (
        "map_from_entries(collect_list(struct(measure, struct(n, mean, quantiles))))"
    )
    return (
        measure_stats.groupBy(*_INDUSTRY)
        .agg(*aliased_columns(stats=stats_map_expr))
        .where("map_contains_key(stats, 'density')")
        .selectExpr(
            *_INDUSTRY,
            "stats.filings.n AS patent_count",
            "stats.density.n AS enterprise_count",
            *(
                f"stats.{measure}.mean AS avg_{measure}"
                for measure in [*_FILING_MEASURES, "density"]
            ),
            *(
                f"transform(stats.{m}.quantiles, q -> {round_for_comparison('q')}) AS {m}_dist"
                for m in _DISTRIBUTIONS
            ),
        )
    )


def approximate_benchmark(filings: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute exact counts and percentiles from mergeable sketches, with a rank error of up to about 1 / `accuracy`."""
    percentages = f"array({', '.join(literal(percent / 100) for percent in PERCENTS)})"

    def approx_percentiles(column: str) -> str:
        return f"percentile_approx(double({column}), {percentages}, {accuracy:d})"

    percentile_exprs = {
        f"{measure}_dist": approx_percentiles(column)
        for measure, column in _FILING_MEASURES.items()
    }
    filing_stats = (
        _explode_scopes(filings)
        .groupBy(*_INDUSTRY)
        .agg(*aliased_columns(patent_count="count(*)", **percentile_exprs))
    )
    applicant_stats = (
        applicant_density(filings)
        .groupBy(*_INDUSTRY)
        .agg(
            *aliased_columns(
                enterprise_count="count(*)", density_dist=approx_percentiles("density")
            )
        )
    )
    return filing_stats.join(applicant_stats, _INDUSTRY).select(
        *_INDUSTRY,
        "patent_count",
        "enterprise_count",
        *(f"{measure}_dist" for measure in _DISTRIBUTIONS),
    )
