"""Percentile ranking of companies against the benchmarks for their main industries."""

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import first_matching_label, aliased_columns
from tallyforge.functions.values import round_for_comparison
from tallyforge.operators.joins import null_safe_join
from tallyforge.patents.portfolios import COMPANY_GROUP_KEYS, COMPANY_KEYS

# Minimum composite percentile -> level: leading, excellent, above average, average, lagging; anything lower is bottom.
LEVELS = {
    90: "行业领先",
    70: "行业优秀",
    50: "行业中上",
    30: "行业平均",
    10: "行业落后",
}
LOWEST_LEVEL = "行业底部"

# Benchmark metric -> SQL expression for the company's value. Density compares an annual filing rate with the
# industry's lifetime counts, which favours companies that filed many patents in a short period.
_BENCHMARK_METRICS = {
    "density": "cnt / span_years",
    "cited": "avg_cited",
    "family": "avg_family",
}


def percentile_rank(distribution: str, value: str) -> str:
    """Return SQL for a value's percentile rank in a sorted array: 100 / size to 100, or 0 if the array is null."""
    quantile_index = f"least(size(filter({distribution}, point -> point < {value})) + 1, size({distribution}))"
    return (
        f"if({distribution} IS NULL, 0, {quantile_index} / size({distribution}) * 100)"
    )


def subclass_percentiles(
    main_subclasses: DataFrame, scorecard: DataFrame, benchmark: DataFrame
) -> DataFrame:
    """Compute three percentile ranks per company, scope and main subclass, dropping subclasses with no benchmark."""
    company_metrics = main_subclasses.join(
        scorecard.selectExpr(*COMPANY_KEYS, "span_years"), COMPANY_GROUP_KEYS
    ).selectExpr(
        *COMPANY_KEYS,
        "subclass",
        "position",
        "cnt",
        *(
            f"{round_for_comparison(f'coalesce({expression}, 0)')} AS {metric}"
            for metric, expression in _BENCHMARK_METRICS.items()
        ),
    )
    distributions = benchmark.selectExpr(
        "scope", "subclass", *(f"{metric}_dist" for metric in _BENCHMARK_METRICS)
    )
    return null_safe_join(company_metrics, distributions, ["subclass"]).selectExpr(
        *COMPANY_KEYS,
        "scope",
        "subclass",
        "position",
        "cnt",
        *(
            f"{percentile_rank(f'{metric}_dist', metric)} AS pct_{metric}"
            for metric in _BENCHMARK_METRICS
        ),
    )


def rank_companies(
    main_subclasses: DataFrame, scorecard: DataFrame, benchmark: DataFrame
) -> DataFrame:
    """Compute percentiles weighted by patent count, their mean and the resulting level per company and scope."""
    weighted_exprs = {
        f"pct_{metric}": f"sum(pct_{metric} * cnt) / sum(cnt)"
        for metric in _BENCHMARK_METRICS
    }
    level_expr = first_matching_label(
        (
            (f"{round_for_comparison('pct_composite')} >= {threshold}", label)
            for threshold, label in LEVELS.items()
        ),
        LOWEST_LEVEL,
    )
    return (
        subclass_percentiles(main_subclasses, scorecard, benchmark)
        .groupBy(*COMPANY_GROUP_KEYS, "scope")
        .agg(
            *aliased_columns(
                main="sort_array(collect_list(struct(position, subclass, cnt)))",
                **weighted_exprs,
            )
        )
        .selectExpr(
            *COMPANY_KEYS,
            "scope",
            "main[0].subclass AS main_subclass",
            "main.subclass AS top_subclasses",
            "main.cnt AS top_counts",
            *weighted_exprs,
            f"({' + '.join(weighted_exprs)}) / {len(weighted_exprs)} AS pct_composite",
        )
        .selectExpr("*", f"{level_expr} AS level")
    )
