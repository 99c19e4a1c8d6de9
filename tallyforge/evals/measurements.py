"""Summary statistics for benchmark measurements stored as JSON Lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyforge.functions import json
from tallyforge.functions.expressions import literal, aliased_columns
from tallyforge.operators.quantiles import exact_quantiles
from tallyforge.operators.reshape import melt
from tallyforge.sources.exports import export_reports, quarantine_invalid_rows
from tallyforge.sources.json_lines import LINE_KEYS, parse_json_lines

SANDBOX_SETUP = {
    "provider": json.string,
    "scenario": json.string,
    "workload": json.string,
    "concurrency": json.integer,
}
SANDBOX_FIELDS = SANDBOX_SETUP | {
    "success": json.is_true,
    "warm_hit": json.is_true,
    "acquire_ms": json.number,
    "run_ms": json.number,
    "release_ms": json.number,
    "total_ms": json.number,
}

# Statistics to report for each sandbox lifecycle phase.
PHASE_FIGURES = {
    "acquire": ["p50", "p95", "p99", "mean"],
    "run": ["p50", "p95"],
    "release": ["p50"],
    "total": ["p50", "p95", "p99", "mean"],
}
_FIGURES = {
    "p50": "quantiles[0]",
    "p95": "quantiles[1]",
    "p99": "quantiles[2]",
    "mean": "mean",
}

STORAGE_SETUP = {
    "backend": json.string,
    "scenario": json.string,
    "snapshot_frequency": json.integer,
    "update_count": json.integer,
    "payload_bytes": json.integer,
}
STORAGE_METRICS = {
    "write_total_ms": json.number,
    "logical_checkpoint_bytes": json.number,
}
STORAGE_FIELDS = (
    STORAGE_SETUP
    | STORAGE_METRICS
    | {
        "mode": json.string,
        "repetition": json.integer,
        "success": json.is_true,
        "profiled": json.is_true,
    }
)


def _aggregate_series_stats(
    series: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int],
    weight: str = "1",
) -> DataFrame:
    """Return one row per group with `stats`, a map from each series `name` to its count, mean and quantiles.

    Callers encode counts as series of zeros, which avoids a second file scan and a join.
    """
    series_stats = exact_quantiles(series, [*keys, "name"], percentiles, weight)
    return series_stats.groupBy(*keys).agg(
        *aliased_columns(
            stats="map_from_entries(collect_list(struct(name, struct(n, mean, quantiles))))"
        )
    )


def summarize_latencies(
    records: DataFrame, keys: Sequence[str] = tuple(SANDBOX_SETUP)
) -> DataFrame:
    """Compute each setup's error count and exact latency percentiles over its successful samples (0 if none)."""
    series = {"samples": "0D", "warm": "if(success, double(warm_hit), NULL)"}
    series |= {
        phase: f"if(success, coalesce({phase}_ms, 0), NULL)" for phase in PHASE_FIGURES
    }
    return _aggregate_series_stats(
        melt(records, keys, series), keys, [50, 95, 99]
    ).selectExpr(
        *keys,
        "stats.samples.n AS samples",
        "coalesce(stats.warm.n, 0) AS ok",
        "samples - ok AS errors",
        "coalesce(stats.warm.mean, 0) AS warm_hit_rate",
        *(
            f"coalesce(stats.{phase}.{_FIGURES[stat_name]}, 0) AS {phase}_{stat_name}"
            for phase, stat_names in PHASE_FIGURES.items()
            for stat_name in stat_names
        ),
    )


def compare_modes(
    records: DataFrame, base_mode: str = "full", other_mode: str = "delta"
) -> DataFrame:
    """Compute the medians of two storage modes and their ratio, over repetitions in which both modes succeeded.

    Runs are paired by file and repetition to avoid survivorship bias when a mode's slow runs fail. Profiled records
    are excluded because profiling distorts the measurements. For duplicate records, the last successful one is used.
    """
    keys = list(STORAGE_SETUP)

    def get_latest_metrics(mode: str) -> str:
        succeeded = f"success AND mode = {literal(mode)}"
        return f"max_by(struct({', '.join(STORAGE_METRICS)}), line_number) FILTER (WHERE {succeeded})"

    repetitions = (
        records.where("NOT profiled")
        .groupBy(*keys, "folder", "path", "repetition")
        .agg(
            *aliased_columns(
                base=get_latest_metrics(base_mode),
                other=get_latest_metrics(other_mode),
                failed="count_if(NOT success)",
            )
        )
    )
    series = {
        "pairs": "if(base IS NOT NULL AND other IS NOT NULL, 0D, NULL)",
        "failed": "if(failed > 0, 0D, NULL)",
    }
    for metric in STORAGE_METRICS:
        series[f"base {metric}"] = f"nvl2(other.{metric}, base.{metric}, NULL)"
        series[f"other {metric}"] = f"nvl2(base.{metric}, other.{metric}, NULL)"
    return (
        _aggregate_series_stats(
            melt(repetitions, [*keys, "failed"], series),
            keys,
            [50],
            "if(name = 'failed', failed, 1)",
        )
        .selectExpr("*", f"explode({literal(list(STORAGE_METRICS))}) AS metric")
        .where("map_contains_key(stats, 'base ' || metric)")
        .selectExpr(
            *keys,
            "metric",
            "stats.pairs.n AS pairs",
            "coalesce(stats.failed.n, 0) AS failed_rows",
            "stats['base ' || metric].quantiles[0] AS base_median",
            "stats['other ' || metric].quantiles[0] AS other_median",
            "try_divide(other_median, base_median) AS ratio",
        )
        .withColumnsRenamed(
            {
                "base_median": f"{base_mode}_median",
                "other_median": f"{other_mode}_median",
            }
        )
    )


def report_latencies(files: DataFrame, output: str) -> DataFrame:
    """Quarantine invalid lines and export the latency summary as CSV under `output`."""
    records = quarantine_invalid_rows(
        parse_json_lines(files, SANDBOX_FIELDS), output, LINE_KEYS
    )
    return export_reports(summarize_latencies(records), output, "latencies.csv")


def report_modes(files: DataFrame, output: str, file_format: str = "csv") -> DataFrame:
    """Quarantine invalid lines and export the storage mode comparison under `output`."""
    records = quarantine_invalid_rows(
        parse_json_lines(files, STORAGE_FIELDS), output, LINE_KEYS
    )
    return export_reports(compare_modes(records), output, f"modes.{file_format}")
