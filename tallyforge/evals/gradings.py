"""Graded evaluation trials, laid out as `eval-N/CONFIG/run-M/grading.json` with an optional `timing.json`."""

from pyspark.sql import DataFrame

from tallyforge.functions import json
from tallyforge.functions.expressions import aliased_columns
from tallyforge.functions.patterns import full_match
from tallyforge.functions.values import round_for_comparison
from tallyforge.operators.joins import null_safe_join
from tallyforge.operators.ranking import top_k
from tallyforge.operators.reshape import melt
from tallyforge.plans.sharing import with_columns_once, share_exchange
from tallyforge.sources.exports import export_reports, quarantine_invalid_rows
from tallyforge.sources.files import TEXT

TRIAL_FILE = r"eval-\d+/[^/]+/run-\d+/(?:grading|timing)\.json"
METRICS = ["pass_rate", "time_seconds", "tokens"]


def read_trials(files: DataFrame) -> DataFrame:
    """Return one row per trial with its `config` and METRICS. `problem` is set if its grading is missing or invalid.

    Falls back to the timing file if the grading has no duration, and to output size if the token count is missing.
    """
    parsed = with_columns_once(
        files.where(full_match("path", TRIAL_FILE)), document=json.parse(TEXT)
    )
    is_grading = "endswith(path, '/grading.json')"

    def extract_metric(file_filter: str, json_path: str) -> str:
        return f"coalesce(max(if({file_filter}, {json.number('document', json_path)}, NULL)), 0)"

    trials = parsed.groupBy(
        "folder", *aliased_columns(trial="substring_index(path, '/', 3)")
    ).agg(
        *aliased_columns(
            usable=f"bool_or({json.is_object('document')}) FILTER (WHERE {is_grading})",
            pass_rate=extract_metric(is_grading, "$.summary.pass_rate"),
            graded_seconds=extract_metric(
                is_grading, "$.timing.total_duration_seconds"
            ),
            output_chars=extract_metric(is_grading, "$.execution_metrics.output_chars"),
            timed_seconds=extract_metric(
                f"NOT {is_grading}", "$.total_duration_seconds"
            ),
            timed_tokens=extract_metric(f"NOT {is_grading}", "$.total_tokens"),
        )
    )
    return trials.selectExpr(
        "folder",
        "trial",
        "split_part(trial, '/', 2) AS config",
        "pass_rate",
        "if(graded_seconds = 0, timed_seconds, graded_seconds) AS time_seconds",
        "if(graded_seconds = 0 AND timed_tokens != 0, timed_tokens, output_chars) AS tokens",
        "CASE WHEN usable IS NULL THEN 'missing_grading' WHEN NOT usable THEN 'invalid_grading' END AS problem",
    )


def compare_configs(trials: DataFrame) -> DataFrame:
    """Compute statistics per folder, config and metric. `delta` is the first config's mean minus the second's."""
    metric_values = melt(
        trials, ["folder", "config"], {metric: metric for metric in METRICS}, "metric"
    )
    stats = share_exchange(
        metric_values.groupBy("folder", "config", "metric").agg(
            *aliased_columns(
                trials="count(*)",
                mean="avg(value)",
                stddev=round_for_comparison("coalesce(stddev_samp(value), 0)"),
                min_value="min(value)",
                max_value="max(value)",
            )
        )
    )
    config_pairs = top_k(stats, ["folder", "metric"], "config", 2)
    deltas = config_pairs.groupBy("folder", "metric").agg(
        *aliased_columns(
            delta=round_for_comparison("sum(if(position = 1, mean, -mean))")
        )
    )
    return null_safe_join(stats, deltas, ["folder", "metric"])


def report_gradings(files: DataFrame, output: str) -> DataFrame:
    """Quarantine invalid trials and export the config comparison as JSON and Markdown under `output`."""
    trials = quarantine_invalid_rows(read_trials(files), output, ["folder", "trial"])
    return export_reports(
        compare_configs(trials), output, "benchmark.json", "benchmark.md"
    )
