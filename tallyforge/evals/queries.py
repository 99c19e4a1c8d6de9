"""Evaluation queries over the `eval` and `bench` areas of the `stored_files` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.evals import gradings, measurements, triggers
from tallyforge.functions.patterns import full_match
from tallyforge.plans.lineage import scratch_folder
from tallyforge.sources.files import FILE_NAME, filter_by_file_name, read_stored_files
from tallyforge.sources.json_lines import parse_json_lines


def _read_trigger_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    files = filter_by_file_name(
        read_stored_files(spark, data_dir, "eval"), "trigger_trials.jsonl"
    )
    return parse_json_lines(files, triggers.TRIAL_FIELDS).where("problem IS NULL")


def eval_benchmark(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute pass rate, duration and token statistics per configuration from directories of grading files."""
    return gradings.report_gradings(
        read_stored_files(spark, data_dir, "eval"),
        output or scratch_folder(spark, "gradings"),
    )


def sandbox_latency_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute latency percentiles and error counts per sandbox setup."""
    files = filter_by_file_name(
        read_stored_files(spark, data_dir, "bench"), "sandbox.jsonl"
    )
    return measurements.report_latencies(
        files, output or scratch_folder(spark, "latencies")
    )


def checkpoint_mode_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Compare full and delta checkpoint storage by the ratio of their medians on paired measurements."""
    files = read_stored_files(spark, data_dir, "bench").where(
        full_match(FILE_NAME, r"checkpoint-\d+\.jsonl")
    )
    return measurements.report_modes(
        files, output or scratch_folder(spark, "modes"), file_format
    )


def trigger_query_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test query's trigger rate and pass flag per iteration."""
    return triggers.compute_trigger_rates(_read_trigger_trials(spark, data_dir))


def trigger_eval_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each iteration of a skill's trigger test and flag the best one."""
    return triggers.score_iterations(trigger_query_rates(spark, data_dir))


def eval_holdout_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Split each trigger test's queries into training and held-out sets, stratified by label."""
    return triggers.holdout_split(_read_trigger_trials(spark, data_dir), seed=seed)
