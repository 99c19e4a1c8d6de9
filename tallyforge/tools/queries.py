"""Tool usage audit queries over the `run_events` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.sources.tables import read_table
from tallyforge.tools import loops, outcomes, outputs, pairing, progress, steps


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_events", spread=True)


def tool_call_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each tool call with exactly one result."""
    return pairing.pair_calls(_read_events(spark, data_dir))


def repaired_message_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder each conversation so every step is directly followed by one result per call."""
    return pairing.repair_message_order(_read_events(spark, data_dir))


def delegation_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each thread's delegated tasks with their latest reported outcomes."""
    return pairing.delegations(_read_events(spark, data_dir))


def subagent_usage_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each subtask's token usage to the step that dispatched it."""
    return pairing.attribute_subtask_usage(_read_events(spark, data_dir))


def subagent_quota_audit(
    spark: SparkSession, data_dir: str, per_step: int = 3, per_run: int = 6
) -> DataFrame:
    """Mark logged subtask calls as admitted or dropped under the per-step and per-run limits."""
    return pairing.audit_task_quota(_read_events(spark, data_dir), per_step, per_run)


def step_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each agent step by activity, with its token usage and number of to-do list changes."""
    return steps.attribute_steps(_read_events(spark, data_dir))


def tool_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between consecutive tool calls within a run."""
    return steps.transitions(_read_events(spark, data_dir))


def keyword_routing(spark: SparkSession, data_dir: str, per_run: int = 3) -> DataFrame:
    """Select the tools to offer for each run based on keywords in the user's latest message."""
    return steps.route_by_keywords(_read_events(spark, data_dir), per_run=per_run)


def loop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps at which an agent keeps repeating the same tool calls."""
    return loops.find_repeat_alerts(
        loops.compute_step_signatures(_read_events(spark, data_dir))
    )


def tool_frequency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls at which a tool reaches a frequency threshold within a thread."""
    return loops.find_frequency_alerts(
        loops.explode_named_calls(
            loops.compute_step_signatures(_read_events(spark, data_dir))
        )
    )


def token_budget_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps in a stored log at which a run crossed its token budget's warn or stop threshold."""
    return loops.find_budget_alerts(
        loops.extract_step_usage(_read_events(spark, data_dir))
    )


def tool_result_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each tool result as success, partial or error, and add its tool's error rate."""
    return outcomes.outcomes_with_error_rates(_read_events(spark, data_dir))


def tool_error_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed tool results with their error class, recoverability and next action."""
    return outcomes.classify_errors(_read_events(spark, data_dir))


def fetched_error_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find web fetches that appear successful but returned an HTTP error page."""
    return outcomes.find_error_pages(_read_events(spark, data_dir))


def near_duplicate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tool results that are near duplicates of one of the same tool's previous three results."""
    return progress.near_duplicates(_read_events(spark, data_dir))


def tool_progress_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tool's final phase (active, warned or blocked) per run in a stored log."""
    return progress.track_progress(
        progress.extract_progress_features(_read_events(spark, data_dir))
    ).drop("good_results")


def tool_output_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate oversized tool results to a head and a tail, at line boundaries where possible."""
    return outputs.truncate_oversized_outputs(read_table(spark, data_dir, "run_events"))


def tool_output_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tool result's format, size, and keys or column headers."""
    return outputs.profile_outputs(_read_events(spark, data_dir))
