"""Run analytics over a data directory containing `run_events`, `runs`, `threads_meta` and `feedback_log`."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyforge.plans.lineage import scratch_folder
from tallyforge.runs import (
    feedback,
    health,
    messages,
    metering,
    pricing,
    reports,
    retention,
)
from tallyforge.sources.arrivals import new_rows
from tallyforge.sources.tables import read_table, repartition_if_needed, table_path

NOW = datetime(2026, 4, 1, tzinfo=UTC)
IDLE_BEFORE = datetime(2026, 2, 1, tzinfo=UTC)
LOCAL_OFFSET_MINUTES = 480


def event_usage_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    price_list: str | None = None,
) -> DataFrame:
    """Save a report of tokens and cost per owner, day and model from the event log. Reruns read only new files."""
    output = output or scratch_folder(spark, "usage")
    prices = pricing.load_prices(spark, price_list)
    with new_rows(
        spark, table_path(data_dir, "run_events"), "run_events", f"{output}/files_read"
    ) as events:
        return metering.refresh_usage_report(
            repartition_if_needed(events), output, prices
        )


def event_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with unparseable JSON. All other jobs treat their fields as missing."""
    return messages.count_parse_failures(
        read_table(spark, data_dir, "run_events", spread=True)
    )


def run_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate each run's events into counters and message excerpts, and save the rollups."""
    events = read_table(spark, data_dir, "run_events", spread=True)
    return metering.save_rollups(events, output or scratch_folder(spark, "rollups"))


def run_costs(
    spark: SparkSession, data_dir: str, price_list: str | None = None
) -> DataFrame:
    """Compute each run's cost from its per-model usage, with cache discounts and a fallback for legacy rows."""
    priced_runs = pricing.with_costs(
        read_table(spark, data_dir, "runs"), pricing.load_prices(spark, price_list)
    )
    return priced_runs.selectExpr("run_id", "basis", "cost")


def run_listing(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    page_size: int = 20,
    offset: int = 0,
    status: str | None = None,
) -> DataFrame:
    """List each owner's latest runs with thread title, duration and cost."""
    runs = read_table(spark, data_dir, "runs")
    threads = read_table(spark, data_dir, "threads_meta")
    return reports.list_runs(runs, threads, now, page_size, offset, status)


def owner_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs, failures, threads, agents, tokens and cost per owner."""
    return reports.owner_totals(
        read_table(spark, data_dir, "runs"), read_table(spark, data_dir, "threads_meta")
    )


def daily_usage(
    spark: SparkSession,
    data_dir: str,
    last_day: date = NOW.date(),
    days: int = 14,
    offset_minutes: int = LOCAL_OFFSET_MINUTES,
) -> DataFrame:
    """Aggregate tokens, runs and cost per owner for each of the last `days` local days, zero-filling gaps."""
    return reports.usage_per_day(
        read_table(spark, data_dir, "runs"), last_day, days, offset_minutes
    )


def usage_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tokens, cache reads, runs and cost per owner and model."""
    return reports.usage_per_model(read_table(spark, data_dir, "runs"))


def thread_token_usage(
    spark: SparkSession, data_dir: str, include_running: bool = False
) -> DataFrame:
    """Aggregate each thread's token usage by direction, caller and model, for finished runs by default."""
    return reports.usage_per_thread(
        read_table(spark, data_dir, "runs"), include_running
    )


def stuck_runs(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Find pending or running runs whose worker lease is missing or expired."""
    return reports.find_stuck_runs(read_table(spark, data_dir, "runs"), now)


def agent_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare agents and models by failures, cost, tool errors, loops and user ratings."""
    return health.agent_health(
        read_table(spark, data_dir, "runs"),
        read_table(spark, data_dir, "run_events", spread=True),
        read_table(spark, data_dir, "feedback_log"),
    )


def feedback_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert rating submissions into a saved table with the latest rating per thread, run and user."""
    return feedback.merge_feedback(
        read_table(spark, data_dir, "feedback_log"),
        output or scratch_folder(spark, "feedback"),
    )


def feedback_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current positive and negative ratings of each known run."""
    return feedback.rating_counts(
        read_table(spark, data_dir, "feedback_log"), read_table(spark, data_dir, "runs")
    )


def thread_purge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    idle_before: datetime = IDLE_BEFORE,
) -> DataFrame:
    """Save the run tables without the rows of long-idle threads, and count the removed and retained rows."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("run_events", "runs", "feedback_log")
    }
    keys = retention.find_idle_threads(
        read_table(spark, data_dir, "threads_meta"), idle_before
    )
    return retention.purge(tables, keys, output or scratch_folder(spark, "purged"))


def expiring_runs(
    spark: SparkSession, data_dir: str, idle_before: datetime = IDLE_BEFORE
) -> DataFrame:
    """Preview the runs a purge would remove: those in long-idle threads, scoped to the thread's owner."""
    keys = retention.find_idle_threads(
        read_table(spark, data_dir, "threads_meta"), idle_before
    )
    runs = retention.select_owned_rows(read_table(spark, data_dir, "runs"), keys)
    return runs.selectExpr(
        "run_id", "thread_id", "user_id", "status", "total_tokens", "created_at"
    )
