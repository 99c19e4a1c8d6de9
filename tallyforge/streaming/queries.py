"""Run the streaming jobs on all available data in a data directory. Rerunning with the same `output` resumes a job.

By default the backlog is one micro-batch, which preserves per-thread ordering regardless of file order. With
`files_per_batch`, a long backfill commits incrementally and files are processed in modification time order.
A watermark `horizon` such as '7 days' evicts old state and drops rows that arrive later than that.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.plans.lineage import scratch_folder
from tallyforge.sources.tables import is_underpartitioned, read_table, table_path
from tallyforge.streaming import alerts, event_log, feeds, usage
from tallyforge.streaming.jobs import read_stream, replay_table

LOCAL_OFFSET_MINUTES = 480


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None
) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table), table, files_per_batch)


def _records(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    return _read_table_stream(spark, data_dir, "stream_records", files_per_batch)


def _read_event_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    events = _read_table_stream(spark, data_dir, "run_events", files_per_batch)
    needs_repartition = is_underpartitioned(read_table(spark, data_dir, "run_events"))
    return (
        events.repartition(spark.sparkContext.defaultParallelism)
        if needs_repartition
        else events
    )


def stream_event_log(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Replay the run events in several batches and append them to a durable log, exactly once."""
    output = output or scratch_folder(spark, "event-log")
    events = replay_table(
        spark,
        table_path(data_dir, "run_events"),
        "run_events",
        batches,
        f"{output}/arrivals",
    )
    return (
        event_log.log_events(events, output)
        .catch_up()
        .selectExpr(
            "event_id",
            "thread_id",
            "run_id",
            "seq",
            "event_type",
            "category",
            "event_date",
            "content",
            "truncated",
            "original_bytes",
        )
    )


def stream_subtask_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate streamed subtask chunks and append them to a copy of the event log with contiguous sequence numbers."""
    records = _records(spark, data_dir, files_per_batch)
    output = output or scratch_folder(spark, "subtasks")
    return event_log.append_subtask_events(
        records, read_table(spark, data_dir, "run_events"), output
    ).catch_up()


def stream_usage_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain running token totals per run, counting each model call once."""
    events = _read_event_stream(spark, data_dir, files_per_batch)
    output = output or scratch_folder(spark, "run-totals")
    return usage.run_totals(events, output).catch_up()


def stream_daily_usage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    offset_minutes: int = LOCAL_OFFSET_MINUTES,
    files_per_batch: int | None = None,
    horizon: str | None = None,
) -> DataFrame:
    """Incrementally aggregate usage per user and local day as run records arrive."""
    runs = _read_table_stream(spark, data_dir, "runs", files_per_batch)
    output = output or scratch_folder(spark, "daily-usage")
    return usage.aggregate_daily_usage(runs, output, offset_minutes, horizon).catch_up()


def stream_memory_debounce(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    horizon: str | None = None,
) -> DataFrame:
    """Debounce memory update requests into one job per burst."""
    records = _records(spark, data_dir, files_per_batch)
    output = output or scratch_folder(spark, "bursts")
    return feeds.debounce_memory_requests(records, output, horizon=horizon).catch_up()


def stream_loop_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit warning and stop alerts when an agent repeats calls or overuses one tool."""
    events = _read_event_stream(spark, data_dir, files_per_batch)
    output = output or scratch_folder(spark, "loops")
    return alerts.loop_alerts(events, output).catch_up()


def stream_budget_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit a warning when a run approaches its token budget and a stop alert when it exceeds it."""
    events = _read_event_stream(spark, data_dir, files_per_batch)
    output = output or scratch_folder(spark, "budgets")
    return alerts.append_budget_alerts(events, output).catch_up()


def stream_tool_progress(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track whether each tool in a run is making progress, has triggered a warning or is blocked."""
    events = _read_event_stream(spark, data_dir, files_per_batch)
    output = output or scratch_folder(spark, "phases")
    return alerts.track_tool_phases(events, output).catch_up()


def stream_answer_assembly(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Assemble streamed text deltas into complete messages and flag each run's answer."""
    records = _records(spark, data_dir, files_per_batch)
    output = output or scratch_folder(spark, "answers")
    return feeds.assemble_answers(records, output).catch_up()


def stream_inbound_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Drop chat messages that are redelivered within ten minutes."""
    records = _records(spark, data_dir, files_per_batch)
    output = output or scratch_folder(spark, "inbound")
    return feeds.drop_redeliveries(records, output).catch_up()


def stream_webhook_triggers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    horizon: str | None = None,
) -> DataFrame:
    """Evaluate whether each incoming repository webhook triggers the agent, and record the reason."""
    records = _records(spark, data_dir, files_per_batch)
    output = output or scratch_folder(spark, "webhooks")
    return feeds.evaluate_webhook_triggers(records, output, horizon=horizon).catch_up()
