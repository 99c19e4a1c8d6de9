"""Streaming usage aggregations over events and runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.expressions import aliased_columns
from tallyforge.functions.values import to_local_time
from tallyforge.runs.messages import RUN_KEYS
from tallyforge.runs.metering import RUN_TOTALS, deduplicate_calls
from tallyforge.runs.reports import DAY_TOTALS
from tallyforge.sources.saved import SavedTable
from tallyforge.streaming.jobs import StreamJob, foreach_batch, upsert_into


def run_totals(events: DataFrame, output: str) -> StreamJob:
    """Maintain token totals per run, counting each model call once no matter how late a duplicate arrives.

    Spark's state is keyed by call rather than by run to avoid skew from large runs. It also stores the timestamps of
    the first and last batch containing each call; a call is new if and only if the two are equal.
    """
    totals_table = SavedTable(events.sparkSession, f"{output}/run_totals", RUN_KEYS)
    calls = deduplicate_calls(
        events.selectExpr("*", "current_timestamp() AS batch_time"),
        is_new="min(batch_time) = max(batch_time)",
    )
    schema = calls.groupBy(*RUN_KEYS).agg(*aliased_columns(**RUN_TOTALS)).schema

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        increments = (
            batch.where("is_new").groupBy(*RUN_KEYS).agg(*aliased_columns(**RUN_TOTALS))
        )
        previous_totals = totals_table.matching(batch, schema).selectExpr(
            *RUN_KEYS, "struct(*) AS before"
        )
        total_exprs = (
            f"{counter} + coalesce(before.{counter}, 0) AS {counter}"
            for counter in RUN_TOTALS
        )
        totals_table.upsert(
            increments.join(previous_totals, RUN_KEYS, "left").selectExpr(
                *RUN_KEYS, *total_exprs
            ),
            batch_id,
        )

    return StreamJob(
        foreach_batch(calls, output, process_batch, "update"),
        lambda: totals_table.read_or_empty(schema),
    )


def aggregate_daily_usage(
    runs: DataFrame, output: str, offset_minutes: int = 0, horizon: str | None = None
) -> StreamJob:
    """Aggregate runs and tokens per user and local day, in tumbling windows that start at local midnight.

    By default a run is billed no matter how late it arrives. A watermark `horizon` such as '35 days' finalizes older
    windows and evicts their state; their saved rows are retained.
    """
    stream = runs if horizon is None else runs.withWatermark("created_at", horizon)
    day_window = F.window(
        "created_at", "1 day", startTime=f"{-offset_minutes % 1440:d} minutes"
    )
    window_totals = stream.groupBy("user_id", day_window).agg(
        *aliased_columns(**DAY_TOTALS)
    )
    daily_usage = window_totals.selectExpr(
        "user_id",
        f"date({to_local_time('window.start', offset_minutes)}) AS usage_date",
        *DAY_TOTALS,
    )
    return upsert_into(daily_usage, output, "daily_usage", ["user_id", "usage_date"])
