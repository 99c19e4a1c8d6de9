"""Streaming versions of the audits in `tools`. Events must arrive in order within each thread.

Each job persists the minimal state its audit needs and prepends it to the next micro-batch. Reusing the batch
operators keeps streaming and batch results consistent. It also distributes the backlog of a hot thread across the
cluster, whereas a per-key state function would process it in a single task.
"""

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import aliased_columns
from tallyforge.operators.joins import null_safe_join
from tallyforge.operators.ranking import top_k
from tallyforge.operators.reshape import union_all
from tallyforge.plans.lineage import checkpoint
from tallyforge.runs.messages import RUN_KEYS
from tallyforge.sources.saved import SavedTable
from tallyforge.streaming.jobs import StreamJob, foreach_batch
from tallyforge.tools import loops, progress
from tallyforge.tools.loops import Budget, FrequencyLimits, RepeatLimits
from tallyforge.tools.progress import PROGRESS_SCHEMA, RUN_TOOL_KEYS

_LOOP_ALERT_SCHEMA = "thread_id STRING, seq BIGINT, detector STRING, call_position INT, level STRING, hits INT"
_BUDGET_ALERT_SCHEMA = (
    "thread_id STRING, run_id STRING, level STRING, seq BIGINT, used_tokens BIGINT"
)
_THREAD_STATE_SCHEMA = """thread_id STRING, steps ARRAY<STRUCT<seq: BIGINT, signature: STRING, warned: BOOLEAN>>,
    calls ARRAY<STRUCT<seq: BIGINT, call_position: INT, tool: STRING>>"""


def _union_with_state(
    state: DataFrame, array_column: str, batch: DataFrame
) -> DataFrame:
    """Union the exploded `array_column` of the saved state with the batch rows, which are flagged `is_new`."""
    return union_all(
        [
            state.selectExpr("thread_id", f"inline({array_column})"),
            batch.selectExpr("*", "true AS is_new"),
        ]
    )


def _select_new_alerts(
    tracked_steps: DataFrame, frequent_calls: DataFrame
) -> DataFrame:
    repeat_alerts = tracked_steps.selectExpr(
        "*", "'repeat' AS detector", "0 AS call_position", "repeats AS hits"
    )
    frequency_alerts = frequent_calls.selectExpr(
        "*", "'frequency' AS detector", "recent_calls AS hits"
    )
    new_alerts = union_all([repeat_alerts, frequency_alerts]).where(
        "is_new AND level IS NOT NULL"
    )
    return new_alerts.selectExpr(
        "thread_id", "seq", "detector", "call_position", "level", "hits"
    )


def _build_thread_state(
    steps: DataFrame, max_steps: int, calls: DataFrame, max_calls: int
) -> DataFrame:
    last_steps = top_k(steps, ["thread_id"], "seq DESC", max_steps)
    last_calls = top_k(calls, ["thread_id"], "seq DESC, call_position DESC", max_calls)
    state_entries = [
        last_steps.selectExpr("thread_id", "struct(seq, signature, warned) AS step"),
        last_calls.selectExpr("thread_id", "struct(seq, call_position, tool) AS call"),
    ]
    return (
        union_all(state_entries)
        .groupBy("thread_id")
        .agg(*aliased_columns(steps="collect_list(step)", calls="collect_list(call)"))
    )


def loop_alerts(
    events: DataFrame,
    output: str,
    repeat_limits: RepeatLimits = RepeatLimits(),
    frequency_limits: FrequencyLimits = FrequencyLimits(),
) -> StreamJob:
    """Append an alert when an agent repeats its calls or overuses one tool. State holds each thread's latest steps."""
    alerts_table = SavedTable(events.sparkSession, f"{output}/alerts")
    state_table = SavedTable(
        events.sparkSession, f"{output}/thread_tails", ["thread_id"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        state = state_table.matching(batch, _THREAD_STATE_SCHEMA)
        steps = checkpoint(
            loops.track_repeats(_union_with_state(state, "steps", batch), repeat_limits)
        )
        calls = _union_with_state(state, "calls", loops.explode_named_calls(batch))
        alerts_table.append(
            _select_new_alerts(
                steps, loops.find_frequency_alerts(calls, frequency_limits)
            ),
            batch_id,
        )
        state_table.upsert(
            _build_thread_state(
                steps, repeat_limits.window, calls, frequency_limits.reach
            ),
            batch_id,
        )

    writer = foreach_batch(loops.compute_step_signatures(events), output, process_batch)
    return StreamJob(writer, lambda: alerts_table.read_or_empty(_LOOP_ALERT_SCHEMA))


def append_budget_alerts(
    events: DataFrame, output: str, budget: Budget = Budget()
) -> StreamJob:
    """Append an alert when a run approaches or exceeds its token budget.

    State holds the maximum token usage per message. A stop alert is terminal and ends tracking, so the budget itself
    bounds the state size per run.
    """
    message_keys = [*RUN_KEYS, "message_id"]
    alerts_table = SavedTable(
        events.sparkSession,
        f"{output}/alerts",
        [*RUN_KEYS, "level"],
        bucket_by=RUN_KEYS,
    )
    state_table = SavedTable(
        events.sparkSession, f"{output}/message_usage", message_keys, bucket_by=RUN_KEYS
    )
    usage = loops.extract_step_usage(events)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def exclude_stopped_runs(steps: DataFrame) -> DataFrame:
            return null_safe_join(
                steps,
                alerts_table.matching(batch, _BUDGET_ALERT_SCHEMA).where(
                    "level = 'stop'"
                ),
                RUN_KEYS,
                "anti",
            )

        # State rows have a null seq, so they sort first and their threshold crossings are identifiable as old alerts.
        state = state_table.matching(batch, usage.drop("seq").schema)
        alerts = loops.find_budget_alerts(
            exclude_stopped_runs(union_all([state, batch])), budget
        )
        alerts_table.upsert(alerts.where("seq IS NOT NULL"), batch_id)
        active_usage = exclude_stopped_runs(
            union_all(
                [
                    null_safe_join(
                        state, batch.selectExpr(*message_keys), message_keys, "semi"
                    ),
                    batch,
                ]
            )
        )
        max_usage_aggs = aliased_columns(
            input_tokens="max(input_tokens)", output_tokens="max(output_tokens)"
        )
        state_table.upsert(
            active_usage.groupBy(*message_keys).agg(*max_usage_aggs), batch_id
        )

    return StreamJob(
        foreach_batch(usage, output, process_batch),
        lambda: alerts_table.read_or_empty(_BUDGET_ALERT_SCHEMA),
    )


def track_tool_phases(events: DataFrame, output: str) -> StreamJob:
    """Upsert each tool's phase (active, warned or blocked) per run. The output table also serves as the state."""
    phases_table = SavedTable(events.sparkSession, f"{output}/phases", RUN_TOOL_KEYS)
    schema = f"thread_id STRING, run_id STRING, tool STRING, {PROGRESS_SCHEMA}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        phases_table.upsert(
            progress.track_progress(batch, phases_table.matching(batch, schema)),
            batch_id,
        )

    writer = foreach_batch(
        progress.extract_progress_features(events), output, process_batch
    )
    return StreamJob(
        writer, lambda: phases_table.read_or_empty(schema).drop("good_results")
    )
