"""Token accounting from the raw event log, in which a model call may be logged more than once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import aliased_columns
from tallyforge.functions.text import trim
from tallyforge.functions.values import to_local_time
from tallyforge.operators.reshape import union_all
from tallyforge.plans.actions import run_concurrently
from tallyforge.plans.lineage import checkpoint
from tallyforge.plans.sharing import with_columns_once
from tallyforge.runs.messages import (
    AI,
    COUNTERS,
    EVENT_TYPES,
    HUMAN,
    RUN_KEYS,
    TOOL,
    parse_messages,
)
from tallyforge.runs.pricing import PRICES, Price, clamp_cached, token_cost
from tallyforge.sources.saved import SavedTable, save

EXCERPT_CHARS = 2000

# Deduplication key for AI messages; those without an id are keyed by seq. Human messages all share one key.
CALL_KEY = {
    "call_id": "if(role = 'ai', message_id, NULL)",
    "lone_seq": "if(role = 'ai' AND message_id IS NULL, seq, NULL)",
}

_TOTAL = "if(total_tokens = 0, input_tokens + output_tokens, total_tokens)"

# Usage struct of an AI message, or null if it reports none. seq comes first, so min() picks the earliest duplicate.
USAGE = f"""if(role = 'ai' AND {_TOTAL} > 0,
    struct(seq, model, caller_kind, input_tokens, output_tokens, {_TOTAL} AS total_tokens,
        {clamp_cached("cache_read_tokens", "input_tokens")} AS cache_read_tokens),
    NULL)"""

# Run counter -> SQL expression for the amount each deduplicated `call` contributes.
RUN_COUNTERS = {
    "llm_calls": "nvl2(call, 1, NULL)",
    **{counter: f"call.{counter}" for counter in COUNTERS},
    "lead_tokens": "if(call.caller_kind = 'lead_agent', call.total_tokens, 0)",
    "subagent_tokens": "if(call.caller_kind = 'subagent', call.total_tokens, 0)",
    "middleware_tokens": "if(call.caller_kind = 'middleware', call.total_tokens, 0)",
}
RUN_TOTALS = {
    counter: f"coalesce(sum({expression}), 0)"
    for counter, expression in RUN_COUNTERS.items()
}

_REPORT_COUNTERS = [
    "input_tokens",
    "output_tokens",
    "cache_read_tokens",
    "total_tokens",
]


def deduplicate_calls(events: DataFrame, **aggregates: str) -> DataFrame:
    """Deduplicate model calls within each run, keeping the earliest USAGE as `call`. Supports streaming input."""
    calls = with_columns_once(parse_messages(events, AI), usage=USAGE).where(
        "usage IS NOT NULL"
    )
    return calls.groupBy(*RUN_KEYS, *aliased_columns(**CALL_KEY)).agg(
        *aliased_columns(call="min(usage)", **aggregates)
    )


def roll_up_runs(events: DataFrame) -> DataFrame:
    """Aggregate events per run: tokens by caller and model, message count, and first human and last AI excerpts."""
    text_expr = f"CASE WHEN role = 'human' THEN text WHEN caller = 'lead_agent' THEN {trim('text')} END"
    messages_with_excerpts = with_columns_once(
        parse_messages(events, HUMAN, AI), excerpt=f"left({text_expr}, {EXCERPT_CHARS})"
    )
    messages = messages_with_excerpts.groupBy(
        *RUN_KEYS, *aliased_columns(**CALL_KEY)
    ).agg(
        *aliased_columns(
            call=f"min({USAGE})",
            messages="greatest(count_if(role = 'human'), 1)",
            asked="min(struct(seq, excerpt)) FILTER (WHERE role = 'human' AND excerpt != '')",
            answered="max(struct(seq, excerpt)) FILTER (WHERE role = 'ai' AND excerpt != '')",
        )
    )
    # Count tool results without parsing them: they make up most of the log's bytes and only the count is needed.
    tool_result_counts = events.groupBy(*RUN_KEYS).agg(
        *aliased_columns(messages=f"count_if(event_type = '{EVENT_TYPES[TOOL]}')")
    )
    message_aggregates = {
        "messages": "sum(messages)",
        "asked": "min(asked)",
        "answered": "max(answered)",
    }
    model_totals = messages.groupBy(
        *RUN_KEYS, *aliased_columns(model="call.model")
    ).agg(*aliased_columns(**RUN_TOTALS, **message_aggregates))
    models_expr = "sort_array(collect_list(struct(model, total_tokens)) FILTER (WHERE model IS NOT NULL))"
    sum_exprs = {counter: f"coalesce(sum({counter}), 0)" for counter in RUN_COUNTERS}
    return (
        union_all([model_totals, tool_result_counts])
        .groupBy(*RUN_KEYS)
        .agg(*aliased_columns(models=models_expr, **sum_exprs, **message_aggregates))
        .selectExpr(
            *RUN_KEYS,
            *RUN_COUNTERS,
            "models.model AS models",
            "models.total_tokens AS model_tokens",
            "messages AS message_count",
            "asked.excerpt AS first_human_message",
            "answered.excerpt AS last_ai_message",
        )
    )


def save_rollups(events: DataFrame, output: str) -> DataFrame:
    """Upsert run rollups and return the table. `events` must contain all events of the runs it covers."""
    return SavedTable(events.sparkSession, f"{output}/run_rollups", RUN_KEYS).upsert(
        roll_up_runs(events)
    )


def _build_usage_ledger(events: DataFrame) -> DataFrame:
    """Build the report's input: one row per deduplicated `call` and one for each run's first event (`opening`)."""
    first_event_expr = (
        f"min(struct(seq, user_id, date({to_local_time('created_at')}) AS usage_date))"
    )
    return union_all(
        [
            deduplicate_calls(events),
            events.groupBy(*RUN_KEYS).agg(*aliased_columns(opening=first_event_expr)),
        ]
    )


def _aggregate_run_usage(ledger: DataFrame) -> DataFrame:
    sum_exprs = {counter: f"sum(call.{counter})" for counter in _REPORT_COUNTERS}
    models_expr = f"collect_list(struct(model, llm_calls, {', '.join(_REPORT_COUNTERS)})) FILTER (WHERE llm_calls > 0)"
    return (
        ledger.groupBy(*RUN_KEYS, *aliased_columns(model="lower(call.model)"))
        .agg(
            *aliased_columns(
                llm_calls="count(call)", opening="min(opening)", **sum_exprs
            )
        )
        .groupBy(*RUN_KEYS)
        .agg(
            *aliased_columns(
                user_id="min(opening).user_id",
                usage_date="min(opening).usage_date",
                models=models_expr,
            )
        )
    )


def refresh_usage_report(
    events: DataFrame, output: str, prices: Sequence[Price] = PRICES
) -> DataFrame:
    """Merge a batch of events into the per-run usage table and the report under `output`, and return the report.

    Calls and each run's first event are deduplicated by lowest seq and saved, and the affected runs are re-aggregated
    from those rows. Batches can therefore split a run, overlap, arrive in any order, or be replayed after an
    interruption.
    """
    spark = events.sparkSession
    ledger_keys = [*RUN_KEYS, *CALL_KEY]
    ledger_table, ledger = SavedTable(
        spark, f"{output}/ledger", ledger_keys, bucket_by=RUN_KEYS
    ), checkpoint(_build_usage_ledger(events))
    if ledger_table.exists():
        combined_ledger = ledger_table.matching(ledger, ledger.schema).union(ledger)
        ledger = checkpoint(
            combined_ledger.groupBy(*ledger_keys).agg(
                *aliased_columns(call="min(call)", opening="min(opening)")
            )
        )
    run_usage, _ = run_concurrently(
        spark,
        lambda: SavedTable(spark, f"{output}/run_usage", RUN_KEYS).upsert(
            _aggregate_run_usage(ledger)
        ),
        lambda: ledger_table.upsert(ledger),
    )
    cost_expr = token_cost(
        prices, "model", "input_tokens", "output_tokens", "cache_read_tokens"
    )
    report = (
        run_usage.selectExpr("user_id", "usage_date", "inline(models)")
        .groupBy("user_id", "usage_date", "model")
        .agg(
            *aliased_columns(
                runs="count(*)",
                **{
                    counter: f"sum({counter})"
                    for counter in ["llm_calls", *_REPORT_COUNTERS]
                },
            )
        )
        .selectExpr("*", f"{cost_expr} AS cost")
    )
    return save(report, f"{output}/usage_report")
