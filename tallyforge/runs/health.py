"""Health report comparing agents and models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import aliased_columns
from tallyforge.operators.reshape import union_all
from tallyforge.plans.sharing import shuffle_once
from tallyforge.runs.feedback import get_latest_ratings
from tallyforge.runs.messages import AI, RUN_KEYS, TOOL, parse_messages
from tallyforge.runs.pricing import PRICES, Price, with_costs
from tallyforge.runs.reports import IS_FAILED
from tallyforge.tools.loops import find_repeat_alerts, signature
from tallyforge.tools.outcomes import with_outcomes


def agent_health(
    runs: DataFrame,
    events: DataFrame,
    feedback_log: DataFrame,
    prices: Sequence[Price] = PRICES,
) -> DataFrame:
    """Aggregate failures, cost, tool errors, loops and ratings per agent and model.

    The event log is scanned once. Signals are aggregated to one row per run before the join to avoid double counting.
    """
    is_tool_call_step = "caller = 'lead_agent' AND size(calls) > 0"
    messages = with_outcomes(parse_messages(events, AI, TOOL)).where(
        f"role = 'tool' OR {is_tool_call_step}"
    )
    tool_activity = shuffle_once(
        messages.selectExpr(
            *RUN_KEYS,
            "seq",
            "outcome",
            f"if(role = 'ai', {signature('calls')}, NULL) AS signature",
        )
    )
    signals = union_all(
        [
            tool_activity.selectExpr(*RUN_KEYS, "outcome"),
            find_repeat_alerts(tool_activity.where("signature IS NOT NULL")).selectExpr(
                *RUN_KEYS, "level"
            ),
            get_latest_ratings(feedback_log).selectExpr(*RUN_KEYS, "rating"),
        ]
    )
    metrics = {
        "tool_results": "count(outcome)",
        "tool_errors": "count_if(outcome = 'error')",
        "looping_runs": "least(count(level), 1)",
        "positive": "count_if(rating = 1)",
        "negative": "count_if(rating = -1)",
    }
    priced_runs = with_costs(runs, prices).selectExpr(
        *RUN_KEYS, "assistant_id", "lower(model_name) AS model_name", "status", "cost"
    )
    sum_exprs = {metric: f"coalesce(sum({metric}), 0)" for metric in ["cost", *metrics]}
    return (
        priced_runs.join(
            signals.groupBy(*RUN_KEYS).agg(*aliased_columns(**metrics)),
            RUN_KEYS,
            "left",
        )
        .groupBy("assistant_id", "model_name")
        .agg(
            *aliased_columns(
                runs="count(*)", failed_runs=f"count_if({IS_FAILED})", **sum_exprs
            )
        )
    )
