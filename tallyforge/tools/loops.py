"""Detect runaway agents: repeated tool calls, excessive use of one tool, and exceeded token budgets.

The streaming jobs in `streaming.alerts` apply the same functions to each micro-batch, prepending a few rows carried
over from earlier batches.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tallyforge.functions import json
from tallyforge.functions.expressions import first_matching_label, literal, is_in
from tallyforge.operators.sequences import (
    preceding_max,
    look_back,
    previous_value,
    preceding_values,
    running_sum,
)
from tallyforge.runs.messages import AI, RUN_KEYS, call_fields, parse_lead_messages

# Arguments that identify a call. Calls to write tools are compared on all of their arguments instead.
SALIENT_ARGUMENTS = ["path", "url", "query", "command", "pattern", "glob", "cmd"]
WRITING_TOOLS = ["write_file", "str_replace"]
LINES_PER_BUCKET = 200


@dataclass(frozen=True)
class RepeatLimits:
    """Warn and stop thresholds for the number of identical steps in the last `window` steps."""

    warn: int = 3
    stop: int = 5
    window: int = 20


@dataclass(frozen=True)
class FrequencyLimits:
    """Warn and stop thresholds for one tool's count in the last `window` calls, with per-tool (warn, stop) overrides."""

    warn: int = 30
    stop: int = 50
    overrides: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    @property
    def window(self) -> int:
        return max([self.stop, *(stop for _, stop in self.overrides.values())])

    @property
    def reach(self) -> int:
        """Number of preceding calls needed to cover the window of the tool's previous call when a warning is possible."""
        return 2 * self.window - min(
            [self.warn, *(warn for warn, _ in self.overrides.values())]
        )


@dataclass(frozen=True)
class Budget:
    """Warn and stop thresholds for a run's token usage."""

    warn: int = 160_000
    stop: int = 200_000


def _canonical_call_key(call: str) -> str:
    """Build a call's comparison key using canonical JSON. Variants serialize with sorted keys and no whitespace."""
    name = json.string(call, "$.name")
    start = f"coalesce({json.integer(call, '$.args.start_line')}, 1)"
    end = f"coalesce({json.integer(call, '$.args.end_line')}, {start})"
    buckets = ", ".join(
        f"(greatest({line}, 1) - 1) div {LINES_PER_BUCKET}" for line in (start, end)
    )
    region = f"struct({json.string(call, '$.args.path')}, sort_array(array({buckets})))"
    arguments = json.members(call, "$.args")
    salient_args = f"map_filter({arguments}, (key, value) -> {is_in('key', SALIENT_ARGUMENTS)} AND NOT {json.is_null('value')})"
    key_args = f"if({is_in(name, WRITING_TOOLS)} OR size({salient_args}) = 0, {arguments}, {salient_args})"
    # A variant serializes 1.0 as 1, so pair each value with its type.
    typed_args = f"transform_values({key_args}, (key, value) -> struct(value, {json.type_name('value')}))"
    key = f"if({name} = 'read_file', to_json({region}), to_json({typed_args}))"
    return f"struct({name} AS name, coalesce({key}, '{{}}') AS key)"


def signature(calls: str) -> str:
    """Build a SQL expression for an order-independent hash of a step's tool calls."""
    return f"md5(to_json(sort_array(transform({calls}, call -> {_canonical_call_key('call')}))))"


def compute_step_signatures(events: DataFrame) -> DataFrame:
    """Return the called `tools` and the `signature` of each step that makes tool calls."""
    steps = parse_lead_messages(events, AI).where("size(calls) > 0")
    return steps.selectExpr(
        "thread_id",
        "seq",
        f"{call_fields('$.name')} AS tools",
        f"{signature('calls')} AS signature",
    )


def explode_named_calls(steps: DataFrame) -> DataFrame:
    """Explode the output of `compute_step_signatures` into one row per named call."""
    calls = steps.selectExpr(
        "thread_id", "seq", "posexplode_outer(tools) AS (index, tool)"
    ).where("tool != ''")
    return calls.selectExpr("thread_id", "seq", "index + 1 AS call_position", "tool")


def track_repeats(steps: DataFrame, limits: RepeatLimits = RepeatLimits()) -> DataFrame:
    """Add each step's `repeats` count, alert `level` and the current `warned` state of its signature.

    A signature triggers only one warning until it leaves the window. Existing non-null `warned` values are preserved.
    """
    existing_warned = "warned" if "warned" in steps.columns else "boolean(NULL)"
    columns = [column for column in steps.columns if column not in ("tools", "warned")]
    repeat_counts = look_back(
        steps.selectExpr(*columns, f"{existing_warned} AS known"),
        ["thread_id"],
        ["seq"],
        history=preceding_values("signature", limits.window),
    ).selectExpr(
        *columns,
        f"slice(history, 1, {limits.window - 1}) AS others",
        "1 + size(others) - size(array_remove(others, signature)) AS repeats",
        "array_contains(history, signature) AS stayed",
        f"coalesce(known, CASE WHEN repeats >= {limits.warn:d} THEN true WHEN NOT stayed THEN false END) AS switch",
    )
    warning_states = look_back(
        repeat_counts.drop("others"),
        ["thread_id", "signature"],
        ["seq"],
        was_warned=previous_value("switch"),
    )
    return warning_states.selectExpr(
        *columns,
        f"""CASE
            WHEN repeats >= {limits.stop:d} THEN 'stop'
            WHEN repeats >= {limits.warn:d} AND NOT (stayed AND was_warned) THEN 'warn'
        END AS level""",
        "repeats",
        "coalesce(switch, was_warned) AS warned",
    )


def find_repeat_alerts(
    steps: DataFrame, limits: RepeatLimits = RepeatLimits()
) -> DataFrame:
    """Return the steps from `compute_step_signatures` whose repeat count triggers a warning or a stop."""
    return (
        track_repeats(steps, limits)
        .where("level IS NOT NULL")
        .drop("signature", "warned")
    )


def find_frequency_alerts(
    calls: DataFrame, limits: FrequencyLimits = FrequencyLimits()
) -> DataFrame:
    """Return the calls from `explode_named_calls` that trigger a frequency alert.

    An alert fires when a tool's count in the window first reaches the warn threshold, or is at or above the stop
    threshold.
    """

    def threshold_expr(default: int, index: int) -> str:
        return first_matching_label(
            (
                (f"tool = {literal(tool)}", override[index])
                for tool, override in limits.overrides.items()
            ),
            default,
        )

    def count_expr(calls_in_window: str) -> str:
        return (
            f"(size({calls_in_window}) - size(array_remove({calls_in_window}, tool)))"
        )

    previous_count = count_expr(
        f"slice(history, int(greatest(array_position(history, tool), 1)), {limits.window})"
    )
    return (
        look_back(
            calls,
            ["thread_id"],
            ["seq", "call_position"],
            history=preceding_values("tool", limits.reach),
        )
        .selectExpr(
            "*",
            f"1 + {count_expr(f'slice(history, 1, {limits.window - 1})')} AS recent_calls",
        )
        .where(f"recent_calls >= {threshold_expr(limits.warn, 0)}")
        .selectExpr(
            *calls.columns,
            f"""CASE
                WHEN recent_calls >= {threshold_expr(limits.stop, 1)} THEN 'stop'
                WHEN {previous_count} < {threshold_expr(limits.warn, 0)} THEN 'warn'
            END AS level""",
            "recent_calls",
        )
        .where("level IS NOT NULL")
    )


def extract_step_usage(events: DataFrame) -> DataFrame:
    """Return `input_tokens` and `output_tokens`, floored at 0, for each step with a `message_id` and positive usage."""
    counters = (
        f"greatest({counter}, 0) AS {counter}"
        for counter in ("input_tokens", "output_tokens")
    )
    steps = parse_lead_messages(events, AI).where(
        "message_id != '' AND (input_tokens > 0 OR output_tokens > 0)"
    )
    return steps.selectExpr(*RUN_KEYS, "message_id", "seq", *counters)


def find_budget_alerts(usage: DataFrame, budget: Budget = Budget()) -> DataFrame:
    """Return the steps from `extract_step_usage` at which a run crosses a budget threshold.

    A step that is logged again contributes only the increase over its previous maximum.
    """
    previous_maxima = look_back(
        usage,
        [*RUN_KEYS, "message_id"],
        ["seq"],
        most_in=preceding_max("input_tokens"),
        most_out=preceding_max("output_tokens"),
    )
    token_delta = "greatest(input_tokens - coalesce(most_in, 0), 0) + greatest(output_tokens - coalesce(most_out, 0), 0)"
    cumulative_usage = look_back(
        previous_maxima.selectExpr(*RUN_KEYS, "seq", f"{token_delta} AS growth"),
        RUN_KEYS,
        ["seq"],
        used_tokens=running_sum("growth"),
    )

    def level_expr(tokens: str) -> str:
        return first_matching_label(
            [
                (f"{tokens} >= {budget.stop:d}", "stop"),
                (f"{tokens} >= {budget.warn:d}", "warn"),
            ]
        )

    alerts = cumulative_usage.where(
        f"{level_expr('used_tokens')} IS DISTINCT FROM {level_expr('used_tokens - growth')}"
    )
    return alerts.selectExpr(
        *RUN_KEYS, f"{level_expr('used_tokens')} AS level", "seq", "used_tokens"
    )
