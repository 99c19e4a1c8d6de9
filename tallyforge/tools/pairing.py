"""Match tool results to the calls that produced them.

Providers reuse ids such as "call_0" throughout a thread, so a join on the id would fan out. Calls and results are
partitioned by id and matched in sequence order instead.
"""

from pyspark.sql import DataFrame

from tallyforge.functions import json
from tallyforge.functions.expressions import (
    first_matching_label,
    aliased_columns,
    is_in,
)
from tallyforge.functions.text import first_non_empty
from tallyforge.operators.reshape import union_all
from tallyforge.operators.sequences import (
    look_back,
    previous_value,
    row_number,
    running_sum,
)
from tallyforge.plans.sharing import with_columns_once
from tallyforge.runs.messages import (
    AI,
    COUNTERS,
    HUMAN,
    RUN_KEYS,
    TERMINAL_STATUSES,
    TOOL,
    call_fields,
    parse_lead_messages,
    prefilter_by_keywords,
    parse_message_metadata,
    parse_messages,
)

DESCRIPTION_CHARS = 200
BRIEF_CHARS = 2000
BRIEF_HEAD = 1333
BRIEF_TAIL = 662

_CALL_KEYS = ["thread_id", "call_id"]


def _extract_calls_and_results(events: DataFrame) -> DataFrame:
    """Return one row per lead agent call or tool result (`is_result`) that has a `call_id`, using a single scan."""
    messages = parse_messages(events, AI, TOOL).where(
        "role = 'tool' OR caller = 'lead_agent'"
    )
    rows = messages.selectExpr(
        "*", "role = 'tool' AS is_result", "posexplode_outer(calls) AS (index, call)"
    )
    return with_columns_once(
        rows, call_id=f"if(is_result, tool_call_id, {json.string('call', '$.id')})"
    ).where("call_id != ''")


def pair_calls(events: DataFrame) -> DataFrame:
    """Pair the nth call for each id with the nth result, or with a synthetic error if there is none."""
    calls_and_results = _extract_calls_and_results(events).selectExpr(
        *_CALL_KEYS,
        "is_result",
        "seq",
        "index",
        f"{json.string('call', '$.name')} AS tool",
        "status",
    )
    return (
        look_back(
            calls_and_results,
            [*_CALL_KEYS, "is_result"],
            ["seq", "index"],
            nth=row_number(),
        )
        .groupBy(*_CALL_KEYS, "nth")
        .agg(
            *aliased_columns(
                call="max(struct(seq, index, tool)) FILTER (WHERE NOT is_result)",
                result="max(struct(seq, status)) FILTER (WHERE is_result)",
            )
        )
        .where("call IS NOT NULL")
        .selectExpr(
            "thread_id",
            "call.seq AS call_seq",
            "call.index + 1 AS call_position",
            "call_id",
            "call.tool",
            "result.seq AS result_seq",
            "nvl2(result, result.status, 'error') AS status",
            "result IS NULL AS synthetic",
        )
    )


def repair_message_order(events: DataFrame) -> DataFrame:
    """Reorder each conversation so every step is directly followed by its tool results, as model providers require.

    `seq` refers to the logged message and is null for a synthetic result. Results with no matching call are dropped.
    """
    turns = parse_message_metadata(events, HUMAN, AI).where("caller = 'lead_agent'")
    messages = union_all(
        [
            turns.selectExpr(
                "thread_id",
                "seq AS turn_seq",
                "0 AS call_position",
                "role",
                "seq",
                "false AS synthetic",
            ),
            pair_calls(events).selectExpr(
                "thread_id",
                "call_seq AS turn_seq",
                "call_position",
                "'tool' AS role",
                "result_seq AS seq",
                "synthetic",
                "call_id",
            ),
        ]
    )
    ordered = look_back(
        messages, ["thread_id"], ["turn_seq", "call_position"], position=row_number()
    )
    return ordered.selectExpr(
        "thread_id", "position", "role", "seq", "call_id", "synthetic"
    )


def delegations(events: DataFrame) -> DataFrame:
    """Return each delegated task with its latest reported outcome.

    Long results are truncated to a head and a tail. The hash is computed before truncation.
    """

    def get_argument(name: str) -> str:
        return json.string("call", f"$.args.{name}")

    def get_subagent_field(name: str) -> str:
        return json.string("body", f"$.additional_kwargs.subagent_{name}")

    rows = _extract_calls_and_results(
        prefilter_by_keywords(events, "task", "subagent_status")
    ).where(
        f"if(is_result, {is_in(get_subagent_field('status'), TERMINAL_STATUSES)}, {json.string('call', '$.name')} = 'task')"
    )
    description = f"coalesce({first_non_empty(get_argument('description'), get_argument('prompt'))}, '')"
    task = f"""struct(seq, index, coalesce({get_argument("subagent_type")}, '') AS subagent_type,
        left({description}, {DESCRIPTION_CHARS}) AS description)"""
    truncated_report = (
        rf"left(report, {BRIEF_HEAD}) || '\n...\n' || right(report, {BRIEF_TAIL})"
    )
    outcome = f"""struct(seq, {get_subagent_field("status")} AS status, sha2(report, 256) AS sha256,
        if(length(report) > {BRIEF_CHARS}, {truncated_report}, report) AS brief)"""
    return (
        with_columns_once(
            rows,
            report=first_non_empty(
                get_subagent_field("result_brief"), get_subagent_field("error")
            ),
        )
        .selectExpr(
            *_CALL_KEYS,
            f"if(is_result, NULL, {task}) AS task",
            f"if(is_result, {outcome}, NULL) AS outcome",
        )
        .groupBy(*_CALL_KEYS)
        .agg(*aliased_columns(task="max(task)", outcome="max(outcome)"))
        .where("task IS NOT NULL")
        .selectExpr(
            *_CALL_KEYS,
            "task.subagent_type",
            "task.description",
            "coalesce(outcome.status, 'in_progress') AS status",
            "outcome.brief AS result_brief",
            "outcome.sha256 AS result_sha256",
        )
    )


def attribute_subtask_usage(events: DataFrame) -> DataFrame:
    """Attribute each subtask's token usage to the latest preceding step with the same call id (an as-of join)."""
    usage_path = "$.additional_kwargs.subagent_token_usage"
    counters = (
        f"if(is_result, coalesce({json.integer('body', f'{usage_path}.{c}')}, 0), {c}) AS {c}"
        for c in COUNTERS
    )
    calls_and_results = (
        _extract_calls_and_results(
            prefilter_by_keywords(events, "tool_calls", "subagent_token_usage")
        )
        .where(f"NOT is_result OR {json.is_object('body', usage_path)}")
        .selectExpr(*_CALL_KEYS, "seq", "is_result", *counters)
    )
    calling_step = previous_value(
        f"if(is_result, NULL, struct(seq, {', '.join(COUNTERS)}))"
    )
    return (
        look_back(
            calls_and_results, _CALL_KEYS, ["seq", "NOT is_result"], step=calling_step
        )
        .where("is_result AND step IS NOT NULL")
        .groupBy("thread_id", *aliased_columns(seq="step.seq"))
        .agg(
            *aliased_columns(
                subtask_results="count(*)",
                subtask_tokens="sum(total_tokens)",
                **{c: f"max(step.{c}) + sum({c})" for c in COUNTERS},
            )
        )
    )


def audit_task_quota(
    events: DataFrame, per_step: int = 3, per_run: int = 6
) -> DataFrame:
    """Check each `task` call against the quotas and label it admitted, step_limit or run_limit."""
    positions = f"array_compact(transform({call_fields('$.name')}, (name, i) -> if(name = 'task', i + 1, NULL)))"
    steps = parse_lead_messages(prefilter_by_keywords(events, "task"), AI)
    calls = steps.selectExpr(
        *RUN_KEYS, "seq", f"posexplode({positions}) AS (in_step, call_position)"
    )
    within_step_limit = f"in_step < {per_step:d}"
    running_counts = look_back(
        calls,
        RUN_KEYS,
        ["seq", "in_step"],
        in_run=running_sum(f"int({within_step_limit})"),
    )
    verdict = first_matching_label(
        [
            (f"NOT {within_step_limit}", "step_limit"),
            (f"in_run > {per_run:d}", "run_limit"),
        ],
        "admitted",
    )
    return running_counts.selectExpr(
        "thread_id", "seq", "call_position", "run_id", f"{verdict} AS verdict"
    )
