"""Agent step classification, tool transition counts and keyword-based tool routing."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyforge.functions import json
from tallyforge.functions.expressions import literal, aliased_columns
from tallyforge.functions.text import contains_any
from tallyforge.operators.joins import with_group_aggregates
from tallyforge.operators.sequences import (
    key_total,
    look_back,
    previous_value,
    row_number,
)
from tallyforge.plans.sharing import with_columns_once
from tallyforge.runs.messages import (
    AI,
    HUMAN,
    RUN_KEYS,
    parse_lead_messages,
    parse_messages,
    tool_calls,
)


@dataclass(frozen=True)
class Route:
    """Offer `tool` when the user's message contains a keyword; higher priorities come first."""

    tool: str
    priority: int
    keywords: Sequence[str]


ROUTES = (
    Route("db_query", 90, ["sql", "database", "数据库"]),
    Route("chart_maker", 50, ["chart", "plot"]),
    Route("ticket_desk", 50, ["ticket"]),
    Route("billing", 20, ["invoice"]),
    Route("planner", 10, ["calendar", "meeting"]),
)


def _count_todo_changes(old: str, new: str) -> str:
    """Build a SQL expression counting items added, edited or removed between two to-do lists of (content, status).

    The accumulator holds the old list with matched items set to null. A new item matches by content or, if it was
    reworded, by position.
    """
    match_index = f"""int(if(array_contains({old}.content, item.content), array_position(rest.items.content, item.content),
        rest.seen + 1)) - 1"""
    return f"""aggregate({new}, struct({old} AS items, 0 AS seen, 0 AS changes),
        (rest, item) -> transform(array({match_index}), at -> struct(
            transform(rest.items, (other, i) -> if(i = at, NULL, other)) AS items,
            rest.seen + 1 AS seen,
            rest.changes + int(NOT get(rest.items, at) <=> item) AS changes))[0],
        rest -> rest.changes + size(array_compact(rest.items)))"""


def attribute_steps(events: DataFrame) -> DataFrame:
    """Classify each step and count its to-do changes.

    `kind` is one of todo_update, subagent_dispatch, tool_batch, final_answer or thinking.
    """
    todo = f"struct({json.string('todo', '$.content')} AS content, {json.string('todo', '$.status')} AS status)"
    todo_lists = f"""CAST(transform(filter(calls, call -> {json.string("call", "$.name")} = 'write_todos'),
        call -> filter(transform({json.items("call", "$.args.todos")}, todo -> {todo}), todo -> todo.content != ''))
        AS ARRAY<ARRAY<STRUCT<content: STRING, status: STRING>>>)"""
    steps = parse_lead_messages(events, AI).selectExpr(
        "thread_id",
        "seq",
        "total_tokens",
        "size(calls) AS call_count",
        f"{json.string('get(calls, 0)', '$.name')} AS first_tool",
        "text != '' AS has_text",
        f"{todo_lists} AS lists",
    )
    change_counts = f"""zip_with(slice(array_prepend(lists, coalesce(inherited, array())), 1, size(lists)), lists,
        (old, new) -> {_count_todo_changes("old", "new")})"""
    with_todo_changes = with_columns_once(
        look_back(
            steps,
            ["thread_id"],
            ["seq"],
            inherited=previous_value("try_element_at(lists, -1)"),
        ),
        todo_changes=f"if(size(lists) = 0, 0, aggregate({change_counts}, 0, (total, changes) -> total + changes))",
    )
    kind = """CASE
        WHEN call_count = 0 THEN if(has_text, 'final_answer', 'thinking')
        WHEN call_count = 1 AND todo_changes = 1 THEN 'todo_update'
        WHEN call_count = 1 AND first_tool = 'task' THEN 'subagent_dispatch'
        ELSE 'tool_batch'
    END"""
    return with_todo_changes.selectExpr(
        "thread_id", "seq", f"{kind} AS kind", "todo_changes", "total_tokens"
    )


def transitions(events: DataFrame) -> DataFrame:
    """Count tool-to-tool transitions within runs as a weighted edge list, including '(start)' and '(end)' nodes."""
    calls = (
        tool_calls(events)
        .where("tool != ''")
        .selectExpr(*RUN_KEYS, "seq", "call_position", "tool")
    )
    numbered_calls = look_back(
        calls,
        RUN_KEYS,
        ["seq", "call_position"],
        before=previous_value("tool"),
        nth=row_number(),
        of=key_total("1"),
    )
    edges = """slice(array(struct(coalesce(before, '(start)') AS source, tool AS target),
        struct(tool AS source, '(end)' AS target)), 1, if(nth = of, 2, 1))"""
    counts = (
        numbered_calls.selectExpr(f"inline({edges})")
        .groupBy("source", "target")
        .agg(*aliased_columns(transitions="count(*)"))
    )
    return with_group_aggregates(
        counts, ["source"], outgoing="sum(transitions)"
    ).selectExpr(*counts.columns, "transitions / outgoing AS source_share")


def route_by_keywords(
    events: DataFrame, routes: Sequence[Route] = ROUTES, per_run: int = 3
) -> DataFrame:
    """Return the highest-priority routes matching each run's latest visible user message.

    Only the matches are shuffled, not the message text.
    """

    def candidate_expr(route: Route) -> str:
        has_keyword = contains_any("request", [word.lower() for word in route.keywords])
        return f"if({has_keyword}, struct({literal(route.tool)}, {route.priority:d}), NULL)"

    candidates = ", ".join(
        map(
            candidate_expr,
            sorted(routes, key=lambda route: (-route.priority, route.tool)),
        )
    )
    matched = f"array_compact(CAST(array({candidates}) AS ARRAY<STRUCT<tool: STRING, priority: INT>>))"
    return (
        with_columns_once(
            parse_messages(events, HUMAN).where("NOT hidden"),
            request="lower(text)",
            offers=f"slice({matched}, 1, {per_run:d})",
        )
        .groupBy(*RUN_KEYS)
        .agg(*aliased_columns(offers="max_by(offers, seq)"))
        .selectExpr(*RUN_KEYS, "posexplode(offers) AS (index, offer)")
        .selectExpr(*RUN_KEYS, "offer.*", "index + 1 AS position")
    )
