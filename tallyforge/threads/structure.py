"""Segment conversations into turn groups and find the compaction split point of long conversations."""

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import aliased_columns
from tallyforge.functions.text import count_cjk_characters, estimate_tokens, is_blank
from tallyforge.operators.sequences import (
    look_back,
    previous_value,
    row_number,
    running_sum,
)
from tallyforge.plans.sharing import with_columns_once
from tallyforge.runs.messages import call_fields, parse_lead_messages


def group_turns(events: DataFrame) -> DataFrame:
    """Segment each conversation into human, processing, subagent, files, clarification and answer groups.

    Every message except a plain tool result has a kind and starts a new group, unless it continues a processing group.
    Tool results belong to the current group. A clarification request is also included as the last message of the
    processing, files or subagent group that issued it.
    """
    kind_expr = f"""CASE
        WHEN role = 'human' THEN 'human'
        WHEN role = 'tool' THEN if(tool = 'ask_clarification', 'clarification', 'result')
        WHEN array_contains(names, 'present_files') THEN 'files'
        WHEN array_contains(names, 'task') THEN 'subagent'
        WHEN size(names) > 0 THEN 'processing'
        WHEN NOT {is_blank("text")} THEN 'answer'
    END"""
    classified = with_columns_once(
        parse_lead_messages(events).where("NOT hidden"),
        names=call_fields("$.name"),
        kind=kind_expr,
    )
    messages = classified.where("kind IS NOT NULL").selectExpr(
        "thread_id", "seq", "nullif(kind, 'result') AS kind"
    )
    with_boundaries = look_back(
        messages,
        ["thread_id"],
        ["seq"],
        place=row_number(),
        last_kind=previous_value("kind"),
    ).selectExpr(
        *messages.columns,
        "if(place > 1, coalesce(last_kind, 'processing'), NULL) AS open_kind",
        "place = 1 OR coalesce(kind != 'processing' OR open_kind != kind, false) AS opens",
    )
    numbered = look_back(
        with_boundaries, ["thread_id"], ["seq"], own_group=running_sum("int(opens)")
    )
    ends_previous_group = (
        "kind = 'clarification' AND open_kind IN ('processing', 'files', 'subagent')"
    )
    group_members = numbered.selectExpr(
        "*",
        f"explode(sequence(own_group - if({ends_previous_group}, 1, 0), own_group)) AS group_number",
    )
    return group_members.groupBy("thread_id", "group_number").agg(
        *aliased_columns(
            kind="min_by(coalesce(kind, 'processing'), seq)",
            first_seq="min(seq)",
            last_seq="max(seq)",
            message_count="count(*)",
        )
    )


def split_for_compaction(
    events: DataFrame,
    min_messages: int = 50,
    min_tokens: int = 32_000,
    keep_last: int = 20,
) -> DataFrame:
    """Return the tail to keep and the number of messages to summarize for each thread that reaches either threshold.

    The tail is the last `keep_last` messages, extended backwards until it does not start with a tool result.
    """
    message_sizes = with_columns_once(
        parse_lead_messages(events), said="text"
    ).selectExpr(
        "thread_id",
        "seq",
        "role",
        "length(said) AS characters",
        f"{count_cjk_characters('said')} AS dense",
    )
    tails = look_back(
        message_sizes,
        ["thread_id"],
        ["-seq"],
        length=row_number(),
        tokens=running_sum(estimate_tokens("characters", "dense")),
    )
    tail_struct = "struct(length, tokens, seq)"
    return (
        tails.groupBy("thread_id")
        .agg(
            *aliased_columns(
                whole=f"max({tail_struct})",
                kept=f"coalesce(min({tail_struct}) FILTER (WHERE length >= {keep_last:d} AND role != 'tool'), max({tail_struct}))",
            )
        )
        .where(f"whole.length >= {min_messages:d} OR whole.tokens >= {min_tokens:d}")
        .selectExpr(
            "thread_id",
            "whole.length AS message_count",
            "whole.tokens",
            "kept.seq AS first_kept_seq",
            "kept.length AS keep_count",
            "kept.tokens AS keep_tokens",
            "whole.length - kept.length AS summarize_count",
        )
    )
