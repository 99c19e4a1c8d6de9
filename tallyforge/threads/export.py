"""Export conversations as cleaned chat records and extract the sources cited in responses."""

from pyspark.sql import DataFrame

from tallyforge.functions import json, urls
from tallyforge.functions.expressions import aliased_columns, is_in
from tallyforge.functions.patterns import extract, extract_all, substitute
from tallyforge.functions.text import first_non_empty, normalize_whitespace, trim
from tallyforge.operators.joins import null_safe_join
from tallyforge.operators.sequences import key_total, look_back, row_number
from tallyforge.plans.sharing import with_columns_once
from tallyforge.runs.messages import AI, parse_lead_messages, prefilter_by_keywords
from tallyforge.sources.exports import export
from tallyforge.sources.storage import next_version_path

TURNS_PER_RECORD = 200

REASONING_START = r"<think\b[^>]*>"
REASONING_END = r"</think\s*>"

CITATION = r"(?<!!)\[citation:([^\]]++)\]\((https?://(?:[^\s()]++|\([^\s()]*+\))++)\)"
GENERIC_TITLES = ["", "source", "来源"]
_FENCED_CODE = r"(?m)^```.*+(?:\n(?!```).*+)*+(?:\n```.*+)?"
_INLINE_CODE = r"`[^`]*+`"


def clean_response(text: str) -> str:
    """Strip reasoning blocks (including an unclosed one) and one enclosing code fence from a model response."""
    without_closed_blocks = substitute(
        text, f"(?s){REASONING_START}.*?{REASONING_END}", "", any_case=True
    )
    answer = trim(
        substitute(without_closed_blocks, f"(?s){REASONING_START}.*", "", any_case=True)
    )
    return trim(substitute(answer, r"^```.*\n((?s:.*))\n```.*\z", "$1"))


def extract_chat_turns(events: DataFrame) -> DataFrame:
    """Return each thread's visible turns with their chat role, `position` and the thread's `length`."""
    call_struct = f"""struct({json.string("call", "$.id")} AS id, {json.string("call", "$.name")} AS name,
        if({json.is_object("call", "$.args")}, to_json({json.field("call", "$.args")}), '{{}}') AS arguments)"""
    turns = with_columns_once(
        parse_lead_messages(events).where("NOT hidden"),
        said=f"if(role = 'ai', {clean_response('text')}, {trim('text')})",
        tool_calls=f"filter(transform(calls, call -> {call_struct}), call -> call.name IS NOT NULL)",
    )
    non_empty_turns = turns.where("said != '' OR size(tool_calls) > 0").selectExpr(
        "thread_id",
        "seq",
        "CASE role WHEN 'human' THEN 'user' WHEN 'ai' THEN 'assistant' ELSE role END AS role",
        "said AS content",
        "tool_calls",
        "if(role = 'tool', tool_call_id, NULL) AS tool_call_id",
    )
    return look_back(
        non_empty_turns,
        ["thread_id"],
        ["seq"],
        position=row_number(),
        length=key_total("1"),
    )


def build_chat_records(
    events: DataFrame, threads: DataFrame, turns_per_record: int = TURNS_PER_RECORD
) -> DataFrame:
    """Return each thread's `title` and ordered `turns`, splitting long threads into `parts` records numbered by `part`."""
    part_columns = aliased_columns(
        part=f"ceil(position / {turns_per_record:d})",
        parts=f"ceil(length / {turns_per_record:d})",
    )
    records = (
        extract_chat_turns(events)
        .groupBy("thread_id", *part_columns)
        .agg(
            *aliased_columns(
                turns="sort_array(collect_list(struct(position, role, content, tool_calls, tool_call_id)))"
            )
        )
    )
    records_with_titles = null_safe_join(
        records, threads.selectExpr("thread_id", "display_name"), ["thread_id"], "left"
    )
    return records_with_titles.selectExpr(
        "thread_id",
        f"""{first_non_empty("display_name", "'Untitled'")} AS title""",
        "part",
        "parts",
        "turns",
    )


def export_chats(
    events: DataFrame,
    threads: DataFrame,
    output: str,
    turns_per_record: int = TURNS_PER_RECORD,
) -> DataFrame:
    """Write the result of `build_chat_records` as JSON under `output` and return the turns read back from those files."""
    spark = events.sparkSession
    records = build_chat_records(events, threads, turns_per_record)
    path = next_version_path(spark, output, "chats.json")
    export(records, path)
    turns = (
        spark.read.schema(records.schema)
        .json(path)
        .selectExpr("thread_id", "title", "inline(turns)")
    )
    return turns.selectExpr(
        "thread_id",
        "position",
        "title",
        "role",
        "content",
        "tool_calls.name AS tool_names",
        "tool_call_id",
    )


def extract_cited_sources(events: DataFrame) -> DataFrame:
    """Return the URLs cited outside code in each thread's AI messages, with their citation count and first title."""
    ai_messages = with_columns_once(
        parse_lead_messages(prefilter_by_keywords(events, "]("), AI), answer="text"
    )
    text_without_code = substitute(
        substitute("answer", _FENCED_CODE, " "), _INLINE_CODE, " "
    )
    citations = ai_messages.selectExpr(
        "thread_id",
        "seq",
        f"posexplode({extract_all(text_without_code, CITATION, 0, True)}) AS (place, link)",
    )
    first_citation = f"min(struct(seq, place, {normalize_whitespace(extract('link', CITATION, 1, True))} AS title))"
    return (
        citations.groupBy(
            "thread_id", *aliased_columns(url=extract("link", CITATION, 2, True))
        )
        .agg(*aliased_columns(citations="count(*)", first=first_citation))
        .selectExpr(
            "thread_id",
            "url",
            f"{substitute(urls.host('url'), '^www[.]', '')} AS domain",
            f"if({is_in('lower(first.title)', GENERIC_TITLES)}, domain, first.title) AS title",
            "citations",
            "first.seq AS first_seq",
        )
    )
