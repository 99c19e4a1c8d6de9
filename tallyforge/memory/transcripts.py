"""Build transcripts of user messages and final agent responses for fact extraction."""

from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions import json
from tallyforge.functions.expressions import aliased_columns
from tallyforge.functions.patterns import substitute
from tallyforge.functions.text import escape_html, is_blank, trim
from tallyforge.operators.ranking import top_k
from tallyforge.operators.rules import Rule, parse_rule_pack, tag_rows
from tallyforge.operators.sequences import (
    key_total,
    look_back,
    previous_value,
    row_number,
)
from tallyforge.plans.sharing import with_columns_once
from tallyforge.runs.messages import AI, HUMAN, parse_lead_messages
from tallyforge.sources.storage import StoragePath

UPLOAD_BLOCK = r"(?s)<(uploaded_files|current_uploads)>.*?</\1>\n*"
MAX_LINE_CHARS = 1000
LINES_PER_PART = 200
SIGNALS = ("correction", "reinforcement")


def _filter_messages(events: DataFrame, output_expr: str) -> DataFrame:
    """Return `thread_id`, `seq`, `role` and `output_expr` for user messages and final agent responses.

    `output_expr` can reference the cleaned message text as `said`. Upload-only messages and their responses are
    dropped.
    """
    has_input_response = f"NOT {is_blank(json.string('body', '$.additional_kwargs.human_input_response.value'))}"
    turns = with_columns_once(
        parse_lead_messages(events, HUMAN, AI).where(
            f"if(role = 'ai', size(calls) = 0, NOT hidden OR {has_input_response})"
        ),
        raw="text",
        said=f"if(role = 'ai', raw, {trim(substitute('raw', UPLOAD_BLOCK, '', any_case=True))})",
    ).selectExpr(
        "thread_id",
        "seq",
        "role",
        f"said = '' AND NOT {is_blank('raw')} AS upload_only",
        output_expr,
    )
    flagged_turns = look_back(
        turns, ["thread_id"], ["seq"], after_upload=previous_value("upload_only")
    )
    filtered_turns = flagged_turns.where(
        "NOT upload_only AND NOT (role = 'ai' AND after_upload <=> true)"
    )
    return filtered_turns.drop("upload_only", "after_upload")


def build_transcript_lines(events: DataFrame) -> DataFrame:
    """Format filtered messages as numbered, truncated, HTML-escaped lines. `length` is the thread's message count."""
    speaker_expr = "if(role = 'ai', 'Assistant', 'User')"
    text_expr = escape_html(
        f"if(length(said) > {MAX_LINE_CHARS}, left(said, {MAX_LINE_CHARS}) || '...', said)"
    )
    messages = _filter_messages(
        events,
        f"if(role = 'ai' OR said != '', {speaker_expr} || ': ' || {text_expr}, NULL) AS line",
    )
    numbered = look_back(
        messages, ["thread_id"], ["seq"], position=row_number(), length=key_total("1")
    )
    return numbered.selectExpr(
        "thread_id", "seq", "position", f"{speaker_expr} AS role", "line", "length"
    )


def build_thread_transcripts(
    events: DataFrame, lines_per_part: int = LINES_PER_PART
) -> DataFrame:
    """Build each thread's `transcript`. Long threads are split into `parts` rows, numbered by `part`."""
    return concat_transcript_lines(build_transcript_lines(events), lines_per_part)


def concat_transcript_lines(
    lines: DataFrame, lines_per_part: int = LINES_PER_PART
) -> DataFrame:
    """Concatenate the output of `build_transcript_lines` into one `transcript` per thread and part."""
    transcript_expr = (
        r"array_join(sort_array(collect_list(struct(position, line))).line, '\n\n')"
    )
    part_columns = aliased_columns(
        part=f"ceil(position / {lines_per_part:d})",
        parts=f"ceil(length / {lines_per_part:d})",
    )
    return lines.groupBy("thread_id", *part_columns).agg(
        *aliased_columns(transcript=transcript_expr)
    )


def load_signal_rules(spark: SparkSession, rules_dir: str | None = None) -> list[Rule]:
    """The rule packs `correction.json` and `reinforcement.json`, from `rules_dir` or else the built-in ones."""

    def read_rule_pack(name: str) -> str:
        if rules_dir is None:
            return (
                files(__package__)
                .joinpath("rules", f"{name}.json")
                .read_text(encoding="utf-8")
            )
        return StoragePath(spark, f"{rules_dir}/{name}.json").read_text()

    return [
        rule for name in SIGNALS for rule in parse_rule_pack(name, read_rule_pack(name))
    ]


def detect_closing_signals(
    events: DataFrame, rules: Sequence[Rule], max_messages: int = 6
) -> DataFrame:
    """Detect user correction or reinforcement in the last `max_messages` filtered messages of each thread.

    Correction takes precedence when both are present.
    """
    messages = _filter_messages(events, "if(role = 'human', said, NULL) AS said")
    tagged_messages = tag_rows(
        top_k(messages, ["thread_id"], "seq DESC", max_messages), "said", rules, SIGNALS
    )
    return tagged_messages.groupBy("thread_id").agg(
        *aliased_columns(
            user_turns="int(count(said))",
            correction="bool_or(correction)",
            reinforcement="bool_or(reinforcement) AND NOT bool_or(correction)",
        )
    )
