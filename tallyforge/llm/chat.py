"""Format conversations for training with any chat template, treated as a black box.

The template is called but never inspected. Each turn's span is found by diffing the output with and without that turn.
Re-rendering with two different placeholders for the turn's text locates the text, and therefore the loss mask, within
that span. A template rewrites history if the previous output is not a prefix of the next one.
"""

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyforge.operators.folds import fold_in_order
from tallyforge.operators.sequences import look_back, preceding_values, row_number

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

_PART_SCHEMA = """first_turn BIGINT, text STRING, rewrites_history BOOLEAN,
    turns ARRAY<STRUCT<role: STRING, start: INT, stop: INT, text_start: INT, text_stop: INT, loss: BOOLEAN>>"""

_CONTROL = re.compile(r"\\|#(?=##)|<(?=/turn>)")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_MARKED_TURN = re.compile(r"### ((?:[^\\:]|\\.)*+): (.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    """Escape turn delimiters by doubling backslashes and inserting one inside every `###` and `</turn>`."""
    return (
        _CONTROL.sub(r"\g<0>\\", text)
        if "\\" in text or "#" in text or "<" in text
        else text
    )


def unescape(text: str) -> str:
    """Reverse the escaping applied by `escape`."""
    return _ESCAPED.sub(r"\1", text)


def marked_turns(turns: Sequence[Turn]) -> str:
    """Render each turn as `### role: text</turn>` followed by a newline. This is the default template."""
    return "".join(
        [
            f"### {escape(role).replace(':', r'\:')}: {escape(text)}</turn>\n"
            for role, text in turns
        ]
    )


def parse_marked_turns(formatted: str) -> list[Turn]:
    """Parse the output of `marked_turns` back into (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _MARKED_TURN.findall(formatted)
    ]


def _common_prefix_length(first: str, second: str, start: int = 0) -> int:
    """Return the length of the common prefix, searching from `start` if the strings match up to that offset."""
    start = start if first[:start] == second[:start] and start <= len(first) else 0
    lengths = range(start + 1, min(len(first), len(second)) + 1)
    return start + bisect_left(
        lengths, True, key=lambda length: first[start:length] != second[start:length]
    )


def _text_span(
    template: Template, turns: Sequence[Turn], index: int, rendered: str, start: int
) -> tuple[int, int]:
    """Locate a turn's text in `rendered` by substituting placeholders and excluding the common prefix and suffix."""
    variant_a, variant_b = (
        template([*turns[:index], (turns[index][0], placeholder), *turns[index + 1 :]])
        for placeholder in "ab"
    )
    text_start = min(
        _common_prefix_length(variant_a, variant_b, start),
        _common_prefix_length(variant_a, rendered, start),
    )
    variant_a, variant_b, reversed_tail = (
        text[text_start:][::-1] for text in (variant_a, variant_b, rendered)
    )
    return text_start, len(rendered) - min(
        _common_prefix_length(variant_a, variant_b),
        _common_prefix_length(variant_a, reversed_tail),
    )


def locate_turns(
    template: Template, turns: Sequence[Turn], context: Sequence[Turn] = ()
) -> tuple[str, bool, list]:
    """Render `turns` after `context` and return their text, whether history was rewritten, and per-turn offsets.

    The four offsets are the start and stop of the turn and of its text. If history is rewritten, incremental diffs no
    longer apply, so each turn's text is located in the final output and its span is also used as the turn's span.
    """
    all_turns = [*context, *turns]
    context_text = rendered = template(context) if context else ""
    spans = []
    for index in range(len(context), len(all_turns)):
        previous, rendered = rendered, template(all_turns[: index + 1])
        if not rendered.startswith(previous):
            break
        text_span = _text_span(
            template, all_turns[: index + 1], index, rendered, len(previous)
        )
        spans.append((len(previous), len(rendered), *text_span))
    rewrites_history = len(spans) < len(turns)
    if rewrites_history:
        rendered = template(all_turns)
        spans = [
            2 * _text_span(template, all_turns, i, rendered, 0)
            for i in range(len(context), len(all_turns))
        ]
    prefix_length = min(_common_prefix_length(context_text, rendered), spans[0][0])
    return (
        rendered[prefix_length:],
        rewrites_history,
        [tuple(max(offset - prefix_length, 0) for offset in span) for span in spans],
    )


def format_conversations(
    turns: DataFrame,
    template: Template = marked_turns,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = 128,
    local_templates: Collection[Template] = (marked_turns,),
) -> DataFrame:
    """Apply a chat template to conversations stored as (`conv_id`, `turn`, `role`, `text`) rows.

    Returns `conv_id`, `first_turn` (1-based), `text`, `rewrites_history` and `turns`. Each element of `turns` has its
    `role`, the code point ranges [`start`, `stop`) and [`text_start`, `text_stop`), and `loss`, which is true if the
    text contributes to the training loss.

    Each conversation is split into parts, with one row per `part_turns` turn numbers and at most that many turns per
    row. Concatenating the parts in `first_turn` order gives the full rendered conversation. If the template rewrites
    history, there are no turn boundaries to split on, so the conversation is returned as a single row.

    `local_templates` lists templates known to preserve history and look back at most two turns, which cannot be
    verified by calling them. Each of their parts is rendered with the two preceding turns as context, so a long
    conversation is distributed across tasks at linear cost. Any other template receives the full history for every
    turn, so each conversation is rendered in a single task at a cost quadratic in its number of turns.

    Rows are ordered by turn (nulls last), then by role and text, and are not deduplicated. A null role or text is
    treated as empty, rows with a null `conv_id` form one conversation, and other columns are ignored.
    """
    schema = StructType(
        [turns.schema["conv_id"], *StructType.fromDDL(_PART_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    is_local = template in local_templates

    def to_turns(rows: Iterable[dict]) -> list[Turn]:
        return [(row["role"], row["text"]) for row in rows]

    def split_into_parts(rows: Iterable[dict]) -> Iterator[Sequence[dict]]:
        return (
            part
            for _, block in groupby(rows, lambda row: row["block"])
            for part in batched(block, part_turns)
        )

    def build_row(
        part: Sequence[dict], text: str, rewrites_history: bool, spans: list
    ) -> dict:
        turn_structs = [
            (row["role"], *span, row["role"] in loss_roles)
            for row, span in zip(part, spans)
        ]
        return dict(
            zip(
                arrow_schema.names,
                (
                    part[0]["conv_id"],
                    part[0]["position"],
                    text,
                    rewrites_history,
                    turn_structs,
                ),
            )
        )

    def render_with_local_context(rows: Iterable[dict]) -> Iterator[dict]:
        for part in split_into_parts(rows):
            yield build_row(
                part,
                *locate_turns(
                    template, to_turns(part), to_turns(reversed(part[0]["context"]))
                ),
            )

    def render_with_full_history(rows: Iterable[dict]) -> Iterator[dict]:
        numbered_rows = [
            row | {"position": position} for position, row in enumerate(rows, 1)
        ]
        text, rewrites_history, spans = locate_turns(template, to_turns(numbered_rows))
        if rewrites_history:
            yield build_row(numbered_rows, text, True, spans)
            return
        for part in split_into_parts(numbered_rows):
            part_spans = spans[part[0]["position"] - 1 : part[-1]["position"]]
            start, stop = part_spans[0][0], part_spans[-1][1]
            yield build_row(
                part,
                text[start:stop],
                False,
                [[max(offset - start, 0) for offset in span] for span in part_spans],
            )

    def render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        render = render_with_local_context if is_local else render_with_full_history
        parts = (
            part
            for _, conv_rows in groupby(rows, lambda row: row["conv_id"])
            for part in render(conv_rows)
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), arrow_schema)
            for chunk in batched(parts, 256)
        )

    cleaned = turns.selectExpr(
        "conv_id",
        "coalesce(bigint(turn), 9223372036854775807L) AS turn",
        "coalesce(make_valid_utf8(role), '') AS role",
        "coalesce(make_valid_utf8(text), '') AS text",
    ).selectExpr("*", f"turn DIV {part_turns:d} AS block")
    if not is_local:
        partitioned = cleaned.repartition("conv_id").sortWithinPartitions(
            "conv_id", "turn", "role", "text"
        )
        return partitioned.mapInArrow(render_parts, schema)
    measures = {
        "position": row_number(),
        "context": preceding_values("struct(role, text)", 2),
    }
    with_context = look_back(
        cleaned, ["conv_id"], ["turn", "role", "text"], block="block", **measures
    )
    return with_context.sortWithinPartitions("conv_id", "position").mapInArrow(
        render_parts, schema
    )


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Parse the default template's output and compute checksums for validating it against the source conversations.

    Returns `conv_id`, `n_turns`, `turns_sha256` (of each role and text, each followed by a line feed), `loss_chars` and
    `loss_sha256` (of the unescaped text under the loss mask), `formatted_chars`, `n_parts` and `rewrites_history`.
    SHA-256 is sequential, so each conversation's parts are streamed in order through a single task.
    """

    def compute_digest(parts: Iterator) -> Iterator[tuple]:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = n_parts = 0
        rewrites_history = False
        for part in parts:
            turns = parse_marked_turns(part.text)
            loss_text = "".join(
                unescape(part.text[t["text_start"] : t["text_stop"]])
                for t in part.turns
                if t["loss"]
            )
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns = n_turns + len(turns)
            loss_chars = loss_chars + len(loss_text)
            n_parts = n_parts + 1
            formatted_chars = formatted_chars + len(part.text)
            rewrites_history |= part.rewrites_history
        yield n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, n_parts, rewrites_history

    schema = """n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, formatted_chars BIGINT,
        n_parts BIGINT, rewrites_history BOOLEAN"""
    return fold_in_order(formatted, ["conv_id"], ["first_turn"], compute_digest, schema)
