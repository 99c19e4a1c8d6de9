"""Exact round-trip tests for chat formatting. All turns are synthetic."""

import hashlib
import re
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyforge.llm import chat
from tests.llm.corpora import read_test_rows
from tests.support.compare import assert_same_rows

ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*"\\#<: \nab🙂", "###", "</turn>", "### user: ", "</turn>\n"])
).map("".join)


def make_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )
    return df.selectExpr("*", "1 AS position", "2 AS block", "3 AS context")


def compute_expected_digests(rows):
    sorted_rows = sorted(
        rows, key=lambda r: (str(r[0]), r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    )
    for conv_id, group in groupby(sorted_rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in group]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_digest, len(loss_text), loss_digest, len(
            chat.marked_turns(turns)
        )


def with_preamble(turns):
    assert turns[0][0] == "user"
    return "<s>" + "".join(
        f"[INST] {text} [/INST]" if role == "user" else f"{text}</s>"
        for role, text in turns
    )


def forgets_reasoning(turns):
    visible_turns = [
        (role, re.sub("<think>.*</think>", "", text)) for role, text in turns[:-1]
    ] + list(turns[-1:])
    return "".join(f"<{role}>{text}</{role}>" for role, text in visible_turns)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), min_size=1, max_size=5))
def test_spans_and_escapes_are_exact(turns):
    text, rewrites_history, spans = chat.locate_turns(chat.marked_turns, turns)
    assert chat.parse_marked_turns(text) == turns and not rewrites_history
    assert text.count("###") == text.count("</turn>") == len(turns)
    assert [text[start:stop] for start, stop, *_ in spans] == [
        chat.marked_turns([turn]) for turn in turns
    ]
    assert [chat.unescape(text[start:stop]) for *_, start, stop in spans] == [
        turn[1] for turn in turns
    ]


def test_detects_history_rewriting_and_returns_correct_spans():
    turns = [
        ("user", "a"),
        ("assistant", "<think>hm</think>one"),
        ("user", "b"),
        ("assistant", "<think>x</think>two"),
    ]
    assert not chat.locate_turns(forgets_reasoning, turns[:2])[1]
    text, rewrites_history, spans = chat.locate_turns(forgets_reasoning, turns)
    assert rewrites_history and text == forgets_reasoning(turns)
    assert [text[start:stop] for *_, start, stop in spans] == [
        "a",
        "one",
        "b",
        "<think>x</think>two",
    ]


@pytest.mark.parametrize("empty", [False, True])
def test_formatted_conversations_round_trip(spark, empty):
    rows = [tuple(row.values()) for row in read_test_rows("conversations", "sf0.001")]
    rows += [
        (-1, turn - 9, ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(700)
    ]
    rows += [
        (-2, None, "assistant", "last"),
        (-2, 0, None, None),
        (-2, 1, "user", "b"),
        (-2, 1, "user", "a"),
    ] * 2
    rows += [
        (None, 0, "assistant", "\\### x: </turn>" * 30_000),
        (-3, 5, "assistant", ""),
    ]
    rows = [] if empty else rows
    result_df = chat.digest_conversations(
        chat.format_conversations(make_turns_df(spark, rows))
    )
    assert_same_rows(
        result_df.drop("n_parts", "rewrites_history"), compute_expected_digests(rows)
    )


def test_long_conversation_parts_concatenate_to_full_rendering(spark):
    turns = [(("user", "assistant")[turn % 2], f"turn {turn}") for turn in range(30)]
    turns_df = make_turns_df(
        spark, [(1, index, *turn) for index, turn in enumerate(turns)]
    )
    parts = (
        chat.format_conversations(turns_df, with_preamble, part_turns=8)
        .orderBy("first_turn")
        .collect()
    )
    assert [part.first_turn for part in parts] == [1, 9, 17, 25]
    assert "".join(part.text for part in parts) == with_preamble(turns)
    loss_texts = [
        part.text[turn.text_start : turn.text_stop]
        for part in parts
        for turn in part.turns
        if turn.loss
    ]
    assert loss_texts == [text for _, text in turns[1::2]]


@pytest.mark.parametrize(
    ("count", "step"), [(132, 1), (6, 128)], ids=["long", "sparse"]
)
def test_history_is_rewritten_across_the_whole_conversation(spark, count, step):
    turns = [
        ("assistant", f"<think>hm</think>reply {n}") if n % 2 else ("user", f"ask {n}")
        for n in range(count)
    ]
    turns_df = make_turns_df(
        spark, [(1, index * step, *turn) for index, turn in enumerate(turns)]
    )
    parts = (
        chat.format_conversations(turns_df, forgets_reasoning)
        .orderBy("first_turn")
        .collect()
    )
    assert "".join(part.text for part in parts) == forgets_reasoning(turns)
    assert all(part.rewrites_history for part in parts)
    loss_texts = [
        part.text[turn.text_start : turn.text_stop]
        for part in parts
        for turn in part.turns
        if turn.loss
    ]
    assert loss_texts == [*(f"reply {n}" for n in range(1, count - 1, 2)), turns[-1][1]]


def test_non_local_template_receives_full_prefix(spark):
    def render_numbered_turns(turns):
        return "".join(
            f"{index}. {role}: {text}\n" for index, (role, text) in enumerate(turns)
        )

    turns = [(("user", "assistant")[turn % 2], f"turn {turn}") for turn in range(30)]
    turns_df = make_turns_df(
        spark, [(1, index, *turn) for index, turn in enumerate(turns)]
    )
    parts = (
        chat.format_conversations(turns_df, render_numbered_turns, part_turns=8)
        .orderBy("first_turn")
        .collect()
    )
    assert [part.first_turn for part in parts] == [1, 9, 17, 25]
    assert "".join(part.text for part in parts) == render_numbered_turns(turns)


def test_local_template_chunked_rendering_matches_full_rendering(spark):
    turns_df = make_turns_df(
        spark,
        [
            (1, turn, ("user", "assistant")[turn % 2], f"turn {turn}")
            for turn in range(30)
        ],
    )
    chunked_df, full_df = (
        chat.format_conversations(
            turns_df, with_preamble, part_turns=8, local_templates=templates
        ).orderBy("first_turn")
        for templates in ([with_preamble], [])
    )
    assert chunked_df.collect() == full_df.collect()
