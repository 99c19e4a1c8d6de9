"""Tests for thread pagination, filters and chat exports. All conversation turns are synthetic."""

import json

import pytest

from tallyforge.sources.tables import read_table
from tallyforge.threads import export, history, lineage, queries
from tallyforge.threads.search import ThreadFilter, search_threads
from tests.support.compare import assert_same_rows
from tests.support.dialogues import make_message_log_df, result, step, user
from tests.support.tables import read_exported_text, make_df


@pytest.mark.parametrize(
    ("cursors", "seqs", "has_more"),
    [
        ({}, [8, 9], True),
        ({"before_seq": 2}, [0, 1], False),
        ({"after_seq": 3}, [4, 5], True),
        ({"after_seq": 3, "before_seq": 5}, [4], False),
    ],
)
def test_cursors_are_exclusive(spark, cursors, seqs, has_more):
    page = history.paginate_messages(
        spark.range(10).selectExpr("'t' AS thread_id", "id AS seq"), 2, **cursors
    )
    assert_same_rows(page, [("t", seq, has_more) for seq in seqs])


def test_subtask_filters_apply_before_pagination(spark, odd):
    events = read_table(spark, odd.path, "run_events")
    paginated_events = history.paginate_subtask_events(
        events, 1, "ann", ["subagent.step", "subagent.end"], "call_0", after_seq=10
    )
    filtered_events = events.where(
        "user_id = 'ann' AND event_type != 'subagent.start' AND seq > 10"
    )
    assert_same_rows(
        paginated_events,
        history.paginate_subtask_events(filtered_events, 1).where(
            "task_id = 'call_0' AND page = position"
        ),
    )
    assert not paginated_events.isEmpty()


def test_search_skips_invalid_filters_and_raises_if_none_are_valid(spark):
    threads = make_df(
        spark,
        "threads_meta",
        [{"thread_id": f"t{n}", "metadata_json": '{"a-b": 1}'} for n in range(4)],
    )
    invalid_filters = {"a' OR 1": 1, "list": [1]}
    matches = search_threads(
        threads, {"s": ThreadFilter(invalid_filters | {"a-b": 1})}, limit=2, offset=1
    )
    assert_same_rows(matches.select("thread_id", "position"), [("t2", 2), ("t1", 3)])
    with pytest.raises(ValueError, match="none of the metadata filters"):
        search_threads(threads, {"s": ThreadFilter(invalid_filters)})


def test_max_depth_counts_parent_links_traversed(spark):
    chains = {
        "found": "3210",
        "too_deep": "43210",
        "no_parent": "321",
        "at_limit": "4321",
        "cycle": "3213",
        "broken": "321x",
    }
    rows = [
        {
            "thread_id": thread,
            "checkpoint_id": node,
            "parent_id": chain[index + 1 : index + 2] or None,
        }
        | {"duration_only": False, "message_ids": [] if node == "0" else ["m"]}
        for thread, chain in chains.items()
        for index, node in enumerate(chain)
        if node != "x" and node not in chain[:index]
    ]
    replay_bases = lineage.find_replay_bases(
        make_df(spark, "thread_checkpoints", rows), max_depth=3
    )
    expected = [
        (thread, "too_deep" if thread == "at_limit" else thread) for thread in chains
    ]
    assert_same_rows(replay_bases.select("thread_id", "status"), expected)


def test_chat_export_preserves_turn_order_and_tool_arguments(spark, tmp_path):
    events = make_message_log_df(
        spark,
        [
            user(" Hi "),
            step(("ls", {"path": ".", "all": True}), text="<think>hm</think>"),
            result("a.py"),
            step(),
        ],
    )
    threads = make_df(spark, "threads_meta", [])
    export.export_chats(events, threads, tmp_path)
    (record,) = map(
        json.loads, read_exported_text(tmp_path / "chats-00001.json").splitlines()
    )
    assert (record["thread_id"], record["title"]) == ("t", "Untitled")
    assert [(turn["role"], turn["content"]) for turn in record["turns"]] == [
        ("user", "Hi"),
        ("assistant", ""),
        ("tool", "a.py"),
    ]
    assert json.loads(record["turns"][1]["tool_calls"][0]["arguments"]) == {
        "path": ".",
        "all": True,
    }
    parts = export.build_chat_records(events, threads, turns_per_record=2)
    assert_same_rows(
        parts.selectExpr("part", "turns.position"), [(1, [1, 2]), (2, [3])]
    )


def test_splitting_long_thread_into_records_preserves_all_turns(spark):
    events = make_message_log_df(spark, [user(f"turn {n}") for n in range(7)])
    threads = make_df(spark, "threads_meta", [])
    (full_record,), parts = (
        export.build_chat_records(events, threads, size).orderBy("part").collect()
        for size in (7, 3)
    )
    assert [(row.part, row.parts) for row in parts] == [(1, 3), (2, 3), (3, 3)]
    assert [turn for row in parts for turn in row.turns] == full_record.turns


def test_history_page_filters_by_thread(spark, odd):
    expected_df = queries.thread_history_page(spark, odd.path, limit=3).where(
        "thread_id = 't1'"
    )
    assert expected_df.count() == 3
    assert_same_rows(
        queries.thread_history_page(spark, odd.path, limit=3, threads=["t1"]),
        expected_df,
    )
