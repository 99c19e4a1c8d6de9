"""Tests for the fact store, consolidation, rule packs and model calls. All facts and turns are synthetic."""

import json

import pytest

from tallyforge.memory import (
    extraction,
    profiles,
    queries,
    transcripts,
    updating,
    upkeep,
)
from tallyforge.memory.learning import LearningPipeline
from tallyforge.memory.replies import parse_replies
from tallyforge.sources.saved import load
from tallyforge.sources.tables import read_table
from tests.brute_force import memory as brute_force
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.dialogues import make_message_log_df, user
from tests.support.tables import make_df, write_tree

BASE_FACT = {
    "user_id": "u",
    "agent_name": "a",
    "seq": 1,
    "content": "old",
    "revision": 3,
}


def test_run_interrupted_after_journalling_applies_changes_exactly_once_on_retry(
    spark, odd, tmp_path, monkeypatch
):
    facts = read_table(spark, odd.path, "memory_facts")
    updates = read_table(spark, odd.path, "memory_updates")
    store = updating.FactStore(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store, "apply", lambda *_: 1 / 0)
        store.process(facts, updates)
    assert store.facts().count() == facts.count()
    store.process(facts, updates)

    expected = list(brute_force.memory_update(odd))
    assert_same_rows(updating.describe_changes(facts, store.changes()), expected)
    assert_same_rows(
        store.facts().select("user_id", "agent_name", "content"),
        [(*r[:2], r[6]) for r in expected if r[5] != "deleted"],
    )
    added = store.facts().where(
        "source_thread = 't1' AND created_at = '2026-03-18T16:00:00Z' AND revision = 1"
    )
    assert added.select("fact_id").distinct().count() == sum(
        row[5] == "added" for row in expected
    )
    rejected = {
        (row[0], row[2])
        for row in brute_force.memory_reply_facts(odd)
        if row[2] != "accepted"
    }
    assert_same_rows(store.rejected_replies().select("update_id", "status"), rejected)


def test_changes_with_stale_revision_are_rejected(spark, tmp_path):
    initial_facts = make_df(
        spark,
        "memory_facts",
        [BASE_FACT | {"fact_id": key} for key in ("edited", "dropped", "same")],
    )
    store = updating.FactStore(spark, tmp_path)
    store.process(initial_facts, make_df(spark, "memory_updates", []))
    snapshot = store.facts()
    target_facts = (
        snapshot.where("fact_id != 'dropped'")
        .replace("same", "new")
        .replace("old", "mine")
        .union(snapshot.where("fact_id = 'same'"))
    )
    changes = updating.diff_facts(snapshot, target_facts)

    assert store.apply(changes).isEmpty()
    assert_same_rows(
        store.apply(changes).select("fact_id"), [("edited",), ("dropped",), ("new",)]
    )
    assert_same_rows(
        store.facts().select("fact_id", "content", "revision"),
        [("edited", "mine", 4), ("new", "mine", 1), ("same", "old", 3)],
    )


def make_replies_df(spark, *updates):
    replies = (
        json.dumps({"user": {}, "history": {}, "newFacts": []} | update)
        for update in updates
    )
    return make_df(
        spark,
        "memory_updates",
        [
            BASE_FACT | {"update_id": n, "reply": reply}
            for n, reply in enumerate(replies)
        ],
    )


def test_merges_skip_used_sources_and_are_capped_at_three(spark):
    sources = [
        BASE_FACT | {"fact_id": key, "category": "goal", "confidence": 0.8}
        for key in "abcdefghij"
    ]

    def make_merge_update(*groups):
        return {
            "factsToConsolidate": [
                {"sourceIds": list(ids), "consolidated": {"content": ids}}
                for ids in groups
            ]
        }

    updates = make_replies_df(
        spark,
        make_merge_update("az", "ab", "bc", "cd"),
        make_merge_update("e", "de", "ef", "gh"),
    )
    merges = upkeep.plan_merges(
        make_df(spark, "memory_facts", sources), updates, queries.NOW
    )
    assert_same_rows(
        merges.select("content", "confidence", "expected_valid_days"),
        [(ids, 0.8, 90) for ids in ("ab", "cd", "ef")],
    )


def test_duplicate_of_low_confidence_fact_is_skipped_when_over_capacity(spark):
    stored_facts = [
        BASE_FACT | {"fact_id": key, "content": key, "confidence": c}
        for key, c in {"a": 0.9, "b": 0.8, "c": 0.7, "weak": 0.1}.items()
    ]
    proposal = {"newFacts": [{"content": "WEAK", "confidence": 1}]}
    replies = parse_replies(
        make_replies_df(spark, proposal | {"factsToRemove": ["a"]}, proposal)
    ).drop("update")
    changes = updating.plan_changes(
        make_df(spark, "memory_facts", stored_facts), replies, max_facts=2
    )
    expected = [
        ("a", "deleted"),
        ("weak", "deleted"),
        ("c", "deleted"),
        ("fact_u1_1", "added"),
    ]
    assert_same_rows(changes.select("fact_id", "change"), expected)


def test_consolidation_replaces_sources_with_merged_fact(spark, odd):
    revisions = {
        (fact.user_id, fact.agent_name, fact.fact_id): fact.revision
        for fact in odd.memory_facts
    }
    expected = []
    for (
        update_id,
        position,
        user_id,
        agent,
        source_ids,
        *_,
    ) in brute_force.fact_consolidation(odd):
        expected.append(
            (user_id, agent, f"fact_m{update_id}_{position}", "added", None)
        )
        expected += [
            (user_id, agent, key, "deleted", revisions[user_id, agent, key])
            for key in source_ids
        ]
    changes = queries.consolidation_change_set(spark, odd.path)
    assert_same_rows(
        changes.select(
            "user_id", "agent_name", "fact_id", "change", "expected_revision"
        ),
        expected,
    )


def test_rule_packs_can_be_overridden(spark, tmp_path):
    write_tree(
        tmp_path,
        {
            "correction.json": "[]",
            "reinforcement.json": '[{"pattern": "^merci", "any_case": true}]',
        },
    )
    signals = transcripts.detect_closing_signals(
        make_message_log_df(spark, [user("MERCI, try again")]),
        transcripts.load_signal_rules(spark, tmp_path),
    )
    assert_same_rows(signals, [("t", 1, False, True)])


def test_model_failures_are_isolated_and_only_failed_calls_are_retried(spark, tmp_path):
    parts = spark.createDataFrame(
        [(name, 1, name) for name in ("good", "prose", "down", "none")],
        "thread_id STRING, part BIGINT, transcript STRING",
    )
    update = '{"user": {}, "history": {}, "newFacts": [{"content": "Likes tea"}]}'

    def run_extraction(replies):
        result = extraction.extract_with_model(
            parts, lambda transcript: replies[transcript], tmp_path, pause_seconds=0
        )
        return result.select("thread_id", "status", "proposals", "attempts")

    completed = [("good", "accepted", 1, 1), ("prose", "no_update", 0, 1)]
    assert_same_rows(
        run_extraction({"good": update, "prose": "Sorry", "none": None}),
        [*completed, ("down", "failed", 0, 2), ("none", "failed", 0, 2)],
    )
    assert_same_rows(
        run_extraction({"down": update, "none": ""}),
        [*completed, ("down", "accepted", 1, 1), ("none", "no_update", 0, 1)],
    )


def test_every_non_empty_transcript_is_sent_to_model(spark, odd):
    replies = to_tuples(
        queries.model_fact_extraction(spark, odd.path).select(
            "thread_id", "part", "status", "reply"
        )
    )
    parts = [part for part in brute_force.thread_transcripts(odd) if part[-1]]
    assert_same_rows(
        replies,
        [
            (thread, part, "accepted", extraction.quote_user_requests(text))
            for thread, part, _, text in parts
        ],
    )


def test_learning_pipeline_recovers_from_model_failure_and_is_idempotent(
    spark, data_folder, tmp_path
):
    data = data_folder("sf0.001")
    tables = ("run_events", "threads_meta", "memory_facts")
    events, threads, facts = (read_table(spark, data.path, table) for table in tables)
    pipeline = LearningPipeline(spark, tmp_path)
    assert (
        pipeline.run(
            events, threads, facts, lambda _: 1 / 0, lines_per_part=3, attempts=1
        ).count()
        == facts.count()
    )
    assert_same_rows(
        load(spark, tmp_path / "problems").select("status").distinct(), [("failed",)]
    )

    expected = list(brute_force.memory_learning_run(data))
    assert any(row[3] for row in expected)
    for model in (extraction.repeat_user_lines, lambda _: 1 / 0):
        assert_same_rows(
            pipeline.run(events, threads, facts, model, lines_per_part=3), expected
        )
    assert pipeline.store.changes().select("batch").distinct().count() == 1


def test_profile_upsert_preserves_other_sections_and_handles_out_of_order_updates(
    spark, tmp_path
):
    def make_update_df(update_id, **sections):
        user = {
            name: {"summary": summary, "shouldUpdate": should_update}
            for name, (summary, should_update) in sections.items()
        }
        reply = json.dumps({"user": user, "history": {}, "newFacts": []})
        return make_df(
            spark,
            "memory_updates",
            [{"update_id": update_id, "user_id": "u", "reply": reply}],
        )

    work_summary = "Uploaded a large file! See<uploaded_files>. Writes  code. Likes tea"
    profiles.update_profiles(
        make_update_df(
            5, workContext=(work_summary, True), topOfMind=("not this", False)
        ),
        tmp_path,
    )
    merged = profiles.update_profiles(
        make_update_df(2, workContext=("old", True), topOfMind=("File upload", True)),
        tmp_path,
    )
    expected = [("workContext", "Writes code. Likes tea", 5), ("topOfMind", "", 2)]
    assert_same_rows(merged.select("section", "summary", "update_id"), expected)


def test_transcript_parts_concatenate_to_full_transcript(spark):
    events = make_message_log_df(spark, [user(f"turn {number}") for number in range(7)])
    (unsplit,), parts = (
        transcripts.build_thread_transcripts(events, size).orderBy("part").collect()
        for size in (7, 3)
    )
    assert [(row.part, row.parts) for row in parts] == [(1, 3), (2, 3), (3, 3)]
    assert "\n\n".join(row.transcript for row in parts) == unsplit.transcript
