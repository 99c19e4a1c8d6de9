"""Tests for evaluation reports and the holdout split."""

import json

from tallyforge.evals import gradings, queries, triggers
from tallyforge.sources.files import read_folders
from tests.brute_force.reading import files, get, group_by, read_jsonl_records
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.tables import read_exported_text, write_tree


def test_report_summarizes_valid_gradings_and_exports_errors(spark, tmp_path):
    trial_files = {
        "s/eval-1/with/run-1/grading.json": '{"summary": {"pass_rate": 0.75}}',
        "s/eval-1/with/run-1/timing.json": '{"total_duration_seconds": 4, "total_tokens": 90}',
        "s/eval-1/without/run-1/grading.json": '{"summary": {"pass_rate": 0.25}}',
        "s/eval-1/without/run-2/grading.json": '{"summary":',
        "s/eval-1/without/run-3/timing.json": "{}",
        "s/eval-1/_base/run-4/grading.json": "",
    }
    summary_df = gradings.report_gradings(
        read_folders(spark, write_tree(tmp_path / "in", trial_files)), str(tmp_path)
    )
    expected_deltas = [("pass_rate", 0.5), ("time_seconds", 4), ("tokens", 90)]
    assert_same_rows(
        summary_df.where("config = 'without'").select("metric", "delta"),
        expected_deltas,
    )
    errors = map(
        json.loads, read_exported_text(tmp_path / "problems-00001.json").splitlines()
    )
    assert sorted((error["trial"][-5:], error["problem"]) for error in errors) == [
        ("run-2", "invalid_grading"),
        ("run-3", "missing_grading"),
        ("run-4", "invalid_grading"),
    ]
    assert (
        len(read_exported_text(tmp_path / "benchmark-00001.md").splitlines()) == 2 + 6
    )
    assert_same_rows(
        spark.read.schema(summary_df.schema).json(
            str(tmp_path / "benchmark-00001.json")
        ),
        summary_df,
    )


def test_latency_csv_matches_summary(spark, odd, tmp_path):
    summary_df = queries.sandbox_latency_summary(spark, odd.path, str(tmp_path))
    exported_df = spark.read.schema(summary_df.schema).csv(
        str(tmp_path / "latencies-00001.csv"), header=True
    )
    assert_same_rows(exported_df.fillna(""), summary_df.fillna(""))


def test_holdout_split_reserves_40_percent_per_stratum(spark, data):
    split_rows = to_tuples(queries.eval_holdout_split(spark, data.path))
    trials = [
        (file.folder, record)
        for file in files(data, "eval", "trigger_trials.jsonl")
        for record in read_jsonl_records(file)
    ]
    labelled_queries = {
        (folder, get(trial, "query"), get(trial, "should_trigger", bool))
        for folder, trial in trials
    }
    assert_same_rows(
        [row[:3] for row in split_rows],
        [query for query in labelled_queries if None not in query],
    )
    for stratum in group_by(split_rows, lambda row: (row[0], row[2])).values():
        holdout_size = max(1, 2 * len(stratum) // 5)
        assert {row[4:] for row in stratum} == {(len(stratum), holdout_size)}
        assert sum(row[3] == "test" for row in stratum) == holdout_size


def test_holdout_split_is_deterministic_for_given_seed(spark):
    trials_df = spark.range(100, 200).selectExpr(
        "'a' AS folder", "string(id) AS query", "true AS should_trigger"
    )

    def get_holdout_queries(df, seed=42):
        return sorted(
            row.query
            for row in triggers.holdout_split(df, seed=seed)
            .where("folder = 'a' AND subset = 'test'")
            .collect()
        )

    holdout = get_holdout_queries(trials_df)
    assert holdout == get_holdout_queries(
        trials_df.union(trials_df).union(trials_df.replace("a", "b")).repartition(5)
    )
    assert holdout != get_holdout_queries(trials_df, seed=7)
    assert int(holdout[-1]) - int(holdout[0]) > len(holdout)
