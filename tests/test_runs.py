"""Tests for run reports with non-default parameters and for the jobs that update saved tables."""

import os
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tallyforge.runs import (
    duckdb_sql,
    feedback,
    metering,
    pricing,
    queries,
    reports,
    retention,
)
from tallyforge.runs.pricing import Price
from tallyforge.sources.saved import load
from tallyforge.sources.tables import read_table
from tests.brute_force import runs as brute_force
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df, to_arrow

NOON = datetime(2026, 4, 1, 12, tzinfo=UTC)


@pytest.mark.parametrize(
    ("prices", "cost"),
    [
        ([Price(["M1"], 8, 32, 0.8), Price(["m1"], 1, 1)], 0.0156),
        ([Price(["alias", "m1"], 8, 32)], 0.0192),
        ([], None),
    ],
)
def test_cost_uses_first_matching_model_price(spark, prices, cost):
    usage = (
        '{"m1": {"input_tokens": 800, "output_tokens": 400, "cache_read_tokens": 500}}'
    )
    assert pricing.with_costs(
        make_df(spark, "runs", [{"token_usage_by_model": usage}]), prices
    ).first().cost == pytest.approx(cost)


def test_list_runs_paginates_with_status_filter(spark):
    rows = [
        {
            "run_id": f"r{n}",
            "status": "error" if n % 2 else "success",
            "created_at": NOON - timedelta(hours=n),
        }
        for n in range(12)
    ]
    runs = make_df(spark, "runs", rows)
    threads = make_df(spark, "threads_meta", [])
    for offset, expected in {
        2: [("r5", 3, True), ("r7", 4, True)],
        4: [("r9", 5, False), ("r11", 6, False)],
    }.items():
        page = reports.list_runs(
            runs, threads, NOON, page_size=2, offset=offset, status="error"
        )
        assert_same_rows(page.select("run_id", "position", "has_more"), expected)


def test_usage_refresh_handles_runs_split_across_unordered_and_replayed_batches(
    spark, odd, tmp_path
):
    events = read_table(spark, odd.path, "run_events")
    for remainder in (2, 0, 1, 0):
        report = metering.refresh_usage_report(
            events.where(f"event_id % 3 = {remainder}"), tmp_path
        )
    assert_same_rows(report, brute_force.event_usage_report(odd))


def test_usage_refresh_skips_processed_files(spark, odd, tmp_path):
    (events_dir := tmp_path / "run_events.parquet").mkdir()
    pq.write_table(
        to_arrow("run_events", odd.run_events[::2]),
        old_file := events_dir / "old.parquet",
    )
    queries.event_usage_report(spark, tmp_path, tmp_path / "out")
    # Corrupt the file, preserving its size and mtime, so that reading it again would fail.
    original_stat = old_file.stat()
    old_file.write_bytes(bytes(original_stat.st_size))
    os.utime(old_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    pq.write_table(
        to_arrow("run_events", odd.run_events[1::2]), events_dir / "new one.parquet"
    )
    for _ in range(2):
        report = queries.event_usage_report(spark, tmp_path, tmp_path / "out")
        assert_same_rows(report, brute_force.event_usage_report(odd))


def test_save_rollups_upserts_by_run(spark, odd, tmp_path):
    events = read_table(spark, odd.path, "run_events")
    metering.save_rollups(
        events.where("thread_id > 't1' OR event_id % 3 = 0"), tmp_path
    )
    assert_same_rows(
        metering.save_rollups(events.where("thread_id <= 't1'"), tmp_path),
        brute_force.run_rollup(odd),
    )


def test_feedback_merge_is_order_independent_and_idempotent(spark, odd, tmp_path):
    log_rows = odd.feedback_log
    for batch in (log_rows[150:], log_rows[:100], log_rows[80:160], log_rows[:100]):
        merged_df = feedback.merge_feedback(
            make_df(spark, "feedback_log", batch), tmp_path
        )
    assert_same_rows(merged_df, odd.sql(duckdb_sql.FEEDBACK_UPSERT))
    assert load(spark, tmp_path / "rejected").count() == len(
        {row.feedback_id for row in log_rows if row.rating not in (1, -1)}
    )


def test_purge_preserves_other_users_rows_and_is_idempotent(spark, odd, tmp_path):
    log_df = read_table(spark, odd.path, "feedback_log")
    purge_keys = spark.createDataFrame(
        [("t1-r1", "ann"), ("t1-r1", "ann"), ("t2-r2", None)],
        "run_id STRING, user_id STRING",
    )
    retention.purge({"log": log_df}, purge_keys, tmp_path)
    expected_rows = [
        row
        for row in odd.feedback_log
        if (row.run_id, row.user_id) != ("t1-r1", "ann") and row.run_id != "t2-r2"
    ]
    retained_df = load(spark, tmp_path / "log")
    assert retained_df.schema == log_df.schema and len(
        expected_rows
    ) < log_df.count() == len(odd.feedback_log)
    assert_same_rows(retained_df, [row.values() for row in expected_rows])
    assert (
        retention.purge({"log": retained_df}, purge_keys, tmp_path)
        .where("rows_removed > 0")
        .isEmpty()
    )
