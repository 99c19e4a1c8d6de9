"""Tests for the query plan properties that jobs need to scale to large, skewed inputs."""

import os
import re
from pathlib import Path

import pytest

from tallyforge.catalog import get_all_queries
from tallyforge.operators.joins import with_group_aggregates
from tallyforge.operators.sequences import look_back, row_number
from tallyforge.plans.lineage import checkpoint, scratch_folder, shared_folder
from tallyforge.plans.sharing import with_columns_once, shuffle_once
from tallyforge.security.redaction import redact_files
from tallyforge.sources.files import read_stored_files
from tallyforge.sources.tables import read_table


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    df.toArrow()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def test_row_numbering_distributes_hot_key_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": False})
    numbered = look_back(
        spark.range(400_000).selectExpr("'hot' AS key", "id"),
        ["key"],
        ["id"],
        nth=row_number(),
    )
    partition_sizes = (
        numbered.where("nth = id + 1")
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_sizes) == 400_000
    assert max(row["count"] for row in partition_sizes) < 400_000 / 4


def test_group_aggregates_use_aqe_skew_join_when_too_large_to_broadcast(
    spark, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "if(id % 5 > 0, NULL, id) AS key", "md5(string(id)) AS payload"
    )
    assert "skew=true" in get_final_plan(
        with_group_aggregates(df, ["key"], rows="count(*)")
    )


def test_with_columns_once_prevents_inlining_into_filters(spark):
    hashed = with_columns_once(spark.range(9), digest="sha2(string(id), 256)").where(
        "digest > 'a' AND digest < 'c'"
    )
    assert (
        get_physical_plan(hashed.selectExpr("digest", "length(digest)")).count("sha2(")
        == 1
    )


def test_branches_with_different_columns_reuse_one_shuffle(spark):
    shared = shuffle_once(spark.range(99).selectExpr("id % 3 AS a", "id % 5 AS b"))
    assert (
        get_final_plan(
            shared.select("a").where("a = 1").union(shared.select("b"))
        ).count("Range (")
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "loop_alerts",
        "turn_groups",
        "tool_call_pairs",
        "memory_transcripts",
        "cooccurrence_network",
    ],
)
def test_input_is_scanned_and_parsed_once(spark, odd, name):
    assert (
        get_final_plan(get_all_queries()[name](spark, odd.path)).count("FileScan") == 1
    )


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("patent_dedup", "", "abstract"),
        ("stuck_runs", "In(status", "token_usage_by_model"),
        ("safety_stop_rates", "EqualTo(event_type,llm.ai.response)", "thread_id"),
        ("thread_message_counts", "In(event_type", "content"),
        ("workspace_glob", "EqualTo(area,workspace)", "content"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, odd, settings, name, pushed, unread
):
    settings({"spark.sql.maxMetadataStringLength": 2000})
    scan = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)",
        get_physical_plan(get_all_queries()[name](spark, odd.path)),
    )
    assert pushed in scan[1]
    assert f"{unread}:" not in scan[2]


@pytest.mark.parametrize(
    "name",
    [
        "run_listing",
        "applicant_concentration",
        "term_frequencies",
        "memory_injection",
        "workspace_grep",
    ],
)
def test_top_k_applies_window_group_limit_before_shuffle(spark, odd, name):
    assert re.search(
        r"WindowGroupLimit .*, Partial",
        get_physical_plan(get_all_queries()[name](spark, odd.path)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "technology_gaps",
        "patent_value_tiers",
        "value_histogram",
        "daily_usage",
        "keyword_routing",
        "run_costs",
    ],
)
def test_aggregates_and_rules_avoid_cross_joins_and_python_udfs(spark, odd, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InArrow",
        get_physical_plan(get_all_queries()[name](spark, odd.path)),
    )


def count_column_shuffles(df, column_pattern: str) -> int:
    """Count the shuffle exchanges with a top-level column or nested field matching `column_pattern`."""
    stack = [df._jdf.queryExecution().executedPlan()]
    count = 0
    while stack:
        node = stack.pop()
        count += node.nodeName() == "Exchange" and bool(
            re.search(rf"\b({column_pattern}):", node.schema().catalogString())
        )
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return count


@pytest.mark.parametrize(
    "name", ["thread_history", "thread_history_page", "tool_progress_audit"]
)
def test_text_columns_are_shuffled_once(spark, odd, settings, tmp_path, name):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    for table in ("run_events", "runs", "feedback_log"):
        read_table(spark, odd.path, table).repartition(os.cpu_count()).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert (
        count_column_shuffles(
            get_all_queries()[name](spark, tmp_path), "content|text|words"
        )
        == 1
    )


def test_redaction_does_not_shuffle(spark, odd):
    assert "Exchange" not in get_physical_plan(
        redact_files(read_stored_files(spark, odd.path, "log"))
    )


def test_checkpoints_and_scratch_space_use_shared_folder(spark):
    folder = Path(shared_folder(spark).removeprefix("file:"))
    existing_checkpoints = set(folder.glob("rdd-*"))
    checkpointed = checkpoint(spark.range(3))
    assert (
        set(folder.glob("rdd-*")) - existing_checkpoints and checkpointed.count() == 3
    )
    assert scratch_folder(spark, "a").startswith(shared_folder(spark))
    assert spark.conf.get("spark.checkpoint.dir", "").removeprefix("file:") in str(
        folder
    )
