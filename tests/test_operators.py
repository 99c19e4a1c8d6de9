"""Tests comparing the generic operators with native window functions and pure Python implementations."""

import itertools
from random import Random

import pytest

from tallyforge.operators import graphs, joins, sequences
from tallyforge.operators.folds import fold_in_order
from tallyforge.operators.pairs import TILE_SIZE, explode_pairs
from tallyforge.operators.quantiles import exact_quantiles
from tallyforge.operators.ranking import top_k
from tallyforge.operators.rules import Rule, parse_rule_pack, tag_rows
from tests.brute_force.reading import quantile
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.metrics import recorded_stages

WINDOW_MEASURES = {
    "nth": (sequences.row_number(), "row_number() OVER ({})"),
    "before": (
        sequences.preceding_sum("x"),
        "coalesce(sum(x) OVER ({} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)",
    ),
    "so_far": (sequences.running_sum("x"), "coalesce(sum(x) OVER ({}), 0)"),
    "highest": (
        sequences.preceding_max("x"),
        "max(x) OVER ({} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    ),
    "latest": (sequences.previous_value("x"), "lag(x) IGNORE NULLS OVER ({})"),
    "opening": (sequences.first_value("seq"), "first(seq) OVER ({})"),
    "tail": (
        sequences.preceding_values("seq", 5),
        "reverse(collect_list(seq) OVER ({} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))",
    ),
    "total": (
        sequences.key_total("x"),
        "sum(x) OVER ({} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    ),
}


@pytest.mark.parametrize(
    ("scan", "order"),
    [
        (sequences.look_back, "seq"),
        (sequences.look_back, "-seq"),
        (sequences.look_back_by_range, "string(seq)"),
    ],
)
def test_look_back_matches_native_window_functions(spark, settings, scan, order):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = Random(1)
    rows = [
        (
            rng.choice(["hot"] * 30 + [None, None, f"k{seq}"]),
            seq,
            rng.choice([None, None, rng.randrange(-9, 99)]),
        )
        for seq in rng.sample(range(-200_000, 200_000), 400)
    ]
    df = spark.createDataFrame(rows, "key STRING, seq BIGINT, x BIGINT")
    expected = df.selectExpr(
        "*",
        *(
            sql.format(f"PARTITION BY key ORDER BY {order}")
            for _, sql in WINDOW_MEASURES.values()
        ),
    )
    assert_same_rows(
        scan(
            df,
            ["key"],
            [order],
            **{name: measure for name, (measure, _) in WINDOW_MEASURES.items()},
        ),
        expected,
    )


@pytest.mark.parametrize("sql_type", ["BIGINT", "DOUBLE"])
def test_exact_quantiles(spark, sql_type):
    rng = Random(2)
    percentiles = [0, 1, 25, 50, 51, 99, 100]
    groups = {
        size: [
            rng.choice([0, 7, 7, rng.randrange(-(10**6), 10**6)]) for _ in range(size)
        ]
        for size in (1, 2, 3, 101, 500)
    }
    df = spark.createDataFrame(
        [(size, v) for size, values in groups.items() for v in values],
        "size INT, value BIGINT",
    )
    stats = exact_quantiles(
        df.selectExpr("size", f"CAST(value AS {sql_type}) AS value"),
        ["size"],
        percentiles,
    )
    expected = [
        (n, n, sum(v) / n, min(v), max(v), [quantile(v, p / 100) for p in percentiles])
        for n, v in groups.items()
    ]
    assert_same_rows(stats, expected)


def test_top_k_above_map_side_limit(spark):
    top_rows = top_k(
        spark.range(5000).selectExpr("id % 2 AS key", "id"), ["key"], "id DESC", 1500
    )
    assert_same_rows(
        top_rows,
        [(key, 4998 + key - 2 * n, n + 1) for key in (0, 1) for n in range(1500)],
    )


def test_explode_pairs_emits_each_pair_once_across_tiles(spark):
    names = [f"n{number}" for number in range(2 * TILE_SIZE + 3)]
    df = spark.createDataFrame(
        [(1, names + names[:2]), (2, ["alone"]), (3, [])], "id INT, names ARRAY<STRING>"
    )
    assert_same_rows(
        explode_pairs(df, ["id"], "names"),
        [(1, *pair, 1) for pair in itertools.combinations(sorted(names), 2)],
    )


def test_resolve_roots_handles_long_chains_and_cycles(spark):
    edges = [(f"n{n}", f"n{n + 1}") for n in range(70)] + [
        ("tail", "a"),
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
    ]
    expected = [(f"n{n}", "n70", 70 - n) for n in range(70)] + [
        (name, None, None) for name in ("tail", "a", "b", "c")
    ]
    assert_same_rows(
        graphs.resolve_roots(
            spark.createDataFrame(edges, "name STRING, parent STRING")
        ),
        expected,
    )


def test_page_rank_matches_with_and_without_broadcast(spark, settings, monkeypatch):
    edges = spark.createDataFrame(
        [("a", "b", 3), ("a", "c", 1), ("c", "d", 2)],
        "node_a STRING, node_b STRING, weight BIGINT",
    )
    broadcast_ranks = to_tuples(graphs.page_rank(edges, iterations=5))
    monkeypatch.setattr(graphs, "BROADCAST_LIMIT_BYTES", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert_same_rows(graphs.page_rank(edges, iterations=5), broadcast_ranks)
    assert sum(row[-1] for row in broadcast_ranks) == pytest.approx(1)


def test_page_rank_broadcast_limit_is_cumulative_across_iterations(spark, monkeypatch):
    num_nodes = 100_000
    edges = spark.range(num_nodes).selectExpr(
        "md5(string(id)) AS node_a",
        f"md5(string((id + 1) % {num_nodes})) AS node_b",
        "id % 7 + 1 AS weight",
    )
    monkeypatch.setattr(graphs, "BROADCAST_LIMIT_BYTES", 200 * num_nodes)
    with recorded_stages(spark) as stages:
        totals = (
            graphs.page_rank(edges, iterations=4)
            .selectExpr("count(*)", "sum(rank)")
            .first()
        )
    assert tuple(totals) == (num_nodes, pytest.approx(1))
    assert 0 < sum(stage.resultSize() for stage in stages) < 80 * num_nodes


def test_fold_handles_keys_spanning_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    df = spark.range(100).selectExpr("nullif(id % 2, 0) AS key", "99 - id AS n")
    folded = fold_in_order(
        df,
        ["key"],
        ["n"],
        lambda rows: [([row.n for row in rows],)],
        "seen ARRAY<BIGINT>",
    )
    assert_same_rows(
        folded, [(1, list(range(0, 100, 2))), (None, list(range(1, 100, 2)))]
    )


def test_results_are_unchanged_after_losing_shuffle_files_and_cached_blocks(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(0, 30_000, numPartitions=5).selectExpr(
        "id % 2 AS key", "md5(string(id)) AS name"
    )
    numbered = sequences.look_back_by_range(
        df, ["key"], ["name"], nth=sequences.row_number()
    )
    expected = to_tuples(numbered)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist()
    assert_same_rows(numbered, expected)


def test_rule_packs_tag_rows_and_fail_fast_on_invalid_patterns(spark):
    rules = [
        *parse_rule_pack(
            "greeting", '[{"pattern": "^hi", "any_case": true}, {"pattern": "yo"}]'
        ),
        Rule("loud", "!"),
    ]
    tagged = tag_rows(
        spark.createDataFrame([("Hi!",), ("YO",), (None,)], "said STRING"),
        "said",
        rules,
    )
    assert_same_rows(
        tagged, [("Hi!", True, True), ("YO", False, False), (None, False, False)]
    )
    with pytest.raises(ValueError, match="invalid pattern"):
        parse_rule_pack("broken", '[{"pattern": "("}]')


def _make_skewed_data(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 5 = 0 THEN NULL WHEN id < 6000 THEN id % 4 ELSE id DIV 3 END"
    df = spark.range(30_000).selectExpr("id", f"{key_expr} AS key")
    return df, df.groupBy("key").count().where("count > 1")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_groups", [3, joins.HOT_GROUPS])
def test_skew_join_matches_regular_join_regardless_of_hot_key_limit(
    spark, monkeypatch, how, hot_groups
):
    monkeypatch.setattr(joins, "HOT_GROUPS", hot_groups)
    df, group_counts = _make_skewed_data(spark)
    joined = joins.join_skewed_groups(df, group_counts, ["key"], "count", how)
    assert sorted(joined.collect()) == sorted(
        df.join(group_counts, "key", how).select(joined.columns).collect()
    )


def test_skew_join_distributes_hot_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    joined = joins.join_skewed_groups(*_make_skewed_data(spark), ["key"], "count")
    partition_sizes = [
        row["count"]
        for row in joined.selectExpr("spark_partition_id() task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert len(partition_sizes) > 1 and max(partition_sizes) < 1.5 * min(
        partition_sizes
    )
