"""Tests for company evaluation, covering a hand-calculated example and persisted pipeline stages."""

import math
from datetime import date

import pytest

from tallyforge.patents import duckdb_sql, portfolios, queries, ranking, scorecard
from tallyforge.patents.evaluation import EvaluationPipeline
from tests.brute_force.reading import group_by
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.tables import make_df, write_tables

ACME = {
    "dataset": "d",
    "applicants": "Acme",
    "patentees": "Acme",
    "applicant_cnt": 1,
    "tech_ent": "1",
    "listed": "上市",
}
ACME |= {"ent_type": "高新技术企业", "ent_scale": "中型"}
PATENTS = [
    ACME
    | {
        "patent_type": "发明",
        "apply_date": "2020-01-01",
        "status": "有效",
        "ipc_codes": "G06F16/00;H04L9/00",
    }
    | {
        "cited": 10,
        "refs": 5,
        "claims": 10,
        "family": 2,
        "inventor_cnt": 4,
        "license_cnt": 1,
        "reexam_cnt": 1,
    }
    | {"strategic": "IT", "digital": "x"},
    ACME
    | {
        "patent_type": "实用新型",
        "apply_date": "2023-01-01",
        "status": "失效",
        "ipc_codes": "G06F3/01",
    }
    | {
        "cited": 0,
        "refs": 15,
        "claims": 6,
        "family": 1,
        "inventor_cnt": 2,
        "transfer_cnt": 2,
    },
]
BASE_FILING = {
    "application_num": "1",
    "application_date": "2020-01-01",
    "ipc_main": "G06F",
    "applicants_normal_stat": "A",
}


def test_scorecard_and_rank_match_hand_calculated_values(spark):
    patents = make_df(spark, "patent_portfolios", PATENTS)
    scores = scorecard.score_companies(
        portfolios.company_features(patents, date(2024, 1, 1))
    )
    assert scores.first()[2:] == pytest.approx(
        (2, 4.5, 0.4444, 0.5, 26.4444, 27.5, 33, 10, 25, 76, 92.5, 39.8917), abs=1e-4
    )
    benchmark = spark.sql(
        """SELECT 'global' AS scope, explode(array('G06F', 'H04L')) AS subclass, sequence(1, 99) AS density_dist,
                  sequence(1, 99) AS cited_dist, sequence(1, 99) AS family_dist"""
    )
    rank = ranking.rank_companies(
        portfolios.main_subclasses(patents), scores, benchmark
    ).first()
    assert (rank.top_subclasses, rank.top_counts, rank.level) == (
        ["G06F", "H04L"],
        [2, 1],
        "行业底部",
    )
    assert rank[6:10] == pytest.approx((1.0101, 6.7340, 2.0202, 3.2548), abs=1e-4)


def test_percentile_rank_is_a_step_function(spark):
    df = spark.sql(
        "SELECT explode(array(0, 1, 50, 50.5, 98.5, 100)) AS x, sequence(1, 99) AS points"
    )
    ranks = [
        row[0]
        for row in df.selectExpr(ranking.percentile_rank("points", "x")).collect()
    ]
    assert ranks == pytest.approx(
        [1.0101, 1.0101, 50.5051, 51.5152, 100, 100], abs=1e-4
    )


def test_conform_portfolio_accepts_chinese_headers_and_rejects_missing_columns(spark):
    source = (
        make_df(spark, "patent_portfolios", PATENTS)
        .drop("dataset")
        .withColumnsRenamed(portfolios.CHINESE_HEADERS)
    )
    assert_same_rows(
        portfolios.conform_portfolio(source, "d"),
        make_df(spark, "patent_portfolios", PATENTS),
    )
    with pytest.raises(ValueError, match="lacks the columns patentees"):
        portfolios.conform_portfolio(source.drop("专利权人"), "d")


def test_rerunning_one_dataset_from_saved_benchmark_preserves_other_datasets(
    spark, tmp_path
):
    all_patents = make_df(
        spark, "patent_portfolios", [*PATENTS, PATENTS[0] | {"dataset": "other"}]
    )
    full_pipeline = EvaluationPipeline(spark, tmp_path, date(2024, 1, 1))
    full_pipeline.run(make_df(spark, "patent_corpus", [BASE_FILING]), all_patents)

    updated_patents = make_df(
        spark,
        "patent_portfolios",
        [PATENTS[0] | {"applicants": "Apex", "patentees": ""}],
    )
    rerun_pipeline = EvaluationPipeline(spark, tmp_path, date(2025, 1, 1), ["d"])
    rerun_pipeline.score(updated_patents)
    rerun_pipeline.rank(updated_patents)

    expected = [("d", "Apex", date(2025, 1, 1)), ("other", "Acme", date(2024, 1, 1))]
    assert_same_rows(
        full_pipeline.scorecards().select("dataset", "enterprise", "as_of"), expected
    )
    assert_same_rows(
        full_pipeline.ranks().select("dataset", "enterprise", "as_of"), expected
    )
    assert_same_rows(
        rerun_pipeline.overview().select("dataset", "rank_rows", "enterprise_count"),
        [("d", 1, 1)],
    )


def test_scoring_saves_a_summary_of_every_dataset(spark, tmp_path):
    data = write_tables(
        tmp_path,
        patent_portfolios=[
            row | {"dataset": f"d{n}"} for n in range(101) for row in PATENTS
        ],
    )
    queries.enterprise_scorecard(
        spark, data.path, tmp_path / "out", as_of=date(2024, 1, 1)
    )
    summary = EvaluationPipeline(
        spark, tmp_path / "out", date(2024, 1, 1)
    ).score_summary()
    rounded = summary.selectExpr(
        "dataset", "enterprise_count", "round(avg_score, 1)", "round(max_score, 1)"
    )
    assert_same_rows(rounded, [(f"d{n}", 1, 39.9, 39.9) for n in range(101)])


def test_approximate_benchmark_rank_error_is_within_one_percent(spark, data):
    approx_benchmark = queries.industry_benchmark_approx(spark, data.path).toArrow()
    assert_same_rows(
        [row[:4] for row in to_tuples(approx_benchmark)],
        [row[:4] for row in to_tuples(data.sql(duckdb_sql.INDUSTRY_BENCHMARK))],
    )
    filings = group_by(
        to_tuples(data.sql(duckdb_sql.PATENT_DEDUP)), lambda filing: filing[2]
    )
    densities = group_by(
        to_tuples(data.sql(duckdb_sql.APPLICANT_DENSITY)), lambda row: row[:2]
    )
    for scope, subclass, _, _, *distributions in to_tuples(approx_benchmark):
        metrics = zip(
            *(
                filing[3:7]
                for filing in filings[subclass]
                if scope == "global" or filing[8] == "中国"
            )
        )
        for quantiles, observed in zip(
            distributions,
            [[row[3] for row in densities[scope, subclass]], *metrics],
            strict=True,
        ):
            values = sorted(value for value in observed if value is not None)
            assert len(quantiles or []) == (99 if (n := len(values)) else 0)
            for i, quantile in enumerate(quantiles or [], 1):
                assert (
                    values[max(1, (i - 1) * n // 100) - 1]
                    <= quantile
                    <= values[min(n, math.ceil((i + 1) * n / 100) + 1) - 1]
                )
