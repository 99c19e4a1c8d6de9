"""Evaluation pipeline: builds the benchmark, then a scorecard and a rank table for each dataset of companies."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions.expressions import literal, aliased_columns, is_in
from tallyforge.patents.benchmark import exact_benchmark
from tallyforge.patents.corpus import deduplicate_filings
from tallyforge.patents.portfolios import (
    company_features,
    conform_portfolio,
    main_subclasses,
)
from tallyforge.patents.ranking import rank_companies
from tallyforge.patents.scorecard import score_companies
from tallyforge.plans.actions import run_concurrently
from tallyforge.sources.saved import SavedTable


class EvaluationPipeline:
    """Build and read the evaluation tables stored under `output`.

    Each stage reads the saved output of earlier stages, so it can be rerun independently. Scorecards and ranks are
    partitioned by dataset. If `datasets` is set, only those partitions are computed, overwritten and reported; the
    others are left unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        as_of: date,
        datasets: Sequence[str] | None = None,
    ):
        self.spark = spark
        self.as_of = as_of
        self.datasets = datasets
        self._benchmark = SavedTable(spark, f"{output}/industry_benchmark")
        self._scorecards = SavedTable(spark, f"{output}/enterprise_scorecard")
        self._summary = SavedTable(spark, f"{output}/score_summary")
        self._ranks = SavedTable(spark, f"{output}/enterprise_industry_rank")

    def run(self, corpus: DataFrame, portfolios: DataFrame) -> DataFrame:
        """Run all stages and return the `overview`."""
        self.prepare(corpus, portfolios)
        self.rank(portfolios)
        return self.overview()

    def prepare(self, corpus: DataFrame, portfolios: DataFrame) -> None:
        """Run the benchmark and scoring stages concurrently. Ranking depends on both."""
        conformed = conform_portfolio(portfolios)
        run_concurrently(
            self.spark,
            lambda: self.build_benchmark(corpus),
            lambda: self.score(conformed),
        )

    def build_benchmark(self, corpus: DataFrame) -> DataFrame:
        """Compute and overwrite the benchmark shared by all datasets."""
        return self._benchmark.replace(
            exact_benchmark(deduplicate_filings(corpus)).sortWithinPartitions(
                "scope", "subclass"
            )
        )

    def score(self, portfolios: DataFrame) -> DataFrame:
        """Compute and overwrite the scorecards, then rebuild the summary for all datasets."""
        features = company_features(
            self._select(conform_portfolio(portfolios)), self.as_of
        )
        scorecards = self._replace(self._scorecards, score_companies(features))
        summary_aggs = aliased_columns(
            enterprise_count="count(*)",
            avg_score="avg(total_score)",
            max_score="max(total_score)",
        )
        self._summary.replace(
            self._read(self._scorecards).groupBy("dataset").agg(*summary_aggs)
        )
        return scorecards

    def rank(self, portfolios: DataFrame) -> DataFrame:
        """Compute and overwrite the ranks, using the saved benchmark and scorecards."""
        subclasses = main_subclasses(self._select(conform_portfolio(portfolios)))
        return self._replace(
            self._ranks,
            rank_companies(subclasses, self.scorecards(), self._benchmark.read()),
        )

    def scorecards(self) -> DataFrame:
        """Read the saved scorecards, including their `as_of` date."""
        return self._select(self._read(self._scorecards))

    def ranks(self) -> DataFrame:
        """Read the saved ranks, including their `as_of` date."""
        return self._select(self._read(self._ranks))

    def score_summary(self) -> DataFrame:
        """Read the saved company count, mean score and maximum score for each dataset."""
        return self._select(self._summary.read())

    def overview(self) -> DataFrame:
        """Count rank rows per dataset and level, and join the counts to `score_summary`."""
        level_counts = (
            self.ranks()
            .groupBy("dataset", "level")
            .agg(*aliased_columns(rank_rows="count(*)"))
        )
        return (
            self.score_summary()
            .join(level_counts, "dataset", "left")
            .selectExpr(
                "dataset",
                "level",
                "coalesce(rank_rows, 0) AS rank_rows",
                "enterprise_count",
                "avg_score",
                "max_score",
            )
        )

    def _select(self, df: DataFrame) -> DataFrame:
        return (
            df if self.datasets is None else df.where(is_in("dataset", self.datasets))
        )

    def _read(self, table: SavedTable) -> DataFrame:
        # Partition paths do not distinguish an empty dataset name from null.
        return table.read().fillna("", ["dataset"])

    def _replace(self, table: SavedTable, df: DataFrame) -> DataFrame:
        output_df = df.selectExpr("*", f"{literal(self.as_of)} AS as_of")
        if self.datasets is None:
            table.replace(output_df, partition_by="dataset")
        else:
            table.replace_partitions(output_df, "dataset", self.datasets)
        return self._select(self._read(table))
