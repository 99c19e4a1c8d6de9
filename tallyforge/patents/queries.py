"""Company evaluation queries over a data directory containing `patent_corpus` and `patent_portfolios`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyforge.patents import benchmark, portfolios, scorecard
from tallyforge.patents.corpus import deduplicate_filings
from tallyforge.patents.evaluation import EvaluationPipeline
from tallyforge.plans.lineage import scratch_folder
from tallyforge.sources.tables import read_table

AS_OF = date(2026, 4, 1)


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patent_corpus")


def _read_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patent_portfolios", spread=True)


def _create_evaluation(
    spark: SparkSession,
    output: str | None,
    as_of: date,
    datasets: list[str] | None = None,
) -> EvaluationPipeline:
    return EvaluationPipeline(
        spark, output or scratch_folder(spark, "evaluation"), as_of, datasets
    )


def patent_evaluation_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = AS_OF,
    datasets: list[str] | None = None,
) -> DataFrame:
    """Build the benchmark, score and rank the companies in each dataset, save the tables and return an overview."""
    return _create_evaluation(spark, output, as_of, datasets).run(
        _read_corpus(spark, data_dir), _read_portfolios(spark, data_dir)
    )


def industry_benchmark(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and save the global and China quantile benchmarks for each technology subclass."""
    return _create_evaluation(spark, output, AS_OF).build_benchmark(
        _read_corpus(spark, data_dir)
    )


def industry_benchmark_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate benchmark quantiles with a rank error well below one percent."""
    return benchmark.approximate_benchmark(patent_dedup(spark, data_dir))


def enterprise_scorecard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = AS_OF,
    datasets: list[str] | None = None,
) -> DataFrame:
    """Compute and save each company's seven scores and weighted total, plus a summary per dataset."""
    return (
        _create_evaluation(spark, output, as_of, datasets)
        .score(_read_portfolios(spark, data_dir))
        .drop("as_of")
    )


def enterprise_industry_rank(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = AS_OF,
    datasets: list[str] | None = None,
    reuse_saved: bool = False,
) -> DataFrame:
    """Compute and save each company's industry rank; `reuse_saved` reuses the benchmark and scorecards in `output`."""
    pipeline = _create_evaluation(spark, output, as_of, datasets)
    portfolios_df = _read_portfolios(spark, data_dir)
    if not reuse_saved:
        pipeline.prepare(_read_corpus(spark, data_dir), portfolios_df)
    return pipeline.rank(portfolios_df).drop("as_of")


def patent_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the corpus to one typed row per application filed since 2000."""
    return deduplicate_filings(_read_corpus(spark, data_dir))


def applicant_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings per applicant and subclass, globally and in China, as input to the density benchmark."""
    return benchmark.applicant_density(patent_dedup(spark, data_dir))


def enterprise_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate the counts, sums, means and attributes used to score each company."""
    return portfolios.company_features(_read_portfolios(spark, data_dir), as_of)


def enterprise_top_subclasses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's top three technology subclasses with its mean metrics in each."""
    return portfolios.main_subclasses(_read_portfolios(spark, data_dir))


def enterprise_diagnosis(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Grade each company's seven scores and flag its strengths, weaknesses and risks."""
    return scorecard.diagnose_companies(
        scorecard.score_companies(enterprise_features(spark, data_dir, as_of))
    )
