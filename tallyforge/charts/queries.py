"""Queries that build chart datasets from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.charts import datasets
from tallyforge.patents.corpus import COUNTRY, FAMILY, IPC_CLASS
from tallyforge.runs.messages import AI, parse_messages
from tallyforge.sources.tables import read_table

MAIN_OFFICES = ["中国", "美国", "日本", "德国", "韩国"]


def value_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Build an equal-width histogram of line item prices."""
    return datasets.histogram(
        read_table(spark, data_dir, "lineitem"), "l_extendedprice", bins
    )


def latency_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-number summaries of model call latency by model and caller kind."""
    responses = parse_messages(
        read_table(spark, data_dir, "run_events", spread=True), AI
    )
    summary = datasets.box_summary(responses, ["model", "caller_kind"], "latency_ms")
    return summary.toDF(
        "model",
        "caller_kind",
        "calls",
        "min_ms",
        "q25_ms",
        "median_ms",
        "q75_ms",
        "max_ms",
    )


def share_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily events by type, with the share of the daily total and the day-over-day ratio."""
    shares = datasets.daily_shares(
        read_table(spark, data_dir, "events"), "ts", "event_type"
    )
    return shares.toDF(
        "event_date", "event_type", "event_count", "day_share", "step_ratio"
    )


def set_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patent families by their combination of filing countries among the five main patent offices."""
    overlaps = datasets.count_set_overlaps(
        read_table(spark, data_dir, "patent_corpus"), FAMILY, COUNTRY, MAIN_OFFICES
    )
    return overlaps.toDF("countries", "families", "families_at_least")


def term_frequencies(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Return the most frequent document terms for each language."""
    return datasets.top_terms_by_group(
        read_table(spark, data_dir, "documents", spread=True), ["lang"], "text", top
    )


def classification_treemap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct patent applications by section, class and subclass of their main IPC code, with subtotals."""
    classified_patents = read_table(spark, data_dir, "patent_corpus").where(
        f"{IPC_CLASS} IS NOT NULL"
    )
    prefix_lengths = {"section": 1, "ipc_class": 3, "subclass": 4}
    ipc_levels = classified_patents.selectExpr(
        "application_num",
        *(
            f"left(ipc_main, {length}) AS {level}"
            for level, length in prefix_lengths.items()
        ),
    )
    return datasets.hierarchy_totals(
        ipc_levels, list(prefix_lengths), "count(DISTINCT application_num)"
    )
