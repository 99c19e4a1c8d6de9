"""Document queries over the `stored_files` and `pages` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.documents import articles, feeds, markdown
from tallyforge.plans.lineage import scratch_folder
from tallyforge.sources.files import read_stored_files
from tallyforge.sources.tables import read_table


def paper_feed_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the stored Atom result pages into a clean table of papers."""
    return feeds.ingest_feeds(
        read_stored_files(spark, data_dir, "feed"),
        output or scratch_folder(spark, "papers"),
    )


def report_reference_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sources_per_file: int = markdown.SOURCES_PER_FILE,
) -> DataFrame:
    """Merge each report's chapter source lists into one deduplicated, renumbered list."""
    reports = read_stored_files(spark, data_dir, "report")
    return markdown.write_source_lists(
        reports, output or scratch_folder(spark, "sources"), sources_per_file
    )


def article_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, main text and a Markdown version from raw web pages."""
    return articles.extract_articles(
        read_table(spark, data_dir, "pages", spread=True).selectExpr("page_id", "html")
    )


def document_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the outline of each Markdown report file, or a short preview if it has no headings."""
    return markdown.extract_outlines(
        read_stored_files(spark, data_dir, "report").where("endswith(path, '.md')")
    )
