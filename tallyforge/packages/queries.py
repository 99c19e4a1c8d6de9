"""Package jobs over the `package` area of a data folder's `stored_files`."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.packages import contents, manifests, review, scanning
from tallyforge.packages.manifests import ByNames, ByPattern, ByRequiredToken
from tallyforge.plans.lineage import scratch_folder
from tallyforge.sources.files import read_stored_files

SAVED_SEARCHES = {
    "select": ByNames(["chart-maker", "data-maker"]),
    "required": ByRequiredToken("report", "chart|data"),
    "pattern": ByPattern("slides?|search"),
    "invalid": ByPattern("data ("),
}


def package_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Review every package's manifest, security findings, links and tests, and decide whether it can be published."""
    reviews_df = review.review_packages(
        read_stored_files(spark, data_dir, "package"),
        output_dir or scratch_folder(spark, "reviews"),
    )
    return reviews_df.drop("digest")


def package_security_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scan every package's paths, bytes and text against security rules and block packages with critical findings."""
    return scanning.report_security(
        read_stored_files(spark, data_dir, "package"),
        output_dir or scratch_folder(spark, "scan"),
    )


def package_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every package with a digest that does not depend on file order or location."""
    return contents.digest_packages(read_stored_files(spark, data_dir, "package"))


def package_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links between each package's files, flagging missing targets, escaping paths and orphaned resources."""
    return contents.audit_links(read_stored_files(spark, data_dir, "package"))


def catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four saved searches of the skill catalog: by exact name, by required token, and by pattern."""
    return manifests.search_catalog(
        read_stored_files(spark, data_dir, "package"), SAVED_SEARCHES
    )
