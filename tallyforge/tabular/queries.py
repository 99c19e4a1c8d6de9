"""Tabular queries over a data directory, covering the uploads in `stored_files` and the sales tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyforge.functions.values import parse_iso_date, parse_decimal
from tallyforge.operators.joins import null_safe_join
from tallyforge.plans.actions import run_concurrently
from tallyforge.plans.lineage import scratch_folder
from tallyforge.sources.exports import export_reports
from tallyforge.sources.files import read_stored_files
from tallyforge.sources.tables import read_table
from tallyforge.tabular import analyst, profiles, reports
from tallyforge.tabular.uploads import CsvUploads, WorkbookUploads

LINE_ITEM_NUMERIC_COLUMNS = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]

BOOKKEEPING_COLUMNS = {
    "ledger": [
        "entry_id",
        "booked_on",
        "account_id",
        "category",
        "amount",
        "paid",
        "note",
    ],
    "accounts": ["account_id", "name", "segment"],
}

# A booking matches every row for its account. Pre-aggregating duplicate accounts into counts avoids join fan-out.
MONTHLY_BOOKINGS = f"""
    WITH bookings AS (
        SELECT folder, account_id, category, {parse_iso_date("booked_on")} AS day, {parse_decimal("amount")} AS amount
        FROM ledger
    ), listings AS (
        SELECT folder, account_id, segment, count(*) AS copies FROM accounts GROUP BY ALL
    )
    SELECT trunc(day, 'month') AS month_start, segment, category,
           sum(copies) AS entries, count(DISTINCT folder, account_id) AS accounts,
           sum(amount * copies) AS total, sum(amount * copies) / sum(nvl2(amount, copies, NULL)) AS mean,
           min(amount) AS lowest, max(amount) AS highest
    FROM bookings JOIN listings USING (folder, account_id)
    WHERE day IS NOT NULL
    GROUP BY ALL
"""


def upload_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the uploaded CSV files as named, typed tables and describe their columns."""
    return CsvUploads(spark, output or scratch_folder(spark, "uploads")).ingest(
        read_stored_files(spark, data_dir, "upload")
    )


def workbook_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load every sheet of the uploaded workbooks as a typed table and describe its columns."""
    uploads = WorkbookUploads(spark, output or scratch_folder(spark, "workbooks"))
    return uploads.ingest(read_stored_files(spark, data_dir, "upload")).drop(
        "table_name"
    )


def upload_query_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sql: str = MONTHLY_BOOKINGS,
) -> DataFrame:
    """Run SQL across all uploaded ledgers and account lists, and export the result as CSV, JSON and Markdown."""
    tables = analyst.pooled_uploads(
        read_stored_files(spark, data_dir, "upload"), BOOKKEEPING_COLUMNS
    )
    result = analyst.run_sql(spark, tables, sql)
    return export_reports(
        result,
        output or scratch_folder(spark, "answer"),
        "result.csv",
        "result.json",
        "result.md",
    )


def table_inspection(
    spark: SparkSession, data_dir: str, table: str = "lineitem"
) -> DataFrame:
    """List a table's columns with their types and non-null counts."""
    return profiles.inspect_columns(read_table(spark, data_dir, table))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of the numeric `lineitem` columns."""
    return profiles.summarize_numeric_columns(
        read_table(spark, data_dir, "lineitem"), LINE_ITEM_NUMERIC_COLUMNS
    )


def numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and distinct counts of the numeric `lineitem` columns in a single pass."""
    return profiles.approx_numeric_summary(
        read_table(spark, data_dir, "lineitem"), LINE_ITEM_NUMERIC_COLUMNS
    )


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, distinct counts and the five most frequent values of order status, priority and date."""
    orders = read_table(spark, data_dir, "orders").selectExpr(
        "o_orderstatus", "o_orderpriority", "date(o_orderdate) AS o_orderdate"
    )
    return profiles.summarize_categories(orders, orders.columns)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total order value."""
    return reports.get_top_customers(
        *(
            read_table(spark, data_dir, name)
            for name in ("orders", "customer", "nation")
        )
    )


def monthly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum order value by year and priority, pivoted by calendar month."""
    orders = read_table(spark, data_dir, "orders")
    pivot = reports.pivot_by_month(
        orders, "o_orderdate", ["o_orderpriority"], "o_totalprice"
    )
    return pivot.withColumnRenamed("year", "order_year")


def running_total_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's global running total by date and global rank by amount."""
    orders = read_table(spark, data_dir, "orders").where(
        "o_orderdate IS NOT NULL AND abs(o_totalprice) < double('inf')"
    )
    totals, ranks = run_concurrently(
        spark,
        lambda: reports.running_totals(orders, "o_orderdate", "o_totalprice"),
        lambda: reports.descending_ranks(orders, "o_totalprice"),
    )
    enriched_orders = null_safe_join(
        null_safe_join(orders, totals, ["o_orderdate"]), ranks, ["o_totalprice"]
    )
    return enriched_orders.selectExpr(
        "o_orderkey", "running_total", "rank AS amount_rank"
    )


def customer_retention(
    spark: SparkSession, data_dir: str, year: int = 2000
) -> DataFrame:
    """Label each customer with orders as 'kept', 'lost' or 'gained', comparing orders before and since `year`."""
    orders = read_table(spark, data_dir, "orders").where("o_custkey IS NOT NULL")
    before, after = (
        orders.where(f"year(o_orderdate) {operator} {year:d}").selectExpr("o_custkey")
        for operator in ("<", ">=")
    )
    return reports.compare_membership(before, after)
