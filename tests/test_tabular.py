"""Tests for loading uploads as typed tables, running analyst SQL and profiling data."""

import io
import math
import zipfile
from datetime import UTC, date, datetime

import pytest

from tallyforge.sources.files import read_folders
from tallyforge.sources.saved import load
from tallyforge.sources.tables import read_table
from tallyforge.tabular import analyst, queries
from tallyforge.tabular.uploads import CsvUploads, WorkbookUploads
from tests.odd_rows.files import BUDGET_SHEET, workbook
from tests.support.compare import assert_same_rows, to_tuples
from tests.support.tables import read_exported_text, write_tree

STOCK_CSV = (
    "sku,unit price,since,sold\n"
    + "".join(f"{n},{n}.5,2026-01-0{n},TRUE\n" for n in range(1, 8))
    + "8,ragged\n"
)


def test_csv_ingestion_infers_schema_and_reports_invalid_input(spark, tmp_path):
    root = write_tree(
        tmp_path / "in",
        {"2026 stock.csv": STOCK_CSV, "notes.txt": "x", "old.csv": b"caf\xe9"},
    )
    uploads = CsvUploads(spark, tmp_path / "cache")
    uploads.ingest_paths([root, tmp_path / "gone.csv"])
    uploads.register("", "t_2026_stock")

    assert [dtype for _, dtype in spark.table("t_2026_stock").dtypes] == [
        "bigint",
        "double",
        "date",
        "boolean",
    ]
    assert to_tuples(uploads.sample("", "t_2026_stock")) == [
        (n, n + 0.5, date(2026, 1, n), True) for n in range(1, 6)
    ]
    assert_same_rows(
        uploads.ragged_records().select("record_number", "cells"),
        [(8, ["8", "ragged"])],
    )
    problems = uploads.problems().selectExpr(
        "substring_index(path, '/', -1)", "problem"
    )
    assert_same_rows(
        problems,
        [
            ("gone.csv", "missing"),
            ("notes.txt", "unsupported"),
            ("old.csv", "unreadable"),
        ],
    )


def test_only_changed_files_are_reloaded(spark, tmp_path):
    root = write_tree(tmp_path / "in", {"a.csv": "n\n1\n", "b.csv": "n\n2\n"})
    uploads = CsvUploads(spark, tmp_path / "cache")
    uploads.ingest_paths([root])
    write_tree(root, {"a.csv": "n\n1\n", "b.csv": "n\nx\ny\n"})
    catalog = uploads.ingest_paths([root])
    assert_same_rows(
        catalog.select("table_name", "column_type", "row_count"),
        [("a", "bigint", 1), ("b", "string", 2)],
    )
    assert_same_rows(uploads.table("", "b"), [("x",), ("y",)])
    assert (
        load(spark, tmp_path / "cache" / "records")
        .where("endswith(path, 'a.csv')")
        .count()
        == 2
    )


def test_workbook_ingestion_creates_table_per_sheet_and_reports_corrupt_input(
    spark, tmp_path
):
    workbook_bytes = workbook({"Budget": BUDGET_SHEET, "Broken": "<row>"})
    write_tree(
        tmp_path / "in",
        {
            "ann/a.xlsx": workbook_bytes,
            "ann/b.xlsx": workbook({"Budget": BUDGET_SHEET}),
            "ann/c.xlsx": workbook_bytes[:99],
        },
    )
    uploads = WorkbookUploads(spark, tmp_path / "out")
    uploads.ingest(read_folders(spark, tmp_path / "in"))
    table = uploads.table("ann", "Budget_1")
    assert table.dtypes == [
        ("item", "string"),
        ("sum", "double"),
        ("ok", "boolean"),
        ("R&D", "string"),
    ]
    assert_same_rows(
        table,
        [("R&D", 1.5, True, None), (None, None, None, None), ("3", -20.0, None, None)],
    )
    assert_same_rows(
        uploads.problems().select("path", "sheet"),
        [("a.xlsx", "Broken"), ("c.xlsx", None)],
    )


def test_sql_joins_csv_files_to_sheets_and_exports(spark, tmp_path):
    root = write_tree(
        tmp_path / "in",
        {"stock.csv": STOCK_CSV, "plan.xlsx": workbook({"Budget": BUDGET_SHEET})},
    )
    sql = 'SELECT item, since FROM stock JOIN Budget ON "unit price" = "sum"'
    analyst.query_files(
        spark, [root], sql, str(tmp_path / "cache"), str(tmp_path / "answer.csv")
    )
    assert read_exported_text(tmp_path / "answer.csv") == "item,since\nR&D,2026-01-01\n"


@pytest.mark.parametrize("piece_bytes", [1, 25, 1 << 20])
def test_csv_parsing_is_independent_of_split_size(spark, tmp_path, piece_bytes):
    text = '\ufeff\n"i\nd",note,n\r\n1,"a\nb",5\n\n2,x"y,6.5\n3,ragged\n4,"""\n\n,""z" w,\r\n5,last,"7'
    uploads = CsvUploads(spark, tmp_path / "cache")
    uploads.piece_bytes = piece_bytes
    catalog = uploads.ingest_paths(
        [write_tree(tmp_path / "in", {"t.csv": text, "bad.csv": b"a\n1\n2\n\xe9\n"})]
    )
    column_stats = catalog.select("column_name", "column_type", "row_count", "rejected")
    assert_same_rows(
        column_stats,
        [("i\nd", "bigint", 4, 1), ("note", "string", 4, 1), ("n", "double", 4, 1)],
    )
    expected_rows = [
        (1, "a\nb", 5.0),
        (2, 'x"y', 6.5),
        (4, '"\n\n,"z w', None),
        (5, "last", 7.0),
    ]
    assert to_tuples(uploads.sample("", "t")) == expected_rows
    assert_same_rows(
        uploads.ragged_records().select("record_number", "cells"),
        [(3, ["3", "ragged"])],
    )
    assert_same_rows(uploads.problems().select("problem"), [("unreadable",)])


def test_table_names_are_unique_and_skipped_inputs_are_logged(spark, tmp_path, caplog):
    files = {
        "a/Sales.csv": "x\n1\n",
        "b/sales.csv": "x\n200\n",
        "c/sales_1.csv": "x\n3\n",
        "_totals.csv": "x\n4\n",
    }
    files |= {
        "data.csv": "x\n5\n",
        "empty.csv": "",
        "b.xlsx": workbook({"Data": BUDGET_SHEET}),
    }
    files["a.xlsx"] = workbook({"Data": BUDGET_SHEET, "Data 1": BUDGET_SHEET})
    tables = analyst.load_file_tables(
        spark,
        [write_tree(tmp_path / "in", files), tmp_path / "gone"],
        tmp_path / "cache",
    )
    assert tables.keys() == {
        "Sales",
        "sales_1",
        "sales_1_1",
        "_totals",
        "data",
        "Data_",
        "Data_1",
        "Data_2",
    }
    sql = 'SELECT * FROM "Sales", sales_1, sales_1_1, _totals, data'
    assert to_tuples(analyst.run_sql(spark, tables, sql).toDF(*"abcde")) == [
        (1, 200, 3, 4, 5)
    ]
    assert "skipped 2" in caplog.text


def test_delimiters_timestamps_and_workbook_dates_are_detected(spark, tmp_path):
    cells = '<c s="1"><v>46082</v></c><c s="2"><v>46082.75</v></c><c s="3"><v>2</v></c>'
    header = "".join(
        f'<c t="inlineStr"><is><t>{name}</t></is></c>' for name in ("day", "at", "span")
    )
    formats = '<numFmt numFmtId="164" formatCode="d/m/yy h:mm"/>'
    formats += '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/>'
    styles = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 164, 165))
    with zipfile.ZipFile(
        io.BytesIO(workbook({"Plan": f"<row>{header}</row><row>{cells}</row>"}))
    ) as unstyled_zip:
        parts = {name: unstyled_zip.read(name) for name in unstyled_zip.namelist()}
    styles_relationship = b'<Relationship Id="s" Target="styles.xml"/></Relationships>'
    stylesheet = f"<styleSheet><numFmts>{formats}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>"
    parts["xl/styles.xml"] = stylesheet.encode()
    csv_files = {
        "de.csv": "a, b;at\n1,5;2026-03-01 18:00:00\nx;\n",
        "tabs.csv": 'a\tb\n"x\ty"\t2\n',
    }
    root = write_tree(tmp_path / "in", csv_files)
    with zipfile.ZipFile(root / "plan.xlsx", "w") as styled_zip:
        for name, content in parts.items():
            styled_zip.writestr(
                name, content.replace(b"</Relationships>", styles_relationship)
            )

    tables = analyst.load_file_tables(spark, [root], tmp_path / "cache")
    expected_timestamp = datetime(2026, 3, 1, 18, tzinfo=UTC)
    assert_same_rows(tables["de"], [("1,5", expected_timestamp), ("x", None)])
    assert_same_rows(tables["tabs"], [("x\ty", 2)])
    assert_same_rows(tables["Plan"], [(date(2026, 3, 1), expected_timestamp, 2.0)])


@pytest.mark.parametrize(
    "sql", ["SELECT nothing FROM numbers", "SELECT 1 FROM elsewhere", "SELEKT"]
)
def test_query_error_lists_tables_and_leaves_session_unchanged(spark, sql):
    with pytest.raises(analyst.QueryError, match="numbers: id"):
        analyst.run_sql(spark, {"numbers": spark.range(3)}, sql)
    assert not spark.catalog.tableExists("numbers")
    assert spark.sql('SELECT "text"').first()[0] == "text"


@pytest.mark.parametrize(
    "sql",
    [
        """SELECT DISTINCT upper(substring(trim("o_orderpriority"), 1, 3)), length(nullif(o_orderpriority, ''))
           FROM orders WHERE o_orderpriority LIKE '%-%' OR o_custkey IN (1, 2)""",
        """SELECT year(o_orderdate), extract(MONTH FROM o_orderdate + INTERVAL 1 DAY), count(DISTINCT o_custkey),
                  least(max(o_orderkey), 100), greatest(coalesce(min(o_custkey), 0), 1) FROM orders GROUP BY 1, 2""",
        """WITH big AS (SELECT o_custkey FROM orders WHERE o_totalprice BETWEEN 700 AND 1000)
           SELECT n_name, count(*) FROM customer JOIN nation ON c_nationkey = n_nationkey
           WHERE c_custkey IN (SELECT * FROM big INTERSECT SELECT c_custkey FROM customer) GROUP BY ROLLUP (n_name)""",
    ],
)
def test_standard_sql_matches_duckdb(spark, odd, sql):
    tables = {
        name: read_table(spark, odd.path, name)
        for name in ("orders", "customer", "nation")
    }
    assert_same_rows(analyst.run_sql(spark, tables, sql), odd.sql(sql))


def test_table_inspection_profiles_every_column(spark, odd):
    column_stats = queries.table_inspection(spark, odd.path, "customer")
    dtypes = {"c_custkey": "bigint", "c_name": "string", "c_nationkey": "int"}
    non_null_counts = {
        name: sum(row[name] is not None for row in odd.customer) for name in dtypes
    }
    assert_same_rows(
        column_stats,
        [
            (n, name, dtypes[name], True, 50, non_null_counts[name])
            for n, name in enumerate(dtypes, 1)
        ],
    )


def test_approximate_summary_is_within_error_bounds(spark, data):
    for name, count, distinct_count, *quartiles in queries.numeric_summary_approx(
        spark, data.path
    ).collect():
        values = sorted(
            row[name]
            for row in data.lineitem
            if row[name] is not None and math.isfinite(row[name])
        )
        assert count == (n := len(values))
        assert abs(distinct_count - len(set(values))) <= max(2, 0.05 * len(set(values)))
        for p, estimate in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = max(1, math.floor((p - 0.01) * n))
            max_rank = min(n, math.ceil((p + 0.01) * n) + 1)
            assert (
                values[min_rank - 1] <= estimate <= values[max_rank - 1]
                if values
                else estimate is None
            )
