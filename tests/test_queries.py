"""Check each named query against an independent reference implementation in DuckDB SQL or brute-force Python."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pytest
from pyspark import inheritable_thread_target

from tallyforge.catalog import PACKAGES, get_all_queries, get_package_queries
from tests.support.compare import assert_same_rows

# These queries have no exact expected rows, so each package's test module checks their properties instead.
PROPERTY_TESTED_QUERIES = {
    "article_extraction",
    "consolidation_change_set",
    "eval_holdout_split",
    "industry_benchmark_approx",
    "landscape_study_run",
    "model_fact_extraction",
    "numeric_summary_approx",
    "stage_topics",
    "table_inspection",
    "topic_evolution",
}


def _load_reference_implementations(module_template: str, to_attr_name) -> dict:
    references = {}
    for package in PACKAGES:
        members = (
            vars(import_module(module_template.format(package)))
            if find_spec(module_template.format(package))
            else {}
        )
        references |= {
            name: members[to_attr_name(name)]
            for name in get_package_queries(package)
            if to_attr_name(name) in members
        }
    return references


SQL_REFERENCES = _load_reference_implementations("tallyforge.{}.duckdb_sql", str.upper)
BRUTE_FORCE_REFERENCES = _load_reference_implementations("tests.brute_force.{}", str)
EXPECTED_COLUMNS = dict(
    line.split(": ", 1)
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


@pytest.fixture(scope="module")
def result_of(spark, data_folder, request):
    """Run the selected queries concurrently in a thread pool, since each is too small to use all cores."""

    def run_query(name, folder):
        result_df = get_all_queries()[name](spark, folder.path)
        assert (
            name not in EXPECTED_COLUMNS
            or ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_COLUMNS[name]
        )
        return result_df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "result_of" in item.fixturenames
    ]
    query_args = [(case["name"], data_folder(case["data"])) for case in cases]
    pool = ThreadPoolExecutor(4)
    futures = {
        args: pool.submit(inheritable_thread_target(spark)(run_query), *args)
        for args in query_args
    }
    yield lambda name, folder: futures[name, folder].result()
    pool.shutdown(cancel_futures=True)


def test_every_query_has_exactly_one_validation_method():
    assert sorted(
        [*SQL_REFERENCES, *BRUTE_FORCE_REFERENCES, *PROPERTY_TESTED_QUERIES]
    ) == sorted(get_all_queries())


@pytest.mark.parametrize("name", SQL_REFERENCES)
def test_matches_sql_reference(result_of, data, name):
    result = result_of(name, data)
    expected = data.sql(SQL_REFERENCES[name])
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)
    assert result.num_rows or not data.has_every_case


@pytest.mark.parametrize("name", BRUTE_FORCE_REFERENCES)
def test_matches_brute_force_reference(result_of, data, name):
    assert_same_rows(result_of(name, data), BRUTE_FORCE_REFERENCES[name](data))
    assert result_of(name, data).num_rows or not data.has_every_case
