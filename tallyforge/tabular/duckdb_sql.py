"""What the table reports return, as DuckDB SQL over the input tables. The tests compare the two."""

NUMERIC_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(x) AS value_count, count(*) - count(x) AS null_count, avg(x) AS mean,
           stddev_samp(x) AS stddev, min(x) AS min_value, quantile_cont(x, 0.25) AS q25,
           quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q75, max(x) AS max_value
    FROM (SELECT CASE WHEN isfinite({column}) THEN {column} END AS x FROM lineitem)
    """ for column in ("l_quantity", "l_extendedprice", "l_discount", "l_tax"))

CATEGORICAL_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, coalesce(position, 1)::INTEGER AS position, value,
           coalesce(n, 0) AS frequency, coalesce(100 * n / (value_count + null_count), 0) AS percent,
           value_count, distinct_count, null_count
    FROM (SELECT count({value}) AS value_count, count(DISTINCT {value}) AS distinct_count,
                 count(*) - count({value}) AS null_count FROM orders)
    LEFT JOIN (SELECT {value} AS value, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, {value}) AS position
               FROM orders WHERE {value} NOTNULL GROUP BY 1) ON position <= 5
    """
    for column, value in {
        "o_orderstatus": "o_orderstatus",
        "o_orderpriority": "o_orderpriority",
        "o_orderdate": "strftime(o_orderdate, '%Y-%m-%d')",
    }.items()
)

TOP_CUSTOMERS = """
    SELECT c_custkey, (row_number() OVER (ORDER BY round(sum(o_totalprice), 2) DESC, c_custkey))::INTEGER AS position,
           c_name, n_name, count(*) AS order_count, sum(o_totalprice) AS revenue, avg(o_totalprice) AS mean_order
    FROM orders JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey
    WHERE isfinite(o_totalprice)
    GROUP BY c_custkey, c_name, n_name
    QUALIFY position <= 10
"""

_MONTHS = ", ".join(
    f"sum(o_totalprice) FILTER (month(o_orderdate) = {m} AND isfinite(o_totalprice)) AS m{m:02d}"
    for m in range(1, 13)
)

MONTHLY_PIVOT = f"""
    SELECT year(o_orderdate)::INTEGER AS order_year, o_orderpriority, {_MONTHS}
    FROM orders WHERE o_orderdate NOTNULL GROUP BY ALL
"""

RUNNING_TOTAL_RANK = """
    SELECT o_orderkey, sum(o_totalprice) OVER (ORDER BY o_orderdate) AS running_total,
           rank() OVER (ORDER BY o_totalprice DESC) AS amount_rank
    FROM orders WHERE o_orderdate NOTNULL AND isfinite(o_totalprice)
"""

CUSTOMER_RETENTION = """
    WITH earlier AS (SELECT o_custkey FROM orders WHERE o_custkey NOTNULL AND year(o_orderdate) < 2000),
    later AS (SELECT o_custkey FROM orders WHERE o_custkey NOTNULL AND year(o_orderdate) >= 2000)
    SELECT *, 'kept' AS membership FROM (FROM earlier INTERSECT FROM later)
    UNION ALL SELECT *, 'lost' FROM (FROM earlier EXCEPT FROM later)
    UNION ALL SELECT *, 'gained' FROM (FROM later EXCEPT FROM earlier)
"""
