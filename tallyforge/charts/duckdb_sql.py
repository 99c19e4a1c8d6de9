"""What the chart datasets hold, as DuckDB SQL over the input tables. The tests compare the two."""

from tallyforge.landscape.duckdb_sql import FILINGS

VALUE_HISTOGRAM = """
    WITH prices AS (
        SELECT l_extendedprice AS x, min(x) OVER () AS lo, max(x) OVER () AS hi FROM lineitem WHERE isfinite(x)
    ), counts AS (
        SELECT CASE WHEN hi = lo THEN 1 ELSE least(20, 1 + floor(round(20 * (x - lo) / (hi - lo), 9))) END AS bin,
               count(*) AS n
        FROM prices GROUP BY 1
    )
    SELECT bin::INTEGER AS bin, lo + (bin - 1) * (hi - lo) / 20 AS lower_edge, lo + bin * (hi - lo) / 20 AS upper_edge,
           coalesce(n, 0) AS frequency
    FROM (SELECT *, unnest(range(1, 21)) AS bin FROM (SELECT DISTINCT lo, hi FROM prices)) LEFT JOIN counts USING (bin)
"""

SHARE_SERIES = """
    WITH days AS (SELECT ts::DATE AS event_date, event_type, count(*) AS event_count
        FROM events WHERE ts NOTNULL GROUP BY ALL)
    SELECT today.*, today.event_count / sum(today.event_count) OVER (PARTITION BY today.event_date) AS day_share,
           today.event_count / yesterday.event_count AS step_ratio
    FROM days today LEFT JOIN days yesterday
        ON yesterday.event_date = today.event_date - 1 AND yesterday.event_type IS NOT DISTINCT FROM today.event_type
"""

SET_OVERLAPS = f"""
    WITH combinations AS (
        SELECT members, count(*) AS families
        FROM (SELECT list(DISTINCT country ORDER BY country) AS members FROM ({FILINGS})
              WHERE country IN ('中国', '美国', '日本', '德国', '韩国') GROUP BY family)
        GROUP BY members
    )
    SELECT array_to_string(own.members, ',') AS countries, own.families,
           sum(wider.families)::BIGINT AS families_at_least
    FROM combinations own JOIN combinations wider ON list_has_all(wider.members, own.members)
    GROUP BY own.members, own.families
"""

CLASSIFICATION_TREEMAP = f"""
    WITH nodes AS (
        SELECT section, ipc_class, subclass, (3 - bit_count(grouping(section, ipc_class, subclass)))::INTEGER AS depth,
               count(DISTINCT application_num) AS value, [section, ipc_class, subclass] AS place
        FROM (SELECT *, left(ipc_main, 1) AS section, left(ipc_main, 4) AS subclass FROM ({FILINGS}))
        WHERE ipc_class NOTNULL GROUP BY ROLLUP (section, ipc_class, subclass) HAVING count(*) > 0
    )
    SELECT child.* EXCLUDE (place), child.value / parent.value AS parent_share
    FROM nodes child
    LEFT JOIN nodes parent ON parent.depth = child.depth - 1
        AND parent.place[:parent.depth] = child.place[:child.depth - 1]
"""
