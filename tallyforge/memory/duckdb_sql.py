"""DuckDB reference queries over the input tables, used by the tests to verify the simpler memory jobs."""

from tallyforge.functions.duckdb_sql import trim

CONSOLIDATION_CANDIDATES = f"""
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY user_id, agent_name, category) AS group_size,
               (row_number() OVER (PARTITION BY user_id, agent_name, category ORDER BY seq, fact_id))::INTEGER
                   AS position
        FROM (SELECT * REPLACE ({trim("category")} AS category) FROM memory_facts)
        WHERE category NOT IN ('', 'correction')
    )
    SELECT user_id, agent_name, fact_id, category,
           (dense_rank() OVER (PARTITION BY user_id, agent_name ORDER BY group_size DESC, category))::INTEGER
               AS group_rank,
           group_size, position
    FROM members WHERE group_size >= 8 AND position <= 8
    QUALIFY group_rank <= 3
"""

FACT_SEARCH = """
    WITH hits AS (
        SELECT *, CASE WHEN isfinite(confidence) THEN least(greatest(confidence, 0), 1) ELSE 0.5 END AS usable,
               unnest(CASE WHEN category = 'preference' THEN ['any', 'preference'] ELSE ['any'] END) AS search_name
        FROM memory_facts WHERE contains(lower(content), 'python')
    )
    SELECT search_name, user_id, agent_name, fact_id,
           (row_number() OVER (PARTITION BY search_name, user_id, agent_name ORDER BY usable DESC, seq,
           fact_id))::INTEGER
               AS position,
           usable AS confidence
    FROM hits QUALIFY position <= 5
"""
