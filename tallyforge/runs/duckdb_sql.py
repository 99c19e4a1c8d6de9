"""What the run reports return, as DuckDB SQL over the input tables. The tests compare the two."""

_NOW = "TIMESTAMPTZ '2026-04-01 00:00:00+00'"
_LOCAL_DAY = "make_timestamp(epoch_us(created_at) + 28800000000)::DATE"

_PRICES = """(VALUES ('heron-large', 8, 32, 0.8), ('big', 8, 32, 0.8), ('tern-pro', 3, 15, 0.3),
    ('heron-mini', 1, 4, 1))
    prices(priced_model, per_input, per_output, per_cached)"""

_COUNTERS = ", ".join(
    f"CASE WHEN json_type(value, '$.{name}') LIKE '%BIGINT' THEN (value ->> '$.{name}')::BIGINT ELSE 0 END AS {name}"
    for name in ("input_tokens", "output_tokens", "total_tokens", "cache_read_tokens")
)

_BUCKETS = f"""
    SELECT *, least(greatest(cache_read_tokens, 0), greatest(input_tokens, 0)) AS cached,
           ((greatest(input_tokens, 0) - cached) * per_input + output_tokens * per_output + cached * per_cached) / 1e6
               AS cost
    FROM (SELECT run_id, key AS model, {_COUNTERS}
          FROM (SELECT run_id, try_cast(token_usage_by_model AS JSON) AS used FROM runs), json_each(used)
          WHERE json_type(used) = 'OBJECT')
    LEFT JOIN {_PRICES} ON priced_model = lower(model)
"""

RUN_COSTS = f"""
    SELECT run_id, CASE WHEN summed NOTNULL THEN 'buckets' WHEN per_input NOTNULL THEN 'totals' ELSE 'none' END
           AS basis,
           coalesce(summed, (greatest(total_input_tokens, 0) * per_input + total_output_tokens * per_output) / 1e6)
               AS cost
    FROM runs
    LEFT JOIN (SELECT run_id, sum(cost) AS summed FROM ({_BUCKETS})
               WHERE input_tokens <> 0 OR output_tokens <> 0 GROUP BY run_id) USING (run_id)
    LEFT JOIN {_PRICES} ON priced_model = lower(model_name) AND (total_input_tokens <> 0 OR total_output_tokens <> 0)
"""

_PRICED_RUNS = f"SELECT * FROM runs JOIN ({RUN_COSTS}) USING (run_id)"

RUN_LISTING = f"""
    SELECT run_id, run.user_id,
           (row_number() OVER (PARTITION BY run.user_id ORDER BY run.created_at DESC, run_id DESC))::INTEGER
               AS position,
           count(*) OVER (PARTITION BY run.user_id) > 20 AS has_more, thread_id, display_name AS thread_title,
           run.status,
           greatest(epoch_us(CASE WHEN run.status IN ('pending', 'running') THEN {_NOW} ELSE run.updated_at END)
                    - epoch_us(run.created_at), 0) / 1e6 AS duration_seconds,
           total_tokens, cost, nullif(left(error, 300), '') AS error_excerpt
    FROM ({_PRICED_RUNS}) run LEFT JOIN threads_meta USING (thread_id)
    QUALIFY position <= 20
"""

OWNER_STATS = f"""
    SELECT holder.user_id, count(run_id) AS total_runs,
           count(*) FILTER (status IN ('pending', 'running')) AS active_runs,
           count(*) FILTER (status IN ('error', 'timeout')) AS failed_runs,
           (SELECT count(*) FROM threads_meta WHERE user_id IS NOT DISTINCT FROM holder.user_id) AS total_threads,
           count(DISTINCT assistant_id) AS total_agents, coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens,
           coalesce(sum(cost), 0) AS total_cost
    FROM (SELECT user_id FROM runs UNION SELECT user_id FROM threads_meta) holder
    LEFT JOIN ({_PRICED_RUNS}) run ON run.user_id IS NOT DISTINCT FROM holder.user_id
    GROUP BY holder.user_id
"""

DAILY_USAGE = f"""
    SELECT calendar.user_id, usage_date, count(run_id) AS runs,
           coalesce(sum(total_input_tokens), 0)::BIGINT AS input_tokens,
           coalesce(sum(total_output_tokens), 0)::BIGINT AS output_tokens,
           coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens, coalesce(sum(cost), 0) AS cost
    FROM (SELECT user_id, DATE '2026-03-19' + unnest(range(14))::INTEGER AS usage_date
          FROM (SELECT DISTINCT user_id FROM runs)) calendar
    LEFT JOIN ({_PRICED_RUNS}) run ON run.user_id IS NOT DISTINCT FROM calendar.user_id AND usage_date = {_LOCAL_DAY}
    GROUP BY calendar.user_id, usage_date
"""

USAGE_BY_MODEL = f"""
    WITH buckets AS ({_BUCKETS}), parts AS (
        SELECT user_id, model, buckets.total_tokens, input_tokens, cache_read_tokens, cost
        FROM buckets JOIN runs USING (run_id)
        UNION ALL SELECT user_id, model_name, total_tokens, 0, 0, cost FROM ({_PRICED_RUNS})
        WHERE model_name <> '' AND total_tokens > 0 AND run_id NOT IN (SELECT run_id FROM buckets)
    )
    SELECT user_id, model, count(*) AS runs, sum(total_tokens)::BIGINT AS tokens,
           sum(input_tokens)::BIGINT AS input_tokens,
           sum(cache_read_tokens)::BIGINT AS cache_read_tokens, sum(cost) AS cost
    FROM parts GROUP BY user_id, model
"""

THREAD_TOKEN_USAGE = f"""
    WITH ended AS (SELECT * FROM runs WHERE status IN ('success', 'error')), parts AS (
        SELECT thread_id, unnest(['total', 'total', 'total', 'caller', 'caller', 'caller']) AS breakdown,
               unnest(['all', 'input', 'output', 'lead_agent', 'subagent', 'middleware']) AS name,
               unnest([total_tokens, total_input_tokens, total_output_tokens,
                       lead_agent_tokens, subagent_tokens, middleware_tokens]) AS tokens
        FROM ended
        UNION ALL SELECT thread_id, 'model', coalesce(model, nullif(model_name, ''), 'unknown'),
                         coalesce(bucket.total_tokens, ended.total_tokens)
        FROM ended LEFT JOIN ({_BUCKETS}) bucket USING (run_id)
    )
    SELECT thread_id, breakdown, name, sum(tokens)::BIGINT AS tokens, count(*) AS runs FROM parts GROUP BY 1, 2, 3
"""

STUCK_RUNS = f"""
    SELECT run_id, thread_id, status, CASE WHEN lease_expires_at IS NULL THEN 'no_lease' ELSE 'expired' END AS reason,
           (epoch_us({_NOW}) - epoch_us(lease_expires_at)) / 1e6 AS overdue_seconds
    FROM runs
    WHERE status IN ('pending', 'running') AND created_at <= {_NOW} AND coalesce(overdue_seconds > 10, true)
"""

FEEDBACK_UPSERT = """
    SELECT thread_id, run_id, user_id, first(log.feedback_id ORDER BY log.created_at, log.feedback_id) AS feedback_id,
           last(rating ORDER BY log.created_at, log.feedback_id) AS rating,
           last(comment_text ORDER BY log.created_at, log.feedback_id) AS comment_text,
           max(created_at) AS created_at, count(DISTINCT log.feedback_id) AS submissions
    FROM feedback_log log WHERE rating IN (1, -1) GROUP BY thread_id, run_id, user_id
"""

FEEDBACK_STATS = f"""
    SELECT thread_id, run_id, count(*) AS total, count(*) FILTER (rating = 1) AS positive,
           count(*) FILTER (rating = -1) AS negative
    FROM ({FEEDBACK_UPSERT}) SEMI JOIN runs USING (thread_id, run_id) GROUP BY ALL
"""

_IS_EXPIRING = """EXISTS (
    SELECT 1 FROM threads_meta thread
    WHERE thread.thread_id = own.thread_id AND thread.status = 'idle'
      AND thread.updated_at < TIMESTAMPTZ '2026-02-01 00:00:00+00'
      AND (thread.user_id IS NULL OR thread.user_id = own.user_id))"""

EXPIRING_RUNS = f"SELECT run_id, thread_id, user_id, status, total_tokens, created_at FROM runs own WHERE {_IS_EXPIRING}"

THREAD_PURGE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, thread_id, count(*) FILTER (gone) AS rows_removed,
           count(*) FILTER (NOT gone) AS rows_kept
    FROM (SELECT thread_id, {_IS_EXPIRING} AS gone FROM {table} own) GROUP BY thread_id
    """ for table in ("run_events", "runs", "feedback_log"))
