"""DuckDB reference queries that tests compare with a stream's saved table once all input has been processed."""

STREAM_DAILY_USAGE = """
    SELECT user_id, make_timestamp(epoch_us(created_at) + 28800000000)::DATE AS usage_date, count(*) AS runs,
           sum(total_input_tokens)::BIGINT AS input_tokens, sum(total_output_tokens)::BIGINT AS output_tokens,
           sum(total_tokens)::BIGINT AS total_tokens
    FROM runs GROUP BY 1, 2
"""
