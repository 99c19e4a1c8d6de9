"""Usage and cost reports over the runs table. A null `user_id` is treated as a separate owner."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import literal, aliased_columns
from tallyforge.functions.text import first_non_empty
from tallyforge.functions.values import MICROS_PER_SECOND, micros_between, to_local_time
from tallyforge.operators.joins import null_safe_join
from tallyforge.operators.ranking import top_k
from tallyforge.operators.reshape import union_all
from tallyforge.runs.pricing import PRICES, Price, bucket_cost, with_buckets, with_costs

IS_ACTIVE = "status IN ('pending', 'running')"
IS_FAILED = "status IN ('error', 'timeout')"

DAY_TOTALS = {
    "runs": "count(*)",
    "input_tokens": "sum(total_input_tokens)",
    "output_tokens": "sum(total_output_tokens)",
    "total_tokens": "sum(total_tokens)",
}

# (breakdown, name) -> source column in the runs table for that row of the thread usage report.
_USAGE_LINES = {
    ("total", "all"): "total_tokens",
    ("total", "input"): "total_input_tokens",
    ("total", "output"): "total_output_tokens",
    ("caller", "lead_agent"): "lead_agent_tokens",
    ("caller", "subagent"): "subagent_tokens",
    ("caller", "middleware"): "middleware_tokens",
}


def list_runs(
    runs: DataFrame,
    threads: DataFrame,
    now: datetime,
    page_size: int = 20,
    offset: int = 0,
    status: str | None = None,
    prices: Sequence[Price] = PRICES,
) -> DataFrame:
    """Return one page of runs per owner, newest first. Costs and thread titles are added only after pagination."""
    filtered_runs = (
        runs if status is None else runs.where(f"status = {literal(status)}")
    )
    page_end = offset + page_size
    page = (
        top_k(filtered_runs, ["user_id"], "created_at DESC, run_id DESC", page_end + 1)
        .selectExpr(
            "*", f"max(position) OVER (PARTITION BY user_id) > {page_end:d} AS has_more"
        )
        .where(f"position > {offset:d} AND position <= {page_end:d}")
    )
    elapsed_micros = micros_between(
        "created_at", f"if({IS_ACTIVE}, {literal(now)}, updated_at)"
    )
    titles = threads.selectExpr("thread_id", "display_name AS thread_title")
    return null_safe_join(
        with_costs(page, prices), titles, ["thread_id"], "left"
    ).selectExpr(
        "run_id",
        "user_id",
        "position",
        "has_more",
        "thread_id",
        "thread_title",
        "status",
        f"greatest({elapsed_micros}, 0) / {MICROS_PER_SECOND} AS duration_seconds",
        "total_tokens",
        "cost",
        "nullif(left(error, 300), '') AS error_excerpt",
    )


def owner_totals(
    runs: DataFrame, threads: DataFrame, prices: Sequence[Price] = PRICES
) -> DataFrame:
    """Compute summary metrics for every owner of a run or thread."""
    agent_totals = (
        with_costs(runs, prices)
        .groupBy("user_id", "assistant_id")
        .agg(
            *aliased_columns(
                runs="count(*)",
                active=f"count_if({IS_ACTIVE})",
                failed=f"count_if({IS_FAILED})",
                tokens="sum(total_tokens)",
                cost="sum(cost)",
            )
        )
    )
    return (
        union_all([agent_totals, threads.selectExpr("user_id", "thread_id")])
        .groupBy("user_id")
        .agg(
            *aliased_columns(
                total_runs="sum(runs)",
                active_runs="sum(active)",
                failed_runs="sum(failed)",
                total_threads="count(thread_id)",
                total_agents="count(assistant_id)",
                total_tokens="sum(tokens)",
                total_cost="sum(cost)",
            )
        )
        .fillna(0)
    )


def usage_per_day(
    runs: DataFrame,
    last_day: date,
    days: int = 14,
    offset_minutes: int = 0,
    prices: Sequence[Price] = PRICES,
) -> DataFrame:
    """Aggregate daily runs, tokens and cost per owner for `days` local days through `last_day`, zero-filling gaps."""
    first_day = last_day - timedelta(days - 1)
    # Filter on a UTC timestamp range to allow predicate pushdown.
    start_utc = datetime.combine(first_day, time(), UTC) - timedelta(
        minutes=offset_minutes
    )
    recent_runs = runs.where(
        f"created_at >= {literal(start_utc)} AND created_at < {literal(start_utc + timedelta(days))}"
    )
    local_day = aliased_columns(
        usage_date=f"date({to_local_time('created_at', offset_minutes)})"
    )
    daily_totals = (
        with_costs(recent_runs, prices)
        .groupBy("user_id", *local_day)
        .agg(*aliased_columns(**DAY_TOTALS, cost="sum(cost)"))
    )
    date_range = f"sequence({literal(first_day)}, {literal(last_day)})"
    date_spine = (
        runs.selectExpr("user_id")
        .distinct()
        .selectExpr("*", f"explode({date_range}) AS usage_date")
    )
    return null_safe_join(
        date_spine, daily_totals, ["user_id", "usage_date"], "left"
    ).fillna(0)


def usage_per_model(runs: DataFrame, prices: Sequence[Price] = PRICES) -> DataFrame:
    """Aggregate tokens, cache reads, runs and cost per owner and model. Runs without buckets use `model_name`."""
    exploded_buckets = with_costs(runs, prices).selectExpr(
        "*", "explode_outer(buckets) AS bucket"
    )
    return (
        exploded_buckets.where(
            "bucket IS NOT NULL OR (model_name != '' AND total_tokens > 0)"
        )
        .groupBy(
            "user_id", *aliased_columns(model="coalesce(bucket.model, model_name)")
        )
        .agg(
            *aliased_columns(
                runs="count(*)",
                tokens="sum(coalesce(bucket.total_tokens, total_tokens))",
                input_tokens="sum(coalesce(bucket.input_tokens, 0))",
                cache_read_tokens="sum(coalesce(bucket.cache_read_tokens, 0))",
                cost=f"sum(if(bucket IS NULL, cost, {bucket_cost(prices, 'bucket')}))",
            )
        )
    )


def usage_per_thread(runs: DataFrame, include_running: bool = False) -> DataFrame:
    """Aggregate each thread's tokens by direction, caller and model.

    Covers runs that ended in success or error, plus running ones if `include_running` is set.
    """
    statuses = (
        "('success', 'error', 'running')" if include_running else "('success', 'error')"
    )
    counter_structs = ", ".join(
        f"struct('{breakdown}' AS breakdown, '{name}' AS name, {counter} AS tokens)"
        for (breakdown, name), counter in _USAGE_LINES.items()
    )
    fallback_model = first_non_empty("model_name", "'unknown'")
    model_structs = f"""if(size(buckets) > 0,
        transform(buckets, bucket -> struct('model' AS breakdown, bucket.model AS name, bucket.total_tokens AS tokens)),
        array(struct('model' AS breakdown, {fallback_model} AS name, total_tokens AS tokens)))"""
    usage_rows = with_buckets(runs.where(f"status IN {statuses}")).selectExpr(
        "thread_id", f"inline(concat(array({counter_structs}), {model_structs}))"
    )
    return usage_rows.groupBy("thread_id", "breakdown", "name").agg(
        *aliased_columns(tokens="sum(tokens)", runs="count(*)")
    )


def find_stuck_runs(
    runs: DataFrame, now: datetime, grace_period: timedelta = timedelta(seconds=10)
) -> DataFrame:
    """Find active runs whose worker lease is missing or expired more than `grace_period` ago."""
    is_lease_lost = (
        f"lease_expires_at IS NULL OR lease_expires_at < {literal(now - grace_period)}"
    )
    return runs.where(
        f"{IS_ACTIVE} AND created_at <= {literal(now)} AND ({is_lease_lost})"
    ).selectExpr(
        "run_id",
        "thread_id",
        "status",
        "if(lease_expires_at IS NULL, 'no_lease', 'expired') AS reason",
        f"{micros_between('lease_expires_at', literal(now))} / {MICROS_PER_SECOND} AS overdue_seconds",
    )
