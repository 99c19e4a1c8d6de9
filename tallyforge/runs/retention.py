"""Select and purge rows by thread or run, scoped to an owner."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.expressions import all_of, literal, aliased_columns
from tallyforge.operators.reshape import union_all
from tallyforge.plans.actions import run_concurrently
from tallyforge.runs.messages import RUN_KEYS
from tallyforge.sources.saved import save


def _join_on_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    join_columns = [column for column in RUN_KEYS if column in keys.columns]
    if not join_columns:
        raise ValueError("keys need a thread_id or a run_id column")
    owner_expr = "user_id" if "user_id" in keys.columns else "string(NULL)"
    aliased_keys = keys.selectExpr(
        *(f"{column} AS key_{column}" for column in join_columns),
        f"{owner_expr} AS key_owner",
    )
    conditions = [
        *(f"{column} = key_{column}" for column in join_columns),
        "key_owner IS NULL OR user_id = key_owner",
    ]
    return df.join(aliased_keys, F.expr(all_of(conditions)), how)


def select_owned_rows(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match `keys` on `thread_id`, `run_id` or both.

    A key with a `user_id` matches only that user's rows; a key without one matches rows of any user.
    """
    return _join_on_keys(df, keys, "semi")


def find_idle_threads(threads: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the `thread_id` and `user_id` of idle threads last updated before `cutoff`."""
    return threads.where(
        f"status = 'idle' AND updated_at < {literal(cutoff)}"
    ).selectExpr("thread_id", "user_id")


def purge(tables: Mapping[str, DataFrame], keys: DataFrame, output: str) -> DataFrame:
    """Copy each table to `output`, excluding rows matched by `select_owned_rows`. The inputs are never modified.

    Returns removed and retained row counts per table and thread. Retained rows are counted from the saved copies.
    """

    def purge_table(name: str) -> DataFrame:
        retained_rows = save(
            _join_on_keys(tables[name], keys, "anti"), f"{output}/{name}"
        )
        rows_by_flag = {"false": tables[name], "true": retained_rows}
        table_name_expr = f"{literal(name)} AS table_name"
        return union_all(
            df.selectExpr(table_name_expr, "thread_id", f"{flag} AS kept")
            for flag, df in rows_by_flag.items()
        )

    flagged_rows = union_all(
        run_concurrently(
            keys.sparkSession, *(partial(purge_table, name) for name in tables)
        )
    )
    counts = aliased_columns(
        rows_removed="count_if(NOT kept) - count_if(kept)", rows_kept="count_if(kept)"
    )
    return flagged_rows.groupBy("table_name", "thread_id").agg(*counts)
