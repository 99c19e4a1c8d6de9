"""Merge and aggregate user ratings. Users may resubmit, and submissions can be late, duplicated or out of order."""

from pyspark.sql import DataFrame

from tallyforge.functions.expressions import aliased_columns
from tallyforge.operators.joins import null_safe_join
from tallyforge.plans.actions import run_concurrently
from tallyforge.plans.lineage import checkpoint
from tallyforge.runs.messages import RUN_KEYS
from tallyforge.sources.saved import SavedTable

FEEDBACK_KEYS = [*RUN_KEYS, "user_id"]

_IS_VALID = "coalesce(rating IN (1, -1), false)"


def get_latest_ratings(feedback_log: DataFrame) -> DataFrame:
    """Return the latest valid `rating` per thread, run and user."""
    return (
        feedback_log.where(_IS_VALID)
        .groupBy(*FEEDBACK_KEYS)
        .agg(*aliased_columns(rating="max_by(rating, struct(created_at, feedback_id))"))
    )


def rating_counts(feedback_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the latest ratings of each rated run in `runs` as `total`, `positive` and `negative`."""
    counts = aliased_columns(
        total="count(*)",
        positive="count_if(rating = 1)",
        negative="count_if(rating = -1)",
    )
    return (
        get_latest_ratings(feedback_log)
        .groupBy(*RUN_KEYS)
        .agg(*counts)
        .join(runs, RUN_KEYS, "semi")
    )


def _merge_submissions(submissions: DataFrame) -> DataFrame:
    sort_key = "struct(created_at, feedback_id)"
    aggregates = aliased_columns(
        feedback_id=f"min({sort_key}).feedback_id",
        latest=f"max_by(struct(rating, comment_text, created_at), {sort_key})",
        submissions="count(*)",
    )
    return (
        submissions.groupBy(*FEEDBACK_KEYS)
        .agg(*aggregates)
        .selectExpr(*FEEDBACK_KEYS, "feedback_id", "latest.*", "submissions")
    )


def merge_feedback(batch: DataFrame, output: str) -> DataFrame:
    """Upsert a batch of submissions into the feedback table under `output` and return that table.

    Each row keeps the id of the user's first submission for the run and the rating of the latest. Rows are recomputed
    from the full submission history, so batches can arrive in any order or be replayed after an interruption.
    Invalid submissions are written to the `rejected` table.
    """
    spark = batch.sparkSession
    accepted_table, rejected_table = (
        SavedTable(spark, f"{output}/{name}", ["feedback_id"])
        for name in ("submissions", "rejected")
    )
    deduplicated = checkpoint(batch.distinct())
    valid_submissions = history = deduplicated.where(_IS_VALID)
    if accepted_table.exists():
        history = (
            null_safe_join(
                accepted_table.read(),
                valid_submissions.selectExpr(*FEEDBACK_KEYS).distinct(),
                FEEDBACK_KEYS,
                "semi",
            )
            .unionByName(valid_submissions)
            .distinct()
        )
    feedback, *_ = run_concurrently(
        spark,
        lambda: SavedTable(spark, f"{output}/feedback", FEEDBACK_KEYS).upsert(
            _merge_submissions(history)
        ),
        lambda: accepted_table.upsert(valid_submissions),
        lambda: rejected_table.upsert(deduplicated.where(f"NOT {_IS_VALID}")),
    )
    return feedback
