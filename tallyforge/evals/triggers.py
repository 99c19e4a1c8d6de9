"""Trigger tests that check whether a skill triggers on its intended queries and no others."""

from fractions import Fraction

from pyspark.sql import DataFrame

from tallyforge.functions import json
from tallyforge.functions.expressions import literal, aliased_columns
from tallyforge.operators.joins import with_group_aggregates
from tallyforge.operators.sequences import key_total, look_back, row_number

TRIAL_FIELDS = {
    "iteration": json.integer,
    "query": json.string,
    "should_trigger": json.boolean,
    "triggered": json.is_true,
}

_LABELLED = "query IS NOT NULL AND should_trigger IS NOT NULL"


def compute_trigger_rates(trials: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Compute trigger rates per query and iteration and check them against labels. Failed trials count as untriggered."""
    return (
        trials.where(f"iteration IS NOT NULL AND {_LABELLED}")
        .groupBy("folder", "iteration", "query", "should_trigger")
        .agg(*aliased_columns(trials="count(*)", fired="count_if(triggered)"))
        .selectExpr(
            "*",
            "fired / trials AS trigger_rate",
            f"(trigger_rate >= {literal(threshold)}) = should_trigger AS passes",
        )
    )


def score_iterations(rates: DataFrame) -> DataFrame:
    """Score each iteration in the output of `compute_trigger_rates` and flag the best one per folder.

    Scores include the number of passing queries and a trial-level confusion matrix.
    """
    scores = rates.groupBy("folder", "iteration").agg(
        *aliased_columns(
            queries="count(*)",
            passed="count_if(passes)",
            tp="sum(if(should_trigger, fired, 0))",
            fp="sum(if(should_trigger, 0, fired))",
            tn="sum(if(should_trigger, 0, trials - fired))",
            fn="sum(if(should_trigger, trials - fired, 0))",
        )
    )
    return with_group_aggregates(
        scores, ["folder"], best="min(struct(-passed, iteration)).iteration"
    ).selectExpr(
        *scores.columns,
        "coalesce(try_divide(tp, tp + fp), 1) AS precision_rate",
        "coalesce(try_divide(tp, tp + fn), 1) AS recall_rate",
        "(tp + tn) / (tp + fp + tn + fn) AS accuracy",
        "iteration = best AS is_best",
    )


def holdout_split(
    trials: DataFrame, test_fraction: Fraction = Fraction(2, 5), seed: int = 42
) -> DataFrame:
    """Split queries into train and test sets, stratified by folder and label, with at least one test query per stratum.

    Queries are ordered by a seeded hash of their text, so the split is deterministic across runs and clusters.
    """
    queries = (
        trials.where(_LABELLED)
        .selectExpr("folder", "query", "should_trigger")
        .distinct()
    )
    query_hash = f"xxhash64({seed:d}, query)"
    ranked = look_back(
        queries,
        ["folder", "should_trigger"],
        [query_hash, "query"],
        block=f"shiftright({query_hash}, 52)",
        place=row_number(),
        stratum_size=key_total("1"),
    )
    test_size = f"greatest(1, stratum_size * {test_fraction.numerator} div {test_fraction.denominator})"
    return ranked.selectExpr(
        *queries.columns,
        f"if(place <= {test_size}, 'test', 'train') AS subset",
        "stratum_size",
        f"{test_size} AS test_size",
    )
