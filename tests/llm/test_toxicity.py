"""Tests for the label model on simulated votes and the classifier on held-out labels. All insults are synthetic."""

import zlib

import numpy as np
import pytest

from tallyforge.llm import queries
from tallyforge.llm.label_model import fit_label_model
from tallyforge.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tallyforge.llm.voters import ENGLISH_VOTERS, votes
from tests.llm.corpora import (
    documents,
    get_test_data_dir,
    read_test_rows,
    make_edge_case_documents,
    prose,
)
from tests.support.compare import assert_same_rows, to_tuples


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(100_000) < 0.2
    vote_probs = np.where(
        is_toxic[:, None], [0.7, 0.6, 0.5, 0.8, 0.4], [0.01, 0.02, 0.01, 0.05, 0.03]
    )
    vote_matrix = rng.random(vote_probs.shape) < vote_probs
    vote_matrix = np.column_stack(
        [vote_matrix, vote_matrix[:, 4] & (rng.random(len(is_toxic)) < 0.9)]
    )
    patterns, counts = np.unique(vote_matrix @ (1 << np.arange(6)), return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(patterns), np.nan), 6)
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [is_toxic[column].mean() for column in vote_matrix.T], abs=0.02
    )
    assert model.parents.tolist() == [-1, -1, -1, -1, -1, 4]
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    assert model.posterior(np.array([0b110000])) == pytest.approx(
        model.posterior(np.array([0b010000])), abs=0.02
    )


def test_pattern_voters_set_expected_bits(spark):
    texts = {
        "name_calling": "You're so useless",
        "dismissal": "oh SHUT UP",
        "threat": "we will hurt you",
    }
    texts |= {
        "masked_profanity": "sh*t",
        "stupidity": "“Idiot”",
        None: "a classic passage about Scunthorpe",
    }
    voter_names = [voter.name for voter in ENGLISH_VOTERS]
    expected = [
        (text, 1 << voter_names.index(name) if name else 0)
        for name, text in texts.items()
    ]
    assert_same_rows(
        documents(spark, list(enumerate(texts.values()))).select(
            "text", votes(ENGLISH_VOTERS)
        ),
        expected,
    )


def test_held_out_precision_and_recall(spark):
    result_df = queries.toxicity_scores(spark, get_test_data_dir("sf0.1"))
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    rows = to_tuples(result_df)
    labels = {row["doc_id"]: row["toxic"] for row in read_test_rows("labels", "sf0.1")}
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in rows
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3) for *_, score, predicted in rows
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    tp = outcomes.count((1, 1))
    assert tp >= 0.9 * (tp + outcomes.count((1, 0))) and tp >= 0.95 * (
        tp + outcomes.count((0, 1))
    )


def test_classifier_learns_terms_not_covered_by_voters(spark):
    clean_rows = [(i, prose(i, 40)) for i in range(400)] + make_edge_case_documents(
        1000
    )
    toxic_rows = [
        (
            500 + n,
            f"{prose(500 + n, 30)} stupid {('loser', 'scum')[n % 2]}" + " zorblat" * 3,
        )
        for n in range(60)
    ]
    model = train_toxicity(
        documents(spark, [*clean_rows, *toxic_rows]),
        training=TrainingConfig(max_examples=300),
    )
    docs_df = documents(
        spark,
        [*clean_rows, *toxic_rows, (600, f"{prose(600, 30)} zorblat zorblat zorblat")],
    )
    filtered_df = drop_toxic(docs_df, model, 0.3)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_documents(0)], ids=["empty", "odd"]
)
def test_predicts_non_toxic_without_positive_training_examples(spark, rows):
    docs_df = documents(spark, rows)
    labels_df = spark.createDataFrame(
        [(0, None), (None, 1), (4, 0), (4, 0), (5, 7), (99, 1)],
        "doc_id LONG, toxic INT",
    )
    scores_df = score_toxicity(docs_df, train_toxicity(docs_df, labels_df), 0.3)
    assert_same_rows(
        scores_df.select("doc_id", "predicted"), [(doc_id, 0) for doc_id, _ in rows]
    )
