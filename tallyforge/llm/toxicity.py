"""Toxicity scoring with weak supervision.

Voters (labelling functions) vote on every document. A label model estimates each voter's reliability from vote pattern
counts and converts votes to probabilistic labels. These train a linear classifier over terms, the only model used at
inference. Optional gold labels are used to mine voters for cases the configured ones miss and to anchor the label model.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.expressions import aliased_columns
from tallyforge.llm.label_model import LabelModel, fit_label_model, sigmoid
from tallyforge.llm.rows import IDENTITY, broadcast_if_small
from tallyforge.llm.terms import TermMatrix, find_terms, select_predictive_terms
from tallyforge.llm.voters import ENGLISH_VOTERS, Voter, mine_lexicon, votes
from tallyforge.llm.words import tokenize_normalized, map_text_batches
from tallyforge.plans.lineage import checkpoint
from tallyforge.plans.sharing import share_exchange

_MINED_VOTER_THRESHOLDS = {"some_abuse": 0.5, "much_abuse": 0.9, "constant_abuse": 1.3}
_MAX_SWEEPS, _TOLERANCE = 300, 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Votes are counted over all documents; only the two fits below use hash-based samples.

    Lexicons are mined from at most `max_labels` documents with gold labels, and the classifier is fitted on at most
    `max_examples` documents with probabilistic labels. Each fit considers the `max_terms` most predictive terms.
    """

    voters: Sequence[Voter] = ENGLISH_VOTERS
    max_labels: int = 50_000
    max_examples: int = 50_000
    max_terms: int = 4096
    l1: float = 0.3
    l2: float = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over term emphasis, with the voters and label model used to train it."""

    weights: dict[str, float]
    bias: float
    voters: Sequence[Voter]
    label_model: LabelModel

    def score(self) -> Column:
        """Return the probability that the full `text` is toxic. Null or empty text is scored as matching no terms."""
        terms = list(self.weights)
        weights = np.array(list(self.weights.values()))
        bias = self.bias

        def score_batch(texts: pa.Array) -> pa.Array:
            text_ids, term_ids, emphases = find_terms(tokenize_normalized(texts), terms)
            return pa.array(
                sigmoid(
                    bias
                    + np.bincount(text_ids, emphases * weights[term_ids], len(texts))
                )
            )

        return map_text_batches(lambda: score_batch, "DOUBLE")


def fit_classifier(
    matrix: TermMatrix, l1: float, l2: float
) -> tuple[dict[str, float], float]:
    """Fit an elastic-net logistic regression on soft labels by coordinate descent and return its weights and bias.

    Weights are constrained to be non-negative so that benign terms cannot offset toxic ones.
    """
    targets = matrix.targets
    columns = list(matrix.columns.values())
    weights = np.zeros(len(matrix.columns))
    bias = np.log((targets.sum() + 0.01) / (len(targets) - targets.sum() + 1))
    logits = np.full(len(targets), bias)
    for sweep in range(_MAX_SWEEPS):
        # Weights are sparse, so terms outside the active set are only revisited on periodic full sweeps.
        is_full_sweep, max_step = sweep % 10 == 0, 0.0
        for term in range(len(weights)) if is_full_sweep else np.flatnonzero(weights):
            rows, emphases = columns[term]
            probs = sigmoid(logits[rows])
            gradient = emphases @ (targets[rows] - probs) - l1 - l2 * weights[term]
            step = min(
                max(
                    gradient / (emphases**2 @ (probs * (1 - probs)) + l2),
                    -1,
                    -weights[term],
                ),
                1,
            )
            weights[term], max_step = weights[term] + step, max(max_step, abs(step))
            logits[rows] += step * emphases
        probs = sigmoid(logits)
        step = np.clip((targets - probs).sum() / (probs @ (1 - probs) + 1), -1, 1)
        bias, logits = bias + step, logits + step
        if is_full_sweep and max_step < _TOLERANCE:
            break
    return {
        term: float(weight)
        for term, weight in zip(matrix.columns, weights)
        if weight > 0
    }, float(bias)


def _sample_by_hash(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample up to `limit` rows with the lowest key hashes, filtering out most other rows before the shuffle."""
    num_buckets = max(df.count(), 1)
    candidates = df.where(f"pmod(xxhash64({key}), {num_buckets}) < {2 * limit:d}")
    return broadcast_if_small(
        candidates.orderBy(F.expr(f"pmod(xxhash64({key}), {num_buckets})"), key).limit(
            limit
        )
    )


def _mined_voters(labelled_df: DataFrame, training: TrainingConfig) -> list[Voter]:
    """Build voters with increasing thresholds over a shared lexicon.

    The lexicon combines the configured voters' terms with terms mined from the toxic texts those voters miss.
    """
    uncovered_matrix = select_predictive_terms(
        checkpoint(share_exchange(labelled_df).where(votes(training.voters) == 0)),
        training.max_terms,
    )
    terms = mine_lexicon(uncovered_matrix) + [
        term for voter in training.voters for term in voter.terms
    ]
    return [
        Voter(name, terms, threshold)
        for name, threshold in _MINED_VOTER_THRESHOLDS.items()
    ]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a toxicity model on the `text` of `docs` and optional gold labels (`doc_id`, `toxic`).

    Labels that are null, neither 0 nor 1, or for unknown documents are ignored; conflicting labels resolve to toxic.
    Rows are deduplicated by id and text. With no training signal, every text scores close to 0.
    """
    texts = docs.selectExpr("doc_id", "text", f"{IDENTITY} AS doc")
    voters = list(training.voters)
    if labels is None:
        texts_with_targets = texts.selectExpr("*", "double(NULL) AS target")
    else:
        valid_labels = (
            labels.where("int(toxic) IN (0, 1)")
            .groupBy("doc_id")
            .agg(*aliased_columns(target="double(max(int(toxic)))"))
        )
        gold_labels = _sample_by_hash(valid_labels, "doc_id", training.max_labels)
        voters += _mined_voters(
            texts.join(gold_labels, "doc_id").withColumnRenamed("doc_id", "key"),
            training,
        )
        texts_with_targets = texts.join(gold_labels, "doc_id", "left")

    votes_df = checkpoint(
        texts_with_targets.select(
            "doc", "target", votes(voters).alias("votes")
        ).distinct()
    )
    sort_keys = [("votes", "ascending"), ("target", "ascending")]
    vote_counts = (
        votes_df.groupBy("votes", "target").count().toArrow().sort_by(sort_keys)
    )
    label_model = fit_label_model(
        *(vote_counts[name].to_numpy() for name in ("votes", "count", "target")),
        len(voters),
    )

    posterior_udf = F.arrow_udf(
        lambda patterns: pa.array(label_model.posterior(patterns.to_numpy())), "DOUBLE"
    )
    examples = _sample_by_hash(
        votes_df.select("doc", posterior_udf("votes").alias("target")),
        "doc",
        training.max_examples,
    )
    train_df = checkpoint(texts.join(examples, "doc").withColumnRenamed("doc", "key"))
    matrix = select_predictive_terms(train_df, training.max_terms)
    return ToxicityModel(
        *fit_classifier(matrix, training.l1, training.l2), voters, label_model
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Score each row on `text` alone and return `doc_id`, `score` and `predicted` (1 if `score` >= `threshold`)."""
    scored_df = docs.select("doc_id", model.score().alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Filter `docs` to rows that score below `threshold`, keeping all columns. Does not shuffle."""
    return docs.where(model.score() < threshold)
