"""A generative model of a latent label and labeling function votes (Ratner et al., "Data Programming", 2016).

Given the label, each labeling function (LF) depends on at most one other. The dependencies form the tree with maximum
conditional mutual information (Chow and Liu, 1968), so correlated LFs are not counted as independent evidence.
"""

from dataclasses import dataclass

import numpy as np

_SMOOTHING = 0.1
_MAX_STEPS, _TOLERANCE = 200, 1e-7


def vote_matrix(patterns: np.ndarray, num_lfs: int) -> np.ndarray:
    """Unpack vote bitmasks into a binary matrix, with a trailing zero column that represents "no parent"."""
    return (patterns[:, None] >> np.arange(num_lfs + 1) & 1).astype(np.int8)


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    `firing[label, lf, parent_vote]` is the probability that an LF fires. An independent LF has parent -1.
    `accuracies` holds the probability that a text is toxic given that each LF fires, and `correlations` holds the
    residual correlations between votes after conditioning on the label.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability that a text is toxic for each vote pattern."""
        votes = vote_matrix(patterns, len(self.parents))
        log_odds = np.full(len(patterns), np.log(self.prior / (1 - self.prior)))
        for lf, parent in enumerate(self.parents):
            firing_probs = self.firing[:, lf, votes[:, parent]]
            log_prob_clean, log_prob_toxic = np.log(
                np.where(votes[:, lf], firing_probs, 1 - firing_probs)
            )
            log_odds += log_prob_toxic - log_prob_clean
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _max_spanning_forest(weights: np.ndarray, threshold: float) -> np.ndarray:
    """Build a maximum spanning forest with Prim's algorithm, using only edges with weight above `threshold`."""
    num_nodes = len(weights)
    parents = np.full(num_nodes, -1)
    best_weights = np.full(num_nodes, threshold)
    unvisited = set(range(num_nodes))
    while unvisited:
        unvisited.remove(
            current := max(sorted(unvisited), key=best_weights.__getitem__)
        )
        for node in unvisited:
            if weights[current, node] > best_weights[node]:
                parents[node], best_weights[node] = current, weights[current, node]
    return parents


def _estimate_parameters(
    votes: np.ndarray,
    counts: np.ndarray,
    toxic_probs: np.ndarray,
    learn_structure: bool,
) -> LabelModel:
    """Run the M-step: estimate the most likely model given each pattern's probability of being toxic."""
    weights = np.stack([1 - toxic_probs, toxic_probs]) * counts
    lf_indices = np.arange(votes.shape[1] - 1)
    fired_both = np.stack([(votes.T * weight) @ votes for weight in weights])
    totals = weights.sum(axis=1)[:, None, None]
    fired = np.diagonal(fired_both, axis1=1, axis2=2)
    fired_i = fired[:, :, None]
    fired_j = fired[:, None, :]
    # joint[a, b, label, i, j] counts the texts on which LF i voted a and LF j voted b.
    joint = (
        np.array(
            [
                [totals - fired_i - fired_j + fired_both, fired_j - fired_both],
                [fired_i - fired_both, fired_both],
            ]
        ).clip(0)
        + _SMOOTHING
    )
    expected = (
        joint.sum(axis=1, keepdims=True)
        * joint.sum(axis=0, keepdims=True)
        / joint.sum(axis=(0, 1))
    )
    mutual_info = (joint * np.log(joint / expected)).sum(axis=(0, 1, 2))[:-1, :-1]
    # Each edge adds two parameters, so its gain must exceed their Bayesian information criterion (BIC) penalty.
    parents = _max_spanning_forest(
        mutual_info, np.log(counts.sum() + 1) if learn_structure else np.inf
    )
    joint_with_parent = joint[:, :, :, lf_indices, parents]
    covariance = (joint[1, 1] - expected[1, 1]).sum(axis=0)[:-1, :-1]
    stddev = np.sqrt(np.diagonal(covariance).clip(1e-12))
    return LabelModel(
        prior=float((totals[1].item() + _SMOOTHING) / (totals.sum() + 1)),
        parents=parents,
        firing=np.moveaxis(joint_with_parent[1] / joint_with_parent.sum(axis=0), 0, -1),
        accuracies=(fired[1, :-1] + _SMOOTHING)
        / (fired[:, :-1].sum(axis=0) + 2 * _SMOOTHING),
        correlations=covariance / np.outer(stddev, stddev),
    )


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, labels: np.ndarray, num_lfs: int
) -> LabelModel:
    """Fit the model by expectation-maximization on the `counts` of distinct vote `patterns`.

    `labels` is 0 or 1 for patterns with a known label and NaN otherwise; all may be NaN. The first phase assumes
    independent LFs, so the second attributes to dependencies only the correlation that the label cannot explain.
    """
    votes = vote_matrix(patterns, num_lfs)
    is_labeled = ~np.isnan(labels)
    toxic_probs = np.where(is_labeled, labels, np.where(patterns > 0, 0.9, 0.0))
    for learn_structure in (False, True):
        for _ in range(_MAX_STEPS):
            model = _estimate_parameters(votes, counts, toxic_probs, learn_structure)
            toxic_probs, prev_probs = (
                np.where(is_labeled, labels, model.posterior(patterns)),
                toxic_probs,
            )
            if np.abs(toxic_probs - prev_probs).max(initial=0) < _TOLERANCE:
                break
    return model
