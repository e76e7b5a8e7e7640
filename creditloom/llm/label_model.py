"""Generative label model that estimates the accuracies and correlations of noisy voters (labeling functions).

The true label is latent. Conditioned on it, each voter depends on at most one other voter, following a Chow-Liu
forest that maximizes mutual information over strongly correlated pairs, so redundant voters aren't double-counted.
The model is fitted to vote pattern counts by expectation-maximization. Any known labels act as anchors: they also
inform unlabelled rows with the same vote pattern, which prevents a large unlabelled set from outweighing them.
"""

from dataclasses import dataclass, field, replace

import numpy as np

UNKNOWN = -1

# Weaker correlations are attributed to the label. Otherwise the label would not be identifiable from votes alone.
MIN_CORRELATION = 0.5

_EM_ITERATIONS = 100
_PSEUDO_COUNT = 2.0


@dataclass(frozen=True)
class LabelModel:
    """The prior of label 1, each voter's parent, and vote probabilities indexed by ``(voter, label, parent's vote)``.

    ``accuracies`` holds the probability that a voter is correct when it votes. ``correlations`` holds the
    class-conditional vote correlations, averaged over both labels. ``anchors`` maps each vote pattern to its
    counts of known labels 0 and 1.
    """

    prior: float
    parents: np.ndarray
    chances: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray
    anchors: dict[bytes, np.ndarray] = field(default_factory=dict)

    def posterior(self, votes: np.ndarray, known_labels: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes, or its label if known."""
        parent_votes = np.where(
            self.parents >= 0, votes[:, self.parents], False
        ).astype(int)
        vote_probs = self.chances[np.arange(votes.shape[1]), :, parent_votes]
        log_likelihood = np.log(
            np.where(votes[:, :, None], vote_probs, 1 - vote_probs)
        ).sum(axis=1)
        log_odds = (
            np.log(self.prior / (1 - self.prior))
            + log_likelihood[:, 1]
            - log_likelihood[:, 0]
        )
        negative_counts, positive_counts = (
            np.array([self.anchors.get(row.tobytes(), (0, 0)) for row in votes])
            .reshape(-1, 2)
            .T
        )
        anchored_probs = (
            positive_counts + _PSEUDO_COUNT * (0.5 + 0.5 * np.tanh(log_odds / 2))
        ) / (negative_counts + positive_counts + _PSEUDO_COUNT)
        return np.where(known_labels == UNKNOWN, anchored_probs, known_labels)


def _max_spanning_forest(mutual_info: np.ndarray) -> np.ndarray:
    """Return each voter's parent (-1 for roots) in the maximum spanning forest of positive edges, using Prim's algorithm."""
    parents = np.full(len(mutual_info), -1)
    visited = np.arange(len(mutual_info)) == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, mutual_info, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = (
            parent if cut_weights[parent, child] > 0 else -1
        ), True
    return parents


def _estimate_parameters(
    votes: np.ndarray, expected_counts: np.ndarray, is_positive_voter: np.ndarray
) -> LabelModel:
    """Run the M-step: estimate model parameters from expected counts indexed by ``(label, pattern)``."""
    voter_ids = np.arange(votes.shape[1])
    class_totals = expected_counts.sum(axis=1) + _PSEUDO_COUNT
    # The prior assumes a voter fires three times as often on its own label as on the other.
    base_rates = np.minimum(
        (expected_counts.sum(axis=0) @ votes + 0.5) / class_totals.sum(), 0.6
    )
    prior_rates = base_rates * np.where(
        is_positive_voter == np.array([[False], [True]]), 1.5, 0.5
    )
    vote_rates = (expected_counts @ votes + _PSEUDO_COUNT * prior_rates) / class_totals[
        :, None
    ]

    one_hot_votes = np.stack([~votes, votes]).astype(float)
    marginals = np.stack([1 - vote_rates, vote_rates], axis=1)
    independent_joint = marginals[:, :, None, :, None] * marginals[:, None, :, None, :]
    joint_counts = np.stack(
        [
            (one_hot_votes.mT * class_counts)[:, None] @ one_hot_votes[None]
            for class_counts in expected_counts
        ]
    )
    joint = (joint_counts + _PSEUDO_COUNT * independent_joint) / class_totals[
        :, None, None, None, None
    ]
    class_priors = class_totals / class_totals.sum()
    stddev = np.sqrt(vote_rates * (1 - vote_rates))
    correlations = np.tensordot(
        class_priors,
        (joint - independent_joint)[:, 1, 1] / (stddev[:, :, None] * stddev[:, None]),
        1,
    )
    mutual_info = np.tensordot(
        class_priors, (joint * np.log(joint / independent_joint)).sum(axis=(1, 2)), 1
    )
    parents = _max_spanning_forest(
        mutual_info * (np.abs(correlations) >= MIN_CORRELATION)
    )

    parent_joint = joint[:, :, :, parents, voter_ids]
    conditional_probs = np.where(
        parents >= 0,
        parent_joint[:, :, 1] / parent_joint.sum(axis=2),
        vote_rates[:, None],
    )
    label_vote_joint = class_priors[:, None] * vote_rates
    accuracies = label_vote_joint[
        is_positive_voter.astype(int), voter_ids
    ] / label_vote_joint.sum(axis=0)
    return LabelModel(
        class_priors[1],
        parents,
        conditional_probs.transpose(2, 0, 1),
        accuracies,
        correlations,
    )


def fit(
    votes: np.ndarray,
    known_labels: np.ndarray,
    counts: np.ndarray,
    is_positive_voter: np.ndarray,
) -> LabelModel:
    """Fit the model to vote patterns, given each pattern's label (or :data:`UNKNOWN`) and row count.

    ``is_positive_voter`` marks the voters that vote for label 1. Unknown labels are initialized by majority vote.
    """
    anchors = {}
    for pattern, label, count in zip(votes, known_labels, counts, strict=True):
        if label != UNKNOWN:
            anchors.setdefault(pattern.tobytes(), np.zeros(2))[label] += count
    posterior = np.where(
        known_labels == UNKNOWN,
        votes @ np.where(is_positive_voter, 1, -1) > 0,
        known_labels,
    ).astype(float)
    for _ in range(_EM_ITERATIONS):
        model = replace(
            _estimate_parameters(
                votes, counts * np.stack([1 - posterior, posterior]), is_positive_voter
            ),
            anchors=anchors,
        )
        posterior = model.posterior(votes, known_labels)
    return model
