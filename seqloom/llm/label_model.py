"""A generative label model that estimates the probability of a latent label from votes.

Dependencies between voters, conditional on the label, follow the strong edges of the maximum mutual
information spanning tree (Chow and Liu, 1968). This avoids double-counting correlated voters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EM_ROUNDS = 100

# Weaker edges are pruned because they would explain away the agreement that identifies the label.
MIN_CORRELATION = 0.4

# Smoothing prior: the pseudo-count of votes added to each estimate, and their assumed accuracy.
_PRIOR_VOTES, _PRIOR_ACCURACY = 0.5, 0.9


@dataclass(frozen=True)
class LabelModel:
    """A fitted model. ``rates[label, voter, parent fired]`` is the probability that a voter fires.

    A voter with no parent has -1 in ``parents``. ``accuracies`` holds the probability that a voter
    is correct when it fires, and ``correlations`` the pairwise within-label voter correlations.
    """

    balance: np.ndarray
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        unlabelled_counts: np.ndarray,
        labelled_counts: np.ndarray,
        polarities: np.ndarray,
    ) -> LabelModel:
        """Fit the model by expectation-maximisation, initialised from the majority vote.

        ``votes`` has one binary row per vote pattern. ``unlabelled_counts[pattern]`` and
        ``labelled_counts[pattern, label]`` count the documents with that pattern. ``polarities``
        holds the label each voter votes for. If labelled documents exist, the total weight of the
        unlabelled ones is capped at theirs, so the latent label cannot drift to another attribute.
        """
        if labelled_counts.any():
            unlabelled_counts = unlabelled_counts * min(
                1, labelled_counts.sum() / max(1, unlabelled_counts.sum())
            )
        weights = labelled_counts
        if not labelled_counts.sum(axis=0).all():
            majority = votes @ (2 * polarities - 1) > 0
            weights = labelled_counts + unlabelled_counts[:, None] * np.column_stack(
                [~majority, majority]
            )
        for _ in range(EM_ROUNDS):
            model = cls._estimated(votes, weights.T, polarities)
            p_positive = model.posterior(votes)
            weights = labelled_counts + unlabelled_counts[:, None] * np.column_stack(
                [1 - p_positive, p_positive]
            )
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        rates = self.rates[
            :, np.arange(votes.shape[1]), _get_parent_votes(votes, self.parents)
        ]
        log_lik_0, log_lik_1 = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return logistic(
            log_lik_1 - log_lik_0 + np.log(self.balance[1] / self.balance[0])
        )

    @classmethod
    def _estimated(
        cls, votes: np.ndarray, weights: np.ndarray, polarities: np.ndarray
    ) -> LabelModel:
        """Run the M-step, using ``weights[label, pattern]`` as the expected document counts."""
        one_hot = np.stack([1 - votes, votes], axis=2).astype(float)
        label_totals = weights.sum(axis=1) + 1
        prior = np.where(polarities == [[0], [1]], _PRIOR_ACCURACY, 1 - _PRIOR_ACCURACY)
        vote_counts = weights @ votes + _PRIOR_VOTES * prior
        marginal_rates = vote_counts / label_totals[:, None]

        joint = (
            np.einsum("lp,pia,pjb->lijab", weights, one_hot, one_hot, optimize=True)
            + 1e-9
        )
        independent = joint.sum(4, keepdims=True) * joint.sum(3, keepdims=True)
        independent /= joint.sum((3, 4), keepdims=True)
        parents = _maximum_spanning_tree(
            (joint * np.log(joint / independent)).sum((0, 3, 4))
        )
        covariance = (joint - independent)[..., 1, 1].sum(axis=0)
        std = np.sqrt(np.maximum(np.diag(covariance), 1e-6))
        correlations = covariance / np.outer(std, std)
        parents[
            np.abs(correlations[np.arange(len(polarities)), parents]) < MIN_CORRELATION
        ] = -1

        parent_votes = _get_parent_votes(votes, parents)
        parent_votes = np.stack([1 - parent_votes, parent_votes], axis=2)
        parent_counts = np.einsum("lp,pjg->ljg", weights, parent_votes)
        pair_counts = np.einsum(
            "lp,pjg->ljg", weights, parent_votes * votes[:, :, None]
        )
        return cls(
            balance=label_totals / label_totals.sum(),
            parents=parents,
            rates=(pair_counts + marginal_rates[:, :, None]) / (parent_counts + 1),
            accuracies=vote_counts[polarities, np.arange(len(polarities))]
            / vote_counts.sum(axis=0),
            correlations=correlations,
        )


def logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree (Prim's algorithm); -1 for node 0."""
    parents = np.full(len(weights), -1)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(np.argmax(cut_weights), weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
