"""Generative label model that estimates the probability a document is positive from noisy, correlated votes.

Within each class, votes follow a tree of pairwise dependencies (Chow and Liu, 1968), so redundant labelling
functions are not double-counted. The model is fitted by expectation-maximisation on vote pattern counts.
The number of patterns is bounded by the set of labelling functions, regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np

from tillsight.llm.training import sigmoid

SMOOTHING = 0.25
EM_ITERATIONS = 30


@dataclass(frozen=True)
class VoteTree:
    """Chow-Liu tree over the votes in one class. ``joint[a, b, i, j]`` is ``P(vote_i = a, vote_j = b)``."""

    joint: np.ndarray
    parents: dict[int, int]

    @classmethod
    def fit(
        cls, votes: np.ndarray, weights: np.ndarray, base_rates: np.ndarray
    ) -> "VoteTree":
        """Fit a maximum spanning tree on pairwise mutual information, smoothing towards ``base_rates``."""
        indicators = (1 - votes, votes)
        rates = (1 - base_rates, base_rates)
        joint = np.array(
            [[(a.T * weights) @ b for b in indicators] for a in indicators]
        )
        joint += (
            4 * SMOOTHING * np.array([[np.outer(a, b) for b in rates] for a in rates])
        )
        joint /= joint.sum(axis=(0, 1))
        marginal_product = joint.sum(axis=1, keepdims=True) * joint.sum(
            axis=0, keepdims=True
        )
        mutual_info = (joint * np.log(joint / marginal_product)).sum(axis=(0, 1))
        in_tree = np.arange(votes.shape[1]) == 0
        parents = {}
        while not in_tree.all():
            cut_weights = np.where(np.outer(~in_tree, in_tree), mutual_info, -np.inf)
            child, parent = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
            in_tree[child], parents[int(child)] = True, int(parent)
        return cls(joint, parents)

    @property
    def rates(self) -> np.ndarray:
        """Positive vote rate of each labelling function."""
        return self.joint[1].sum(axis=0)[:, 0]

    @property
    def correlations(self) -> np.ndarray:
        std = np.sqrt(self.rates * (1 - self.rates))
        return (self.joint[1, 1] - np.outer(self.rates, self.rates)) / np.outer(
            std, std
        )

    def log_likelihood(self, votes: np.ndarray) -> np.ndarray:
        observed = votes.astype(int).T
        conditional = self.joint / self.joint.sum(axis=0)
        edge_log_probs = (
            np.log(conditional[observed[child], observed[parent], child, parent])
            for child, parent in self.parents.items()
        )
        return sum(
            edge_log_probs,
            np.log(np.where(observed[0], self.rates[0], 1 - self.rates[0])),
        )


@dataclass(frozen=True)
class LabelModel:
    prior: float
    negative: VoteTree
    positive: VoteTree

    @property
    def accuracies(self) -> np.ndarray:
        """Precision of each labelling function: the probability that its positive vote is correct."""
        true_positives = self.prior * self.positive.rates
        return true_positives / (
            true_positives + (1 - self.prior) * self.negative.rates
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        log_likelihood_ratio = self.positive.log_likelihood(
            votes
        ) - self.negative.log_likelihood(votes)
        return sigmoid(np.log(self.prior / (1 - self.prior)) + log_likelihood_ratio)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to rows of binary ``votes``, weighted by ``counts``, with ``labels`` of 0, 1 or NaN (unknown).

    Labels are optional: EM is initialised by treating rows with two or more votes as positive. Known labels stay
    fixed, and the total weight of unlabelled rows is at most ten times that of labelled rows.
    """
    votes = votes.astype(float)
    unlabelled = np.isnan(labels)
    weights = counts * np.where(
        unlabelled,
        1,
        max(1, counts[unlabelled].sum() / (10 * max(counts[~unlabelled].sum(), 1))),
    )
    base_rates = (weights @ votes + SMOOTHING) / (weights.sum() + 2 * SMOOTHING)
    posterior = np.clip(votes.sum(axis=1) - 0.75, 0, 1)
    for _ in range(EM_ITERATIONS):
        pos_weights = weights * np.where(unlabelled, posterior, labels)
        prior = (pos_weights.sum() + SMOOTHING) / (weights.sum() + 2 * SMOOTHING)
        model = LabelModel(
            prior,
            VoteTree.fit(votes, weights - pos_weights, base_rates),
            VoteTree.fit(votes, pos_weights, base_rates),
        )
        posterior = model.posterior(votes)
    return model
