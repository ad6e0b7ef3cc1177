"""Generative label model for weak supervision, and a linear classifier trained on its posteriors.

Conditioned on the latent label, the voters (labelling functions) form a dependency tree that maximizes mutual
information (Chow and Liu, 1968). Correlated voters are therefore not double-counted as independent evidence.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillsight.llm.kernels.arrays import from_lists
from tillsight.llm.kernels.voters import CLEAN, TOXIC

N_VOTE_VALUES = 3
# Additive smoothing: the pseudocount added to every cell of a pairwise vote contingency table.
SMOOTHING = 0.05


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class LabelModel:
    """Chow-Liu label model. ``joint[y, i, a, j, b]`` is P(voter i votes a, voter j votes b | label y)."""

    prior: float
    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, parents: np.ndarray | None = None
    ) -> "LabelModel":
        """Fit the smoothed maximum-likelihood model from expected counts with the same layout as ``joint``."""
        totals = counts[:, 0, :, 0, :].sum(axis=(1, 2)) + SMOOTHING * N_VOTE_VALUES**2
        joint = (counts + SMOOTHING) / totals.reshape(2, 1, 1, 1, 1)
        prior = float(totals[1] / totals.sum())
        return cls(
            prior, joint, _build_dependency_tree(joint) if parents is None else parents
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is toxic, given its votes."""
        log_odds = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        for voter, parent in enumerate(self.parents):
            table = self.joint[:, voter, :, parent, :]
            likelihood = (
                table.sum(axis=2, keepdims=True)
                if parent == voter
                else table / table.sum(axis=1, keepdims=True)
            )
            log_ratio = np.broadcast_to(
                np.log(likelihood[1] / likelihood[0]), (N_VOTE_VALUES, N_VOTE_VALUES)
            )
            log_odds += log_ratio[votes[:, voter], votes[:, parent]]
        return sigmoid(log_odds)

    def accuracies(self) -> np.ndarray:
        """Return each voter's estimated accuracy, excluding abstentions."""
        weighted = (
            np.einsum("yiaib->yia", self.joint)
            * np.array([1 - self.prior, self.prior])[:, None, None]
        )
        return (weighted[0, :, CLEAN] + weighted[1, :, TOXIC]) / weighted[
            :, :, [CLEAN, TOXIC]
        ].sum(axis=(0, 2))

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between voters, controlling for the label."""
        values = np.arange(N_VOTE_VALUES) - 1.0
        means = np.einsum("yiaib,a->yi", self.joint, values)
        covariances = (
            np.einsum("yiajb,a,b->yij", self.joint, values, values)
            - means[:, :, None] * means[:, None, :]
        )
        variances = np.einsum("yiaib,a->yi", self.joint, values**2) - means**2
        class_priors = np.array([1 - self.prior, self.prior])
        std_devs = np.sqrt(class_priors @ variances)
        return np.tensordot(class_priors, covariances, 1) / np.outer(std_devs, std_devs)


def _build_dependency_tree(joint: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum spanning tree over mutual information. The root is its own parent."""
    marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
        axis=2, keepdims=True
    )
    mutual_info = (joint * np.log(joint / marginal_product)).sum(axis=(0, 2, 4))
    parents = np.zeros(len(mutual_info), int)
    visited = np.arange(len(mutual_info)) == 0
    while not visited.all():
        frontier = np.where(np.outer(visited, ~visited), mutual_info, -np.inf)
        parent, voter = np.unravel_index(frontier.argmax(), frontier.shape)
        parents[voter], visited[voter] = parent, True
    return parents


def expected_counts(
    batches: Iterable[pa.RecordBatch],
    model: LabelModel | None,
    unlabelled_weight: float,
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's expected counts (the E-step) from ``votes, label, count`` rows.

    Labelled rows use their label. Unlabelled rows use the model's posterior, or majority vote if there is no model.
    """
    counts = None
    for batch in filter(len, batches):
        votes = from_lists(batch["votes"])
        labels = batch["label"].fill_null(-1).to_numpy()
        predicted = (
            model.posterior(votes)
            if model
            else (votes == TOXIC).sum(axis=1) > (votes == CLEAN).sum(axis=1)
        )
        p_toxic = np.where(labels < 0, predicted, labels)
        weights = batch["count"].to_numpy() * np.where(
            labels < 0, unlabelled_weight, 1.0
        )
        one_hot = np.eye(N_VOTE_VALUES)[votes].reshape(len(votes), -1)
        batch_counts = np.stack(
            [
                (one_hot.T * weights * p_class) @ one_hot
                for p_class in (1 - p_toxic, p_toxic)
            ]
        )
        counts = batch_counts if counts is None else counts + batch_counts
    if counts is not None:
        yield pa.record_batch({"counts": [counts.tobytes()]})


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float, max_iter: int = 100
) -> np.ndarray:
    """Fit L2-regularized logistic regression to soft targets with damped Newton steps. The intercept comes last."""
    inputs = np.hstack([features, np.ones((len(features), 1))])
    penalties = np.append(np.full(features.shape[1], l2_penalty), 1e-2)

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + penalties @ weights**2 / 2

    weights = np.zeros(inputs.shape[1])
    for _ in range(max_iter):
        probs = sigmoid(inputs @ weights)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + np.diag(penalties)
        step = np.linalg.solve(
            hessian, inputs.T @ (probs - targets) + penalties * weights
        )
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-9:
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-7:
            break
    return weights
