"""Driver-side solvers that compute linear model weights from the input covariances.

The indicators of a categorical feature are mutually exclusive, so the block of the largest one (usually brand) is a
diagonal matrix minus an outer product. It is never materialized, so time and memory are linear in its cardinality.
"""

from dataclasses import dataclass

import numpy as np

# Directions with less than this fraction of an input's variance are treated as exact linear dependencies.
DEPENDENCY_CUTOFF = 1e-12
TOLERANCE = 1e-11
DAMPING = 1e-9


@dataclass(frozen=True)
class Covariance:
    """A block covariance matrix of general inputs followed by the indicators of one categorical feature.

    ``general`` is the dense block of the general inputs, ``cross`` holds each indicator's covariances with them (one
    row per indicator), and ``counts`` is the number of rows, out of ``n_rows``, in which each indicator is set.
    """

    general: np.ndarray
    cross: np.ndarray
    counts: np.ndarray
    n_rows: int

    @property
    def shares(self) -> np.ndarray:
        return self.counts / max(self.n_rows, 1)

    def diagonal(self) -> np.ndarray:
        return np.concatenate([np.diag(self.general), self.shares * (1 - self.shares)])

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        (general_weights, level_weights), shares = self._split(weights), self.shares
        level_product = self.cross @ general_weights + shares * (
            level_weights - shares @ level_weights
        )
        return np.concatenate(
            [self.general @ general_weights + level_weights @ self.cross, level_product]
        )

    def among(self, mask: np.ndarray) -> "Covariance":
        """Return the submatrix for the inputs selected by a boolean mask."""
        general_mask, level_mask = self._split(mask)
        return Covariance(
            self.general[general_mask][:, general_mask],
            self.cross[level_mask][:, general_mask],
            self.counts[level_mask],
            self.n_rows,
        )

    def solve(self, shift: np.ndarray, rhs: np.ndarray) -> np.ndarray:
        """Solve ``(self + diag(shift)) @ x = rhs``. The solution may not be unique if the inputs are collinear.

        Adding the intercept as an unknown makes the indicator block diagonal; a Schur complement then eliminates it.
        """
        (general_shift, level_shift), (general_rhs, level_rhs) = self._split(
            shift
        ), self._split(rhs)
        border = np.column_stack([self.cross, self.shares])
        pivots = self.shares + level_shift
        schur = -(border.T / pivots) @ border
        schur[:-1, :-1] += self.general + np.diag(general_shift)
        # Equivalent to 1 - sum(shares^2 / pivots), rearranged to avoid catastrophic cancellation.
        schur[-1, -1] = (
            self.n_rows - self.counts.sum()
        ) / self.n_rows + self.shares @ (level_shift / pivots)
        schur_rhs = np.append(general_rhs, 0.0) - (level_rhs / pivots) @ border
        if shift.all():
            solution = np.linalg.solve(schur, schur_rhs)
        else:
            scale = np.sqrt(np.append(np.diag(self.general), 1.0))
            eigvals, eigvecs = np.linalg.eigh(schur / np.outer(scale, scale))
            nonzero = eigvals > DEPENDENCY_CUTOFF * max(eigvals[-1], 1.0)
            solution = (
                eigvecs[:, nonzero]
                @ ((schur_rhs / scale) @ eigvecs[:, nonzero] / eigvals[nonzero])
                / scale
            )
        return np.concatenate([solution[:-1], (level_rhs - border @ solution) / pivots])

    def _split(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return values[: len(self.general)], values[len(self.general) :]


def solve_weights(
    covariance: Covariance,
    target_cov: np.ndarray,
    l1: float,
    l2: float,
    max_iter: int,
    warm_start: np.ndarray | None = None,
) -> np.ndarray:
    """Return the weights that minimize ``mse / 2 + l1 * sum(|w|) + l2 * sum(w^2) / 2``. Constant inputs get 0."""
    weights = np.zeros(len(target_cov))
    has_variance = covariance.diagonal() > 0
    if not has_variance.any():
        return weights
    covariance = covariance.among(has_variance)
    rhs = target_cov[has_variance]
    if l1 > 0:
        weights[has_variance] = _coordinate_descent(
            covariance,
            rhs,
            l1,
            l2,
            max_iter,
            (weights if warm_start is None else warm_start)[has_variance],
        )
    else:
        weights[has_variance] = covariance.solve(np.full(len(rhs), l2), rhs)
    return weights


def _soft_threshold(value: np.ndarray, threshold: float) -> np.ndarray:
    return np.sign(value) * np.maximum(np.abs(value) - threshold, 0.0)


def _coordinate_descent(
    covariance: Covariance,
    target_cov: np.ndarray,
    l1: float,
    l2: float,
    max_iter: int,
    weights: np.ndarray,
) -> np.ndarray:
    """Run coordinate descent (Friedman, Hastie and Tibshirani, 2010) until the KKT conditions hold."""
    diagonal = covariance.diagonal() + l2
    n_general = len(covariance.general)
    shares = covariance.shares
    tol = TOLERANCE * np.sqrt(diagonal) * np.max(np.abs(target_cov) / np.sqrt(diagonal))
    for _ in range(max_iter):
        neg_grad = target_cov - covariance @ weights - l2 * weights
        violates_kkt = (
            np.where(
                weights == 0,
                np.abs(neg_grad) - l1,
                np.abs(neg_grad - l1 * np.sign(weights)),
            )
            > tol
        )
        if not violates_kkt.any():
            break
        for i in np.flatnonzero(violates_kkt[:n_general]):
            new_weight = (
                _soft_threshold(neg_grad[i] + diagonal[i] * weights[i], l1)
                / diagonal[i]
            )
            neg_grad[:n_general] -= covariance.general[i] * (new_weight - weights[i])
            weights[i] = new_weight
        # With the intercept held fixed the indicator weights are decoupled, so update them all at once.
        partial_residual_cov = (target_cov - covariance @ weights)[
            n_general:
        ] + shares * weights[n_general:]
        weights[n_general:] = _soft_threshold(partial_residual_cov, l1) / (shares + l2)
        if (active := weights != 0).any():
            weights[active] = _newton_step(
                covariance.among(active), target_cov[active], l1, l2, weights[active]
            )
    return weights + 0.0


def _newton_step(
    covariance: Covariance,
    target_cov: np.ndarray,
    l1: float,
    l2: float,
    weights: np.ndarray,
) -> np.ndarray:
    """Update the non-zero weights by a line search along the Newton direction computed with their signs fixed.

    A full set of indicators is linearly dependent, so coordinate descent alone would converge very slowly.
    """
    neg_grad = target_cov - covariance @ weights - l2 * weights - l1 * np.sign(weights)
    step = covariance.solve(l2 + DAMPING * covariance.diagonal(), neg_grad)
    descent = neg_grad @ step
    if descent <= 0:
        return weights
    # The directional derivative rises from -descent to 0, and jumps wherever a weight crosses zero.
    crossing_indices = np.flatnonzero(-step / weights >= 1)
    crossing_indices = crossing_indices[
        np.argsort(-weights[crossing_indices] / step[crossing_indices])
    ]
    breakpoints = np.append(-weights[crossing_indices] / step[crossing_indices], 1.0)
    stationary_points = (
        1 - np.append(0.0, np.cumsum(2 * l1 * np.abs(step[crossing_indices]))) / descent
    )
    n_crossed = np.argmax(stationary_points <= breakpoints)
    if n_crossed and stationary_points[n_crossed] <= breakpoints[n_crossed - 1]:
        new_weights = weights + breakpoints[n_crossed - 1] * step
        new_weights[crossing_indices[n_crossed - 1]] = 0.0
        return new_weights
    return weights + stationary_points[n_crossed] * step
