"""Least squares regression with L1 and L2 penalties.

The cross products of a design's inputs and the target are sufficient statistics for these fits. They are
computed in one pass for all designs and folds, so additional penalties and folds need no further scans,
regardless of the number of indicators.
"""

import math
import operator
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from tillsight.ml.design import Design, FeatureLayout
from tillsight.ml.encoding import Folds, learn_designs
from tillsight.ml.solvers import Covariance, solve_weights
from tillsight.ml.stages import LinearModel
from tillsight.operators.cross_products import (
    Basis,
    CrossProducts,
    compute_cross_products,
)

MAX_ITER = 5000


@dataclass(frozen=True)
class Penalty:
    """Regularization term ``l1 * sum(|w|) + (l2 + ridge / n) * sum(w^2) / 2``, added to half the MSE over n rows.

    ``ridge`` is therefore relative to the sum of squared errors, and its effect shrinks as n grows.
    """

    l1: float = 0.0
    l2: float = 0.0
    ridge: float = 0.0

    @classmethod
    def elastic_net(cls, strength: float, l1_ratio: float) -> "Penalty":
        return cls(l1=strength * l1_ratio, l2=strength * (1 - l1_ratio))

    def quadratic(self, n_rows: int) -> float:
        return self.l2 + self.ridge / n_rows


@dataclass(frozen=True)
class Solution:
    """Fitted intercept and weights for a design, ordered as numeric terms followed by indicators."""

    design: Design
    intercept: float
    weights: np.ndarray

    def model(self) -> LinearModel:
        return LinearModel.of(
            self.design, intercept=self.intercept, weights=self.weights.tolist()
        )


class LeastSquares:
    """The regression of ``actual`` on a design's inputs, built from cross products whose first term is the target."""

    def __init__(self, design: Design, sums: CrossProducts) -> None:
        self.design, self.n_rows = design, sums.n_rows
        self._means = sums.means()
        self._joint, order = _covariance_with_largest_category_last(sums)
        is_input = order > 0
        self._order, self._covariance = order[is_input] - 1, self._joint.among(is_input)
        target_cov = self._joint @ (1.0 - is_input)
        self.target_variance = float(target_cov[0])
        self._with_target = target_cov[1:]

    def target_covariances(self) -> np.ndarray:
        """Return the population covariance of every input with the target."""
        return self._in_design_order(self._with_target)

    def solve(
        self,
        penalty: Penalty,
        max_iter: int = MAX_ITER,
        warm_start: Solution | None = None,
    ) -> Solution:
        """Minimize the penalized objective. The intercept is not penalized; ``warm_start`` may speed up convergence."""
        if not self.n_rows:
            return Solution(self.design, math.nan, np.zeros(self.design.width))
        l2 = penalty.quadratic(self.n_rows)
        initial_weights = warm_start.weights[self._order] if warm_start else None
        solver_weights = solve_weights(
            self._covariance,
            self._with_target,
            penalty.l1,
            l2,
            max_iter,
            initial_weights,
        )
        weights = self._in_design_order(solver_weights)
        return Solution(
            self.design, float(self._means[0] - weights @ self._means[1:]), weights
        )

    def mse(self, solution: Solution) -> float | None:
        """Return a solution's mean squared error on these rows. It must share the design but may be fit on any rows."""
        if not self.n_rows or math.isnan(solution.intercept):
            return None
        residual_coefs = np.append(1.0, -solution.weights[self._order])
        bias = self._means[0] - solution.weights @ self._means[1:] - solution.intercept
        return float(
            max(residual_coefs @ (self._joint @ residual_coefs), 0.0) + bias**2
        )

    def r2(self, solution: Solution) -> float | None:
        mse = self.mse(solution)
        return (
            1 - mse / self.target_variance
            if mse is not None and self.target_variance
            else None
        )

    def objective(self, solution: Solution, penalty: Penalty) -> float | None:
        """Evaluate the objective that :meth:`solve` minimizes."""
        mse = self.mse(solution)
        weights = solution.weights
        if mse is None:
            return None
        return float(
            (mse + penalty.quadratic(self.n_rows) * weights @ weights) / 2
            + penalty.l1 * abs(weights).sum()
        )

    def _in_design_order(self, values: np.ndarray) -> np.ndarray:
        ordered = np.empty_like(values)
        ordered[self._order] = values
        return ordered


def _covariance_with_largest_category_last(
    sums: CrossProducts,
) -> tuple[Covariance, np.ndarray]:
    """Return the reordered covariance of all terms and indicators, and each one's original index in ``sums``."""
    n_terms = len(sums.term_means)
    sizes = [len(counts) for counts in sums.level_counts]
    if not sizes:
        return Covariance(
            sums.covariance(), np.zeros((0, n_terms)), np.zeros(0), sums.n_rows
        ), np.arange(n_terms)
    largest = int(np.argmax(sizes))
    in_largest = np.repeat([-1, *range(len(sizes))], [n_terms, *sizes]) == largest
    blocks = sums.without(largest).covariance(), sums.level_covariances(largest)
    return Covariance(*blocks, sums.level_counts[largest], sums.n_rows), np.argsort(
        in_largest, kind="stable"
    )


def _build_basis(design: Design, slot_cols: Mapping) -> Basis:
    layout = design.layout
    return Basis(
        (*layout.numeric, "actual"),
        (*design.centers, 0.0),
        (*design.spreads, 1.0),
        ((len(layout.numeric),), *layout.terms),
        tuple(
            (slot_cols[vocabulary], vocabulary.size)
            for vocabulary in design.vocabularies
        ),
    )


def _pieces(subsets: Sequence[Folds]) -> dict[Folds, list[Folds]]:
    """Map each subset to the fold groups to sum. A design's subsets overlap, so each fold is aggregated only once."""
    if len(subsets) == 1 or None in subsets:
        return {folds: [folds] for folds in subsets}
    return {folds: [(fold,) for fold in folds] for folds in subsets}


def build_least_squares(
    rows: DataFrame, specs: Sequence[tuple[Design, Folds]]
) -> dict[tuple[Design, Folds], LeastSquares]:
    """Build the least squares problem for each (design, folds) pair in one pass over the data."""
    subsets_by_design: dict[Design, list[Folds]] = defaultdict(list)
    for design, folds in dict.fromkeys(specs):
        subsets_by_design[design].append(folds)

    vocabularies = dict.fromkeys(
        vocabulary for design in subsets_by_design for vocabulary in design.vocabularies
    )
    slot_cols = {
        vocabulary: f"_slot_{index}" for index, vocabulary in enumerate(vocabularies)
    }
    for vocabulary, name in slot_cols.items():
        rows = vocabulary.with_slot(rows, name)
    requests_by_spec = {
        (design, folds): [
            (_build_basis(design, slot_cols), fold_group) for fold_group in fold_groups
        ]
        for design, subsets in subsets_by_design.items()
        for folds, fold_groups in _pieces(subsets).items()
    }
    unique_requests = list(
        dict.fromkeys(
            request for requests in requests_by_spec.values() for request in requests
        )
    )
    sums = dict(
        zip(unique_requests, compute_cross_products(rows, unique_requests), strict=True)
    )
    return {
        (design, folds): LeastSquares(
            design, reduce(operator.add, [sums[request] for request in requests])
        )
        for (design, folds), requests in requests_by_spec.items()
    }


def build_regression_problems(
    rows: DataFrame,
    layouts: Sequence[FeatureLayout],
    subsets: Sequence[Folds] = (None,),
) -> dict[tuple[FeatureLayout, Folds], LeastSquares]:
    """Fit a design for each layout and subset of folds, and build its least squares problem on the same rows."""
    designs = learn_designs(rows, layouts, subsets)
    problems = build_least_squares(
        rows, [(design, folds) for (_, folds), design in designs.items()]
    )
    return {
        (layout, folds): problems[design, folds]
        for (layout, folds), design in designs.items()
    }


class LinearRegressor(Estimator):
    """Fits a layout's preprocessing and a penalized linear model of ``actual`` on raw features."""

    def __init__(
        self, layout: FeatureLayout, penalty: Penalty, max_iter: int = MAX_ITER
    ) -> None:
        super().__init__()
        self.layout = layout
        self.penalty = penalty
        self.max_iter = max_iter

    def _fit(self, dataset: DataFrame) -> LinearModel:
        return fit_linear_models(dataset, {self.uid: self})[self.uid, None]


def fit_linear_models(
    rows: DataFrame,
    regressors: Mapping[Hashable, LinearRegressor],
    subsets: Sequence[Folds] = (None,),
) -> dict[tuple[Hashable, Folds], LinearModel]:
    """Fit every regressor on every subset of folds, using the same number of scans as a single fit."""
    problems = build_regression_problems(
        rows, [regressor.layout for regressor in regressors.values()], subsets
    )
    return {
        (name, folds): problems[regressor.layout, folds]
        .solve(regressor.penalty, regressor.max_iter)
        .model()
        for name, regressor in regressors.items()
        for folds in subsets
    }
