"""Hyperparameter searches over the lasso penalty and the polynomial degree.

Each search scans the data once to compute the cross products of every fold. Hundreds of fits, and
their validation errors, are then derived from those sufficient statistics.
"""

import statistics
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from tillsight.ml.design import Design, FeatureLayout
from tillsight.ml.encoding import learn_design, learn_designs
from tillsight.ml.linear import (
    LeastSquares,
    Penalty,
    Solution,
    build_least_squares,
    build_regression_problems,
)
from tillsight.ml.stages import LinearModel
from tillsight.ml.validation import training_folds
from tillsight.operators.sampling import N_FOLDS
from tillsight.runtime import create_local_df

PATH_N_ALPHAS = 100
PATH_MIN_ALPHA_RATIO = 0.001
PATH_MAX_ITER = 10_000


@dataclass(frozen=True)
class SearchResult:
    """All trials with their cross-validation scores, the best trial, and the model refitted with its parameters."""

    trials: list[dict[str, Any]]
    best: dict[str, Any]
    model: LinearModel


@dataclass(frozen=True)
class _CVProblems:
    """The least-squares problems for one design: the full dataset, and a (train, validation) pair per fold."""

    whole: LeastSquares
    splits: list[tuple[LeastSquares, LeastSquares]]


def _build_cv_problems(
    rows: DataFrame, designs: Sequence[Design], folds: int
) -> list[_CVProblems]:
    train_folds = training_folds(folds)
    subsets = [
        tuple(train_folds),
        *train_folds.values(),
        *[(fold,) for fold in train_folds],
    ]
    problems = build_least_squares(
        rows, [(design, subset) for design in designs for subset in subsets]
    )
    return [
        _CVProblems(
            problems[design, tuple(train_folds)],
            [
                (problems[design, train], problems[design, (fold,)])
                for fold, train in train_folds.items()
            ],
        )
        for design in designs
    ]


def _mean_ignoring_none(values: Sequence[float | None]) -> float | None:
    non_null = [value for value in values if value is not None]
    return statistics.fmean(non_null) if non_null else None


def _alpha_grid(problem: LeastSquares, steps: int) -> list[float]:
    """Return log-spaced alphas, descending from the smallest alpha that sets every coefficient to 0."""
    alpha_max = np.abs(problem.target_covariances()).max(initial=0.0)
    return (
        (alpha_max * PATH_MIN_ALPHA_RATIO ** np.linspace(0, 1, steps)).tolist()
        if alpha_max > 0
        else []
    )


def _fit_regularization_path(
    problem: LeastSquares, alphas: Sequence[float]
) -> list[Solution]:
    solutions: list[Solution] = []
    for alpha in alphas:
        solutions.append(
            problem.solve(
                Penalty(l1=alpha), PATH_MAX_ITER, solutions[-1] if solutions else None
            )
        )
    return solutions


def lasso_path(
    rows: DataFrame, layout: FeatureLayout, steps: int = PATH_N_ALPHAS
) -> DataFrame:
    """Compute the lasso regularization path. The result is empty if no feature is correlated with the target."""
    problem = build_regression_problems(rows, [layout])[layout, None]
    alphas = _alpha_grid(problem, steps)
    path = [
        {
            "step": step,
            "alpha": alpha,
            "objective": problem.objective(solution, Penalty(l1=alpha)),
            "mse": problem.mse(solution),
            "n_nonzero": np.count_nonzero(solution.weights),
        }
        for step, (alpha, solution) in enumerate(
            zip(alphas, _fit_regularization_path(problem, alphas), strict=True)
        )
    ]
    return create_local_df(
        rows.sparkSession,
        path,
        "step int, alpha double, objective double, mse double, n_nonzero int",
    )


def lasso_cv(
    rows: DataFrame,
    layout: FeatureLayout,
    folds: int = N_FOLDS,
    steps: int = PATH_N_ALPHAS,
) -> SearchResult:
    """Select the alpha with the lowest cross-validated MSE, breaking ties in favor of the larger alpha."""
    (cv,) = _build_cv_problems(rows, [learn_design(rows, layout)], folds)
    alphas = _alpha_grid(cv.whole, steps)
    mse_paths = [
        [val.mse(solution) for solution in _fit_regularization_path(train, alphas)]
        for train, val in cv.splits
    ]
    trials = [
        {
            "step": step,
            "alpha": alpha,
            "cv_mse": _mean_ignoring_none([mse_path[step] for mse_path in mse_paths]),
        }
        for step, alpha in enumerate(alphas)
    ]
    best = min(
        trials,
        key=lambda trial: np.inf if trial["cv_mse"] is None else trial["cv_mse"],
        default={},
    )
    return SearchResult(
        trials,
        best,
        cv.whole.solve(Penalty(l1=best.get("alpha", 0.0)), PATH_MAX_ITER).model(),
    )


def poly_grid_search(
    rows: DataFrame, layout: FeatureLayout, degrees: Sequence[int], folds: int = N_FOLDS
) -> SearchResult:
    """Select the polynomial degree whose ordinary least-squares fit has the highest cross-validated R2."""
    if not degrees or min(degrees) < 1:
        raise ValueError("degrees must be a list of positive numbers")
    designs = list(
        learn_designs(
            rows, [replace(layout, degree=degree) for degree in degrees], [None]
        ).values()
    )
    cv_problems = _build_cv_problems(rows, designs, folds)
    trials = [
        {
            "degree": design.layout.degree,
            "cv_r2": _mean_ignoring_none(
                [val.r2(train.solve(Penalty())) for train, val in cv.splits]
            ),
        }
        for design, cv in zip(designs, cv_problems, strict=True)
    ]
    best = max(
        trials, key=lambda trial: -np.inf if trial["cv_r2"] is None else trial["cv_r2"]
    )
    return SearchResult(
        trials, best, cv_problems[trials.index(best)].whole.solve(Penalty()).model()
    )
