"""Fit and evaluate several models at once: cross-validation, holdout metrics and sanity-check baselines."""

import statistics
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import Any

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct

from tillsight.ml.boosting import BoostedTrees
from tillsight.ml.encoding import Folds, in_folds
from tillsight.ml.linear import (
    LinearRegressor,
    fit_linear_models,
    build_regression_problems,
)
from tillsight.operators.residuals import error_metric_aggregates, regression_metrics
from tillsight.operators.sampling import N_FOLDS
from tillsight.runtime import join_group_summary, run_in_parallel, create_local_df
from tillsight.schema import HOLDOUT_METRICS

Scores = dict[str, Any]
FittedModels = Mapping[tuple[str, Folds], Transformer]

LEAKED_COLUMN = "base_volume_sales"
EMPTY_SCORES = {"n_rows": 0, **dict.fromkeys(HOLDOUT_METRICS)}
_METRIC_COLUMNS = "r2 double, rmse double, mae double"
_ALL_TASKS = 2**24


def training_folds(folds: int) -> dict[int, tuple[int, ...]]:
    """Map each validation fold to its training folds."""
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    fold_ids = range(1, folds + 1)
    return {
        fold: tuple(other for other in fold_ids if other != fold) for fold in fold_ids
    }


def fit_candidates(
    rows: DataFrame, candidates: Mapping[str, Estimator], subsets: Sequence[Folds]
) -> FittedModels:
    """Fit every candidate, including its preprocessing, on every subset of folds.

    Linear models share their passes over the data, and the fits of a boosted-tree candidate share one prepared copy
    of it. Any other estimator is fitted once per subset.
    """

    def fit_candidate(name: str, candidate: Estimator) -> FittedModels:
        if isinstance(candidate, BoostedTrees):
            return {
                (name, folds): model
                for folds, model in candidate.fit_subsets(rows, subsets).items()
            }
        return {
            (name, folds): candidate.fit(rows.filter(in_folds(folds)))
            for folds in subsets
        }

    linear = {
        name: candidate
        for name, candidate in candidates.items()
        if isinstance(candidate, LinearRegressor)
    }
    fit_jobs = [
        partial(fit_candidate, name, candidate)
        for name, candidate in candidates.items()
        if name not in linear
    ]
    if linear:
        fit_jobs.append(partial(fit_linear_models, rows, linear, subsets))
    return {
        key: model
        for fitted in run_in_parallel(fit_jobs)
        for key, model in fitted.items()
    }


def stack_predictions(
    rows: DataFrame, models: Mapping[str, Transformer], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``model_name``, ``actual`` and ``predicted`` for every row and model in a single scan.

    Whole-stage codegen would fuse several models into one method too large for the JVM to compile. A no-op
    ``coalesce`` between models keeps them in separate codegen stages.
    """
    prediction_structs = []
    for i, (name, model) in enumerate(models.items()):
        prediction_col = f"_predicted_{i}"
        rows = rows.coalesce(_ALL_TASKS) if i else rows
        rows = model.transform(rows).select(
            *rows.columns, col("predicted").alias(prediction_col)
        )
        prediction_structs.append(
            struct(
                lit(name).alias("model_name"), col(prediction_col).alias("predicted")
            )
        )
    return rows.select(*keep_cols, "actual", inline(array(*prediction_structs)))


def holdout_scores(
    rows: DataFrame, models: Mapping[str, Transformer]
) -> dict[str, Scores]:
    """Compute each model's row count, R2, RMSE and MAE on ``rows``."""
    metric_rows = regression_metrics(
        stack_predictions(rows, models), ["model_name"], list(EMPTY_SCORES)
    ).collect()
    scores = {
        row.model_name: {metric: row[metric] for metric in EMPTY_SCORES}
        for row in metric_rows
    }
    return {name: scores.get(name, EMPTY_SCORES) for name in models}


def select_best_by_r2(scores: Mapping[Hashable, Scores]) -> Hashable:
    """Return the key of the model with the highest R2. None ranks lowest, and ties go to the first model."""
    return max(
        scores,
        key=lambda name: (
            float("-inf") if scores[name]["r2"] is None else scores[name]["r2"]
        ),
    )


def fold_scores(
    rows: DataFrame, models: FittedModels, names: Iterable[str], folds: int
) -> dict[str, list[Scores]]:
    """Compute the out-of-fold scores for each candidate and fold."""
    scores = {name: [EMPTY_SCORES] * folds for name in names}
    fold_dfs = [
        stack_predictions(
            rows.filter(in_folds((fold,))),
            {name: models[name, train_folds] for name in scores},
            ["fold"],
        )
        for fold, train_folds in training_folds(folds).items()
    ]
    for row in regression_metrics(
        reduce(DataFrame.union, fold_dfs), ["model_name", "fold"], list(EMPTY_SCORES)
    ).collect():
        scores[row.model_name][row.fold - 1] = {
            metric: row[metric] for metric in EMPTY_SCORES
        }
    return scores


def summarize_fold_scores(scores: Sequence[Scores]) -> dict[str, Scores]:
    """Return each metric's 'mean' and population standard deviation ('std') across folds, ignoring None."""
    by_metric = {
        metric: [fold[metric] for fold in scores if fold[metric] is not None]
        for metric in HOLDOUT_METRICS
    }
    return {
        stat: {
            metric: agg_func(values) if values else None
            for metric, values in by_metric.items()
        }
        for stat, agg_func in (("mean", statistics.fmean), ("std", statistics.pstdev))
    }


def kfold_cv(rows: DataFrame, candidate: Estimator, folds: int = N_FOLDS) -> DataFrame:
    """Cross-validate a candidate, returning one row of scores per ``fold`` followed by 'mean' and 'std' rows."""
    models = fit_candidates(
        rows, {"candidate": candidate}, list(training_folds(folds).values())
    )
    scores = fold_scores(rows, models, ["candidate"], folds)["candidate"]
    n_rows = sum(fold["n_rows"] for fold in scores)
    records = [{"fold": str(fold_id), **fold} for fold_id, fold in enumerate(scores, 1)]
    records += [
        {"fold": stat, "n_rows": n_rows, **metrics}
        for stat, metrics in summarize_fold_scores(scores).items()
    ]
    return create_local_df(
        rows.sparkSession, records, f"fold string, n_rows bigint, {_METRIC_COLUMNS}"
    )


def _compute_holdout_metrics(predictions_df: DataFrame) -> DataFrame:
    agg_exprs = error_metric_aggregates()
    return predictions_df.agg(
        count("*").alias("n_test"),
        *[agg_exprs[name].alias(name) for name in HOLDOUT_METRICS],
    )


def fit_summary(
    train_df: DataFrame, holdout_df: DataFrame, regressor: LinearRegressor
) -> DataFrame:
    """Fit a linear model and return one row with the row counts, minimized objective and holdout metrics."""
    problem = build_regression_problems(train_df, [regressor.layout])[
        regressor.layout, None
    ]
    solution = problem.solve(regressor.penalty, regressor.max_iter)
    return _compute_holdout_metrics(solution.model().transform(holdout_df)).select(
        lit(problem.n_rows).cast("bigint").alias("n_train"),
        "n_test",
        lit(problem.objective(solution, regressor.penalty))
        .cast("double")
        .alias("objective"),
        *HOLDOUT_METRICS,
    )


def mean_baseline(train_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Compute the holdout metrics for always predicting the training mean, the baseline every model must beat."""
    stats_df = train_df.agg(
        count("*").alias("n_train"), avg("actual").alias("train_mean")
    )
    metrics_df = _compute_holdout_metrics(
        join_group_summary(holdout_df, stats_df).withColumnRenamed(
            "train_mean", "predicted"
        )
    )
    return join_group_summary(metrics_df, stats_df).select(
        "n_train", "n_test", "train_mean", *HOLDOUT_METRICS
    )


def leakage_gap(
    train_df: DataFrame,
    holdout_df: DataFrame,
    regressor: LinearRegressor,
    leakage_col: str = LEAKED_COLUMN,
) -> DataFrame:
    """Compare a model's scores without ('honest') and with ('leaky') a target-leakage column as an extra feature."""
    base_layout = regressor.layout
    layouts = {
        "honest": base_layout,
        "leaky": replace(base_layout, numeric=(*base_layout.numeric, leakage_col)),
    }
    problems = build_regression_problems(train_df, list(layouts.values()))
    solutions = {
        variant: problems[layout, None].solve(regressor.penalty, regressor.max_iter)
        for variant, layout in layouts.items()
    }
    scores = holdout_scores(
        holdout_df,
        {variant: solution.model() for variant, solution in solutions.items()},
    )
    records = [
        {
            "variant": variant,
            "train_r2": problems[layout, None].r2(solutions[variant]),
            **scores[variant],
        }
        for variant, layout in layouts.items()
    ]
    return create_local_df(
        train_df.sparkSession,
        records,
        f"variant string, train_r2 double, {_METRIC_COLUMNS}",
    )


def model_coefficients(
    train_df: DataFrame, regressors: Mapping[str, LinearRegressor]
) -> DataFrame:
    """Fit the linear models and return their coefficients by term.

    Without an L2 penalty, the coefficients of a full set of one-hot indicators are not identifiable
    (they are collinear with the intercept), so only the numeric terms are listed for such a model.
    """
    records = []
    for (name, _), model in fit_linear_models(train_df, regressors).items():
        penalty = regressors[name].penalty
        design = model.design
        coefficients = model.coefficients()[
            : None if penalty.l2 or penalty.ridge else len(design.layout.terms)
        ]
        if design.n_rows:
            records += [
                {"model_name": name, "term": term, "coefficient": weight}
                for term, weight in coefficients
            ]
    return create_local_df(
        train_df.sparkSession,
        records,
        "model_name string, term string, coefficient double",
    )
