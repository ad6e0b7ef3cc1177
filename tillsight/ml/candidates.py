"""The five candidate models for predicting non-promoted units, and their feature layouts."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import Estimator

from tillsight.ml.boosting import MAX_TREES, BoostedTrees
from tillsight.ml.design import MIN_FREQUENCY, FeatureLayout
from tillsight.ml.linear import LinearRegressor, Penalty
from tillsight.operators.sampling import SEED
from tillsight.operators.selection import check_no_leakage
from tillsight.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

# Ordered from simplest to most complex. Ties in score go to the earlier model.
MODEL_NAMES = ("ridge", "lasso", "elasticnet", "polynomial", "hist_gbr")


def build_input_layouts(
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
    min_frequency: float = MIN_FREQUENCY,
) -> dict[str, FeatureLayout]:
    """Return the three layouts by name. Trees need no scaling, and one-hot columns get no polynomial expansion."""
    check_no_leakage([*numeric, *categorical])
    linear = FeatureLayout(
        tuple(numeric), tuple(categorical), min_frequency=min_frequency
    )
    return {
        "linear": linear,
        "tree": replace(linear, scaled=False, indicators_first=True),
        "polynomial": replace(linear, degree=2),
    }


def build_candidate_models(
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
    min_frequency: float = MIN_FREQUENCY,
    seed: int = SEED,
    max_trees: int = MAX_TREES,
    patience: int | None = None,
) -> dict[str, Estimator]:
    """Return unfitted estimators by name. Each reads raw features and ``actual``, and its model adds ``predicted``."""
    layouts = build_input_layouts(numeric, categorical, min_frequency)
    return {
        "ridge": LinearRegressor(layouts["linear"], Penalty(ridge=1.0)),
        "lasso": LinearRegressor(layouts["linear"], Penalty(l1=1.0)),
        "elasticnet": LinearRegressor(
            layouts["linear"], Penalty.elastic_net(1.0, l1_ratio=0.5)
        ),
        "polynomial": LinearRegressor(layouts["polynomial"], Penalty(ridge=10.0)),
        "hist_gbr": BoostedTrees(layouts["tree"], seed, patience, maxIter=max_trees),
    }
