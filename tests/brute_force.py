"""Reference models on dense in-memory matrices, independent of the package's fitting code."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd

from tillsight.schema import NUMERIC_FEATURES

Encoder = Callable[[pd.DataFrame], pd.DataFrame]


def split(facts: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return facts[facts.year < 2022], facts[facts.year >= 2022]


def add_interaction_terms(features: pd.DataFrame) -> pd.DataFrame:
    interactions = {
        f"{a}*{b}": features[a] * features[b]
        for a, b in combinations_with_replacement(features.columns, 2)
    }
    return pd.concat([features, pd.DataFrame(interactions)], axis=1)


def fit_encoder(
    train: pd.DataFrame,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    squares: bool = False,
    min_frequency: int = 2000,
) -> Encoder:
    """Fit an encoder on ``train`` that standardizes numeric features and one-hot encodes categorical ones.

    Infrequent levels share a single indicator column.
    """
    values = train[list(numeric)].astype(float)
    mean = values.mean()
    std = values.std(ddof=0).where(values.nunique() > 1, 1.0)

    def encode(df: pd.DataFrame) -> pd.DataFrame:
        scaled = (df[list(numeric)] - mean) / std
        indicators = {}
        for feature in ("brand", "geography"):
            counts, levels = train[feature].fillna("nan").value_counts(), df[
                feature
            ].fillna("nan")
            frequent_levels = sorted(counts.index[counts >= min_frequency])
            indicators |= {
                f"{feature}={level}": levels == level for level in frequent_levels
            }
            if len(frequent_levels) < len(counts):
                indicators[f"{feature}_infrequent"] = ~levels.isin(frequent_levels)
        return pd.concat(
            [
                add_interaction_terms(scaled) if squares else scaled,
                pd.DataFrame(indicators),
            ],
            axis=1,
        ).astype(float)

    return encode


@dataclass(frozen=True)
class FittedModel:
    encode: Encoder
    intercept: float
    weights: pd.Series
    objective: float

    def predict(self, df: pd.DataFrame) -> pd.Series:
        return self.encode(df) @ self.weights + self.intercept


def fit(
    train: pd.DataFrame,
    encode: Encoder,
    l1: float = 0.0,
    l2: float = 0.0,
    steps: int = 20_000,
) -> FittedModel:
    """Minimize ``mse / 2 + l1 * sum(|w|) + l2 * sum(w^2) / 2``, using accelerated proximal gradient if l1 > 0."""
    features = encode(train)
    x = (features - features.mean()).to_numpy()
    y = (train.actual - train.actual.mean()).to_numpy()
    n, n_features = x.shape
    if l1:
        scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
        gram = (x.T @ x / n + l2 * np.eye(n_features)) / np.outer(scale, scale)
        xty = x.T @ y / n / scale
        step_size = 1 / np.linalg.eigvalsh(gram)[-1]
        coef = np.zeros(n_features)
        lookahead = np.zeros(n_features)
        for step in range(steps):
            updated = lookahead + step_size * (xty - gram @ lookahead)
            thresholded = np.sign(updated) * np.maximum(
                np.abs(updated) - step_size * l1 / scale, 0
            )
            coef, lookahead = thresholded, thresholded + step / (step + 3) * (
                thresholded - coef
            )
        weights = coef / scale
    else:
        penalty_rows = np.sqrt(l2 * n) * np.eye(n_features)
        weights = np.linalg.lstsq(
            np.vstack([x, penalty_rows]),
            np.concatenate([y, np.zeros(n_features)]),
            rcond=1e-14,
        )[0]
    objective = (
        np.mean((y - x @ weights) ** 2) / 2
        + l1 * np.abs(weights).sum()
        + l2 * weights @ weights / 2
    )
    return FittedModel(
        encode,
        train.actual.mean() - features.mean() @ weights,
        pd.Series(weights, features.columns),
        objective,
    )


def ridge(train: pd.DataFrame, **encoding) -> FittedModel:
    return fit(train, fit_encoder(train, **encoding), l2=1 / len(train))


def lasso(train: pd.DataFrame, **encoding) -> FittedModel:
    return fit(train, fit_encoder(train, **encoding), l1=1.0)


def elasticnet(train: pd.DataFrame, **encoding) -> FittedModel:
    return fit(train, fit_encoder(train, **encoding), l1=0.5, l2=0.5)


def polynomial(train: pd.DataFrame, **encoding) -> FittedModel:
    return fit(train, fit_encoder(train, squares=True, **encoding), l2=10 / len(train))


LINEAR_MODELS = {
    "ridge": ridge,
    "lasso": lasso,
    "elasticnet": elasticnet,
    "polynomial": polynomial,
}


def scores(actual: pd.Series, predicted: pd.Series) -> dict[str, float]:
    mse = ((actual - predicted) ** 2).mean()
    r2 = 1 - mse / actual.var(ddof=0) if actual.nunique() > 1 else None
    return {"r2": r2, "rmse": mse**0.5, "mae": (actual - predicted).abs().mean()}
