"""Tests for the linear models against dense least squares and proximal gradient descent references."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from tests import brute_force
from tests.support import to_pandas
from tillsight.jobs.training import TrainingSettings
from tillsight.ml.candidates import build_input_layouts
from tillsight.ml.design import MAX_LISTED_LEVELS, Design, FeatureLayout, Vocabulary
from tillsight.ml.linear import LinearRegressor, Penalty
from tillsight.ml.tuning import lasso_cv
from tillsight.operators.sampling import with_folds
from tillsight.operators.selection import with_label
from tillsight.runtime import create_local_df, materialize
from tillsight.schema import NUMERIC_FEATURES

# min_frequency is low enough that some levels in the small sales table get their own one-hot columns.
SETTINGS = TrainingSettings(min_frequency=300)


def expected_cv_results(
    train_pdf: pd.DataFrame, model_name: str, **encoder_kwargs
) -> pd.DataFrame:
    fold_metrics = {}
    for fold_id, fold_pdf in train_pdf.groupby("fold"):
        model = brute_force.LINEAR_MODELS[model_name](
            train_pdf[train_pdf.fold != fold_id], **encoder_kwargs
        )
        fold_metrics[str(fold_id)] = {
            "n_rows": len(fold_pdf),
            **brute_force.scores(fold_pdf.actual, model.predict(fold_pdf)),
        }
    metrics_pdf = pd.DataFrame.from_dict(fold_metrics, orient="index")
    summary_pdf = pd.DataFrame(
        {"mean": metrics_pdf.mean(), "std": metrics_pdf.std(ddof=0)}
    ).T.assign(n_rows=len(train_pdf))
    return pd.concat([metrics_pdf, summary_pdf]).reset_index()


def make_high_cardinality_data(spark, n_brands: int, n_rows: int) -> DataFrame:
    """Generate synthetic training data in which each brand has its own additive effect on the target."""
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        rng.gamma(2.0, 3.0, (n_rows, len(NUMERIC_FEATURES))), columns=NUMERIC_FEATURES
    )
    brands = rng.permutation(n_rows) % n_brands
    regions = rng.integers(0, 8, n_rows)
    actual = (
        900 * rng.exponential(size=n_brands)[brands]
        + 50 * regions
        + pdf.week**2
        + rng.normal(0, 200, n_rows)
    )
    return spark.createDataFrame(
        pdf.assign(
            brand=brands.astype(str), geography=regions.astype(str), actual=actual
        )
    )


def test_high_cardinality_fit_matches_closed_form_solution(spark):
    train_df = make_high_cardinality_data(spark, 2100, 6300)
    train_pdf = to_pandas(train_df)
    layouts = build_input_layouts(min_frequency=1)
    for layout_name, ridge in (("linear", 1.0), ("polynomial", 10.0), ("linear", 0.0)):
        design_matrix = brute_force.fit_encoder(
            train_pdf, squares=layout_name == "polynomial", min_frequency=1
        )(train_pdf).to_numpy()
        x_centered = design_matrix - design_matrix.mean(axis=0)
        y_centered = train_pdf.actual - train_pdf.actual.mean()
        weights = np.linalg.solve(
            x_centered.T @ x_centered
            + max(ridge, 1e-8) * np.eye(design_matrix.shape[1]),
            x_centered.T @ y_centered,
        )
        scored_pdf = to_pandas(
            LinearRegressor(layouts[layout_name], Penalty(ridge=ridge))
            .fit(train_df)
            .transform(train_df)
        )
        assert scored_pdf.predicted.to_numpy() == pytest.approx(
            x_centered @ weights + train_pdf.actual.mean(), abs=1e-3
        )


def test_lasso_job_count_and_optimality_are_independent_of_brand_cardinality(spark):
    sc, job_counts = spark.sparkContext, []
    for n_brands in (200, 5000):
        train_df = materialize(
            with_folds(make_high_cardinality_data(spark, n_brands, 20_000))
        )
        sc.setJobGroup(f"lasso-{n_brands}", "counts the jobs of one search")
        cv_result = lasso_cv(train_df, FeatureLayout(min_frequency=None), steps=20)
        sc.setLocalProperty("spark.jobGroup.id", None)
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"lasso-{n_brands}"))
        )

        scored_pdf = to_pandas(
            LinearRegressor(FeatureLayout(min_frequency=None), Penalty(l1=0.01))
            .fit(train_df)
            .transform(train_df)
        )
        abs_gradients = (scored_pdf.actual - scored_pdf.predicted).groupby(
            scored_pdf.brand
        ).sum().abs() / len(scored_pdf)
        assert (
            len(cv_result.trials) == 20
            and abs_gradients.max() == pytest.approx(0.01) == abs_gradients.median()
        )
    assert 0 < job_counts[1] == job_counts[0] < 10


@pytest.mark.parametrize("n_levels", [2, MAX_LISTED_LEVELS + 1])
@pytest.mark.parametrize("has_rare", [False, True])
def test_unseen_level_maps_to_infrequent_indicator_only_if_it_exists(
    spark, n_levels, has_rare
):
    vocabulary = Vocabulary(
        "brand", tuple(f"B{i:03}" for i in range(n_levels)), True, has_rare
    )
    design = Design(FeatureLayout((), ("brand",)), 1, (), (), (vocabulary,))
    df = create_local_df(
        spark, [{"brand": brand} for brand in ("B001", "b001", None)], "brand string"
    )
    encoded_rows = design.with_vector(df).collect()
    active_features = {
        row.brand: [
            design.vector_names[i] for i in np.flatnonzero(row.features.toArray())
        ]
        for row in encoded_rows
    }
    fallback_features = ["brand_infrequent"] if has_rare else []
    assert active_features == {
        "B001": ["brand=B001"],
        "b001": fallback_features,
        None: fallback_features,
    }
