"""Test boosted tree training, early stopping and candidate model comparison."""

import math
from pathlib import Path

import pytest
from tests.support import to_pandas
from tillsight.jobs import training
from tillsight.jobs.scoring import score_batch
from tillsight.jobs.training import TrainingSettings
from tillsight.ml.boosting import BoostedTrees, find_early_stopping_point
from tillsight.ml.candidates import build_input_layouts
from tillsight.ml.design import FeatureLayout
from tillsight.ml.validation import fit_candidates, holdout_scores
from tillsight.operators.selection import select_features
from tillsight.plans import inputs
from tillsight.schema import REQUEST_SCHEMA, RUN_METRICS

SETTINGS = TrainingSettings(min_frequency=300, max_trees=2)
LINEAR_ONLY_SETTINGS = TrainingSettings(
    models=("ridge", "polynomial"), min_frequency=300, folds=2
)


def make_small_boosted_trees(**tree_params) -> BoostedTrees:
    return BoostedTrees(
        build_input_layouts(min_frequency=300)["tree"],
        **{"maxIter": 3, "maxDepth": 4, **tree_params},
    )


def test_every_frequent_brand_is_one_hot_encoded_at_high_cardinality(spark):
    df = spark.range(9000).selectExpr(
        "id", "string(id % 300) AS brand", "double(id % 300 = 7) AS actual"
    )
    model = BoostedTrees(
        FeatureLayout((), ("brand",), min_frequency=5), maxIter=1, maxDepth=2
    ).fit(df)
    encoder, trees = model.stages
    assert (
        trees.numFeatures == encoder.design.width == 300 and trees.getMaxBins() == 255
    )
    assert model.transform(df).where("predicted != actual").isEmpty()
    assert (
        model.transform(spark.range(1).selectExpr("'unseen' AS brand"))
        .first()
        .predicted
        == 0
    )


def test_boosted_trees_beat_ridge_on_mae_and_rmse_with_100k_training_rows(
    spark, delivered_dir
):
    large_data_dir = str(Path(delivered_dir).with_name("sf0.1"))
    train, holdout = training.DEFAULT_SETTINGS.split(
        inputs.materialize_facts(spark, large_data_dir, *training.FIT_INPUTS)
    )
    models = fit_candidates(
        train, TrainingSettings(models=("ridge", "hist_gbr")).candidates(), [None]
    )
    ridge, trees = holdout_scores(
        holdout, {name: models[name, None] for name in ("ridge", "hist_gbr")}
    ).values()
    assert (
        train.count() >= 100_000
        and trees["mae"] < ridge["mae"]
        and trees["rmse"] < ridge["rmse"]
    )


def test_early_stopping_triggers_after_patience_rounds_without_improvement():
    errors = [9.0, 5.0, 6.0, 4.0, 4.0 - 1e-7, 5.0, 3.0]
    assert [find_early_stopping_point(errors, patience) for patience in (1, 2, 3)] == [
        2,
        5,
        None,
    ]


def test_fit_handles_identical_rows_with_no_validation_split(spark):
    df = spark.range(50).selectExpr("1D AS week", "7D AS actual")
    assert (
        BoostedTrees(FeatureLayout(("week",), ()), maxIter=2)
        .fit(df)
        .transform(df)
        .first()
        .predicted
        == 7
    )
