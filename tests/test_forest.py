"""Tests that vectorized tree scoring matches the predictions of the exported MLlib model."""

import pytest
from pyspark.ml import PipelineModel

from tests.support import assert_same_rows, physical_plan
from tillsight.functions.draws import ROW_KEY
from tillsight.ml.boosting import BoostedTrees
from tillsight.ml.design import FeatureLayout

LAYOUT = FeatureLayout(
    ("price",), ("brand",), scaled=False, min_frequency=5, indicators_first=True
)


@pytest.mark.parametrize(
    "target", ["sin(price / 9) + int(brand = '7') + hash(id) / 1e10", "5D"]
)
def test_batch_scoring_matches_mllib_on_split_thresholds_missing_values_and_unseen_levels(
    spark, target
):
    ids_df = spark.range(0, 3000, numPartitions=2)
    feature_exprs = [
        f"id AS {ROW_KEY}",
        "double(id % 400) AS price",
        "string(pmod(hash(id, 1), 70)) AS brand",
    ]
    model = BoostedTrees(LAYOUT, maxIter=2, maxBins=400).fit(
        ids_df.selectExpr(*feature_exprs, f"{target} AS actual")
    )
    edge_cases = [
        (-1, None, "7"),
        (-2, float("nan"), None),
        (-3, float("inf"), "new"),
        (-4, float("-inf"), "7"),
    ]
    test_df = ids_df.selectExpr("id", "id / 2 - 5 AS price", "string(id % 75) AS brand")
    test_df = test_df.union(
        spark.createDataFrame(edge_cases, "id long, price double, brand string")
    )
    result_df, expected_df = (
        scorer.transform(test_df).select("id", "predicted")
        for scorer in (model, PipelineModel(model.stages))
    )
    assert "ArrowEvalPython" in physical_plan(result_df)
    assert_same_rows(result_df, expected_df, rel=1e-12, margin=1e-12)
