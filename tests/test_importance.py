"""Tests for the feature vectors used to score rows for permutation importance."""

import pytest
from pyspark.ml.linalg import DenseVector, SparseVector

from tests.support import physical_plan
from tillsight.ml import stages
from tillsight.ml.design import Design, FeatureLayout, Vocabulary
from tillsight.ml.encoding import learn_design


def test_encoder_outputs_dense_vectors_unless_max_dense_width_is_exceeded(
    spark, monkeypatch
):
    df = spark.range(30).selectExpr("string(id) AS brand")
    encoder = stages.DesignEncoder.of(
        learn_design(df, FeatureLayout((), ("brand",), min_frequency=1))
    )
    dense_vector = encoder.transform(df).first().features
    monkeypatch.setattr(stages, "MAX_DENSE_WIDTH", 29)
    sparse_vector = encoder.transform(df).first().features
    assert (
        isinstance(dense_vector, DenseVector)
        and isinstance(sparse_vector, SparseVector)
        and dense_vector == sparse_vector
    )


@pytest.mark.parametrize("indicators_first", [False, True])
def test_dense_encoding_uses_one_udf_and_matches_assembled_vector(
    spark, indicators_first
):
    rows = [
        (1.5, "a", "x"),
        (None, "b", None),
        (-0.0, "unseen", "y"),
        (float("nan"), None, "x"),
    ]
    df = spark.createDataFrame(rows, "price double, brand string, region string")
    layout = FeatureLayout(
        ("price",), ("brand", "region"), scaled=False, indicators_first=indicators_first
    )
    vocabularies = (
        Vocabulary("brand", ("a", "b"), True, True),
        Vocabulary("region", ("x",), True, False),
    )
    design = Design(layout, 4, (0.0,), (1.0,), vocabularies)
    dense_df = stages.DesignEncoder.of(design).transform(df)
    result, expected = (
        [row.features.toArray().tolist() for row in encoded_df.collect()]
        for encoded_df in (dense_df, design.with_vector(df))
    )
    assert repr(result) == repr(expected) and physical_plan(dense_df).count("UDF(") == 1
