"""Test scoring multiple models in a single scan."""

import re

from tests.support import assert_same_rows
from tillsight.ml.design import Design, FeatureLayout
from tillsight.ml.stages import LinearModel
from tillsight.ml.validation import stack_predictions
from tillsight.runtime import materialize
from tillsight.schema import NUMERIC_FEATURES

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_BYTES = 8000


def test_multi_model_scoring_codegen_stays_under_jit_limit(spark, capsys):
    features = [f"float(id + {k}) AS {name}" for k, name in enumerate(NUMERIC_FEATURES)]
    df = materialize(spark.range(6).selectExpr(*features, "double(id) AS actual"))
    design = Design(
        FeatureLayout(categorical=(), degree=2),
        6,
        (1.0,) * len(features),
        (2.0,) * len(features),
        (),
    )
    models = {
        str(k): LinearModel.of(design, intercept=0.0, weights=[k + 1.5] * design.width)
        for k in range(10)
    }
    stacked = stack_predictions(df, models)
    expected = models["9"].transform(df).select("actual", "predicted")
    assert_same_rows(
        [
            (row.actual, row.predicted)
            for row in stacked.collect()
            if row.model_name == "9"
        ],
        expected,
    )
    stacked.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < MAX_COMPILED_BYTES
    )
    assert stacked.rdd.getNumPartitions() == df.rdd.getNumPartitions()
