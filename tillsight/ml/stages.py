"""Fitted MLlib stages that can be saved and loaded as part of a ``PipelineModel``."""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, nanvl, split

from tillsight.ml.design import Design

# Use dense vectors up to this width: trees read hundreds of entries per row, and each sparse lookup is a search.
MAX_DENSE_WIDTH = 1000


class DesignStage(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that store a fitted design as a JSON param."""

    storedDesign = Param(Params._dummy(), "storedDesign", "the learned design, as JSON")

    @classmethod
    def of(cls, design: Design, **params):
        return cls()._set(storedDesign=json.dumps(design.to_dict()), **params)

    @property
    def design(self) -> Design:
        return Design.from_dict(json.loads(self.getOrDefault(self.storedDesign)))


class DesignEncoder(DesignStage):
    """Adds the design's inputs as the vector column ``features``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        design = self.design
        return (
            design.with_vector(dataset)
            if design.width > MAX_DENSE_WIDTH
            else design.with_dense_vector(dataset)
        )


class LinearModel(DesignStage):
    """Adds ``predicted`` as one generated expression over the raw features, without building vectors.

    The prediction is null if a numeric feature is missing or the model was fitted on an empty dataset.
    """

    intercept = Param(
        Params._dummy(), "intercept", "the prediction where all inputs are zero"
    )
    weights = Param(
        Params._dummy(),
        "weights",
        "one weight per numeric term, then one per indicator",
    )

    def coefficients(self) -> list[tuple[str, float]]:
        """Return (name, weight) pairs, intercept last. Weights of scaled features are per standard deviation."""
        names = [
            *self.design.layout.term_names,
            *self.design.indicator_names,
            "intercept",
        ]
        return list(
            zip(
                names,
                [*self.getOrDefault(self.weights), self.getOrDefault(self.intercept)],
                strict=True,
            )
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        design = self.design
        weights = self.getOrDefault(self.weights)
        terms = design.layout.terms
        # Represent nulls as NaN until the final select, which keeps null checks out of the generated arithmetic.
        scaled_exprs = {
            f"_z{index}": expr for index, expr in enumerate(design.scaled_features())
        }
        inputs_df = design.with_slots(dataset).selectExpr(
            "*",
            *[
                f"coalesce({expr}, double('NaN')) AS {name}"
                for name, expr in scaled_exprs.items()
            ],
        )
        term_weights = {
            (): self.getOrDefault(self.intercept),
            **dict(zip(terms, weights, strict=False)),
        }
        prediction = F.expr(_build_polynomial_sql(term_weights, list(scaled_exprs)))
        offset = len(terms)
        for vocabulary, slot in zip(
            design.vocabularies, design.slot_columns, strict=True
        ):
            prediction += get(
                _array_literal([*weights[offset : offset + vocabulary.size], 0.0]), slot
            )
            offset += vocabulary.size
        return inputs_df.select(
            *dataset.columns,
            nanvl(prediction, lit(None).cast("double")).alias("predicted"),
        )


def _array_literal(values: Sequence[float]) -> Column:
    """Build an array literal from a single string, since ``lit`` would make one JVM call per value."""
    return split(lit(",".join(map(str, values))), ",").cast("array<double>")


def _build_polynomial_sql(
    weights: Mapping[tuple[int, ...], float], variables: Sequence[str]
) -> str:
    """Build SQL for a polynomial, factoring out shared variables to keep the expression tree shallow."""
    by_first_factor: dict[int, dict] = defaultdict(dict)
    for term, weight in weights.items():
        if term and weight:
            by_first_factor[term[0]][term[1:]] = weight
    factored = [
        f"{variables[index]} * ({_build_polynomial_sql(rest, variables)})"
        for index, rest in by_first_factor.items()
    ]
    return " + ".join([f"double('{weights.get((), 0.0)}')", *factored])
