"""Transform raw feature columns into model inputs: scaling, polynomial terms and one-hot encoding.

A :class:`FeatureLayout` configures the preprocessing. A :class:`Design` adds the state fitted on the
training data; its transformations are row-wise, so it supports both batch and streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement
from typing import Any

import pyarrow as pa
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, concat, lit, nullifzero

from tillsight.runtime import create_lookup_df
from tillsight.schema import CATEGORICAL_FEATURES, MISSING_LEVEL, NUMERIC_FEATURES

MIN_FREQUENCY = 2000

# Vocabularies up to this size are indexed with an array literal. Larger ones use a lookup join.
MAX_LISTED_LEVELS = 64


@dataclass(frozen=True)
class FeatureLayout:
    """Feature preprocessing configuration for a model.

    Numeric columns are standardized if ``scaled`` and expanded into polynomial terms up to ``degree``. Levels
    with fewer than ``min_frequency`` training rows (a fraction of the rows, if below 1) are pooled as infrequent,
    and null counts as a level. With ``min_frequency=None`` every non-null value has its own indicator.
    """

    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES
    scaled: bool = True
    degree: int = 1
    min_frequency: float | None = MIN_FREQUENCY
    indicators_first: bool = False

    @property
    def pools(self) -> bool:
        return self.min_frequency is not None

    @property
    def terms(self) -> tuple[tuple[int, ...], ...]:
        """The polynomial terms, each as the indices of the numeric columns it multiplies."""
        indices = range(len(self.numeric))
        return tuple(
            term
            for size in range(self.degree)
            for term in combinations_with_replacement(indices, size + 1)
        )

    @property
    def term_columns(self) -> list[str]:
        """Short column names for the polynomial terms: z1, z2, ..., z1_z1, z1_z2, ..."""
        return ["_".join(f"z{index + 1}" for index in term) for term in self.terms]

    @property
    def term_names(self) -> list[str]:
        """Readable names for the polynomial terms: their feature names joined by '*'."""
        return ["*".join(self.numeric[index] for index in term) for term in self.terms]


def category_level(column: str, pools: bool = True) -> Column:
    """Cast a categorical column to string, replacing nulls with ``MISSING_LEVEL`` if ``pools`` is set."""
    level = col(column).cast("string")
    return coalesce(level, lit(MISSING_LEVEL)) if pools else level


@dataclass(frozen=True)
class Vocabulary:
    """One-hot vocabulary of a column: one indicator per level, plus one for infrequent levels if ``has_rare``."""

    column: str
    levels: tuple[str, ...]
    pools: bool
    has_rare: bool

    @property
    def size(self) -> int:
        return len(self.levels) + self.has_rare

    @property
    def names(self) -> list[str]:
        separator = "=" if self.pools else "_"
        infrequent_names = [f"{self.column}_infrequent"] if self.has_rare else []
        return [
            f"{self.column}{separator}{level}" for level in self.levels
        ] + infrequent_names

    def with_slot(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a column with each row's indicator index (its slot).

        Infrequent and unseen levels get index ``len(levels)``. That is the infrequent indicator if there
        is one, and otherwise equals ``size``, which encodes as all zeros.
        """
        level = category_level(self.column, self.pools)
        if len(self.levels) <= MAX_LISTED_LEVELS:
            position = array_position(
                lit(list(self.levels)).cast("array<string>"), level
            )
            indexed_df, slot = df, nullifzero(position) - 1
        else:
            lookup = pa.table(
                {"_level": self.levels, "_number": range(len(self.levels))}
            )
            indexed_df = df.join(
                create_lookup_df(df.sparkSession, lookup),
                level == col("_level"),
                "left",
            )
            slot = col("_number")
        slot_col = coalesce(slot, lit(len(self.levels))).cast("int").alias(output_col)
        return indexed_df.select("*", slot_col).drop("_level", "_number")


@dataclass(frozen=True)
class Design:
    """A feature layout with the scaling statistics and vocabularies fitted on ``n_rows`` training rows."""

    layout: FeatureLayout
    n_rows: int
    centers: tuple[float, ...]
    spreads: tuple[float, ...]
    vocabularies: tuple[Vocabulary, ...]

    @property
    def indicator_names(self) -> list[str]:
        return [name for vocabulary in self.vocabularies for name in vocabulary.names]

    @property
    def width(self) -> int:
        return len(self.layout.terms) + sum(
            vocabulary.size for vocabulary in self.vocabularies
        )

    @property
    def vector_names(self) -> list[str]:
        """The feature names of the vector that :meth:`with_vector` adds, in order."""
        terms = (
            self.layout.term_columns if self.layout.scaled else self.layout.term_names
        )
        return self._in_layout_order(terms, self.indicator_names)

    @property
    def slot_columns(self) -> list[str]:
        return [f"_slot_{vocabulary.column}" for vocabulary in self.vocabularies]

    def scaled_features(self) -> list[str]:
        """Return the SQL expression that scales each numeric column."""
        stats = zip(self.layout.numeric, self.centers, self.spreads, strict=True)
        return [
            f"(double({name}) - double('{mean}')) / double('{std}')"
            for name, mean, std in stats
        ]

    def with_terms(self, df: DataFrame) -> DataFrame:
        """Add the polynomial terms as :attr:`FeatureLayout.term_columns`."""
        names = self.layout.term_columns
        scaled_exprs = self.scaled_features()
        linear_exprs = [
            f"{expr} AS {name}" for expr, name in zip(scaled_exprs, names, strict=False)
        ]
        product_exprs = [
            f"{name.replace('_', ' * ')} AS {name}"
            for name in names[len(scaled_exprs) :]
        ]
        return df.selectExpr("*", *linear_exprs).selectExpr("*", *product_exprs)

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add the indicator index of each categorical feature as :attr:`slot_columns`."""
        for vocabulary, name in zip(self.vocabularies, self.slot_columns, strict=True):
            df = vocabulary.with_slot(df, name)
        return df

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Assemble all inputs into the MLlib vector column ``features``, sparse where that is smaller."""
        sizes = {
            slot: vocabulary.size
            for slot, vocabulary in zip(
                self.slot_columns, self.vocabularies, strict=True
            )
        }
        inputs_df = self.with_slots(self.with_terms(df))
        for slot, size in sizes.items():
            # MLlib only honors nominal attribute metadata on double columns.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
            inputs_df = inputs_df.withColumn(
                slot, col(slot).cast("double")
            ).withMetadata(slot, metadata)
        one_hot_cols = {
            slot: f"{slot}_indicators" for slot, size in sizes.items() if size
        }
        if one_hot_cols:
            # Cardinalities come from the metadata, so this fit scans no data. The last index encodes as all zeros.
            encoder = OneHotEncoder(
                inputCols=list(one_hot_cols),
                outputCols=list(one_hot_cols.values()),
                dropLast=True,
            )
            inputs_df = encoder.fit(inputs_df).transform(inputs_df)
        input_cols = self._in_layout_order(
            self.layout.term_columns, list(one_hot_cols.values())
        )
        assembler = VectorAssembler(
            inputCols=input_cols, outputCol="features", handleInvalid="keep"
        )
        return assembler.transform(inputs_df).select(*df.columns, "features")

    def with_dense_vector(self, df: DataFrame) -> DataFrame:
        """Like :meth:`with_vector`, but always dense. Generated code builds one array, which is converted once."""
        # Adding zero normalizes -0.0 to 0.0, matching sparse vectors, which omit zeros.
        terms_sql = ", ".join(
            f"coalesce({name} + 0D, double('NaN'))" for name in self.layout.term_columns
        )
        indicator_exprs = [
            f"slice(concat(array_repeat(0D, {slot}), array(1D), array_repeat(0D, {size} - {slot})), 1, {size})"
            for slot, vocabulary in zip(
                self.slot_columns, self.vocabularies, strict=True
            )
            if (size := vocabulary.size)
        ]
        array_exprs = self._in_layout_order(
            [f"cast(array({terms_sql}) AS array<double>)"], indicator_exprs
        )
        features = array_to_vector(concat(*map(F.expr, array_exprs))).alias("features")
        return self.with_slots(self.with_terms(df)).select(*df.columns, features)

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> "Design":
        vocabularies = tuple(
            Vocabulary(**_lists_to_tuples(vocabulary))
            for vocabulary in data["vocabularies"]
        )
        layout = FeatureLayout(**_lists_to_tuples(data["layout"]))
        return cls(
            **{**_lists_to_tuples(data), "layout": layout, "vocabularies": vocabularies}
        )

    def _in_layout_order(
        self, terms: Sequence[str], indicators: Sequence[str]
    ) -> list[str]:
        return (
            [*indicators, *terms]
            if self.layout.indicators_first
            else [*terms, *indicators]
        )


def _lists_to_tuples(fields: dict[str, Any]) -> dict[str, Any]:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in fields.items()
    }
