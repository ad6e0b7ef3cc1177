"""Apply a fitted model to prediction requests, what-if scenarios and out-of-time validation data."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tillsight.functions.numeric import clamp_prediction, clamp_to_zero
from tillsight.ml.export import Export
from tillsight.operators.residuals import regression_metrics
from tillsight.operators.restatements import current_versions
from tillsight.operators.selection import with_label
from tillsight.schema import PRICE_FEATURES, SHELF_DISTRIBUTION, require_columns

# Each scenario maps feature names to the SQL expressions that override them.
Scenarios = Mapping[str, Mapping[str, str]]

SCENARIOS: Scenarios = {
    "price_down": {price: f"{price} * 0.9" for price in PRICE_FEATURES},
    "price_up": {price: f"{price} * 1.1" for price in PRICE_FEATURES},
    "wider": {SHELF_DISTRIBUTION: f"least({SHELF_DISTRIBUTION} + 10, 100)"},
}


def score_requests(validated_df: DataFrame, export: Export) -> DataFrame:
    """Add ``predicted_unit_sales``, ``model_name`` and ``note`` to validated requests; null for invalid ones."""
    output_cols = {**clamp_prediction(col("predicted")), "model_name": lit(export.name)}
    is_valid = col("errors") == ""
    return export.model.transform(validated_df).select(
        *validated_df.columns,
        *[when(is_valid, value).alias(name) for name, value in output_cols.items()],
    )


def score_scenarios(
    df: DataFrame,
    model: Transformer,
    scenarios: Scenarios = SCENARIOS,
    by: Sequence[str] = ("geography", "brand"),
) -> DataFrame:
    """Return total predicted units per scenario and group, for both baseline and overridden features.

    Predictions are clamped at 0. All scenarios share one scan and one aggregation.
    """
    if not scenarios:
        raise ValueError("at least one scenario is needed")
    override_cols = list(
        dict.fromkeys(name for overrides in scenarios.values() for name in overrides)
    )
    require_columns(df.columns, override_cols, "the table of features")

    upcast_df = df.withColumns(
        {
            name: col(name).cast("double")
            for name, dtype in df.dtypes
            if dtype == "float"
        }
    )
    scenario_structs = [
        struct(
            lit(scenario).alias("scenario"),
            *[expr(overrides.get(name, name)).alias(name) for name in override_cols],
        )
        for scenario, overrides in scenarios.items()
    ]
    scenarios_df = model.transform(upcast_df).select(
        *[name for name in df.columns if name not in override_cols],
        *[col(name).alias(f"_of_{name}") for name in by],
        clamp_to_zero(col("predicted")).alias("_base"),
        inline(array(*scenario_structs)),
    )
    return (
        model.transform(scenarios_df)
        .groupBy("scenario", *[col(f"_of_{name}").alias(name) for name in by])
        .agg(
            count("*").alias("n_rows"),
            F.sum("_base").alias("base_units"),
            F.sum(clamp_to_zero(col("predicted"))).alias("scenario_units"),
        )
    )


def new_weeks(facts_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return the current version of each feed record dated after the latest week in ``facts_df``."""
    latest_week = facts_df.agg(F.max("week_ending")).scalar()
    return current_versions(feed_df).filter(
        coalesce(col("week_ending") > latest_week, lit(True))
    )


def revalidate(
    model: Transformer, facts_df: DataFrame, feed_df: DataFrame
) -> DataFrame:
    """Compute the model's regression metrics for each week returned by :func:`new_weeks`."""
    scored_df = model.transform(with_label(new_weeks(facts_df, feed_df)))
    return regression_metrics(
        scored_df, ["week_ending"], ["n_rows", "r2", "rmse", "mae", "resid_mean"]
    )
