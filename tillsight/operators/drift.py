"""Feature drift between a model's training data and the data it scores."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tillsight.operators.ordering import range_partition_and_sort, with_running_sums
from tillsight.schema import CATEGORICAL_FEATURES, MISSING_LEVEL, NUMERIC_FEATURES


def feature_drift(
    train_df: DataFrame,
    populations: Mapping[str, DataFrame],
    numeric_cols: Sequence[str] = NUMERIC_FEATURES,
    categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Compute the exact ``distance`` from the training data and ``n_outside`` per non-empty population and feature.

    For numeric features, compared as 32-bit floats, these are the Kolmogorov-Smirnov statistic and the number of
    rows outside the training range. For categorical features, they are the total variation distance and the number
    of rows with unseen levels. Each input is scanned once to count distinct values. The counts are then accumulated
    over range partitions, so no feature has to be processed by a single task.
    """
    feature_structs = [
        _feature_struct(name, col(name).cast("float"), lit(None))
        for name in numeric_cols
    ]
    feature_structs += [
        _feature_struct(name, lit(None), coalesce(name, lit(MISSING_LEVEL)))
        for name in categorical_cols
    ]
    input_dfs = [train_df, *populations.values()]
    unpivoted_dfs = [
        df.select(lit(i).alias("side"), inline(array(*feature_structs)))
        for i, df in enumerate(input_dfs)
    ]
    count_cols = [f"n{i}" for i in range(len(unpivoted_dfs))]
    histogram = (
        reduce(DataFrame.union, unpivoted_dfs)
        .filter(col("value").isNotNull() | col("level").isNotNull())
        .groupBy("feature", "value", "level")
        .agg(
            *[
                count_if(col("side") == i).alias(name)
                for i, name in enumerate(count_cols)
            ]
        )
    )
    cumulative_counts = with_running_sums(
        range_partition_and_sort(histogram, ["value", "level"], ["feature"]), count_cols
    )
    drift_aggs = [
        _drift_aggregate(population, name)
        for population, name in zip(populations, count_cols[1:], strict=True)
    ]
    drift_stats = (
        cumulative_counts.groupBy("feature")
        .agg(array(*drift_aggs).alias("all"))
        .select("feature", inline("all"))
    )
    non_empty_stats = drift_stats.filter((col("n_train") > 0) & (col("n_rows") > 0))
    return non_empty_stats.select(
        "population", "feature", "n_train", "n_rows", "distance", "n_outside"
    )


def _feature_struct(feature: str, value: Column, level: Column) -> Column:
    return struct(
        lit(feature).alias("feature"),
        value.cast("float").alias("value"),
        level.cast("string").alias("level"),
    )


def _drift_aggregate(population: str, count_col: str) -> Column:
    """Build the drift aggregate for one feature, comparing the ``count_col`` counts with the training counts ``n0``."""

    def abs_proportion_diff(suffix: str) -> Column:
        return F.abs(
            try_divide(f"n0{suffix}", "n0_total")
            - try_divide(f"{count_col}{suffix}", f"{count_col}_total")
        )

    is_categorical = col("level").isNotNull()
    train_cumulative = col("n0_so_far")
    is_outside = (col("n0") == 0) & (
        is_categorical | (train_cumulative == 0) | (train_cumulative == col("n0_total"))
    )
    return struct(
        lit(population).alias("population"),
        F.sum("n0").alias("n_train"),
        F.sum(count_col).alias("n_rows"),
        when(bool_or(is_categorical), F.sum(abs_proportion_diff("")) / 2)
        .otherwise(F.max(abs_proportion_diff("_so_far")))
        .alias("distance"),
        F.sum(when(is_outside, col(count_col)).otherwise(0)).alias("n_outside"),
    )
