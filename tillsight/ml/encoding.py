"""Fit designs on training data and report how categorical levels are encoded."""

import math
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tillsight.ml.design import (
    MIN_FREQUENCY,
    Design,
    FeatureLayout,
    Vocabulary,
    category_level,
)
from tillsight.runtime import run_in_parallel
from tillsight.schema import CATEGORICAL_FEATURES

# Values of the ``fold`` column to filter on. None selects all rows and does not require that column.
Folds = tuple[int, ...] | None


def in_folds(folds: Folds) -> Column:
    return lit(True) if folds is None else col("fold").isin(*folds)


def learn_design(rows: DataFrame, layout: FeatureLayout) -> Design:
    """Fit a layout's scaling statistics and vocabularies using only the given rows."""
    return learn_designs(rows, [layout], [None])[layout, None]


def learn_designs(
    rows: DataFrame, layouts: Iterable[FeatureLayout], subsets: Sequence[Folds]
) -> dict[tuple[FeatureLayout, Folds], Design]:
    """Fit a design for every layout and subset of folds, sharing two narrow aggregations across all of them."""
    layouts = list(dict.fromkeys(layouts))
    scaled_cols = sorted(
        {name for layout in layouts if layout.scaled for name in layout.numeric}
    )
    moments, levels = run_in_parallel(
        [
            partial(_compute_fold_moments, rows, scaled_cols, subsets),
            partial(_collect_frequent_levels, rows, layouts, subsets),
        ]
    )
    designs = {}
    for subset_index, folds in enumerate(subsets):
        fold_moments = [row for row in moments if folds is None or row["fold"] in folds]
        n_rows = sum(row["n_rows"] for row in fold_moments)
        for layout in layouts:
            stats = [
                _pooled_mean_std(fold_moments, name) if layout.scaled else (0.0, 1.0)
                for name in layout.numeric
            ]
            designs[layout, folds] = Design(
                layout,
                n_rows,
                tuple(mean for mean, _ in stats),
                tuple(std for _, std in stats),
                tuple(
                    _build_vocabulary(levels, name, layout, subset_index, n_rows)
                    for name in layout.categorical
                ),
            )
    return designs


def _compute_fold_moments(
    rows: DataFrame, columns: Sequence[str], subsets: Sequence[Folds]
) -> list[Row]:
    """Collect summary statistics as one row per fold, or a single row if no subset filters by fold."""
    stats_sql = "struct(count({0}) AS n, avg({0}) AS mean, var_pop({0}) AS variance, min({0}) AS low, max({0}) AS high)"
    group_cols = ["fold"] if any(subsets) else []
    agg_exprs = [expr(stats_sql.format(name)).alias(name) for name in columns]
    return (
        rows.groupBy(*group_cols).agg(count("*").alias("n_rows"), *agg_exprs).collect()
    )


def _pooled_mean_std(fold_moments: Sequence[Row], column: str) -> tuple[float, float]:
    """Return a column's mean and population standard deviation across folds. A constant column gets a std of 1."""
    stats = [row[column] for row in fold_moments if row[column].n]
    if not stats:
        return 0.0, 1.0
    if min(fold.low for fold in stats) == max(fold.high for fold in stats):
        return float(stats[0].low), 1.0
    n = sum(fold.n for fold in stats)
    mean = math.fsum(fold.n * fold.mean for fold in stats) / n
    return mean, math.sqrt(
        math.fsum(fold.n * (fold.variance + (fold.mean - mean) ** 2) for fold in stats)
        / n
    )


def _min_level_count(layout: FeatureLayout, n_rows: int) -> float:
    """Return the minimum row count for a level to get its own indicator."""
    frequency = layout.min_frequency or 1
    return max(frequency * n_rows, 1) if frequency < 1 else frequency


def _collect_frequent_levels(
    rows: DataFrame, layouts: Sequence[FeatureLayout], subsets: Sequence[Folds]
) -> list[Row]:
    """Collect candidate levels with their row counts per subset. Infrequent levels never reach the driver."""
    columns = sorted(
        {(name, layout.pools) for layout in layouts for name in layout.categorical}
    )
    if not columns:
        return []
    subset_counts = array(*[count_if(in_folds(folds)) for folds in subsets])
    has_relative_threshold = any(
        0 < (layout.min_frequency or 0) < 1 for layout in layouts
    )
    min_subset_size = (
        min(rows.agg(subset_counts).first()[0]) if has_relative_threshold else 0
    )
    min_count = min(
        _min_level_count(layout, min_subset_size)
        for layout in layouts
        if layout.categorical
    )

    level_structs = [
        struct(
            lit(name).alias("feature"),
            lit(pools).alias("pools"),
            category_level(name, pools).alias("level"),
        )
        for name, pools in columns
    ]
    counts_df = (
        rows.select("*", inline(array(*level_structs)))
        .groupBy("feature", "pools", "level")
        .agg(subset_counts.alias("counts"))
        .filter(col("level").isNotNull() & (array_max("counts") >= min_count))
    )
    # The result is about as large as the model itself. Spark fails the job if it exceeds spark.driver.maxResultSize.
    return counts_df.collect()


def _build_vocabulary(
    levels: Sequence[Row],
    column: str,
    layout: FeatureLayout,
    subset_index: int,
    n_rows: int,
) -> Vocabulary:
    min_count = _min_level_count(layout, n_rows)
    frequent = {
        level: counts[subset_index]
        for feature, pools, level, counts in levels
        if (feature, pools) == (column, layout.pools)
        and counts[subset_index] >= min_count
    }
    return Vocabulary(
        column,
        tuple(sorted(frequent)),
        layout.pools,
        layout.pools and sum(frequent.values()) < n_rows,
    )


def _unpivot_levels(
    rows: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    return rows.unpivot(
        list(id_cols),
        [category_level(name).alias(name) for name in features],
        "feature",
        "level",
    )


def level_encoding(
    split_df: DataFrame,
    features: Sequence[str] = CATEGORICAL_FEATURES,
    min_frequency: int = MIN_FREQUENCY,
) -> DataFrame:
    """Return each level's training and holdout row counts and the indicator it maps to, or null if none."""
    is_training = col("split") == "train"
    train_rows = col("train_rows")
    counts_df = (
        _unpivot_levels(split_df, features, ["split"])
        .groupBy("feature", "level")
        .agg(
            count_if(is_training).alias("train_rows"),
            count_if(~is_training).alias("holdout_rows"),
        )
    )
    pooled_features = (
        counts_df.filter(train_rows.between(1, min_frequency - 1))
        .agg(collect_set("feature"))
        .scalar()
    )
    indicator = when(
        train_rows >= min_frequency, concat_ws("=", "feature", "level")
    ).when(
        array_contains(pooled_features, col("feature")),
        concat("feature", lit("_infrequent")),
    )
    return counts_df.withColumn("indicator", indicator)


def unseen_levels(
    requests_df: DataFrame,
    training_df: DataFrame,
    features: Sequence[str] = CATEGORICAL_FEATURES,
    min_frequency: int = MIN_FREQUENCY,
) -> DataFrame:
    """Report whether each requested level has its own indicator, is pooled as infrequent or is unseen in training."""
    requested_df = (
        _unpivot_levels(requests_df, features)
        .groupBy("feature", "level")
        .agg(count("*").alias("n_requests"))
    )
    seen_df = (
        _unpivot_levels(training_df, features)
        .groupBy("feature", "level")
        .agg(count("*").alias("train_rows"))
    )
    train_rows = col("train_rows")
    status = (
        when(train_rows >= min_frequency, "own")
        .when(train_rows > 0, "pooled")
        .otherwise("unseen")
    )
    return (
        requested_df.join(seen_df, ["feature", "level"], "left")
        .na.fill(0, ["train_rows"])
        .withColumn("status", status)
    )
