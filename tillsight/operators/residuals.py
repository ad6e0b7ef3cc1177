"""Regression metrics and residual diagnostics for any table with ``actual`` and ``predicted`` columns.

A row is valid if both are finite. Its residual is actual minus predicted. ``by`` lists the grouping
columns, such as model, fold or week; group sizes may be heavily skewed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    max_by,
    min_by,
    skewness,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from tillsight.functions.distributions import normal_quantile
from tillsight.functions.numeric import (
    is_finite,
    population_variance,
    sample_variance,
    has_multiple_values,
)
from tillsight.operators.ordering import range_partition_and_sort, with_position
from tillsight.operators.quantiles import (
    COUNT,
    histogram_quantiles,
    sorted_histogram,
    with_quantile_bins,
)
from tillsight.operators.sampling import SEED, sample_rows
from tillsight.runtime import join_group_summary

FITTED_BINS = 5
PLOT_POINTS = 20_000
INTERVAL_QUANTILES = {"resid_low": 0.05, "resid_median": 0.5, "resid_high": 0.95}


def residual() -> Column:
    """Return the residual for valid rows and null otherwise."""
    actual = col("actual")
    predicted = col("predicted")
    return when(is_finite(actual) & is_finite(predicted), actual - predicted)


def filter_valid_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return the valid rows with a ``residual`` column added."""
    return predictions_df.withColumn("residual", residual()).filter(
        col("residual").isNotNull()
    )


def _linear_fit_aggregates(response: Column, predictor: Column) -> dict[str, Column]:
    """Return aggregates for the least-squares ``slope`` and ``intercept``, null for a constant predictor."""
    covariance = covar_pop(response, predictor) * has_multiple_values(response).cast(
        "double"
    )
    slope = try_divide(covariance, population_variance(predictor))
    return {"slope": slope, "intercept": avg(response) - slope * avg(predictor)}


def error_metric_aggregates() -> dict[str, Column]:
    """Return aggregates over a group's valid rows, keyed by metric name. They also support streaming."""
    error = residual()
    actual, predicted = (
        when(error.isNotNull(), col(name)) for name in ("actual", "predicted")
    )
    mse = avg(error * error)
    return {
        "n_rows": count(error),
        "n_skipped": count_if(error.isNull()),
        "r2": 1 - try_divide(mse, population_variance(actual)),
        "mse": mse,
        "rmse": sqrt(mse),
        "mae": avg(F.abs(error)),
        "resid_mean": avg(error),
        **_linear_fit_aggregates(predicted, actual),
    }


def regression_metrics(
    predictions_df: DataFrame,
    by: Sequence[str] = (),
    figures: Sequence[str] = ("n_rows", "n_skipped", "r2", "mse", "rmse", "mae"),
) -> DataFrame:
    """Compute the named :func:`error_metric_aggregates` per group. R2 can be negative; it is null for constant actuals."""
    aggregates = error_metric_aggregates()
    return predictions_df.groupBy(*by).agg(
        *[aggregates[name].alias(name) for name in figures]
    )


def residual_moments(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the residuals' mean, population standard deviation, and bias-corrected skewness and excess kurtosis."""
    error = col("residual")
    n = count("*").cast("double")
    skew = skewness(error) * sqrt(n * (n - 1)) / (n - 2)
    kurtosis = ((n + 1) * F.kurtosis(error) + 6) * (n - 1) / ((n - 2) * (n - 3))
    return (
        filter_valid_predictions(predictions_df)
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            avg(error).alias("resid_mean"),
            sqrt(population_variance(error)).alias("resid_std"),
            when(n >= 3, when(has_multiple_values(error), skew).otherwise(0.0)).alias(
                "resid_skew"
            ),
            when(
                n >= 4, when(has_multiple_values(error), kurtosis).otherwise(0.0)
            ).alias("resid_kurtosis"),
        )
    )


def with_fitted_bins(
    predictions_df: DataFrame, by: Sequence[str] = (), num_bins: int = FITTED_BINS
) -> DataFrame:
    """Return the valid rows with ``fitted_bin``, the zero-based equal-frequency bin of the prediction."""
    valid_df = filter_valid_predictions(predictions_df).select(
        *by, "predicted", "residual"
    )
    return with_quantile_bins(
        valid_df, "predicted", num_bins, "fitted_bin", by
    ).na.fill(0, ["fitted_bin"])


def residual_spread_ratio(
    predictions_df: DataFrame, by: Sequence[str] = (), num_bins: int = FITTED_BINS
) -> DataFrame:
    """Compute the ratio of the residual standard deviation in the highest fitted bin to that in the lowest."""
    stddev_df = (
        with_fitted_bins(predictions_df, by, num_bins)
        .groupBy(*by, "fitted_bin")
        .agg(sqrt(sample_variance(col("residual"))).alias("spread"))
    )
    ratio = try_divide(max_by("spread", "fitted_bin"), min_by("spread", "fitted_bin"))
    return stddev_df.groupBy(*by).agg(when(count("*") > 1, ratio).alias("spread_ratio"))


def residual_diagnostics(
    predictions_df: DataFrame, by: Sequence[str] = (), num_bins: int = FITTED_BINS
) -> DataFrame:
    """Summarize the bias, skewness, kurtosis and heteroscedasticity of the residuals."""
    return join_group_summary(
        residual_moments(predictions_df, by),
        residual_spread_ratio(predictions_df, by, num_bins),
        by,
    )


def residual_by_group(
    predictions_df: DataFrame,
    by: Sequence[str] = (),
    dimensions: Sequence[str] = ("geography", "brand"),
) -> DataFrame:
    """Compute the sample standard deviation of the residuals for each value of each dimension."""
    long_df = filter_valid_predictions(predictions_df).unpivot(
        [*by, "residual"], list(dimensions), "dimension", "member"
    )
    return (
        long_df.filter(col("member").isNotNull())
        .groupBy(*by, "dimension", "member")
        .agg(
            count("*").alias("n_rows"),
            sqrt(sample_variance(col("residual"))).alias("resid_std"),
        )
    )


def residual_intervals(
    predictions_df: DataFrame, by: Sequence[str] = (), num_bins: int = FITTED_BINS
) -> DataFrame:
    """Compute exact residual quantiles per fitted bin, giving error bars that scale with the prediction."""
    group_cols = [*by, "fitted_bin"]
    histogram_df = sorted_histogram(
        with_fitted_bins(predictions_df, by, num_bins),
        "residual",
        group_cols,
        F.min("predicted").alias("min_fitted"),
        F.max("predicted").alias("max_fitted"),
    )
    bin_stats_df = histogram_df.groupBy(*group_cols).agg(
        F.sum(COUNT).alias("n_rows"),
        F.min("min_fitted").alias("min_fitted"),
        F.max("max_fitted").alias("max_fitted"),
    )
    bounds_df = histogram_quantiles(
        histogram_df, list(INTERVAL_QUANTILES.values()), group_cols
    ).select(
        *group_cols,
        *[col("quantiles")[i].alias(name) for i, name in enumerate(INTERVAL_QUANTILES)],
    )
    return join_group_summary(bin_stats_df, bounds_df, group_cols)


def residuals_vs_fitted(
    predictions_df: DataFrame,
    id_cols: Sequence[str],
    by: Sequence[str] = (),
    max_points: int = PLOT_POINTS,
    seed: int = SEED,
) -> DataFrame:
    """Return a deterministic sample of fitted values and residuals per group, small enough to plot."""
    points_df = filter_valid_predictions(predictions_df).select(
        *id_cols, *by, col("predicted").alias("fitted"), "residual"
    )
    return sample_rows(points_df, max_points, seed, by, id_cols)


def qq_points(
    predictions_df: DataFrame, id_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return Q-Q plot data: each ranked residual, its theoretical normal quantile, and the least-squares line.

    Plotting positions follow Filliben's (1975) estimate of the order statistic medians. ``id_cols`` only
    breaks ties, so that many equal residuals are still distributed across tasks.
    """
    residuals_df = filter_valid_predictions(predictions_df).select(
        *by, "residual", xxhash64(*id_cols).alias("_tie")
    )
    ranked_df = with_position(
        range_partition_and_sort(residuals_df, ["residual", "_tie"], by)
    )
    rank, n = col("position"), col("group_size")
    max_prob = F.pow(lit(0.5), 1 / n)
    prob = (
        when(rank == n, max_prob)
        .when(rank == 1, 1 - max_prob)
        .otherwise((rank - 0.3175) / (n + 0.365))
    )
    probs_df = ranked_df.select(*by, "position", "residual", prob.alias("_place"))
    points_df = probs_df.withColumn(
        "normal_quantile", normal_quantile(col("_place"))
    ).drop("_place")
    fit_aggs = _linear_fit_aggregates(col("residual"), col("normal_quantile"))
    return join_group_summary(
        points_df,
        points_df.groupBy(*by).agg(
            *[agg.alias(name) for name, agg in fit_aggs.items()]
        ),
        by,
    )


def actual_vs_predicted(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Regress predicted on actual values. A slope below 1 indicates shrinkage of large values."""
    return regression_metrics(
        predictions_df, by, ["n_rows", "slope", "intercept"]
    ).filter(col("n_rows") > 0)
