"""Plans that evaluate past models from their stored predictions and training run history."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.jobs.tracking import read_runs, record_runs
from tillsight.operators import residuals, runs
from tillsight.plans import inputs
from tillsight.runtime import get_unique_work_dir

BY_MODEL = ("model_name",)


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "past_predictions")


def _load_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_records(
        inputs.table(spark, data_dir, "training_runs"),
        inputs.table(spark, data_dir, "metric_log"),
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R2, MSE, RMSE and MAE for each model."""
    return residuals.regression_metrics(_load_predictions(spark, data_dir), BY_MODEL)


def residual_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, skewness and kurtosis of each model's residuals."""
    return residuals.residual_moments(_load_predictions(spark, data_dir), BY_MODEL)


def residual_spread_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ratio of residual standard deviation in the top vs. bottom prediction quintile."""
    return residuals.residual_spread_ratio(_load_predictions(spark, data_dir), BY_MODEL)


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the bias, skewness, kurtosis and heteroscedasticity of each model's residuals."""
    return residuals.residual_diagnostics(_load_predictions(spark, data_dir), BY_MODEL)


def residual_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's residual standard deviation by region and by brand."""
    return residuals.residual_by_group(_load_predictions(spark, data_dir), BY_MODEL)


def residual_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute empirical error bars per model and prediction quintile."""
    return residuals.residual_intervals(_load_predictions(spark, data_dir), BY_MODEL)


def residuals_vs_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20,000 points per model for a residuals vs. fitted plot."""
    return residuals.residuals_vs_fitted(
        _load_predictions(spark, data_dir), ["prediction_id"], BY_MODEL
    )


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normal Q-Q plot data for each model's residuals."""
    return residuals.qq_points(
        _load_predictions(spark, data_dir), ["prediction_id"], BY_MODEL
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress predicted on actual sales for each model."""
    return residuals.actual_vs_predicted(_load_predictions(spark, data_dir), BY_MODEL)


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every training run with its latest metrics into the run table and return that table."""
    path = get_unique_work_dir(spark, "runs")
    record_runs(_load_run_records(spark, data_dir), path)
    return read_runs(spark, path)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the finished runs in each training batch, best first."""
    return runs.model_leaderboard(_load_run_records(spark, data_dir))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best run in each training batch."""
    return runs.select_best_model(_load_run_records(spark, data_dir))
