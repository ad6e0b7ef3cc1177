"""DuckDB reference queries for :mod:`tillsight.plans.diagnostics`."""

from tillsight.plans.inputs_sql import VALID_PREDICTIONS, quantile_bins_sql
from tillsight.schema import RUN_METRICS as METRIC_NAMES

_QUINTILES = (
    f"quintiles AS ({quantile_bins_sql('usable', 'predicted', 5, ['model_name'])})"
)
# Avoid ``isnan``: DuckDB would constant-fold it to false based on Parquet statistics, which exclude NaN.
_NAN_TO_NULL = (
    "CASE WHEN isfinite(metric_value) OR isinf(metric_value) THEN metric_value END"
)
_LATEST = "first(logged ORDER BY logged_at DESC, logged DESC NULLS LAST)"
_METRICS = ", ".join(
    f"{_LATEST} FILTER (metric = '{name}') AS {name}" for name in METRIC_NAMES
)
_RANKING = "PARTITION BY batch_id ORDER BY r2 DESC NULLS LAST, started_at, run_id"


def _round_sql(column: str, decimals: int) -> str:
    """Build SQL that rounds the decimal representation, so 0.12345 is a tie regardless of floating-point error."""
    return f"round({column}::VARCHAR::DECIMAL(38, 20), {decimals})::DOUBLE AS {column}"


REGRESSION_METRICS = """
SELECT model_name, count(miss) AS n_rows, count(*) - count(miss) AS n_skipped,
       1 - avg(miss ^ 2) / nullif(var_pop(usable_actual), 0) AS r2,
       avg(miss ^ 2) AS mse, sqrt(avg(miss ^ 2)) AS rmse, avg(abs(miss)) AS mae
FROM (
    SELECT model_name, CASE WHEN isfinite(actual) AND isfinite(predicted) THEN actual END AS usable_actual,
           usable_actual - predicted AS miss
    FROM past_predictions
)
GROUP BY ALL
"""

RESIDUAL_MOMENTS = f"""
WITH {VALID_PREDICTIONS}
SELECT model_name, n::BIGINT AS n_rows, resid_mean, CASE WHEN varies THEN sqrt(m2) ELSE 0 END AS resid_std,
       CASE WHEN n < 3 THEN NULL WHEN varies THEN m3 / m2 ^ 1.5 * sqrt(n * (n - 1)) / (n - 2) ELSE 0 END AS resid_skew,
       CASE WHEN n < 4 THEN NULL WHEN varies THEN ((n + 1) * (m4 / m2 ^ 2 - 3) + 6) * (n - 1) / ((n - 2) * (n - 3))
            ELSE 0 END AS resid_kurtosis
FROM (
    SELECT model_name, count(*)::DOUBLE AS n, avg(residual) AS resid_mean, count(DISTINCT residual) > 1 AS varies,
           avg(centered ^ 2) AS m2, avg(centered ^ 3) AS m3, avg(centered ^ 4) AS m4
    FROM (SELECT *, residual - avg(residual) OVER (PARTITION BY model_name) AS centered FROM usable)
    GROUP BY ALL
)
"""

RESIDUAL_SPREAD_RATIO = f"""
WITH {VALID_PREDICTIONS}, {_QUINTILES}
SELECT model_name,
       CASE WHEN count(*) > 1 THEN last(spread ORDER BY bin) / nullif(first(spread ORDER BY bin), 0) END AS spread_ratio
FROM (SELECT model_name, bin, stddev_samp(residual) AS spread FROM quintiles GROUP BY ALL)
GROUP BY ALL
"""

RESIDUAL_DIAGNOSTICS = f"SELECT * FROM ({RESIDUAL_MOMENTS}) JOIN ({RESIDUAL_SPREAD_RATIO}) USING (model_name)"

RESIDUAL_BY_GROUP = f"""
WITH {VALID_PREDICTIONS}
SELECT model_name, dimension, member, count(*) AS n_rows, stddev_samp(residual) AS resid_std
FROM usable UNPIVOT (member FOR dimension IN (geography, brand)) GROUP BY ALL
"""

RESIDUAL_INTERVALS = f"""
WITH {VALID_PREDICTIONS}, {_QUINTILES}
SELECT model_name, bin AS fitted_bin, count(*) AS n_rows, min(predicted) AS min_fitted, max(predicted) AS max_fitted,
       quantile_cont(residual, 0.05) AS resid_low, quantile_cont(residual, 0.5) AS resid_median,
       quantile_cont(residual, 0.95) AS resid_high
FROM quintiles GROUP BY ALL
"""

ACTUAL_VS_PREDICTED = f"""
WITH {VALID_PREDICTIONS}
SELECT model_name, count(*) AS n_rows, covar_pop(predicted, actual) / nullif(var_pop(actual), 0) AS slope,
       avg(predicted) - slope * avg(actual) AS intercept
FROM usable GROUP BY model_name
"""

RUN_METRICS = f"""
SELECT * FROM training_runs LEFT JOIN (
    SELECT run_id, {_METRICS}
    FROM (SELECT *, {_NAN_TO_NULL} AS logged FROM metric_log)
    GROUP BY run_id
) USING (run_id)
"""

MODEL_LEADERBOARD = f"""
SELECT run_id, batch_id, model_name, (row_number() OVER ({_RANKING}))::INTEGER AS position,
       {_round_sql("r2", 4)}, {_round_sql("cv_r2_mean", 4)}, {_round_sql("cv_r2_std", 4)},
       {_round_sql("rmse", 1)}, {_round_sql("cv_rmse_mean", 1)}, {_round_sql("mae", 1)}
FROM ({RUN_METRICS}) WHERE status = 'FINISHED'
"""

SELECT_BEST_MODEL = f"""
SELECT batch_id, run_id, model_name, r2, count(*) OVER (PARTITION BY batch_id) AS n_candidates
FROM ({RUN_METRICS}) WHERE status = 'FINISHED' AND r2 IS NOT NULL QUALIFY row_number() OVER ({_RANKING}) = 1
"""
