"""DuckDB SQL equivalents of the plans in :mod:`tillsight.plans.serving` that do not require a model."""

from tillsight.plans.features_sql import LEVELS
from tillsight.plans.inputs_sql import FACTS, REQUESTS

VALIDATE_REQUESTS = (
    f"WITH {REQUESTS} SELECT request_id, errors = '' AS is_valid, errors FROM requests"
)

CLAMP_PREDICTION = """
SELECT prediction_id, model_name, predicted, round(greatest(written, 0), 2)::DOUBLE AS predicted_unit_sales,
       CASE WHEN predicted >= 0 THEN 'ok'
            ELSE 'model returned -' || round(-written, 1) || '; clamped to 0 (unit sales cannot be negative)'
       END AS note
FROM (SELECT *, predicted::VARCHAR::DECIMAL(38, 20) AS written FROM past_predictions WHERE isfinite(predicted))
"""

COMPARABLE_MEDIAN = f"""
WITH {FACTS}, {REQUESTS}
SELECT request_id, count(units) AS n_rows, median(units) AS median_units
FROM (FROM requests WHERE errors = '') AS asked
LEFT JOIN (FROM facts WHERE year >= 2022) AS sold
       ON sold.brand = asked.brand AND sold.geography = asked.geography
      AND sold.acv_distribution_no_merch::DOUBLE
          BETWEEN asked.acv_distribution_no_merch - 5 AND asked.acv_distribution_no_merch + 5
GROUP BY ALL
"""

UNSEEN_LEVELS = f"""
WITH {FACTS}, {REQUESTS}, {LEVELS}
SELECT feature, level, n_requests, coalesce(train_rows, 0) AS train_rows,
       CASE WHEN train_rows >= 2000 THEN 'own' WHEN train_rows > 0 THEN 'pooled' ELSE 'unseen' END AS status
FROM (
    SELECT feature, level, count(*) AS n_requests
    FROM (SELECT brand, geography FROM requests WHERE errors = '') UNPIVOT (level FOR feature IN (brand, geography))
    GROUP BY ALL
) LEFT JOIN levels USING (feature, level)
"""
