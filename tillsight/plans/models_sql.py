"""DuckDB SQL equivalent of the mean baseline, the only plan in :mod:`tillsight.plans.models` expressible in SQL."""

from tillsight.plans.inputs_sql import FACTS

MEAN_BASELINE = f"""
WITH {FACTS}, train AS (SELECT count(*) AS n, avg(units) AS mean FROM facts WHERE year < 2022)
SELECT (SELECT n FROM train) AS n_train, count(*) AS n_test, (SELECT mean FROM train) AS train_mean,
       1 - avg(miss ^ 2) / nullif(var_pop(units), 0) AS r2, sqrt(avg(miss ^ 2)) AS rmse, avg(abs(miss)) AS mae
FROM (SELECT units, units - (SELECT mean FROM train) AS miss FROM facts WHERE year >= 2022)
"""
