"""DuckDB SQL batch queries that define the expected results of :mod:`tillsight.plans.streams`."""

from tillsight.plans.inputs_sql import (
    FEED,
    IS_ROLLUP,
    MERGED,
    VALID_PREDICTIONS,
    WEEK_ENDING,
)

STREAM_CLEAN_FEED = f"WITH {FEED} SELECT * EXCLUDE units FROM clean_feed"

STREAM_FEED_AUDIT = f"""
SELECT make_timestamp(epoch_us(issued_at))::DATE AS issue_date, count(*) AS rows_raw,
       count(DISTINCT feed_id) AS n_records, rows_raw - n_records AS duplicate_rows,
       count(DISTINCT feed_id) FILTER ({IS_ROLLUP}) AS rollup_records,
       count(DISTINCT feed_id) FILTER ({WEEK_ENDING} IS NULL) AS bad_labels,
       count(DISTINCT feed_id) FILTER (unit_sales_no_merch IS NULL) AS null_targets,
       count(DISTINCT feed_id) FILTER (unit_sales_any_merch IS NULL) AS null_promotions
FROM pos_feed GROUP BY issue_date
"""

STREAM_REGIONAL_MART = f"""
WITH {MERGED}
SELECT geography, year, avg(units) AS mean_units, sum(units) AS total_units, count(*) AS n_rows
FROM merged WHERE geography IS NOT NULL GROUP BY ALL
"""

STREAM_ERROR_MONITOR = f"""
WITH {VALID_PREDICTIONS}
SELECT model_name, geography, week_ending, count(*) AS n_rows, avg(residual) AS resid_mean,
       sqrt(avg(residual ^ 2)) AS rmse, avg(abs(residual)) AS mae
FROM usable WHERE geography IS NOT NULL GROUP BY ALL
"""
