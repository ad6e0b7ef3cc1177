"""DuckDB SQL equivalents of the plans in :mod:`tillsight.plans.quality`."""

from tillsight.plans.inputs_sql import FACTS, IS_ROLLUP, WEEK_ENDING, conform_sql
from tillsight.schema import MEASURES, SHEET_COLUMNS

_NULL_CELLS = " + ".join(f"({name} IS NULL)::INTEGER" for name in SHEET_COLUMNS)
_NULL_MEASURES = " + ".join(f"({name} IS NULL)::INTEGER" for name in MEASURES)
_NULL_NAMES = ", ".join(
    f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in SHEET_COLUMNS
)

AUDIT_COUNTS = f"""
SELECT source_year, rows_raw, rows_after_dedup, rows_raw - rows_after_dedup AS duplicate_rows, rollup_rows, null_cells
FROM (
    SELECT source_year, count(*) AS rows_raw, count(*) FILTER ({IS_ROLLUP}) AS rollup_rows,
           sum({_NULL_CELLS})::BIGINT AS null_cells
    FROM pos_extract GROUP BY ALL
) JOIN (
    SELECT source_year, count(*) AS rows_after_dedup FROM (SELECT DISTINCT * FROM pos_extract) GROUP BY ALL
) USING (source_year)
"""

AUDIT_TOTALS = f"SELECT coalesce(sum(COLUMNS(* EXCLUDE source_year)), 0)::BIGINT FROM ({AUDIT_COUNTS})"

AUDIT_RAW = f"""
WITH baseline AS (SELECT header FROM sheet_headers WHERE source_year = (SELECT min(source_year) FROM sheet_headers))
SELECT source_year::VARCHAR AS scope, * EXCLUDE source_year,
       (SELECT count(*) FROM sheet_headers WHERE source_year = counts.source_year)::INTEGER AS n_columns,
       (SELECT coalesce(string_agg(DISTINCT header, '|' ORDER BY header), '') FROM baseline
        WHERE header NOT IN (SELECT header FROM sheet_headers WHERE source_year = counts.source_year)
       ) AS missing_headers,
       (SELECT coalesce(string_agg(DISTINCT header, '|' ORDER BY header), '') FROM sheet_headers
        WHERE source_year = counts.source_year AND header NOT IN (FROM baseline)
       ) AS extra_headers
FROM ({AUDIT_COUNTS}) AS counts
UNION ALL BY NAME SELECT 'total' AS scope, * FROM ({AUDIT_TOTALS})
"""

JSON_REPORT = f"""
SELECT source_year, rows_raw, column_name, count(*) AS null_count,
       ((2000000 * count(*) + rows_raw) // (2 * rows_raw)) / 10000 AS null_pct
FROM (SELECT source_year, unnest([{_NULL_NAMES}]) AS column_name FROM pos_extract)
JOIN (SELECT source_year, count(*) AS rows_raw FROM pos_extract GROUP BY ALL) USING (source_year)
WHERE column_name IS NOT NULL
GROUP BY source_year, rows_raw, column_name
"""

NULL_PROFILE = f"SELECT * EXCLUDE rows_raw FROM ({JSON_REPORT})"

NULL_BLOCKS = f"""
SELECT concat_ws(',', {_NULL_NAMES}) AS null_columns, {_NULL_CELLS} AS n_columns,
       count(*) AS n_rows, count(*) / (SELECT count(*) FROM pos_extract) AS share
FROM pos_extract GROUP BY 1, 2
"""

CLEANING_EFFECTS = f"""
SELECT source_year, sum(copies)::BIGINT AS rows_raw, sum(copies - 1)::BIGINT AS duplicate_rows,
       count(*) FILTER (fate = 'rollup') AS rollup_rows,
       count(*) FILTER (fate = 'bad label') AS bad_label_rows,
       count(*) FILTER (fate = 'clean') AS clean_rows,
       count(*) FILTER (fate = 'clean' AND unit_sales_no_merch IS NULL) AS imputed_targets,
       coalesce(sum({_NULL_MEASURES}) FILTER (fate = 'clean'), 0)::BIGINT AS filled_cells,
       count(*) FILTER (fate = 'clean' AND year(week_ending) <> source_year) AS other_year_rows
FROM (
    SELECT *, {WEEK_ENDING} AS week_ending,
           CASE WHEN {IS_ROLLUP} THEN 'rollup' WHEN week_ending IS NULL THEN 'bad label' ELSE 'clean' END AS fate
    FROM (SELECT *, count(*) AS copies FROM pos_extract GROUP BY ALL)
)
GROUP BY source_year
"""

WEEK_CALENDAR = f"""
SELECT time_label, week_ending, year(week_ending)::SMALLINT AS year, week(week_ending)::SMALLINT AS week,
       count(*) AS n_rows, count(DISTINCT source_year) AS n_files
FROM (SELECT *, {WEEK_ENDING} AS week_ending FROM pos_extract WHERE time_label IS NOT NULL)
GROUP BY ALL
"""

ROLLUP_RECONCILIATION = f"""
SELECT upc, week_ending,
       sum(units) FILTER ({IS_ROLLUP}) AS national_units,
       sum(units) FILTER (NOT {IS_ROLLUP}) AS regional_units,
       count(*) FILTER (NOT {IS_ROLLUP}) AS n_regional_rows,
       CASE WHEN national_units IS NULL THEN 'no_rollup' WHEN regional_units IS NULL THEN 'no_regions'
            WHEN abs(national_units - regional_units) <= 0.5 THEN 'match' ELSE 'differs' END AS status
FROM ({conform_sql("pos_extract")}) WHERE upc IS NOT NULL GROUP BY upc, week_ending
"""

BRAND_MAP = f"""
WITH {FACTS}
SELECT product_description, brand, count(DISTINCT upc) AS n_upcs, count(*) AS n_rows, sum(units) AS total_units,
       count(*) OVER (PARTITION BY brand) AS brand_descriptions
FROM facts WHERE product_description IS NOT NULL GROUP BY product_description, brand
"""

GRAIN_PROFILE = f"""
WITH {FACTS},
keys AS (
    SELECT count(*) AS copies FROM facts WHERE geography IS NOT NULL AND upc IS NOT NULL
    GROUP BY geography, upc, week_ending
)
SELECT count(*) AS n_rows, count(DISTINCT geography) AS n_regions, count(DISTINCT upc) AS n_upcs,
       count(DISTINCT brand) AS n_brands, count(DISTINCT week_ending) AS n_weeks,
       min(week_ending) AS first_week, max(week_ending) AS last_week,
       count(*) FILTER (geography IS NULL OR upc IS NULL) AS null_key_rows,
       (SELECT count(*) FROM keys) AS n_keys,
       (SELECT count(*) FROM keys WHERE copies > 1) AS repeated_keys,
       NOT EXISTS (FROM keys WHERE copies > 1) AS is_unique
FROM facts
"""

GRAIN_CONFLICTS = f"""
WITH {FACTS}
SELECT geography, upc, week_ending, count(*) AS n_rows, count(DISTINCT source_year) AS n_files,
       count(DISTINCT [{", ".join(MEASURES)}]) AS n_versions, min(units) AS min_units, max(units) AS max_units
FROM facts WHERE geography IS NOT NULL AND upc IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

MEASURE_IDENTITIES = f"""
WITH {FACTS},
sides (source_year, identity_name, left_side, right_side) AS (
    SELECT source_year, 'plain_dollars', dollar_sales_no_merch::DOUBLE, units * price_per_unit_no_merch FROM facts
    UNION ALL
    SELECT source_year, 'promoted_dollars', dollar_sales_any_merch,
           unit_sales_any_merch::DOUBLE * price_per_unit_any_merch FROM facts
    UNION ALL
    SELECT source_year, 'target_units', units, base_unit_sales::DOUBLE + incremental_units FROM facts
    UNION ALL
    SELECT source_year, 'all_units', units + unit_sales_any_merch,
           base_unit_sales::DOUBLE + incremental_units FROM facts
)
SELECT source_year, identity_name, count(*) AS n_rows,
       count(*) FILTER (gap <= 1 OR 100 * gap <= abs(left_side)) AS n_holding, avg(gap) AS mean_gap
FROM (SELECT *, abs(left_side - right_side) AS gap FROM sides) GROUP BY ALL
"""

DESCRIBE_MEASURES = f"""
WITH {FACTS}
SELECT source_year, measure, count(*) AS n_rows, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (
    SELECT source_year, measure, stored::DOUBLE AS x
    FROM facts UNPIVOT (stored FOR measure IN (dollar_sales_no_merch, unit_sales_no_merch, price_per_unit_no_merch))
)
GROUP BY ALL
"""

TARGET_PROFILE = f"""
WITH {FACTS}
SELECT count(*) AS n_rows, median(units) AS median_units, avg(units) AS mean_units, max(units) AS max_units,
       avg((units = 0)::INTEGER) AS zero_share
FROM facts
"""

DISTINCT_MEMBERS = f"""
WITH {FACTS}
SELECT 'year' AS dimension, year::VARCHAR AS member, row_number() OVER (ORDER BY year) AS position, count(*) AS n_rows
FROM facts GROUP BY year
UNION ALL
SELECT 'geography', geography, row_number() OVER (ORDER BY geography), count(*)
FROM facts WHERE geography IS NOT NULL GROUP BY geography
UNION ALL
SELECT 'brand', brand, row_number() OVER (ORDER BY brand), count(*) FROM facts GROUP BY brand
"""
