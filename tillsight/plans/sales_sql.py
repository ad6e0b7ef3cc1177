"""DuckDB SQL equivalents of the plans in :mod:`tillsight.plans.sales`."""

from tillsight.plans.inputs_sql import FACT_COLUMNS, FACTS, quantile_bins_sql

_BRANDS = """
brands AS (
    SELECT brand, sum(units) AS total_units, row_number() OVER (ORDER BY sum(units) DESC, brand) AS position
    FROM facts GROUP BY brand
)"""

_DECILES = f"""
priced AS (SELECT * FROM facts WHERE price_per_unit_no_merch > 0),
deciles AS ({quantile_bins_sql("priced", "price_per_unit_no_merch", 10)})"""

REGIONAL_BY_YEAR = f"""
WITH {FACTS}
SELECT geography, year, avg(units) AS mean_units, sum(units) AS total_units, count(*) AS n_rows
FROM facts WHERE geography IS NOT NULL GROUP BY ALL
"""

BRAND_BY_YEAR = f"""
WITH {FACTS}, {_BRANDS}
SELECT brand, year, avg(units) AS mean_units, sum(units) AS total_units
FROM facts WHERE brand IN (SELECT brand FROM brands WHERE position <= 20) GROUP BY ALL
"""

WEEKLY_TREND = (
    f"WITH {FACTS} SELECT year, week, avg(units) AS mean_units FROM facts GROUP BY ALL"
)

PRICE_ELASTICITY = f"""
WITH {FACTS}, {_DECILES}
SELECT bin AS price_decile, avg(price_per_unit_no_merch) AS mean_price, avg(units) AS mean_units, count(*) AS n_rows
FROM deciles WHERE n_edges > 1 GROUP BY ALL
"""

QUANTILE_BINS = f"""
WITH {FACTS}, {_DECILES}
SELECT geography, upc, week_ending, price_per_unit_no_merch, CASE WHEN n_edges > 1 THEN bin END AS price_decile
FROM deciles
"""

MERCH_SPLIT = f"""
WITH {FACTS}
SELECT geography, year, sum(units) AS units_no_merch, sum(unit_sales_any_merch) AS units_any_merch
FROM facts WHERE geography IS NOT NULL GROUP BY ALL
"""

REGION_MEAN = f"""
WITH {FACTS}
SELECT geography, avg(units) AS mean_units, (row_number() OVER (ORDER BY avg(units), geography))::INTEGER AS position
FROM facts WHERE geography IS NOT NULL GROUP BY geography
"""

YEAR_MEAN = f"WITH {FACTS} SELECT year, avg(units) AS mean_units, count(*) AS n_rows FROM facts GROUP BY ALL"

TOP_BRANDS = f"""
WITH {FACTS}, {_BRANDS} SELECT brand, total_units, position::INTEGER AS position FROM brands WHERE position <= 12
"""

TOP_BRAND_ROWS = f"""
WITH {FACTS}, {_BRANDS}
SELECT brand, geography, upc, week_ending, unit_sales_no_merch FROM facts JOIN brands USING (brand) WHERE position <= 20
"""

BRAND_CONCENTRATION = f"""
WITH {FACTS}, {_BRANDS}
SELECT *, total_units / nullif(sum(total_units) OVER (), 0) AS share,
       sum(total_units) OVER (ORDER BY position) / nullif(sum(total_units) OVER (), 0) AS cumulative_share
FROM brands
"""

PROMOTION_RELIANCE = f"""
WITH {FACTS}
SELECT * EXCLUDE all_units,
       CASE WHEN all_units > 0 THEN units_any_merch / all_units END AS promoted_share,
       CASE WHEN all_units > 0 THEN incremental_units / all_units END AS incremental_share
FROM (
    SELECT geography, brand, year, count(*) AS n_rows, count(*) FILTER (unit_sales_any_merch > 0) AS promoted_rows,
           sum(units) AS units_no_merch, sum(unit_sales_any_merch) AS units_any_merch,
           sum(incremental_units) AS incremental_units, units_no_merch + units_any_merch AS all_units
    FROM facts WHERE geography IS NOT NULL GROUP BY geography, brand, year
)
"""

FILTER_MEMBERS = f"WITH {FACTS} SELECT {FACT_COLUMNS} FROM facts WHERE year IN (SELECT source_year FROM pos_extract)"

FILTER_PRICED = (
    f"WITH {FACTS} SELECT {FACT_COLUMNS} FROM facts WHERE price_per_unit_no_merch > 0"
)

WRITE_MARTS = " UNION ALL ".join(
    f"""
    SELECT '{mart}' AS mart, cell, measure, value
    FROM (SELECT concat_ws('|', {keys}) AS cell, COLUMNS(* EXCLUDE ({keys}))::DOUBLE FROM ({query}))
    UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE cell)))"""
    for mart, keys, query in (
        ("regional_by_year", "geography, year", REGIONAL_BY_YEAR),
        ("brand_by_year", "brand, year", BRAND_BY_YEAR),
        ("weekly_trend", "year, week", WEEKLY_TREND),
        ("price_elasticity", "price_decile", PRICE_ELASTICITY),
        ("merch_split", "geography, year", MERCH_SPLIT),
    )
)

SCAN_MART = BRAND_BY_YEAR

OVERVIEW_KPIS = f"""
SELECT selection, sum(total_units) AS total_units, count(DISTINCT geography) AS n_regions,
       avg(mean_units) AS mean_of_means
FROM (SELECT *, unnest(['all', year::VARCHAR]) AS selection FROM ({REGIONAL_BY_YEAR})) GROUP BY ALL
"""

REGION_TOTALS = f"""
SELECT *, (row_number() OVER (ORDER BY total_units, geography))::INTEGER AS position
FROM (SELECT geography, sum(total_units) AS total_units FROM ({REGIONAL_BY_YEAR}) GROUP BY ALL)
"""

CATEGORY_TREND = f"""
SELECT year, avg(mean_units) AS mean_of_means, count(*) AS n_regions FROM ({REGIONAL_BY_YEAR}) GROUP BY ALL
"""

BRAND_TRAJECTORIES = f"""
SELECT *, (dense_rank() OVER (ORDER BY brand_total DESC, brand))::INTEGER AS position
FROM (
    SELECT brand, year, total_units, sum(total_units) OVER (PARTITION BY brand) AS brand_total FROM ({BRAND_BY_YEAR})
)
QUALIFY position <= 5
"""

MERCH_LONG = f"""
SELECT geography, unnest(['No merchandising', 'With merchandising']) AS sale_type,
       unnest([sum(units_no_merch), sum(units_any_merch)]) AS units
FROM ({MERCH_SPLIT}) GROUP BY geography
"""

ELASTICITY_ENDPOINTS = f"""
SELECT min(price_decile) AS low_decile,
       arg_min(mean_price, price_decile) AS low_price, arg_min(mean_units, price_decile) AS low_units,
       max(price_decile) AS high_decile,
       arg_max(mean_price, price_decile) AS high_price, arg_max(mean_units, price_decile) AS high_units
FROM ({PRICE_ELASTICITY}) HAVING count(*) > 0
"""


def _panels_sql(selection: str, year_filter: str, brands_query: str) -> str:
    kpi_columns = "coalesce(sum(total_units), 0) AS total_units, count(DISTINCT geography) AS n_regions"
    panel_queries = {
        "overview_kpis": f"""'all' AS item, {kpi_columns}, avg(mean_units) AS mean_of_means
                             FROM regional WHERE {year_filter} HAVING EXISTS (FROM regional)""",
        "region_totals": f"geography AS item, sum(total_units) AS total_units FROM regional WHERE {year_filter} GROUP BY 1",
        "brand_trajectories": f"brand || '|' || year AS item, total_units FROM brands WHERE brand IN ({brands_query})",
        "category_trend": "year::VARCHAR AS item, avg(mean_units) AS mean_of_means FROM regional GROUP BY 1",
        "weekly_trend": f"year || '|' || week AS item, mean_units FROM ({WEEKLY_TREND})",
        "price_elasticity": f"price_decile::VARCHAR AS item, mean_price, mean_units FROM ({PRICE_ELASTICITY})",
        "elasticity_endpoints": f"'all' AS item, * FROM ({ELASTICITY_ENDPOINTS})",
        "merch_long": f"geography || '|' || sale_type AS item, units FROM ({MERCH_LONG})",
        "brand_totals": "brand AS item, sum(total_units) AS total_units FROM brands GROUP BY 1",
    }
    return " UNION ALL ".join(
        f"""
        SELECT '{selection}' AS selection, '{panel}' AS panel, item, measure, value
        FROM (SELECT item, COLUMNS(* EXCLUDE item)::DOUBLE FROM (SELECT {query_body}))
        UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE item)))"""
        for panel, query_body in panel_queries.items()
    )


DASHBOARD_FROM_MARTS = f"""
WITH regional AS ({REGIONAL_BY_YEAR}), brands AS ({BRAND_BY_YEAR})
{_panels_sql("default", "true", "SELECT brand FROM brands GROUP BY 1 ORDER BY sum(total_units) DESC, 1 LIMIT 5")}
UNION ALL {_panels_sql("chosen", "year IN (2020, 2022)", "SELECT DISTINCT brand FROM brands ORDER BY 1 LIMIT 3")}
"""
