"""DuckDB reference queries for :mod:`tillsight.plans.features`."""

from tillsight.plans.inputs_sql import FACTS
from tillsight.schema import FEATURES, NUMERIC_FEATURES

_FEATURES = ", ".join(FEATURES)
_SPLIT = "CASE WHEN year < 2022 THEN 'train' ELSE 'holdout' END"

_LINEAR_TERMS = {f"z{i}": name for i, name in enumerate(NUMERIC_FEATURES, 1)}
_QUADRATIC_TERMS = {
    f"{a}_{b}": f"{a} * {b}" for a in _LINEAR_TERMS for b in _LINEAR_TERMS if a <= b
}
_Z_SCORES = ", ".join(
    f"""({name} - avg({name}) FILTER (split = 'train') OVER ())
        / coalesce(nullif(stddev_pop({name}) FILTER (split = 'train') OVER (), 0), 1) AS {term}"""
    for term, name in _LINEAR_TERMS.items()
)

_TERMS = f"""
terms AS (
    SELECT *, {", ".join(f"{product} AS {term}" for term, product in _QUADRATIC_TERMS.items())}
    FROM (SELECT *, {_Z_SCORES} FROM (SELECT *, {_SPLIT} AS split FROM facts))
    WHERE EXISTS (FROM facts WHERE year < 2022)
)"""

LEVELS = """
levels AS (
    SELECT feature, level, count(*) FILTER (year < 2022) AS train_rows, count(*) FILTER (year >= 2022) AS holdout_rows
    FROM (
        SELECT year, unnest(['brand', 'geography']) AS feature, unnest([brand, coalesce(geography, 'nan')]) AS level
        FROM facts
    )
    GROUP BY ALL
)"""

SELECT_FEATURES = f"WITH {FACTS} SELECT {_FEATURES}, units AS actual FROM facts"

EXCLUDE_COLUMNS = f"""
WITH {FACTS}
SELECT geography, price_per_unit_no_merch, price_per_unit_any_merch, acv_distribution_no_merch,
       acv_distribution_any_merch, base_volume_sales, year, brand
FROM facts
"""

TEMPORAL_SPLIT = f"WITH {FACTS} SELECT {_SPLIT} AS split, upc, week_ending, {_FEATURES}, units AS actual FROM facts"

SAMPLE_INPUT = f"""
WITH {FACTS} SELECT {_FEATURES} FROM facts WHERE year >= 2022 ORDER BY geography, upc, week_ending, {_FEATURES} LIMIT 1
"""

STANDARD_SCALE = f"""
WITH {FACTS}, {_TERMS} SELECT source_year, geography, upc, week_ending, split, {", ".join(_LINEAR_TERMS)} FROM terms
"""

POLY_EXPAND = f"""
WITH {FACTS}, {_TERMS}
SELECT source_year, geography, upc, week_ending, split, {", ".join([*_LINEAR_TERMS, *_QUADRATIC_TERMS])} FROM terms
"""

ONEHOT_INFREQUENT = f"""
WITH {FACTS}, {LEVELS}
SELECT *, CASE WHEN train_rows >= 2000 THEN feature || '=' || level
               WHEN bool_or(train_rows BETWEEN 1 AND 1999) OVER (PARTITION BY feature) THEN feature || '_infrequent'
          END AS indicator
FROM levels
"""

DESIGN_MATRIX = f"""
WITH {FACTS}, {_TERMS},
numeric_inputs AS (
    SELECT split, input_name, sum(abs(x)) AS sum_abs, sum(x * x) AS sum_squares,
           CASE WHEN input_name SIMILAR TO 'z.' THEN ['linear', 'polynomial']
                WHEN input_name SIMILAR TO 'z._z.' THEN ['polynomial'] ELSE ['tree'] END AS layouts
    FROM (SELECT split, COLUMNS({[*NUMERIC_FEATURES, *_LINEAR_TERMS, *_QUADRATIC_TERMS]})::DOUBLE FROM terms)
    UNPIVOT (x FOR input_name IN (COLUMNS(* EXCLUDE split)))
    GROUP BY split, input_name
),
indicators AS (
    SELECT unnest(['train', 'holdout']) AS split, indicator AS input_name,
           unnest([sum(train_rows), sum(holdout_rows)])::DOUBLE AS ones
    FROM ({ONEHOT_INFREQUENT}) WHERE indicator IS NOT NULL GROUP BY indicator
)
SELECT unnest(layouts) AS layout, split, input_name, n_rows, sum_abs, sum_squares
FROM (FROM numeric_inputs UNION ALL SELECT *, ones, ['linear', 'tree', 'polynomial'] FROM indicators)
JOIN (SELECT split, count(*) AS n_rows FROM terms GROUP BY ALL) USING (split)
"""

DUMMIES = f"""
WITH {FACTS}
SELECT indicator, count(*) AS n_ones, (SELECT count(*) FROM facts) - count(*) AS n_zeros
FROM (SELECT unnest(['geography_' || geography, 'brand_' || brand, 'year_' || year]) AS indicator FROM facts)
WHERE indicator IS NOT NULL GROUP BY indicator
"""
