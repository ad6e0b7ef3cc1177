"""DuckDB SQL equivalents of the plans in :mod:`tillsight.plans.statistics`."""

from tillsight.operators.correlation import NUMERIC_COLUMNS
from tillsight.plans.inputs_sql import FACTS, IS_ROLLUP, WEEK_ENDING
from tillsight.schema import DISTRIBUTION_FEATURES, MEASURES, PRICE_FEATURES


def _with_f_test_p_value(
    source_sql: str, statistic: str, df_between: str, df_within: str
) -> str:
    """Add the upper-tail F-test p-value, using the continued fraction of the incomplete beta function."""
    return f"""
    SELECT * EXCLUDE (x0, a0, b0, flip, x, a, b, tail), CASE WHEN flip THEN 1 - tail ELSE tail END AS p_value
    FROM (
        SELECT *, {df_within} / ({df_within} + {df_between} * {statistic}) AS x0,
               {df_within} / 2 AS a0, {df_between} / 2 AS b0, x0 > (a0 + 1) / (a0 + b0 + 2) AS flip,
               CASE WHEN flip THEN {df_between} * {statistic} * x0 / {df_within} ELSE x0 END AS x,
               CASE WHEN flip THEN b0 ELSE a0 END AS a, CASE WHEN flip THEN a0 ELSE b0 END AS b
        FROM ({source_sql})
    ), LATERAL (
        SELECT CASE WHEN x = 0 THEN 0 WHEN x > 0 THEN
            exp(lgamma(a + b) - lgamma(a) - lgamma(b) + a * ln(x) + b * ln(1 - x)) / a / list_reduce(
                flatten([
                    [(m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)),
                     -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))]
                    FOR m IN range(150, -1, -1)
                ]),
                lambda rest, term: 1 + term / rest, 1::DOUBLE
            ) END AS tail
    )"""


def _build_anova_sql(group_expr: str) -> str:
    sum_squares_sql = f"""
    WITH {FACTS}
    SELECT grp, sum((region_mean - overall_mean) ^ 2) AS sum_sq_between, count(DISTINCT geography) - 1 AS df_between,
           sum((units - region_mean) ^ 2) AS sum_sq_within, count(*) - count(DISTINCT geography) AS df_within,
           (sum_sq_between / nullif(df_between, 0)) / nullif(sum_sq_within / nullif(df_within, 0), 0) AS f_stat
    FROM (
        SELECT *, {group_expr} AS grp, avg(units) OVER (PARTITION BY grp) AS overall_mean,
               avg(units) OVER (PARTITION BY grp, geography) AS region_mean
        FROM facts WHERE geography IS NOT NULL
    )
    GROUP BY grp"""
    return _with_f_test_p_value(sum_squares_sql, "f_stat", "df_between", "df_within")


def _with_welch_test(pairs_sql: str) -> str:
    t_stat_sql = f"""
    SELECT * EXCLUDE (s_a, s_b), (mean_a - mean_b) / sqrt(nullif(s_a + s_b, 0)) AS t_stat,
           nullif(s_a + s_b, 0) ^ 2 / (s_a ^ 2 / (n_a - 1) + s_b ^ 2 / (n_b - 1)) AS df
    FROM (SELECT *, variance_a / n_a AS s_a, variance_b / n_b AS s_b FROM ({pairs_sql}))"""
    return _with_f_test_p_value(t_stat_sql, "t_stat ^ 2", "1", "df")


def _with_adjusted_p_values(tests_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (m, place), CASE WHEN m * p_value > 1 THEN 1 ELSE m * p_value END AS p_bonferroni,
           min(m * p_value / place) OVER (ORDER BY place DESC) AS p_bh,
           coalesce(min(m * p_value / place) OVER (ORDER BY place DESC) < 0.05, false) AS significant_bh
    FROM (SELECT *, count(p_value) OVER () AS m, row_number() OVER (ORDER BY p_value NULLS LAST) AS place
          FROM ({tests_sql}))"""


_ANOVA_TERMS = """
unnest(['geography', 'residual']) AS term, unnest([sum_sq_between, sum_sq_within]) AS sum_sq,
unnest([df_between, df_within]) AS df, unnest([f_stat, NULL]) AS f_stat, unnest([p_value, NULL]) AS p_value"""

_PAIRED_MOMENTS = """
a.n AS n_a, b.n AS n_b, a.mean AS mean_a, b.mean AS mean_b, a.variance AS variance_a, b.variance AS variance_b"""

_BRAND_YEAR_PAIRS = f"""
WITH {FACTS},
years AS (
    SELECT brand, geography, year, count(*) AS n, avg(units) AS mean, var_samp(units) AS variance,
           count(DISTINCT units) > 1 AS varies
    FROM facts GROUP BY ALL HAVING count(*) > 1
)
SELECT brand, geography, a.year AS year_a, {_PAIRED_MOMENTS}
FROM years AS a JOIN years AS b USING (brand, geography) WHERE b.year = a.year + 1 AND (a.varies OR b.varies)
"""

_NUMERIC_COLUMNS = (*MEASURES, "year", "week")
_CORRELATIONS = ", ".join(
    f"{{column_a: '{a}', column_b: '{b}', r: nullif(corr({a}, {b}), 'NaN'::DOUBLE)}}"
    for a in _NUMERIC_COLUMNS
    for b in _NUMERIC_COLUMNS
)

ANOVA_ONEWAY = f"SELECT * EXCLUDE grp FROM ({_build_anova_sql('0')})"

ANOVA_TABLE = f"SELECT {_ANOVA_TERMS} FROM ({ANOVA_ONEWAY})"

ANOVA_BY_YEAR = f"SELECT grp AS source_year, {_ANOVA_TERMS} FROM ({_build_anova_sql('source_year')})"

GROUP_PAIRS = f"""
WITH {FACTS},
years AS (SELECT year, count(*) AS n, avg(units) AS mean, var_samp(units) AS variance FROM facts GROUP BY ALL)
SELECT a.year AS year_a, b.year AS year_b, {_PAIRED_MOMENTS} FROM years AS a JOIN years AS b ON a.year < b.year
"""

WELCH_TTEST = _with_welch_test(GROUP_PAIRS)

PAIRWISE_TTESTS = _with_adjusted_p_values(
    f"SELECT year_a, year_b, t_stat, df, p_value FROM ({WELCH_TTEST})"
)

ADJUST_BONFERRONI = (
    f"SELECT year_a, year_b, p_value, p_bonferroni FROM ({PAIRWISE_TTESTS})"
)

ADJUST_BH = (
    f"SELECT year_a, year_b, p_value, p_bh, significant_bh FROM ({PAIRWISE_TTESTS})"
)

BRAND_YEAR_SHIFTS = _with_adjusted_p_values(
    f"SELECT * EXCLUDE (variance_a, variance_b, df) FROM ({_with_welch_test(_BRAND_YEAR_PAIRS)})"
)

CORR_MATRIX = (
    f"WITH {FACTS} SELECT unnest([{_CORRELATIONS}], recursive := true) FROM facts"
)

CORR_PAIRWISE = f"""
WITH reported AS (
    SELECT row_number() OVER () AS row_id, COLUMNS({list(MEASURES)}),
           year(day)::DOUBLE AS year, week(day)::DOUBLE AS week
    FROM (SELECT DISTINCT *, {WEEK_ENDING} AS day FROM pos_extract WHERE NOT {IS_ROLLUP}) WHERE day IS NOT NULL
),
cells AS (FROM reported UNPIVOT (x FOR name IN (COLUMNS(* EXCLUDE row_id)))),
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS n_rows,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS r
    FROM cells AS a JOIN cells AS b USING (row_id) GROUP BY ALL
)
SELECT column_a, column_b, coalesce(n_rows, 0) AS n_rows, r
FROM unnest({list(NUMERIC_COLUMNS)}) AS a(column_a) CROSS JOIN unnest({list(NUMERIC_COLUMNS)}) AS b(column_b)
LEFT JOIN pairs USING (column_a, column_b)
"""

DROP_INCOMPLETE = f"""
SELECT * FROM pos_extract WHERE COLUMNS({[*PRICE_FEATURES, *DISTRIBUTION_FEATURES]}) IS NOT NULL
"""
