"""Common table expressions and SQL fragments shared by the plans' DuckDB queries."""

from collections.abc import Sequence

from tillsight.schema import (
    CATEGORICAL_FEATURES,
    DISTRIBUTION_FEATURES,
    FACT_SCHEMA,
    FEATURES,
    MEASURES,
    NUMERIC_FEATURES,
    PRICE_FEATURES,
    ROLLUP_GEOGRAPHY,
)

IS_ROLLUP = f"(geography IS NOT DISTINCT FROM '{ROLLUP_GEOGRAPHY}')"

WEEK_ENDING = r"""
CASE WHEN regexp_full_match(time_label, 'Week Ending [0-9]{1,2}-[0-9]{1,2}-[0-9]{2}')
     THEN try_strptime(time_label, 'Week Ending %m-%d-%y')::DATE END"""

BRAND = r"""
CASE WHEN product_description IS NULL THEN 'nan' ELSE coalesce(
    array_to_string(regexp_extract_all(product_description, '[^\t-\r\x{85}\p{Z}]+')[1:2], ''), '') END"""

FACT_COLUMNS = ", ".join(FACT_SCHEMA.names)


def conform_sql(source_table: str) -> str:
    """Build a query that deduplicates a raw table, casts it to fact table types and drops rows with no valid date.

    The target is also exposed as a DOUBLE column named ``units``.
    """
    filled_measures = ", ".join(
        f"coalesce({name}, 0)::FLOAT AS {name}" for name in MEASURES
    )
    return f"""
    SELECT *, year(week_ending)::SMALLINT AS year, week(week_ending)::SMALLINT AS week, {BRAND} AS brand,
           unit_sales_no_merch::DOUBLE AS units
    FROM (SELECT * REPLACE ({filled_measures}), {WEEK_ENDING} AS week_ending FROM (SELECT DISTINCT * FROM {source_table}))
    WHERE week_ending IS NOT NULL"""


def quantile_bins_sql(
    source_table: str, value_col: str, n_bins: int, by: Sequence[str] = ()
) -> str:
    """Build a query that adds each row's equal-frequency ``bin`` and ``n_edges``, the number of distinct bin edges."""
    group_keys = ", ".join(by) or "0"
    return f"""
    SELECT source.*, len(edges) AS n_edges, greatest(len([e FOR e IN edges IF e < {value_col}]) - 1, 0)::INTEGER AS bin
    FROM {source_table} AS source JOIN (
        SELECT grp, list_distinct([
            sorted[top // {n_bins} + 1]
            + (sorted[(top + {n_bins - 1}) // {n_bins} + 1] - sorted[top // {n_bins} + 1]) * (top % {n_bins} / {n_bins})
            FOR top IN [(len(sorted) - 1) * step FOR step IN range({n_bins + 1})]
        ]) AS edges
        FROM (SELECT row({group_keys}) AS grp, list({value_col}::DOUBLE ORDER BY {value_col}) AS sorted FROM {source_table} GROUP BY grp)
    ) ON row({group_keys}) = grp"""


FACTS = f"facts AS ({conform_sql('pos_extract')} AND NOT {IS_ROLLUP})"

FEED = f"""
clean_feed AS ({conform_sql("pos_feed")} AND NOT {IS_ROLLUP}),
current_versions AS (
    SELECT * FROM clean_feed WHERE geography IS NOT NULL AND upc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY geography, upc, week_ending ORDER BY issued_at DESC, feed_id DESC) = 1
)"""

MERGED = f"""
{FACTS}, {FEED},
merged AS (
    SELECT * FROM facts ANTI JOIN current_versions USING (geography, upc, week_ending)
    UNION ALL BY NAME SELECT * FROM current_versions
)"""

VALID_PREDICTIONS = """
usable AS (
    SELECT *, actual - predicted AS residual FROM past_predictions WHERE isfinite(actual) AND isfinite(predicted)
)"""

_FIELDS = ", ".join(
    f"field_values[list_position(field_names, '{name}')] AS {name}" for name in FEATURES
)
_NUMBERS = ", ".join(
    rf"""CASE WHEN json_type({name}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR regexp_full_match({name} ->> '$', '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
         THEN try_cast({name} ->> '$' AS DOUBLE) END AS {name}"""
    for name in NUMERIC_FEATURES
)
_TEXTS = ", ".join(
    f"CASE WHEN json_type({name}) = 'VARCHAR' THEN {name} ->> '$' END AS {name}"
    for name in CATEGORICAL_FEATURES
)
_CHECKS = {
    **{name: f"{name} >= 0 AND isfinite({name})" for name in PRICE_FEATURES},
    **{name: f"{name} BETWEEN 0 AND 100" for name in DISTRIBUTION_FEATURES},
    "year": "year BETWEEN 2018 AND 2035 AND year = floor(year)",
    "week": "week BETWEEN 1 AND 53 AND week = floor(week)",
    **{name: f"{name} <> ''" for name in CATEGORICAL_FEATURES},
}
_FAILED_FIELDS = ", ".join(
    f"CASE WHEN {_CHECKS[name]} THEN NULL ELSE '{name}' END" for name in FEATURES
)

# Reverse the field lists so that the last occurrence of a duplicate JSON key takes precedence.
REQUESTS = f"""
bodies AS (
    SELECT request_id, json_type(doc) = 'OBJECT' AS is_object,
           list_reverse(json_keys(doc)) AS field_names, list_reverse(json_extract(doc, '$.*')) AS field_values
    FROM (SELECT DISTINCT request_id, try_cast(body AS JSON) AS doc FROM score_requests)
),
requests AS (
    SELECT *, CASE WHEN is_object THEN concat_ws(',', {_FAILED_FIELDS}) ELSE 'body' END AS errors
    FROM (SELECT request_id, is_object, {_NUMBERS}, {_TEXTS} FROM (SELECT *, {_FIELDS} FROM bodies))
)"""
