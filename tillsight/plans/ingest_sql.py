"""DuckDB SQL equivalents of the plans in :mod:`tillsight.plans.ingest`."""

from tillsight.plans.inputs_sql import (
    BRAND,
    FACT_COLUMNS,
    FACTS,
    IS_ROLLUP,
    MERGED,
    WEEK_ENDING,
)
from tillsight.schema import MEASURES

CLEAN_POS = f"WITH {FACTS} SELECT {FACT_COLUMNS} FROM facts"

BUILD_DATASET = CLEAN_POS

SCAN_PARQUET = f"WITH {FACTS} SELECT source_year, year, geography, upc, week_ending, unit_sales_no_merch FROM facts"

MERGE_RESTATEMENTS = f"WITH {MERGED} SELECT feed_id, {FACT_COLUMNS} FROM merged"

DEDUP_ROWS = "SELECT DISTINCT * FROM pos_extract"

DROP_ROLLUP = f"SELECT * FROM pos_extract WHERE NOT {IS_ROLLUP}"

FILL_MEASURES = f"""
SELECT * REPLACE ({", ".join(f"coalesce({name}, 0) AS {name}" for name in MEASURES)}) FROM pos_extract
"""

CAST_STORAGE_TYPES = f"""
SELECT * REPLACE ({", ".join(f"{name}::FLOAT AS {name}" for name in MEASURES)}) FROM pos_extract
"""

PARSE_WEEK_ENDING = (
    f"SELECT source_year, time_label, {WEEK_ENDING} AS week_ending FROM pos_extract"
)

CALENDAR_PARTS = f"""
SELECT *, year(week_ending)::SMALLINT AS year, week(week_ending)::SMALLINT AS week FROM ({PARSE_WEEK_ENDING})
"""

BRAND_TOKEN = f"SELECT upc, product_description, {BRAND} AS brand FROM pos_extract"
