"""Cleaning rules that turn raw sheet rows into fact rows.

Every rule except deduplication is row-level, so the same rules apply to yearly extracts, workbooks
and streams. Columns outside the sheet schema pass through unchanged.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, xxhash64

from tillsight.functions.calendar import calendar_parts, parse_week_ending
from tillsight.functions.draws import ROW_KEY, row_key
from tillsight.functions.fingerprints import fingerprint
from tillsight.functions.text import extract_brand, is_rollup
from tillsight.operators.repeats import (
    estimate_num_partitions,
    deduplicate_rows,
    find_duplicate_hashes,
)
from tillsight.runtime import Materializer, materialize, split_by_bloom_filter
from tillsight.schema import (
    FACT_SCHEMA,
    IDENTIFIERS,
    MEASURES,
    SHEET_COLUMNS,
    get_column_for_header,
    require_columns,
)


def standardize_columns(sheet: DataFrame, source: str = "the sheet") -> DataFrame:
    """Rename raw headers to canonical column names and select them in schema order.

    Known header aliases are resolved, unknown headers are dropped, and a missing header raises an error. If two
    headers map to the same column, the leftmost is used.
    """
    columns = [get_column_for_header(header) for header in sheet.columns]
    require_columns(columns, SHEET_COLUMNS, source)
    positional_df = sheet.toDF(*[f"_{i}" for i in range(len(columns))])
    return positional_df.selectExpr(
        *[f"_{columns.index(name)} AS {name}" for name in SHEET_COLUMNS]
    )


def union_years(sheets: Mapping[int, DataFrame]) -> DataFrame:
    """Standardize the headers of the yearly sheets, add ``source_year``, and union them by column name."""
    yearly_dfs = [
        standardize_columns(sheet, f"the file of {year}").withColumn(
            "source_year", lit(year)
        )
        for year, sheet in sheets.items()
    ]
    return reduce(DataFrame.unionByName, yearly_dfs)


def dedup_rows(raw: DataFrame, store: Materializer = materialize) -> DataFrame:
    """Drop exact duplicates, comparing every column including the one that identifies the source file.

    This must run before nulls are filled: rows that differ only by a null versus a 0 are distinct records.

    A row with a unique hash has no duplicate, so it skips the shuffle and is never held in memory. The rest are
    compared in full, with a bounded number per task even if every row was delivered twice. Duplicates are
    combined map-side before the shuffle, so a heavily duplicated row causes no skew.
    ``raw`` is counted and read three times, so it must be deterministic. ``store`` materializes the Bloom filter.
    """
    if raw.isStreaming:
        return raw.distinct()
    quoted_cols = [f"`{name}`" for name in raw.columns]
    # Adding zero normalizes -0.0 to 0.0, as the row comparison does.
    normalized_exprs = [
        f"{name} + {dtype}(0) AS {name}" if dtype in ("float", "double") else name
        for name, (_, dtype) in zip(quoted_cols, raw.dtypes, strict=True)
    ]
    row_hash = xxhash64(*quoted_cols)
    num_partitions = estimate_num_partitions(raw)
    candidates_df, unique_df = split_by_bloom_filter(
        raw, row_hash, find_duplicate_hashes(raw, row_hash, num_partitions), store
    )
    return unique_df.selectExpr(*normalized_exprs).union(
        deduplicate_rows(candidates_df, row_hash, num_partitions)
    )


def drop_rollup(rows: DataFrame) -> DataFrame:
    """Remove the national roll-up rows, which would double-count every sale."""
    return rows.filter(~is_rollup(col("geography")))


def fill_measures(rows: DataFrame) -> DataFrame:
    """Fill null measures with 0, because the supplier leaves a cell empty when nothing was sold."""
    return rows.na.fill(0.0, list(MEASURES))


def cast_storage_types(rows: DataFrame) -> DataFrame:
    """Cast measures to 32-bit floats and identifiers to strings."""
    types = {**dict.fromkeys(IDENTIFIERS, "string"), **dict.fromkeys(MEASURES, "float")}
    return rows.selectExpr(
        *[
            f"CAST({name} AS {types[name]}) AS {name}" if name in types else f"`{name}`"
            for name in rows.columns
        ]
    )


def with_calendar(rows: DataFrame) -> DataFrame:
    """Add ``week_ending``, ``year`` and ``week``, all null where the week label cannot be parsed."""
    dated_df = rows.withColumn("week_ending", parse_week_ending(col("time_label")))
    return dated_df.withColumns(calendar_parts(col("week_ending")))


def with_brand(rows: DataFrame) -> DataFrame:
    return rows.withColumn("brand", extract_brand(col("product_description")))


def _with_fact_columns(rows: DataFrame) -> DataFrame:
    return with_brand(with_calendar(cast_storage_types(fill_measures(rows))))


def conform(rows: DataFrame) -> DataFrame:
    """Apply the fact table's types and derived columns, dropping rows with an unparseable week label."""
    return _with_fact_columns(rows).filter(col("week_ending").isNotNull())


def unreadable_labels(rows: DataFrame) -> DataFrame:
    """Return the rows that :func:`conform` rejects, unmodified except for an added ``reason`` column."""
    rejected_df = rows.filter(parse_week_ending(col("time_label")).isNull())
    return rejected_df.withColumn("reason", lit("unreadable week label"))


def clean_rows(raw: DataFrame) -> DataFrame:
    """Clean a raw extract into fact rows. Only potential duplicates are shuffled."""
    return conform(dedup_rows(drop_rollup(raw)))


def clean_columns(
    raw: DataFrame, columns: Sequence[Column | str], keep_rollup: bool = False
) -> DataFrame:
    """Return selected columns of :func:`clean_rows`, or its ``row_key``, for queries run directly on a raw extract.

    The remaining columns are only needed for deduplication. A 128-bit fingerprint of the raw row replaces
    them, which cuts the shuffle to about a quarter of its size.
    """
    fingerprint_cols = fingerprint(raw.columns)
    keyed_df = _with_fact_columns(
        (raw if keep_rollup else drop_rollup(raw)).withColumns(fingerprint_cols)
    )
    keyed_df = keyed_df.withColumn(ROW_KEY, row_key(FACT_SCHEMA.names))
    # Drop undated rows last: filtering before the shuffle would parse every label twice.
    deduped_df = keyed_df.groupBy(*columns, *fingerprint_cols).agg(
        count("week_ending").alias("_dated")
    )
    return deduped_df.filter("_dated > 0").drop("_dated", *fingerprint_cols)


def filter_reportable_rows(raw: DataFrame) -> DataFrame:
    """Return the rows that :func:`clean_rows` keeps, without null-filling or downcasting their measures."""
    return with_calendar(dedup_rows(drop_rollup(raw))).filter(
        col("week_ending").isNotNull()
    )


def get_quarantined_rows(
    raw: DataFrame, store: Materializer = materialize
) -> DataFrame:
    """Return the deduplicated regional rows that :func:`clean_rows` rejects for an unparseable week label."""
    return dedup_rows(unreadable_labels(drop_rollup(raw)), store)
