"""Data-quality metrics on raw rows, exposing issues that cleaning would hide."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    min_by,
    sort_array,
    struct,
    transform,
    when,
)

from tillsight.functions.fingerprints import fingerprint, null_mask
from tillsight.functions.numeric import sum_or_zero
from tillsight.functions.text import is_rollup
from tillsight.operators.cleaning import clean_columns, with_calendar
from tillsight.runtime import join_group_summary
from tillsight.schema import GRAIN, MEASURES, SHEET_COLUMNS, TARGET

AUDIT_COUNTS = (
    "rows_raw",
    "rows_after_dedup",
    "duplicate_rows",
    "rollup_rows",
    "null_cells",
)

# Maximum absolute difference between regional and national units that still counts as a match.
ROLLUP_TOLERANCE = 0.5


def _count_row_occurrences(raw: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per distinct raw row with ``keep_cols``, its null ``mask``, ``is_rollup`` and ``copies`` count."""
    derived_cols = {
        "mask": null_mask(SHEET_COLUMNS),
        "is_rollup": is_rollup(col("geography")),
    }
    derived_cols |= fingerprint(SHEET_COLUMNS)
    return (
        raw.withColumns(derived_cols)
        .groupBy(*keep_cols, *derived_cols)
        .agg(count("*").alias("copies"))
    )


def _count_nulls_in_mask(columns: Sequence[str]) -> Column:
    """Count how many of ``columns`` are null according to a row's ``mask``."""
    return bit_count(
        col("mask").bitwiseAND(sum(1 << SHEET_COLUMNS.index(name) for name in columns))
    )


def _null_counts() -> Column:
    """Build an aggregate of each sheet column's name and null count. Requires ``mask`` and ``copies`` columns."""
    struct_exprs = [
        f"struct('{name}' AS column_name, sum(getbit(mask, {bit}) * copies) AS null_count)"
        for bit, name in enumerate(SHEET_COLUMNS)
    ]
    return expr(f"array({', '.join(struct_exprs)})")


def _with_null_pct(null_counts: Column, n_rows: Column) -> Column:
    """Keep the columns that have nulls and add ``null_pct``. Decimal arithmetic makes half-up rounding exact."""

    def add_percent(entry: Column) -> Column:
        percent = (entry["null_count"] * 100).cast("decimal(18,0)") / n_rows.cast(
            "decimal(18,0)"
        )
        return entry.withField("null_pct", F.round(percent, 4).cast("double"))

    return transform(
        F.filter(null_counts, lambda entry: entry["null_count"] > 0), add_percent
    )


def audit_counts(raw: DataFrame, by: Sequence[str] = ("source_year",)) -> DataFrame:
    """Count rows, duplicates, roll-up rows, null cells and per-column ``nulls`` for each file in a single scan."""
    counts_df = (
        _count_row_occurrences(raw, by)
        .groupBy(*by)
        .agg(
            F.sum("copies").alias("rows_raw"),
            count("*").alias("rows_after_dedup"),
            F.sum(col("copies") - 1).alias("duplicate_rows"),
            sum_or_zero(when(col("is_rollup"), col("copies"))).alias("rollup_rows"),
            F.sum(_count_nulls_in_mask(SHEET_COLUMNS) * col("copies")).alias(
                "null_cells"
            ),
            _null_counts().alias("nulls"),
        )
    )
    return counts_df.withColumn("nulls", _with_null_pct(col("nulls"), col("rows_raw")))


def audit_totals(counts_df: DataFrame) -> DataFrame:
    """Sum the metrics from :func:`audit_counts` across all files."""
    return counts_df.agg(*[sum_or_zero(col(name)).alias(name) for name in AUDIT_COUNTS])


def null_profile(raw: DataFrame, by: Sequence[str] = ("source_year",)) -> DataFrame:
    """Return the null count and null percentage per file for each column that has nulls."""
    patterns_df = raw.groupBy(*by, null_mask(SHEET_COLUMNS).alias("mask")).agg(
        count("*").alias("copies")
    )
    counts_df = patterns_df.groupBy(*by).agg(
        F.sum("copies").alias("n_rows"), _null_counts().alias("nulls")
    )
    return counts_df.select(*by, inline(_with_null_pct(col("nulls"), col("n_rows"))))


def null_blocks(raw: DataFrame) -> DataFrame:
    """Return each null pattern (set of columns that are null together) with its row count and share of all rows."""
    names_sql = ", ".join(
        f"IF(getbit(mask, {bit}) = 1, '{name}', NULL)"
        for bit, name in enumerate(SHEET_COLUMNS)
    )
    patterns_df = raw.groupBy(null_mask(SHEET_COLUMNS).alias("mask")).agg(
        count("*").alias("n_rows")
    )
    return join_group_summary(
        patterns_df, patterns_df.agg(F.sum("n_rows").alias("all_rows"))
    ).select(
        expr(f"concat_ws(',', {names_sql})").alias("null_columns"),
        bit_count("mask").alias("n_columns"),
        "n_rows",
        (col("n_rows") / col("all_rows")).alias("share"),
    )


def cleaning_effects(raw: DataFrame) -> DataFrame:
    """Count the rows removed by each cleaning rule and the cells filled, per file.

    Each raw row is attributed to the first rule that applies, so duplicates, roll-up rows, unparseable labels
    and clean rows sum to the raw row count.
    """
    is_national = col("is_rollup")
    has_date = col("year").isNotNull()
    is_clean = ~is_national & has_date
    return (
        _count_row_occurrences(with_calendar(raw), ["source_year", "year"])
        .groupBy("source_year")
        .agg(
            F.sum("copies").alias("rows_raw"),
            F.sum(col("copies") - 1).alias("duplicate_rows"),
            count_if(is_national).alias("rollup_rows"),
            count_if(~is_national & ~has_date).alias("bad_label_rows"),
            count_if(is_clean).alias("clean_rows"),
            count_if(is_clean & (_count_nulls_in_mask([TARGET]) > 0)).alias(
                "imputed_targets"
            ),
            sum_or_zero(when(is_clean, _count_nulls_in_mask(MEASURES))).alias(
                "filled_cells"
            ),
            count_if(is_clean & (col("year") != col("source_year"))).alias(
                "other_year_rows"
            ),
        )
    )


def week_calendar(raw: DataFrame) -> DataFrame:
    """Return each week label with its date, year and week (null if unparseable) and its row and file counts."""
    labels_df = (
        raw.filter(col("time_label").isNotNull())
        .groupBy("time_label")
        .agg(count("*").alias("n_rows"), count_distinct("source_year").alias("n_files"))
    )
    return with_calendar(labels_df).select(
        "time_label", "week_ending", "year", "week", "n_rows", "n_files"
    )


def rollup_reconciliation(
    raw: DataFrame, tolerance: float = ROLLUP_TOLERANCE
) -> DataFrame:
    """Reconcile the national roll-up against the sum of the regional rows for each product and week."""
    is_national = is_rollup(col("geography"))
    totals_df = (
        clean_columns(raw, [*GRAIN, TARGET], keep_rollup=True)
        .filter(col("upc").isNotNull())
        .groupBy("upc", "week_ending")
        .agg(
            F.sum(when(is_national, col(TARGET))).alias("national_units"),
            F.sum(when(~is_national, col(TARGET))).alias("regional_units"),
            count_if(~is_national).alias("n_regional_rows"),
        )
    )
    national_units = col("national_units")
    regional_units = col("regional_units")
    status = (
        when(national_units.isNull(), "no_rollup")
        .when(regional_units.isNull(), "no_regions")
        .when(F.abs(national_units - regional_units) <= tolerance, "match")
        .otherwise("differs")
    )
    return totals_df.withColumn("status", status)


def collect_headers_by_year(header_cells_df: DataFrame) -> DataFrame:
    """Collect each source year's ``headers`` in sheet order. The list is bounded by a sheet's 16,384-column limit."""
    sorted_cells = sort_array(collect_list(struct("column_no", "header")))
    return header_cells_df.groupBy("source_year").agg(
        sorted_cells["header"].alias("headers")
    )


def baseline_headers(files_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return one row whose ``baseline`` holds the headers of the first file when sorted by ``order_by``."""
    return files_df.agg(min_by("headers", struct(*order_by)).alias("baseline"))


def with_header_drift(files_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Add the sorted ``missing_headers`` and ``extra_headers`` of each file, ignoring column order."""
    actual, expected = (
        coalesce(name, array().cast("array<string>"))
        for name in ("headers", "baseline")
    )
    return join_group_summary(files_df, baseline_df).select(
        *files_df.columns,
        sort_array(array_except(expected, actual)).alias("missing_headers"),
        sort_array(array_except(actual, expected)).alias("extra_headers"),
    )


def schema_drift(files_df: DataFrame) -> DataFrame:
    """Return one row per file and header that is missing or extra relative to the earliest file."""
    drift_df = with_header_drift(
        files_df, baseline_headers(files_df, ["source_year", "file_name"])
    )
    drift_cols = [
        col(f"{drift_type}_headers").alias(drift_type)
        for drift_type in ("missing", "extra")
    ]
    unpivoted_df = drift_df.unpivot(
        ["file_name", "source_year"], drift_cols, "drift", "differing"
    )
    return unpivoted_df.select(
        "file_name", explode("differing").alias("header"), "source_year", "drift"
    )
