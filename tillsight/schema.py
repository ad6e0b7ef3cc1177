"""Column names, schemas and feature groups for point-of-sale data."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Maps the supplier's sheet headers, in sheet order, to column names.
HEADER_TO_COLUMN = {
    "Geography": "geography",
    "Time": "time_label",
    "Product Description": "product_description",
    "UPC 13 digit": "upc",
    "Dollar Sales No Merch": "dollar_sales_no_merch",
    "Dollar Sales Any Merch": "dollar_sales_any_merch",
    "Unit Sales No Merch": "unit_sales_no_merch",
    "Unit Sales Any Merch": "unit_sales_any_merch",
    "Volume Sales No Merch": "volume_sales_no_merch",
    "Volume Sales Any Merch": "volume_sales_any_merch",
    "Price per Unit": "price_per_unit",
    "Price per Unit No Merch": "price_per_unit_no_merch",
    "Price per Unit Any Merch": "price_per_unit_any_merch",
    "Price per Volume": "price_per_volume",
    "Price per Volume No Merch": "price_per_volume_no_merch",
    "Price per Volume Any Merch": "price_per_volume_any_merch",
    "ACV Weighted Distribution No Merch": "acv_distribution_no_merch",
    "ACV Weighted Distribution Any Merch": "acv_distribution_any_merch",
    "Base Unit Sales": "base_unit_sales",
    "Base Volume Sales": "base_volume_sales",
    "Base Dollar Sales": "base_dollar_sales",
    "Incremental Units": "incremental_units",
    "Incremental Volume": "incremental_volume",
    "Incremental Dollars": "incremental_dollars",
}

# Maps alternative headers found in some deliveries to the canonical header.
HEADER_ALIASES = {"Product": "Product Description"}

# Geography value of the supplier's rollup rows, which total all regions.
ROLLUP_GEOGRAPHY = "Total US - Multi Outlet + Conv"

# Placeholder category for a missing description or region.
MISSING_LEVEL = "nan"

SHEET_COLUMNS = tuple(HEADER_TO_COLUMN.values())
IDENTIFIERS = SHEET_COLUMNS[:4]
MEASURES = SHEET_COLUMNS[4:]
GRAIN = ("geography", "upc", "week_ending")

TARGET = "unit_sales_no_merch"
PROMOTED_UNITS = "unit_sales_any_merch"
SHELF_PRICE = "price_per_unit_no_merch"
SHELF_DISTRIBUTION = "acv_distribution_no_merch"

# Features available at prediction time, before the week's sales are reported.
PRICE_FEATURES = (
    "price_per_unit_no_merch",
    "price_per_unit_any_merch",
    "price_per_volume_no_merch",
    "price_per_volume_any_merch",
)
DISTRIBUTION_FEATURES = ("acv_distribution_no_merch", "acv_distribution_any_merch")
NUMERIC_FEATURES = (*PRICE_FEATURES, *DISTRIBUTION_FEATURES, "year", "week")
CATEGORICAL_FEATURES = ("brand", "geography")
FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

# All other measures are derived from the week's sales and would leak the target.
LEAKAGE_COLUMNS = tuple(name for name in MEASURES if name not in (*FEATURES, TARGET))

HOLDOUT_METRICS = ("r2", "rmse", "mae")
CV_METRICS = tuple(
    f"cv_{metric}_{stat}" for metric in HOLDOUT_METRICS for stat in ("mean", "std")
)
RUN_METRICS = (*HOLDOUT_METRICS, *CV_METRICS)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_IDENTIFIER_TYPES = dict.fromkeys(IDENTIFIERS, StringType())
_RAW_TYPES = {**_IDENTIFIER_TYPES, **dict.fromkeys(MEASURES, DoubleType())}
_CLEAN_TYPES = {
    **_IDENTIFIER_TYPES,
    **dict.fromkeys(MEASURES, FloatType()),
    "week_ending": DateType(),
    "year": ShortType(),
    "week": ShortType(),
    "brand": StringType(),
}

SHEET_SCHEMA = build_schema(**_RAW_TYPES)
EXTRACT_SCHEMA = build_schema(**_RAW_TYPES, source_year=IntegerType())
FACT_SCHEMA = build_schema(source_year=IntegerType(), **_CLEAN_TYPES)

HEADER_SCHEMA = build_schema(
    source_year=IntegerType(), column_no=IntegerType(), header=StringType()
)
WORKBOOK_SCHEMA = build_schema(
    file_name=StringType(), source_year=IntegerType(), content=BinaryType()
)
WORKBOOK_FACT_SCHEMA = build_schema(
    file_name=StringType(), source_year=IntegerType(), **_CLEAN_TYPES
)

FEED_SCHEMA = build_schema(feed_id=LongType(), issued_at=TimestampType(), **_RAW_TYPES)
CLEAN_FEED_SCHEMA = build_schema(
    feed_id=LongType(), issued_at=TimestampType(), **_CLEAN_TYPES
)
VERSIONED_FACT_SCHEMA = build_schema(
    file_name=StringType(),
    feed_id=LongType(),
    issued_at=TimestampType(),
    source_year=IntegerType(),
    **_CLEAN_TYPES,
)

REQUEST_SCHEMA = build_schema(
    request_id=LongType(), received_at=TimestampType(), body=StringType()
)
PREDICTION_SCHEMA = build_schema(
    prediction_id=LongType(),
    model_name=StringType(),
    geography=StringType(),
    brand=StringType(),
    week_ending=DateType(),
    actual=DoubleType(),
    predicted=DoubleType(),
)

_RUN_TYPES = {
    "run_id": LongType(),
    "batch_id": LongType(),
    "model_name": StringType(),
    "status": StringType(),
    "started_at": TimestampType(),
    "test_year": IntegerType(),
    "n_train": LongType(),
    "n_test": LongType(),
    "random_state": IntegerType(),
    "cv_folds": IntegerType(),
}
RUN_SCHEMA = build_schema(**_RUN_TYPES)
RUN_RECORD_SCHEMA = build_schema(
    **_RUN_TYPES, **dict.fromkeys(RUN_METRICS, DoubleType())
)
METRIC_LOG_SCHEMA = build_schema(
    run_id=LongType(),
    metric=StringType(),
    metric_value=DoubleType(),
    logged_at=TimestampType(),
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise if any required column is missing from ``available``; ``source`` names the input in the error message."""
    present = set(available)
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )


def get_column_for_header(header: str) -> str | None:
    """Return the column name for a sheet header, or None if the header is unknown."""
    return HEADER_TO_COLUMN.get(HEADER_ALIASES.get(header, header))
