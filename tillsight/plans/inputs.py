"""Plan inputs: source tables stored as ``<name>.parquet`` in a data directory, and datasets derived from them."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from tillsight import schema
from tillsight.jobs.ingest import write_facts
from tillsight.jobs.training import FIT_INPUTS, export_candidate
from tillsight.operators.cleaning import clean_columns, clean_rows, conform, drop_rollup
from tillsight.operators.requests import (
    deduplicate_requests,
    valid_requests,
    validate_requests,
)
from tillsight.runtime import materialize, scratch_tables, get_unique_work_dir
from tillsight.sources.tables import read_input

TABLES = {
    "pos_extract": schema.EXTRACT_SCHEMA,
    "sheet_headers": schema.HEADER_SCHEMA,
    "workbooks": schema.WORKBOOK_SCHEMA,
    "pos_feed": schema.FEED_SCHEMA,
    "score_requests": schema.REQUEST_SCHEMA,
    "past_predictions": schema.PREDICTION_SCHEMA,
    "training_runs": schema.RUN_SCHEMA,
    "metric_log": schema.METRIC_LOG_SCHEMA,
}


def path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of :data:`TABLES` with its declared schema."""
    return read_input(spark, path(data_dir, name), TABLES[name])


def extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of the yearly extracts."""
    return table(spark, data_dir, "pos_extract")


def facts(spark: SparkSession, data_dir: str, *columns: Column | str) -> DataFrame:
    """Lazily compute selected columns of the cleaned rows, for plans that read them in a single query."""
    return clean_columns(extract(spark, data_dir), columns)


def load_full_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows in the fact table schema, for plans that need every column."""
    return clean_rows(extract(spark, data_dir)).selectExpr(*schema.FACT_SCHEMA.names)


def load_facts_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows without deduplicating, which avoids a shuffle and yields the same distinct values."""
    return conform(drop_rollup(extract(spark, data_dir)))


def materialize_facts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize selected fact columns in the shared directory, for plans that read them multiple times."""
    return materialize(facts(spark, data_dir, *columns))


@contextmanager
def scratch_facts(
    spark: SparkSession, data_dir: str, *columns: str
) -> Iterator[DataFrame]:
    """Like :func:`materialize_facts`, but delete the data on exit, so the plan's result must not depend on it."""
    with scratch_tables(spark) as materialize_temp:
        yield materialize_temp(facts(spark, data_dir, *columns))


def built_table(spark: SparkSession, data_dir: str) -> str:
    """Build the fact table in the shared directory and return its path."""
    table_path = get_unique_work_dir(spark, "facts")
    write_facts(extract(spark, data_dir), table_path)
    return table_path


def load_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, valid prediction requests with their features as typed columns."""
    return valid_requests(
        validate_requests(
            deduplicate_requests(table(spark, data_dir, "score_requests"))
        )
    )


def exported_model(spark: SparkSession, data_dir: str, name: str = "ridge") -> str:
    """Fit a candidate model on the training years in ``data_dir``, export it, and return the export path."""
    export_path = get_unique_work_dir(spark, "model")
    with scratch_facts(spark, data_dir, *FIT_INPUTS) as facts_df:
        export_candidate(facts_df, name, export_path)
    return export_path
