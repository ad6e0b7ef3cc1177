"""Plans for ingesting raw data into the fact table and for running each cleaning step individually."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.jobs import ingest
from tillsight.operators import cleaning
from tillsight.plans import inputs
from tillsight.runtime import get_unique_work_dir
from tillsight.schema import GRAIN, TARGET
from tillsight.sources.facts import read_facts
from tillsight.sources.workbooks import FIRST_SHEET, unpack_workbooks


def _prepare_workbook_dir(spark: SparkSession, data_dir: str) -> str:
    workbook_dir = get_unique_work_dir(spark, "workbooks")
    unpack_workbooks(inputs.table(spark, data_dir, "workbooks"), workbook_dir)
    return workbook_dir


def build_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the fact table from the yearly extracts and return its rows."""
    return ingest.build_dataset(
        spark, inputs.path(data_dir, "pos_extract"), get_unique_work_dir(spark, "facts")
    )


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the year, key and target columns from the stored fact table, pruning all other columns."""
    return read_facts(spark, inputs.built_table(spark, data_dir)).select(
        "source_year", "year", *GRAIN, TARGET
    )


def merge_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and restated weeks into the fact table and return the result."""
    feed_df = inputs.table(spark, data_dir, "pos_feed")
    return ingest.merge_restatements(feed_df, inputs.built_table(spark, data_dir)).drop(
        "file_name", "issued_at"
    )


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived workbooks and read their data sheets into typed, uncleaned rows."""
    return ingest.scan_workbooks(
        spark,
        _prepare_workbook_dir(spark, data_dir),
        get_unique_work_dir(spark, "skipped"),
    )


def scan_first_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first sheet of each archived workbook, regardless of its name, into typed, uncleaned rows."""
    return ingest.scan_workbooks(
        spark,
        _prepare_workbook_dir(spark, data_dir),
        get_unique_work_dir(spark, "skipped"),
        FIRST_SHEET,
    )


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived workbooks and load the valid ones into a single cleaned table."""
    return ingest.ingest_workbooks(
        spark,
        _prepare_workbook_dir(spark, data_dir),
        get_unique_work_dir(spark, "facts"),
    )


def clean_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows without writing them to storage."""
    return inputs.load_full_facts(spark, data_dir)


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicate rows within each source file."""
    return cleaning.dedup_rows(inputs.extract(spark, data_dir))


def drop_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the national rollup rows out of the raw extract."""
    return cleaning.drop_rollup(inputs.extract(spark, data_dir))


def fill_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing measures in the raw extract with 0."""
    return cleaning.fill_measures(inputs.extract(spark, data_dir))


def cast_storage_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast the raw columns to their storage types."""
    return cleaning.cast_storage_types(inputs.extract(spark, data_dir))


def parse_week_ending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's week label and parsed date, which is null if parsing fails."""
    return calendar_parts(spark, data_dir).drop("year", "week")


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's week label with its date, calendar year and ISO week."""
    return cleaning.with_calendar(
        inputs.extract(spark, data_dir).select("source_year", "time_label")
    )


def brand_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's product with the brand extracted from its description."""
    return cleaning.with_brand(
        inputs.extract(spark, data_dir).select("upc", "product_description")
    )
