"""Backfill the streaming jobs by replaying a data directory's history in several batches, with a restart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillsight.plans import inputs
from tillsight.runtime import get_unique_work_dir
from tillsight.schema import TARGET
from tillsight.streaming import feed, scoring, workbooks
from tillsight.streaming.replay import replay_rows, replay_workbooks


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived workbooks as a stream and aggregate the stored rows by file and year."""
    archive = inputs.table(spark, data_dir, "workbooks")
    work_dir = get_unique_work_dir(spark, "workbook-stream")
    replay_workbooks(
        archive,
        lambda landing_dir: workbooks.start_workbook_ingest(
            spark, landing_dir, work_dir
        ),
    )
    return (
        workbooks.CLEAN_ROWS_LOG.read(spark, work_dir)
        .groupBy("file_name", "year")
        .agg(
            count("*").alias("n_rows"),
            F.sum(TARGET).alias("total_units"),
            F.max("week_ending").alias("last_week"),
        )
    )


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the weekly feed as a stream and return the stored records."""
    records = inputs.table(spark, data_dir, "pos_feed")
    work_dir = get_unique_work_dir(spark, "feed-stream")
    replay_rows(
        records, lambda landing_dir: feed.start_clean_feed(spark, landing_dir, work_dir)
    )
    return feed.CLEAN_FEED_LOG.read(spark, work_dir)


def stream_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the weekly feed and return running data quality counts per issue date."""
    records = inputs.table(spark, data_dir, "pos_feed")
    work_dir = get_unique_work_dir(spark, "audit-stream")
    replay_rows(
        records, lambda landing_dir: feed.start_feed_audit(spark, landing_dir, work_dir)
    )
    return feed.read_feed_audit(spark, work_dir)


def stream_regional_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's new and restated weeks into the region-by-year mart and return the mart."""
    records = inputs.table(spark, data_dir, "pos_feed")
    work_dir = get_unique_work_dir(spark, "mart-stream")
    table_path = inputs.built_table(spark, data_dir)
    replay_rows(
        records,
        lambda landing_dir: feed.start_regional_mart(
            spark, table_path, landing_dir, work_dir
        ),
    )
    return feed.read_regional_mart(spark, work_dir)


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed prediction request exactly once with the exported ridge regression model."""
    requests = inputs.table(spark, data_dir, "score_requests")
    work_dir = get_unique_work_dir(spark, "score-stream")
    export_path = inputs.exported_model(spark, data_dir)
    replay_rows(
        requests,
        lambda landing_dir: scoring.start_scoring(
            spark, export_path, landing_dir, work_dir
        ),
    )
    return scoring.read_scoring_results(spark, work_dir)


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream scored rows and return running error metrics per model, region and week."""
    scored = inputs.table(spark, data_dir, "past_predictions")
    work_dir = get_unique_work_dir(spark, "error-stream")
    replay_rows(
        scored,
        lambda landing_dir: scoring.start_error_monitor(spark, landing_dir, work_dir),
    )
    return scoring.read_weekly_errors(spark, work_dir)
