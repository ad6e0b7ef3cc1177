"""Streaming jobs for the weekly feed: cleaning, data quality counts and the regional mart.

Supplier data can arrive arbitrarily late, so no watermarks are used and late records are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

from tillsight.functions.calendar import MAX_DATES, parse_week_ending, utc_date
from tillsight.functions.text import is_rollup
from tillsight.jobs.ingest import merge_versions
from tillsight.operators.cleaning import conform, drop_rollup, unreadable_labels
from tillsight.operators.marts import filter_known_region
from tillsight.operators.restatements import get_keyed_versions
from tillsight.runtime import collect_bounded, create_local_df, scratch_tables
from tillsight.schema import CLEAN_FEED_SCHEMA, FEED_SCHEMA, GRAIN, TARGET, build_schema
from tillsight.sources.facts import MONTH_PARTITIONS, fact_table, monthly_table
from tillsight.streaming.micro_batches import (
    BatchLog,
    Trigger,
    make_fan_out_writer,
    deduplicate_stream,
    start,
    read_parquet_stream,
)

CLEAN_FEED_LOG = BatchLog("clean", CLEAN_FEED_SCHEMA)
QUARANTINED_FEED_LOG = BatchLog(
    "quarantine", StructType([*FEED_SCHEMA, *build_schema(reason=StringType())])
)

_QUALITY_ISSUE_COLUMNS = (
    "rollup_records",
    "bad_labels",
    "null_targets",
    "null_promotions",
)
_DAILY_COUNTS_LOG = BatchLog(
    "daily_counts",
    build_schema(
        issue_date=DateType(),
        **dict.fromkeys(
            ("rows_raw", "n_records", "duplicate_rows", *_QUALITY_ISSUE_COLUMNS),
            LongType(),
        ),
    ),
)

_WEEK_KEYS = ["geography", "year", "week_ending"]
_VERSION_SCHEMA = StructType(
    [
        CLEAN_FEED_SCHEMA[name]
        for name in ("feed_id", "issued_at", *GRAIN, "year", TARGET)
    ]
)
_WEEKLY_TOTALS_LOG = BatchLog(
    "weekly_totals",
    build_schema(
        geography=StringType(),
        year=ShortType(),
        week_ending=DateType(),
        units=DoubleType(),
        n=LongType(),
    ),
)
_REGIONAL_MART_LOG = BatchLog(
    "regional_by_year",
    build_schema(
        geography=StringType(),
        year=ShortType(),
        mean_units=DoubleType(),
        total_units=DoubleType(),
        n_rows=LongType(),
    ),
)

# The fact table's initial totals are logged under a batch ID that precedes the first micro-batch.
_INITIAL_BATCH_ID = -1


def start_clean_feed(
    spark: SparkSession, landing: str, folder: str, trigger: Trigger = None
) -> StreamingQuery:
    """Write each regional record once: cleaned to :data:`CLEAN_FEED_LOG` or raw to :data:`QUARANTINED_FEED_LOG`."""
    records_df = deduplicate_stream(
        drop_rollup(read_parquet_stream(spark, landing, FEED_SCHEMA)), "feed_id"
    )
    return start(
        records_df,
        folder,
        make_fan_out_writer(
            folder, {CLEAN_FEED_LOG: conform, QUARANTINED_FEED_LOG: unreadable_labels}
        ),
        trigger,
    )


def start_feed_audit(
    spark: SparkSession, landing: str, folder: str, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain running counts per issue date of raw rows, distinct records and their data quality issues."""
    flagged_df = read_parquet_stream(spark, landing, FEED_SCHEMA).select(
        "feed_id",
        utc_date(col("issued_at")).alias("issue_date"),
        is_rollup(col("geography")).alias("rollup_records"),
        parse_week_ending(col("time_label")).isNull().alias("bad_labels"),
        col(TARGET).isNull().alias("null_targets"),
        col("unit_sales_any_merch").isNull().alias("null_promotions"),
    )
    # Deduplicated records keep their ID and quality flags. Every raw row is added again without them for the raw count.
    events_df = deduplicate_stream(flagged_df, "feed_id").unionByName(
        flagged_df.select("issue_date"), allowMissingColumns=True
    )
    counts_df = events_df.groupBy("issue_date").agg(
        count_if(col("feed_id").isNull()).alias("rows_raw"),
        count("feed_id").alias("n_records"),
        *[count_if(name).alias(name) for name in _QUALITY_ISSUE_COLUMNS],
    )
    audit_df = counts_df.withColumn(
        "duplicate_rows", col("rows_raw") - col("n_records")
    )
    return start(
        audit_df,
        folder,
        lambda batch_df, batch_id: _DAILY_COUNTS_LOG.append(folder, batch_df, batch_id),
        trigger,
        "update",
    )


def read_feed_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest counts written by :func:`start_feed_audit`."""
    return _DAILY_COUNTS_LOG.read_latest(spark, folder, ["issue_date"])


def start_regional_mart(
    spark: SparkSession,
    table_path: str,
    landing: str,
    folder: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Incrementally maintain the mart by region and year over the fact table with the feed merged in.

    The fact table is never rewritten. Each micro-batch merges its rows into a table of current versions, re-aggregates
    only the affected weeks, and carries over the other weeks' totals from the previous batch. It therefore reads only
    the affected months and one table of totals, regardless of how many batches came before. Totals are recomputed
    rather than adjusted by subtraction, so rounding errors do not accumulate.
    """
    facts = fact_table(spark, table_path)
    versions = monthly_table(spark, f"{folder}/versions", _VERSION_SCHEMA)
    if not _REGIONAL_MART_LOG.holds(spark, folder, _INITIAL_BATCH_ID):
        versions.overwrite(create_local_df(spark, [], _VERSION_SCHEMA))
        _publish_totals(
            _aggregate_weekly_totals(filter_known_region(facts.read())),
            folder,
            _INITIAL_BATCH_ID,
        )

    def update_mart(batch_df: DataFrame, batch_id: int) -> None:
        if _REGIONAL_MART_LOG.holds(spark, folder, batch_id):
            return
        with scratch_tables(spark) as materialize:
            updates_df = materialize(batch_df)
            merge_versions(updates_df, versions, lit(True))
            weeks = [
                week
                for (week,) in collect_bounded(
                    updates_df.select("week_ending").distinct(), MAX_DATES, "weeks"
                )
            ]
            is_affected_week = col("week_ending").isin(weeks)
            current_df = (
                versions.read_around(updates_df, MONTH_PARTITIONS)
                .filter(is_affected_week)
                .drop("feed_id", "issued_at")
            )
            facts_df = filter_known_region(
                facts.read_around(updates_df, MONTH_PARTITIONS)
            ).filter(is_affected_week)
        unchanged_facts_df = facts_df.select(*current_df.columns).join(
            current_df, list(GRAIN), "left_anti"
        )
        unchanged_totals_df = _WEEKLY_TOTALS_LOG.read_batch(
            spark, folder, batch_id - 1
        ).filter(~is_affected_week)
        _publish_totals(
            _aggregate_weekly_totals(
                unchanged_facts_df.unionByName(current_df)
            ).unionByName(unchanged_totals_df),
            folder,
            batch_id,
        )

    feed_df = get_keyed_versions(
        read_parquet_stream(spark, landing, FEED_SCHEMA)
    ).select(*_VERSION_SCHEMA.names)
    return start(feed_df, folder, update_mart, trigger)


def read_regional_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest mart from :func:`start_regional_mart`. The previous snapshot stays readable during a write."""
    return _REGIONAL_MART_LOG.read_last_batch(spark, folder)


def _aggregate_weekly_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(*_WEEK_KEYS).agg(
        F.sum(TARGET).alias("units"), count("*").alias("n")
    )


def _publish_totals(totals_df: DataFrame, folder: str, batch_id: int) -> None:
    _WEEKLY_TOTALS_LOG.append(folder, totals_df.hint("rebalance"), batch_id)
    mart_df = (
        _WEEKLY_TOTALS_LOG.read_batch(totals_df.sparkSession, folder, batch_id)
        .groupBy("geography", "year")
        .agg(
            (F.sum("units") / F.sum("n")).alias("mean_units"),
            F.sum("units").alias("total_units"),
            F.sum("n").alias("n_rows"),
        )
    )
    _REGIONAL_MART_LOG.append(folder, mart_df, batch_id)
