"""Version resolution for the weekly feed, which contains redelivered records and restated weeks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from tillsight.operators.cleaning import (
    conform,
    drop_rollup,
    get_quarantined_rows,
    with_calendar,
)
from tillsight.operators.profiling import has_key
from tillsight.runtime import Materializer, materialize
from tillsight.schema import GRAIN


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest row per region, product and week by ``issued_at``, breaking ties by highest ``feed_id``.

    Spark applies the limit of one row per key before the shuffle, so a hot key shuffles only one row per task.
    """
    latest_first = Window.partitionBy(*GRAIN).orderBy(
        desc("issued_at"), desc("feed_id")
    )
    return (
        versions_df.withColumn("_age", row_number().over(latest_first))
        .filter(col("_age") == 1)
        .drop("_age")
    )


def get_keyed_versions(feed_df: DataFrame) -> DataFrame:
    """Return the cleaned feed rows that have a complete region, product and week key."""
    return conform(drop_rollup(feed_df)).filter(has_key())


def current_versions(feed_df: DataFrame) -> DataFrame:
    """Return the current version of each key. Redelivered records are identical and need no separate deduplication."""
    return get_latest_versions(get_keyed_versions(feed_df))


def get_unmergeable_rows(
    feed_df: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return the distinct regional records that have no valid merge key, with a ``reason`` column."""
    null_key_df = with_calendar(
        drop_rollup(feed_df).filter(~has_key()).distinct()
    ).filter(col("week_ending").isNotNull())
    return get_quarantined_rows(feed_df, materializer).unionByName(
        null_key_df.select(*feed_df.columns, lit("null key").alias("reason"))
    )


def get_newer_versions(versions_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the keyed versions that are the latest for their key and not already in ``existing_df``."""
    latest_df = get_latest_versions(
        versions_df.unionByName(existing_df, allowMissingColumns=True)
    )
    return latest_df.join(existing_df, [*GRAIN, "feed_id"], "left_anti").select(
        *existing_df.columns
    )
