"""Test streaming jobs with heavy duplication and with crashes between a micro-batch's write and its commit."""

from collections.abc import Callable
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests.data_sets import feed_row, write_parquet
from tests.support import assert_same_rows, to_sorted_tuples
from tillsight.schema import (
    EXTRACT_SCHEMA,
    FEED_SCHEMA,
    PREDICTION_SCHEMA,
    ROLLUP_GEOGRAPHY,
)
from tillsight.streaming import feed, scoring

# The second micro-batch resends a record and includes an older version of the first record's key.
MICRO_BATCHES = [
    [feed_row(1), feed_row(1), feed_row(2, None, time_label="soon")],
    [
        feed_row(1),
        feed_row(3, 99.0, day=-400),
        feed_row(4, geography=ROLLUP_GEOGRAPHY),
        feed_row(5, 7.0, upc="9"),
    ],
]


@pytest.fixture
def deliver_with_crashes(tmp_path) -> Callable[..., str]:
    """Return a function that runs a job once per micro-batch and returns the output directory.

    The latest checkpoint commit is deleted after each run to simulate a crash and force a replay.
    """

    def run_batches(
        start_query: Callable, batches: list[list[dict]], schema: StructType
    ) -> str:
        for batch_id, rows in enumerate(batches):
            write_parquet(tmp_path / "landing" / f"{batch_id}.parquet", rows, schema)
            start_query(
                f"{tmp_path}/landing", f"{tmp_path}/out", {"availableNow": True}
            ).awaitTermination()
            for commit_file in (str(batch_id), f".{batch_id}.crc"):
                Path(tmp_path, "out", "checkpoint", "commits", commit_file).unlink()
        return f"{tmp_path}/out"

    return run_batches


def test_each_record_is_stored_exactly_once(spark, deliver_with_crashes):
    output_dir = deliver_with_crashes(
        partial(feed.start_clean_feed, spark), MICRO_BATCHES, FEED_SCHEMA
    )
    assert to_sorted_tuples(
        feed.CLEAN_FEED_LOG.read(spark, output_dir).select("feed_id")
    ) == [(1,), (3,), (5,)]
    assert to_sorted_tuples(
        feed.QUARANTINED_FEED_LOG.read(spark, output_dir).select(
            "feed_id", "time_label"
        )
    ) == [(2, "soon")]


def test_hot_key_is_deduplicated_before_the_stateful_operator(spark, tmp_path):
    write_parquet(
        tmp_path / "landing" / "flood.parquet", [feed_row(1)] * 5000, FEED_SCHEMA
    )
    query = feed.start_clean_feed(
        spark, f"{tmp_path}/landing", f"{tmp_path}/out", {"availableNow": True}
    )
    query.awaitTermination()
    (state_operator,) = query.recentProgress[0].stateOperators
    assert (
        state_operator.numRowsTotal == 1
        and state_operator.customMetrics["numDroppedDuplicateRows"] == 0
    )
    assert "rocksdbPutCount" in state_operator.customMetrics


def test_replayed_micro_batch_is_not_double_counted(spark, deliver_with_crashes):
    output_dir = deliver_with_crashes(
        partial(feed.start_feed_audit, spark), MICRO_BATCHES, FEED_SCHEMA
    )
    assert to_sorted_tuples(feed.read_feed_audit(spark, output_dir)) == [
        (date(2022, 1, 25), 1, 1, 0, 0, 0, 0, 0),
        (date(2023, 3, 1), 6, 4, 2, 1, 1, 1, 0),
    ]


def test_late_row_updates_weekly_errors(spark, deliver_with_crashes):
    base_row = {
        "model_name": "ridge",
        "geography": "North",
        "week_ending": date(2022, 1, 2),
        "predicted": 1.0,
    }
    batches = [
        [{**base_row, "actual": 2.0}, {**base_row, "actual": None}],
        [{**base_row, "actual": -6.0}],
    ]
    output_dir = deliver_with_crashes(
        partial(scoring.start_error_monitor, spark), batches, PREDICTION_SCHEMA
    )
    expected = [("ridge", "North", date(2022, 1, 2), 2, -3.0, 5.0, 4.0)]
    assert_same_rows(scoring.read_weekly_errors(spark, output_dir), expected)
