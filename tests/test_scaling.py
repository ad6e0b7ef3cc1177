"""Tests for behavior that only matters at scale: scans, shuffles, broadcasts and driver collects."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import physical_plan, to_sorted_tuples
from tillsight import runtime
from tillsight.operators import marts
from tillsight.operators.restatements import current_versions
from tillsight.operators.sampling import split_by_year
from tillsight.plans import inputs
from tillsight.plans import sales as sales_plans


def get_shuffle_column_counts(plan: str) -> list[int]:
    """Return the number of input columns for each shuffle in a physical plan."""
    return [int(count) for count in re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)]


def test_cleaning_uses_one_shuffle_and_prunes_unused_columns(spark, sales_dir):
    assert get_shuffle_column_counts(
        physical_plan(inputs.load_full_facts(spark, sales_dir))
    ) == [25]
    pruned_plan = physical_plan(sales_plans.year_mean(spark, sales_dir))
    # The five columns are year, units, the two fingerprint hashes and a flag for whether the row has a date.
    assert (
        get_shuffle_column_counts(pruned_plan)[0] == 5 and "Python" not in pruned_plan
    )


def test_current_versions_applies_partial_window_limit_before_shuffle(spark, sales_dir):
    plan = physical_plan(current_versions(inputs.table(spark, sales_dir, "pos_feed")))
    assert plan.index("row_number(), 1, Partial") < plan.index(") Exchange")


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1000, True), (50, False)])
def test_group_summary_is_broadcast_only_within_size_limit(
    strained_spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", limit)
    df = strained_spark.range(4).selectExpr("id", "nullif(id % 3, 0) AS key")
    joined_df = runtime.join_group_summary(
        df, df.groupBy("key").agg(F.sum("id").alias("total")), ["key"]
    )
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast
    assert to_sorted_tuples(joined_df) == [
        (0, None, 3),
        (1, 1, 1),
        (2, 2, 2),
        (3, None, 3),
    ]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(5), 5, "numbers")) == 5
    with pytest.raises(ValueError, match="more than 4 numbers"):
        runtime.collect_bounded(spark.range(5), 4, "numbers")


def test_intermediate_results_are_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in runtime.materialize(spark.range(3)).inputFiles()
    )
    assert (
        "ReliableCheckpointRDD"
        in runtime.checkpoint(spark.range(3)).rdd.toDebugString().decode()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_broadcast_size_estimate_accounts_for_long_values(strained_spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 1000)
    for length, is_broadcast in ((10, True), (1000, False)):
        lookup_df = runtime.materialize(
            strained_spark.range(1).selectExpr(
                "id", f"array(struct(repeat('x', {length}))) AS x"
            )
        )
        joined_df = strained_spark.range(4).join(
            runtime.broadcast_if_small(lookup_df), "id"
        )
        assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast


def test_scratch_tables_are_deleted_and_materialized_results_are_kept(spark):
    with runtime.scratch_tables(spark) as write_scratch:
        scratch_df = write_scratch(spark.range(3))
        result_df = runtime.materialize(scratch_df)
    assert result_df.count() == 3 and not any(
        Path(urlparse(file).path).exists() for file in scratch_df.inputFiles()
    )
