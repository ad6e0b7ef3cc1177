"""Tests that deduplication matches `distinct()` while keeping shuffle volume and partition sizes small."""

import pytest
from pyspark.sql.functions import expr

from tests.support import assert_same_rows, get_shuffle_row_counts
from tillsight import runtime
from tillsight.operators import cleaning, repeats
from tillsight.plans import inputs
from tillsight.plans.catalog import PLANS

WHOLE_ROW_PLANS = [
    "approx_measure_quartiles",
    "exclude_columns",
    "filter_members",
    "corr_matrix",
    "corr_pairwise",
    "filter_priced",
]


def test_dedup_shuffles_only_candidate_duplicates_after_partial_aggregation(spark):
    raw_df = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, id, 0) AS upc", "'same' AS geography"
    )
    deduped_df = cleaning.dedup_rows(raw_df)
    assert len(deduped_df.collect()) == 10_000
    assert get_shuffle_row_counts(deduped_df) == [4]


@pytest.mark.parametrize("filter_words", [1, runtime.MAX_FILTER_WORDS])
def test_dedup_loses_no_rows_on_hash_collisions_or_saturated_filter(
    spark, monkeypatch, filter_words
):
    nan = float("nan")
    edge_cases = [
        (None, 0.5),
        (0.5, None),
        (None, None),
        (None, None),
        (nan, 0.0),
        (nan, -0.0),
        (-0.0, -7.0),
    ]
    regular_rows = [(float(i), 1.0) for i in [*range(2000), *range(1000)]]
    raw_df = spark.createDataFrame(
        edge_cases + regular_rows, "`unit.price` double, units float"
    )
    monkeypatch.setattr(runtime, "MAX_FILTER_WORDS", filter_words)
    deduped_df = cleaning.dedup_rows(raw_df)
    assert deduped_df.schema == raw_df.schema
    assert sorted(map(repr, deduped_df.collect())) == sorted(
        map(repr, raw_df.distinct().collect())
    )


@pytest.mark.parametrize("n_rows", [4000, 12_000])
def test_find_duplicate_hashes_scales_partitions_with_row_count_and_preaggregates(
    spark, monkeypatch, n_rows
):
    monkeypatch.setattr(repeats, "MAX_TASK_HASHES", 1000)
    # Every other row duplicates the first. The last row duplicates the second, which is in a different partition.
    hash_col = expr(f"if(id % 2 = 0, 0, id % {n_rows - 2})")
    duplicates_df = repeats.find_duplicate_hashes(
        spark.range(0, n_rows, numPartitions=2), hash_col
    )
    assert sorted(row.hash for row in duplicates_df.collect()) == [0, 1]
    assert (
        get_shuffle_row_counts(duplicates_df) == [n_rows // 2 + 2]
        and duplicates_df.rdd.getNumPartitions() == n_rows // 1000
    )


@pytest.mark.parametrize(
    "other",
    ["timestamp'2020-01-01 12:00:00' AS x", "struct(array(1)) AS x", "1 AS `a.b`"],
)
def test_multi_partition_dedup_matches_distinct(spark, monkeypatch, other):
    nan = float("nan")
    edge_cases = [
        (None, 0.5, ""),
        (0.5, None, ""),
        (0.5, None, None),
        (None, None, None),
        (nan, 0.0, "é"),
        (nan, -0.0, "é"),
    ]
    raw_df = spark.createDataFrame(
        edge_cases * 3, "price double, units float, upc string"
    ).selectExpr("*", other)
    monkeypatch.setattr(repeats, "MAX_TASK_HASHES", 5)
    deduped_df = cleaning.dedup_rows(raw_df.coalesce(2))
    assert deduped_df.schema == raw_df.schema
    assert sorted(map(repr, deduped_df.collect())) == sorted(
        map(repr, raw_df.distinct().collect())
    )


def test_multi_partition_dedup_preaggregates_heavily_duplicated_row(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_TASK_HASHES", 5000)
    raw_df = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "if(id % 2 = 0, id, 0) AS upc", "0.5D AS units"
    )
    deduped_df = cleaning.dedup_rows(raw_df)
    assert len(deduped_df.collect()) == 10_000 and get_shuffle_row_counts(
        deduped_df
    ) == [4]


@pytest.mark.parametrize("name", WHOLE_ROW_PLANS)
def test_partition_size_stays_bounded_for_fully_duplicated_extract(
    spark, sales_dir, tmp_path, monkeypatch, name
):
    def dedup_spy(df):
        deduped_dfs.append(dedup_rows(df))
        return deduped_dfs[-1]

    raw_df = inputs.extract(spark, sales_dir)
    deduped_dfs = []
    dedup_rows = cleaning.dedup_rows
    raw_df.union(raw_df).write.parquet(inputs.path(str(tmp_path), "pos_extract"))
    expected = PLANS[name](spark, sales_dir).toArrow()
    max_partition_rows = raw_df.count() // 3
    monkeypatch.setattr(repeats, "MAX_TASK_HASHES", max_partition_rows)
    monkeypatch.setattr(cleaning, "dedup_rows", dedup_spy)
    assert_same_rows(PLANS[name](spark, str(tmp_path)), expected)
    assert max(deduped_dfs[0].rdd.glom().map(len).collect()) <= max_partition_rows
