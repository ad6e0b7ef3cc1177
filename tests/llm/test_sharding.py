"""Tests for stratified sharding. All documents built by these tests are synthetic."""

import zlib

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql.functions import desc

from tests.llm.support import (
    DOCUMENT_WITH_SOURCE_SCHEMA,
    frame,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_records, to_pandas, to_sorted_tuples
from tillsight.llm import plans
from tillsight.llm.sharding import assign_shards, write_shards
from tillsight.runtime import run_in_parallel


def assert_balanced_and_stratified(shards: pd.DataFrame, n_shards: int) -> None:
    sizes = shards.groupby("shard").size()
    assert list(sizes.index) == list(range(n_shards)) and sizes.max() - sizes.min() <= 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in shards.groupby("shard").slot
    )
    source_counts = pd.crosstab(shards.shard, shards.source.fillna("none"))
    # At each of a shard's two boundaries, a source can be off by half a row plus its share of the total rounding error.
    tolerance = 1 + source_counts.sum() / len(shards) * len(source_counts.columns)
    assert ((source_counts - source_counts.sum() / n_shards).abs() <= tolerance).all(
        axis=None
    )


def test_stratified_shards_on_provided_dataset(result_of, delivered_rows):
    shards = to_pandas(result_of(plans.stratified_shards))
    assert_balanced_and_stratified(shards, 40)
    texts = delivered_rows("documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts
    ]
    assert_same_rows(shards[["doc_id", "size", "text_crc32", "law"]], expected)


def test_assignment_depends_on_seed_not_partitioning_with_skewed_data(strained_spark):
    rows = [(k, f"text {k}", "hot" if k % 2 else f"s{k % 7}") for k in range(1000)] + [
        (5, "again", "hot")
    ] * 600
    rows += [(None, None, None), (None, "", None), (2000, "long " * 200_000, "")]
    docs = frame(strained_spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA)
    reordered = docs.orderBy(desc("doc_id")).repartition(3)
    cases = [(docs, 1), (reordered, 1), (docs, 2)]
    baseline, repartitioned, reseeded = run_in_parallel(
        lambda case=case: assign_shards(case[0], 7, case[1]).toArrow() for case in cases
    )
    assert (
        to_sorted_tuples(baseline)
        == to_sorted_tuples(repartitioned)
        != to_sorted_tuples(reseeded)
    )
    assert_same_rows(baseline.select(docs.columns), rows)
    shards = to_pandas(baseline)
    assert_balanced_and_stratified(shards, 7)
    assert shards[shards.text == "again"].groupby("shard").size().min() > 50


def test_handles_small_input_empty_input_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        frame(spark, [(1, "a", "x"), (2, "b", "y")], DOCUMENT_WITH_SOURCE_SCHEMA),
        "shard",
    )
    actual, empty_result = run_in_parallel(
        lambda df=df: to_records(assign_shards(df, 40)) for df in (docs, docs.limit(0))
    )
    assert (
        len({row["shard"] for row in actual}) == 2
        and preserves_conflicting_columns(actual)
        and not empty_result
    )


def test_written_shards_are_sorted_by_slot(strained_spark, tmp_path):
    docs = strained_spark.range(300).selectExpr(
        "id AS doc_id", "string(id) AS text", "string(id % 3) AS source"
    )
    write_shards(assign_shards(docs, 2), f"{tmp_path}/shards")
    for shard in range(2):
        part_files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ] == list(range(150))
