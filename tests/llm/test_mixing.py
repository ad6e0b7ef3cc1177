"""Tests for weighted source mixing. All inline documents are synthetic."""

import random
from collections import Counter
from itertools import cycle

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tests.llm import brute_force
from tests.llm.support import (
    DOCUMENT_WITH_SOURCE_SCHEMA,
    frame,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_records, to_pandas, to_sorted_tuples
from tillsight.llm import plans
from tillsight.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix
from tillsight.runtime import run_in_parallel


def check_and_summarize_sources(plan: pd.DataFrame) -> pd.DataFrame:
    """Assert that each source is within half its longest document of its target, and return per-source stats."""
    plan = plan.assign(taken=plan.copies * plan["size"])
    source_stats = plan.groupby("source", dropna=False).agg(
        size=("size", "sum"),
        longest=("size", "max"),
        target=("target", "first"),
        taken=("taken", "sum"),
    )
    assert (
        (source_stats.taken - source_stats.target).abs()
        <= source_stats.longest / 2 + 1e-6
    ).all() and plan.copies.max() <= 3
    return source_stats


def test_meets_source_targets_on_sample_data(result_of, delivered_rows):
    plan = to_pandas(result_of(plans.source_mix))
    expected_sizes = [
        (doc_id, len(brute_force.split_on_whitespace(text)))
        for doc_id, text in delivered_rows("documents", "doc_id", "text")
    ]
    assert_same_rows(plan[["doc_id", "size"]], expected_sizes)
    source_stats = check_and_summarize_sources(plan)
    weights = [weight for weight, _ in zip(cycle((5, 2, 1)), source_stats.index)]
    assert source_stats.target.tolist() == pytest.approx(
        [source_stats["size"].sum() * weight / sum(weights) for weight in weights]
    )


def test_iteratively_redistributes_shortfall_of_small_sources(strained_spark):
    counts = {"B": 10, "a": 30, "b": 450, "c": 0, None: 510}
    rows = [
        (k, "one two", source)
        for source, count in counts.items()
        for k in range(count)
        if source
    ]
    rows += [(9, "one two", None)] * 510 + [(None, None, "c"), (1, " ", "c")]
    docs_df = frame(strained_spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA)
    baseline, repartitioned = run_in_parallel(
        lambda df=df: plan_mix(df, cyclic_weights([5, 2, 1])).toArrow()
        for df in (docs_df, docs_df.repartition(5))
    )
    assert check_and_summarize_sources(
        to_pandas(baseline)
    ).target.tolist() == pytest.approx([60, 180, 1760 / 3, 0, 3520 / 3])
    assert to_sorted_tuples(baseline) == to_sorted_tuples(repartitioned)


def test_inclusion_probability_follows_priority_with_fixed_sample_size(spark):
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id",
        "'word' AS text",
        "'web' AS source",
        "id % 3 * 1.5 + 1 AS quality",
    )
    plan = to_pandas(
        plan_mix(
            docs_df,
            named_weights({"web": 1}),
            1.5,
            priority=lambda size, row: row.quality,
        )
    )
    assert plan.copies.sum() == 13_500
    assert plan.groupby("quality").copies.mean().tolist() == pytest.approx(
        [1.2, 1.5, 1.8], abs=0.03
    )


def test_always_samples_high_priority_documents_and_ranks_invalid_priorities_last(
    spark,
):
    qualities = [1000.0] * 5 + [1.0] * 90 + [None, 0.0, -1.0, float("nan"), None]
    docs_df = frame(
        spark,
        [(k, "word", "web", q) for k, q in enumerate(qualities)],
        f"{DOCUMENT_WITH_SOURCE_SCHEMA}, quality double",
    )
    plan = to_pandas(
        plan_mix(
            docs_df, named_weights({}, 1), 0.5, priority=lambda size, row: row.quality
        )
    )
    copies = plan.sort_values("doc_id").copies.tolist()
    assert copies[:5] == [1] * 5 and sum(copies) == 50 and not any(copies[95:])


def test_mix_upsamples_rows_and_preserves_input_columns(spark):
    lengths = random.Random(0).choices([1, 5, 40], k=200)
    rows = [(k, "word " * n, "kept") for k, n in enumerate(lengths)] + [
        (900, "word " * 100_000, "unwanted")
    ]
    docs_df = with_conflicting_columns(
        frame(spark, rows, DOCUMENT_WITH_SOURCE_SCHEMA), "size", "copies"
    )
    mixed_rows, empty_result = run_in_parallel(
        lambda df=df: to_records(
            mix_sources(df, named_weights({"kept": 1}), max_epochs=2)
        )
        for df in (docs_df, docs_df.where(lit(False)))
    )
    assert (
        Counter(row["doc_id"] for row in mixed_rows) == dict.fromkeys(range(200), 2)
        and not empty_result
    )
    assert (
        list(mixed_rows[0]) == docs_df.columns
        and preserves_conflicting_columns(mixed_rows)
        and mixed_rows[0]["size"] == "mine"
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        named_weights({"web": -1})
