"""Tests that compare bit-sliced vector search with brute-force inner products."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import frame, with_conflicting_columns
from tests.support import assert_same_rows, to_sorted_tuples
from tillsight.llm import plans
from tillsight.llm.kernels.bit_slices import Block
from tillsight.llm.vector_search import BitSlicedIndex, quantise

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_nearest_vectors_match_brute_force_on_provided_dataset(
    result_of, delivered_rows
):
    vectors = dict(delivered_rows("embeddings", "vec_id", "embedding"))
    expected = brute_force.top_inner_products(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    assert_same_rows(result_of(plans.nearest_vectors), expected)


@settings(deadline=None, derandomize=True, database=None, max_examples=60)
@given(
    st.integers(0, 999),
    st.sampled_from([1, 3, 64, 65, 200]),
    st.integers(0, 9),
    st.sampled_from([0, 1, 200, 10**9]),
)
def test_block_search_returns_exact_top_k(seed, n_rows, n_dims, max_abs):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(n_rows)
    vectors = rng.integers(-max_abs, max_abs + 1, (n_rows, n_dims))
    queries = rng.integers(-max_abs, max_abs + 1, (4, n_dims))
    actual = [
        hit
        for hits in Block.of(ids, vectors).search(np.arange(4), queries, 5)
        for hit in zip(*hits, strict=True)
    ]
    expected = [
        (query_id, vec_id, -score)
        for query_id, query in enumerate(queries)
        for score, vec_id in sorted(
            zip(-vectors[ids != query_id] @ query, ids[ids != query_id], strict=True)
        )[:5]
    ]
    assert sorted(actual) == sorted(expected)


def test_handles_ties_and_edge_case_vectors_across_blocks(strained_spark, tmp_path):
    vectors = dict(
        enumerate(
            np.random.default_rng(0).integers(-2, 3, (150, 3)).astype(float).tolist()
        )
    )
    vectors |= dict.fromkeys(range(200, 280), [2.0, 2.0, 2.0])
    edge_cases = [
        None,
        [],
        [0.5],
        [1.0, None, 1.0],
        [math.nan] * 3,
        [math.inf, 0.0, 0.0],
        [-0.001, 0.0, 1e6, 7.0],
    ]
    vectors |= dict(enumerate(edge_cases, -7))
    quantised_df = quantise(
        with_conflicting_columns(
            frame(strained_spark, [*vectors.items(), (None, [9.0] * 3)], VECTOR_SCHEMA)
        )
    )
    BitSlicedIndex.build(quantised_df, f"{tmp_path}/index", block_rows=20)
    actual = BitSlicedIndex.load(strained_spark, f"{tmp_path}/index").search(
        quantised_df, 4, block_queries=60
    )
    assert_same_rows(actual, brute_force.top_inner_products(vectors, list(vectors), 4))


def test_handles_few_candidates_duplicate_rows_and_empty_inputs(spark, tmp_path):
    quantised_df = quantise(
        frame(spark, [(1, [1.0]), (1, [1.0]), (2, [-1.0])], VECTOR_SCHEMA), scale=2
    )
    index = BitSlicedIndex.build(quantised_df, f"{tmp_path}/few")
    assert to_sorted_tuples(index.search(quantised_df, 5)) == [
        (1, 1, 2, -4),
        (1, 1, 2, -4),
        (2, 1, 1, -4),
        (2, 2, 1, -4),
    ]
    assert index.search(quantised_df.limit(0), 5).isEmpty()
    assert (
        BitSlicedIndex.build(quantised_df.limit(0), f"{tmp_path}/none")
        .search(quantised_df, 5)
        .isEmpty()
    )


def test_quantise_raises_when_scores_could_overflow(spark):
    with pytest.raises(Exception, match="64 bits for vector 3"):
        quantise(frame(spark, [(3, [1e30])], VECTOR_SCHEMA)).collect()
