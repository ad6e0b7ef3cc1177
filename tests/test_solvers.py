"""Tests for linear model numerics: merging partial aggregates and solving for weights from a covariance matrix."""

import operator
from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillsight.ml.solvers import Covariance, solve_weights
from tillsight.operators.cross_products import Basis, CrossProducts, PairProducts

seeds = st.integers(0, 2**32 - 1)
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=60
)


@deterministic_settings
@given(seeds, st.lists(st.integers(0, 40), max_size=5))
def test_merged_cross_products_match_full_covariance_for_any_partitioning(
    seed, split_points
):
    rng = np.random.default_rng(seed)
    columns = {
        "far": rng.normal(1e8, 1, 40),
        "x": rng.normal(size=40),
        "flat": np.full(40, 0.1),
    }
    columns |= {"brand": rng.integers(0, 4, 40), "region": rng.integers(0, 3, 40)}
    terms = ((0,), (1, 1), (2,))
    categories = (("brand", 3), ("region", 2))
    basis = Basis(
        ("far", "x", "flat"), (0.0, 1.0, 0.0), (1.0, 2.0, 1.0), terms, categories
    )
    partitions = [
        {name: values[indices] for name, values in columns.items()}
        for indices in np.split(np.arange(40), sorted(split_points))
    ]
    merged = reduce(
        operator.add, [CrossProducts.over(basis, partition) for partition in partitions]
    )

    indicators = [
        columns[name] == level
        for name, n_levels in categories
        for level in range(n_levels)
    ]
    dense_matrix = np.array(
        [columns["far"], ((columns["x"] - 1) / 2) ** 2, columns["flat"], *indicators]
    )
    assert merged.means() == pytest.approx(dense_matrix.mean(axis=1))
    assert merged.covariance() == pytest.approx(np.cov(dense_matrix, ddof=0), abs=1e-6)
    assert not merged.covariance()[2].any()
    for category, level_indices in enumerate(([3, 4, 5], [6, 7])):
        other_columns = np.delete(merged.covariance(), level_indices, axis=1)
        assert merged.without(category).covariance() == pytest.approx(
            np.delete(other_columns, level_indices, axis=0)
        )
        assert merged.level_covariances(category) == pytest.approx(
            other_columns[level_indices]
        )


@deterministic_settings
@given(seeds, st.lists(st.integers(0, 40), max_size=5))
def test_pair_products_use_only_pairwise_complete_rows(seed, split_points):
    rng = np.random.default_rng(seed)
    values = np.where(
        rng.random((40, 3)) < 0.3, np.nan, rng.normal([1e8, 0, 0.1], [1, 1, 0], (40, 3))
    )
    merged = reduce(
        operator.add, map(PairProducts.over, np.split(values, sorted(split_points)))
    )
    complete_rows = values[~np.isnan(values[:, :2]).any(axis=1), :2]
    assert merged.n_rows[0, 1] == len(complete_rows) and not merged.squares[2].any()
    scatter_matrix = [
        [merged.squares[0, 1], merged.products[0, 1]],
        [merged.products[1, 0], merged.squares[1, 0]],
    ]
    assert np.array(scatter_matrix) == pytest.approx(
        np.cov(complete_rows.T, ddof=0) * len(complete_rows), abs=1e-5
    )


@deterministic_settings
@given(seeds, st.sampled_from([0.0, 1e-4, 0.3, 50.0]), st.sampled_from([0.0, 0.5]))
def test_weights_satisfy_kkt_conditions_with_collinear_and_constant_features(
    seed, l1, l2
):
    rng = np.random.default_rng(seed)
    numeric_features = rng.normal(size=(60, 3)) * [1, 100, 0.01]
    features = np.column_stack(
        [
            numeric_features,
            numeric_features[:, 0],
            np.ones(60),
            np.eye(5)[rng.integers(0, 5, 60)],
        ]
    )
    target = features @ rng.normal(size=10) + rng.normal(size=60)
    joint_cov = np.cov(target, features.T, ddof=0)
    covariance = Covariance(
        joint_cov[1:6, 1:6], joint_cov[6:, 1:6], features[:, 5:].sum(axis=0), 60
    )
    weights = solve_weights(covariance, joint_cov[0, 1:], l1, l2, max_iter=5000)

    neg_gradient = joint_cov[0, 1:] - joint_cov[1:, 1:] @ weights - l2 * weights
    assert neg_gradient[weights != 0] == pytest.approx(
        l1 * np.sign(weights[weights != 0]), abs=1e-5
    )
    assert (np.abs(neg_gradient[weights == 0]) <= l1 + 1e-5).all()
    assert weights[4] == 0
