"""Test the correctness and computational cost of histogram-based gradient boosting."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import nullifzero

from tests.support import assert_same_rows, to_sorted_tuples
from tillsight.functions.draws import ROW_KEY, uniform_hash
from tillsight.ml import boosting, trees
from tillsight.ml.boosting import BoostedTrees
from tillsight.ml.design import FeatureLayout

LAYOUT = FeatureLayout(
    ("price", "week"), ("brand",), scaled=False, min_frequency=5, indicators_first=True
)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(0, 4000, numPartitions=2).selectExpr(
        f"id AS {ROW_KEY}",
        "int(id % 3) + 1 AS fold",
        "pmod(hash(id, 1), 1000) / 100 AS price",
        "pmod(hash(id, 2), 52) AS week",
        "string(pmod(hash(id, 3), 40)) AS brand",
        "90 / (1 + price) + week + 60 * int(brand = '7') + hash(id, 4) / 1e8 AS actual",
    )


@pytest.fixture
def passes(monkeypatch) -> list[list[int]]:
    """Record the IDs of the fits aggregated in each pass over the binned rows."""

    def spy_summed(task_totals):
        totals = original_summed(task_totals)
        fit_ids_per_pass.append(list(totals))
        return totals

    fit_ids_per_pass = []
    original_summed = trees._summed
    monkeypatch.setattr(trees, "_summed", spy_summed)
    return fit_ids_per_pass


def predictions(model, df):
    return model.transform(df).select(ROW_KEY, "predicted")


def test_predictions_and_early_stopping_match_mllib(rows):
    params = {**boosting.TREE_PARAMS, "maxIter": 40, "maxDepth": 3, "stepSize": 0.4}
    model = BoostedTrees(LAYOUT, seed=1, **params).fit(rows)
    encoder, ensemble = model.stages
    encoded = encoder.transform(rows).withColumn(
        "held_back", uniform_hash([ROW_KEY], 1, "boosting") < 0.1
    )
    mllib = GBTRegressor(
        labelCol="actual",
        predictionCol="predicted",
        validationIndicatorCol="held_back",
        **params,
    )
    expected = mllib.fit(encoded)
    assert 1 < ensemble.getNumTrees == expected.getNumTrees < 40
    assert_same_rows(predictions(model, rows), predictions(expected, encoded))


def test_binned_row_uses_one_byte_per_raw_feature_regardless_of_one_hot_width(
    rows, monkeypatch
):
    def spy_grow_trees(blocks, *args):
        row_sizes.update(
            blocks.map(
                lambda block: sum(bins.itemsize for bins in block.bins)
            ).collect()
        )
        return trees.grow_trees(blocks, *args)

    row_sizes = set()
    monkeypatch.setattr(boosting, "grow_trees", spy_grow_trees)
    assert BoostedTrees(LAYOUT, maxIter=1, maxDepth=1).fit(rows).stages[
        1
    ].numFeatures == 42 and row_sizes == {3}


def test_fit_is_invariant_to_partitioning_and_checkpointing_and_leaks_no_cached_rdds(
    spark, rows, monkeypatch
):
    booster = BoostedTrees(LAYOUT, maxIter=3, maxDepth=3)
    expected = to_sorted_tuples(predictions(booster.fit(rows), rows))
    cached = set(spark._jsc.getPersistentRDDs())
    monkeypatch.setattr(boosting, "task_count", lambda *_: 7)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 100)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 1)
    monkeypatch.setattr(trees, "MAX_DIRECT_TASKS", 2)
    assert to_sorted_tuples(predictions(booster.fit(rows), rows)) == expected
    assert set(spark._jsc.getPersistentRDDs()) <= cached


def test_fit_raises_on_null_feature(rows):
    with pytest.raises(Exception, match="finite features"):
        BoostedTrees(LAYOUT).fit(rows.withColumn("week", nullifzero("week")))


def test_bin_edges_are_midpoints_chosen_by_value_frequency():
    assert (
        trees.compute_bin_edges([], [], 4).size
        == trees.compute_bin_edges([1.0], [9], 4).size
        == 0
    )
    assert trees.compute_bin_edges([1.0, 2.0, 4.0], [1, 1, 1], 4).tolist() == [1.5, 3.0]
    assert trees.compute_bin_edges(np.arange(5.0), [4, 1, 1, 1, 1], 2).tolist() == [0.5]


def test_curve_grows_each_tree_once_and_at_most_one_past_early_stopping(rows, passes):
    curve = (
        BoostedTrees(LAYOUT, patience=2, maxDepth=3, stepSize=0.5)
        .curve(rows, rows.limit(0))
        .collect()
    )
    assert curve[-1].n_trees < 100 and len(passes) == 3 * (curve[-1].n_trees + 1)
    assert {step.holdout_mse for step in curve} == {None}


def test_fold_fits_share_passes_and_match_separate_fits(rows, passes):
    booster = BoostedTrees(LAYOUT, maxIter=2, maxDepth=2)
    models = booster.fit_subsets(rows, [None, (1, 2), (2, 3), (4,)])
    assert passes == [[0, 1, 2]] * 5
    assert to_sorted_tuples(predictions(models[2, 3], rows)) == to_sorted_tuples(
        predictions(booster.fit(rows.filter("fold > 1")), rows)
    )


def test_leaf_bitmaps_use_one_bit_per_row_and_support_more_than_256_leaves():
    bins = (np.arange(1001) % 301).astype(np.uint16)
    block = trees.Block(0, False, [bins], np.zeros(len(bins)))
    splits = [trees.Split(2 * k, 0, k, False, 2 * k + 1, 1.0) for k in range(300)]
    assert {
        bitmap.nbytes for bitmap in trees._rows_by_leaf(block, splits[:1]).values()
    } == {126}
    residuals = trees.update_residuals(block, splits, -np.arange(601.0)).residuals
    assert residuals.tolist() == np.minimum(2 * bins + 1, 600).tolist()


def test_partial_histograms_merge_into_one_entry_per_nonempty_cell(monkeypatch):
    monkeypatch.setattr(trees, "CHUNK_ROWS", 3)
    monkeypatch.setattr(trees, "_freeze_loaded_modules", lambda: None)
    ids = np.arange(10, dtype=np.uint8)
    blocks = [
        trees.Block(0, is_validation, [ids % 2, ids % 3], ids.astype(float))
        for is_validation in (False, True)
    ]
    odd_rows_request = {0: ([trees.Split(0, 0, 1, True, 1, 1.0)], [2], [2, 3], 1.0)}
    (task_totals,) = trees._aggregate_block_histograms(odd_rows_request, blocks)
    merged = trees.Totals.merged([task_totals[0], task_totals[0]])
    assert merged.filled.tolist() == [1, 2, 3, 4]
    assert merged.histogram(5).tolist() == [[0, 10, 4, 4, 2], [0, 50, 24, 16, 10]]


def test_leaves_of_small_nodes_are_stored_as_row_indices():
    bins = (np.arange(10_000) % 250).astype(np.uint8)
    block = trees.Block(0, False, [bins], np.zeros(len(bins)))
    splits = [
        trees.Split(0, 0, 247, False, 1, 1.0),
        trees.Split(2, 0, 249, True, 3, 1.0),
    ]
    leaves = trees._rows_by_leaf(block, splits)
    assert [leaves[node].tolist() for node in (3, 4)] == [
        [*range(start, 10_000, 250)] for start in (248, 249)
    ]
    residuals = trees.update_residuals(block, splits, -np.arange(5.0)).residuals
    assert (
        residuals.tolist() == np.select([bins == 248, bins == 249], [3, 4], 1).tolist()
    )


def test_partitioning_minimizes_fits_per_task_and_excludes_other_fit_groups(spark):
    blocks = [
        trees.Block(fit, False, [], np.zeros(0), (k + 0.5) / 4)
        for k in range(4)
        for fit in range(3)
    ]
    partitioned = trees.partition_blocks_by_fit(
        spark.sparkContext.parallelize(blocks, 4), {0: 100, 2: 100}, 4
    )
    assert partitioned.map(lambda block: block.fit).glom().collect() == [
        [0, 0],
        [0, 0],
        [2, 2],
        [2, 2],
    ]


def test_grouped_fits_match_shared_pass_fits_with_different_stopping_points(
    spark, rows, passes, monkeypatch
):
    def fit_ensembles() -> list[list[trees.Tree]]:
        return [fit.trees for fit in booster._boosted(rows, [None, (1,), (1, 2), (3,)])]

    booster = BoostedTrees(
        LAYOUT, maxIter=12, maxDepth=2, stepSize=0.5, validationTol=0.03
    )
    expected = fit_ensembles()
    cached = set(spark._jsc.getPersistentRDDs())
    passes.clear()
    monkeypatch.setattr(boosting, "task_count", lambda *_: 4)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 1)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    assert (
        fit_ensembles() == expected
        and len({len(ensemble) for ensemble in expected}) > 1
    )
    assert (
        {(0,), (2,), (1, 3)}
        <= set(map(tuple, passes))
        <= {(0,), (2,), (1, 3), (1,), (3,)}
    )
    assert set(spark._jsc.getPersistentRDDs()) <= cached


def test_features_shared_across_folds_are_encoded_once(rows, monkeypatch):
    def spy_encoded(df, fits):
        encoded_df, inputs = original_encoded(df, fits)
        column_counts.append(len(encoded_df.columns))
        return encoded_df, inputs

    column_counts = []
    original_encoded = boosting._encoded
    monkeypatch.setattr(boosting, "_encoded", spy_encoded)
    BoostedTrees(LAYOUT, maxIter=1, maxDepth=1)._boosted(rows, [None, (1, 2), (2, 3)])
    # The target, the three features, and a flag for each fit.
    assert column_counts == [7]
