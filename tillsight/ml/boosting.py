"""Gradient-boosted regression trees. Rows are binned once and cached on the executors along with their residuals."""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Transformer
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, lit, posexplode, when

from tillsight.functions.draws import ROW_KEY, uniform_hash
from tillsight.ml.design import Design, FeatureLayout
from tillsight.ml.encoding import Folds, in_folds, learn_designs
from tillsight.ml.forest import BoostedPipeline, Forest
from tillsight.ml.stages import DesignEncoder, LinearModel
from tillsight.ml.tree_models import build_gbt_model
from tillsight.ml.trees import (
    BinnedColumn,
    Block,
    Tree,
    after_trees,
    compute_bin_edges,
    exact_summation_unit,
    partition_blocks_by_fit,
    grow_trees,
)
from tillsight.operators.sampling import SEED, with_row_key
from tillsight.runtime import run_in_parallel, create_local_df, get_shared_dir, spread
from tillsight.sources import files

MAX_TREES = 300
PATIENCE = 10

TREE_PARAMS = {
    "maxIter": MAX_TREES,
    "maxDepth": 8,
    "stepSize": 0.1,
    "minInstancesPerNode": 20,
    "maxBins": 255,
    "validationTol": 1e-7,
}
HELD_BACK_SHARE = 0.1
# Validation MSE must fall by more than this to count as an improvement for early stopping.
LEAST_GAIN = 2e-7

BLOCK_ROWS = 250_000
MAX_TASK_ROWS = 8_000_000
TREES_PER_CHECKPOINT = 20
# Fits large enough to saturate the cores are split into at most this many concurrent groups, so that the other
# groups' tasks run while one group's splits are being chosen.
MAX_TEAMS = 3

_CURVE_SCHEMA = (
    "n_trees int, n_fit bigint, n_validation bigint, "
    "fit_mse double, validation_mse double, holdout_mse double, holdout_mae double"
)


def task_count(n_rows: int, cores: int) -> int:
    """Return the number of partitions for the binned rows. Sums are exact, so this does not affect the model.

    Every task sends a histogram for each level of each tree, so a few large tasks in full waves are fastest.
    """
    return min(
        math.ceil(n_rows / BLOCK_ROWS),
        cores * math.ceil(n_rows / (cores * MAX_TASK_ROWS)),
    )


def balance_fit_groups(n_rows: Mapping[int, int], n_teams: int) -> list[list[int]]:
    """Assign fits to at most ``n_teams`` groups with roughly equal total row counts."""
    groups = [[] for _ in range(min(n_teams, len(n_rows)))]
    for fit_id in sorted(n_rows, key=n_rows.get, reverse=True):
        min(groups, key=lambda team: sum(map(n_rows.get, team))).append(fit_id)
    return [sorted(group) for group in groups]


def find_early_stopping_point(errors: Sequence[float], patience: int) -> int | None:
    """Return the first tree count after ``patience`` trees without improvement, given errors for 0, 1, 2, ... trees."""
    candidates = range(patience, len(errors))
    return next(
        (
            k
            for k in candidates
            if min(errors[k - patience + 1 : k + 1])
            >= errors[k - patience] - LEAST_GAIN
        ),
        None,
    )


@dataclass
class _FitState:
    """Training state of one model. The error histories start with the mean baseline, then have one entry per tree."""

    folds: Folds
    design: Design
    n_held_back: int
    mean: float = 0.0
    columns: list[BinnedColumn] = field(default_factory=list)
    trees: list[Tree] = field(default_factory=list)
    fit_mse: list[float] = field(default_factory=list)
    validation_mse: list[float | None] = field(default_factory=list)
    is_done: bool = False

    @property
    def n_fit(self) -> int:
        return self.design.n_rows - self.n_held_back

    def note_errors(self, train_sse: Fraction, validation_sse: Fraction) -> None:
        self.fit_mse.append(float(train_sse / self.n_fit))
        self.validation_mse.append(
            float(validation_sse / self.n_held_back) if self.n_held_back else None
        )

    @property
    def holds_back(self) -> Column:
        return (col("_draw") < HELD_BACK_SHARE) & lit(self.n_held_back > 0)


class _FitInputs(NamedTuple):
    """Input columns of one fit: its validation flag, which is null for rows in other folds, and its features."""

    held_back: str
    columns: list[tuple[str, BinnedColumn]]


class BoostedTrees(Estimator):
    """Fits a layout's feature encoding and gradient-boosted trees to predict ``actual`` from raw feature rows.

    If there are more than ``hold_back_above`` rows, 10% are used for validation, and boosting stops at the first tree
    that does not reduce the validation error. With ``patience``, it continues until that many consecutive trees bring
    no improvement, and keeps them all. Other keyword arguments override :data:`TREE_PARAMS` and have the same meaning
    as in ``GBTRegressor``.
    """

    def __init__(
        self,
        layout: FeatureLayout,
        seed: int = SEED,
        patience: int | None = None,
        hold_back_above: int = 0,
        **tree_params,
    ) -> None:
        super().__init__()
        if patience is not None and patience < 1:
            raise ValueError("the patience must be at least one tree")
        if unknown := set(tree_params) - set(TREE_PARAMS):
            raise ValueError(f"unknown tree parameters: {', '.join(sorted(unknown))}")
        self.layout = layout
        self.seed = seed
        self.tree_params = {**TREE_PARAMS, **tree_params}
        self.patience = patience
        self.hold_back_above = hold_back_above

    def _fit(self, dataset: DataFrame) -> Transformer:
        return self.fit_subsets(dataset, [None])[None]

    def fit_subsets(
        self, rows: DataFrame, subsets: Sequence[Folds]
    ) -> dict[Folds, Transformer]:
        """Fit one model per subset of folds. All are binned together, and fits in a group share each data pass."""
        models = run_in_parallel(
            partial(self._model, rows.sparkSession, fit)
            for fit in self._boosted(rows, subsets)
        )
        return dict(zip(subsets, models, strict=True))

    def curve(self, train: DataFrame, holdout: DataFrame) -> DataFrame:
        """Fit a model and return its training, validation and holdout errors after 0, 1, 2, ... trees."""
        spark, (fit,) = train.sparkSession, self._boosted(train, [None])
        if not fit.n_fit:
            return create_local_df(spark, [], _CURVE_SCHEMA)
        encoder, gbt_model = self._model(spark, fit).stages
        evaluate_holdout = partial(
            _compute_staged_errors,
            gbt_model,
            fit.mean,
            encoder.transform(spread(holdout)),
        )
        mse, mae = run_in_parallel(
            partial(evaluate_holdout, loss) for loss in ("squared", "absolute")
        )
        errors = {
            "fit_mse": fit.fit_mse,
            "validation_mse": fit.validation_mse,
            "holdout_mse": mse,
            "holdout_mae": mae,
        }
        counts = {"n_fit": fit.n_fit, "n_validation": fit.n_held_back}
        steps = [
            {name: values[k] for name, values in errors.items()}
            for k in range(len(fit.trees) + 1)
        ]
        return create_local_df(
            spark,
            [{"n_trees": k, **counts, **step} for k, step in enumerate(steps)],
            _CURVE_SCHEMA,
        )

    def arrange(self, rows: DataFrame, tasks: int) -> DataFrame:
        """Repartition the rows evenly and sort each partition by a seeded row hash."""
        return (
            self._with_draws(rows)
            .repartition(tasks, "_draw")
            .sortWithinPartitions("_draw")
        )

    def _with_draws(self, rows: DataFrame) -> DataFrame:
        columns = [
            *self.layout.numeric,
            *self.layout.categorical,
            "actual",
            *({"fold"} & set(rows.columns)),
        ]
        salts = {"_draw": "boosting", "_edge_draw": "bin edges"}
        return with_row_key(rows).select(
            *dict.fromkeys(columns),
            *[
                uniform_hash([ROW_KEY], self.seed, salts[name]).alias(name)
                for name in salts
            ],
        )

    def _boosted(self, rows: DataFrame, subsets: Sequence[Folds]) -> list[_FitState]:
        spark = rows.sparkSession
        hashed_df = self._with_draws(rows)
        validation_counts = hashed_df.agg(
            *[
                count_if(in_folds(folds) & (col("_draw") < HELD_BACK_SHARE))
                for folds in subsets
            ]
        )
        designs, counts = run_in_parallel(
            [
                partial(learn_designs, rows, [self.layout], subsets),
                validation_counts.first,
            ]
        )
        fits = []
        for folds, count in zip(subsets, counts, strict=True):
            design = designs[self.layout, folds]
            fits.append(
                _FitState(
                    folds,
                    design,
                    count if design.n_rows > max(count, self.hold_back_above) else 0,
                )
            )

        if active_fits := {fit_id: fit for fit_id, fit in enumerate(fits) if fit.n_fit}:
            run_in_parallel(
                partial(_learn_bins, hashed_df, fit, self.tree_params["maxBins"])
                for fit in active_fits.values()
            )
            n_rows = sum(fit.design.n_rows for fit in active_fits.values())
            cores = spark.sparkContext.defaultParallelism
            blocks = _build_binned_blocks(
                self.arrange(rows, task_count(n_rows, cores)), active_fits
            )
            self._boost_in_teams(
                spark,
                blocks,
                active_fits,
                MAX_TEAMS if n_rows > cores * BLOCK_ROWS else 1,
            )
        return fits

    def _boost_in_teams(
        self,
        spark: SparkSession,
        blocks: RDD,
        fits: Mapping[int, _FitState],
        n_teams: int,
    ) -> None:
        groups = balance_fit_groups(
            {fit_id: fit.design.n_rows for fit_id, fit in fits.items()}, n_teams
        )
        get_shared_dir(spark)
        try:
            if len(groups) > 1:
                blocks.persist(StorageLevel.DISK_ONLY).count()
            run_in_parallel(
                partial(self._boost, spark, blocks, fits, group) for group in groups
            )
        finally:
            blocks.unpersist()

    def _boost(
        self,
        spark: SparkSession,
        blocks: RDD,
        all_fits: Mapping[int, _FitState],
        team: Sequence[int],
    ) -> None:
        """Boost a group of fits until all have stopped. A tree's errors are computed in the next tree's first pass."""
        max_depth = self.tree_params["maxDepth"]
        min_leaf_rows = self.tree_params["minInstancesPerNode"]
        fits = {fit_id: all_fits[fit_id] for fit_id in team}
        columns = {fit_id: fit.columns for fit_id, fit in fits.items()}
        allocate_tasks = partial(
            _allocate_group_tasks, all_fits, team, blocks.getNumPartitions()
        )
        allocation = allocate_tasks()
        if len(all_fits) > 1:
            blocks = partition_blocks_by_fit(blocks, *allocation)
        cached_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
        checkpoint_paths = []
        try:
            summation_units = _initialize_from_means(blocks, fits)
            trees, _ = grow_trees(
                blocks, columns, summation_units, max_depth, min_leaf_rows
            )
            for n_trees in range(1, self.tree_params["maxIter"] + 1):
                updates = {}
                for fit_id, tree in trees.items():
                    fits[fit_id].trees.append(tree)
                    updates[fit_id] = list(map(tuple, tree.splits)), self._weight(
                        n_trees - 1
                    ) * np.array(tree.means)
                blocks = blocks.mapPartitions(partial(after_trees, updates))
                if (new_allocation := allocate_tasks()) != allocation:
                    blocks, allocation = (
                        partition_blocks_by_fit(blocks, *new_allocation),
                        new_allocation,
                    )
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
                if n_trees % TREES_PER_CHECKPOINT == 0:
                    blocks.checkpoint()
                is_last = n_trees == self.tree_params["maxIter"]
                trees, errors = grow_trees(
                    blocks,
                    columns,
                    summation_units,
                    0 if is_last else max_depth,
                    min_leaf_rows,
                )
                cached_rdds.pop(0).unpersist()
                if blocks.isCheckpointed():
                    checkpoint_paths.append(blocks.getCheckpointFile())
                    if len(checkpoint_paths) > 1:
                        files.delete_path(spark, checkpoint_paths.pop(0))
                for fit_id, squared_errors in errors.items():
                    fits[fit_id].note_errors(*squared_errors)
                    fits[fit_id].is_done = self._stop(fits[fit_id]) or is_last
                trees = {
                    fit_id: tree
                    for fit_id, tree in trees.items()
                    if not fits[fit_id].is_done
                }
                summation_units = {
                    fit_id: exact_summation_unit(
                        fits[fit_id].n_fit, float(errors[fit_id][0])
                    )
                    for fit_id in trees
                }
                if not trees:
                    break
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
            for checkpoint_path in checkpoint_paths:
                files.delete_path(spark, checkpoint_path)

    def _weight(self, place: int) -> float:
        """Return a tree's weight. As in MLlib, the first has weight 1; later ones use a gradient of 2 * residual."""
        return 2 * self.tree_params["stepSize"] if place else 1.0

    def _stop(self, fit: _FitState) -> bool:
        """Return whether to stop early on the validation error. Without patience, drop the non-improving tree."""
        if not fit.n_held_back:
            return False
        if self.patience is not None:
            return (
                find_early_stopping_point(fit.validation_mse, self.patience) is not None
            )
        previous_mse, current_mse = fit.validation_mse[-2:]
        if no_improvement := len(
            fit.trees
        ) > 1 and previous_mse - current_mse < self.tree_params["validationTol"] * max(
            current_mse, 0.01
        ):
            fit.trees.pop()
        return no_improvement

    def _model(self, spark: SparkSession, fit: _FitState) -> Transformer:
        if not fit.n_fit:
            return LinearModel.of(
                fit.design, intercept=math.nan, weights=[0.0] * fit.design.width
            )
        params = {
            "labelCol": "actual",
            "predictionCol": "predicted",
            "seed": self.seed,
            **self.tree_params,
        }
        weights = [self._weight(tree_index) for tree_index in range(len(fit.trees))]
        gbt_model = build_gbt_model(
            spark, fit.trees, weights, fit.columns, fit.design.width, params
        )
        return BoostedPipeline(
            [DesignEncoder.of(fit.design), gbt_model],
            Forest.of(fit.trees, weights, fit.columns),
        )


def _allocate_group_tasks(
    fits: Mapping[int, _FitState], team: Sequence[int], tasks: int
) -> tuple[dict[int, int], int]:
    """Return the row counts of a group's unfinished fits and its task count, halved while another group is running."""
    active_rows = {
        fit_id: fit.design.n_rows for fit_id, fit in fits.items() if not fit.is_done
    }
    group_rows = {
        fit_id: active_rows[fit_id] for fit_id in team if fit_id in active_rows
    }
    min_tasks = math.ceil(sum(group_rows.values()) / MAX_TASK_ROWS)
    return group_rows, (
        tasks if group_rows == active_rows else max(math.ceil(tasks / 2), min_tasks)
    )


def _learn_bins(drawn: DataFrame, fit: _FitState, max_bins: int) -> None:
    """Populate ``fit.columns``. As in MLlib, bin edges come from a sample of about ``max_bins`` squared rows."""
    layout = fit.design.layout
    counts = defaultdict(dict)
    if layout.terms:
        is_sampled = ~fit.holds_back & (
            col("_edge_draw") < max(max_bins**2, 10_000) / fit.n_fit
        )
        terms = posexplode(array(*layout.term_columns))
        values = fit.design.with_terms(
            drawn.filter(in_folds(fit.folds) & is_sampled)
        ).select(terms)
        for term_index, value, count in (
            values.na.drop().groupBy("pos", "col").count().collect()
        ):
            counts[term_index][value] = count

    term_offset = len(fit.design.indicator_names) if layout.indicators_first else 0
    for term_index, name in enumerate(layout.term_columns):
        values = sorted(counts[term_index])
        edges = compute_bin_edges(
            values, [counts[term_index][value] for value in values], max_bins
        )
        fit.columns.append(
            BinnedColumn(name, term_offset + term_index, len(edges) + 1, edges)
        )
    feature_index = 0 if layout.indicators_first else len(layout.terms)
    for name, vocabulary in zip(
        fit.design.slot_columns, fit.design.vocabularies, strict=True
    ):
        fit.columns.append(BinnedColumn(name, feature_index, vocabulary.size + 1))
        feature_index += vocabulary.size
    fit.columns.sort(key=lambda column: column.feature)


def _encoded(
    dealt: DataFrame, fits: Mapping[int, _FitState]
) -> tuple[DataFrame, dict[int, _FitInputs]]:
    """Return the target and encoded inputs of all fits. Fits with the same scaling or vocabulary share columns."""
    raw_columns = dealt.columns
    aliases = {}
    inputs = {}
    for fit_id, fit in fits.items():
        design = fit.design
        scaling, terms = (design.centers, design.spreads), design.layout.term_columns
        if scaling not in aliases:
            aliases[scaling] = f"_terms_{fit_id}"
            renamed = [col(term).alias(f"{aliases[scaling]}_{term}") for term in terms]
            dealt = design.with_terms(dealt).select(*dealt.columns, *renamed)
        column_map = {term: f"{aliases[scaling]}_{term}" for term in terms}
        for slot, vocabulary in zip(
            design.slot_columns, design.vocabularies, strict=True
        ):
            if vocabulary not in aliases:
                aliases[vocabulary] = f"_levels_{len(aliases)}"
                dealt = vocabulary.with_slot(dealt, aliases[vocabulary])
            column_map[slot] = aliases[vocabulary]
        inputs[fit_id] = _FitInputs(
            f"_held_back_{fit_id}",
            [(column_map[column.name], column) for column in fit.columns],
        )
    validation_flags = [
        when(in_folds(fit.folds), fit.holds_back).alias(inputs[k].held_back)
        for k, fit in fits.items()
    ]
    return (
        dealt.select(
            col("actual").cast("double"),
            *validation_flags,
            *dealt.columns[len(raw_columns) :],
        ),
        inputs,
    )


def _build_binned_blocks(dealt: DataFrame, fits: Mapping[int, _FitState]) -> RDD:
    """Bin the repartitioned rows into blocks for each fit that they belong to."""
    encoded_df, inputs = _encoded(dealt, fits)
    serialized_blocks = encoded_df.mapInArrow(
        partial(_bin_batches, inputs), "block binary"
    ).rdd
    n_partitions = serialized_blocks.getNumPartitions()
    return serialized_blocks.mapPartitionsWithIndex(
        lambda partition_id, rows: (
            replace(pickle.loads(row.block), place=(partition_id + 0.5) / n_partitions)
            for row in rows
        )
    )


def _bin_batches(
    inputs: Mapping[int, _FitInputs], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def take_finite(column: pa.Array, rows: np.ndarray) -> np.ndarray:
        values = column.to_numpy(zero_copy_only=False).take(rows)
        if not np.isfinite(values).all():
            raise ValueError("boosted trees need finite features and targets")
        return values

    def to_bins(values: np.ndarray, column: BinnedColumn) -> np.ndarray:
        bins = values if column.edges is None else column.edges.searchsorted(values)
        return bins.astype(np.min_scalar_type(column.size - 1))

    def flush_buffer(key: tuple[int, bool]) -> pa.RecordBatch:
        targets, *bins = map(np.concatenate, zip(*buffers.pop(key), strict=True))
        return pa.record_batch({"block": [pickle.dumps(Block(*key, bins, targets))]})

    buffers = defaultdict(list)
    for batch in batches:
        for key in (
            (fit_id, is_validation)
            for fit_id in inputs
            for is_validation in (False, True)
        ):
            fit_inputs = inputs[key[0]]
            flags = (
                batch[fit_inputs.held_back]
                .fill_null(not key[1])
                .to_numpy(zero_copy_only=False)
            )
            if len(row_indices := np.flatnonzero(flags == key[1])):
                bins = [
                    to_bins(take_finite(batch[name], row_indices), column)
                    for name, column in fit_inputs.columns
                ]
                buffers[key].append([take_finite(batch["actual"], row_indices), *bins])
                if sum(len(chunk[0]) for chunk in buffers[key]) >= BLOCK_ROWS:
                    yield flush_buffer(key)
    yield from map(flush_buffer, list(buffers))


def _initialize_from_means(
    blocks: RDD, fits: Mapping[int, _FitState]
) -> dict[int, float]:
    """Record each fit's target mean and baseline errors, and return the unit for summing its targets exactly."""

    def sum_by_split(value_fn) -> dict[tuple[int, bool], Fraction]:
        sums = blocks.map(
            lambda block: (
                (block.fit, block.held_back),
                Fraction(value_fn(block).sum()),
            )
        )
        return defaultdict(Fraction, sums.reduceByKeyLocally(lambda a, b: a + b))

    target_sums = sum_by_split(lambda block: block.residuals)
    means = {
        fit_id: float(target_sums[fit_id, False] / fit.n_fit)
        for fit_id, fit in fits.items()
    }
    squared_errors = sum_by_split(
        lambda block: np.square(block.residuals - means[block.fit])
    )
    for fit_id, fit in fits.items():
        fit.mean = means[fit_id]
        fit.note_errors(squared_errors[fit_id, False], squared_errors[fit_id, True])
    return {
        fit_id: exact_summation_unit(
            fit.n_fit, fit.n_fit * (fit.fit_mse[0] + fit.mean**2)
        )
        for fit_id, fit in fits.items()
    }


def _compute_staged_errors(
    trees: GBTRegressionModel, mean: float, rows: DataFrame, loss: str
) -> list[float | None]:
    """Return the mean 'squared' or 'absolute' error of the baseline and after each tree; all None for empty input."""
    abs_error = F.abs(col("actual") - mean)
    (baseline_error,) = rows.agg(
        avg(abs_error * abs_error if loss == "squared" else abs_error)
    ).first()
    return (
        [None] * (trees.getNumTrees + 1)
        if baseline_error is None
        else [baseline_error, *trees.evaluateEachIteration(rows, loss)]
    )
