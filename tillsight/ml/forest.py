"""Vectorized batch scoring of tree ensembles.

MLlib evaluates all trees for each row, and the full ensemble does not fit in the CPU cache. A single tree does, so
this module evaluates one tree on the whole batch before moving to the next.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillsight.ml.trees import BinnedColumn, Split, Tree

# The input a split tests: the binned column index and, for one-hot columns, the indicator index.
Tested = tuple[int, int | None]


def _get_split_key(split: Split) -> Tested:
    return split.column, split.bin if split.is_indicator else None


class _FlatTree(NamedTuple):
    """A tree as per-node arrays. Rows go to ``left + 1`` if input ``tested`` exceeds ``limit``; leaves self-loop."""

    tested: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    values: np.ndarray
    depth: int

    @classmethod
    def of(
        cls, tree: Tree, weight: float, key_to_index: dict[Tested, int], max_bin: int
    ) -> "_FlatTree":
        n_nodes = len(tree.means)
        input_indices = np.zeros(n_nodes, np.int32)
        thresholds = np.full(n_nodes, max_bin, np.min_scalar_type(max_bin))
        left = np.arange(n_nodes, dtype=np.min_scalar_type(n_nodes))
        depths = [0] * n_nodes
        for split in tree.splits:
            input_indices[split.node], left[split.node] = (
                key_to_index[_get_split_key(split)],
                split.left,
            )
            thresholds[split.node] = 0 if split.is_indicator else split.bin
            depths[split.left] = depths[split.left + 1] = depths[split.node] + 1
        return cls(
            input_indices, thresholds, left, weight * np.array(tree.means), max(depths)
        )

    def predict(self, inputs: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        if not self.depth:
            return self.values
        offsets = self.tested.astype(np.intp) * len(row_indices)
        nodes = (self.left[0] + (inputs[self.tested[0]] > self.limit[0])).astype(
            np.intp
        )
        for _ in range(self.depth - 1):
            # All indices are in range, and mode="wrap" is faster than NumPy's bounds checking.
            flat_indices = offsets.take(nodes, mode="wrap")
            flat_indices += row_indices
            goes_right = inputs.take(flat_indices, mode="wrap") > self.limit.take(
                nodes, mode="wrap"
            )
            nodes = (self.left.take(nodes, mode="wrap") + goes_right).astype(np.intp)
        return self.values.take(nodes, mode="wrap")


@dataclass(frozen=True)
class Forest:
    """A weighted sum of trees over binned ``columns``."""

    columns: Sequence[BinnedColumn]
    tested: Sequence[Tested]
    trees: Sequence[_FlatTree]

    @classmethod
    def of(
        cls,
        trees: Sequence[Tree],
        weights: Sequence[float],
        columns: Sequence[BinnedColumn],
    ) -> "Forest":
        keys = list(
            dict.fromkeys(
                _get_split_key(split) for tree in trees for split in tree.splits
            )
        )
        key_to_index = {key: i for i, key in enumerate(keys)}
        max_bin = max(column.size for column in columns) - 1
        return cls(
            columns,
            keys,
            [
                _FlatTree.of(*pair, key_to_index, max_bin)
                for pair in zip(trees, weights, strict=True)
            ],
        )

    def predict(self, arrays: Sequence[np.ndarray]) -> np.ndarray:
        """Return predictions for a batch given as one array per column. As in MLlib, NaN sorts above every bin edge."""
        bins = [
            values if column.edges is None else column.edges.searchsorted(values)
            for column, values in zip(self.columns, arrays, strict=True)
        ]
        row_indices = np.arange(len(bins[0]))
        inputs = np.empty(
            (len(self.tested), len(row_indices)), self.trees[0].limit.dtype.name
        )
        for split_input, (column, indicator) in zip(inputs, self.tested, strict=True):
            split_input[:] = (
                bins[column] if indicator is None else bins[column] == indicator
            )
        predictions = np.zeros(len(row_indices))
        for tree in self.trees:
            predictions += tree.predict(inputs, row_indices)
        return predictions


class BoostedPipeline(PipelineModel):
    """A pipeline that exports its encoder and MLlib tree stages, but scores with the equivalent ``forest``."""

    def __init__(self, stages: list[Transformer], forest: Forest) -> None:
        super().__init__(stages)
        self.forest = forest

    def _transform(self, dataset: DataFrame) -> DataFrame:
        design = self.stages[0].design
        forest = self.forest

        @arrow_udf("double")
        def predict(*arrays: pa.Array) -> pa.Array:
            return pa.array(
                forest.predict(
                    [array.to_numpy(zero_copy_only=False) for array in arrays]
                )
            )

        prediction = predict(*[column.name for column in forest.columns]).alias(
            "predicted"
        )
        return design.with_slots(design.with_terms(dataset)).select(
            *dataset.columns, prediction
        )
