"""Histogram-based regression trees, grown level by level. Spark aggregates the histograms over blocks of binned rows.

All one-hot indicators of a categorical column share one binned column, so the per-row cost is independent of
cardinality. Each indicator is still a separate feature: a split tests a single indicator.
"""

import gc
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import cache, partial, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark import RDD

# Above this many tasks, histograms are merged on the executors before they reach the driver.
MAX_DIRECT_TASKS = 16
# Rows aggregated per chunk, sized so that the working arrays stay in the CPU cache.
CHUNK_ROWS = 16_384
# A node switches from a bitset to row indices when the fraction of nonzero bytes falls below this threshold.
SPARSE_SHARE = 0.15
# Just under 32 MB, the largest allocation that still raises glibc's dynamic mmap threshold.
REUSED_BYTES = 31 * 2**20


@dataclass(frozen=True)
class BinnedColumn:
    """A numeric feature binned at ``edges`` or, without edges, one-hot indicators starting at vector index ``feature``.

    The last of the ``size`` bins holds the values above all edges, or the rows with no indicator set.
    """

    name: str
    feature: int
    size: int
    edges: np.ndarray | None = None


@dataclass(frozen=True)
class Block:
    """A block of rows for one fit: an array of bin indices per column, and the residuals of the trees so far.

    ``place`` is the block's approximate relative position, from 0 to 1, among all rows of its fit.
    """

    fit: int
    held_back: bool
    bins: Sequence[np.ndarray]
    residuals: np.ndarray
    place: float = 0.0


class Split(NamedTuple):
    """A node split. Rows above ``bin`` (equal to it, for an indicator) go to the right child, ``left + 1``."""

    node: int
    column: int
    bin: int
    is_indicator: bool
    left: int
    gain: float


@dataclass
class Tree:
    """A tree's splits in top-down order, with the row count and mean residual of each node."""

    splits: list[Split]
    counts: list[float]
    means: list[float]


class Totals(NamedTuple):
    """A sparse histogram, with the squared errors of the training and validation rows.

    Each cell is a complex number, so one addition updates both its row count (real) and residual sum (imaginary).
    """

    filled: np.ndarray
    sums: np.ndarray
    errors: tuple[Fraction, Fraction]

    @classmethod
    def of(cls, cells: np.ndarray, errors: Iterable[Fraction]) -> "Totals":
        indices = np.flatnonzero(cells.real > 0)
        return cls(indices.astype(np.int32), cells.take(indices), tuple(errors))

    @classmethod
    def merged(cls, parts: Sequence["Totals"]) -> "Totals":
        if len(parts) == 1:
            return parts[0]
        cells = np.zeros(1 + max(part.filled.max(initial=0) for part in parts), complex)
        for part in parts:
            # An unpickled array has its own dtype instance, which would send NumPy down a much slower path.
            np.add.at(cells, part.filled, part.sums.view(complex))
        return cls.of(
            cells, map(sum, zip(*[part.errors for part in parts], strict=True))
        )

    def histogram(self, n_cells: int) -> np.ndarray:
        cells = np.zeros((2, n_cells))
        indices = self.filled.astype(np.intp)
        cells[0][indices], cells[1][indices] = self.sums.real, self.sums.imag
        return cells


def compute_bin_edges(
    values: Sequence[float], counts: Sequence[int], n_bins: int
) -> np.ndarray:
    """Return the midpoints between sorted values that give roughly equal-frequency bins, matching MLlib."""
    midpoints = (np.array(values[:-1]) + np.array(values[1:])) / 2
    if len(values) <= n_bins:
        return midpoints
    cumulative_counts = np.cumsum(counts).tolist()
    edge_indices = []
    target = stride = cumulative_counts[-1] / n_bins
    for i in range(len(midpoints)):
        if abs(cumulative_counts[i] - target) < abs(cumulative_counts[i + 1] - target):
            edge_indices.append(i)
            target += stride
    return midpoints[edge_indices]


def exact_summation_unit(n_rows: int, squared_error: float) -> float:
    """Return a power of two whose multiples sum exactly, in any order, for residuals within ``squared_error``."""
    return math.ldexp(1.0, math.frexp(math.sqrt(n_rows * squared_error))[1] - 52)


def update_residuals(
    block: Block, splits: Sequence[tuple], node_values: np.ndarray
) -> Block:
    """Return a copy of the block with each row's leaf value subtracted from its residual."""
    leaves = _rows_by_leaf(block, splits)
    nodes, labels = _label_rows_by_set(leaves, len(block.residuals))
    return replace(
        block,
        residuals=block.residuals - _take_unchecked(node_values[[0, *nodes]], labels),
    )


def after_trees(steps: Mapping[int, tuple], blocks: Iterable[Block]) -> Iterator[Block]:
    """Apply each fit's boosting step to the residuals of its blocks, dropping blocks of fits not in ``steps``."""
    _prepare_worker()
    return (
        update_residuals(block, *steps[block.fit])
        for block in blocks
        if block.fit in steps
    )


def partition_blocks_by_fit(blocks: RDD, n_rows: Mapping[int, int], tasks: int) -> RDD:
    """Range-partition the blocks of the given fits evenly across tasks, keeping each fit contiguous.

    A task emits one histogram for every fit it holds. A pass therefore sends about ``tasks + fits`` histograms,
    rather than ``tasks * fits`` if every task held part of every fit.
    """
    offsets = dict(zip(n_rows, accumulate(n_rows.values(), initial=0), strict=False))
    total = sum(n_rows.values())
    selected = blocks.filter(lambda block: block.fit in n_rows)
    keyed = selected.keyBy(
        lambda block: int(
            tasks * (offsets[block.fit] + block.place * n_rows[block.fit]) / total
        )
    )
    return (
        selected
        if tasks == blocks.getNumPartitions() == 1
        else keyed.partitionBy(tasks, int).values()
    )


def grow_trees(
    blocks: RDD,
    columns: Mapping[int, Sequence[BinnedColumn]],
    units: Mapping[int, float],
    max_depth: int,
    min_leaf_rows: int,
) -> tuple[dict[int, Tree], dict[int, tuple[Fraction, Fraction]]]:
    """Grow one tree per fit in ``units`` and return the trees with their initial squared errors.

    All fits share one pass per level. Only the smaller of two siblings is aggregated; the larger one's histogram is
    derived by subtraction from the parent's.
    """
    _warm_up_allocator()
    sizes = {fit: [column.size for column in columns[fit]] for fit in units}
    trees = {fit: Tree([], [], []) for fit in units}
    pending = {fit: [0] for fit in units}
    siblings, parent_hists, errors = {}, {}, {}
    for level in range(max(max_depth, 1)):
        requests = {
            fit: (
                list(map(tuple, trees[fit].splits)),
                pending[fit],
                sizes[fit],
                units[fit],
            )
            for fit in pending
        }
        for fit, totals in _summed(
            blocks.mapPartitions(partial(_aggregate_block_histograms, requests))
        ).items():
            tree = trees[fit]
            nodes = pending.pop(fit)
            total_bins = sum(sizes[fit])
            histogram = totals.histogram(len(nodes) * total_bins).reshape(
                2, len(nodes), total_bins
            )
            if level:
                nodes = nodes + siblings[fit]
                histogram = np.hstack([histogram, parent_hists[fit] - histogram])
            else:
                count, residual_sum = (
                    histogram[:, 0, : sizes[fit][0]].sum(axis=1).tolist()
                )
                tree.counts, tree.means, errors[fit] = (
                    [count],
                    [residual_sum / count],
                    totals.errors,
                )
            if max_depth and (
                new_splits := _split_nodes(
                    tree, nodes, histogram, columns[fit], min_leaf_rows
                )
            ):
                parent_indices, pending[fit], siblings[fit] = map(
                    list, zip(*new_splits, strict=True)
                )
                parent_hists[fit] = histogram[:, parent_indices]
        if not pending:
            break
    return trees, errors


def _rows_by_leaf(block: Block, splits: Sequence[tuple]) -> dict[int, np.ndarray]:
    """Return each leaf's rows as a bitset or, below a sparse node, as an array of row indices.

    For a large node, scanning a whole byte column is faster than gathering its rows, but most nodes are small.
    """
    n_rows = len(block.residuals)
    leaves = {0: np.packbits(np.ones(n_rows, bool))}
    for node, column, split_bin, is_indicator, left, _ in splits:
        rows = leaves.pop(node)
        bins = block.bins[column]
        goes_right = np.equal if is_indicator else np.greater
        if _is_bitset(rows) and np.count_nonzero(rows) < SPARSE_SHARE * len(rows):
            rows = _bitset_to_indices(rows)
        if _is_bitset(rows):
            right_mask = rows & np.packbits(goes_right(bins, split_bin))
            leaves[left], leaves[left + 1] = rows ^ right_mask, right_mask
        else:
            right_mask = goes_right(_take_unchecked(bins, rows), split_bin)
            leaves[left], leaves[left + 1] = rows.compress(~right_mask), rows.compress(
                right_mask
            )
    return leaves


def _bitset_to_indices(bitset: np.ndarray) -> np.ndarray:
    (byte_indices,) = (bitset > 0).nonzero()
    (bit_indices,) = (
        np.unpackbits(_take_unchecked(bitset, byte_indices)).view(bool).nonzero()
    )
    return _take_unchecked(byte_indices << 3, bit_indices >> 3) | bit_indices & 7


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in range. NumPy's wrap mode is faster than bounds checking."""
    return values.take(indices, mode="wrap")


def _is_bitset(rows: np.ndarray) -> bool:
    return rows.itemsize == 1


def _label_rows_by_set(
    row_sets: Mapping[int, np.ndarray], n_rows: int
) -> tuple[list[int], np.ndarray]:
    """Return the keys of the disjoint row sets and each row's 1-based index into those keys (0 if in no set)."""
    dense_keys = [key for key, rows in row_sets.items() if _is_bitset(rows)]
    sparse_keys = [key for key, rows in row_sets.items() if not _is_bitset(rows)]
    labels = np.zeros(n_rows, np.min_scalar_type(len(row_sets)))
    for bit in reversed(range(len(dense_keys).bit_length())):
        sets_with_bit = (
            row_sets[key] for label, key in enumerate(dense_keys, 1) if label >> bit & 1
        )
        labels += labels
        labels += np.unpackbits(reduce(np.bitwise_or, sets_with_bit), count=n_rows)
    for label, key in enumerate(sparse_keys, len(dense_keys) + 1):
        labels[row_sets[key]] = label
    return dense_keys + sparse_keys, labels


def _prepare_worker() -> None:
    _freeze_loaded_modules()
    _warm_up_allocator()


@cache
def _warm_up_allocator() -> None:
    """Allocate and free a large buffer so that glibc reuses smaller ones instead of mapping new pages per block."""
    np.empty(REUSED_BYTES, np.uint8)


@cache
def _freeze_loaded_modules() -> None:
    """Exclude loaded modules from the worker's GC after each task; scanning them takes longer than a data pass."""
    gc.freeze()


def _aggregate_block_histograms(
    asked: Mapping[int, tuple], blocks: Iterable[Block]
) -> Iterator[dict[int, Totals]]:
    _prepare_worker()
    histograms, errors = {}, {}
    for block in (block for block in blocks if block.fit in asked):
        splits, nodes, sizes, unit = asked[block.fit]
        if block.fit not in histograms:
            histograms[block.fit], errors[block.fit] = (
                np.zeros(len(nodes) * sum(sizes), complex),
                [Fraction()] * 2,
            )
        if not splits:
            errors[block.fit][block.held_back] += Fraction(
                np.square(block.residuals).sum()
            )
        if block.held_back:
            continue
        column_views = [
            histograms[block.fit][offset:]
            for offset in accumulate(sizes[:-1], initial=0)
        ]
        for residuals, cells_by_column in _iter_row_chunks(
            block, splits, nodes, sum(sizes)
        ):
            increments = np.ones(len(residuals), complex)
            increments.imag = np.rint(residuals * (1 / unit)) * unit
            for histogram, cell_indices in zip(
                column_views, cells_by_column, strict=True
            ):
                np.add.at(histogram, cell_indices, increments)
    yield {fit: Totals.of(histograms[fit], errors[fit]) for fit in histograms}


def _iter_row_chunks(
    block: Block, splits: Sequence[tuple], nodes: Sequence[int], total_bins: int
) -> Iterator[tuple]:
    """Yield the residuals and per-column histogram cell indices of the given nodes' rows, in chunks."""
    if not splits:
        for start in range(0, len(block.residuals), CHUNK_ROWS):
            rows = slice(start, start + CHUNK_ROWS)
            yield block.residuals[rows], (
                bins[rows].astype(np.intp) for bins in block.bins
            )
        return
    leaves = _rows_by_leaf(block, splits)
    offsets, labels = _label_rows_by_set(
        {i * total_bins: leaves[node] for i, node in enumerate(nodes)},
        len(block.residuals),
    )
    offsets = np.array([0, *offsets])
    selected_rows = np.flatnonzero(labels > 0)
    for start in range(0, len(selected_rows), CHUNK_ROWS):
        rows = selected_rows[start : start + CHUNK_ROWS]
        node_offsets = _take_unchecked(offsets, _take_unchecked(labels, rows))
        yield _take_unchecked(block.residuals, rows), (
            node_offsets + _take_unchecked(bins, rows) for bins in block.bins
        )


def _summed(by_task: RDD) -> dict[int, Totals]:
    def merge(*tasks: dict[int, Totals]) -> dict[int, Totals]:
        return {
            fit: Totals.merged([task[fit] for task in tasks if fit in task])
            for fit in sorted(set().union(*tasks))
        }

    return (
        merge(*by_task.collect())
        if by_task.getNumPartitions() <= MAX_DIRECT_TASKS
        else by_task.treeReduce(merge)
    )


def _split_nodes(
    tree: Tree,
    nodes: Sequence[int],
    histogram: np.ndarray,
    columns: Sequence[BinnedColumn],
    min_leaf_rows: int,
) -> list[tuple[int, int, int]]:
    """Add each node's best split to ``tree`` if its gain is positive.

    Returns (index in ``nodes``, smaller child, larger child) for each node that was split.
    """
    offsets = np.cumsum([0, *[column.size for column in columns]])
    parent = histogram[:, :, : offsets[1]].sum(axis=2, keepdims=True)
    left = np.zeros_like(histogram)
    for column, start, last in zip(columns, offsets, offsets[1:] - 1, strict=False):
        column_hist = histogram[:, :, start:last]
        left[:, :, start:last] = (
            parent - column_hist if column.edges is None else column_hist.cumsum(axis=2)
        )
    right = parent - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = np.square(left[1] / left[0] - right[1] / right[0]) * (
            left[0] * right[0]
        )
    gains[np.minimum(left[0], right[0]) < min_leaf_rows] = 0
    new_splits = []
    for i, cell in enumerate(gains.argmax(axis=1).tolist()):
        if (gain := float(gains[i, cell] / parent[0, i, 0] ** 2)) > 0:
            column, left_child = int(offsets.searchsorted(cell, "right")) - 1, len(
                tree.counts
            )
            is_indicator = columns[column].edges is None
            tree.splits.append(
                Split(
                    nodes[i],
                    column,
                    cell - int(offsets[column]),
                    is_indicator,
                    left_child,
                    gain,
                )
            )
            for count, residual_sum in (
                left[:, i, cell].tolist(),
                right[:, i, cell].tolist(),
            ):
                tree.counts.append(count)
                tree.means.append(residual_sum / count)
            new_splits.append(
                (i, *sorted((left_child, left_child + 1), key=tree.counts.__getitem__))
            )
    return new_splits
