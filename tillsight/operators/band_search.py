"""Executor-side step of the band median: resolves a batch of searches, each over the cells matching its ``_key``."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_band_searches(
    searches: pa.Table, cells: pa.Table, half_width: float
) -> pa.Table:
    """Return the searches with a non-empty band, with their ``n_rows`` and the ``_value`` at their target rank.

    A search that has descended the tree already has ``n_rows`` set, and ``_skipped`` counts its rows in earlier leaves.
    """
    cells = cells.sort_by([("_key", "ascending"), ("_at", "ascending")])
    positions, values, counts = (
        cells[name].to_numpy() for name in ("_at", "_value", "_count")
    )
    centers, sides, skipped = (
        searches[name].to_numpy() for name in ("_center", "_side", "_skipped")
    )

    def build_sort_keys(table: pa.Table, coords: np.ndarray) -> np.ndarray:
        """Build composite (leaf index, axis position) keys that sort in the same order as the cells."""
        return np.rec.fromarrays(
            [
                pc.index_in(table["_key"], cells["_key"].unique())
                .fill_null(-1)
                .to_numpy(),
                coords,
            ]
        )

    starts = np.searchsorted(
        build_sort_keys(cells, positions),
        build_sort_keys(searches, centers - half_width),
        side="left",
    )
    ends = np.searchsorted(
        build_sort_keys(cells, positions),
        build_sort_keys(searches, centers + half_width),
        side="right",
    )

    row_offsets = _prefix_sum(counts)
    n_rows = np.maximum(
        searches["n_rows"].fill_null(0).to_numpy(),
        row_offsets[ends] - row_offsets[starts],
    )
    has_rows = n_rows > 0
    ranks = (n_rows - 1 + sides) // 2 - skipped
    rank_values = value_at_rank(
        values, counts, starts[has_rows], ends[has_rows], ranks[has_rows]
    )
    resolved = searches.filter(has_rows).drop_columns("n_rows")
    return resolved.append_column("n_rows", pa.array(n_rows[has_rows])).append_column(
        "_value", pa.array(rank_values)
    )


def value_at_rank(
    values: np.ndarray,
    counts: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    ranks: np.ndarray,
) -> np.ndarray:
    """Return the value at the given 0-based rank in each ``start:end`` slice of the cells, weighted by ``counts``.

    Uses a wavelet matrix (Claude and Navarro, 2012). Each result's index among the distinct values is
    determined bit by bit, with one pass over the cells per bit shared by all slices.
    """
    distinct_values, codes = np.unique(values, return_inverse=True)
    result_codes = np.zeros(len(ranks), np.int64)
    for bit in reversed(range(len(distinct_values).bit_length())):
        is_high = (codes >> bit) & 1 == 1
        low_cells, low_rows = _prefix_sum(~is_high), _prefix_sum(counts * ~is_high)
        n_low = low_rows[ends] - low_rows[starts]
        goes_high = ranks >= n_low
        result_codes = 2 * result_codes + goes_high
        ranks = ranks - n_low * goes_high

        # Stable-partition the low cells to the front, so each slice stays contiguous within its side.
        starts, ends = (
            np.where(goes_high, low_cells[-1] + i - low_cells[i], low_cells[i])
            for i in (starts, ends)
        )
        order = np.argsort(is_high, kind="stable")
        codes, counts = codes[order], counts[order]
    return distinct_values[result_codes]


def _prefix_sum(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])
