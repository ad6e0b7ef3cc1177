"""Means and covariances of regression features, computed for many feature sets in a single pass.

These are sufficient statistics for correlations and linear models. Each task computes the cross products
of its Arrow batches with BLAS. Categorical features are never one-hot encoded: each needs only one sum per
level and term. Partial results are kept centered and merged as in Chan, Golub and LeVeque (1983) to avoid
catastrophic cancellation.
"""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Partial results are merged in this many buckets so that no single task receives all of them.
MERGE_BUCKETS = 64

_PARTIAL_SCHEMA = pa.schema(
    [("request", pa.int32()), ("lane", pa.int32()), ("sums", pa.binary())]
)
_PARTIAL_DDL = "request int, lane int, sums binary"


@dataclass(frozen=True)
class Basis:
    """Specification of the features to compute cross products for.

    ``columns`` are standardized by subtracting ``centers`` and dividing by ``spreads``. Each entry in
    ``terms`` lists the indices of the columns to multiply. Each entry in ``categories`` pairs an integer
    column with its number of levels and represents one indicator per level. A value equal to the number
    of levels sets no indicator.
    """

    columns: tuple[str, ...]
    centers: tuple[float, ...]
    spreads: tuple[float, ...]
    terms: tuple[tuple[int, ...], ...]
    categories: tuple[tuple[str, int], ...] = ()

    @classmethod
    def of(cls, columns: Sequence[str]) -> "Basis":
        """Create a basis with one unscaled linear term per column."""
        n_columns = len(columns)
        return cls(
            tuple(columns),
            (0.0,) * n_columns,
            (1.0,) * n_columns,
            tuple((i,) for i in range(n_columns)),
        )


@dataclass(frozen=True)
class CrossProducts:
    """Centered sums over a set of rows. Adding two instances gives the sums over their combined rows."""

    n_rows: int
    term_means: np.ndarray
    term_products: np.ndarray
    level_counts: list[np.ndarray]
    level_sums: list[np.ndarray]
    pair_counts: list[np.ndarray]

    @classmethod
    def over(cls, basis: Basis, columns: dict[str, np.ndarray]) -> "CrossProducts":
        """Compute the sums for one batch of rows, which may be empty."""
        scaled = [
            (columns[name].astype(np.float64) - center) / scale
            for name, center, scale in zip(
                basis.columns, basis.centers, basis.spreads, strict=True
            )
        ]
        n_rows = len(scaled[0])
        terms = np.ones((len(basis.terms), n_rows))
        for term, column_indices in zip(terms, basis.terms, strict=True):
            for i in column_indices:
                term *= scaled[i]

        # Subtract the first row before centering so that a constant term becomes exactly zero.
        means = np.zeros(len(terms))
        if n_rows:
            means += terms[:, 0]
            terms -= means[:, None]
            shifted_means = terms.mean(axis=1)
            terms -= shifted_means[:, None]
            means += shifted_means

        category_codes = [
            (columns[name].astype(np.intp), n_levels + 1)
            for name, n_levels in basis.categories
        ]
        return cls(
            n_rows,
            means,
            terms @ terms.T,
            [np.bincount(codes, minlength=size)[:-1] for codes, size in category_codes],
            [
                np.column_stack([np.bincount(codes, term, size)[:-1] for term in terms])
                for codes, size in category_codes
            ],
            [
                np.bincount(
                    row_codes * width + col_codes, minlength=height * width
                ).reshape(height, width)[:-1, :-1]
                for (row_codes, height), (col_codes, width) in combinations(
                    category_codes, 2
                )
            ],
        )

    def __add__(self, other: "CrossProducts") -> "CrossProducts":
        if not self.n_rows or not other.n_rows:
            return self if self.n_rows else other
        n_rows = self.n_rows + other.n_rows
        delta = other.term_means - self.term_means
        weight = other.n_rows / n_rows
        level_stats = list(
            zip(
                self.level_counts,
                other.level_counts,
                self.level_sums,
                other.level_sums,
                strict=True,
            )
        )
        return CrossProducts(
            n_rows,
            self.term_means + delta * weight,
            self.term_products
            + other.term_products
            + np.outer(delta, delta) * (self.n_rows * weight),
            [counts_a + counts_b for counts_a, counts_b, _, _ in level_stats],
            [
                sums_a
                + sums_b
                + np.outer(counts_b * (1 - weight) - counts_a * weight, delta)
                for counts_a, counts_b, sums_a, sums_b in level_stats
            ],
            [
                counts_a + counts_b
                for counts_a, counts_b in zip(
                    self.pair_counts, other.pair_counts, strict=True
                )
            ],
        )

    def means(self) -> np.ndarray:
        """Return the term means followed by the indicator means."""
        return np.concatenate(
            [
                self.term_means,
                *[counts / max(self.n_rows, 1) for counts in self.level_counts],
            ]
        )

    def without(self, category_index: int) -> "CrossProducts":
        """Return a copy with the given category removed."""
        other_indices = [
            i for i in range(len(self.level_counts)) if i != category_index
        ]
        return replace(
            self,
            level_counts=[self.level_counts[i] for i in other_indices],
            level_sums=[self.level_sums[i] for i in other_indices],
            pair_counts=[
                counts
                for pair, counts in self._pairs().items()
                if category_index not in pair
            ],
        )

    def level_covariances(self, category_index: int) -> np.ndarray:
        """Return the covariances of a category's indicators with the terms and the other categories' indicators."""
        n_rows = max(self.n_rows, 1)
        blocks = [self.level_sums[category_index]]
        for (first, second), counts in self._pairs().items():
            if category_index in (first, second):
                centered = counts - np.outer(
                    self.level_counts[first] / n_rows, self.level_counts[second]
                )
                blocks.append(centered if category_index == first else centered.T)
        return np.hstack(blocks) / n_rows

    def _pairs(self) -> dict[tuple[int, int], np.ndarray]:
        return dict(
            zip(
                combinations(range(len(self.level_counts)), 2),
                self.pair_counts,
                strict=True,
            )
        )

    def covariance(self) -> np.ndarray:
        """Return the population covariance matrix, with the terms ordered before the indicators."""
        n_rows = max(self.n_rows, 1)
        n_terms = len(self.term_means)
        bounds = np.cumsum([n_terms, *map(len, self.level_counts)])
        blocks = [
            slice(start, end) for start, end in zip(bounds, bounds[1:], strict=False)
        ]
        sums = np.zeros((bounds[-1], bounds[-1]))
        sums[:n_terms, :n_terms] = self.term_products
        for block, counts, level_sums in zip(
            blocks, self.level_counts, self.level_sums, strict=True
        ):
            sums[block, block] = np.diag(counts)
            sums[block, :n_terms], sums[:n_terms, block] = level_sums, level_sums.T
        for (first, second), counts in zip(
            combinations(blocks, 2), self.pair_counts, strict=True
        ):
            sums[first, second], sums[second, first] = counts, counts.T
        covariance = sums / n_rows
        indicator_means = self.means()[n_terms:]
        covariance[n_terms:, n_terms:] -= np.outer(indicator_means, indicator_means)
        return covariance


@dataclass(frozen=True)
class PairProducts:
    """Centered sums for each column pair over the rows where both are present. Instances merge by addition.

    Entry ``[a, b]`` of ``means`` and ``squares`` describes column a over the rows where column b is also present.
    """

    n_rows: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def over(cls, values: np.ndarray) -> "PairProducts":
        """Compute the sums for a matrix, treating NaN as missing. Rows are grouped by missing-value pattern."""
        n_columns = values.shape[1]
        is_present = ~np.isnan(values)
        total = cls(*np.zeros((4, n_columns, n_columns)))
        order = np.lexsort(np.packbits(is_present, axis=1).T)
        split_points = (
            np.flatnonzero(np.diff(is_present[order], axis=0).any(axis=1)) + 1
        )
        for row_indices in filter(len, np.split(order, split_points)):
            pair_mask, columns = (
                np.outer(*[is_present[row_indices[0]]] * 2),
                np.where(is_present[row_indices], values[row_indices], 0.0).T,
            )
            sums = CrossProducts.over(
                Basis.of(range(n_columns)), dict(enumerate(columns))
            )
            stats = (
                sums.n_rows,
                sums.term_means[:, None],
                np.diag(sums.term_products)[:, None],
                sums.term_products,
            )
            total += cls(*[np.where(pair_mask, stat, 0.0) for stat in stats])
        return total

    def __add__(self, other: "PairProducts") -> "PairProducts":
        n_rows = self.n_rows + other.n_rows
        delta = other.means - self.means
        weight = other.n_rows / np.maximum(n_rows, 1)
        squares = self.squares + other.squares + delta * delta * self.n_rows * weight
        products = (
            self.products + other.products + delta * delta.T * self.n_rows * weight
        )
        return PairProducts(n_rows, self.means + delta * weight, squares, products)


Sums = CrossProducts | PairProducts

# A basis and the ``fold`` values to include; None includes all rows.
Request = tuple[Basis, tuple[int, ...] | None]


def compute_cross_products(
    df: DataFrame, requests: Sequence[Request]
) -> list[CrossProducts]:
    """Compute the cross products for all requests in one scan. The referenced columns must not contain nulls."""
    required_cols = {
        name
        for basis, _ in requests
        for name in (*basis.columns, *dict(basis.categories))
    }
    if any(folds is not None for _, folds in requests):
        required_cols.add("fold")
    totals = _aggregate_sums(
        df.select(*sorted(required_cols)),
        partial(_sum_batches, requests),
        CrossProducts,
    )
    empty_batch = dict.fromkeys(required_cols, np.empty(0))
    return [
        totals.get(request_index) or CrossProducts.over(basis, empty_batch)
        for request_index, (basis, _) in enumerate(requests)
    ]


def compute_pairwise_products(df: DataFrame, columns: Sequence[str]) -> PairProducts:
    """Compute the sums for each column pair in one scan, treating null and NaN as missing."""
    totals = _aggregate_sums(
        df.select(*[df[name].cast("double") for name in columns]),
        _sum_pairs,
        PairProducts,
    )
    return totals.get(0) or PairProducts.over(np.empty((0, len(columns))))


def _aggregate_sums(
    df: DataFrame, summarize_partition: Callable, kind: type[Sums]
) -> dict[int, Sums]:
    partial_sums = df.mapInArrow(summarize_partition, _PARTIAL_DDL).repartition(
        "request", "lane"
    )
    return _merge_partial_sums(
        _decode(
            kind,
            partial_sums.mapInArrow(partial(_merge_batches, kind), _PARTIAL_DDL)
            .toArrow()
            .to_batches(),
        )
    )


def _sum_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    matrices = (
        np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch])
        for batch in batches
    )
    yield _serialize_sums(
        _merge_partial_sums((0, PairProducts.over(matrix)) for matrix in matrices)
    )


def _sum_batches(
    requests: Sequence[Request], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_partial_sums() -> Iterator[tuple[int, CrossProducts]]:
        for batch in batches:
            columns = {name: batch[name].to_numpy() for name in batch.schema.names}
            columns_by_folds = {None: columns}
            for request_index, (basis, folds) in enumerate(requests):
                if folds not in columns_by_folds:
                    row_indices = np.flatnonzero(np.isin(columns["fold"], folds))
                    columns_by_folds[folds] = {
                        name: values[row_indices] for name, values in columns.items()
                    }
                yield request_index, CrossProducts.over(basis, columns_by_folds[folds])

    yield _serialize_sums(_merge_partial_sums(iter_partial_sums()))


def _merge_batches(
    kind: type[Sums], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield _serialize_sums(_merge_partial_sums(_decode(kind, batches)))


def _merge_partial_sums(partial_sums: Iterable[tuple[int, Sums]]) -> dict[int, Sums]:
    totals: dict[int, Sums] = {}
    for request_index, sums in partial_sums:
        totals[request_index] = (
            totals[request_index] + sums if request_index in totals else sums
        )
    return totals


def _serialize_sums(totals: dict[int, Sums]) -> pa.RecordBatch:
    bucket = TaskContext.get().partitionId() % MERGE_BUCKETS
    records = [
        {"request": request_index, "lane": bucket, "sums": pickle.dumps(vars(sums))}
        for request_index, sums in totals.items()
    ]
    return pa.RecordBatch.from_pylist(records, _PARTIAL_SCHEMA)


def _decode(
    kind: type[Sums], batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, Sums]]:
    for batch in batches:
        for record in batch.to_pylist():
            yield record["request"], kind(**pickle.loads(record["sums"]))
