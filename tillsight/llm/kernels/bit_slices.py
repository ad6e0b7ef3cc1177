"""Bit-sliced index over integer vectors, with top-k inner product search (Rinfret, O'Neil and O'Neil, 2001).

A slice is a bitmap over the rows of a block that holds one bit of one dimension. Adding slices with AND, OR and
XOR therefore scores 64 rows per machine word.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Queries are scored in batches whose bitmaps total roughly this many words, so that they fit in the CPU cache.
WORDS_PER_STEP = 512


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, n_dims: int | None = None
) -> np.ndarray:
    """Convert integer lists to matrix rows, zero-padded or truncated to ``n_dims``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    width = max(lengths.max(initial=0), n_dims or 0)
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix[:, :n_dims]


def _to_bitmaps(flags: np.ndarray) -> np.ndarray:
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of equal significance with full adders. Return the sum slice and the carries into the next bit."""
    carries, count = [], len(bitmaps)
    while count > 2:
        third = count // 3
        count -= 2 * third
        a = bitmaps[:third]
        b = bitmaps[count : count + third]
        c = bitmaps[count + third : count + 2 * third]
        carry = a & b
        a ^= b
        carry |= np.bitwise_and(a, c, out=b)
        a ^= c
        carries.append(carry)
    if count == 2:
        return bitmaps[0] ^ bitmaps[1], [*carries, bitmaps[:1] & bitmaps[1:2]]
    return bitmaps[0].copy(), carries


@dataclass(frozen=True)
class Block:
    """Bit-sliced vectors sorted by ``ids``. Dimension d is the minimum ``floors[d]`` plus a delta in ``slices[:, d]``."""

    ids: np.ndarray
    floors: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Block":
        order = np.argsort(ids, kind="stable")
        min_values = vectors.min(axis=0)
        deltas = (vectors[order] - min_values).T.view(np.uint64)
        n_bits = max(int(deltas.max(initial=0)).bit_length(), 1)
        return cls(
            ids[order],
            min_values,
            np.stack([_to_bitmaps(deltas >> bit & 1) for bit in range(n_bits)]),
        )

    @classmethod
    def from_row(cls, batch: pa.RecordBatch, row: int) -> "Block":
        ids, min_values = (
            batch[name][row].values.to_numpy() for name in ("ids", "floors")
        )
        shape = (batch["n_bits"][row].as_py(), len(min_values), -(-len(ids) // 64))
        return cls(
            ids,
            min_values,
            np.frombuffer(batch["slices"][row].as_buffer(), "<u8").reshape(shape),
        )

    def to_row(self) -> pa.Table:
        list_columns = {
            name: pa.array([getattr(self, name)], pa.list_(pa.int64()))
            for name in ("ids", "floors")
        }
        return pa.table(
            {
                **list_columns,
                "n_bits": [len(self.slices)],
                "slices": [self.slices.tobytes()],
            }
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield query indices, row ids and scores for each query's top ``k`` rows, excluding rows with its own id."""
        n_bits, n_dims, n_words = self.slices.shape
        # Negative weights use the complement of their dimension. The last operand is all zeros and serves as padding.
        operands = np.concatenate(
            [self.slices, ~self.slices, np.zeros((n_bits, 1, n_words), np.uint64)],
            axis=1,
        )
        upper_bounds = (self.floors.view(np.uint64) + np.uint64(2**n_bits - 1)).view(
            np.int64
        )
        batch_size = max(WORDS_PER_STEP // n_words, 1)
        for start in range(0, len(queries), batch_size):
            weights = queries[start : start + batch_size]
            sums = _weighted_sums(operands, weights)
            eligible = _to_bitmaps(
                self.ids != query_ids[start : start + batch_size, None]
            )
            query_idx, rows = _top_k_rows(sums, eligible, k)
            bits = sums[:64, query_idx, rows // 64] >> (rows % 64).astype(np.uint64) & 1
            deltas = (bits << np.arange(len(bits), dtype=np.uint64)[:, None]).sum(
                axis=0, dtype=np.uint64
            )
            min_scores = (
                weights * np.where(weights < 0, upper_bounds, self.floors)
            ).sum(axis=1)
            yield query_idx + start, self.ids[rows], deltas.view(np.int64) + min_scores[
                query_idx
            ]


def _weighted_sums(operands: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute each row's score relative to the minimum possible score, as slices indexed by bit and query.

    Uses shift-and-add multiplication: bit j of a weight adds slice i of its dimension to output bit i + j.
    """
    n_bits, n_operands, n_words = operands.shape
    n_queries, n_dims = weights.shape
    magnitudes = np.abs(weights)
    zero_idx = n_operands - 1
    operand_idx = np.arange(n_dims) + n_dims * (weights < 0)
    indices_by_bit = []
    for bit in range(int(magnitudes.max(initial=0)).bit_length()):
        is_set = (magnitudes >> bit & 1).astype(bool)
        indices_by_bit.append(
            np.sort(np.where(is_set, operand_idx, zero_idx), axis=1)[
                :, : is_set.sum(axis=1).max()
            ].T
        )

    flat_operands = operands.reshape(-1, n_words)
    sums = []
    carries = []
    max_sum = max(sum(row) for row in magnitudes.tolist()) * (2**n_bits - 1)
    for out_bit in range(max(max_sum.bit_length(), 1)):
        selected = [
            idx + (out_bit - bit) * n_operands
            for bit, idx in enumerate(indices_by_bit)
            if 0 <= out_bit - bit < n_bits
        ]
        addends = flat_operands.take(
            np.concatenate([np.full((1, n_queries), zero_idx), *selected]), axis=0
        )
        sum_slice, carries = _carry_save_add(np.concatenate([addends, *carries]))
        sums.append(sum_slice)
    return np.stack(sums)


def _top_k_rows(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and row indices of each query's ``k`` highest sums, scanning from the most significant slice.

    Candidates left after the last slice are tied, and fill the remaining slots in row order.
    """
    accepted, candidates = np.zeros_like(eligible), eligible
    for bitmap in sums[::-1]:
        tentative = accepted | (candidates & bitmap)
        within_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) <= k
        accepted, candidates = np.where(
            within_k, tentative, accepted
        ), candidates & np.where(within_k, ~bitmap, bitmap)
    selected, tied = (
        np.unpackbits(rows.view(np.uint8), axis=1, bitorder="little")
        for rows in (accepted, candidates)
    )
    remaining_slots = k - np.bitwise_count(accepted).sum(axis=1, dtype=np.int64)
    for query in np.flatnonzero(remaining_slots):
        selected[query, np.flatnonzero(tied[query])[: remaining_slots[query]]] = 1
    return np.nonzero(selected.view(bool))


def build_block(rows: pa.Table) -> pa.Table:
    """Build a block from ``id, vector`` rows and serialize it as a single-row table."""
    return Block.of(rows["id"].to_numpy(), to_matrix(rows["vector"])).to_row()


def search_blocks(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """For each row holding a block and its ``queries``, yield the block's top ``k`` results per query."""
    for batch in batches:
        for row in range(batch.num_rows):
            block = Block.from_row(batch, row)
            queries = batch["queries"][row].values
            query_ids = queries.field("id").to_numpy()
            serials = queries.field("serial").to_numpy()
            results = block.search(
                query_ids, to_matrix(queries.field("vector"), len(block.floors)), k
            )
            query_idx, ids, scores = map(np.concatenate, zip(*results, strict=True))
            yield pa.record_batch(
                {
                    "serial": serials[query_idx],
                    "query_id": query_ids[query_idx],
                    "id": ids,
                    "score": scores,
                }
            )
