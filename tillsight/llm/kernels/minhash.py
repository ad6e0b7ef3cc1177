"""Shingling, b-bit MinHash signatures (Li and König, 2010), and Jaccard similarity checks."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillsight.llm.kernels.arrays import (
    from_blobs,
    from_lists,
    iter_chunks,
    split_words,
    to_lists,
)

SHINGLES_PER_BLOCK = 2**16
ESTIMATE_DEVIATIONS = 5.0
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` hashes along the last axis."""
    n_windows = max(hashes.shape[-1] - window_size + 1, 0)
    combined = hashes[..., :n_windows] + np.uint64(window_size)
    for offset in range(1, window_size):
        combined *= GOLDEN_RATIO
        combined += hashes[..., offset : offset + n_windows]
    return _mix64(combined)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and kernels for near-duplicate detection.

    Text is ASCII-lowercased and split on ASCII whitespace. Its shingle set holds the 64-bit hashes of its distinct
    ``shingle_words``-word n-grams; a shorter text yields one shingle, and a text with no words yields none.
    Two sets are similar if their Jaccard similarity is at least ``threshold``. A pair exactly at the threshold
    fails to collide in any LSH band with probability at most ``miss_rate``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_hashes: int = 256
    bits: int = 2
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs at least one word"
            )
        if self.n_hashes < 64 or self.n_hashes % 64 or not 1 <= self.bits <= 32:
            raise ValueError(
                "the number of hashes must be a multiple of 64, and 1 to 32 bits of each can be kept"
            )

    @property
    def band_rows(self) -> int:
        """The largest number of rows per band that satisfies ``miss_rate``. Longer bands give fewer false positives."""
        band_sizes = range(1, self.n_hashes + 1)
        t = self.threshold
        k = self.n_hashes
        return max(
            (r for r in band_sizes if (1 - t**r) ** (k // r) <= self.miss_rate),
            default=1,
        )

    @property
    def least_estimate(self) -> float:
        """The cutoff for similarity estimates. Lower ones are too far below the threshold to be sampling noise."""
        p_collision = 2.0**-self.bits
        p_match = self.threshold + (1 - self.threshold) * p_collision
        std_error = math.sqrt(p_match * (1 - p_match) / self.n_hashes) / (
            1 - p_collision
        )
        return self.threshold - ESTIMATE_DEVIATIONS * std_error

    def estimate(self, n_mismatches):
        """Estimate Jaccard similarity from the number of mismatched b-bit hashes, correcting for random collisions."""
        p_collision = 2.0**-self.bits
        return (1 - n_mismatches / self.n_hashes - p_collision) / (1 - p_collision)

    def is_similar(
        self, intersection_size: np.ndarray, total_size: np.ndarray
    ) -> np.ndarray:
        """Check the Jaccard threshold using integer arithmetic. ``total_size`` is the sum of both set sizes."""
        return intersection_size * 10**6 >= (total_size - intersection_size) * round(
            self.threshold * 10**6
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = split_words(pc.ascii_lower(texts))
        vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[words.codes]
        shingles = _rolling_hashes(hashes, self.shingle_words)

        def get_shingle_set(start: int, end: int) -> np.ndarray:
            if end - start >= self.shingle_words:
                return _sorted_unique(shingles[start : end - self.shingle_words + 1])
            return _rolling_hashes(hashes[start:end], max(end - start, 1))

        return [
            get_shingle_set(start, end)
            for start, end in pairwise(words.bounds.tolist())
        ]

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash value per permutation, rehashed so that the low bits are independent."""
        factors = (
            np.random.default_rng(self.seed).integers(
                0, 2**32, self.n_hashes, np.uint32
            )
            | 1
        )
        values = np.concatenate(sets).astype(np.uint32)
        set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
        minhashes = np.full((len(sets), self.n_hashes), 2**32 - 1, np.uint32)
        for start in range(0, len(values), SHINGLES_PER_BLOCK):
            block, block_set_ids = (
                values[start : start + SHINGLES_PER_BLOCK],
                set_ids[start : start + SHINGLES_PER_BLOCK],
            )
            offsets, permuted = np.flatnonzero(
                np.diff(block_set_ids, prepend=-1)
            ), np.empty_like(block)
            block_mins = [
                np.minimum.reduceat(np.multiply(block, factor, out=permuted), offsets)
                for factor in factors
            ]
            minhashes[block_set_ids[offsets]] = np.minimum(
                minhashes[block_set_ids[offsets]], np.transpose(block_mins)
            )
        return _mix64(minhashes + (factors.astype(np.uint64) << 32))

    def signatures(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into 64-bit words by bit plane, least significant plane first."""
        planes = np.concatenate(
            [(minhashes >> bit).astype(np.uint8) & 1 for bit in range(self.bits)],
            axis=1,
        )
        return np.packbits(planes, axis=1, bitorder="little").view("<i8")

    def band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        band_size = self.band_rows
        bands = minhashes[:, : self.n_hashes // band_size * band_size].reshape(
            len(minhashes), -1, band_size
        )
        return _rolling_hashes(bands, band_size)[..., 0].view(np.int64)

    def differing(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the mismatched b-bit hashes in each pair of signatures."""
        n_words = self.n_hashes // 64
        index_groups = (
            range(word, n_words * self.bits, n_words) for word in range(n_words)
        )
        diff_masks = (
            reduce(np.bitwise_or, (left[..., i] ^ right[..., i] for i in group))
            for group in index_groups
        )
        return sum(
            np.bitwise_count(mask.view(np.uint64)).astype(np.int32)
            for mask in diff_masks
        )

    def sketch_texts(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Map ``id, text`` to ``id, n_shingles``, the shingle set's 128-bit ``digest``, ``signature`` and ``bands``."""
        for chunk in iter_chunks(batches, "text"):
            sets = self.shingle_sets(chunk["text"])
            minhashes = self.minima(sets)
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                    "signature": to_lists(self.signatures(minhashes)),
                    "bands": to_lists(self.band_keys(minhashes)),
                }
            )

    def shingle_texts(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Map ``id, text`` to ``id, digest`` and the full serialized shingle set, ``shingles``."""
        for chunk in iter_chunks(batches, "text"):
            sets = [shingles.tobytes() for shingles in self.shingle_sets(chunk["text"])]
            digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "digest": digests,
                    "shingles": pa.array(sets, pa.binary()),
                }
            )

    def confirm_pairs(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Keep pairs ``a, b`` whose exact Jaccard similarity on ``shingles_a, shingles_b`` meets the threshold."""
        for batch in batches:
            sizes = np.zeros((batch.num_rows, 2), np.int64)
            for row, pair in enumerate(
                zip(batch["shingles_a"], batch["shingles_b"], strict=True)
            ):
                left, right = (
                    np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in pair
                )
                sizes[row] = len(np.intersect1d(left, right, assume_unique=True)), len(
                    left
                ) + len(right)
            yield batch.select(["a", "b"]).filter(self.is_similar(*sizes.T))

    def _open_pairs(self, tile: pa.Table) -> np.ndarray:
        """Return a boolean matrix marking the candidate pairs among a tile's rows.

        Two rows are a candidate pair if they are in different components, do not collide in an earlier band, and
        have an estimated similarity of at least ``least_estimate``.
        """
        band, first_block, second_block = (
            tile[name][0].as_py() for name in ("band", "first_block", "second_block")
        )
        blocks = tile["block"].to_numpy()
        labels = tile["label"].to_numpy()
        left, right = np.ix_(blocks == first_block, blocks == second_block)
        is_candidate = (labels[left] != labels[right]) & (
            (left < right) | (first_block != second_block)
        )
        for keys in from_lists(tile["bands"]).T[:band]:
            is_candidate &= keys[left] != keys[right]
        if is_candidate.any():
            signatures = from_lists(tile["signature"])
            is_candidate &= (
                self.estimate(self.differing(signatures[left], signatures[right]))
                >= self.least_estimate
            )
        pairs = np.zeros((len(tile), len(tile)), bool)
        pairs[left, right] = is_candidate
        return pairs

    def shortlist_tile(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the rows that appear in a candidate pair and therefore need their full shingle sets."""
        pairs = self._open_pairs(tile)
        return tile.filter(pairs.any(axis=0) | pairs.any(axis=1))

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidate pairs on their full shingle sets and return edges ``a, b`` between labels.

        Components are merged as matches are found, so there are fewer edges than the tile has rows.
        """
        shingles, offsets = from_blobs(tile["shingles"], np.uint64)
        pairs = self._open_pairs(tile)
        bitmaps = _shared_shingle_bitmaps(shingles, offsets)
        sizes = np.diff(offsets)
        labels = tile["label"].to_numpy().copy()
        edges = []
        for row in np.flatnonzero(pairs.any(axis=1)):
            candidates = np.flatnonzero(pairs[row] & (labels != labels[row]))
            n_shared = np.bitwise_count(bitmaps[candidates] & bitmaps[row]).sum(
                axis=1, dtype=np.int64
            )
            for label in set(
                labels[
                    candidates[
                        self.is_similar(n_shared, sizes[candidates] + sizes[row])
                    ]
                ]
            ):
                edges.append((labels[row], label))
                labels[labels == label] = labels[row]
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _shared_shingle_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one membership bitmap per set, over the shingles that occur in at least two sets."""
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    bit_positions = np.where(counts > 1, np.cumsum(counts > 1), 0)[codes]
    bitmaps = np.zeros(
        (len(offsets) - 1, bit_positions.max(initial=0) // 64 + 1), np.uint64
    )
    for row, (start, end) in enumerate(pairwise(offsets)):
        is_member = np.zeros(bitmaps.shape[1] * 64, bool)
        is_member[bit_positions[start:end]] = True
        is_member[0] = False
        bitmaps[row] = np.packbits(is_member).view(np.uint64)
    return bitmaps
