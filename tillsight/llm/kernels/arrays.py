"""Arrow and NumPy helpers for size-bounded batching, tokenization and ragged arrays."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 * 2**20


def runs(keys: np.ndarray) -> list[tuple[int, int]]:
    """Return the half-open ``(start, end)`` range of each run of consecutive equal keys."""
    starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
    return list(zip(starts, [*starts[1:], len(keys)], strict=True)) if len(keys) else []


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that hold at most ``max_bytes`` of ``column``, plus one row.

    Python workers are reused across tasks, so unused allocator memory is released once the input is exhausted.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in runs(lengths_to_offsets(sizes)[:-1] // max_bytes):
            yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Arrow and NumPy cannot reuse memory cached by each other's allocator."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in a flat array, followed by the end offset of the last list."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand each span into its indices ``start, start + 1, ...`` and concatenate the results."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose row ``i`` holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into flat values and offsets. Inverse of :func:`to_blobs`."""
    lengths = pc.binary_length(blobs).to_numpy() // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype), lengths_to_offsets(
        lengths
    )


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def from_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix. Inverse of :func:`to_lists`."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens: the words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace and dictionary-encode, so per-word work can run once per vocabulary entry."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy().astype(np.int64)
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    n_empty_before = np.searchsorted(np.flatnonzero(~is_nonempty), offsets)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), offsets - n_empty_before
    )
