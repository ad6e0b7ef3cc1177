"""Token file format. Token ids are stored as frequency ranks, so the most frequent tokens take one byte.

All numbers are little-endian. Each file is self-contained::

    "TOKVB001", uint32 number of ranks, uint32 token id per rank
    followed by blocks of whole documents, each containing:
        uint64 document count, uint64 data size in bytes
        per-document arrays: int64 id, uint8 id validity flag, uint32 token count
        control bytes, data bytes
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext

from tillsight.llm.kernels import vbyte
from tillsight.llm.kernels.arrays import (
    lengths_to_offsets,
    from_blobs,
    iter_chunks,
    to_blobs,
)

MAGIC = b"TOKVB001"
BLOCK_BYTES = 2**19

_BLOCK_HEADER = "<QQ"


def count_ids(
    batches: Iterable[pa.RecordBatch], dtype: str, n_ids: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial ``token, count`` rows for the token ids in one partition."""
    counts = np.zeros(n_ids, np.int64)
    for chunk in iter_chunks(batches, "ids"):
        counts += np.bincount(from_blobs(chunk["ids"], dtype)[0], minlength=n_ids)
    yield pa.record_batch(
        {"token": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


@dataclass(frozen=True)
class TokenFileWriter:
    """Write a partition's sorted ``id, ids`` rows to files of about ``file_tokens`` tokens and yield their metadata.

    Each file is written to a temporary path and renamed once complete. Task retries are idempotent.
    """

    folder_uri: str
    ids_by_rank: np.ndarray
    dtype: str
    file_tokens: int

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, folder = pyarrow.fs.FileSystem.from_uri(self.folder_uri)
        partition_id = TaskContext.get().partitionId()
        for file_index, blocks in groupby(
            self._blocks(batches), key=lambda block: block[0]
        ):
            file_name = f"tokens-{partition_id:06d}-{file_index:06d}.bin"
            temp_path = f"{folder}/.{uuid.uuid4().hex}"
            metadata = {
                "file": file_name,
                "part": partition_id,
                "n_documents": 0,
                "n_tokens": 0,
            }
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(
                    MAGIC
                    + np.append(len(self.ids_by_rank), self.ids_by_rank)
                    .astype("<u4")
                    .tobytes()
                )
                for _, n_documents, n_tokens, payload in blocks:
                    stream.write(payload)
                    metadata["n_documents"] += n_documents
                    metadata["n_tokens"] += n_tokens
                metadata["n_bytes"] = stream.tell()
            file_system.move(temp_path, f"{folder}/{file_name}")
            yield pa.RecordBatch.from_pylist([metadata])

    def _blocks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, int, int, bytes]]:
        """Yield the file index, document count, token count and serialized bytes of each block."""
        ranks_by_id = np.zeros(self.ids_by_rank.max(initial=0) + 1, np.uint32)
        ranks_by_id[self.ids_by_rank] = np.arange(len(self.ids_by_rank))
        n_written = 0
        for chunk in iter_chunks(batches, "ids", min(BLOCK_BYTES, self.file_tokens)):
            ids, offsets = from_blobs(chunk["ids"], self.dtype)
            control, data = vbyte.encode(ranks_by_id[ids])
            columns = (
                chunk["id"].fill_null(0).to_numpy().astype("<i8"),
                chunk["id"].is_valid().to_numpy(zero_copy_only=False),
                np.diff(offsets).astype("<u4"),
            )
            header = struct.pack(_BLOCK_HEADER, len(chunk), len(data))
            yield n_written // self.file_tokens, len(chunk), len(ids), b"".join(
                [header, *columns, control, data]
            )
            n_written += len(ids)


def read_blocks(
    stream: pa.NativeFile,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, token ids and document offsets for each block of an open token file."""

    def read_array(dtype: str, count: int) -> np.ndarray:
        return np.frombuffer(
            stream.read(np.dtype(dtype).itemsize * count), dtype, count
        )

    if stream.read(len(MAGIC)) != MAGIC:
        raise ValueError("not a token file")
    ids_by_rank = read_array("<u4", int(read_array("<u4", 1)[0]))
    while header := stream.read(struct.calcsize(_BLOCK_HEADER)):
        n_documents, n_bytes = struct.unpack(_BLOCK_HEADER, header)
        doc_ids = pa.array(
            read_array("<i8", n_documents), mask=~read_array("?", n_documents)
        )
        offsets = lengths_to_offsets(read_array("<u4", n_documents))
        n_tokens = int(offsets[-1])
        ranks = vbyte.decode(
            read_array("u1", vbyte.control_size(n_tokens)),
            read_array("u1", n_bytes),
            n_tokens,
        )
        yield doc_ids, ids_by_rank[ranks], offsets


def read_files(
    batches: Iterable[pa.RecordBatch], folder_uri: str
) -> Iterator[pa.RecordBatch]:
    """Read the files listed in the manifest rows and yield ``doc_id, start, n_tokens, ids`` for each document."""
    file_system, folder = pyarrow.fs.FileSystem.from_uri(folder_uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        start = entry["start"]
        with file_system.open_input_stream(f"{folder}/{entry['file']}") as stream:
            for doc_ids, ids, offsets in read_blocks(stream):
                columns = [
                    doc_ids,
                    pa.array(offsets[:-1] + start),
                    pa.array(np.diff(offsets)),
                    to_blobs(ids, offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
                start += len(ids)
        if start != entry["start"] + entry["n_tokens"]:
            raise ValueError(
                f"{entry['file']} does not hold the tokens that the manifest names"
            )
