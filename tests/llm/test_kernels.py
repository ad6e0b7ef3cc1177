"""Tests for edge-case batches a task may receive: all nulls or blanks, a single word, or a slice of a larger batch."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.test_token_files import get_tokenizer_path
from tillsight.llm.kernels.arrays import iter_chunks
from tillsight.llm.kernels.minhash import MinHash
from tillsight.llm.kernels.tokenizing import TextEncoder
from tillsight.llm.kernels.voters import count_terms
from tillsight.llm.toxicity_cues import HEURISTIC_VOTERS


@pytest.mark.parametrize(
    "texts",
    [[None], ["", None], [" \n"], ["plain"], ["Ünplain…"], ["a b c d e f", None, "g"]],
)
def test_text_kernels_handle_degenerate_batches(texts):
    padded = pa.array(["before it", *texts, "after it"], pa.string())
    batch = pa.record_batch({"id": range(len(padded)), "text": padded}).slice(
        1, len(texts)
    )

    (sketches,) = MinHash().sketch_texts([batch])
    assert sketches["n_shingles"].to_pylist() == [
        len(brute_force.shingles(text)) for text in texts
    ]
    (encoded,) = TextEncoder(Path(get_tokenizer_path()).read_text(), 2, "<u2")([batch])
    actual_ids = [
        np.frombuffer(ids, "<u2").tolist() for ids in encoded["ids"].to_pylist()
    ]
    assert actual_ids == brute_force.token_ids(texts, get_tokenizer_path(), 2)
    assert not HEURISTIC_VOTERS.examine(batch["text"]).features.any()
    counts = pa.Table.from_batches(count_terms([batch]))
    assert counts["uses"][0].as_py() == sum(
        len(brute_force.split_on_whitespace(text)) for text in texts
    )


def test_chunks_preserve_rows_and_exceed_size_limit_by_at_most_one_row():
    texts = [None, "aaaa", "b" * 50, "", "cc", "ddddd", "eeeee", "f"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], "text", 8)
    ]
    assert sum(chunks, []) == texts and all(
        sum(len(text or "") for text in chunk[:-1]) <= 8 for chunk in chunks
    )
