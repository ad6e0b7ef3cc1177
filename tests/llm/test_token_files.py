"""Round-trip tests for token files. The edge-case texts and the corrupt file are synthetic."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.brute_force import generate_words
from tests.llm.support import frame, with_conflicting_columns
from tests.support import assert_same_rows, to_records
from tillsight.llm import plans
from tillsight.llm.kernels import vbyte
from tillsight.llm.kernels.token_format import MAGIC, read_blocks
from tillsight.llm.kernels.tokenizing import (
    PUNCTUATION_MARKS,
    TextEncoder,
    supports_per_word_encoding,
)
from tillsight.llm.token_files import read_token_files, write_token_files


def get_tokenizer_path(name: str = plans.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_stream_matches_brute_force_on_provided_dataset(
    result_of, delivered_rows
):
    expected = brute_force.token_checksums(
        delivered_rows("documents", "doc_id", "text"), get_tokenizer_path(), 2
    )
    assert_same_rows(result_of(plans.token_stream), expected)


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([0, 255, 256, 65_535, 65_536, 2**24])
    )
)
def test_vbyte_round_trips_integers_using_minimal_bytes(values):
    control, data = vbyte.encode(np.array(values, np.uint32))
    assert vbyte.decode(control, data, len(values)).tolist() == values
    assert len(data) == sum(max((value.bit_length() + 7) // 8, 1) for value in values)


def test_vbyte_control_and_data_byte_layout():
    control, data = vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert control.tolist() == [0b11_10_01_00, 0] and data.tolist() == list(
        range(1, 12)
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(plans.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_per_word_encoding_is_used_only_when_output_is_identical(name, by_word):
    fragments = [
        *"   \t\n\r\x0b\x0c\x1c\x00\x85\xa0\u3000\u0301\u030c'<|>1aAJsΣİß中\U0001f9c8",
        *PUNCTUATION_MARKS,
    ]
    fragments += ["'ll", "<|endoftext|>", "word", "words"]
    rng = random.Random(0)
    tokenizer_json = Path(get_tokenizer_path(name)).read_text()
    texts = [
        None,
        "",
        " ",
        *["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)],
    ]
    encoded = TextEncoder(tokenizer_json, 2, "<u2")(
        [pa.record_batch({"id": range(len(texts)), "text": texts})]
    )
    actual = [
        np.frombuffer(ids, "<u2").tolist()
        for batch in encoded
        for ids in batch["ids"].to_pylist()
    ]
    assert supports_per_word_encoding(
        tokenizer_json
    ) == by_word and actual == brute_force.token_ids(texts, get_tokenizer_path(name), 2)


def test_multiple_files_form_one_stream_sorted_by_doc_id(strained_spark, tmp_path):
    docs = [
        (-3, None),
        (0, ""),
        (1, " ".join(generate_words(1, 60_000))),
        *[(2, "again")] * 300,
    ]
    docs += [
        *[(k, " ".join(generate_words(k, 40))) for k in range(3, 200)],
        (None, "no id"),
    ]
    shuffled = with_conflicting_columns(
        frame(strained_spark, random.Random(0).sample(docs, len(docs))), "ids"
    )
    manifest = to_records(
        write_token_files(
            shuffled,
            str(tmp_path),
            get_tokenizer_path(),
            end_id=70_000,
            file_tokens=2000,
        )
    )
    expected = brute_force.token_ids(
        [text for _, text in docs], get_tokenizer_path(), 70_000
    )

    actual = to_records(
        read_token_files(strained_spark, str(tmp_path)).orderBy("start")
    )
    assert [row["doc_id"] for row in actual] == [doc_id for doc_id, _ in docs]
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in actual] == expected
    assert [row["start"] for row in actual] == np.cumsum(
        [0, *map(len, expected[:-1])]
    ).tolist()

    paths = sorted(tmp_path.glob("*.bin"))
    stream = np.concatenate(expected)
    assert len(paths) == len(manifest) > 8
    assert (
        np.concatenate(
            [ids for path in paths for _, ids, _ in read_blocks(pa.OSFile(str(path)))]
        )
        == stream
    ).all()
    n_ranks, *ids_by_rank = np.frombuffer(
        paths[0].read_bytes(), "<u4", len(set(stream)) + 1, len(MAGIC)
    )
    assert (
        n_ranks == len(ids_by_rank)
        and (np.diff(np.bincount(stream)[ids_by_rank]) <= 0).all()
    )


def test_handles_empty_input_and_rejects_existing_output_and_truncated_file(
    spark, tmp_path
):
    docs = frame(spark, [(1, "some words")])
    assert write_token_files(
        docs.limit(0), f"{tmp_path}/none", get_tokenizer_path(), 2
    ).isEmpty()
    assert read_token_files(spark, f"{tmp_path}/none").isEmpty()
    (entry,) = to_records(
        write_token_files(docs, f"{tmp_path}/one", get_tokenizer_path(), 2)
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs, f"{tmp_path}/one", get_tokenizer_path(), 2)
    path = tmp_path / "one" / entry["file"]
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(Exception, match="ValueError"):
        read_token_files(spark, f"{tmp_path}/one").collect()
