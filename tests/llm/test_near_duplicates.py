"""Test near-duplicate detection against an all-pairs reference. All texts are synthetic."""

import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.brute_force import generate_words
from tests.llm.support import (
    frame,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_records, to_sorted_tuples
from tillsight import runtime
from tillsight.llm import near_duplicates, plans
from tillsight.llm.components import connected_components
from tillsight.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    estimate_similarity,
    find_near_duplicates,
)
from tillsight.runtime import run_in_parallel, materialize


def apply_random_edits(words: list[str], n_edits: int, seed: int) -> str:
    edit_positions = random.Random(seed).sample(range(len(words)), n_edits)
    return " ".join(
        f"edit{seed % 3}" if position in edit_positions else word
        for position, word in enumerate(words)
    )


def test_matches_brute_force_on_sample_data(result_of, delivered_rows):
    expected = brute_force.near_duplicates(
        dict(delivered_rows("documents", "doc_id", "text")), 85
    )
    assert_same_rows(result_of(plans.near_duplicate_groups), expected)


def test_finds_all_duplicates_in_large_clusters_in_chains_and_at_threshold(
    strained_spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 16)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", -1)
    base_words = generate_words(1, 120)
    chain_words = generate_words(2, 400)
    boundary_words = generate_words(3, 104)
    long_doc_words = generate_words(4, 70_000)
    texts = [apply_random_edits(base_words, 1 + seed % 3, seed) for seed in range(250)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 240, 6)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:89]),
        " ".join(boundary_words[16:]),
        " ".join(long_doc_words),
        apply_random_edits(long_doc_words, 300, 0),
    ]
    texts += ["A b", "a\tB\n", "É", "é", "a b", "b a", None, None, "", " \n"]
    docs = dict(
        zip(random.Random(0).sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    expected = brute_force.near_duplicates(docs, 85)
    assert_same_rows(
        find_near_duplicates(frame(strained_spark, list(docs.items())), MinHash(0.85)),
        expected,
    )
    assert 20 < len({row[2] for row in expected}) < 250


def test_handles_duplicate_rows_null_ids_extra_columns_and_empty_input(spark):
    text_a = " ".join(generate_words(1, 50))
    text_b = " ".join(generate_words(2, 50))
    docs_df = frame(
        spark,
        [
            (1, text_a),
            (1, text_a),
            (2, text_b),
            (5, text_a),
            (5, text_b),
            (None, text_a),
            (7, None),
            (8, None),
        ],
    )
    actual, deduplicated_rows, empty_count = run_in_parallel(
        [
            lambda: to_sorted_tuples(
                find_near_duplicates(with_conflicting_columns(docs_df, "kept"))
            ),
            lambda: to_records(drop_near_duplicates(with_conflicting_columns(docs_df))),
            lambda: drop_near_duplicates(docs_df.limit(0)).count(),
        ]
    )
    expected_cluster = (
        [(1, 46, 1, True)] * 2 + [(2, 46, 1, False)] + [(5, 46, 1, False)] * 2
    )
    assert actual == [
        *expected_cluster,
        (7, 0, 7, True),
        (8, 0, 8, True),
        (None, 46, None, True),
    ]
    assert sorted(str(row["doc_id"]) for row in deduplicated_rows) == [
        "1",
        "7",
        "8",
        "None",
    ] and preserves_conflicting_columns(deduplicated_rows)
    assert empty_count == 0


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_similarity_estimate_corrects_for_hash_collisions(spark, bits):
    minhash = MinHash(bits=bits)
    word_lists = [generate_words(seed, 204) for seed in range(100)]
    overlapping_texts = [
        [" ".join(words[:154]) for words in word_lists],
        [" ".join(words[50:]) for words in word_lists],
    ]
    left_sigs, right_sigs = (
        minhash.signatures(minhash.minima(minhash.shingle_sets(pa.array(texts))))
        for texts in overlapping_texts
    )
    estimates = minhash.estimate(minhash.differing(left_sigs, right_sigs))
    assert (
        left_sigs.nbytes == 100 * 256 * bits / 8
        and estimates.mean() == pytest.approx(0.5, abs=0.02)
    )
    pairs_df = frame(
        spark,
        list(zip(left_sigs.tolist(), right_sigs.tolist(), strict=True)),
        "a array<long>, b array<long>",
    )
    spark_estimates = (
        pairs_df.select(estimate_similarity(col("a"), col("b"), minhash))
        .toArrow()[0]
        .to_numpy()
    )
    assert np.sort(spark_estimates) == pytest.approx(np.sort(estimates))


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *[(5000, leaf) for leaf in range(200, 900)],
        (7000, 7000),
    ]
    roots_df = connected_components(frame(spark, edges, "a long, b long"), materialize)
    assert dict(to_sorted_tuples(roots_df)) == dict.fromkeys(
        range(1, 100), 0
    ) | dict.fromkeys([*range(201, 900), 5000], 200)


def test_rejects_invalid_minhash_parameters():
    for factory in (
        partial(MinHash, threshold=0),
        partial(MinHash, n_hashes=100),
        partial(MinHash, bits=0),
    ):
        with pytest.raises(ValueError):
            factory()
