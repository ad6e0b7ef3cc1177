"""Test the inverted index against a sliding-window reference. All inline documents and items are synthetic."""

import random

import pyarrow.parquet as pq

from tests.llm import brute_force
from tests.llm.brute_force import generate_words
from tests.llm.support import (
    frame,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_records, to_sorted_tuples
from tillsight import runtime
from tillsight.llm import plans
from tillsight.llm.decontamination import extract_benchmark_ngrams, drop_contaminated
from tillsight.llm.phrase_index import PhraseIndex
from tillsight.runtime import run_in_parallel

BENCHMARK_SCHEMA = "item_id long, text string"


def test_matches_brute_force_on_sample_data(result_of, delivered_rows):
    docs = delivered_rows("documents", "doc_id", "text")
    items = delivered_rows("benchmark", "item_id", "text")
    expected = brute_force.benchmark_overlap(docs, items)
    assert_same_rows(result_of(plans.benchmark_overlap), expected)
    assert any(row[-1] for row in expected)


def test_matches_brute_force_on_edge_cases_without_broadcast(
    strained_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", -1)
    question = generate_words(1, 25)
    rng = random.Random(0)
    items = [
        (10, " ".join(question)),
        (9, " ".join(question[5:])),
        (9, "Été chaud"),
        (3, "la " * 12),
        (4, None),
        (5, "?!"),
    ]
    items += [
        (None, "nameless"),
        (6, "solo"),
        (6, "solo"),
        *[(100 + k, " ".join(rng.choices("xy", k=11))) for k in range(9)],
    ]
    docs = [
        (1, "Intro: " + ", ".join(question).upper() + "."),
        (2, " ".join(question[:9] + ["gap"] + question[9:18])),
        (3, " ".join(generate_words(2, 60_000) + question[-10:])),
        (4, " ".join(question[:5])),
        (4, " ".join(generate_words(3, 5) + question[5:10])),
        *[(5, "la_" * 40 + "solo")] * 2,
        (6, "été chaud, ÉtÉ chaud, Été CHAUD, Été chaud"),
        (None, "nameless"),
        (None, None),
        (0, ""),
        *[(100 + k, " ".join(rng.choices("xy", k=200))) for k in range(20)],
    ]
    with_conflicting_columns(frame(strained_spark, docs)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    frame(strained_spark, items, BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert_same_rows(
        plans.benchmark_overlap(strained_spark, str(tmp_path)),
        brute_force.benchmark_overlap(docs, items),
    )


def test_saved_index_supports_phrase_and_proximity_search(spark, tmp_path):
    texts = [
        "a b rare c d",
        "a x b rare c d",
        "a x b rare c x d",
        "a b rare d c",
        "x a a b b rare c c d",
        "b a rare c d",
    ]
    PhraseIndex.build(
        frame(spark, [*enumerate(texts), (9, "a b c d")]), f"{tmp_path}/index"
    )
    index = PhraseIndex.load(spark, f"{tmp_path}/index")
    # Materialize first: Spark evaluates lambdas over local rows during planning, which is not thread-safe on a
    # shared DataFrame.
    phrase_df = runtime.materialize(
        extract_benchmark_ngrams(frame(spark, [(1, texts[0])], BENCHMARK_SCHEMA))
    )
    matches = run_in_parallel(
        lambda slop=slop: to_sorted_tuples(
            index.search(phrase_df, slop).select("doc", "first", "last")
        )
        for slop in range(3)
    )
    assert matches == [
        [(0, 0, 4)],
        [(0, 0, 4), (1, 0, 5)],
        [(0, 0, 4), (1, 0, 5), (2, 0, 6), (4, 2, 8)],
    ]
    assert index.postings.count() == sum(len(text.split()) for text in texts) + 4
    segments = [
        pq.read_table(file)["term"].to_pylist()
        for file in tmp_path.glob("index/postings/*.parquet")
    ]
    assert all(terms == sorted(terms) for terms in segments)


def test_drops_only_contaminated_rows_and_handles_empty_tables(spark):
    docs_df = with_conflicting_columns(
        frame(
            spark,
            [
                (1, "the answer is here"),
                (1, "no answer"),
                (None, "The answer!"),
                (2, None),
            ],
        )
    )
    benchmark_df = frame(spark, [(1, "the answer")], BENCHMARK_SCHEMA)
    cases = [
        (docs_df, benchmark_df),
        (docs_df, benchmark_df.limit(0)),
        (docs_df.limit(0), benchmark_df),
    ]
    clean_rows, all_rows, empty_result = run_in_parallel(
        lambda case=case: to_records(drop_contaminated(*case)) for case in cases
    )
    assert {row["text"] for row in clean_rows} == {
        "no answer",
        None,
    } and preserves_conflicting_columns(clean_rows)
    assert len(all_rows) == 4 and not empty_result
