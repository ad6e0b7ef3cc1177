"""End-to-end tests for the corpus pipeline. The injected duplicates, benchmark leaks and toxic texts are synthetic."""

from collections import Counter

import numpy as np

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.brute_force import generate_words
from tests.llm.support import (
    DOCUMENT_WITH_SOURCE_SCHEMA,
    frame,
    with_conflicting_columns,
)
from tests.llm.test_token_files import get_tokenizer_path
from tests.support import assert_same_rows, to_pandas, to_sorted_tuples
from tillsight.llm import plans
from tillsight.runtime import run_in_parallel, materialize


def test_token_stream_excludes_rejected_documents(result_of):
    stream = to_pandas(result_of(corpus_pipeline.run)).sort_values("start")
    assert (
        stream.doc_id.is_monotonic_increasing
        and stream.doc_id.value_counts().max() <= 3
        and len(stream) > 500
    )
    assert (stream.start == np.cumsum(stream.n_tokens) - stream.n_tokens).all()
    output_ids = stream.doc_id.unique()
    groups, scores, overlap = (
        to_pandas(result_of(plan)).set_index("doc_id").loc[output_ids]
        for plan in (
            plans.near_duplicate_groups,
            plans.toxicity_scores,
            plans.benchmark_overlap,
        )
    )
    assert (
        groups.component_id.is_unique
        and not scores.predicted.any()
        and not overlap.contaminated.any()
    )


def test_each_stage_removes_injected_documents_and_handles_empty_input(spark, tmp_path):
    question = " ".join(generate_words(999, 12))
    texts = {k: " ".join(generate_words(k, 100)) for k in range(60)}
    toxic = {
        k: f"{texts[k - 100][:200]} you idiot, pathetic worthless scum"
        for k in range(100, 112)
    }
    duplicates = {
        200: texts[1],
        201: texts[2].upper(),
        202: f"{texts[3]} {' '.join(generate_words(998, 20))}",
    }
    contaminated = {300: f"{' '.join(generate_words(300, 30_000))} {question}"}
    all_texts = texts | toxic | duplicates | contaminated | {400: None, 401: ""}
    rows = [(k, text, [None, "web", "books"][k % 3]) for k, text in all_texts.items()]
    docs = with_conflicting_columns(
        frame(spark, [*rows, rows[5]], DOCUMENT_WITH_SOURCE_SCHEMA)
    )
    labels = [(k, int(k in toxic)) for k in all_texts]
    frame(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    frame(spark, [(1, question)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    def run_stages(input_df):
        results = [input_df]
        for _, stage in corpus_pipeline.STAGES:
            results.append(materialize(stage(spark, results[-1], str(tmp_path))))
        return results

    results, empty_results = run_in_parallel(
        lambda df=df: run_stages(df) for df in (docs, docs.limit(0))
    )
    id_counts = [
        Counter(doc_id for (doc_id,) in to_sorted_tuples(result.select("doc_id")))
        for result in results
    ]
    assert [set(id_counts[stage] - id_counts[stage + 1]) for stage in range(3)] == [
        set(toxic),
        {5, *duplicates},
        set(contaminated),
    ]
    assert (
        all(
            result.columns == docs.columns
            for result in results[:-1] + empty_results[:-1]
        )
        and empty_results[-1].isEmpty()
    )
    assert dict(to_sorted_tuples(results[4].groupBy("source").count())) == {
        "books": 38,
        "web": 15,
        None: 8,
    }
    assert_same_rows(
        results[5],
        brute_force.token_checksums(
            to_sorted_tuples(results[4].select("doc_id", "text")),
            get_tokenizer_path(),
            2,
        ),
    )
