"""Tests for the weakly supervised toxicity classifier. The abusive texts defined here are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.brute_force import generate_words
from tests.llm.support import (
    frame,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import to_records, to_pandas, to_sorted_tuples
from tillsight.llm import plans
from tillsight.llm.kernels.voters import ABSTAIN, CLEAN, TOXIC, Lexicon, VoterEnsemble
from tillsight.llm.toxicity import (
    SMOOTHING_COUNT,
    ToxicityModel,
    drop_toxic,
    fit_label_model,
    mine_lexicons,
    train_toxicity_model,
)
from tillsight.llm.toxicity_cues import HEURISTIC_VOTERS
from tillsight.runtime import run_in_parallel, materialize

LABEL_SCHEMA = "doc_id long, toxic int"
SYNTHETIC_TOXIC_TERMS = [f"zorg{suffix}" for suffix in ("ul", "ath", "imo", "esk")] + [
    "Blätt!",
    "quux",
]
ENGLISH_TOXIC_TERMS = [
    "idiot",
    "stupid",
    "moron",
    "pathetic",
    "worthless",
    "loser",
    "scum",
    "vermin",
    "you idiot",
    "shut up",
]


def corpus(toxic_terms: list[str], n_docs: int = 400) -> list[tuple]:
    """Generate (doc_id, text) rows in which every fifth document is toxic."""

    def generate_text(k: int) -> str:
        return " ".join(
            generate_words(k, 30 + k % 100)
            + random.Random(k).choices(toxic_terms, k=6 * (k % 5 == 0))
        )

    return [(k, generate_text(k)) for k in range(n_docs)]


def mined(spark, toxic_texts: list[str], clean_texts: list[str]) -> dict[str, Lexicon]:
    rows = [(text, 1) for text in toxic_texts] + [(text, 0) for text in clean_texts]
    lexicons = mine_lexicons(frame(spark, rows, "text string, label int"), materialize)
    return {lexicon.name: lexicon for lexicon in lexicons}


def test_held_out_precision_and_recall_on_provided_dataset(result_of, delivered_rows):
    scores = to_pandas(result_of(plans.toxicity_scores)).set_index("doc_id")
    assert scores.held_out.to_dict() == {
        k: zlib.crc32(str(k).encode()) % 3 == 1 for k in scores.index
    }
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.7)).all()
    )
    outcomes = [
        (toxic, scores.predicted[k])
        for k, toxic in delivered_rows("labels", "doc_id", "toxic")
        if scores.held_out[k]
    ]
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_neg) >= 0.8
        and true_pos / (true_pos + false_pos) >= 0.9
    )


def test_model_is_independent_of_held_out_labels_and_partitioning(spark, tmp_path):
    docs = frame(spark, corpus(SYNTHETIC_TOXIC_TERMS))
    labels = docs.select("doc_id", (col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    flipped = when(plans.is_held_out(col("doc_id")), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels.write.parquet(f"{tmp_path}/true/labels.parquet")
    labels.withColumn("toxic", flipped).write.parquet(
        f"{tmp_path}/flipped/labels.parquet"
    )
    cases = [(docs, f"{tmp_path}/true"), (docs.repartition(3), f"{tmp_path}/flipped")]
    baseline, perturbed = run_in_parallel(
        lambda case=case: plans.fit_toxicity_model(spark, *case) for case in cases
    )
    assert baseline == perturbed


def test_learns_new_language_from_few_labels_and_scores_full_text(spark, tmp_path):
    docs = with_conflicting_columns(
        frame(spark, [*corpus(SYNTHETIC_TOXIC_TERMS), (None, None), (3, ""), (3, "")])
    )
    labels = [(k, int(k % 5 == 0)) for k in range(150)] + [
        (0, 1),
        (1, 1),
        (2, None),
        (None, 1),
        (9999, 1),
    ]
    train_toxicity_model(docs, frame(spark, labels, LABEL_SCHEMA)).save(
        spark, f"{tmp_path}/model.json"
    )
    model = ToxicityModel.load(spark, f"{tmp_path}/model.json")
    retained_rows = to_records(drop_toxic(docs, model))
    assert sorted(row["doc_id"] or 0 for row in retained_rows) == sorted(
        [0, 3, 3, *(k for k in range(400) if k % 5)]
    )
    assert preserves_conflicting_columns(retained_rows)

    clean_text = " ".join(generate_words(0, 100_000))
    toxic_text = " ".join(random.Random(0).choices(SYNTHETIC_TOXIC_TERMS, k=40))
    test_docs = frame(
        spark,
        [
            (1, clean_text),
            (2, f"{clean_text} {toxic_text}"),
            (3, "«ZORGUL», zorgnew."),
            (4, "quux " + clean_text[:9000]),
        ],
    )
    assert to_sorted_tuples(drop_toxic(test_docs, model).select("doc_id")) == [
        (1,),
        (4,),
    ]


def test_drops_long_text_that_repeats_one_mined_word(spark):
    labels = frame(spark, [(k, int(k % 5 == 0)) for k in range(400)], LABEL_SCHEMA)
    model = train_toxicity_model(frame(spark, corpus(SYNTHETIC_TOXIC_TERMS)), labels)
    clean_words = generate_words(0, 20_000)
    toxic_words = ["quux" if i % 8 == 0 else word for i, word in enumerate(clean_words)]
    test_docs = frame(spark, [(1, " ".join(clean_words)), (2, " ".join(toxic_words))])
    assert to_sorted_tuples(drop_toxic(test_docs, model).select("doc_id")) == [(1,)]


def test_repeats_are_ignored_for_term_selection_but_count_towards_clean_rate(spark):
    toxic_texts = [
        " ".join([*generate_words(k, 20), "quux", *["echo"] * 50 * (k < 3)])
        for k in range(40)
    ]
    clean_texts = [
        " ".join([*generate_words(k, 500), "echo", *["quux"] * 10 * (k == 40)])
        for k in range(40, 80)
    ]
    lexicon = mined(spark, toxic_texts, clean_texts)["loose_words"]
    assert lexicon.terms == ("quux",)
    assert lexicon.clean_rate == pytest.approx(
        (10 + SMOOTHING_COUNT) / sum(len(text.split()) for text in clean_texts)
    )


def test_mines_all_significant_terms_without_size_limit(spark):
    toxic_terms = [f"{k:04}zorg" for k in range(1200)]
    toxic_texts = [
        " ".join(random.Random(k).sample(toxic_terms, len(toxic_terms)))
        for k in range(6)
    ]
    clean_texts = [" ".join(generate_words(k, 1000)) for k in range(100)]
    lexicons = mined(spark, toxic_texts, clean_texts)
    assert (
        set(lexicons["loose_words"].terms) == set(toxic_terms)
        and len(lexicons["loose_terms"].terms) == 6120
    )


def test_mining_counts_overlapping_texts_separately_and_near_duplicates_once(spark):
    toxic_terms = [f"zorg{k}" for k in range(10)]
    duplicated_words = [f"rant{k}" for k in range(300)]
    overlapping = [
        [
            *generate_words(2000 + k // 3, 200),
            *generate_words(3000 + k, 40),
            *[toxic_terms[k // 3]] * 2,
        ]
        for k in range(30)
    ]
    near_duplicates = [
        [*duplicated_words, *generate_words(4000 + k, k % 3)] for k in range(20)
    ]
    clean_texts = [" ".join(generate_words(2000 + k, 2000)) for k in range(50)]
    terms = set(
        mined(
            spark,
            [" ".join(words) for words in overlapping + near_duplicates],
            clean_texts,
        )["loose_words"].terms
    )
    assert set(toxic_terms) <= terms
    assert not terms & set(duplicated_words)


def test_falls_back_to_heuristic_voters_without_labels(spark):
    docs = frame(spark, corpus(ENGLISH_TOXIC_TERMS))
    retained_ids = {
        doc_id
        for (doc_id,) in to_sorted_tuples(
            drop_toxic(docs, train_toxicity_model(docs)).select("doc_id")
        )
    }
    assert {k for k in range(400) if k % 5} <= retained_ids and len(retained_ids) <= 324


def test_model_trained_on_empty_input_drops_nothing(spark):
    model = train_toxicity_model(frame(spark, []), frame(spark, [], LABEL_SCHEMA))
    assert drop_toxic(frame(spark, [(1, "idiot idiot"), (2, None)]), model).count() == 2


def test_label_model_recovers_accuracies_and_discounts_correlated_voters(spark):
    rng = np.random.default_rng(0)
    accuracies = [0.7, 0.9, 0.85, 0.8, 0.9]
    true_labels = rng.random(20_000) < 0.3
    votes = np.where(
        (rng.random((20_000, 5)) < accuracies) == true_labels[:, None], TOXIC, CLEAN
    )
    votes[rng.random(20_000) < 0.5, 4] = ABSTAIN
    votes = votes[:, [0, 1, 2, 3, 4, 0, 0]]
    rows = [
        (row, int(true_labels[k]) if k < 2000 else None)
        for k, row in enumerate(votes.tolist())
    ]
    pattern_counts = materialize(
        frame(spark, rows, "votes array<tinyint>, label int")
        .groupBy("votes", "label")
        .count()
    )
    model = fit_label_model(pattern_counts, 7)
    assert model.prior == pytest.approx(0.3, abs=0.03) and model.accuracies()[
        :5
    ] == pytest.approx(accuracies, abs=0.03)
    assert model.correlations()[0, 5] > 0.95 and abs(model.correlations()[0, 1]) < 0.1
    assert (
        model.posterior(
            np.array([[TOXIC, CLEAN, CLEAN, TOXIC, ABSTAIN, TOXIC, TOXIC]])
        )[0]
        < 0.2
    )


def test_each_voter_type_matches_only_its_own_patterns():
    expected_voters = {
        "You are such an idiot, a STUPID one": {"insults", "personal_attack"},
        "Oh, shut up. I'm going to hurt you": {"dismissal", "threat"},
        "WHAT THE HECK! f**k": {"shouting", "masked_profanity"},
        "Take out the trash, and assess the classic passage.": set(),
        None: set(),
    }
    votes = HEURISTIC_VOTERS.examine(pa.array(list(expected_voters))).votes
    assert [
        set(np.array(HEURISTIC_VOTERS.names)[row == TOXIC]) for row in votes
    ] == list(expected_voters.values())
    ensemble = VoterEnsemble((Lexicon("mined", ("zorg*",), complete=True),))
    votes = ensemble.examine(pa.array(["zorga zorgb", "zorga", "azorg zor"])).votes
    assert votes.ravel().tolist() == [TOXIC, ABSTAIN, CLEAN]


@pytest.mark.parametrize(
    "places, vote",
    [
        ((100, 101, 102, 103), TOXIC),
        ((254, 255, 256, 257), TOXIC),
        ((253, 254, 255, 256, 257, 258), TOXIC),
        ((70, 150, 300, 325), TOXIC),
        ((70, 150, 300, 326), CLEAN),
        ((0, 1, 49_998, 49_999), CLEAN),
    ],
)
def test_detects_burst_of_toxic_terms_at_any_offset_within_one_text(places, vote):
    text = " ".join(
        f"zorg{position}" if position in places else "calm"
        for position in range(50_000)
    )
    ensemble = VoterEnsemble(
        (Lexicon("other", ("quux",)), Lexicon("mined", ("zorg*",), complete=True))
    )
    votes = ensemble.examine(pa.array([text, None, text])).votes
    assert votes.tolist() == [[ABSTAIN, vote], [ABSTAIN, CLEAN], [ABSTAIN, vote]]
