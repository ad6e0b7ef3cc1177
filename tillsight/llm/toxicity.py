"""A toxicity classifier trained by weak supervision.

Cheap labelling functions (voters) vote on every document: hand-written lexicons and patterns, plus lexicons mined
from any available labels. A generative label model estimates their accuracies and dependencies from the votes on the
whole corpus. Its posteriors are the soft labels used to train a linear classifier.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    desc,
    lit,
    log,
    when,
    xxhash64,
    zeroifnull,
)

from tillsight.llm.kernels.arrays import from_lists, iter_chunks, to_lists
from tillsight.llm.kernels.label_model import (
    N_VOTE_VALUES,
    LabelModel,
    expected_counts,
    fit_logistic,
    sigmoid,
)
from tillsight.llm.kernels.voters import Lexicon, VoterEnsemble, count_terms
from tillsight.llm.near_duplicates import find_near_duplicates
from tillsight.llm.toxicity_cues import HEURISTIC_VOTERS
from tillsight.runtime import (
    Materializer,
    broadcast_if_small,
    release_session_memory,
    scratch_tables,
)
from tillsight.sources import files

TOXICITY_THRESHOLD = 0.7

# A mined term needs a minimum support (number of toxic documents) and a minimum lift over its rate in clean text.
MIN_SUPPORT = 3
LIFT_THRESHOLDS = {"loose": 6, "broad": 12, "firm": 25, "strict": 100}
# Additive smoothing for a term's clean count, so that rare terms are not selected by chance.
SMOOTHING_COUNT = 2

MAX_ROUNDS = 12
MAX_COUNTING_TASKS = 256


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """Training settings. The classifier is fitted to the posteriors of a seeded sample of up to ``max_rows`` documents.

    Term counts use all labelled documents, but toxic near-duplicates (80% overlap of five-word shingles) count once.
    The label model uses all documents.
    """

    voters: VoterEnsemble = HEURISTIC_VOTERS
    max_rows: int = 50_000
    penalty: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """The trained classifier, with each voter's estimated accuracy and its parent in the dependency tree."""

    panel: VoterEnsemble
    weights: list[float]
    voter_report: list[dict]

    def score(self, text: Column) -> Column:
        """Return the probability that the whole text is toxic. Null is scored as an empty string."""
        ensemble = self.panel
        weights = np.array(self.weights)

        def score_batch(texts: pa.Array) -> pa.Array:
            chunks = iter_chunks([pa.record_batch({"text": texts})], "text")
            margins = [
                (ensemble.examine(chunk["text"]).features * weights[:-1]).sum(axis=1)
                for chunk in chunks
            ]
            return pa.array(
                sigmoid(np.concatenate([np.zeros(0), *margins]) + weights[-1])
            )

        return arrow_udf(score_batch, "double")(text)

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_text(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        saved = json.loads(files.read_text(spark, path))
        lexicons = tuple(
            Lexicon(**entry | {"terms": tuple(entry["terms"])})
            for entry in saved["panel"]["lexicons"]
        )
        return cls(
            VoterEnsemble(lexicons, saved["panel"]["patterns"]),
            saved["weights"],
            saved["voter_report"],
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on all documents and optional 0/1 ``labels``, keyed by id, which may cover any subset of them.

    Null labels, labels without an id and conflicting labels are ignored. Null texts are treated as empty, duplicate
    rows each count, and other columns are ignored. With no documents, the model classifies nothing as toxic.
    """
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    with scratch_tables(docs.sparkSession) as materializer:
        if labels is None:
            labelled_df = texts.withColumn("label", lit(None).cast("int"))
        else:
            raw_labels = labels.select(
                col(id_column).alias("id"), col(label_column).cast("int").alias("label")
            )
            unanimous = (
                raw_labels.groupBy("id")
                .agg(avg("label").alias("label"))
                .filter(col("label").isin(0, 1))
            )
            valid_labels = materializer(
                unanimous.withColumn("label", col("label").cast("int"))
            )
            labelled_df = texts.join(broadcast_if_small(valid_labels), "id", "left")

        mined_lexicons = mine_lexicons(labelled_df, materializer)
        ensemble = VoterEnsemble(
            (*settings.voters.lexicons, *mined_lexicons), settings.voters.patterns
        )
        votes_df = materializer(
            _compute_votes_and_features(labelled_df, ensemble, settings.seed)
        )
        label_model = fit_label_model(
            materializer(votes_df.groupBy("votes", "label").count()),
            len(ensemble.names),
        )
        weights = _fit_classifier(
            _collect_sample(votes_df, settings.max_rows),
            ensemble,
            label_model,
            settings.penalty,
        )
    release_session_memory(docs.sparkSession)
    return ToxicityModel(
        ensemble, weights.round(6).tolist(), _summarize_voters(ensemble, label_model)
    )


def _fit_classifier(
    sample: pa.Table, ensemble: VoterEnsemble, label_model: LabelModel, penalty: float
) -> np.ndarray:
    # Add the empty text as a known clean example, which also keeps the fit well defined when there are no documents.
    features = np.zeros((1, ensemble.n_features))
    targets = np.zeros(1)
    if len(sample):
        known_labels = sample["label"].fill_null(-1).to_numpy()
        posteriors = np.where(
            known_labels < 0,
            label_model.posterior(from_lists(sample["votes"])),
            known_labels,
        )
        features = np.vstack([features, from_lists(sample["features"])])
        targets = np.append(targets, posteriors)
    return fit_logistic(features, targets, penalty)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, keeping all columns."""
    return docs.filter(model.score(col(text_column)) < threshold)


def mine_lexicons(labelled_df: DataFrame, materializer: Materializer) -> list[Lexicon]:
    """Mine word and stem lexicons from ``text, label`` rows for each level in :data:`LIFT_THRESHOLDS`.

    A term's association with toxic text must be significant after correcting for the number of terms tested. Every
    such term is kept, so the lexicons grow with the abusive vocabulary. Terms are selected by damped counts, but a
    lexicon's clean rate counts every occurrence, to match the hit counts it is compared with.
    """

    def compute_term_counts(texts: DataFrame) -> DataFrame:
        return texts.mapInArrow(
            count_terms, "term string, uses long, all_uses long, documents long"
        )

    clean_texts, toxic_texts = (
        labelled_df.filter(col("label") == label).select("text") for label in (0, 1)
    )
    is_total = col("term") == ""
    by_term = compute_term_counts(
        _deduplicate_texts(toxic_texts, materializer)
    ).groupBy("term")
    toxic_counts = by_term.agg(
        F.sum("uses").alias("toxic"), F.sum("documents").alias("support")
    )
    frequent = materializer(
        toxic_counts.filter(is_total | (col("support") >= MIN_SUPPORT))
    )
    matched = compute_term_counts(clean_texts).join(
        broadcast_if_small(frequent.select("term")), "term", "left_semi"
    )
    clean_counts = matched.groupBy("term").agg(
        F.sum("uses").alias("clean"), F.sum("all_uses").alias("all_clean")
    )
    counts = materializer(
        frequent.join(clean_counts, "term", "left").fillna(0, ["clean", "all_clean"])
    )
    totals = counts.filter(is_total).first()
    if totals is None or not totals.toxic or not totals.clean:
        return []

    lift = (
        col("toxic") / totals.toxic / ((col("clean") + SMOOTHING_COUNT) / totals.clean)
    )
    pooled_rate = (col("toxic") + col("clean")) / (totals.toxic + totals.clean)
    log_likelihood_ratio = sum(
        zeroifnull(col(c) * log(col(c) / totals[c] / pooled_rate))
        for c in ("toxic", "clean")
    )
    significant = counts.filter(
        ~is_total & (log_likelihood_ratio >= math.log(counts.count()))
    )
    high_lift = significant.withColumn("lift", lift).filter(
        col("lift") >= min(LIFT_THRESHOLDS.values())
    )
    term_rows = high_lift.orderBy(desc("support"), "term").collect()
    lexicons = []
    for level, min_lift in LIFT_THRESHOLDS.items():
        for kind, stem_flags in (
            ("words", {False}),
            ("stems", {True}),
            ("terms", {False, True}),
        ):
            if selected := [
                row
                for row in term_rows
                if row.lift >= min_lift and row.term.endswith("*") in stem_flags
            ]:
                clean_rate = (
                    sum(row.all_clean for row in _drop_redundant_terms(selected))
                    + SMOOTHING_COUNT
                ) / totals.clean
                terms = tuple(row.term for row in selected)
                lexicons.append(
                    Lexicon(f"{level}_{kind}", terms, clean_rate, complete=True)
                )
    return lexicons


def _deduplicate_texts(texts: DataFrame, materializer: Materializer) -> DataFrame:
    """Keep one text per near-duplicate cluster. Otherwise every word of a widely copied text would look abusive."""
    distinct_df = materializer(texts.distinct().withColumn("id", xxhash64("text")))
    duplicate_ids = (
        find_near_duplicates(distinct_df, id_column="id")
        .filter(~col("kept"))
        .select("id")
    )
    return distinct_df.join(
        broadcast_if_small(duplicate_ids), "id", "left_anti"
    ).select("text")


def _drop_redundant_terms(rows: list) -> list:
    """Drop rows whose term is covered by a shorter stem in ``rows``, to avoid double-counting occurrences."""
    terms = {row.term for row in rows}

    def is_covered(term: str) -> bool:
        return any(
            f"{term[:length]}*" in terms
            for length in range(len(term) + 1)
            if f"{term[:length]}*" != term
        )

    return [row for row in rows if not is_covered(row.term)]


def fit_label_model(vote_counts: DataFrame, n_voters: int) -> LabelModel:
    """Fit the label model by expectation-maximization on ``votes, label, count`` rows. The label may be null.

    If any documents are labelled, the total weight of the unlabelled ones is capped at theirs. Otherwise the latent
    label could drift towards another property that the voters share, such as language.
    """
    is_labelled = col("label").isNotNull()
    n_labelled, n_unlabelled = vote_counts.agg(
        *[
            zeroifnull(F.sum(when(condition, col("count"))))
            for condition in (is_labelled, ~is_labelled)
        ]
    ).first()
    weight = min(1.0, n_labelled / n_unlabelled) if n_labelled and n_unlabelled else 1.0
    shape = (2, n_voters, N_VOTE_VALUES, n_voters, N_VOTE_VALUES)
    model = None
    for _ in range(MAX_ROUNDS):
        e_step = partial(expected_counts, model=model, unlabelled_weight=weight)
        partial_counts = (
            vote_counts.coalesce(MAX_COUNTING_TASKS)
            .mapInArrow(e_step, "counts binary")
            .collect()
        )
        counts = sum(
            (np.frombuffer(row.counts).reshape(shape) for row in partial_counts),
            np.zeros(shape),
        )
        # Round so that floating-point summation order cannot break ties between equally good dependency trees.
        previous = model
        model = LabelModel.from_counts(counts.round(4), model and model.parents)
        if previous and np.abs(model.joint - previous.joint).max() < 1e-3:
            break
    return model


def _compute_votes_and_features(
    labelled_df: DataFrame, ensemble: VoterEnsemble, seed: int
) -> DataFrame:
    def apply_voters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            votes, features = map(to_lists, ensemble.examine(chunk["text"]))
            yield chunk.select(["draw", "label"]).append_column(
                "votes", votes
            ).append_column("features", features)

    hashed_df = labelled_df.select(
        "text", "label", xxhash64(lit(seed), "id", "text").alias("draw")
    )
    return hashed_df.mapInArrow(
        apply_voters,
        "draw long, label int, votes array<tinyint>, features array<float>",
    )


def _collect_sample(votes_df: DataFrame, max_rows: int) -> pa.Table:
    """Collect the rows with the smallest ``draw`` hashes. Pre-filtering stops every task returning ``max_rows``."""
    fraction = 1.1 * max_rows / max(votes_df.count(), 1)
    candidates = votes_df.filter(col("draw") / 2.0**64 + 0.5 <= fraction)
    return candidates.orderBy("draw").limit(max_rows).toArrow()


def _summarize_voters(ensemble: VoterEnsemble, model: LabelModel) -> list[dict]:
    accuracies = model.accuracies()
    correlations = model.correlations()
    return [
        {
            "voter": name,
            "accuracy": round(float(accuracies[voter]), 4),
            "echoes": ensemble.names[parent] if parent != voter else None,
            "correlation": (
                round(float(correlations[voter, parent]), 4)
                if parent != voter
                else None
            ),
        }
        for voter, (name, parent) in enumerate(
            zip(ensemble.names, model.parents, strict=True)
        )
    ]
