"""Training jobs that compare candidate models, record the runs, and write diagnostics and an export for the best.

``facts`` is scanned many times, so it should be a materialized table.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import partial
from typing import Any

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from tillsight.functions.draws import ROW_KEY
from tillsight.jobs.tracking import next_batch_id, record_runs
from tillsight.ml.boosting import MAX_TREES
from tillsight.ml.candidates import MODEL_NAMES, build_candidate_models
from tillsight.ml.design import MIN_FREQUENCY
from tillsight.ml.export import save_export, verify_export
from tillsight.ml.validation import (
    Scores,
    summarize_fold_scores,
    select_best_by_r2,
    fit_candidates,
    fold_scores,
    holdout_scores,
    training_folds,
)
from tillsight.operators import residuals
from tillsight.operators.runs import FINISHED
from tillsight.operators.sampling import (
    N_FOLDS,
    SEED,
    TEST_YEAR,
    split_by_year,
    with_folds,
    with_row_key,
)
from tillsight.operators.selection import (
    check_no_leakage,
    sample_input,
    select_features,
)
from tillsight.runtime import run_in_parallel, create_local_df, scratch_tables
from tillsight.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    HOLDOUT_METRICS,
    NUMERIC_FEATURES,
    RUN_METRICS,
    RUN_RECORD_SCHEMA,
    TARGET,
)
from tillsight.sources.delimited import write_csv
from tillsight.sources.reports import read_report, section, write_report

log = logging.getLogger(__name__)

# Fact columns read when training with the default settings.
FIT_INPUTS = (ROW_KEY, *FEATURES, TARGET)


@dataclass(frozen=True)
class TrainingSettings:
    """Training configuration. Features that leak the target are rejected on construction, before any job runs."""

    models: tuple[str, ...] = MODEL_NAMES
    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES
    min_frequency: float = MIN_FREQUENCY
    test_year: int = TEST_YEAR
    folds: int = N_FOLDS
    seed: int = SEED
    max_trees: int = MAX_TREES
    patience: int | None = None

    def __post_init__(self) -> None:
        check_no_leakage(self.features)
        if not self.models or not set(self.models) <= set(MODEL_NAMES):
            raise ValueError(f"models must be chosen from {', '.join(MODEL_NAMES)}")

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)

    def candidates(self) -> dict[str, Estimator]:
        """Return unfitted estimators for the configured models, keyed by name."""
        feature_args = (self.numeric, self.categorical, self.min_frequency)
        estimators = build_candidate_models(
            *feature_args, self.seed, self.max_trees, self.patience
        )
        return {name: estimators[name] for name in self.models}

    def split(
        self, facts: DataFrame, keep: Sequence[str] = ()
    ) -> tuple[DataFrame, DataFrame]:
        """Return training and holdout sets with the ``keep`` columns, ``row_key``, the features and ``actual``."""
        passthrough_columns = [
            name for name in (*keep, ROW_KEY, "year") if name not in self.features
        ]
        return split_by_year(
            select_features(with_row_key(facts), self.features, passthrough_columns),
            self.test_year,
        )

    def folded_split(self, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Like :meth:`split`, but also add the cross-validation ``fold`` column."""
        return self.split(with_folds(facts, self.folds, self.seed), ["fold"])


DEFAULT_SETTINGS = TrainingSettings()


def export_candidate(
    facts: DataFrame,
    name: str,
    export_path: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    **extra_metadata: Any,
) -> Transformer:
    """Fit one candidate on the training years, export it with holdout metrics and ``extra_metadata``, and return it."""
    train, holdout = settings.split(facts)
    training_metadata, model = run_in_parallel(
        [
            partial(_build_training_metadata, train, holdout, settings),
            partial(settings.candidates()[name].fit, train),
        ]
    )
    scores = holdout_scores(holdout, {name: model})[name]
    metrics = {name: {metric: scores[metric] for metric in HOLDOUT_METRICS}}
    metadata = {
        "model_name": name,
        **training_metadata,
        "metrics": metrics,
        **extra_metadata,
    }
    save_export(facts.sparkSession, export_path, model, metadata)
    return model


def train_and_select(
    facts: DataFrame,
    folder: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    candidates: Mapping[str, Estimator] | None = None,
    batch_id: int | None = None,
) -> DataFrame:
    """Write ``runs``, ``diagnostics``, ``model`` and ``results.json`` under ``folder``; return the model comparison.

    Candidates are cross-validated on the training years but selected on the out-of-time holdout, because
    generalizing to an unseen year is what matters in production. The best model is exported without refitting.
    Run records are appended under a new ``batch_id``; passing an existing one upserts its records instead.
    """
    spark = facts.sparkSession
    started_at = datetime.now(timezone.utc)
    train, holdout = settings.folded_split(facts)
    training_metadata = _build_training_metadata(train, holdout, settings)
    models, metrics = _evaluate_candidates(
        train, holdout, candidates or settings.candidates(), settings.folds
    )
    best_name = select_best_by_r2(metrics)
    log.info("%s wins with a holdout R2 of %s", best_name, metrics[best_name]["r2"])

    batch_id = next_batch_id(spark, f"{folder}/runs") if batch_id is None else batch_id
    runs_df = _build_run_records(
        spark, batch_id, started_at, training_metadata, metrics
    )
    diagnostics, _ = run_in_parallel(
        [
            partial(
                _write_diagnostics,
                models[best_name].transform(holdout),
                f"{folder}/diagnostics",
                settings.seed,
            ),
            partial(record_runs, runs_df, f"{folder}/runs"),
        ]
    )
    results = {
        "model_name": best_name,
        **training_metadata,
        "metrics": metrics,
        "residual_diagnostics": diagnostics,
    }
    save_export(spark, f"{folder}/model", models[best_name], results)
    verify_export(f"{folder}/model", models[best_name], holdout)
    write_report(spark, f"{folder}/results.json", results)
    return read_comparison(spark, folder)


def read_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Read the training results under ``folder`` as one row per candidate model."""
    results = read_report(spark, f"{folder}/results.json")
    records = [
        {
            **results,
            **metrics,
            "model_name": name,
            "is_best": name == results["model_name"],
        }
        for name, metrics in results["metrics"].items()
    ]
    metrics_ddl = ", ".join(f"{name} double" for name in RUN_METRICS)
    return create_local_df(
        spark,
        records,
        f"model_name string, n_train bigint, n_test bigint, {metrics_ddl}, is_best boolean",
    )


def _build_training_metadata(
    train: DataFrame, holdout: DataFrame, settings: TrainingSettings
) -> dict[str, Any]:
    """Build the metadata shared by all candidate models."""
    sample_df = sample_input(holdout, features=settings.features)
    n_train, n_test, sample_records = run_in_parallel(
        [train.count, holdout.count, partial(section, sample_df)]
    )
    return {
        "target": TARGET,
        "feature_cols": settings.features,
        "input_schema": sample_df.schema.jsonValue(),
        "test_year": settings.test_year,
        "random_seed": settings.seed,
        "cv_folds": settings.folds,
        "n_train": n_train,
        "n_test": n_test,
        "sample_input": sample_records[0] if sample_records else None,
    }


def _evaluate_candidates(
    train: DataFrame,
    holdout: DataFrame,
    candidates: Mapping[str, Estimator],
    n_folds: int,
) -> tuple[dict[str, Transformer], dict[str, Scores]]:
    """Return each candidate fitted on the full training set, and its holdout and cross-validation metrics."""
    fitted_models = fit_candidates(
        train, candidates, [None, *training_folds(n_folds).values()]
    )
    models = {name: fitted_models[name, None] for name in candidates}
    holdout_results, cv_results = run_in_parallel(
        [
            partial(holdout_scores, holdout, models),
            partial(fold_scores, train, fitted_models, candidates, n_folds),
        ]
    )
    metrics = {
        name: {metric: holdout_results[name][metric] for metric in HOLDOUT_METRICS}
        for name in candidates
    }
    for name, scores in cv_results.items():
        for stat, summary in summarize_fold_scores(scores).items():
            metrics[name] |= {
                f"cv_{metric}_{stat}": value for metric, value in summary.items()
            }
    return models, metrics


def _build_run_records(
    spark: SparkSession,
    batch_id: int,
    started_at: datetime,
    metadata: Mapping,
    metrics: Mapping[str, Scores],
) -> DataFrame:
    """Build one run record per candidate. Start times are a microsecond apart so ties rank in candidate order."""
    common_fields = {
        **metadata,
        "batch_id": batch_id,
        "status": FINISHED,
        "random_state": metadata["random_seed"],
    }
    records = [
        {
            **common_fields,
            **scores,
            "model_name": name,
            "started_at": started_at + timedelta(microseconds=index),
        }
        for index, (name, scores) in enumerate(metrics.items())
    ]
    run_id = shiftrightunsigned(xxhash64("batch_id", "model_name"), 1)
    return create_local_df(spark, records, RUN_RECORD_SCHEMA).withColumn(
        "run_id", run_id
    )


def _write_diagnostics(
    predictions: DataFrame, folder: str, seed: int
) -> dict[str, Any]:
    """Write residuals-vs-fitted, Q-Q and per-region residual data, and return the overall residual diagnostics."""
    with scratch_tables(predictions.sparkSession) as materialize:
        scored_df = materialize(
            predictions.select(ROW_KEY, "geography", "actual", "predicted")
        )
        table_builders = {
            "residuals_vs_fitted": lambda: residuals.residuals_vs_fitted(
                scored_df, [ROW_KEY], seed=seed
            ).drop(ROW_KEY),
            "qq_points": lambda: residuals.qq_points(scored_df, [ROW_KEY]),
            "by_region": lambda: residuals.residual_by_group(
                scored_df, dimensions=["geography"]
            ).drop("dimension"),
        }

        def write_table(name: str) -> None:
            write_csv(table_builders[name](), f"{folder}/{name}")

        tasks = [
            lambda: section(residuals.residual_diagnostics(scored_df)),
            *[partial(write_table, name) for name in table_builders],
        ]
        return run_in_parallel(tasks)[0][0]
