"""Champion/challenger retraining: fit on new data and promote only if the challenger wins on a shared holdout.

The model registry is a directory. ``versions/<n>`` holds each version's export, and ``deployments/<k>`` holds the
version number of the k-th deployment. Both are immutable and published by atomic rename, so an interrupted job
always leaves a loadable model.
"""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillsight.functions.draws import ROW_KEY
from tillsight.jobs.ingest import merge_restatements
from tillsight.jobs.training import TrainingSettings, export_candidate
from tillsight.ml.export import ExportError, load_export, save_export
from tillsight.ml.validation import select_best_by_r2, holdout_scores
from tillsight.runtime import create_local_df
from tillsight.sources import files

SPLIT_YEAR = 2023

_SCHEMA = (
    "version int, n_train bigint, n_test bigint, r2 double, rmse double, mae double"
)


def get_version_path(registry_path: str, version: int) -> str:
    return f"{registry_path}/versions/{version}"


def get_deployed_version(spark: SparkSession, registry_path: str) -> int:
    deployment_id = files.get_max_numeric_entry(spark, f"{registry_path}/deployments")
    if not deployment_id:
        raise ExportError(f"no model is deployed in {registry_path}")
    return int(files.read_text(spark, f"{registry_path}/deployments/{deployment_id}"))


def init_registry(spark: SparkSession, export_path: str, registry_path: str) -> None:
    """Deploy an export as version 1, unless the registry already has a deployed model."""
    if not files.get_max_numeric_entry(spark, f"{registry_path}/deployments"):
        export = load_export(spark, export_path)
        save_export(
            spark, get_version_path(registry_path, 1), export.model, export.metadata
        )
        _deploy(spark, registry_path, 1)


def retrain_and_promote(
    updates_df: DataFrame,
    table_path: str,
    registry_path: str,
    model_name: str = "ridge",
    settings: TrainingSettings = TrainingSettings(test_year=SPLIT_YEAR),
) -> DataFrame:
    """Merge the updates, train a challenger on the years before ``settings.test_year`` and evaluate it on the rest.

    Returns the champion's and challenger's scores, both computed from their reloaded exports. The challenger is
    deployed only if its R2 is higher. Rerunning with the same training rows and settings creates no new version.
    """
    spark = updates_df.sparkSession
    deployed_version = get_deployed_version(updates_df.sparkSession, registry_path)
    facts = merge_restatements(updates_df, table_path)
    train, test = settings.split(facts)
    n_rows, checksum = train.agg(
        count("*"), F.sum(col(ROW_KEY).cast("decimal(38)"))
    ).first()
    idempotency_key = json.dumps([model_name, asdict(settings), n_rows, str(checksum)])

    latest_version = files.get_max_numeric_entry(spark, f"{registry_path}/versions")
    if (
        load_export(
            spark, get_version_path(registry_path, latest_version)
        ).metadata.get("origin")
        != idempotency_key
    ):
        latest_version += 1
        export_candidate(
            facts,
            model_name,
            get_version_path(registry_path, latest_version),
            settings,
            origin=idempotency_key,
            challenges=deployed_version,
        )

    challenger = load_export(spark, get_version_path(registry_path, latest_version))
    champion_version = challenger.metadata["challenges"]
    exports = {
        champion_version: load_export(
            spark, get_version_path(registry_path, champion_version)
        ),
        latest_version: challenger,
    }
    scores = holdout_scores(
        test, {version: export.model for version, export in exports.items()}
    )
    if (best_version := select_best_by_r2(scores)) != deployed_version:
        _deploy(spark, registry_path, best_version)
    records = [
        {
            **exports[version].metadata,
            **metrics,
            "version": version,
            "n_test": metrics["n_rows"],
        }
        for version, metrics in scores.items()
    ]
    return create_local_df(spark, records, _SCHEMA).withColumn(
        "is_deployed", col("version") == best_version
    )


def _deploy(spark: SparkSession, registry_path: str, version: int) -> None:
    deployment_id = (
        files.get_max_numeric_entry(spark, f"{registry_path}/deployments") + 1
    )
    files.write_text_atomic(
        spark, f"{registry_path}/deployments/{deployment_id}", str(version)
    )
