"""Model serving plans: request validation, batch scoring, what-if scenarios and monitoring of new data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillsight.functions import numeric
from tillsight.jobs import promotion
from tillsight.jobs import scoring as scoring_jobs
from tillsight.jobs.training import DEFAULT_SETTINGS, FIT_INPUTS
from tillsight.ml import encoding, scoring
from tillsight.ml.candidates import build_candidate_models
from tillsight.ml.export import load_export
from tillsight.operators import comparables, drift
from tillsight.operators.marts import filter_known_region
from tillsight.operators.sampling import split_by_year
from tillsight.plans import inputs
from tillsight.runtime import run_in_parallel, get_unique_work_dir
from tillsight.schema import CATEGORICAL_FEATURES, FEATURES, SHELF_DISTRIBUTION, TARGET


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each prediction request as valid or rejected and list the fields that failed validation."""
    return scoring_jobs.validate_batch(
        inputs.table(spark, data_dir, "score_requests"),
        get_unique_work_dir(spark, "requests"),
    )


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid request with the exported ridge regression model."""
    requests_df = inputs.table(spark, data_dir, "score_requests")
    export_path = inputs.exported_model(spark, data_dir)
    return scoring_jobs.score_batch(
        requests_df, export_path, get_unique_work_dir(spark, "scores")
    ).drop("received_at")


def clamp_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finite stored prediction as served to callers: clamped to be non-negative, with a status note."""
    predicted = col("predicted")
    finite_df = inputs.table(spark, data_dir, "past_predictions").filter(
        numeric.is_finite(predicted)
    )
    return finite_df.select("prediction_id", "model_name", "predicted").withColumns(
        numeric.clamp_prediction(predicted)
    )


def comparable_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid request, compute median recent sales for the same brand and region at similar ACV distribution."""
    facts_df = inputs.facts(
        spark, data_dir, "year", *CATEGORICAL_FEATURES, SHELF_DISTRIBUTION, TARGET
    )
    return comparables.comparable_median(
        inputs.load_valid_requests(spark, data_dir), facts_df
    )


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requested brands and regions, flagging those that are pooled as rare or unseen in training."""
    train_df, _ = split_by_year(
        inputs.facts(spark, data_dir, "year", *CATEGORICAL_FEATURES)
    )
    return encoding.unseen_levels(inputs.load_valid_requests(spark, data_dir), train_df)


def what_if_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score price change and wider distribution scenarios with the polynomial model, per region and brand."""
    train_df, holdout_df = DEFAULT_SETTINGS.split(
        inputs.materialize_facts(spark, data_dir, *FIT_INPUTS)
    )
    return scoring.score_scenarios(
        filter_known_region(holdout_df),
        build_candidate_models()["polynomial"].fit(train_df),
    )


def revalidate_new_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the exported ridge regression model on each week received after the yearly files."""
    export = load_export(spark, inputs.exported_model(spark, data_dir))
    history_df = inputs.load_facts_with_duplicates(spark, data_dir)
    feed_df = inputs.table(spark, data_dir, "pos_feed")
    return scoring.revalidate(export.model, history_df, feed_df)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift in the holdout set, new weeks and requests relative to the training set."""
    facts_df = inputs.materialize_facts(spark, data_dir, "week_ending", *FEATURES)
    train_df, holdout_df = split_by_year(facts_df)
    populations = {
        "holdout": holdout_df,
        "new_weeks": scoring.new_weeks(
            facts_df, inputs.table(spark, data_dir, "pos_feed")
        ),
        "requests": inputs.load_valid_requests(spark, data_dir),
    }
    return drift.feature_drift(train_df, populations)


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, retrain the ridge model, and promote it only if it outperforms the exported one on 2023 data."""
    registry_path = get_unique_work_dir(spark, "registry")
    table_path, export_path = run_in_parallel(
        partial(build_fn, spark, data_dir)
        for build_fn in (inputs.built_table, inputs.exported_model)
    )
    promotion.init_registry(spark, export_path, registry_path)
    return promotion.retrain_and_promote(
        inputs.table(spark, data_dir, "pos_feed"), table_path, registry_path
    )
