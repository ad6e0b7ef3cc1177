"""Streaming jobs that score incoming requests and monitor the prediction errors of deployed models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from tillsight.jobs.scoring import SCORED_SCHEMA
from tillsight.ml.export import load_export
from tillsight.ml.scoring import score_requests
from tillsight.operators.requests import (
    rejected_requests,
    valid_requests,
    validate_requests,
)
from tillsight.operators.residuals import (
    error_metric_aggregates,
    filter_valid_predictions,
)
from tillsight.schema import PREDICTION_SCHEMA, REQUEST_SCHEMA, build_schema
from tillsight.streaming.micro_batches import (
    BatchLog,
    Trigger,
    make_fan_out_writer,
    deduplicate_stream,
    start,
    read_parquet_stream,
)

SCORED_LOG = BatchLog("scored", SCORED_SCHEMA)
REJECTED_LOG = BatchLog(
    "rejected", StructType([*REQUEST_SCHEMA, *build_schema(errors=StringType())])
)

_MONITOR_KEYS = ["model_name", "geography", "week_ending"]
_MONITOR_METRICS_SCHEMA = build_schema(
    n_rows=LongType(), resid_mean=DoubleType(), rmse=DoubleType(), mae=DoubleType()
)
_WEEKLY_ERRORS_LOG = BatchLog(
    "weekly_errors",
    StructType(
        [*[PREDICTION_SCHEMA[name] for name in _MONITOR_KEYS], *_MONITOR_METRICS_SCHEMA]
    ),
)


def start_scoring(
    spark: SparkSession,
    export_path: str,
    landing: str,
    folder: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Process each request once into :data:`SCORED_LOG` or :data:`REJECTED_LOG`. The model is loaded once at startup."""
    model_export = load_export(spark, export_path)
    requests_df = deduplicate_stream(
        read_parquet_stream(spark, landing, REQUEST_SCHEMA), "request_id"
    )
    results_df = score_requests(validate_requests(requests_df), model_export)
    return start(
        results_df,
        folder,
        make_fan_out_writer(
            folder, {SCORED_LOG: valid_requests, REJECTED_LOG: rejected_requests}
        ),
        trigger,
    )


def read_scoring_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read every request processed by :func:`start_scoring`, with its validation errors or its prediction."""
    scored_df = SCORED_LOG.read(spark, folder).withColumn("errors", lit(""))
    return (
        REJECTED_LOG.read(spark, folder)
        .drop("body")
        .unionByName(scored_df, allowMissingColumns=True)
    )


def start_error_monitor(
    spark: SparkSession, landing: str, folder: str, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain error metrics per model, region and week. Late rows still update their week."""
    metric_exprs = error_metric_aggregates()
    metrics_df = (
        filter_valid_predictions(read_parquet_stream(spark, landing, PREDICTION_SCHEMA))
        .filter(col("geography").isNotNull())
        .groupBy(*_MONITOR_KEYS)
        .agg(
            *[metric_exprs[name].alias(name) for name in _MONITOR_METRICS_SCHEMA.names]
        )
    )
    return start(
        metrics_df,
        folder,
        lambda batch_df, batch_id: _WEEKLY_ERRORS_LOG.append(
            folder, batch_df, batch_id
        ),
        trigger,
        "update",
    )


def read_weekly_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest metrics written by :func:`start_error_monitor`."""
    return _WEEKLY_ERRORS_LOG.read_latest(spark, folder, _MONITOR_KEYS)
