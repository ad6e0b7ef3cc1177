"""Batch validation and scoring of stored prediction requests."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from tillsight.ml.export import load_export
from tillsight.ml.scoring import score_requests
from tillsight.operators import requests as rules
from tillsight.runtime import cached, run_in_parallel
from tillsight.schema import build_schema
from tillsight.sources.tables import read_stored_table

SCORED_SCHEMA = build_schema(
    request_id=LongType(),
    received_at=TimestampType(),
    predicted_unit_sales=DoubleType(),
    model_name=StringType(),
    note=StringType(),
)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, mode="overwrite")
    return read_stored_table(rows.sparkSession, path, rows.schema)


def _write_validation_results(
    validated_df: DataFrame, accepted_df: DataFrame, folder: str, accepted_name: str
) -> list[DataFrame]:
    """Write the accepted and rejected requests and read both back. Caching avoids parsing each body twice."""
    with cached(validated_df):
        outputs = {
            accepted_name: accepted_df,
            "rejected": rules.rejected_requests(validated_df),
        }
        return run_in_parallel(
            partial(_write_and_read_back, df, f"{folder}/{name}")
            for name, df in outputs.items()
        )


def validate_batch(
    requests: DataFrame,
    folder: str,
    validation_rules: rules.Rules = rules.REQUEST_RULES,
) -> DataFrame:
    """Write ``valid`` and ``rejected`` requests under ``folder`` and return each request's validation result."""
    validated_df = rules.validate_requests(
        rules.deduplicate_requests(requests), validation_rules
    )
    valid_df, rejected_df = _write_validation_results(
        validated_df, rules.valid_requests(validated_df), folder, "valid"
    )
    results_df = valid_df.select("request_id", lit("").alias("errors")).union(
        rejected_df.select("request_id", "errors")
    )
    return results_df.select(
        "request_id", (col("errors") == "").alias("is_valid"), "errors"
    )


def score_batch(
    requests: DataFrame,
    export_path: str,
    folder: str,
    validation_rules: rules.Rules = rules.REQUEST_RULES,
) -> DataFrame:
    """Write ``scored`` and ``rejected`` requests under ``folder`` and return the scored requests.

    Supports any exported model. If the model cannot be loaded, the job fails before writing any output.
    """
    export = load_export(requests.sparkSession, export_path)
    validated_df = score_requests(
        rules.validate_requests(rules.deduplicate_requests(requests), validation_rules),
        export,
    )
    scored_df, _ = _write_validation_results(
        validated_df,
        rules.valid_requests(validated_df).select(*SCORED_SCHEMA.names),
        folder,
        "scored",
    )
    return scored_df
