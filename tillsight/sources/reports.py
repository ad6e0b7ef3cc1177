"""Read and write reports as single nested JSON files."""

import json
import math
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsight.runtime import collect_bounded
from tillsight.sources import files

MAX_SECTION_ROWS = 100_000


def section(rows: DataFrame) -> list[dict[str, Any]]:
    """Collect an aggregated DataFrame as a list of dicts for a report section."""
    return [
        row.asDict(recursive=True)
        for row in collect_bounded(rows, MAX_SECTION_ROWS, "rows in a report section")
    ]


def write_report(spark: SparkSession, path: str, report: Mapping[str, Any]) -> None:
    """Write or overwrite a report. JSON does not support NaN or infinity, so these are serialized as strings."""
    files.write_text(
        spark,
        path,
        json.dumps(
            _quote_non_finite(report), indent=2, ensure_ascii=False, default=str
        ),
    )


def read_report(spark: SparkSession, path: str) -> dict[str, Any]:
    return json.loads(files.read_text(spark, path))


def read_report_df(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the report fields listed in ``schema`` as a single-row DataFrame."""
    return spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")


def _quote_non_finite(value: Any) -> Any:
    if isinstance(value, Mapping):
        return {key: _quote_non_finite(item) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return [_quote_non_finite(item) for item in value]
    if isinstance(value, float) and not math.isfinite(value):
        return json.dumps(value)
    return value
