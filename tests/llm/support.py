from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillsight.runtime import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string"
DOCUMENT_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"

# Temporary column names that the operators use internally.
INTERNAL_COLUMN_NAMES = """id row identity copy bucket count draw rank label doc version term position address token part
    original digest score""".split()


def frame(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_local_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*INTERNAL_COLUMN_NAMES, "odd.name", *extra_columns], lit("mine"))
    )


def preserves_conflicting_columns(rows: list[dict]) -> bool:
    return all(
        row[name] == "mine"
        for row in rows
        for name in [*INTERNAL_COLUMN_NAMES, "odd.name"]
    )
