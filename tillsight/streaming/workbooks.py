"""Streaming ingestion of workbooks from a landing directory."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructType

from tillsight.operators.cleaning import clean_rows, get_quarantined_rows
from tillsight.schema import SHEET_SCHEMA, WORKBOOK_FACT_SCHEMA, build_schema
from tillsight.sources.workbooks import (
    DATA_SHEET,
    DecodedWorkbooks,
    SheetName,
    decode_workbooks,
    stream_workbooks,
)
from tillsight.streaming.micro_batches import (
    FILES_PER_BATCH,
    BatchLog,
    Trigger,
    make_fan_out_writer,
    start,
)

_FILE_REASON_SCHEMA = build_schema(
    file_name=StringType(), source_year=IntegerType(), reason=StringType()
)

CLEAN_ROWS_LOG = BatchLog("clean", WORKBOOK_FACT_SCHEMA)
QUARANTINED_ROWS_LOG = BatchLog(
    "quarantine", StructType([*_FILE_REASON_SCHEMA, *SHEET_SCHEMA])
)
REJECTED_FILES_LOG = BatchLog(
    "refused", StructType([*_FILE_REASON_SCHEMA, *build_schema(status=StringType())])
)


def start_workbook_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    trigger: Trigger = None,
    sheet: SheetName = DATA_SHEET,
) -> StreamingQuery:
    """Decode each new file once and write its clean and quarantined rows, or the reason it was rejected.

    Rows are deduplicated within a file and a file never spans micro-batches, so the query is stateless.
    Files must arrive atomically, for example by a rename.
    """
    transforms = {
        CLEAN_ROWS_LOG: lambda batch_df: clean_rows(
            DecodedWorkbooks(batch_df).accepted_rows()
        ),
        QUARANTINED_ROWS_LOG: lambda batch_df: get_quarantined_rows(
            DecodedWorkbooks(batch_df).accepted_rows()
        ),
        REJECTED_FILES_LOG: lambda batch_df: DecodedWorkbooks(batch_df).refused(),
    }
    decoded_df = decode_workbooks(
        stream_workbooks(spark, landing_dir, FILES_PER_BATCH), sheet
    )
    return start(
        decoded_df, output_dir, make_fan_out_writer(output_dir, transforms), trigger
    )
