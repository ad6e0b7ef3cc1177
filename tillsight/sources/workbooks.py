"""Read workbooks as DataFrames from a directory, a file stream or an archive table.

All three sources provide ``file_name``, ``source_year`` and ``content``, the input to :func:`decode_workbooks`.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    replace,
    substring_index,
    try_url_decode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructType,
)

from tillsight.schema import (
    HEADER_ALIASES,
    HEADER_TO_COLUMN,
    SHEET_COLUMNS,
    SHEET_SCHEMA,
    get_column_for_header,
    build_schema,
)
from tillsight.sources import files
from tillsight.sources.sheets import MISSING_COLUMNS, OK, SheetDecoder

# A sheet name, or None for the first sheet in tab order.
SheetName = str | None
DATA_SHEET, FIRST_SHEET = "POS", None

SOURCE_FILE_COLUMNS = ("file_name", "source_year")

DECODED_SCHEMA = StructType(
    [
        *build_schema(
            file_name=StringType(),
            sheet_row=IntegerType(),
            source_year=IntegerType(),
            complete=BooleanType(),
        ),
        *SHEET_SCHEMA,
        *build_schema(
            status=StringType(), reason=StringType(), headers=ArrayType(StringType())
        ),
    ]
)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_YEAR_PARTITION_PATTERN = r"/source_year=(-?[0-9]+)/[^/]*\z"
_FILENAME_YEAR_PATTERN = r"(?<![0-9])((?:19|20)[0-9]{2})(?![0-9])"

# File names are limited to 255 bytes, so longer ones are split across subdirectories. Encoded names never contain "@".
_NAME_BYTES, _NAME_GOES_ON = 240, "@/@"


def read_workbooks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all files recursively. The year comes from a ``source_year=`` directory, falling back to the file name."""
    return _extract_file_metadata(
        spark.read.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .load(input_dir, recursiveFileLookup=True)
    )


def stream_workbooks(
    spark: SparkSession, input_dir: str, files_per_batch: int
) -> DataFrame:
    """Streaming version of :func:`read_workbooks` that reads each file once, as it arrives."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    return _extract_file_metadata(
        reader.load(
            input_dir, recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
        )
    )


def _extract_file_metadata(files_df: DataFrame) -> DataFrame:
    path = replace("path", lit(_NAME_GOES_ON))
    encoded_name = substring_index(path, "/", -1)
    name = coalesce(
        try_url_decode(replace(encoded_name, lit("+"), lit("%2B"))), encoded_name
    )
    year_candidates = (
        regexp_extract(path, _YEAR_PARTITION_PATTERN, 1),
        regexp_extract(name, _FILENAME_YEAR_PATTERN, 1),
    )
    year = coalesce(*[candidate.try_cast("int") for candidate in year_candidates])
    return files_df.select(
        name.alias("file_name"), year.alias("source_year"), "content"
    )


def unpack_workbooks(
    archive_df: DataFrame, output_dir: str, subfolder: Column | None = None
) -> None:
    """Write each row of an archive table to ``output_dir/[subfolder/]source_year=<year>/<name>``.

    Executors write to a temporary file and rename it once complete, so failed or retried tasks are safe.
    Names are percent-encoded to prevent path traversal and to keep Spark from treating files as hidden.
    """
    files.make_dir(archive_df.sparkSession, output_dir)
    output_uri = files.get_arrow_uri(archive_df.sparkSession, output_dir)

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = pyarrow.fs.FileSystem.from_uri(output_uri)
        for batch in batches:
            for workbook in batch.to_pylist():
                name = quote(workbook["file_name"], safe="").replace("._", ".%5F")
                name = (
                    f"%{ord(name[0]):X}{name[1:]}"
                    if name.startswith((".", "_"))
                    else name
                )
                segments = [
                    name[start : start + _NAME_BYTES]
                    for start in range(0, len(name), _NAME_BYTES)
                ]
                year_dir = f"{root}/{workbook['place']}"
                path = f"{year_dir}/{_NAME_GOES_ON.join(segments) or _NAME_GOES_ON}"
                file_system.create_dir(path.rpartition("/")[0])
                temp_path = f"{year_dir}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as output_stream:
                    # Spark skips zero-byte files, so write a placeholder to get an empty workbook rejected, not missed.
                    output_stream.write(workbook["content"] or b"\0")
                file_system.move(temp_path, path)
            yield batch.select(["file_name"])

    year_partition = concat(lit("source_year="), col("source_year").cast("string"))
    with_path_df = archive_df.withColumn(
        "place",
        (
            year_partition
            if subfolder is None
            else concat_ws("/", subfolder, year_partition)
        ),
    )
    with_path_df.mapInArrow(write_files, "file_name string").write.format("noop").mode(
        "append"
    ).save()


def decode_workbooks(
    workbooks_df: DataFrame, sheet: SheetName = DATA_SHEET
) -> DataFrame:
    """Decode each file into its data rows and a status row in a single pass. A bad file never fails the job.

    Wrap the result in :class:`DecodedWorkbooks`, materializing or caching it first if more than one view is used.
    """
    header_map = {
        header: get_column_for_header(header)
        for header in (*HEADER_TO_COLUMN, *HEADER_ALIASES)
    }
    decoder = SheetDecoder(sheet, header_map, to_arrow_schema(DECODED_SCHEMA))
    return workbooks_df.select(*SOURCE_FILE_COLUMNS, "content").mapInArrow(
        decoder, DECODED_SCHEMA
    )


@dataclass(frozen=True)
class DecodedWorkbooks:
    """Views of the result of :func:`decode_workbooks`."""

    decoded: DataFrame

    def verdicts(self) -> DataFrame:
        """Return each file's ``status``, the ``reason`` if it is not 'ok', and the ``headers`` of its data sheet."""
        return self.decoded.where(col("status").isNotNull()).select(
            *SOURCE_FILE_COLUMNS, "status", "reason", "headers"
        )

    def with_sheet(self) -> DataFrame:
        """Return the status rows of the files with a readable data sheet."""
        return self.verdicts().where(col("status").isin(OK, MISSING_COLUMNS))

    def skipped(self) -> DataFrame:
        """Return the files that produced no rows because they are corrupt or have no data sheet."""
        return self.refused().where(col("status") != MISSING_COLUMNS)

    def refused(self) -> DataFrame:
        """Return the rejected files, which must not be loaded: skipped files and those with missing columns."""
        return self.verdicts().where(col("status") != OK).drop("headers")

    def rows(self) -> DataFrame:
        """Return the typed rows of every readable data sheet. Columns missing from a file are null."""
        data_df = self.decoded.where(col("sheet_row").isNotNull())
        return data_df.select("file_name", "sheet_row", "source_year", *SHEET_COLUMNS)

    def accepted_rows(self) -> DataFrame:
        """Return the raw rows of the files that have all required columns."""
        return self.decoded.where("complete").select(
            *SOURCE_FILE_COLUMNS, *SHEET_COLUMNS
        )
