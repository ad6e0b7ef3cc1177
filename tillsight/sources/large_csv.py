"""Parallel parsing of large CSV files whose quoted fields may contain line breaks.

Spark reads a multiline CSV file in a single task, but can split a text file at any line. A line ends inside a quoted
field if and only if the cumulative quote count is odd, so only those lines need merging with the next before parsing.
"""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    concat,
    expr,
    from_csv,
    left,
    length,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillsight.runtime import broadcast_if_small, collect_bounded, materialize

MAX_SPLIT_FILES = 100_000

# Matches a line whose quotes all enclose whole fields or are escaped by doubling. The last field may be unclosed.
_UNCLOSED_FIELD_PATTERN = '"(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:{_UNCLOSED_FIELD_PATTERN}"|[^",]*+)'
VALID_QUOTING_PATTERN = (
    rf"\A(?:{_FIELD_PATTERN},)*+(?:{_UNCLOSED_FIELD_PATTERN}|{_FIELD_PATTERN}\r?)\z"
)

# ``from_csv`` treats this character as a line separator.
SENTINEL_CHAR = "\uffff"


def parse_splittable_files(
    text_df: DataFrame, schema: StructType, options: Mapping
) -> tuple[DataFrame, list[str]]:
    """Parse CSV files that were read as ``\\n``-delimited text. Return the rows and the paths of the parsed files.

    Files with malformed quoting or a mismatched header are skipped entirely, for Spark's CSV reader to parse or reject.
    """
    lines = materialize(_index_lines(text_df))
    blocks = materialize(_find_splittable_blocks(lines, schema.names, options))
    paths = collect_bounded(
        blocks.select("file").distinct(), MAX_SPLIT_FILES, "large files in one folder"
    )
    records = _records(
        lines.filter(~_is_header()).join(broadcast_if_small(blocks), ["file", "block"])
    )
    fields = _fields(
        col("value"), [field.dataType.simpleString() for field in schema], options
    )
    return records.select(fields.alias("fields")).select("fields.*").toDF(
        *schema.names
    ), [path for (path,) in paths]


def _index_lines(text_df: DataFrame) -> DataFrame:
    """Add each line's index and the number of preceding quote toggles, both counted within its file block.

    ``turns`` is 1 if a line toggles the quote state, meaning it has an odd number of quotes and so opens or closes
    a multiline field.
    """
    lines = text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "value",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS turns""",
    )
    return lines.mapInArrow(
        _count_lines, f"{lines.schema.toDDL()}, line long, turns_before long"
    )


def _count_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block_totals: dict[tuple[str, int], tuple[int, int]] = {}
    for batch in batches:
        run_ends = np.union1d(
            *[pc.run_end_encode(batch[name]).run_ends for name in ("file", "block")]
        )
        for start, end in zip([0, *run_ends[:-1]], run_ends, strict=True):
            chunk = batch.slice(start, end - start)
            block_key = (chunk["file"][0].as_py(), chunk["block"][0].as_py())
            toggles = chunk["turns"].to_numpy()
            n_lines, n_toggles = block_totals.get(block_key, (0, 0))
            block_totals[block_key] = n_lines + len(chunk), n_toggles + toggles.sum()
            running_counts = [
                n_lines + np.arange(len(chunk)),
                n_toggles + toggles.cumsum() - toggles,
            ]
            yield pa.record_batch(
                [*chunk.columns, *running_counts],
                [*chunk.schema.names, "line", "turns_before"],
            )


def _find_splittable_blocks(
    lines: DataFrame, headers: list[str], options: Mapping
) -> DataFrame:
    """Return the blocks of splittable files, each with the number of quote toggles in its file's preceding blocks."""
    value = col("value")
    parsed_header = _fields(
        _strip_carriage_return(value),
        ["string"] * len(headers),
        {**options, "mode": "PERMISSIVE"},
    )
    expected_header = struct(
        *[lit(name).alias(f"_{i}") for i, name in enumerate(headers)]
    )

    def is_well_formed(prior_toggles: int) -> Column:
        in_quotes = (col("turns_before") + prior_toggles) % 2 == 1
        requoted = when(in_quotes, concat(lit('"'), value)).otherwise(value)
        return bool_and(
            (~value.contains('"') | requoted.rlike(VALID_QUOTING_PATTERN))
            & ~value.contains(SENTINEL_CHAR)
        )

    valid_headers = (
        lines.filter(_is_header())
        .filter(parsed_header == expected_header)
        .select("file", value.endswith("\r").alias("crlf"))
    )
    blocks = lines.groupBy("file", "block").agg(
        F.sum("turns").alias("turns"),
        is_well_formed(0).alias("from_outside"),
        is_well_formed(1).alias("from_inside"),
    )
    file_window = Window.partitionBy("file")
    all_blocks_valid = expr(
        "bool_and(if(earlier_turns % 2 = 0, from_outside, from_inside))"
    ).over(file_window)
    return (
        blocks.withColumn(
            "earlier_turns",
            F.sum("turns").over(file_window.orderBy("block")) - col("turns"),
        )
        .withColumn(
            "regular", all_blocks_valid & (F.sum("turns").over(file_window) % 2 == 0)
        )
        .filter("regular")
        .join(valid_headers, "file")
        .select("file", "block", "earlier_turns", "crlf")
    )


def _records(lines: DataFrame) -> DataFrame:
    """Reassemble lines into CSV records. Only multiline records, which span two quote toggles, are shuffled."""
    lines = lines.withColumn(
        "value",
        when(col("crlf"), _strip_carriage_return(col("value"))).otherwise(col("value")),
    )
    prior_toggles = col("earlier_turns") + col("turns_before")
    is_single_line = (prior_toggles % 2 == 0) & (col("turns") == 0)
    sorted_lines = sort_array(collect_list(struct("block", "line", "value")))["value"]
    multiline_groups = lines.filter(~is_single_line).groupBy(
        "file", shiftright(prior_toggles, 1)
    )
    multiline_records = multiline_groups.agg(
        array_join(sorted_lines, "\n").alias("value")
    )
    return (
        lines.filter(is_single_line & (col("value") != ""))
        .select("value")
        .union(multiline_records.select("value"))
    )


def _is_header() -> Column:
    return (col("block") == 0) & (col("line") == 0)


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _fields(record: Column, data_types: list[str], options: Mapping) -> Column:
    return from_csv(
        record,
        ", ".join(f"_{i} {data_type}" for i, data_type in enumerate(data_types)),
        options,
    )
