"""Duplicate detection and deduplication with per-task memory that is independent of table size."""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import AtomicType

MAX_TASK_HASHES = 500_000


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate the number of partitions needed to bound the number of row hashes per task."""
    return max(math.ceil(df.count() / MAX_TASK_HASHES), 1)


def find_duplicate_hashes(
    df: DataFrame, row_hash: Column, tasks: int | None = None
) -> DataFrame:
    """Return the distinct 64-bit ``hash`` values that occur in more than one row.

    Pass the result of :func:`estimate_num_partitions` as ``tasks`` if it is already known.

    Nearly every hash is unique and takes ten times more space in a task's hash table than in the shuffle, which
    Spark would use to size the partitions. The partition count is therefore derived from the row count. Hashes are
    pre-aggregated per Arrow batch before the shuffle; aggregating over a whole scan task would save little more.
    """
    hashes_df = df.select(row_hash.alias("hash"))
    tasks = tasks or estimate_num_partitions(df)
    if tasks > 1:
        counts_df = hashes_df.mapInArrow(
            _count_hashes_per_batch, "hash long, copies long"
        ).repartition(tasks, "hash")
    else:
        counts_df = hashes_df.withColumn("copies", lit(1))
    return (
        counts_df.groupBy("hash")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 1")
        .select("hash")
    )


def deduplicate_rows(df: DataFrame, row_hash: Column, tasks: int) -> DataFrame:
    """Deduplicate on all columns using ``tasks`` partitions. Identical rows must have the same ``row_hash``.

    A plain ``distinct`` keeps all distinct rows of a scan task in memory, and then those of a shuffle partition.
    Here rows are deduplicated per Arrow batch first, and each task holds only the rows of its hash partition. Arrow
    cannot group by nested types or accept column names with dots, so such schemas fall back to ``distinct``.
    """
    is_flat = all(
        isinstance(field.dataType, AtomicType) and field.name.isidentifier()
        for field in df.schema
    )
    if tasks == 1 or not is_flat:
        return df.distinct()
    batch_deduped_df = df.mapInArrow(_deduplicate_batches, df.schema)
    return (
        batch_deduped_df.withColumn("_hash", row_hash)
        .repartition(tasks, "_hash")
        .distinct()
        .drop("_hash")
    )


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def _count_hashes_per_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(batch["hash"].value_counts().flatten(), ["hash", "copies"])
        for batch in batches
    )
