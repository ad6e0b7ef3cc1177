"""Shared helpers for materializing intermediate results, checking sizes and running Spark actions concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import partial
from typing import Any, TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    shiftright,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillsight.sources import files

T = TypeVar("T")
Materializer = Callable[..., DataFrame]

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 2**20
MAX_CONCURRENT_ACTIONS = 8
# Maximum number of 64-bit words in a Bloom filter, which keeps it within the broadcast size limit.
MAX_FILTER_WORDS = 2**20
DIAGNOSTIC_COMMANDS = "com.sun.management:type=DiagnosticCommand"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder for intermediate data that every executor can reach: ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillsight-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def get_unique_work_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tillsight/{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"


def release_session_memory(spark: SparkSession) -> None:
    """Release memory freed by this process and the driver JVM back to the operating system.

    Query planning and compilation allocate off-heap memory, which the C allocator retains in per-thread arenas.
    Over the hundreds of queries in a long job, this grows larger than the session's live objects.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    jvm = spark._jvm
    new_array = spark.sparkContext._gateway.new_array
    invoke_args = new_array(jvm.java.lang.Object, 4)
    invoke_args[0], invoke_args[1] = (
        jvm.javax.management.ObjectName(DIAGNOSTIC_COMMANDS),
        "systemTrimNativeHeap",
    )
    # Py4J cannot access the MBean server's implementation class, so invoke it through its public interface.
    methods = jvm.java.lang.Class.forName(
        "javax.management.MBeanServer"
    ).getDeclaredMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    # Older JVMs do not support this command, so their native heap is not trimmed.
    with suppress(Py4JJavaError):
        invoke.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            invoke_args,
        )


def materialize(
    rows: DataFrame, within: str | None = None, **options: str
) -> DataFrame:
    """Write a large intermediate result to Parquet and read it back, so later scans benefit from column pruning."""
    path = (
        f"{within}/table-{uuid.uuid4().hex}"
        if within
        else get_unique_work_dir(rows.sparkSession, "table")
    )
    rows.write.options(**options).parquet(path)
    release_session_memory(rows.sparkSession)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path under the shared directory and delete it on exit."""
    scratch_dir = get_unique_work_dir(spark, "scratch")
    try:
        yield scratch_dir
    finally:
        files.delete_path(spark, scratch_dir)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a :func:`materialize` function whose tables are deleted on exit.

    DataFrames used after the ``with`` block must not depend on these tables.
    """
    with scratch_folder(spark) as scratch_dir:
        yield partial(materialize, within=scratch_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory, so its rows and partitioning survive executor loss."""
    get_shared_dir(rows.sparkSession)
    checkpointed = rows.checkpoint()
    # AQE coalesces a small result into one partition. Declaring that with coalesce(1) avoids later shuffles.
    return (
        checkpointed.coalesce(1)
        if checkpointed.rdd.getNumPartitions() == 1
        else checkpointed
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has fewer partitions.

    Intended for small inputs with expensive per-row processing. Large inputs are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    actions: Iterable[Callable[[], T]], max_workers: int = MAX_CONCURRENT_ACTIONS
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver. Raise ``ValueError`` rather than truncate if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return collected


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side records. Missing fields become null and extra fields are ignored."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    )


def create_lookup_df(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a lookup DataFrame, with a broadcast hint if it is within the size limits."""
    df = spark.createDataFrame(table)
    can_broadcast = (
        table.num_rows <= MAX_BROADCAST_ROWS and table.nbytes <= MAX_BROADCAST_BYTES
    )
    return broadcast(df) if can_broadcast else df


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size of a value in Spark's row format, in bytes."""
    if isinstance(kind, StringType | BinaryType):
        return zeroifnull(octet_length(value)).cast("long") + 16
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            lit(16),
        )
    if isinstance(kind, ArrayType):
        overhead = lit(16).cast("long")
        return coalesce(
            aggregate(
                value,
                overhead,
                lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType),
            ),
            overhead,
        )
    return lit(8)


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its size, estimated on the executors, is within the limit.

    Larger tables use a shuffle join. Because this side is a plain scan, AQE can then split skewed partitions
    on the other side.
    """
    (size_bytes,) = materialized_df.agg(
        zeroifnull(F.sum(_estimate_size_bytes(F.struct("*"), materialized_df.schema)))
    ).first()
    return (
        broadcast(materialized_df)
        if size_bytes <= MAX_BROADCAST_BYTES
        else materialized_df
    )


def split_by_bloom_filter(
    rows: DataFrame, row_hash: Column, hashes: DataFrame, materializer: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into those whose 64-bit hash may be in ``hashes`` and those whose is not.

    The Bloom filter has a bounded size, so its false positive rate grows with the number of hashes and the
    candidates still need an exact comparison. ``materializer`` stores the filter, which both results read.
    """
    word_index = pmod(shiftright("_hash", 12), lit(MAX_FILTER_WORDS))
    bitmask = expr(
        "shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int(shiftright(_hash, 6) & 63))"
    )
    bloom_filter = materializer(
        hashes.toDF("_hash")
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bitmask).alias("_bits"))
    )
    joined = rows.withColumn("_hash", row_hash).join(
        broadcast(bloom_filter), word_index == col("_word"), "left"
    )
    may_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    candidates, unmatched = (
        joined.where(cond).drop("_hash", "_word", "_bits")
        for cond in (may_match, ~may_match)
    )
    return candidates, unmatched


def join_group_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left-join the per-group ``summary`` onto ``rows``, using null-safe equality on the ``by`` keys.

    Without ``by``, the summary must have one row and is added as a scalar subquery. Otherwise a small
    summary is broadcast to avoid shuffling ``rows``, and a large one uses a shuffle join, in which
    AQE splits skewed partitions.
    """
    summary_cols = [name for name in summary.columns if name not in by]
    if not by:
        with_summary = rows.withColumn(
            "_summary", summary.select(F.struct(*summary_cols)).scalar()
        )
        return with_summary.select(*rows.columns, "_summary.*")
    aliased_summary = summary.select(
        *[col(name).alias(f"_of_{name}") for name in by], *summary_cols
    )
    join_condition = [col(name).eqNullSafe(col(f"_of_{name}")) for name in by]
    return rows.join(
        broadcast_if_small(materialize(aliased_summary)), join_condition, "left"
    ).select(*rows.columns, *summary_cols)
