"""Shared streaming utilities: the file source, query startup and exactly-once output.

Spark replays an incomplete micro-batch with the same batch ID and the same rows. Every output is either
stored under that ID or derived from data that is, so replays are idempotent.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from tillsight.runtime import cached, run_in_parallel, is_local, create_local_df
from tillsight.schema import build_schema
from tillsight.sources import files
from tillsight.sources.tables import read_stored_table

FILES_PER_BATCH = 10_000

# There is no watermark, so keys are never evicted from state. RocksDB keeps them off the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchWriter = Callable[[DataFrame, int], None]

# Keyword arguments for ``DataStreamWriter.trigger``. If there are none, micro-batches run back to back.
Trigger = Mapping[str, str | bool] | None


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under ``input_dir``, reading each file once."""
    return spark.readStream.schema(schema).load(
        input_dir,
        "parquet",
        recursiveFileLookup=True,
        maxFilesPerTrigger=FILES_PER_BATCH,
    )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream from :func:`read_parquet_stream` by key, however late or often a record arrives.

    Unlike in batch queries, Spark does no map-side deduplication before shuffling a stream. Each task therefore first
    deduplicates its Arrow batches, which is stateless, so that a hot key sends only a few rows to its state store.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_keys = batch[key].dictionary_encode(null_encoding="encode").indices
            yield batch.take(np.unique(encoded_keys.to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def start(
    stream_df: DataFrame,
    output_dir: str,
    write_batch: BatchWriter,
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query whose checkpoint is stored with its outputs under ``output_dir``."""
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    with _apply_conf_defaults(
        stream_df.sparkSession, _get_state_store_conf(stream_df.sparkSession)
    ):
        return (
            (writer.trigger(**trigger) if trigger else writer)
            .foreachBatch(write_batch)
            .start()
        )


def _get_state_store_conf(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings.

    Each shuffle partition has its own state store, so local mode uses one per core instead of Spark's default of 200.
    """
    local_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return STATE_STORE_CONF | local_conf if is_local(spark) else STATE_STORE_CONF


@contextmanager
def _apply_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset in the session. A query copies them at startup."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class BatchLog:
    """A Parquet table in an output directory, with one partition per micro-batch."""

    name: str
    schema: StructType

    def append(self, output_dir: str, df: DataFrame, batch_id: int) -> None:
        df.selectExpr(*self.schema.names).write.parquet(
            self._partition(output_dir, batch_id), mode="overwrite"
        )

    def holds(self, spark: SparkSession, output_dir: str, batch_id: int) -> bool:
        """Return whether a micro-batch is known to be fully written. If not, it is safe to append it again."""
        return files.is_finished(spark, self._partition(output_dir, batch_id))

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the rows of all micro-batches."""
        return self._numbered(spark, output_dir).drop("micro_batch")

    def read_batch(
        self, spark: SparkSession, output_dir: str, batch_id: int
    ) -> DataFrame:
        return read_stored_table(
            spark, self._partition(output_dir, batch_id), self.schema
        )

    def read_last_batch(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the latest fully written micro-batch. Intended for logs in which each batch is a full snapshot."""
        batch_ids = [
            int(name.partition("=")[2])
            for name in files.list_subdirs(spark, f"{output_dir}/{self.name}")
        ]
        last_id = next(
            (
                batch_id
                for batch_id in sorted(batch_ids, reverse=True)
                if self.holds(spark, output_dir, batch_id)
            ),
            None,
        )
        return (
            create_local_df(spark, [], self.schema)
            if last_id is None
            else self.read_batch(spark, output_dir, last_id)
        )

    def read_latest(
        self, spark: SparkSession, output_dir: str, keys: list[str]
    ) -> DataFrame:
        """Read the most recently appended row for each key."""
        value_struct = struct(*[name for name in self.schema.names if name not in keys])
        latest_df = (
            self._numbered(spark, output_dir)
            .groupBy(*keys)
            .agg(max_by(value_struct, "micro_batch").alias("latest"))
        )
        return latest_df.select(*keys, "latest.*")

    def _partition(self, output_dir: str, batch_id: int) -> str:
        return f"{output_dir}/{self.name}/micro_batch={batch_id}"

    def _numbered(self, spark: SparkSession, output_dir: str) -> DataFrame:
        path = f"{output_dir}/{self.name}"
        schema = StructType([*self.schema, *build_schema(micro_batch=LongType())])
        return (
            read_stored_table(spark, path, schema)
            if files.exists(spark, path)
            else create_local_df(spark, [], schema)
        )


def make_fan_out_writer(
    output_dir: str, transforms: Mapping[BatchLog, Callable[[DataFrame], DataFrame]]
) -> BatchWriter:
    """Return a writer that computes each micro-batch once, then applies each log's transform and appends the result."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Materialize the cache first so that the concurrent writes do not each update the stream's state.
            batch_df.count()
            run_in_parallel(
                partial(log.append, output_dir, transform(batch_df), batch_id)
                for log, transform in transforms.items()
            )

    return write_batch
