"""Parquet tables: validated reads, partitioned writes and crash-safe updates."""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, expr, lit, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from tillsight.runtime import (
    collect_bounded,
    run_in_parallel,
    scratch_tables,
    split_by_bloom_filter,
)
from tillsight.schema import require_columns
from tillsight.sources import files

MAX_PARTITIONS = 100_000
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Updates rewrite whole partitions and retain the replaced ones, so better compression pays off several times.
COMPRESSION = "zstd"

# Spark's readers ignore both names. The journal exists only while an update is being committed.
JOURNAL, UPDATES = "_update.json", "_updates"


def read_input(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an input table with its declared schema.

    Missing columns raise an error. Otherwise Spark would fill them with nulls, which cleaning
    would then convert to zeros.
    """
    require_columns(spark.read.parquet(path).columns, schema.names, path)
    return read_stored_table(spark, path, schema)


def read_stored_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by one of the jobs, with all columns, including partition columns, in schema order."""
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def append_new_rows(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append the rows whose key is not already in the table, so that repeated calls are idempotent."""
    spark = df.sparkSession
    if files.exists(spark, path):
        df = df.join(read_stored_table(spark, path, df.schema), list(keys), "left_anti")
    df.write.parquet(path, mode="append")


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer Parquet table partitioned by integer columns.

    ``derived`` holds the SQL expressions for partition columns that are not in the schema and are hidden from readers.
    Updates are staged inside the table directory and committed by renaming one partition at a time. Replaced
    partitions are retained under ``_updates``, which is safe to clean up whenever no journal exists.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...]
    sort_by: tuple[str, ...] = ()
    derived: Mapping[str, str] = field(default_factory=dict)

    def is_finished(self) -> bool:
        return files.is_finished(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows. If an update was interrupted, its uncommitted partitions are read from staging."""
        return self._rows().drop(*self.derived)

    def read_around(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Read the partitions that match any row of ``df`` on the given partition columns, pruning all others."""
        return self._around(df, columns).drop(*self.derived)

    def overwrite(self, df: DataFrame, *extra_writes: Callable[[], None]) -> None:
        """Overwrite the table, running ``extra_writes`` in parallel. Write the success marker once all complete."""
        run_in_parallel([partial(self._write, df, self.path), *extra_writes])
        files.write_success_marker(self.spark, self.path)

    def replace_partitions(self, partition_filter: Column, df: DataFrame) -> None:
        """Replace the partitions matching ``partition_filter`` with ``df``, whose rows must also match it."""
        self.finish_update()
        self._swap(self._partitions_of(self._rows().filter(partition_filter)), df)

    def upsert(
        self, updates_df: DataFrame, keys: Sequence[str], prune_by: Sequence[str] = ()
    ) -> None:
        """Insert the rows of ``updates_df``, replacing all existing rows with the same key.

        Only partitions that lose or gain a row are rewritten. ``prune_by`` lists partition columns determined by the
        key, and limits the search to matching partitions. ``updates_df`` is read several times and should be
        materialized. A Bloom filter limits the joins to candidate rows, so the other rows are shuffled only once.
        """
        self.finish_update()
        existing_df = self._around(updates_df, prune_by)
        update_keys_df = updates_df.select(*keys)
        key_hash = xxhash64(
            *[col(name).cast(self.schema[name].dataType) for name in keys]
        )
        with scratch_tables(self.spark) as materialize:
            candidates_df, unmatched_df = split_by_bloom_filter(
                existing_df, key_hash, update_keys_df.select(key_hash), materialize
            )
            matched_df = candidates_df.join(update_keys_df, list(keys), "left_semi")
            affected_partitions = self._partitions_of(
                matched_df.unionByName(self._with_derived(updates_df))
            )
            if affected_partitions:
                unchanged_df = unmatched_df.unionByName(
                    candidates_df.join(update_keys_df, list(keys), "left_anti")
                )
                retained_df = unchanged_df.filter(
                    self._partition().isin(affected_partitions)
                )
                self._swap(
                    affected_partitions,
                    retained_df.drop(*self.derived).unionByName(updates_df),
                )

    def finish_update(self) -> None:
        """Finish committing the journalled update, if any. DataFrames read before this call must be read again."""
        update = self._pending_update()
        if update is None:
            return
        update_dir = f"{self.path}/{update['folder']}"
        for partition in update["emptied"] + self._still_staged(update):
            if files.exists(self.spark, f"{self.path}/{partition}"):
                files.move(
                    self.spark,
                    f"{self.path}/{partition}",
                    f"{update_dir}/replaced/{partition}",
                )
            if partition in update["filled"]:
                files.move(
                    self.spark,
                    f"{update_dir}/staged/{partition}",
                    f"{self.path}/{partition}",
                )
        files.move(self.spark, f"{self.path}/{JOURNAL}", f"{update_dir}/done.json")

    def _swap(self, partitions: Sequence[str], df: DataFrame) -> None:
        """Replace ``partitions`` with ``df``. The update is staged and journalled first, so a crash loses no data."""
        update_subdir = f"{UPDATES}/{uuid.uuid4().hex}"
        staging_path = f"{self.path}/{update_subdir}/staged"
        self._write(df, staging_path)
        staged_partitions = files.list_dirs_at_depth(
            self.spark, staging_path, len(self.partition_by)
        )
        update = {
            "folder": update_subdir,
            "filled": staged_partitions,
            "emptied": sorted(set(partitions) - set(staged_partitions)),
        }
        files.write_text_atomic(
            self.spark, f"{self.path}/{JOURNAL}", json.dumps(update)
        )
        self.finish_update()

    def _write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` as partitioned, sorted Parquet files.

        The rebalance hint gives well-sized files: adaptive execution coalesces small partitions and splits skewed ones.
        Sorting lets filters on the ``sort_by`` columns skip most pages in a file. The 32-bit float columns are packed
        into one array for the shuffle and sort, where each value takes four bytes instead of eight as a column.
        """
        df = self._with_derived(df)
        float_cols = [f"`{name}`" for name, dtype in df.dtypes if dtype == "float"]
        all_cols = [f"`{name}`" for name in df.columns]
        packed_exprs = [
            *[name for name in all_cols if name not in float_cols],
            f"array({', '.join(float_cols)}) AS _floats",
        ]
        (
            df.selectExpr(*packed_exprs)
            .hint("rebalance", *self.partition_by)
            .sortWithinPartitions(*self.partition_by, *self.sort_by)
            .selectExpr(
                *[
                    (
                        f"_floats[{float_cols.index(name)}] AS {name}"
                        if name in float_cols
                        else name
                    )
                    for name in all_cols
                ]
            )
            .write.options(
                **files.NO_SUCCESS_MARKER_OPTIONS,
                partitionOverwriteMode="static",
                compression=COMPRESSION,
            )
            .parquet(path, mode="overwrite", partitionBy=list(self.partition_by))
        )

    def _rows(self) -> DataFrame:
        self._require_finished()
        schema = StructType(
            [*self.schema, *[StructField(name, IntegerType()) for name in self.derived]]
        )
        existing_df = read_stored_table(self.spark, self.path, schema)
        update = self._pending_update()
        if update is None:
            return existing_df
        staged_df = read_stored_table(
            self.spark, f"{self.path}/{update['folder']}/staged", schema
        )
        return existing_df.filter(
            ~self._partition().isin(update["emptied"] + self._still_staged(update))
        ).unionByName(staged_df)

    def _around(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        if not columns:
            return self._rows()
        return self._rows().filter(
            self._partition(columns).isin(
                self._partitions_of(self._with_derived(df), columns)
            )
        )

    def _with_derived(self, df: DataFrame) -> DataFrame:
        return df.select(
            "*", *[expr(sql).alias(name) for name, sql in self.derived.items()]
        )

    def _pending_update(self) -> dict | None:
        journal_path = f"{self.path}/{JOURNAL}"
        return (
            json.loads(files.read_text(self.spark, journal_path))
            if files.exists(self.spark, journal_path)
            else None
        )

    def _still_staged(self, update: dict) -> list[str]:
        return files.list_dirs_at_depth(
            self.spark, f"{self.path}/{update['folder']}/staged", len(self.partition_by)
        )

    def _partition(self, columns: Sequence[str] = ()) -> Column:
        """Build a row's partition path, optionally from ``columns`` only. Filters on it enable partition pruning."""
        segments = [
            concat(
                lit(f"{name}="), coalesce(col(name).cast("string"), lit(NULL_PARTITION))
            )
            for name in columns or self.partition_by
        ]
        return concat_ws("/", *segments)

    def _partitions_of(self, df: DataFrame, columns: Sequence[str] = ()) -> list[str]:
        partitions_df = (
            df.select(*(columns or self.partition_by))
            .distinct()
            .select(self._partition(columns))
        )
        return [
            partition
            for (partition,) in collect_bounded(
                partitions_df, MAX_PARTITIONS, f"partitions in {self.path}"
            )
        ]

    def _require_finished(self) -> None:
        if not self.is_finished():
            raise FileNotFoundError(f"no finished table at {self.path}")
