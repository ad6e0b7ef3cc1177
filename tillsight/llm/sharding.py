"""Stratified sharding that interleaves sources proportionally, so each shard has the corpus's source distribution."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, struct, xxhash64

from tillsight.functions.draws import uniform_hash
from tillsight.llm.frames import (
    assign_bucket,
    pack_columns,
    unpack_columns,
    with_duplicate_index,
    with_prefix_sum,
)
from tillsight.runtime import broadcast_if_small, materialize, scratch_tables

_UNIQUE_KEY = ["identity", "copy"]


def assign_shards(
    docs_df: DataFrame,
    n_shards: int,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard, both numbered consecutively from 0.

    Each source is shuffled by a seeded hash, and its row of rank r out of n gets the fractional rank (r + 1/2) / n.
    Rows are sorted by fractional rank and split into shards whose row counts differ by at most one. Any contiguous
    range of a shard therefore contains each source in the same proportion as the corpus, up to rounding.

    A null source is its own stratum, and null ids and texts are treated as ordinary values. Duplicate rows are
    shuffled independently. Ties are broken by the hash, so the result does not depend on partitioning. Existing
    ``shard`` and ``slot`` columns are overwritten, and empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError("at least one shard is needed")
    source_key = struct(col(source_column).alias("name"))
    row_hash = xxhash64(id_column, source_column, text_column)
    packed_df = with_duplicate_index(
        pack_columns(docs_df, source=source_key, identity=row_hash)
    )
    return unpack_columns(
        packed_df.join(
            _interleave(packed_df.select("source", *_UNIQUE_KEY), n_shards, seed),
            _UNIQUE_KEY,
        ),
        "shard",
        "slot",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` partitioned by shard. Files read in name order are sorted by slot."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _interleave(keys_df: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Compute each key's shard and slot. No text is shuffled, and no task processes an entire source or shard."""
    with scratch_tables(keys_df.sparkSession) as store:
        hashed_df = store(
            keys_df.withColumn("draw", uniform_hash(_UNIQUE_KEY, seed, "shuffle"))
        )
        source_counts_df = store(
            hashed_df.groupBy("source").agg(count("*").alias("n_rows"))
        )
        total_rows = hashed_df.count()

        with_counts_df = hashed_df.join(broadcast_if_small(source_counts_df), "source")
        hash_bucketed_df = with_counts_df.withColumn(
            "bucket", assign_bucket(col("draw"), col("n_rows"))
        )
        ranked_df = with_prefix_sum(
            hash_bucketed_df, "rank", lit(1), "source", ["draw", *_UNIQUE_KEY]
        )
        fractional_ranks_df = store(
            ranked_df.select(
                *_UNIQUE_KEY,
                "draw",
                ((col("rank") + 0.5) / col("n_rows")).alias("place"),
            )
        )

        rank_bucketed_df = fractional_ranks_df.withColumns(
            {"corpus": lit(0), "bucket": assign_bucket(col("place"), lit(total_rows))}
        )
        ordered_df = with_prefix_sum(
            rank_bucketed_df,
            "position",
            lit(1),
            "corpus",
            ["place", "draw", *_UNIQUE_KEY],
        )
        shard = expr(f"position * {n_shards} div {max(total_rows, 1)}")
        shard_start = expr(f"(shard * {total_rows} + {n_shards - 1}) div {n_shards}")
        sharded_df = ordered_df.withColumn("shard", shard).withColumn(
            "slot", col("position") - shard_start
        )
        return materialize(
            sharded_df.select(*_UNIQUE_KEY, col("shard").cast("int"), "slot")
        )
