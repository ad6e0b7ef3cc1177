"""Exact top-k inner product search over quantised vectors, using a bit-sliced index."""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillsight.llm.kernels.bit_slices import build_block, search_blocks
from tillsight.runtime import materialize, scratch_tables

QUANTIZATION_SCALE = 256
BLOCK_ROWS = 8192
QUERIES_PER_BLOCK = 512

_BLOCK_SCHEMA = "ids array<long>, floors array<long>, n_bits long, slices binary"


def quantise(
    vectors: DataFrame,
    scale: float = QUANTIZATION_SCALE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``id, vector`` rows with each component x quantised to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped. A vector large enough for a
    score to overflow 64 bits raises an error. Other columns are ignored.
    """
    components = col(vector_column).cast("array<double>").alias("x")
    typed_df = vectors.select(col(id_column).cast("long").alias("id"), components)
    valid_df = typed_df.filter(
        col("id").isNotNull()
        & forall("x", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    )
    squared_norm_bound = aggregate(
        "x", lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) * float(scale) + 1, 2)
    )
    overflow_error = raise_error(
        concat(lit("scores would not fit in 64 bits for vector "), col("id"))
    )
    vector = when(
        squared_norm_bound < 2.0**63, transform("x", lambda x: floor(x * float(scale)))
    ).otherwise(overflow_error)
    return valid_df.select("id", vector.alias("vector"))


@dataclass(frozen=True)
class BitSlicedIndex:
    """A persisted index with one row per block of vectors. Each row holds a bitmap per dimension and bit."""

    blocks: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, path: str, block_rows: int = BLOCK_ROWS
    ) -> "BitSlicedIndex":
        """Index all ``id, vector`` rows and write the index to ``path``. Duplicates do not skew the block sizes."""
        n_blocks = max(math.ceil(vectors.count() / block_rows), 1)
        with scratch_tables(vectors.sparkSession) as materializer:
            bucketed_df = materializer(
                vectors.withColumn(
                    "block", pmod(xxhash64(monotonically_increasing_id()), n_blocks)
                )
            )
            bucketed_df.groupBy("block").applyInArrow(
                build_block, _BLOCK_SCHEMA
            ).write.parquet(path)
        return cls.load(vectors.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BitSlicedIndex":
        return cls(spark.read.schema(_BLOCK_SCHEMA).parquet(path))

    def search(
        self, queries: DataFrame, k: int, block_queries: int = QUERIES_PER_BLOCK
    ) -> DataFrame:
        """Return the top ``k`` inner products for each ``id, vector`` query as ``query_id, rank, id, score``.

        Every query block is joined with every index block and keeps ``k`` rows per query from it, so neither side
        is broadcast or collected. Rows with the query's own id are excluded. Ties go to the smaller id, and if there
        are fewer than ``k`` candidates, all are returned. Shorter vectors are treated as zero-padded. Duplicate rows
        count as separate candidates or queries, and the result is empty if either side is empty.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        keyed_queries = materialize(
            queries.withColumn("serial", monotonically_increasing_id())
        )
        n_groups = max(math.ceil(keyed_queries.count() / block_queries), 1)
        query_groups = keyed_queries.groupBy(
            pmod(xxhash64("serial"), n_groups).alias("group")
        ).agg(collect_list(struct("serial", "id", "vector")).alias("queries"))
        # Shard the index and replicate each query group to every shard, so that even a few groups use all cores.
        n_shards = max(
            math.ceil(math.sqrt(self.blocks.count())),
            queries.sparkSession.sparkContext.defaultParallelism,
        )
        replicated_queries = query_groups.withColumn(
            "lane", explode(sequence(lit(0), lit(n_shards - 1).cast("long")))
        )
        sharded_blocks = self.blocks.withColumn(
            "lane", pmod(xxhash64("ids", "floors"), n_shards)
        )
        replicated_blocks = sharded_blocks.withColumn(
            "group", explode(sequence(lit(0), lit(n_groups - 1).cast("long")))
        )
        block_pairs = replicated_blocks.join(
            replicated_queries.hint("merge"), ["group", "lane"]
        )

        candidates = block_pairs.mapInArrow(
            partial(search_blocks, k=k),
            "serial long, query_id long, id long, score long",
        )
        rank = row_number().over(
            Window.partitionBy("serial").orderBy(desc("score"), "id")
        )
        return candidates.select("query_id", rank.alias("rank"), "id", "score").filter(
            col("rank") <= k
        )
