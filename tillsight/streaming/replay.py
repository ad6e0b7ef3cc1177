"""Backfill by replaying historical data through a streaming job in chunks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import StreamingQuery

from tillsight.functions.draws import uniform_hash
from tillsight.operators.sampling import SEED
from tillsight.runtime import get_unique_work_dir
from tillsight.sources import files
from tillsight.sources.workbooks import unpack_workbooks

NUM_CHUNKS = 3
CHUNKS_PER_RUN = 2

# Starts or resumes a streaming query on the given landing directory.
QueryStarter = Callable[[str], StreamingQuery]


def replay_rows(
    df: DataFrame,
    start_query: QueryStarter,
    num_chunks: int = NUM_CHUNKS,
    chunks_per_run: int = CHUNKS_PER_RUN,
) -> None:
    """Replay all rows through a streaming job as Parquet files, in random chunks of roughly equal size."""
    work_dir = get_unique_work_dir(df.sparkSession, "replay")
    chunked_df = df.withColumn("portion", floor(rand(SEED) * num_chunks))
    chunked_df.write.parquet(f"{work_dir}/waiting", partitionBy="portion")
    _replay_chunks(df.sparkSession, work_dir, start_query, chunks_per_run)


def replay_workbooks(
    archive_df: DataFrame,
    start_query: QueryStarter,
    num_chunks: int = NUM_CHUNKS,
    chunks_per_run: int = CHUNKS_PER_RUN,
) -> None:
    """Replay all archived workbooks through a streaming job as files, in random chunks."""
    work_dir = get_unique_work_dir(archive_df.sparkSession, "replay")
    chunk_id = floor(uniform_hash(["file_name"], SEED, "portion") * num_chunks).cast(
        "string"
    )
    unpack_workbooks(archive_df, f"{work_dir}/waiting", subfolder=chunk_id)
    _replay_chunks(archive_df.sparkSession, work_dir, start_query, chunks_per_run)


def _replay_chunks(
    spark: SparkSession, work_dir: str, start_query: QueryStarter, chunks_per_run: int
) -> None:
    """Move one chunk at a time into the landing directory and wait for the query to process it.

    Every ``chunks_per_run`` chunks, the query is stopped and resumed from its checkpoint, like a scheduled job.
    """
    pending_chunks = files.list_subdirs(spark, f"{work_dir}/waiting")
    landing_dir = f"{work_dir}/landing"
    files.make_dir(spark, landing_dir)
    for offset in range(0, max(len(pending_chunks), 1), chunks_per_run):
        query = start_query(landing_dir)
        try:
            for chunk in pending_chunks[offset : offset + chunks_per_run]:
                files.move(
                    spark, f"{work_dir}/waiting/{chunk}", f"{landing_dir}/{chunk}"
                )
                # Wait twice: the first call can return early if a file listing began before the move.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
