"""Read and write a corpus as binary files of token ids, ranked by frequency and encoded in one to four bytes each."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from tokenizers import Tokenizer

from tillsight.llm.frames import with_prefix_sum
from tillsight.llm.kernels.token_format import TokenFileWriter, count_ids, read_files
from tillsight.llm.kernels.tokenizing import TextEncoder
from tillsight.runtime import scratch_tables
from tillsight.sources import files

TOKENS_PER_FILE = 2**26
MANIFEST = "manifest"

_FILES_SCHEMA = "file string, part long, n_documents long, n_tokens long, n_bytes long"


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = TOKENS_PER_FILE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and write the tokens to a new directory in document id order.

    Tokens are ranked by corpus-wide frequency, with ties going to the smaller token id. Read in name order, the files
    form a single stream. Returns the manifest, which is written last and lists each ``file`` with its document, token
    and byte counts and its ``start`` offset in the stream. The tokenizer file is read on the driver and shipped with
    the tasks.

    Null text is treated as empty and produces only ``end_id``. Rows with a null id are written last. Rows that share
    an id are all written, ordered by a hash of their tokens. Other columns are ignored, and empty input produces an
    empty manifest.
    """
    spark = docs_df.sparkSession
    if files.list_entries(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    tokenizer_json, max_token_id = _read_tokenizer(tokenizer_path)
    n_ids = max(end_id, max_token_id) + 1
    dtype = "<u2" if n_ids <= 2**16 else "<u4"
    texts_df = docs_df.select(
        col(id_column).cast("long").alias("id"), col(text_column).alias("text")
    )

    with scratch_tables(spark) as store:
        encoder = TextEncoder(tokenizer_json, end_id, dtype)
        tokenized_df = texts_df.mapInArrow(encoder, "id long, ids binary")
        # Order among identical rows does not matter, and a serial number lets range partitioning split them up.
        tiebreakers = {
            "content": xxhash64("ids"),
            "serial": monotonically_increasing_id(),
        }
        encoded_df = store(tokenized_df.withColumns(tiebreakers), compression="zstd")

        files.make_dir(spark, output_dir)
        writer = TokenFileWriter(
            files.get_arrow_uri(spark, output_dir),
            _rank_ids_by_frequency(encoded_df, dtype, n_ids),
            dtype,
            file_tokens,
        )
        ordered_df = encoded_df.orderBy(asc_nulls_last("id"), *tiebreakers).select(
            "id", "ids"
        )
        file_stats_df = store(ordered_df.mapInArrow(writer, _FILES_SCHEMA))

        bucketed_df = file_stats_df.withColumns(
            {"stream": lit(0), "bucket": col("part")}
        )
        manifest_df = with_prefix_sum(
            bucketed_df, "start", col("n_tokens"), "stream", ["file"]
        )
        manifest_df.drop("stream", "bucket", "part").write.parquet(
            f"{output_dir}/{MANIFEST}"
        )
    return spark.read.parquet(f"{output_dir}/{MANIFEST}")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and little-endian uint32 ``ids``."""
    manifest_df = spark.read.parquet(f"{input_dir}/{MANIFEST}")
    reader = partial(read_files, folder_uri=files.get_arrow_uri(spark, input_dir))
    partitioned_by_file_df = manifest_df.repartitionByRange(
        max(manifest_df.count(), 1), "file"
    )
    return partitioned_by_file_df.mapInArrow(
        reader, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_tokenizer(path: str) -> tuple[str, int]:
    """Return a tokenizer's JSON definition and its highest token id.

    A loaded tokenizer takes many times the memory of its definition, and only the tasks need to keep one.
    """
    tokenizer = Tokenizer.from_file(path)
    return tokenizer.to_str(), max(tokenizer.get_vocab().values())


def _rank_ids_by_frequency(encoded_df: DataFrame, dtype: str, n_ids: int) -> np.ndarray:
    """Return the observed token ids, most frequent first. The vocabulary size bounds what the driver collects."""
    counter = partial(count_ids, dtype=dtype, n_ids=n_ids)
    partial_counts_df = encoded_df.select("ids").mapInArrow(
        counter, "token long, count long"
    )
    token_counts = (
        partial_counts_df.groupBy("token").agg(F.sum("count").alias("count")).toArrow()
    )
    return token_counts.sort_by([("count", "descending"), ("token", "ascending")])[
        "token"
    ].to_numpy()
