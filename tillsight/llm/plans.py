"""Entry points that run each corpus operator with its production settings, given a session and a data directory.

The directory holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``, each as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    when,
)

from tillsight.llm import decontamination, mixing, toxicity, url_filter
from tillsight.llm.near_duplicates import MinHash, find_near_duplicates
from tillsight.llm.sharding import assign_shards
from tillsight.llm.site_templates import extract_main_text
from tillsight.llm.token_files import read_token_files, write_token_files
from tillsight.llm.url_filter import ALLOW, BLOCK, Rule
from tillsight.llm.vector_search import BitSlicedIndex, quantise
from tillsight.runtime import get_unique_work_dir

NEAR_DUPLICATE_MINHASH = MinHash(threshold=0.85)
N_SHARDS, RECORD_OVERHEAD = 40, 16
QUERY_EVERY, N_NEIGHBOURS = 50, 5
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2

# Site-specific rules take precedence over the generic URL blocklist patterns.
SITE_PRIORITY = 1
SITE_RULES = (
    Rule(ALLOW, "org", "/", SITE_PRIORITY),
    Rule(BLOCK, "example.org", "/es/", SITE_PRIORITY),
    Rule(BLOCK, "example.org", "/en/1", SITE_PRIORITY),
    Rule(ALLOW, "com", "/fr/", SITE_PRIORITY),
    Rule(BLOCK, "com", "/de/", SITE_PRIORITY),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity of their five-word shingles and flag the ones to keep."""
    return find_near_duplicates(
        table(spark, data_dir, "documents"), NEAR_DUPLICATE_MINHASH
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of equal row count, with its record size and checksum."""
    docs_df = table(spark, data_dir, "documents")
    text_bytes = coalesce("text", lit("")).cast("binary")
    size = (length(text_bytes).cast("long") + RECORD_OVERHEAD).alias("size")
    checksum = crc32(text_bytes)
    records_df = docs_df.select(
        "doc_id", "source", "text", size, checksum.alias("text_crc32")
    )
    # `law` is the balancing criterion. `grown_shard` (a row's shard after adding one more) is null because it is
    # only defined for key-based sharding.
    balance_by = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded_df = assign_shards(records_df, N_SHARDS)
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_by,
        "shard",
        "slot",
        grown_shard,
        "source",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th embedding by integer inner product, excluding itself."""
    vectors_df = quantise(table(spark, data_dir, "embeddings"))
    index = BitSlicedIndex.build(vectors_df, get_unique_work_dir(spark, "bit-slices"))
    neighbours_df = index.search(
        vectors_df.filter(col("id") % QUERY_EVERY == 0), N_NEIGHBOURS
    )
    return neighbours_df.withColumnRenamed("id", "vec_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts_df = extract_main_text(
        table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return texts_df.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "template_blocks",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. The deciding rule is in ``rule`` if it is a site rule, else in ``pattern``."""
    rules_df = url_filter.create_rules_df(
        spark, (*SITE_RULES, *url_filter.BLOCKLIST_RULES)
    )
    classified_df = url_filter.classify_urls(
        table(spark, data_dir, "pages").select("page_id", "url"), rules_df
    )
    is_site_rule = col("priority") == SITE_PRIORITY
    rule = when(is_site_rule, col("rule")).alias("rule")
    pattern = when(~is_site_rule, col("rule")).alias("pattern")
    return classified_df.select("page_id", "host", "path", rule, "verdict", pattern)


def is_held_out(doc_id: Column) -> Column:
    """Return whether an id is in the holdout set, the third of ids excluded from training and used for evaluation."""
    return coalesce(crc32(doc_id.cast("string").cast("binary")) % 3 == 1, lit(False))


def fit_toxicity_model(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the given documents and the labels in ``data_dir``, excluding the holdout set."""
    return toxicity.train_toxicity_model(
        docs_df, table(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it reaches the rejection threshold."""
    docs_df = table(spark, data_dir, "documents")
    score = fit_toxicity_model(spark, docs_df, data_dir).score(col("text"))
    scored_df = docs_df.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and from which benchmark items."""
    docs_df = table(spark, data_dir, "documents")
    benchmark_df = table(spark, data_dir, "benchmark")
    report_df = decontamination.find_contamination(docs_df, benchmark_df)
    return report_df.select(
        col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_checksums(
    docs_df: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read them back to report each document's offset and checksum.

    ``output_dir`` defaults to a new directory under the shared work directory, and ``tokenizer_dir`` to the
    ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs_df.sparkSession
    output_dir = output_dir or get_unique_work_dir(docs_df.sparkSession, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs_df, output_dir, tokenizer_path, END_ID)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`token_checksums` on all documents."""
    return token_checksums(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix with cyclic source weights 5, 2 and 1."""
    mix_plan_df = mixing.plan_mix(
        table(spark, data_dir, "documents"), mixing.cyclic_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix_plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
