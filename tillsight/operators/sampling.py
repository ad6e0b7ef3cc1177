"""Deterministic splits, folds and samples that are independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    explode_outer,
    floor,
    inline,
    least,
    log2,
    struct,
    when,
    zeroifnull,
)

from tillsight.functions.draws import MANTISSA_BITS, ROW_KEY, row_key, uniform_hash
from tillsight.operators.cleaning import clean_rows
from tillsight.runtime import join_group_summary, checkpoint
from tillsight.schema import FACT_SCHEMA

SEED = 42
N_FOLDS = 5
TEST_YEAR = 2022
TEST_FRACTION = 0.2
SPLIT_SEED = 5
SAMPLE_SIZE = 50_000

# Hash values are bucketed on a log scale; each bucket holds about 9% more rows than the previous one.
TIERS_PER_HALVING = 8

# Oversampling factor for raw rows, and the multiplier for the sampling fraction when too few clean rows remain.
OVERDRAW, WIDENING = 2, 8


def with_temporal_split(df: DataFrame, test_year: int = TEST_YEAR) -> DataFrame:
    """Add ``split``: 'train' for years before ``test_year``, otherwise 'holdout'."""
    return df.withColumn(
        "split", when(col("year") < test_year, "train").otherwise("holdout")
    )


def split_by_year(
    df: DataFrame, test_year: int = TEST_YEAR
) -> tuple[DataFrame, DataFrame]:
    """Return the training and holdout sets. The holdout set also includes weeks after the test year."""
    return df.filter(col("year") < test_year), df.filter(col("year") >= test_year)


def with_row_key(df: DataFrame) -> DataFrame:
    """Add ``row_key`` if missing: a hash of the fact columns, or of all columns for other schemas.

    Random assignments derive from it, so only identical rows are forced together, even under a hot key.
    """
    if ROW_KEY in df.columns:
        return df
    has_fact_columns = set(FACT_SCHEMA.names) <= set(df.columns)
    return df.withColumn(
        ROW_KEY, row_key(FACT_SCHEMA.names if has_fact_columns else df.columns)
    )


def with_random_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``is_test``, true for about ``test_fraction`` of the rows."""
    is_test = uniform_hash([ROW_KEY], seed, "split") < test_fraction
    return with_row_key(df).select(*df.columns, is_test.alias("is_test"))


def with_folds(df: DataFrame, num_folds: int = N_FOLDS, seed: int = SEED) -> DataFrame:
    """Add ``fold``, from 1 to ``num_folds``, with roughly equal fold sizes."""
    fold = (uniform_hash([ROW_KEY], seed, "fold") * num_folds).cast("int") + 1
    return with_row_key(df).select(*df.columns, fold.alias("fold"))


def sample_rows(
    df: DataFrame,
    size: int,
    seed: int = SEED,
    by: Sequence[str] = (),
    id_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Sample exactly ``size`` rows per group without replacement, keeping all rows of smaller groups.

    The rows with the lowest hash values are selected. A first pass counts rows per hash bucket to find
    the cutoff, so that only slightly more than ``size`` rows per group are sorted.
    """
    id_cols = id_cols or df.columns
    # The generator blocks pushdown of filters on the hash. Pushed below a wide projection, a filter on this
    # many columns makes the optimizer infer exponentially many constraints.
    hashed_df = df.withColumn(
        "_draw", explode_outer(array(uniform_hash(id_cols, seed, "sample")))
    )
    bucketed_df = hashed_df.withColumn(
        "_tier", floor(log2(col("_draw") + 2.0**-MANTISSA_BITS) * TIERS_PER_HALVING)
    )

    bucket_window = Window.partitionBy(*by).orderBy("_tier")
    bucket_counts_df = bucketed_df.groupBy(*by, "_tier").agg(count("*").alias("_rows"))
    offsets_df = bucket_counts_df.withColumn(
        "_below", F.sum("_rows").over(bucket_window) - col("_rows")
    )
    cutoff_df = (
        offsets_df.filter(col("_below") < size)
        .groupBy(*by)
        .agg(F.max("_tier").alias("_last_tier"))
    )

    candidates_df = join_group_summary(bucketed_df, cutoff_df, by).filter(
        col("_tier") <= col("_last_tier")
    )
    # Duplicate rows share a hash, so collapse them into counts before the sort and expand them afterwards.
    distinct_df = candidates_df.groupBy("_draw", *df.columns).agg(
        count("*").alias("_copies")
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_draw", *df.columns)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    copies_to_keep = least(
        "_copies", size - zeroifnull(F.sum("_copies").over(preceding_window))
    )
    sampled_df = distinct_df.withColumn("_taken", copies_to_keep).filter(
        col("_taken") > 0
    )
    return sampled_df.select(
        inline(array_repeat(struct(*df.columns), col("_taken").cast("int")))
    )


def sample_clean_rows(
    raw_df: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` clean rows from a raw extract (all if it has fewer), cleaning only the candidates.

    Duplicate raw rows share a hash, so the clean rows with the lowest hashes come from the raw rows with the
    lowest hashes. If too few remain after cleaning, the sampling fraction is increased, up to the full extract.
    """
    hashed_df = raw_df.withColumn("_draw", uniform_hash(raw_df.columns, seed, "sample"))
    fraction = OVERDRAW * size / max(raw_df.count(), 1)
    while True:
        candidates_df = checkpoint(
            clean_rows(hashed_df.filter(col("_draw") < fraction))
        )
        if fraction >= 1 or candidates_df.count() >= size:
            return (
                candidates_df.orderBy("_draw", *raw_df.columns)
                .limit(size)
                .drop("_draw")
            )
        fraction *= WIDENING
