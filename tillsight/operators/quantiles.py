"""Exact quantiles and equal-frequency bins over groups of any size.

Spark's ``percentile`` collects every distinct value of a group in a single task's memory. This module counts
values first, range-partitions the counts, and searches only the partitions that contain a target rank.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    expr,
    greatest,
    lit,
    size,
    when,
)

from tillsight.operators.ordering import (
    GROUP,
    RANGE,
    running_aggregate,
    range_partition_and_sort,
    summarize_ranges,
)
from tillsight.runtime import join_group_summary

VALUE, COUNT = "_value", "_count"

Probability = Fraction | float


def sorted_histogram(
    df: DataFrame, column: str, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute row counts and extra aggregates per group and non-null value, range-partitioned and sorted."""
    grouped = df.filter(col(column).isNotNull()).groupBy(
        *by, col(column).cast("double").alias(VALUE)
    )
    return range_partition_and_sort(
        grouped.agg(count("*").alias(COUNT), *extra_aggs), [VALUE], by
    )


def histogram_quantiles(
    histogram_df: DataFrame,
    probabilities: Sequence[Probability],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return a ``quantiles`` array per group, linearly interpolated at positions (n - 1) * q.

    Positions use integer arithmetic, so a position that falls on a row returns that row's exact value.
    """
    fractions = [Fraction(str(probability)) for probability in probabilities]
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError("probabilities must lie between 0 and 1")
    positions = [
        (f"(_rows_total - 1) * {fraction.numerator}", fraction.denominator)
        for fraction in fractions
    ]

    counts_df = summarize_ranges(histogram_df, F.sum, {"_rows": col(COUNT)}).na.fill(
        0, ["_rows_before"]
    )
    in_range = "BETWEEN _rows_before - 1 AND _rows_before + _rows_part - 1"
    target_ranges_df = counts_df.filter(
        " OR ".join(f"{numer} DIV {denom} {in_range}" for numer, denom in positions)
    )
    first_rank = col("_rows_before") + running_aggregate(F.sum(COUNT)) - col(COUNT)
    ranked_df = histogram_df.join(target_ranges_df, [GROUP, RANGE]).withColumn(
        "_rank", first_rank
    )

    def quantile_sql(numer: str, denom: int) -> str:
        lower = f"max(IF(_rank <= {numer} DIV {denom}, {VALUE}, NULL))"
        upper = f"max(IF(_rank <= ({numer} + {denom - 1}) DIV {denom}, {VALUE}, NULL))"
        return f"IF({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * (max({numer} % {denom}) / {denom}))"

    return ranked_df.groupBy(*by).agg(
        array(*[expr(quantile_sql(*pos)) for pos in positions]).alias("quantiles")
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[Probability],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return a ``quantiles`` array per group, computed over the column's non-null values."""
    return histogram_quantiles(sorted_histogram(df, column, by), probabilities, by)


def histogram_edges(
    histogram_df: DataFrame, num_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the deduplicated equal-frequency bin ``edges`` per group, from minimum to maximum."""
    quantiles_df = histogram_quantiles(
        histogram_df, [Fraction(i, num_bins) for i in range(num_bins + 1)], by
    )
    return quantiles_df.select(*by, array_distinct("quantiles").alias("edges"))


def count_edges_below(value: Column, edges: Column) -> Column:
    """Count the edges that are strictly less than the value."""
    return size(F.filter(edges, lambda edge: edge < value))


def bin_index(value: Column, edges: Column) -> Column:
    """Return the zero-based index of the value's right-closed bin, or null if there is only one edge."""
    return when(
        value.isNotNull() & (size(edges) > 1),
        greatest(count_edges_below(value, edges) - 1, lit(0)),
    )


def with_quantile_bins(
    df: DataFrame, column: str, num_bins: int, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's equal-frequency bin within its group. Unlike with ``ntile``, ties share a bin."""
    edges_df = histogram_edges(sorted_histogram(df, column, by), num_bins, by)
    return join_group_summary(df, edges_df, by).select(
        *df.columns, bin_index(col(column), col("edges")).alias(output_col)
    )
