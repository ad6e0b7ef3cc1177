"""Row numbers and running aggregates that scale to groups of any size.

A window function processes an entire group in one task. This module instead range-partitions the rows
into evenly sized partitions, regardless of group boundaries. Each partition is aggregated, the small set
of summaries is accumulated, and each partition then uses the aggregate of the preceding ones as its offset.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tillsight.runtime import checkpoint

GROUP = "_group"
RANGE = "_range"
SEQUENCE = "_sequence"

Aggregate = Callable[[Column], Column]


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Sort the rows within each group and materialize that order for the other functions in this module.

    Rows with equal sort keys land in the same partition, so ``order_by`` should end with a tiebreaker column.
    Range boundaries are sampled; the checkpoint prevents a task retry from producing different ones.
    """
    ordering_cols = {
        GROUP: struct(*by) if by else lit(0),
        RANGE: spark_partition_id(),
        SEQUENCE: monotonically_increasing_id(),
    }
    return checkpoint(df.orderBy(*by, *order_by).withColumns(ordering_cols))


def summarize_ranges(
    sorted_df: DataFrame,
    agg_fn: Aggregate,
    values: Mapping[str, Column],
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per group and range partition, with three aggregates for each named value.

    ``<name>_part`` covers the current partition, ``<name>_before`` the group's preceding partitions (null
    for the first) and ``<name>_total`` the whole group.
    """
    group_window = Window.partitionBy(GROUP)
    preceding_window = group_window.orderBy(RANGE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_aggs = [
        agg_fn(value).alias(f"{name}_part") for name, value in values.items()
    ]
    window_aggs = {
        f"{name}_{scope}": agg_fn(col(f"{name}_part")).over(window)
        for name in values
        for scope, window in (("before", preceding_window), ("total", group_window))
    }
    return (
        sorted_df.groupBy(GROUP, RANGE)
        .agg(*partition_aggs, *extra_aggs)
        .withColumns(window_aggs)
    )


def running_aggregate(agg_expr: Column) -> Column:
    """Evaluate an aggregate within the current group and range partition, up to and including the current row."""
    window = Window.partitionBy(GROUP, RANGE).orderBy(SEQUENCE)
    return agg_expr.over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def with_position(sorted_df: DataFrame) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, along with the ``group_size``."""
    partition_counts = summarize_ranges(
        sorted_df, F.sum, {"_rows": lit(1)}, F.min(SEQUENCE).alias("_first")
    )
    position = zeroifnull("_rows_before") + (col(SEQUENCE) - col("_first")) + 1
    return sorted_df.join(partition_counts, [GROUP, RANGE]).select(
        *sorted_df.columns,
        position.alias("position"),
        col("_rows_total").alias("group_size"),
    )


def with_running_sums(sorted_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a running sum (``<name>_so_far``) and a group total (``<name>_total``) for each column."""
    partition_sums = summarize_ranges(
        sorted_df, F.sum, {name: col(name) for name in columns}
    )
    running_sums = [
        (
            zeroifnull(f"{name}_before") + running_aggregate(F.sum(zeroifnull(name)))
        ).alias(f"{name}_so_far")
        for name in columns
    ]
    return sorted_df.join(partition_sums, [GROUP, RANGE]).select(
        *sorted_df.columns, *running_sums, *[f"{name}_total" for name in columns]
    )


def with_running_min(sorted_df: DataFrame, value: Column) -> DataFrame:
    """Add ``running_min``, the cumulative minimum of ``value`` within each group."""
    partition_mins = summarize_ranges(sorted_df, F.min, {"_least": value})
    running_min = least("_least_before", running_aggregate(F.min(value))).alias(
        "running_min"
    )
    return sorted_df.join(partition_mins, [GROUP, RANGE]).select(
        *sorted_df.columns, running_min
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, equivalent to ``row_number`` but without shuffling an entire group to one task."""
    return with_position(range_partition_and_sort(df, order_by, by)).select(
        *df.columns, "position"
    )


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn("position", row_number().over(Window.orderBy(*order_by)))
