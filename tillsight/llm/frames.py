"""Shared DataFrame helpers for passing through input columns and for ordered operations on large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    lit,
    spark_partition_id,
    sqrt,
    struct,
    zeroifnull,
)

from tillsight.runtime import broadcast_if_small, materialize

ROW = "row"


def pack_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add working ``columns`` next to it, avoiding name collisions."""
    return df.select(
        struct("*").alias(ROW),
        *[column.alias(name) for name, column in columns.items()]
    )


def unpack_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Restore the packed columns and append ``extra_columns``, which replace any packed column of the same name."""
    passthrough_columns = [
        name
        for name in df.schema[ROW].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *[col(ROW)[name].alias(name) for name in passthrough_columns], *extra_columns
    )


def assign_bucket(fraction: Column, n_rows: Column) -> Column:
    """Map a fraction in [0, 1] to one of about ``sqrt(n_rows)`` buckets, balancing bucket count and bucket size."""
    return floor(fraction * ceil(sqrt(n_rows)))


def with_prefix_sum(
    df: DataFrame,
    name: str,
    value: Column,
    group_by: str,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each group, without a window over all of the group's rows.

    The input needs a ``bucket`` column that is non-decreasing in ``order_by``. Neither it nor the group key may be
    null. Each window partition then holds either the rows of one bucket or one subtotal per bucket.
    """

    def exclusive_sum(column: Column, window: WindowSpec) -> Column:
        return zeroifnull(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    totals = df.groupBy(group_by, "bucket").agg(F.sum(value).alias("_total"))
    offsets = totals.withColumn(
        "_offset",
        exclusive_sum(col("_total"), Window.partitionBy(group_by).orderBy("bucket")),
    )
    local_sums = df.withColumn(
        "_local",
        exclusive_sum(value, Window.partitionBy(group_by, "bucket").orderBy(*order_by)),
    )
    joined = local_sums.join(offsets, [group_by, "bucket"])
    return joined.select(*df.columns, (col("_offset") + col("_local")).alias(name))


def with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add ``copy``, a zero-based index among rows with the same ``identity``, so the two columns form a unique key.

    Only duplicated rows are shuffled for numbering. They are bucketed by input partition, so this scales to any
    number of duplicates per key.
    """
    duplicate_keys = materialize(
        df.groupBy("identity").count().filter(col("count") > 1).select("identity")
    )
    first_index = lit(0).cast("long")
    if duplicate_keys.isEmpty():
        return df.withColumn("copy", first_index)
    duplicate_keys = broadcast_if_small(duplicate_keys)
    duplicates = materialize(
        df.join(duplicate_keys, "identity", "left_semi").withColumn(
            "bucket", spark_partition_id()
        )
    )
    numbered = with_prefix_sum(duplicates, "copy", lit(1), "identity", ["bucket"]).drop(
        "bucket"
    )
    return (
        df.join(duplicate_keys, "identity", "left_anti")
        .withColumn("copy", first_index)
        .unionByName(numbered)
    )
