"""Compact row fingerprints for comparing rows without shuffling every column."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

MASK_BITS = 63


def _null_mask_sql(columns: Sequence[str]) -> str:
    if len(columns) > MASK_BITS:
        raise ValueError(f"a null mask covers at most {MASK_BITS} columns")
    return " | ".join(
        f"shiftleft(bigint(`{name}` IS NULL), {index})"
        for index, name in enumerate(columns)
    )


def null_mask(columns: Sequence[str]) -> Column:
    """Return an integer bitmask with bit ``i`` set when the column at index ``i`` is null."""
    return expr(_null_mask_sql(columns))


def fingerprint(columns: Sequence[str]) -> dict[str, Column]:
    """Return a 128-bit hash of the columns as two 64-bit expressions, keyed by column name.

    The probability of any collision among a trillion distinct rows is about 1e-15. Spark's hash skips
    nulls, so the null mask is included to distinguish (null, 1) from (1, null).
    """
    hash_args = ", ".join([_null_mask_sql(columns), *[f"`{name}`" for name in columns]])
    return {
        f"_fingerprint_{salt}": expr(f"xxhash64({salt}, {hash_args})")
        for salt in (1, 2)
    }
