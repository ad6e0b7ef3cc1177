"""Deterministic hash-based random values that depend on row values and a seed, not partitioning or task retries."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from tillsight.functions.fingerprints import null_mask

MANTISSA_BITS = 53

# Column holding the full-row hash, used as the sampling key after most other columns have been dropped.
ROW_KEY = "row_key"


def row_key(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns that distinguishes rows even if their keys and most values match."""
    return xxhash64(null_mask(columns), *columns)


def row_hash(columns: Iterable[str], seed: int, salt: str) -> Column:
    """Return a seeded 64-bit hash of the columns. Different salts give independent hashes for the same seed."""
    return xxhash64(lit(f"{salt}:{seed}"), *columns)


def uniform_hash(columns: Iterable[str], seed: int, salt: str) -> Column:
    """Hash the columns to a value in [0, 1), uniformly distributed across distinct inputs."""
    return shiftrightunsigned(
        row_hash(columns, seed, salt), 64 - MANTISSA_BITS
    ) / float(2**MANTISSA_BITS)
