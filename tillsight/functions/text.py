"""Column expressions for the string fields of the sales data."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace

from tillsight.schema import MISSING_LEVEL, ROLLUP_GEOGRAPHY

# (?U) extends \s to all Unicode whitespace, including non-breaking spaces.
FIRST_TWO_WORDS = r"(?sU)\A\s*+(\S*+)\s*+(\S*+).*"


def extract_brand(description: Column) -> Column:
    """Extract the brand by concatenating the first two words of the product description, preserving case."""
    return coalesce(
        regexp_replace(description, FIRST_TWO_WORDS, "$1$2"), lit(MISSING_LEVEL)
    )


def is_rollup(geography: Column) -> Column:
    """Return whether the row is the national rollup; false for a null geography."""
    return geography.eqNullSafe(ROLLUP_GEOGRAPHY)
