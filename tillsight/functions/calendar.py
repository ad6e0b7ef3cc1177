"""Parse the supplier's week labels and derive calendar columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    substring,
    substring_index,
    unix_seconds,
    weekofyear,
    when,
)

LABEL_PREFIX = "Week Ending "
LABEL_PATTERN = rf"\A{LABEL_PREFIX}[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{2}}\z"

# Two-digit years at or above the pivot map to the 1900s, so labels span 1969 to 2068.
CENTURY_PIVOT = "69"
MAX_DATES = 36_525

SECONDS_PER_DAY = 86_400


def parse_week_ending(label: Column) -> Column:
    """Parse a ``Week Ending M-D-YY`` label into a date, returning null for malformed labels or invalid dates.

    The date parts are reordered so that a plain cast works. Parsing with a datetime pattern would be slower,
    would map every year to the 2000s and would match the prefix case-insensitively.
    """
    year = substring(label, -2, 2)
    century = when(year >= CENTURY_PIVOT, "19").otherwise("20")
    month_and_day = substring_index(substring_index(label, " ", -1), "-", 2)
    return when(
        label.rlike(LABEL_PATTERN),
        concat(century, year, lit("-"), month_and_day).try_cast("date"),
    )


def calendar_parts(date: Column) -> dict[str, Column]:
    """Return the calendar year and ISO week columns.

    The ISO week can belong to a different year: 2023-01-01 gives year 2023 and week 52.
    """
    return {
        "year": F.year(date).cast("smallint"),
        "week": weekofyear(date).cast("smallint"),
    }


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
