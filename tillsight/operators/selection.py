"""Row filters and column selection, including the target leakage check."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from tillsight.schema import (
    FACT_SCHEMA,
    FEATURES,
    GRAIN,
    LEAKAGE_COLUMNS,
    SHELF_PRICE,
    TARGET,
    require_columns,
)


class LeakageError(ValueError):
    """Raised when a feature list contains the target or a column derived from it."""


def check_no_leakage(features: Iterable[str]) -> None:
    # Match case-insensitively, as Spark does when resolving column names.
    leaking_cols = [
        name for name in features if name.lower() in (TARGET, *LEAKAGE_COLUMNS)
    ]
    if leaking_cols:
        raise LeakageError(
            f"these features give the target away: {', '.join(leaking_cols)}"
        )


def select_features(
    facts_df: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, the features in their declared order, and the target as ``actual``."""
    check_no_leakage([*keep, *features])
    return with_label(facts_df).select(*keep, *features, "actual")


def with_label(facts_df: DataFrame) -> DataFrame:
    """Add ``actual``, the target cast to double, which is the label column for all models."""
    return facts_df.withColumn("actual", col(TARGET).cast("double"))


def exclude_columns(df: DataFrame, excluded_cols: Sequence[str]) -> DataFrame:
    """Drop the given columns.

    A name in neither ``df`` nor the fact schema raises an error, since a typo would silently keep the column.
    """
    require_columns([*df.columns, *FACT_SCHEMA.names], excluded_cols, "the table")
    return df.drop(*excluded_cols)


def filter_members(df: DataFrame, column: str, values: Iterable | None) -> DataFrame:
    """Filter to the given years, regions or brands. None keeps all rows; an empty list keeps none."""
    return df if values is None else df.filter(col(column).isin(list(values)))


def filter_priced(df: DataFrame, price_col: str = SHELF_PRICE) -> DataFrame:
    """Keep rows with a positive price; zero-filled or negative prices carry no information about demand."""
    return df.filter(col(price_col) > 0)


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of the given columns."""
    return df.na.drop(subset=list(columns))


def sample_input(
    facts_df: DataFrame, num_rows: int = 1, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the features of the first rows in key order, as an example of the model's expected input."""
    sort_cols = [
        asc_nulls_last(name)
        for name in dict.fromkeys((*GRAIN, *features))
        if name in facts_df.columns
    ]
    return facts_df.orderBy(*sort_cols).limit(num_rows).select(*features)
