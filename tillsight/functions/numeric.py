"""Numeric expressions and aggregates that handle null, constant and non-finite input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, format_string, lit, var_pop, var_samp, when

CLAMP_NOTE = "model returned %.1f; clamped to 0 (unit sales cannot be negative)"


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity, so one comparison suffices."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def has_multiple_values(value: Column) -> Column:
    """Return whether the group contains at least two distinct values.

    Checking the variance is unreliable because merging partial aggregates introduces floating-point error.
    """
    return F.min(value) < F.max(value)


def population_variance(value: Column) -> Column:
    """Return the group's population variance, exactly 0 for a constant group."""
    return var_pop(value) * has_multiple_values(value).cast("double")


def sample_variance(value: Column) -> Column:
    """Return the group's sample variance, exactly 0 for a constant group and null for a single row."""
    return var_samp(value) * has_multiple_values(value).cast("double")


def sum_or_zero(value: Column) -> Column:
    """Return the group's sum, or 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def clamp_to_zero(prediction: Column) -> Column:
    """Clamp negative predictions to 0. Unlike ``greatest``, this preserves nulls."""
    return when(prediction < 0, 0.0).otherwise(prediction)


def clamp_prediction(prediction: Column) -> dict[str, Column]:
    """Return the clamped, rounded prediction and a note that reports the raw value if it was negative."""
    return {
        "predicted_unit_sales": F.round(clamp_to_zero(prediction), 2),
        "note": when(prediction < 0, format_string(CLAMP_NOTE, prediction)).when(
            prediction >= 0, "ok"
        ),
    }
