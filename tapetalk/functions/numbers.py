"""Numeric helpers for calculations that must be deterministic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    expr,
    lit,
    rint,
    stddev_pop,
    try_divide,
    when,
)

# Scores are stored as fixed-point integers with four decimal places, so sums are exact regardless
# of row order.
SCORE_UNITS = 10_000


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(column: str) -> Column:
    """Return false for null, NaN and +/-infinity. Uses plain comparisons to allow predicate pushdown."""
    return expr(
        f"`{column}` IS NOT NULL AND `{column}` > double('-inf') AND `{column}` < double('inf')"
    )


def finite_or_null(column: str) -> Column:
    return when(is_finite(column), col(column))


def round_to_cents(value: Column) -> Column:
    """Round to cents using half-even rounding on the scaled double, as NumPy does. Never returns -0.0.

    ``round`` and ``bround`` use the decimal representation instead and turn 1.015 into 1.02, not 1.01.
    """
    return rint(value * 100) / 100 + 0.0


def mean_score(total_units: Column | str, weight: Column | str | int = 1) -> Column:
    """Compute the mean score from summed score units and total weight; null if the weight is zero or null."""
    weight = lit(weight) if isinstance(weight, int) else as_column(weight)
    return try_divide(
        as_column(total_units).cast("double"), weight.cast("double") * SCORE_UNITS
    )


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate function: return whether the group has more than one distinct value."""
    return F.min(value) < F.max(value)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate function: return the Pearson correlation of two non-null columns, or null if either is constant."""
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_multiple_values(x) & has_multiple_values(y), clamp(correlation, -1.0, 1.0)
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
