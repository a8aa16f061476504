"""Numeric expressions that return null instead of an error or NaN when the result is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null unless ``denominator`` is positive."""
    return numerator / F.when(denominator > 0, denominator)


def per_100k(count: Column, population: Column) -> Column:
    """Return ``count`` per 100,000 people, or null unless ``population`` is positive."""
    return safe_divide(count.cast("double") * 100_000, population)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to the range from ``lower`` to ``upper``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def log_count(count: Column) -> Column:
    """Return ``ln(1 + count)``, treating negative counts as 0 and preserving nulls."""
    return F.log1p(F.when(count < 0, 0).otherwise(count))


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted, non-empty array, averaging the two middle elements if its length is even."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)).cast("double")
        + F.get(values, F.shiftright(size, 1))
    ) / 2


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation as an aggregate over non-null pairs; return null if either column is constant.

    ``corr`` raises on a constant column in ANSI mode, and merging partial aggregates can give a constant column
    a variance just above 0. The formula is therefore explicit, and constant columns are detected from min and max.
    """
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.sqrt(F.covar_pop(x, x) * F.covar_pop(y, y)))
    return F.when(both_vary, clamp(finite_or_null(r), -1.0, 1.0))
