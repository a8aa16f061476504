"""Null-safe predicates that are always true or false, so negating one in a filter never drops rows with nulls."""

import operator
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_null(columns: Iterable[str]) -> Column:
    """Check whether all of the columns are null."""
    return all_of(F.isnull(column) for column in columns)


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all of the columns are non-null."""
    return all_of(F.isnotnull(column) for column in columns)


def is_in(column: str, values: Iterable[object]) -> Column:
    """Check whether the column's value is in ``values``. Null never matches."""
    return F.isnotnull(column) & F.col(column).isin(*values)


def is_in_large_list(column: str, values: Iterable[int | date]) -> Column:
    """Like :func:`is_in`, for hundreds of integers or dates, which ``isin`` would send to the JVM one at a time."""
    literals = [
        f"DATE '{value}'" if isinstance(value, date) else f"{value:d}L"
        for value in values
    ]
    return (
        F.expr(f"`{column}` IS NOT NULL AND `{column}` IN ({', '.join(literals)})")
        if literals
        else F.lit(False)
    )
