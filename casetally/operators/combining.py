"""Joins, unions and roll-ups.

No join here uses a broadcast hint. Dimensions grow with the number of places, so Spark broadcasts a side only
when its measured size is under the session's threshold, and otherwise shuffles and splits skewed partitions.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.predicates import all_not_null
from casetally.operators.cleaning import fill_null_measures, rename_columns


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


class Feed(NamedTuple):
    """A source DataFrame, a validity predicate on its raw rows, and a repair transform for the valid rows."""

    rows: DataFrame
    valid: Column
    repair: Callable[[DataFrame], DataFrame] = lambda df: df


def union_feeds(feeds: Sequence[Feed]) -> DataFrame:
    """Union the valid rows of each feed. Filtering before the repair step allows predicate pushdown to the scan."""
    return union_all(*[feed.repair(feed.rows.filter(feed.valid)) for feed in feeds])


def sum_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum measures per key. Rows with a null key are dropped, and null measures count as 0."""
    sums = (
        df.filter(all_not_null(keys))
        .groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    return fill_null_measures(sums, measures)


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join facts to a dimension. Unmatched facts get nulls, and multiple matches produce one row each."""
    return facts.join(dimension, list(on), "left")


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_suffix: str = "",
    right_suffix: str = "",
    how: str = "left",
) -> DataFrame:
    """Join on ``keys``, adding each side's suffix to the non-key columns present on both sides."""
    shared = [
        column
        for column in left.columns
        if column in right.columns and column not in keys
    ]
    if shared and left_suffix == right_suffix:
        raise ValueError(
            f"Both sides have {shared}; give different suffixes to tell them apart"
        )
    left = rename_columns(left, {column: column + left_suffix for column in shared})
    right = rename_columns(right, {column: column + right_suffix for column in shared})
    return left.join(right, list(keys), how)


def update_cells(
    base: DataFrame, updates: DataFrame, keys: Sequence[str], changed: str | None = None
) -> DataFrame:
    """Overwrite values in ``base`` with the non-null values in ``updates``, which must have one row per key.

    No rows are inserted or deleted. If given, ``changed`` names an output column counting the changed values per row.
    """
    update_columns = [
        column
        for column in base.columns
        if column in updates.columns and column not in keys
    ]
    merged_values = {
        column: F.coalesce(f"{column}_update", column) for column in update_columns
    }
    output_columns = [
        (
            merged_values[column].alias(column)
            if column in merged_values
            else F.col(column)
        )
        for column in base.columns
    ]
    if changed:
        change_flags = [
            (~value.eqNullSafe(F.col(column))).cast("int")
            for column, value in merged_values.items()
        ]
        output_columns.append(sum(change_flags, F.lit(0)).alias(changed))
    return join_with_suffixes(base, updates, keys, right_suffix="_update").select(
        *output_columns
    )


def subtract_aligned(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    side_names: tuple[str, str] | None = None,
) -> DataFrame:
    """Subtract ``right`` from ``left`` element-wise over a full outer join; null where either lacks the key or column.

    With ``side_names``, a ``found_in`` column holds the name of the only side that has the key, or ``both``.
    """
    differences = [
        (
            (F.col(column) - F.col(f"{column}_right")).alias(column)
            if column in left.columns and column in right.columns
            else F.lit(None).cast(dtype).alias(column)
        )
        for column, dtype in dict(left.dtypes + right.dtypes).items()
        if column not in keys
    ]
    left, right = (side.withColumn("_found", F.lit(True)) for side in (left, right))
    aligned = join_with_suffixes(left, right, keys, right_suffix="_right", how="full")
    if side_names is None:
        return aligned.select(*keys, *differences)
    found_in = F.when(F.isnull("_found_right"), side_names[0]).when(
        F.isnull("_found"), side_names[1]
    )
    return aligned.select(
        *keys, found_in.otherwise("both").alias("found_in"), *differences
    )
