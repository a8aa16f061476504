"""Projections, key corrections, filters and deduplication."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.predicates import all_null, all_of, any_of, is_in


def select_by_position(
    df: DataFrame, positions: Sequence[int] | slice, keys: Sequence[str] = ()
) -> DataFrame:
    """Select ``keys`` and the non-key columns at zero-based ``positions``. A slice may extend past the last column."""
    non_key_columns = [column for column in df.columns if column not in keys]
    selected = (
        non_key_columns[positions]
        if isinstance(positions, slice)
        else [non_key_columns[index] for index in positions]
    )
    return df.select(*keys, *selected)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so two can swap names. Columns not in ``mapping`` are unchanged."""
    return df.toDF(*[mapping.get(column, column) for column in df.columns])


def overwrite_key(
    df: DataFrame, column: str, value: object, condition: Column
) -> DataFrame:
    """Set ``column`` to ``value`` on rows matching ``condition``, overwriting any existing value."""
    return df.withColumn(
        column, F.when(condition, F.lit(value)).otherwise(F.col(column))
    )


def fill_null_key(
    df: DataFrame, column: str, value: object, condition: Column
) -> DataFrame:
    """Fill nulls in ``column`` with ``value`` on rows matching ``condition``."""
    return overwrite_key(df, column, value, condition & F.isnull(column))


def replace_aliases(
    df: DataFrame, column: str, aliases: Mapping[str, str]
) -> DataFrame:
    """Replace each alias in ``column`` with its canonical name."""
    return df.replace(dict(aliases), subset=[column]) if aliases else df


def fill_null_measures(
    df: DataFrame, measures: Sequence[str], value: int = 0
) -> DataFrame:
    """Fill null measures with ``value``."""
    return df.withColumns(
        {measure: F.coalesce(measure, F.lit(value)) for measure in measures}
    )


def split_by_value(
    df: DataFrame, column: str, value: object
) -> tuple[DataFrame, DataFrame]:
    """Split into the rows where ``column`` equals ``value`` and all other rows, using null-safe equality."""
    matches = F.col(column).eqNullSafe(value)
    return df.filter(matches), df.filter(~matches)


def filter_date_range(
    df: DataFrame, column: str, start: date = date.min, end: date = date.max
) -> DataFrame:
    """Keep the rows dated from ``start`` to ``end``, inclusive."""
    return df.filter(F.col(column).between(start, end))


def keep_values(
    df: DataFrame, column: str, values: Iterable[object] | DataFrame
) -> DataFrame:
    """Keep the rows whose ``column`` is in ``values``, either a list or a DataFrame with a column of the same name."""
    if isinstance(values, DataFrame):
        return df.join(values, column, "left_semi").select(*df.columns)
    return df.filter(is_in(column, values))


def drop_values(df: DataFrame, column: str, values: Iterable[object]) -> DataFrame:
    """Drop the rows whose ``column`` is in ``values``. Rows with a null are kept."""
    return df.filter(~is_in(column, values))


def select_series(df: DataFrame, column: str, value: object) -> DataFrame:
    """Filter to a single series and drop the column that identifies it."""
    return df.filter(F.col(column) == value).drop(column)


def drop_by_keys(
    df: DataFrame, excluded_keys: Iterable[tuple] | DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the rows whose keys are in a short list or a DataFrame of any size. Unmatched keys are ignored."""
    if isinstance(excluded_keys, DataFrame):
        return df.join(excluded_keys, list(keys), "left_anti").select(*df.columns)
    is_excluded = any_of(
        all_of(
            F.col(key).eqNullSafe(value)
            for key, value in zip(keys, key_values, strict=True)
        )
        for key_values in excluded_keys
    )
    return df.filter(~is_excluded)


def filter_all_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows in which all of ``columns`` are null."""
    return df.filter(all_null(columns))


def distinct_on_columns(
    df: DataFrame, columns: Sequence[str], copies: str | None = None
) -> DataFrame:
    """Return one row per distinct combination of ``columns``, treating nulls as equal. Other columns are dropped.

    Rows are deduplicated map-side before the shuffle, so a heavily duplicated row does not cause skew.
    If given, ``copies`` names an output column for the number of occurrences of each row.
    """
    projected = df.select(*columns)
    if copies is not None:
        return projected.groupBy(*columns).agg(F.count("*").alias(copies))
    # Spark deduplicates map-side automatically in batch queries, but not in streaming queries.
    return (
        projected.mapInArrow(_distinct_per_batch, projected.schema)
        if projected.isStreaming
        else projected
    ).distinct()


def _distinct_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def dedupe_rows(df: DataFrame, copies: str | None = None) -> DataFrame:
    """Deduplicate on all columns. See :func:`distinct_on_columns`."""
    return distinct_on_columns(df, df.columns, copies)
