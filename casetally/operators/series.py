"""Time series transformations.

A series has at most one row per day, so every window partition and array here is bounded by the date range,
however many raw rows a place or state has. Aggregate raw rows to that grain first.
"""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casetally.functions.numbers import sorted_median
from casetally.functions.predicates import all_null
from casetally.names import CUMULATIVE_SUFFIX


def series_window(keys: Sequence[str], order: str = "report_date") -> WindowSpec:
    """Return a window partitioned by series and ordered by time."""
    return Window.partitionBy(*keys).orderBy(order)


def day_range_window(
    keys: Sequence[str], start: int, end: int, order: str = "report_date"
) -> WindowSpec:
    """Return a per-series window spanning ``start`` to ``end`` calendar days from the current row, inclusive."""
    return (
        Window.partitionBy(*keys).orderBy(F.unix_date(order)).rangeBetween(start, end)
    )


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: str = "report_date",
) -> DataFrame:
    """Return the latest row per series, using an aggregation so each task shuffles only one row per series."""
    return df.groupBy(*keys).agg(
        F.max(order).alias(order),
        *[F.max_by(name, order).alias(name) for name in columns],
    )


def with_lag_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: str = "report_date",
    periods: int = 1,
    suffix: str = "_before",
) -> DataFrame:
    """Add a suffixed copy of each of ``columns``, lagged by ``periods`` rows within the series."""
    window = series_window(keys, order)
    return df.withColumns(
        {column + suffix: F.lag(column, periods).over(window) for column in columns}
    )


def fill_null_baseline(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill ``columns`` with zero in rows where all of them are null. Partially null rows are left unchanged."""
    is_all_null = all_null(columns)
    return df.withColumns(
        {column: F.when(is_all_null, 0).otherwise(F.col(column)) for column in columns}
    )


def to_increments(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    order: str = "report_date",
    suffix: str = CUMULATIVE_SUFFIX,
) -> DataFrame:
    """Convert cumulative measures to increments, keeping the cumulative values in suffixed columns.

    The baseline is the series' previous row, regardless of date gaps, or zero for the first row. Downward revisions
    produce negative increments, so that increments always sum to the cumulative value.
    """
    baselines = [f"{measure}_baseline" for measure in measures]
    lagged_df = fill_null_baseline(
        with_lag_columns(df, keys, measures, order, suffix="_baseline"), baselines
    )
    return lagged_df.select(
        *[column for column in df.columns if column not in measures],
        *[
            (F.col(measure) - F.col(baseline)).alias(measure)
            for measure, baseline in zip(measures, baselines)
        ],
        *[F.col(measure).alias(measure + suffix) for measure in measures],
    )


def assign_run_numbers(
    df: DataFrame, keys: Sequence[str], continues: Column, order: str = "report_date"
) -> DataFrame:
    """Add ``run_no``, which increments within a series at every row where ``continues`` is false or null."""
    flagged_df = df.withColumn("run_no", F.when(continues, 0).otherwise(1))
    return flagged_df.withColumn(
        "run_no", F.sum("run_no").over(series_window(keys, order))
    )


def fill_missing_dates(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Expand a cumulative series to one row per day between its first and last report.

    ``reported`` flags the days present in the input, ``<measure>_carried`` is the forward-filled value, and
    ``new_spread`` distributes each increment evenly over the days it covers.
    """
    value = F.col(measure)
    previous_value = F.col(f"{measure}_before")
    days_covered = F.coalesce(F.datediff("report_date", "report_date_before"), F.lit(1))
    exploded_df = with_lag_columns(df, keys, ["report_date", measure]).withColumn(
        "days_back", F.explode(F.sequence(days_covered - 1, F.lit(0)))
    )
    is_reported = F.col("days_back") == 0
    return exploded_df.select(
        *keys,
        F.date_sub("report_date", "days_back").alias("report_date"),
        is_reported.alias("reported"),
        F.when(is_reported, value)
        .otherwise(previous_value)
        .alias(f"{measure}_carried"),
        ((value - F.coalesce(previous_value, F.lit(0))) / days_covered).alias(
            "new_spread"
        ),
    )


def with_rolling_median(
    df: DataFrame, keys: Sequence[str], column: str, radius: int
) -> DataFrame:
    """Add ``<column>_median``, the centred rolling median of a non-null column over ``radius`` rows on each side.

    The window shrinks symmetrically near the ends of a series, so a non-decreasing series is unchanged.
    """
    window = series_window(keys)
    pairs = [
        (F.lag(column, offset).over(window), F.lead(column, offset).over(window))
        for offset in range(1, radius + 1)
    ]
    complete_pairs = [
        F.when(F.isnull(lag + lead), F.array()).otherwise(F.array(lag, lead))
        for lag, lead in pairs
    ]
    windowed_df = df.withColumn(
        "_values", F.sort_array(F.concat(F.array(column), *complete_pairs))
    )
    return windowed_df.select(
        *df.columns, sorted_median(F.col("_values")).alias(f"{column}_median")
    )


def fit_per_series(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    fit_func: Callable[..., tuple | None],
    schema: str,
    order: str = "report_date",
) -> DataFrame:
    """Apply a NumPy function to each series, for logic a window cannot express. Returns one row per series.

    ``fit_func`` receives the days since the Unix epoch, then each of ``columns``, as time-ordered arrays with NaN for
    null. It returns the values of the columns in ``schema``, or ``None`` if the series has no result. Series are
    sent to Python as rows of arrays, thousands per batch, which is much cheaper than one group at a time.
    """
    points = F.sort_array(
        F.collect_list(F.struct(F.unix_date(order).alias("days"), *columns))
    )
    series_df = df.groupBy(*keys).agg(points.alias("points"))
    arrays_df = series_df.select(
        *keys, *[F.col("points")[name].alias(name) for name in ("days", *columns)]
    )
    result_schema = StructType(
        [*series_df.select(*keys).schema, *StructType.fromDDL(schema)]
    )

    def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = (
                (row[: len(keys)], fit_func(*row[len(keys) :]))
                for row in batch.itertuples(index=False, name=None)
            )
            if results := [key + values for key, values in fits if values is not None]:
                yield pd.DataFrame(results, columns=result_schema.names)

    return arrays_df.mapInPandas(fit_batches, result_schema)


def transform_per_series(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    func: Callable[..., tuple],
    schema: str,
) -> DataFrame:
    """Like :func:`fit_per_series`, with one row per day: ``func`` returns an array of days and one per column."""
    fields = StructType.fromDDL(schema)
    array_ddl = ", ".join(
        f"{field.name} array<{field.dataType.simpleString()}>" for field in fields
    )
    series_df = fit_per_series(df, keys, columns, func, f"day array<int>, {array_ddl}")
    daily_df = series_df.select(*keys, F.inline(F.arrays_zip("day", *fields.names)))
    return daily_df.select(
        *keys, F.date_from_unix_date("day").alias("report_date"), *fields.names
    )
