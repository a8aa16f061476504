"""Tests for time series operators."""

import pytest
from pyspark.sql import functions as F

from casetally.operators import series
from tests.support import day, rows


def create_series_df(spark, values, days=None):
    records = [
        ("a", day(offset), value)
        for offset, value in zip(days or range(len(values)), values)
    ]
    return spark.createDataFrame(
        records[::-1], "key string, report_date date, cases bigint"
    )


def collect_in_date_order(df, column):
    return [row[1] for row in rows(df, "report_date", column)]


def test_lag_stays_within_series_and_spans_date_gaps(spark):
    df = create_series_df(spark, [1, 2, 3], days=[0, 1, 30]).union(
        create_series_df(spark, [9]).withColumn("key", F.lit("b"))
    )
    lagged_df = series.with_lag_columns(df, ["key"], ["cases"])
    assert rows(lagged_df, "cases", "cases_before") == [
        (1, None),
        (2, 1),
        (3, 2),
        (9, None),
    ]


def test_increments_start_from_zero_and_may_be_negative(spark):
    increments_df = series.to_increments(
        create_series_df(spark, [100, 150, 145]), ["key"], ["cases"]
    )
    assert collect_in_date_order(increments_df, "cases") == [100, 50, -5]
    assert collect_in_date_order(increments_df, "cases_cumulative") == [100, 150, 145]


@pytest.mark.parametrize(
    ("middle", "expected"),
    [
        ((None, 2), [(5, 1), (None, 1), (None, 1)]),
        ((None, None), [(5, 1), (None, None), (7, 3)]),
    ],
)
def test_baseline_defaults_to_zero_only_when_all_measures_are_null(
    spark, middle, expected
):
    records = [
        ("a", day(offset), *counts)
        for offset, counts in enumerate([(5, 1), middle, (7, 3)])
    ]
    df = spark.createDataFrame(
        records, "key string, report_date date, cases int, deaths int"
    )
    increments_df = series.to_increments(df, ["key"], ["cases", "deaths"])
    assert [
        row[1:] for row in rows(increments_df, "report_date", "cases", "deaths")
    ] == expected


def test_non_consecutive_repeated_value_starts_new_run(spark):
    is_unchanged = F.col("cases") == F.lag("cases").over(series.series_window(["key"]))
    runs_df = series.assign_run_numbers(
        create_series_df(spark, [4, 4, 5, 4, 4]), ["key"], continues=is_unchanged
    )
    assert collect_in_date_order(runs_df, "run_no") == [1, 1, 2, 3, 3]


def test_fill_missing_dates_forward_fills_counts_and_distributes_increments(spark):
    filled_df = series.fill_missing_dates(
        create_series_df(spark, [10, 16, 15], days=[0, 3, 5]), ["key"], "cases"
    )
    assert collect_in_date_order(filled_df, "reported") == [
        True,
        False,
        False,
        True,
        False,
        True,
    ]
    assert collect_in_date_order(filled_df, "cases_carried") == [10, 10, 10, 16, 16, 15]
    assert collect_in_date_order(filled_df, "new_spread") == [10, 2, 2, 2, -0.5, -0.5]


def test_rolling_median_removes_outlier_and_preserves_monotonic_series(spark):
    def smooth(values):
        return collect_in_date_order(
            series.with_rolling_median(
                create_series_df(spark, values), ["key"], "cases", 2
            ),
            "cases_median",
        )

    assert smooth([1, 2, 4, 8, 16, 32]) == [1, 2, 4, 8, 16, 32]
    assert smooth([10, 11, 120, 13, 14]) == [10, 11, 13, 14, 14]


def test_fit_per_series_passes_values_in_date_order_and_drops_none_results(spark):
    df = create_series_df(spark, [3, 1, 2], days=[0, 2, 9]).union(
        create_series_df(spark, [9]).withColumn("key", F.lit("b"))
    )

    def get_span_and_values(days, cases):
        return (days[-1] - days[0], cases) if len(days) > 1 else None

    fitted_df = series.fit_per_series(
        df, ["key"], ["cases"], get_span_and_values, "span int, values array<bigint>"
    )
    assert rows(fitted_df) == [("a", 9, [3, 1, 2])]
