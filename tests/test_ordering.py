"""Tests for ordered scans over groups spanning many range partitions, compared with standard window functions."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from casetally.operators.ordering import (
    diff_consecutive_rows,
    scan_in_order,
    sort_by_keys,
)
from tests.support import rows

pytestmark = pytest.mark.usefixtures("scattered")


@pytest.mark.parametrize("groups", [[], ["team"]])
@pytest.mark.parametrize("cut_groups", [True, False])
def test_scan_matches_window_functions(spark, groups, cut_groups):
    rng = Random(0)
    # The data is skewed toward one group and has long runs of nulls, so values must carry across entire partitions.
    records = [
        (
            rng.choice(["hot"] * 6 + [None, None, "a", "z"]),
            position,
            None if 40 < position < 250 else position % 7,
        )
        for position in rng.sample(range(300), 300)
    ]
    df = spark.createDataFrame(records, "team string, position int, value int")
    value = F.col("value")
    sum_kwargs = {"total_before": {"total": value}, "group_total": {"whole": value}}
    neighbour_kwargs = {"last_before": {"last": value}, "next_after": {"next": value}}
    scanned_df = scan_in_order(
        df,
        ["position"],
        groups,
        **sum_kwargs,
        **neighbour_kwargs,
        cut_groups=cut_groups
    )
    window = Window.partitionBy(*groups).orderBy("position")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    totals = [
        F.zeroifnull(F.sum(value).over(frame))
        for frame in (preceding_window, Window.partitionBy(*groups))
    ]
    expected_df = df.select(
        "*",
        *totals,
        F.last(value, True).over(preceding_window),
        F.lead(value).over(window)
    )
    assert rows(scanned_df) == rows(expected_df)


def test_row_differences_cross_partitions_and_propagate_nulls(spark):
    df = spark.createDataFrame(
        list(zip("abcdefg", [3, 60, 12, None, 145, 1, 90])), "state string, cases int"
    )
    differences = [
        row[1] for row in rows(diff_consecutive_rows(df, ["state"], ["cases"]))
    ]
    assert differences == [None, 57, -48, None, None, -144, 89]


def test_sorts_keys_by_code_point_with_nulls_last(spark):
    expected = [" z", "B", "a", "Ａ", "\U0001f600", None]
    df = spark.createDataFrame([(name,) for name in reversed(expected)], "state string")
    assert [row.state for row in sort_by_keys(df, ["state"]).collect()] == expected
