"""Tests for joins, unions and aggregations."""

import pytest
from pyspark.sql import functions as F

from casetally.operators import combining
from tests.support import rows


@pytest.fixture(scope="module")
def left(spark):
    return spark.createDataFrame(
        [("a", 10, 1), ("b", None, 2), ("c", 30, None)],
        "key string, cases int, deaths int",
    )


@pytest.fixture(scope="module")
def right(spark):
    return spark.createDataFrame(
        [("a", None, 7), ("b", 5, 8), ("d", 4, 9)], "key string, cases int, tested int"
    )


def test_union_all_matches_columns_by_name_and_keeps_duplicates(left, right):
    union_df = combining.union_all(left, right.select("tested", "key"), left)
    assert rows(union_df.filter("key = 'a'")) == [
        ("a", None, None, 7),
        ("a", 10, 1, None),
        ("a", 10, 1, None),
    ]


def test_union_feeds_keeps_valid_rows_from_each_feed(left, right):
    union_df = combining.union_feeds(
        [
            combining.Feed(left, F.col("key") < "b"),
            combining.Feed(right, F.col("key") >= "b"),
        ]
    )
    assert rows(union_df, "key", "cases") == [("a", 10), ("b", 5), ("d", 4)]


def test_sum_by_drops_null_keys_and_treats_null_measures_as_zero(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", None), ("a", -3), ("b", None), (None, 9)],
        "key string, cases int",
    )
    assert rows(combining.sum_by(df, ["key"], ["cases"])) == [("a", -2), ("b", 0)]


def test_join_dimension_keeps_unmatched_fact_rows(left, right):
    enriched_df = combining.join_dimension(left, right.drop("cases"), ["key"])
    assert rows(enriched_df, "key", "tested") == [("a", 7), ("b", 8), ("c", None)]


def test_join_with_suffixes_renames_only_overlapping_columns(left, right):
    joined_df = combining.join_with_suffixes(left, right, ["key"], "_l")
    assert joined_df.columns == ["key", "cases_l", "deaths", "cases", "tested"]
    with pytest.raises(ValueError, match="cases"):
        combining.join_with_suffixes(left, right, ["key"])


def test_update_cells_ignores_nulls_and_adds_no_rows_or_columns(left, right):
    updated_df = combining.update_cells(left, right, ["key"], changed="changed")
    assert rows(updated_df) == [("a", 10, 1, 0), ("b", 5, 2, 1), ("c", 30, None, 0)]
    assert rows(combining.update_cells(updated_df, right, ["key"])) == rows(updated_df)


def test_subtract_aligned_returns_null_when_either_value_is_missing(left, right):
    diff_df = combining.subtract_aligned(
        left.fillna(6), right, ["key"], side_names=("left", "right")
    )
    assert diff_df.columns == ["key", "found_in", "cases", "deaths", "tested"]
    assert rows(diff_df) == [
        ("a", "both", None, None, None),
        ("b", "both", 1, None, None),
        ("c", "left", None, None, None),
        ("d", "right", None, None, None),
    ]
