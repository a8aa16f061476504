"""Tests for projections, key normalization, filters and deduplication."""

import pytest
from pyspark.sql import functions as F

from casetally.operators import cleaning
from tests.support import day, rows


@pytest.fixture(scope="module")
def reports(spark):
    records = [
        (1, "India", None, day(0), 5, None),
        (2, "India", "Goa", day(1), None, None),
        (3, "Macau", "Macau", day(2), 0, None),
        (4, "US", None, day(3), 7, 1),
        (5, None, "Unknown", day(4), None, 2),
    ]
    schema = (
        "id int, country string, state string, report_date date, cases int, deaths int"
    )
    return spark.createDataFrame(records, schema)


def ids(df):
    return [row[0] for row in rows(df, "id")]


def test_select_by_position_indexes_only_non_key_columns(reports):
    assert cleaning.select_by_position(reports, [3, 0], keys=["id"]).columns == [
        "id",
        "cases",
        "country",
    ]


def test_select_by_position_clips_slices_but_rejects_out_of_range_index(reports):
    assert cleaning.select_by_position(reports, slice(4, 9)).columns == [
        "cases",
        "deaths",
    ]
    with pytest.raises(IndexError):
        cleaning.select_by_position(reports, [9])


def test_rename_columns_can_swap_names(reports):
    swapped_df = cleaning.rename_columns(
        reports, {"cases": "deaths", "deaths": "cases", "absent": "ignored"}
    )
    assert rows(swapped_df.filter("id = 4"), "cases", "deaths") == [(1, 7)]


def test_fill_null_key_fills_only_nulls_matching_condition(reports):
    filled_df = cleaning.fill_null_key(
        reports, "state", "All", F.col("country") == "India"
    )
    assert rows(filled_df, "id", "state") == [
        (1, "All"),
        (2, "Goa"),
        (3, "Macau"),
        (4, None),
        (5, "Unknown"),
    ]


def test_overwrite_key_replaces_null_and_non_null_values(reports):
    overwritten_df = cleaning.overwrite_key(
        reports, "state", "All", F.col("country") == "India"
    )
    assert ids(overwritten_df.filter("state = 'All'")) == [1, 2]


def test_replace_aliases_changes_only_target_column(reports):
    normalized_df = cleaning.replace_aliases(reports, "country", {"Macau": "China"})
    assert rows(normalized_df.filter("id IN (3, 5)"), "country", "state") == [
        (None, "Unknown"),
        ("China", "Macau"),
    ]


def test_fill_null_measures_sets_listed_columns_to_zero(reports):
    assert rows(
        cleaning.fill_null_measures(reports, ["cases"]).filter("id = 2"),
        "cases",
        "deaths",
    ) == [(0, None)]


def test_split_by_value_keeps_null_rows(reports):
    assert [ids(df) for df in cleaning.split_by_value(reports, "country", "US")] == [
        [4],
        [1, 2, 3, 5],
    ]


def test_filter_date_range_is_inclusive(reports):
    assert ids(cleaning.filter_date_range(reports, "report_date", day(1), day(3))) == [
        2,
        3,
        4,
    ]


def test_keep_values_accepts_list_or_dataframe(spark, reports):
    allowlist_df = spark.createDataFrame(
        [("US",), ("US",), ("Macau",), (None,)], "country string"
    )
    assert ids(cleaning.keep_values(reports, "country", ["US", "Macau"])) == [3, 4]
    assert ids(cleaning.keep_values(reports, "country", allowlist_df)) == [3, 4]
    assert ids(cleaning.keep_values(reports, "country", [])) == []


def test_drop_values_keeps_null_rows(reports):
    assert ids(cleaning.drop_values(reports, "state", ["Unknown", "Goa"])) == [1, 3, 4]


def test_select_series_filters_rows_and_drops_key_column(reports):
    series_df = cleaning.select_series(reports, "country", "India")
    assert ids(series_df) == [1, 2]
    assert "country" not in series_df.columns


def test_drop_by_keys_accepts_list_or_dataframe_and_ignores_unmatched_keys(
    spark, reports
):
    key_tuples = [("India", day(1)), ("US", day(4))]
    for keys_to_drop in (
        key_tuples,
        spark.createDataFrame(key_tuples, "country string, report_date date"),
    ):
        assert ids(
            cleaning.drop_by_keys(reports, keys_to_drop, ["country", "report_date"])
        ) == [1, 3, 4, 5]


def test_filter_all_null_rows_does_not_treat_zero_as_null(reports):
    assert ids(cleaning.filter_all_null_rows(reports, ["cases", "deaths"])) == [2]


def test_deduplication_treats_nulls_as_equal(reports):
    duplicated_df = reports.union(reports.filter("id = 1"))
    assert ids(cleaning.dedupe_rows(duplicated_df)) == [1, 2, 3, 4, 5]
    assert rows(
        cleaning.distinct_on_columns(duplicated_df, ["deaths"], copies="copies")
    ) == [(None, 4), (1, 1), (2, 1)]
