"""Tests for approximate indicators: quantiles, distinct place counts and the reproduction number."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from casetally.indicators import places
from casetally.sources.tables import read_table
from tests.support import BASE_DATE, day, rows, table


def test_quantiles_are_observed_increments_within_half_percent_rank_error(spark):
    row_count = 60_000
    cubes_df = spark.range(row_count, numPartitions=5).select(
        F.col("id").alias("place_id"),
        F.lit(BASE_DATE).alias("report_date"),
        F.expr("id * id * id - 8").alias("confirmed"),
    )
    edge_cases_df = spark.createDataFrame(
        [(None, BASE_DATE, 1), (1, BASE_DATE, None), (1, day(1), -9)],
        cubes_df.schema.toNullable(),
    )
    many_places_row, single_place_row = rows(
        places.increment_quantiles(cubes_df.union(edge_cases_df))
    )
    assert single_place_row == (day(1), 1, -2, -2, -2, -2, -2)
    assert (*many_places_row[1:3], many_places_row[-1]) == (
        row_count,
        -8,
        (row_count - 1) ** 3 - 8,
    )
    for value, probability in zip(many_places_row[3:6], places.QUANTILES.values()):
        rank = round((value + 8) ** (1 / 3))
        assert rank**3 - 8 == value
        assert abs(rank / row_count - probability) <= 0.005


def test_distinct_place_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    reports_df = read_table(spark, awkward_dir, "global_reports")
    valid_rows = rows(
        reports_df.dropna(subset=["country", "place_id", "confirmed"]),
        "country",
        "report_date",
        "place_id",
    )

    def get_places_in_window(country, end_date, days):
        return [
            place_id
            for row_country, row_date, place_id in valid_rows
            if row_country == country
            and end_date - timedelta(days) < row_date <= end_date
        ]

    expected = [
        (
            *key,
            len(get_places_in_window(*key, 1)),
            len(set(get_places_in_window(*key, 7))),
            len(set(get_places_in_window(*key, 28))),
        )
        for key in sorted({row[:2] for row in valid_rows})
    ]
    assert rows(places.estimate_reporting_coverage(reports_df)) == expected


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates_and_order(spark):
    places_per_day = 20_000
    reports_df = spark.range(10 * places_per_day).select(
        F.lit("US").alias("country"),
        F.col("id").alias("place_id"),
        F.date_add(F.lit(BASE_DATE), (F.col("id") % 10).cast("int")).alias(
            "report_date"
        ),
        F.lit(1).alias("confirmed"),
    )
    estimates = rows(
        places.estimate_reporting_coverage(reports_df),
        "report_date",
        "places_7d",
        "places_28d",
    )
    for days, (_, places_7d, places_28d) in enumerate(estimates, 1):
        assert (places_7d, places_28d) == pytest.approx(
            (min(days, 7) * places_per_day, days * places_per_day), rel=0.05
        )
    duplicated_df = reports_df.union(reports_df.filter("place_id < 50000")).repartition(
        5
    )
    assert (
        rows(
            places.estimate_reporting_coverage(duplicated_df),
            "report_date",
            "places_7d",
            "places_28d",
        )
        == estimates
    )
