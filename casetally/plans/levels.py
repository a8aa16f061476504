"""Aggregate the global feed to one row per state or place and day, the input to most analyses.

Unlike the panel, these aggregates keep all countries under their raw names. To handle data skew, the days of a
hot state or place are spread across tasks, and days with very many rows are pre-aggregated before the shuffle.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.calendar import month_start, week_start
from casetally.functions.predicates import all_not_null
from casetally.names import (
    MEASURES,
    NATIONAL_STATE,
    PLACE_KEY,
    PLACE_DAY_KEY,
    STATE_KEY,
    STATE_DAY_KEY,
)
from casetally.operators.cleaning import dedupe_rows
from casetally.operators.combining import sum_by
from casetally.operators.evaluation import (
    aggregate_after_repartition,
    repartition_by_keys,
)
from casetally.operators.series import get_latest_rows, to_increments


def deduplicate_reports(
    reports: DataFrame, copies: str | None = None, by: Sequence[str] = STATE_DAY_KEY
) -> DataFrame:
    """Deduplicate the feed, replacing ``note`` with its hash because it can be thousands of characters long.

    Rows are partitioned on the ``by`` columns, so grouping on those columns usually needs no further shuffle.
    """
    hashed = reports.withColumn("note", F.unhex(F.sha2("note", 256)))
    return aggregate_after_repartition(
        hashed, by, reports.count(), partial(dedupe_rows, copies=copies)
    )


def state_days(reports: DataFrame) -> DataFrame:
    """Sum the deduplicated feed's cumulative measures per state and day, and partition the result by state."""
    return repartition_by_keys(
        sum_by(deduplicate_reports(reports), STATE_DAY_KEY, MEASURES),
        STATE_KEY,
        reports.count(),
    )


def compute_state_increments(
    reports: DataFrame, measures: tuple[str, ...] = ("confirmed",)
) -> DataFrame:
    """Convert :func:`state_days` to increments, keeping the cumulative values."""
    return to_increments(
        state_days(reports).select(*STATE_DAY_KEY, *measures), STATE_KEY, measures
    )


def get_latest_state_days(reports: DataFrame) -> DataFrame:
    """Return each state's measures on its latest report date."""
    return get_latest_rows(state_days(reports), STATE_KEY, MEASURES)


def filter_populated_states(demographics: DataFrame) -> DataFrame:
    """Keep states with a positive population, which is safe to divide by, and exclude national-level rows."""
    return demographics.filter(
        (F.col("state") != NATIONAL_STATE) & (F.col("population") > 0)
    )


def filter_place_reports(reports: DataFrame) -> DataFrame:
    """Keep rows with non-null ``place_id`` and ``confirmed``."""
    return reports.filter(all_not_null(["place_id", "confirmed"]))


def greatest_counts(reports: DataFrame) -> DataFrame:
    """Return cumulative ``confirmed`` per place and day, taking the maximum if there are multiple versions."""
    return (
        filter_place_reports(reports)
        .groupBy(*PLACE_DAY_KEY)
        .agg(F.max("confirmed").alias("confirmed"))
    )


def place_days(reports: DataFrame) -> DataFrame:
    """Return :func:`greatest_counts` partitioned by place for windowing, with task size independent of feed size."""
    row_count = reports.count()
    # Spark skips the second shuffle unless a place is heavily skewed.
    return repartition_by_keys(
        aggregate_after_repartition(
            filter_place_reports(reports), PLACE_KEY, row_count, greatest_counts
        ),
        PLACE_KEY,
        row_count,
    )


def compute_place_new_cases(reports: DataFrame) -> DataFrame:
    """Convert :func:`place_days` to increments, keeping ``confirmed_cumulative``."""
    return to_increments(place_days(reports), PLACE_KEY, ["confirmed"])


def compute_latest_version_increments(reports: DataFrame) -> DataFrame:
    """Compute each place's increments for all measures, using the most recently received version of each day.

    A null measure is not treated as 0: both its own increment and the next one are null.
    """
    latest_version = F.max(F.struct("received_at", "last_update", *MEASURES))
    grouped = reports.filter(F.isnotnull("place_id")).groupBy(*PLACE_DAY_KEY)
    return to_increments(
        grouped.agg(*[latest_version[name].alias(name) for name in MEASURES]),
        PLACE_KEY,
        MEASURES,
    )


def get_latest_coordinates(reports: DataFrame) -> DataFrame:
    """Return each place's latest valid ``latitude`` and ``longitude``. The feed uses (0, 0) for unknown."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    is_valid = (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )
    latest = F.max(F.struct("report_date", latitude, longitude))
    return (
        filter_place_reports(reports)
        .filter(is_valid)
        .groupBy("place_id", latitude, longitude)
        .agg(F.max("report_date").alias("report_date"))
        .groupBy("place_id")
        .agg(
            latest["latitude"].alias("latitude"), latest["longitude"].alias("longitude")
        )
    )


def aggregate_weekly_cases(increments: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Sum each series' new cases into ``new_confirmed`` per Monday-to-Sunday week, keyed by ``week_start``."""
    by_week = increments.groupBy(*keys, week_start("report_date").alias("week_start"))
    return by_week.agg(F.sum("confirmed").alias("new_confirmed"))


def aggregate_monthly_cases(increments: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Sum each series' new cases into ``new_confirmed`` per calendar month, keyed by ``month_start``."""
    by_month = increments.groupBy(
        *keys, month_start("report_date").alias("month_start")
    )
    return by_month.agg(F.sum("confirmed").alias("new_confirmed"))
