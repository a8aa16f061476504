"""Time series quality checks: gaps, stale counts, decreases, spikes and data points marked as corrupt."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.predicates import all_not_null
from casetally.names import PLACE_KEY, PLACE_DAY_KEY, STATE_KEY, STATE_DAY_KEY
from casetally.operators.combining import join_dimension
from casetally.operators.evaluation import repartition_by_keys
from casetally.operators.series import (
    series_window,
    transform_per_series,
    assign_run_numbers,
    with_lag_columns,
    to_increments,
)
from casetally.plans.levels import (
    place_days,
    filter_place_reports,
    compute_state_increments,
)


def find_gaps(reports: DataFrame) -> DataFrame:
    """Find date ranges with no case count for a place. ``jump`` is the change in the count across the gap.

    A gap that extends to the table's latest date is ``still_open``: the place has stopped reporting.
    """
    place_window = series_window(PLACE_KEY)
    max_report_date = reports.agg(F.max("report_date")).scalar()
    with_next_report = place_days(reports).withColumns(
        {
            "next_date": F.lead("report_date").over(place_window),
            "jump": F.lead("confirmed").over(place_window) - F.col("confirmed"),
        }
    )
    gap_end = F.coalesce(F.date_sub("next_date", 1), max_report_date)
    gaps = with_next_report.select(
        "place_id",
        F.date_add("report_date", 1).alias("gap_start"),
        gap_end.alias("gap_end"),
        F.datediff(gap_end, "report_date").alias("gap_days"),
        F.isnull("next_date").alias("still_open"),
        "jump",
    )
    return gaps.filter(F.col("gap_days") > 0)


def find_stale_runs(reports: DataFrame, min_reports: int = 5) -> DataFrame:
    """Find runs of a place's consecutive reports with the same positive count, and the ``catch_up`` after each."""
    place_window = series_window(PLACE_KEY)
    confirmed = F.col("confirmed")
    with_next_delta = place_days(reports).withColumn(
        "next_step", F.lead(confirmed).over(place_window) - confirmed
    )
    return (
        assign_run_numbers(
            with_next_delta,
            PLACE_KEY,
            continues=confirmed == F.lag(confirmed).over(place_window),
        )
        .groupBy("place_id", "run_no")
        .agg(
            F.min("report_date").alias("run_start"),
            F.max("report_date").alias("run_end"),
            F.count("*").cast("int").alias("report_count"),
            F.max(confirmed).alias("confirmed"),
            F.max_by("next_step", "report_date").alias("catch_up"),
        )
        .filter((F.col("report_count") >= min_reports) & (confirmed > 0))
        .drop("run_no")
    )


def find_count_decreases(reports: DataFrame) -> DataFrame:
    """Find the dates on which a place's cumulative count decreased, and when it returned to its previous value."""
    confirmed = F.col("confirmed")
    previous_confirmed = F.col("confirmed_before")
    decrease = F.struct(
        "report_date",
        confirmed,
        F.col("report_date_before").alias("previous_date"),
        previous_confirmed.alias("previous_confirmed"),
        (previous_confirmed - confirmed).alias("fall"),
    )
    # The count can only return to its previous value on a day when it increases.
    changes_by_place = (
        with_lag_columns(place_days(reports), PLACE_KEY, ["report_date", "confirmed"])
        .groupBy("place_id")
        .agg(
            F.collect_list(F.when(confirmed < previous_confirmed, decrease)).alias(
                "falls"
            ),
            F.collect_list(
                F.when(
                    confirmed > previous_confirmed, F.struct("report_date", confirmed)
                )
            ).alias("rises"),
        )
    )

    def reaches_previous_count(increase: Column) -> Column:
        return (increase["report_date"] > F.col("report_date")) & (
            increase["confirmed"] >= F.col("previous_confirmed")
        )

    decreases = changes_by_place.select("place_id", F.inline("falls"), "rises")
    return decreases.withColumn(
        "regained_on",
        F.array_min(F.filter("rises", reaches_previous_count)["report_date"]),
    ).drop("rises")


def _row_medians(rows: np.ndarray) -> np.ndarray:
    """Return the median of each row, ignoring missing values (NaN), which sort last."""
    valid_counts = np.count_nonzero(~np.isnan(rows), axis=1)
    return np.take_along_axis(
        np.sort(rows),
        np.column_stack([(valid_counts - 1) // 2, valid_counts // 2]),
        axis=1,
    ).mean(axis=1)


def find_spikes(
    reports: DataFrame,
    window_radius_days: int = 14,
    min_values: int = 5,
    min_score: float = 10,
) -> DataFrame:
    """Find the days on which a state's new cases are outliers relative to a centered rolling median.

    ``score`` is the deviation from the median divided by the median absolute deviation (MAD), with the MAD floored
    at one case. Medians prevent a spike from masking itself by inflating the baseline. Spark would rebuild a
    sliding window's list of values for every row, so both medians are vectorized over the whole series.
    """

    def detect_series_spikes(
        days: np.ndarray, cases: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        padded_series = np.full(days[-1] - days[0] + 1 + 2 * window_radius_days, np.nan)
        padded_series[days - days[0] + window_radius_days] = cases
        windows = sliding_window_view(padded_series, 2 * window_radius_days + 1)[
            days - days[0]
        ]
        median = _row_medians(windows)
        mad = _row_medians(np.abs(windows - median[:, None]))
        score = (cases - median) / np.maximum(mad, 1)
        is_spike = (np.abs(score) > min_score) & (
            np.count_nonzero(~np.isnan(windows), axis=1) >= min_values
        )
        return tuple(values[is_spike] for values in (days, cases, median, mad, score))

    schema = "new_confirmed bigint, local_median double, local_deviation double, score double"
    return transform_per_series(
        compute_state_increments(reports),
        STATE_KEY,
        ["confirmed"],
        detect_series_spikes,
        schema,
    )


def forward_fill_missing_places(reports: DataFrame) -> DataFrame:
    """Compute each state's cumulative cases per day, forward-filling places that did not report that day.

    A plain daily sum dips whenever a county is missing and rebounds when it reports again. A running sum of
    per-place increments avoids that noise without generating rows for the missing dates.
    """
    place_columns = [*STATE_KEY, "place_id"]
    grouped = (
        filter_place_reports(reports)
        .filter(all_not_null(STATE_KEY))
        .groupBy(*place_columns, "report_date")
    )
    with_previous = with_lag_columns(
        grouped.agg(F.max("confirmed").alias("confirmed")), place_columns, ["confirmed"]
    )
    state_days = with_previous.groupBy(*STATE_DAY_KEY).agg(
        F.count("*").alias("places_reporting"),
        F.count_if(F.isnull("confirmed_before")).alias("places_known"),
        F.sum("confirmed").alias("confirmed_reported"),
        F.sum(F.col("confirmed") - F.zeroifnull("confirmed_before")).alias(
            "confirmed_carried"
        ),
    )
    return state_days.withColumns(
        {
            name: F.sum(name).over(series_window(STATE_KEY))
            for name in ("places_known", "confirmed_carried")
        }
    )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``corrupt`` flag for each reviewed place and date as ``verdict``."""
    completed_reviews = reviews.filter(F.isnotnull("corrupt"))
    return completed_reviews.groupBy(*PLACE_DAY_KEY).agg(
        F.max_by("corrupt", "review_id").alias("verdict")
    )


def drop_corrupt_points(reports: DataFrame, reviews: DataFrame) -> DataFrame:
    """Drop place-days marked as corrupt, returning the original increments and those recomputed across dropped days."""
    # Co-partition the verdicts with the series so that the join and the windows share one shuffle and its small tasks.
    corrupt_points = repartition_by_keys(
        get_latest_verdicts(reviews).filter("verdict"), PLACE_KEY, reports.count()
    )
    corrupt_dates = corrupt_points.groupBy(*PLACE_KEY).agg(
        F.collect_list("report_date").alias("bad_days")
    )
    is_corrupt = F.array_contains("bad_days", F.col("report_date")).eqNullSafe(True)
    flagged = join_dimension(place_days(reports), corrupt_dates, PLACE_KEY).select(
        *PLACE_DAY_KEY, "confirmed", is_corrupt.alias("is_bad")
    )
    valid_points = to_increments(flagged, PLACE_KEY, ["confirmed"]).filter("NOT is_bad")
    cumulative = F.col("confirmed_cumulative")
    recomputed_increment = cumulative - F.lag(cumulative, default=0).over(
        series_window(PLACE_KEY)
    )
    return valid_points.select(
        *PLACE_DAY_KEY,
        cumulative,
        "confirmed",
        recomputed_increment.alias("confirmed_bridged")
    )
