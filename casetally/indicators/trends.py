"""Time-series indicators for each state."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetally.functions.calendar import week_start
from casetally.functions.numbers import per_100k, safe_divide
from casetally.functions.predicates import all_not_null
from casetally.names import STATE_KEY, STATE_DAY_KEY
from casetally.operators.combining import join_dimension, sum_by
from casetally.operators.series import (
    series_window,
    assign_run_numbers,
    with_lag_columns,
    to_increments,
    day_range_window,
)
from casetally.plans.levels import (
    state_days,
    compute_state_increments,
    aggregate_weekly_cases,
)
from casetally.plans.panel import US_DEDUP_KEY


def _is_consecutive_week() -> Column:
    return (
        F.datediff(
            "week_start",
            F.lag("week_start").over(series_window(STATE_KEY, "week_start")),
        )
        == 7
    )


def aggregate_state_weeks(reports_df: DataFrame) -> DataFrame:
    """Aggregate ``new_confirmed`` per state and week, with ``previous_confirmed`` if the prior week was reported."""
    previous_cases = F.lag("new_confirmed").over(series_window(STATE_KEY, "week_start"))
    weekly_df = aggregate_weekly_cases(compute_state_increments(reports_df), STATE_KEY)
    return weekly_df.withColumn(
        "previous_confirmed", F.when(_is_consecutive_week(), previous_cases)
    )


def recent_incidence(reports_df: DataFrame, demographics: DataFrame) -> DataFrame:
    """Compute rolling 7- and 14-day cases, 7-day deaths and 7-day incidence per 100,000 people, by calendar day."""
    window_7d = day_range_window(STATE_KEY, -6, 0)
    window_14d = day_range_window(STATE_KEY, -13, 0)
    rolling_df = compute_state_increments(reports_df, ("confirmed", "deaths")).select(
        *STATE_DAY_KEY,
        F.count("*").over(window_7d).cast("int").alias("days_reported"),
        F.sum("confirmed").over(window_7d).alias("confirmed_7d"),
        F.sum("deaths").over(window_7d).alias("deaths_7d"),
        F.sum("confirmed").over(window_14d).alias("confirmed_14d"),
    )
    incidence = per_100k(F.col("confirmed_7d"), F.col("population"))
    return join_dimension(rolling_df, demographics, STATE_KEY).select(
        *rolling_df.columns, incidence.alias("incidence_7d")
    )


def growth_by_week(reports_df: DataFrame) -> DataFrame:
    """Compute weekly new cases, the week-over-week growth ratio and, when cases are rising, the doubling time in days."""
    new_cases = F.col("new_confirmed")
    growth_ratio = safe_divide(
        F.when(new_cases > 0, new_cases), F.col("previous_confirmed")
    )
    doubling_days = safe_divide(F.lit(7 * math.log(2)), F.ln(growth_ratio))
    return aggregate_state_weeks(reports_df).withColumns(
        {"growth_ratio": growth_ratio, "doubling_days": doubling_days}
    )


def find_waves(
    reports_df: DataFrame,
    demographics: DataFrame,
    people_per_case: int = 1000,
    min_weeks: int = 2,
) -> DataFrame:
    """Find each state's waves: runs of consecutive weeks with at least one new case per ``people_per_case`` people."""
    new_cases = F.col("new_confirmed")
    population = F.col("population")
    high_incidence_df = (
        aggregate_weekly_cases(compute_state_increments(reports_df), STATE_KEY)
        .join(demographics.filter(population > 0), list(STATE_KEY))
        .filter(new_cases * people_per_case >= population)
    )
    waves_df = (
        assign_run_numbers(
            high_incidence_df,
            STATE_KEY,
            continues=_is_consecutive_week(),
            order="week_start",
        )
        .groupBy(*STATE_KEY, "run_no")
        .agg(
            F.count("*").alias("week_count"),
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.sum(new_cases).alias("confirmed"),
            F.min(F.struct(-new_cases, "week_start"))["week_start"].alias("peak_week"),
            F.max(new_cases).alias("peak_confirmed"),
        )
        .filter(F.col("week_count") >= min_weeks)
    )
    wave_no = F.row_number().over(series_window(STATE_KEY, "run_no")).alias("wave_no")
    return waves_df.select(
        *STATE_KEY,
        wave_no,
        "first_week",
        "last_week",
        "confirmed",
        "peak_week",
        "peak_confirmed",
    )


def weekday_factors(reports_df: DataFrame) -> DataFrame:
    """Compute each state's mean new cases per weekday (1 is Monday) and its ratio to the overall mean (``factor``).

    Only single-day increments are used, since an increment after a reporting gap cannot be attributed to one weekday.
    """
    increments_df = with_lag_columns(
        compute_state_increments(reports_df), STATE_KEY, ["report_date"]
    )
    weekday_totals_df = (
        increments_df.filter(F.datediff("report_date", "report_date_before") == 1)
        .groupBy(*STATE_KEY, (F.weekday("report_date") + 1).alias("weekday_no"))
        .agg(
            F.count("*").alias("day_count"),
            F.count_if(F.col("confirmed") == 0).alias("zero_days"),
            F.sum("confirmed").alias("total"),
        )
    )
    state_window = Window.partitionBy(*STATE_KEY)
    weekday_mean = F.col("total") / F.col("day_count")
    overall_mean = F.sum("total").over(state_window) / F.sum("day_count").over(
        state_window
    )
    return weekday_totals_df.withColumns(
        {"mean_new": weekday_mean, "factor": safe_divide(weekday_mean, overall_mean)}
    ).drop("total")


def case_fatality(reports_df: DataFrame, lag_days: int = 14) -> DataFrame:
    """Compute active cases and the case fatality ratio, both crude and against cases at least ``lag_days`` earlier.

    Deaths lag cases by weeks, so the crude ratio understates fatality while an outbreak is growing.
    """
    confirmed = F.col("confirmed")
    deaths = F.col("deaths")
    lag_window = day_range_window(STATE_KEY, Window.unboundedPreceding, -lag_days)
    return state_days(reports_df).select(
        *STATE_DAY_KEY,
        (confirmed - deaths - F.col("recovered")).alias("active"),
        safe_divide(deaths, confirmed).alias("fatality"),
        F.last("report_date").over(lag_window).alias("base_date"),
        safe_divide(deaths, F.last(confirmed).over(lag_window)).alias(
            "lagged_fatality"
        ),
    )


def positivity_by_week(us_reports_df: DataFrame) -> DataFrame:
    """Compute each state's weekly test positivity from the US feed. A high rate indicates undetected cases.

    Only days on which all of the state's rows have both counts are used. Rows that were resent with a different
    test count are deduplicated, keeping the maximum.

    ``days_covered`` runs from the state's last complete day before the week to its last one within it, so it exceeds
    seven after a gap. A state's first week is flagged ``is_backlog``: it includes all earlier tests and has null positivity.
    """
    measures = ["confirmed", "tested"]
    deduped_df = us_reports_df.groupBy(*US_DEDUP_KEY).agg(
        F.max("tested").alias("tested")
    )
    daily_df = sum_by(
        deduped_df.withColumn("lacking", (~all_not_null(measures)).cast("int")),
        STATE_DAY_KEY,
        [*measures, "lacking"],
    )
    weekly_df = (
        to_increments(daily_df.filter(F.col("lacking") == 0), STATE_KEY, measures)
        .groupBy(*STATE_KEY, week_start("report_date").alias("week_start"))
        .agg(
            *[F.sum(measure).alias(f"new_{measure}") for measure in measures],
            F.max("report_date").alias("last_day"),
        )
        .withColumn(
            "days_covered",
            F.datediff(
                "last_day",
                F.lag("last_day").over(series_window(STATE_KEY, "week_start")),
            ),
        )
        .withColumn("is_backlog", F.isnull("days_covered"))
        .drop("last_day")
    )
    positivity = safe_divide(F.col("new_confirmed"), F.col("new_tested"))
    return weekly_df.withColumn(
        "positivity",
        F.when(~F.col("is_backlog") & positivity.between(0, 1), positivity),
    )
