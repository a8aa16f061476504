"""Forecast cumulative cases per place using damping factors learned from historical data.

Each place has two features: ``pace``, its recent rate in cases per day, and ``trend``, the binned log ratio of that
rate to the previous one. Across all places and earlier periods, the model learns the median ratio of the subsequent
rate to the current rate for each trend and lead time. Medians make it robust to data entry errors and backlog spikes.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetally.functions.numbers import clamp
from casetally.names import PLACE_KEY
from casetally.operators.cleaning import filter_date_range
from casetally.operators.combining import join_dimension
from casetally.operators.series import (
    series_window,
    with_rolling_median,
    day_range_window,
)
from casetally.operators.statistics import spread_by
from casetally.plans.levels import greatest_counts, place_days
from casetally.storage.workspace import materialize

LAST_TRAINING_DAY = date(2021, 2, 28)


@dataclass(frozen=True)
class ForecastConfig:
    """Hyperparameters for outlier detection, trend binning and minimum sample size.

    Attributes:
        least_slip: Cases added to the relative outlier threshold, since small counts can double between reports.
        trend_step: Width of each trend bin, on the log scale of the daily rate.
        trend_classes: Number of bins on either side of a constant rate. The outermost bins are unbounded.
        min_precedents: Minimum samples per damping factor. With fewer, the current rate is extrapolated unchanged.
    """

    least_slip: int = 100
    trend_step: float = 0.3
    trend_classes: int = 4
    min_precedents: int = 20


DEFAULT_FORECAST_CONFIG = ForecastConfig()


def _with_smoothed_level(history: DataFrame, outlier_margin: int) -> DataFrame:
    """Add ``level``, the confirmed count smoothed with a rolling median to remove outliers.

    The last report has no later one to validate it, so it falls back to the previous level if it deviates by more
    than half of that level plus ``outlier_margin``.
    """
    place_window = series_window(PLACE_KEY)
    median = F.col("confirmed_median")
    prev_median = F.lag(median).over(place_window)
    is_trailing_outlier = F.lead(median).over(place_window).isNull() & (
        F.abs(median - prev_median) > F.abs(prev_median) / 2 + outlier_margin
    )
    smoothed = with_rolling_median(history, PLACE_KEY, "confirmed", radius=2)
    return smoothed.withColumn(
        "level", F.when(is_trailing_outlier, prev_median).otherwise(median)
    )


def _build_period_features(
    history: DataFrame, last_day: date, horizon: int, model: ForecastConfig
) -> DataFrame:
    """Compute each place's ``level``, ``pace`` and ``trend`` at its last report in each ``period`` of ``horizon`` days.

    Periods are numbered backwards, with period 0 ending on ``last_day``. ``later`` holds the observations from the
    place's next two periods.
    """
    day = F.col("report_date")
    level = F.col("level")
    daily_rate = F.col("pace")
    week_ago_window, to_date_window = (
        day_range_window(PLACE_KEY, Window.unboundedPreceding, end_offset)
        for end_offset in (-7, 0)
    )
    base_level, base_day = (
        F.coalesce(
            F.last(value).over(week_ago_window), F.first(value).over(to_date_window)
        )
        for value in (level, day)
    )
    trend_bin = F.zeroifnull(
        F.rint(
            F.ln((daily_rate + 0.5) / (F.col("pace_before") + 0.5)) / model.trend_step
        )
    )
    trend = clamp(trend_bin, -model.trend_classes, model.trend_classes).cast("int")
    # The last report can be a full period old, so lead times span up to two periods.
    future_points = [
        F.coalesce(
            F.lag("points", offset).over(series_window(PLACE_KEY, "period")), F.array()
        )
        for offset in (1, 2)
    ]
    last_report_columns = ["report_date", "confirmed", "level", "pace", "pace_before"]
    return (
        _with_smoothed_level(history, model.least_slip)
        .withColumn(
            "pace",
            F.greatest(
                F.try_divide(level - base_level, F.datediff(day, base_day)), F.lit(0.0)
            ),
        )
        .withColumn("pace_before", F.last(daily_rate).over(week_ago_window))
        .groupBy(
            "place_id",
            F.floor(F.datediff(F.lit(last_day), day) / horizon).alias("period"),
        )
        .agg(
            *[F.max_by(name, day).alias(name) for name in last_report_columns],
            F.collect_list(
                F.struct(day.alias("later_day"), level.alias("later_level"))
            ).alias("points"),
        )
        .withColumns({"trend": trend, "later": F.concat(*future_points)})
        .drop("points")
    )


def _fit_damping_factors(features: DataFrame, min_precedents: int) -> DataFrame:
    """Compute the median future rate as a percentage of the current rate, per ``trend`` and ``days_ahead``."""
    future_rate = (F.col("later_level") - F.col("level")) / F.col("days_ahead")
    outcomes = (
        features.filter(F.col("pace") > 0)
        .select("report_date", "level", "pace", "trend", F.inline("later"))
        .withColumn("days_ahead", F.datediff("later_day", "report_date"))
        .withColumn("kept_pct", F.rint(100 * future_rate / F.col("pace")))
    )
    stats = spread_by(outcomes, ["trend", "days_ahead"], "kept_pct").filter(
        F.col("count") >= min_precedents
    )
    return stats.select(
        "trend", "days_ahead", F.greatest("median", F.lit(0.0)).alias("kept_pct")
    )


def forecast_cases(
    reports: DataFrame,
    last_day: date = LAST_TRAINING_DAY,
    horizon: int = 14,
    model: ForecastConfig = DEFAULT_FORECAST_CONFIG,
) -> DataFrame:
    """Forecast the ``horizon`` days after ``last_day`` for places that reported in the ``horizon`` days ending on it.

    Reports after ``last_day`` are held out from the model and only joined to the output as ``actual``.
    """
    history = place_days(reports.filter(F.col("report_date") <= last_day))
    features = materialize(_build_period_features(history, last_day, horizon, model))
    start_date = last_day + timedelta(1)
    end_date = last_day + timedelta(horizon)
    targets = (
        features.filter(F.col("period") == 0)
        .withColumn(
            "target_date", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
        )
        .withColumn("days_ahead", F.datediff("target_date", "report_date"))
    )
    predicted_increase = (
        F.col("pace") * F.col("days_ahead") * F.coalesce("kept_pct", F.lit(100.0)) / 100
    )
    monotonic_forecast = F.max(F.col("level") + predicted_increase).over(
        series_window(PLACE_KEY, "target_date")
    )
    actuals = greatest_counts(
        filter_date_range(reports, "report_date", start_date, end_date)
    )
    # Safe to broadcast: one row per trend and lead time, so a few hundred rows regardless of the number of places.
    targets_with_factors = join_dimension(
        targets,
        F.broadcast(_fit_damping_factors(features, model.min_precedents)),
        ["trend", "days_ahead"],
    )
    return join_dimension(
        targets_with_factors,
        actuals.toDF("place_id", "target_date", "actual"),
        ["place_id", "target_date"],
    ).select(
        "place_id",
        "target_date",
        F.col("confirmed").alias("last_known"),
        F.greatest(monotonic_forecast, F.lit(0.0)).alias("forecast"),
        "actual",
    )
