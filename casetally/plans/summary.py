"""The daily summary of each state's increments and cumulative counts, and the views derived from it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetally.functions.predicates import all_null
from casetally.names import (
    CUMULATIVE_MEASURES,
    MEASURES,
    STATE_KEY,
    STATE_DAY_KEY,
    US_FEED,
)
from casetally.operators.cleaning import rename_columns
from casetally.operators.combining import union_all
from casetally.operators.ordering import scan_in_order
from casetally.operators.series import (
    series_window,
    with_lag_columns,
    to_increments,
    day_range_window,
)
from casetally.storage.workspace import materialize

FIGURES = (*MEASURES, *CUMULATIVE_MEASURES)
SUMMARY_COLUMNS = (*STATE_DAY_KEY, *FIGURES)
SUMMARY_SCHEMA = """
    country string, state string, report_date date, confirmed bigint, deaths bigint, recovered bigint,
    confirmed_cumulative bigint, deaths_cumulative bigint, recovered_cumulative bigint
"""


def prefer_us_feed(panel: DataFrame) -> DataFrame:
    """Deduplicate to one row per state and day, keeping the US feed's row where both feeds have one.

    The window is partitioned by series rather than by day, so computing increments needs no additional shuffle.
    """
    us_feed_last = Window.partitionBy(*STATE_KEY).orderBy(
        "report_date", F.col("feed") == US_FEED
    )
    superseded = (
        F.lead("report_date").over(us_feed_last).eqNullSafe(F.col("report_date"))
    )
    return (
        panel.withColumn("superseded", superseded)
        .filter("NOT superseded")
        .select(*STATE_DAY_KEY, *MEASURES)
    )


def build_daily_summary(panel: DataFrame) -> DataFrame:
    """Build the daily summary from the panel. A state's series continues across the feed cutover."""
    return to_increments(prefer_us_feed(panel), STATE_KEY, MEASURES)


def compute_series_totals(panel: DataFrame) -> DataFrame:
    """Return each series' latest cumulative counts, which equal the sum of its increments but need no sort."""
    recency_key = 2 * F.unix_date("report_date") + (F.col("feed") == US_FEED).cast(
        "int"
    )
    return panel.groupBy(*STATE_KEY).agg(
        *[F.max_by(measure, recency_key).alias(measure) for measure in MEASURES]
    )


def to_cumulative_rows(summary: DataFrame) -> DataFrame:
    """Convert summary rows back to cumulative counts for updating, with their original values in a ``stored`` struct."""
    with_stored = summary.withColumn("stored", F.struct(*FIGURES))
    return rename_columns(
        with_stored.drop(*MEASURES), dict(zip(CUMULATIVE_MEASURES, MEASURES))
    )


def restate(days: DataFrame) -> DataFrame:
    """Recompute increments from updated cumulative rows, and record each row's change type in ``change``.

    A new day has a null ``stored``, and a deleted day has null measures. ``change`` is ``insert``, ``update``,
    ``delete`` or null. Changing a day also updates the next one, whose increments depend on it.
    """
    preceding_window = series_window(STATE_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    increments = {
        name: F.col(name)
        - F.zeroifnull(F.last(name, ignorenulls=True).over(preceding_window))
        for name in MEASURES
    }
    stored = F.col("stored")
    change_type = (
        F.when(all_null(CUMULATIVE_MEASURES), F.when(stored.isNotNull(), "delete"))
        .when(stored.isNull(), "insert")
        .when(stored != F.struct(*FIGURES), "update")
    )
    with_cumulatives = days.withColumns(
        dict(zip(CUMULATIVE_MEASURES, map(F.col, MEASURES)))
    )
    return (
        with_cumulatives.withColumns(increments)
        .withColumn("change", change_type)
        .drop("stored")
    )


def with_prior_week(summary: DataFrame) -> DataFrame:
    """Return daily increments with those from seven calendar days earlier and the cases from seven reports earlier."""
    prior_week_window = day_range_window(STATE_KEY, -7, -7)
    comparison = summary.select(
        *STATE_DAY_KEY,
        *MEASURES,
        *[
            F.first(measure).over(prior_week_window).alias(f"{measure}_week_before")
            for measure in MEASURES
        ],
    )
    return with_lag_columns(
        comparison, STATE_KEY, ["confirmed"], periods=7, suffix="_7_reports_before"
    )


def diff_in_key_order(summary: DataFrame) -> DataFrame:
    """Subtract the previous row's cumulative counts from each row's, across the whole summary in key order.

    Within a series these differences equal the increments. The global sort therefore needs only one row per
    series, to look up the closing counts of the previous series.
    """
    flagged_rows = materialize(
        summary.withColumn(
            "starts_series", F.row_number().over(series_window(STATE_KEY)) == 1
        )
    )
    starts_series = F.col("starts_series")
    series_bounds = flagged_rows.groupBy(*STATE_KEY).agg(
        F.min("report_date").alias("report_date"),
        *[
            F.sum(F.when(starts_series, F.col(measure))).alias(f"{measure}_opening")
            for measure in MEASURES
        ],
        F.struct(*[F.sum(measure).alias(measure) for measure in MEASURES]).alias(
            "closing"
        ),
    )
    first_rows = scan_in_order(
        series_bounds, STATE_KEY, last_before={"before": F.col("closing")}
    ).withColumns(
        {
            measure: F.col(f"{measure}_opening") - F.col("before")[measure]
            for measure in MEASURES
        }
    )
    return union_all(
        flagged_rows.filter(~starts_series),
        first_rows.withColumn("starts_series", F.lit(True)),
    ).select(
        *STATE_DAY_KEY,
        *[F.col(measure).alias(f"{measure}_diff") for measure in MEASURES],
        starts_series,
    )


def roll_up_by_month(summary: DataFrame) -> DataFrame:
    """Roll up totals by state, country and world (``area_level``), for each month and for all time (``period``).

    Pre-aggregating to one row per series and month avoids a distinct count of series: each series has at most
    one row per month, and exactly one first month overall.
    """
    sums = [F.sum(measure).alias(measure) for measure in MEASURES]
    monthly_totals = (
        summary.groupBy(*STATE_KEY, F.trunc("report_date", "month").alias("month"))
        .agg(*sums)
        .withColumn(
            "is_first", F.row_number().over(series_window(STATE_KEY, "month")) == 1
        )
    )
    area_keys = (["country", "state"], ["country"], [])
    grouping_sets = [area + period for area in area_keys for period in (["month"], [])]
    totals = monthly_totals.groupingSets(grouping_sets, *STATE_KEY, "month").agg(
        F.count("*").alias("series_months"),
        F.count_if("is_first").alias("series"),
        *sums,
    )
    is_all_time = F.isnull("month")
    area_level = (
        F.when(F.isnull("country"), "world")
        .when(F.isnull("state"), "country")
        .otherwise("state")
    )
    return totals.select(
        area_level.alias("area_level"),
        *STATE_KEY,
        F.when(is_all_time, "total")
        .otherwise(F.date_format("month", "yyyy-MM"))
        .alias("period"),
        F.when(is_all_time, F.col("series"))
        .otherwise(F.col("series_months"))
        .alias("series_count"),
        *MEASURES,
    )
