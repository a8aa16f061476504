"""Audits of the typed feeds: row outcomes, discrepancies between feeds, and late-arriving data."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetally.functions.calendar import arrival_delay_days, utc_date
from casetally.functions.predicates import any_of, is_in
from casetally.names import GLOBAL_FEED, MEASURES, PLACE_DAY_KEY, STATE_KEY, US_FEED
from casetally.operators.cleaning import (
    filter_all_null_rows,
    distinct_on_columns,
    rename_columns,
    select_series,
)
from casetally.operators.combining import subtract_aligned, sum_by, union_all
from casetally.operators.series import series_window
from casetally.plans.levels import deduplicate_reports, filter_place_reports
from casetally.plans.panel import (
    US_DEDUP_KEY,
    with_feed_column,
    is_global_feed_active,
    normalize_keys,
)
from casetally.rules import PANEL_RULES, PanelRules

FIRST_CUTOFF = date(2020, 3, 23)
LAST_CUTOFF = date(2021, 4, 5)


def _union_tagged_feeds(global_reports: DataFrame, us_reports: DataFrame) -> DataFrame:
    return union_all(
        with_feed_column(global_reports, GLOBAL_FEED),
        with_feed_column(us_reports, US_FEED),
    )


def find_empty_reports(global_reports: DataFrame, us_reports: DataFrame) -> DataFrame:
    """Return the rows of either feed whose measures are all null, including duplicates. Zero counts as a value."""
    empty_reports = filter_all_null_rows(
        _union_tagged_feeds(global_reports, us_reports), MEASURES
    )
    return empty_reports.select(
        "feed", "report_date", *STATE_KEY, "place_id", "received_at"
    )


def compute_feed_differences(
    global_reports: DataFrame, us_reports: DataFrame, rules: PanelRules = PANEL_RULES
) -> DataFrame:
    """Subtract the global feed's summed county counts from the US feed's state counts, for every day in either feed."""
    key = ["state", "report_date"]
    us_totals, global_totals = (
        sum_by(select_series(reports, "country", rules.handover_country), key, MEASURES)
        for reports in (
            distinct_on_columns(us_reports, US_DEDUP_KEY),
            deduplicate_reports(global_reports),
        )
    )
    differences = subtract_aligned(
        us_totals, global_totals, key, side_names=(US_FEED, GLOBAL_FEED)
    )
    return rename_columns(
        differences, {measure: f"{measure}_diff" for measure in MEASURES}
    )


def count_row_outcomes(
    global_reports: DataFrame, us_reports: DataFrame, rules: PanelRules = PANEL_RULES
) -> DataFrame:
    """Count raw rows and sum their cases by feed, day and outcome, determined by the first matching panel rule.

    The outcome column ``fate`` is ``repeat``, ``other_country``, ``outside_cutover``, ``no_state`` or ``counted``.
    """
    deduplicated = union_all(
        with_feed_column(
            normalize_keys(deduplicate_reports(global_reports, "copies"), rules),
            GLOBAL_FEED,
        ),
        with_feed_column(
            distinct_on_columns(us_reports, US_DEDUP_KEY, "copies"), US_FEED
        ),
    )
    first_copy_outcome = (
        F.when(~is_in("country", rules.countries), "other_country")
        .when(
            (F.col("feed") == GLOBAL_FEED) & ~is_global_feed_active(rules),
            "outside_cutover",
        )
        .when(F.isnull("state"), "no_state")
        .otherwise("counted")
    )
    counts_by_outcome = F.create_map(
        first_copy_outcome, F.lit(1), F.lit("repeat"), F.col("copies") - 1
    )
    outcomes = (
        deduplicated.select(
            "feed",
            "report_date",
            "confirmed",
            F.explode(counts_by_outcome).alias("fate", "row_count"),
        )
        .filter(F.col("row_count") > 0)
        .withColumn("confirmed", F.col("confirmed") * F.col("row_count"))
    )
    return sum_by(outcomes, ["feed", "report_date", "fate"], ["row_count", "confirmed"])


def find_conflicting_versions(reports: DataFrame) -> DataFrame:
    """Return the place-days that still have multiple versions after exact duplicates are removed.

    ``overcount`` is how much a state's total is inflated by summing all versions instead of taking the maximum.
    """
    version_count = F.count("*")

    def differs_across_versions(measure: str) -> Column:
        partly_missing = F.count(measure).between(1, version_count - 1)
        return partly_missing | ~F.min(measure).eqNullSafe(F.max(measure))

    return (
        deduplicate_reports(
            reports.filter(F.isnotnull("place_id")), "copies", by=PLACE_DAY_KEY
        )
        .groupBy(*PLACE_DAY_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            version_count.alias("version_count"),
            F.min("confirmed").alias("min_confirmed"),
            F.max("confirmed").alias("max_confirmed"),
            F.zeroifnull(F.sum("confirmed") - F.max("confirmed")).alias("overcount"),
            any_of(map(differs_across_versions, MEASURES)).alias("measures_differ"),
        )
        .filter(F.col("version_count") > 1)
    )


def compute_double_counted_cases(summary: DataFrame) -> DataFrame:
    """Compute each country's daily new cases, both gross and net of cases double-counted when a series is replaced.

    When a national series is replaced by state series, or a state is renamed, the new series start from zero and
    report existing cases as new. ``national_level`` sums each series only while it is active, from its first day
    to its last, so its daily change, ``net_new``, excludes the double count. It is derived from the series' start
    and end dates, without filling date gaps.
    """
    state_window = series_window(STATE_KEY)
    country_daily = (
        summary.withColumns(
            {
                "starts": F.lag("report_date").over(state_window).isNull(),
                "ends": F.lead("report_date").over(state_window).isNull(),
            }
        )
        .groupBy("country", "report_date")
        .agg(
            F.sum("confirmed").alias("summed_new"),
            F.count_if("starts").alias("started"),
            F.count_if("ends").alias("ended"),
            F.sum(
                F.when(F.col("ends"), F.col("confirmed_cumulative")).otherwise(0)
            ).alias("ended_level"),
        )
    )
    country_window = series_window(["country"])
    daily_deltas = country_daily.withColumns(
        {
            "counted_again": F.lag("ended_level", default=0).over(country_window),
            "series_gained": F.col("started")
            - F.lag("ended", default=0).over(country_window),
        }
    ).withColumn("net_new", F.col("summed_new") - F.col("counted_again"))
    return daily_deltas.select(
        "country",
        "report_date",
        F.sum("series_gained").over(country_window).alias("live_series"),
        F.sum("net_new").over(country_window).alias("national_level"),
        "summed_new",
        "net_new",
        "counted_again",
    )


def compute_arrival_delays(
    global_reports: DataFrame, us_reports: DataFrame
) -> DataFrame:
    """Count rows by feed, country and arrival delay in days, with the cumulative share received within each delay."""
    counts = (
        _union_tagged_feeds(global_reports, us_reports)
        .filter(F.isnotnull("country"))
        .groupBy("feed", "country", arrival_delay_days().alias("delay_days"))
        .agg(F.count("*").alias("row_count"))
    )
    window = Window.partitionBy("feed", "country")
    row_total = F.sum("row_count")
    return counts.withColumn(
        "share_arrived",
        row_total.over(window.orderBy("delay_days")) / row_total.over(window),
    )


def compute_point_in_time_totals(
    reports: DataFrame,
    first_cutoff: date = FIRST_CUTOFF,
    last_cutoff: date = LAST_CUTOFF,
) -> DataFrame:
    """Compute each country's case total before each weekly cutoff, both as known then and with late reports included.

    Each place contributes its latest count, however old. To avoid an as-of lookup for every place and cutoff,
    each report is assigned to the first cutoff that includes it, and the resulting deltas are summed cumulatively.
    """
    last_week = (last_cutoff - first_cutoff).days // 7
    week = F.col("week")
    basis = F.col("basis")
    latest_report = F.col("newest")

    def next_cutoff_index(day: Column) -> Column:
        return F.greatest(
            F.floor(F.datediff(day, F.lit(first_cutoff)) / 7) + 1, F.lit(0)
        ).cast("int")

    first_week_by_basis = {
        "known": next_cutoff_index(
            F.greatest(F.col("report_date"), utc_date("received_at"))
        ),
        "final": next_cutoff_index(F.col("report_date")),
    }
    weekly_reports = (
        filter_place_reports(reports)
        .filter(F.isnotnull("country"))
        .groupBy(
            "country",
            "place_id",
            *[
                first_week.alias(name)
                for name, first_week in first_week_by_basis.items()
            ],
        )
        .agg(F.max(F.struct("report_date", "received_at", "confirmed")).alias("newest"))
        .unpivot(
            ["country", "place_id", "newest"],
            list(first_week_by_basis),
            "basis",
            "week",
        )
        .filter(week <= last_week)
    )

    place_window = Window.partitionBy("country", "place_id", basis).orderBy(
        week, latest_report
    )
    previous_count = F.lag("figure").over(place_window)
    deltas = weekly_reports.withColumn(
        "figure", F.max(latest_report).over(place_window)["confirmed"]
    ).withColumns(
        {
            "places": previous_count.isNull().cast("int"),
            "confirmed": F.col("figure") - F.zeroifnull(previous_count),
        }
    )
    delta_sums = {
        f"{metric}_{name}": F.sum(F.when(basis == name, F.col(metric)).otherwise(0))
        for name in first_week_by_basis
        for metric in ("places", "confirmed")
    }
    country_window = series_window(["country"], "week")
    totals = (
        deltas.groupBy("country", week)
        .agg(*[delta_sum.alias(name) for name, delta_sum in delta_sums.items()])
        .withColumns({name: F.sum(name).over(country_window) for name in delta_sums})
        .withColumn(
            "next_change", F.lead(week, default=last_week + 1).over(country_window)
        )
        .withColumn("week", F.explode(F.sequence(week, F.col("next_change") - 1)))
    )
    return totals.select(
        "country",
        F.date_add(F.lit(first_cutoff), week * 7).alias("cutoff_date"),
        *delta_sums,
    )
