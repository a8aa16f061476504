"""Report tables: state totals joined to demographics, country time series, and chart data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.numbers import per_100k
from casetally.names import MEASURES, NATIONAL_STATE, PROFILE_VARIABLES, STATE_KEY
from casetally.operators import charts
from casetally.operators.cleaning import (
    drop_by_keys,
    drop_values,
    rename_columns,
    select_series,
)
from casetally.operators.combining import join_dimension, sum_by, union_all
from casetally.operators.ordering import diff_consecutive_rows
from casetally.operators.series import day_range_window
from casetally.operators.statistics import correlation_matrix, histogram
from casetally.plans.exports import write_matrix
from casetally.rules import COUNTRIES, REPORT_RULES, Countries, ReportRules
from casetally.session import run_concurrently
from casetally.sources.demographics import nullify_non_finite
from casetally.storage.sinks import write_table
from casetally.storage.workspace import materialize

COUNTRY_DAY = ("country", "report_date")
PROFILE_KEY = ("state", "matched_country")


def filter_reportable_states(
    increments: DataFrame, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Filter out national-level rows and the excluded states."""
    return drop_values(increments, "state", [NATIONAL_STATE, *rules.excluded_states])


def aggregate_state_totals(
    increments: DataFrame, keys: Sequence[str], rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Sum the reportable states' increments over all dates. Accepts the daily summary or its per-series totals."""
    return sum_by(filter_reportable_states(increments, rules), keys, MEASURES)


def build_profile_by_state_name(
    increments: DataFrame, demographics: DataFrame, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Join state totals to demographics on state name, recording the country of each match in ``matched_country``.

    The name is the only grouping and join key, so a name shared by two countries yields two rows with the same
    combined total.
    """
    dimension = rename_columns(
        nullify_non_finite(demographics), {"country": "matched_country"}
    )
    profile = join_dimension(
        aggregate_state_totals(increments, ["state"], rules), dimension, ["state"]
    )
    return profile.select(*PROFILE_KEY, *PROFILE_VARIABLES)


def build_profile_by_country(
    increments: DataFrame, demographics: DataFrame, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Join state totals to all demographic columns on country and state, keeping same-named states separate."""
    return join_dimension(
        aggregate_state_totals(increments, STATE_KEY, rules),
        nullify_non_finite(demographics),
        STATE_KEY,
    )


def aggregate_country_daily(
    summary: DataFrame, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Sum increments by country and day, dropping the excluded states and the known bad data points.

    Bad points are dropped after increments are computed, so the following day is unaffected.
    """
    totals = sum_by(
        drop_values(summary, "state", rules.excluded_states), COUNTRY_DAY, MEASURES
    )
    return drop_by_keys(totals, rules.bad_points, COUNTRY_DAY)


def write_country_series(country_daily: DataFrame, path: str) -> DataFrame:
    """Write the series partitioned by country and sorted by date, and return the stored rows."""
    return write_table(
        country_daily.repartition("country").sortWithinPartitions(*COUNTRY_DAY),
        path,
        ["country"],
    )


def pivot_by_country(
    country_daily: DataFrame, measure: str, countries: Countries = COUNTRIES
) -> DataFrame:
    """Pivot a measure to one row per day and one column per country, such as ``india_deaths``."""
    column_names = {
        country: f"{country.lower()}_{measure}" for country in countries or ()
    }
    if countries is None or len(set(column_names.values())) < len(column_names):
        raise ValueError(
            "A column per country needs a list of countries that differ in more than case"
        )
    return charts.pivot_measure(
        country_daily, "report_date", "country", measure, column_names
    )


def build_country_overview(
    country_daily: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Compute each country's totals, rates per 100,000 people, and peak seven-day case count (earliest on ties)."""
    cases_7d = F.col("cases_7d")
    totals = (
        country_daily.withColumn(
            "cases_7d", F.sum("confirmed").over(day_range_window(["country"], -6, 0))
        )
        .groupBy("country")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            *[F.sum(measure).alias(measure) for measure in MEASURES],
            F.min_by("report_date", F.struct(-cases_7d, "report_date")).alias(
                "peak_date"
            ),
            F.max(cases_7d).alias("peak_confirmed_7d"),
        )
    )
    populations = select_series(demographics, "state", NATIONAL_STATE).select(
        "country", "population"
    )
    rates = {
        f"{name}_per_100k": per_100k(F.col(name), F.col("population"))
        for name in ("confirmed", "deaths")
    }
    return join_dimension(totals, populations, ["country"]).withColumns(rates)


def build_difference_histograms(
    profile: DataFrame, rules: ReportRules = REPORT_RULES
) -> DataFrame:
    """Build a histogram per profile variable of the differences between consecutive states in alphabetical order."""
    return histogram(
        diff_consecutive_rows(profile, PROFILE_KEY, PROFILE_VARIABLES),
        PROFILE_VARIABLES,
        rules.bins,
    )


def split_urban_rural(states: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Estimate urban and rural cases and deaths per group, from state counts joined to demographics.

    The feeds have no urban/rural breakdown, so counts are apportioned by population share. States without
    valid shares are assigned to the ``unknown`` value of ``area``.
    """
    share_columns = {"urban": "urban_pct", "rural": "rural_pct"}
    apportioned = charts.apportion(
        states, group_keys, ["confirmed", "deaths"], share_columns, otherwise="unknown"
    )
    return rename_columns(apportioned, {"part": "area", "row_count": "state_count"})


@dataclass(frozen=True)
class Report:
    """The stored tables of one report."""

    profile: DataFrame
    trend: DataFrame
    heatmap: DataFrame
    histogram: DataFrame

    def chart_points(self) -> DataFrame:
        """Union all three charts into one table of ``chart``, ``series``, ``variable``, ``point`` and ``amount``."""
        states_label = F.lit("states")
        tables = {
            "trend": self.trend.select("country", "measure", "report_date", "value"),
            "heatmap": self.heatmap.select(states_label, "x", "y", "r"),
            "histogram": self.histogram.select(
                states_label, "variable", "bin", "frequency"
            ),
        }
        output_columns = [
            "series",
            "variable",
            F.col("point").cast("string"),
            F.col("amount").cast("double"),
        ]
        return union_all(
            *[
                table.toDF("series", "variable", "point", "amount").select(
                    F.lit(chart).alias("chart"), *output_columns
                )
                for chart, table in tables.items()
            ]
        )


def build_report(
    summary: DataFrame,
    demographics: DataFrame,
    output: str,
    rules: ReportRules = REPORT_RULES,
) -> Report:
    """Write all report tables under ``output``, overwriting those of any previous run.

    The tables are ``state_profile``, ``trend``, ``heatmap``, ``histogram`` and, as CSV, ``correlation_matrix``.
    The summary is read twice, so pass a materialized one.
    """
    spark = summary.sparkSession
    trend_lines = charts.unpivot_measures(
        aggregate_country_daily(summary, rules), COUNTRY_DAY, MEASURES
    )
    profile, trend = run_concurrently(
        spark,
        lambda: write_table(
            build_profile_by_state_name(summary, demographics, rules),
            f"{output}/state_profile",
        ),
        lambda: write_table(trend_lines, f"{output}/trend"),
    )

    def write_correlations() -> DataFrame:
        matrix = materialize(correlation_matrix(profile, PROFILE_VARIABLES))
        write_matrix(matrix, f"{output}/correlation_matrix")
        return write_table(
            charts.unpivot_matrix(matrix, PROFILE_VARIABLES), f"{output}/heatmap"
        )

    heatmap, histograms = run_concurrently(
        spark,
        write_correlations,
        lambda: write_table(
            build_difference_histograms(profile, rules), f"{output}/histogram"
        ),
    )
    return Report(profile, trend, heatmap, histograms)
