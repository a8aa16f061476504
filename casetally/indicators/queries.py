"""Indicator queries that read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from casetally.indicators import comparisons, places, trends
from casetally.names import MEASURES, PROFILE_VARIABLES
from casetally.operators import statistics
from casetally.plans.levels import compute_state_increments
from casetally.plans.queries import state_profile
from casetally.rules import REPORT_RULES
from casetally.sources.tables import read_table, read_tables


def rolling_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's rolling 7- and 14-day cases, 7-day deaths and 7-day incidence per 100,000 people."""
    return trends.recent_incidence(
        *read_tables(spark, data_dir, "global_reports", "demographics")
    )


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's weekly new cases, week-over-week growth and doubling time."""
    return trends.growth_by_week(read_table(spark, data_dir, "global_reports"))


def outbreak_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each state's waves (runs of consecutive high-incidence weeks), with their size and peak."""
    return trends.find_waves(
        *read_tables(spark, data_dir, "global_reports", "demographics")
    )


def weekday_reporting_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the day-of-week effect on each state's reported new cases."""
    return trends.weekday_factors(read_table(spark, data_dir, "global_reports"))


def lagged_case_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's active cases and case fatality ratio, both crude and with a two-week lag."""
    return trends.case_fatality(read_table(spark, data_dir, "global_reports"))


def weekly_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each US state's weekly test positivity rate."""
    return trends.positivity_by_week(read_table(spark, data_dir, "us_reports"))


def curves_since_hundredth_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each country's state case curves, aligned on the day each state reached 100 cases."""
    return comparisons.align_curves(read_table(spark, data_dir, "global_reports"))


def weekly_top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top ten states by weekly incidence, with the previous week's rank."""
    return comparisons.rank_states_by_incidence(
        *read_tables(spark, data_dir, "global_reports", "demographics")
    )


def burden_by_hdi_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's case and death rates by population-weighted quintile of state HDI."""
    return comparisons.rates_by_hdi_band(
        *read_tables(spark, data_dir, "global_reports", "demographics")
    )


def monthly_correlation_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate state case rates with urban share, HDI and GDP per capita, by month and country."""
    return comparisons.correlate_by_month(
        *read_tables(spark, data_dir, "global_reports", "demographics")
    )


def rank_correlation_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank correlations of state totals and demographics, so a few very large states do not dominate."""
    correlations_df = statistics.rank_correlation_cells(
        state_profile(spark, data_dir), PROFILE_VARIABLES
    )
    return correlations_df.withColumnRenamed("r", "rho")


def increment_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of states' daily increments, with 50 equal-width bins per country and measure."""
    increments_df = compute_state_increments(
        read_table(spark, data_dir, "global_reports"), MEASURES
    )
    return statistics.histogram(
        increments_df, MEASURES, REPORT_RULES.bins, groups=["country"]
    )


def place_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated cases are across counties, per state and day."""
    return places.compute_case_concentration(
        read_table(spark, data_dir, "global_reports")
    )


def map_grid_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly new cases on a one-degree grid for map visualization."""
    return places.aggregate_by_grid_cell(read_table(spark, data_dir, "global_reports"))


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each month's high-case places into contiguous outbreak areas."""
    return places.find_hotspots(read_table(spark, data_dir, "global_reports"))


def approx_increment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate daily median and upper quantiles of new cases across all places."""
    return places.increment_quantiles(read_table(spark, data_dir, "global_reports"))


def approx_reporting_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting places per country over the last 7 and 28 days."""
    return places.estimate_reporting_coverage(
        read_table(spark, data_dir, "global_reports")
    )
