"""Query entry points that run each model on the tables in a data directory.

Queries that write results do so under ``output``, which defaults to a new folder in the cluster's shared storage.
"""

from pyspark.sql import DataFrame, SparkSession

from casetally.models import corrupt_points, curve_fits, factors, forecast, gdp, shapes
from casetally.plans.queries import state_profile
from casetally.sources.tables import read_table, read_tables
from casetally.storage.sinks import write_table
from casetally.storage.workspace import resolve_output_folder


def monotone_cumulative_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a non-decreasing curve to each place's cumulative counts, changing them as little as possible."""
    return curve_fits.fit_monotone_curves(read_table(spark, data_dir, "global_reports"))


def growth_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid to each state's cumulative cases and return its asymptote, growth rate and inflection point."""
    return curve_fits.fit_growth_curves(read_table(spark, data_dir, "global_reports"))


def trend_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each place's curve into phases of steady growth or decline and return the change point dates."""
    return curve_fits.detect_trend_phases(read_table(spark, data_dir, "global_reports"))


def case_death_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag in days between cases and deaths for each place."""
    return curve_fits.estimate_death_lags(read_table(spark, data_dir, "global_reports"))


def similar_place_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each place's five nearest neighbours by case curve similarity."""
    return shapes.find_similar_places(read_table(spark, data_dir, "global_reports"))


def cluster_state_curves(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign states to five clusters by their monthly case curves and write each cluster's mean curve."""
    assignments, mean_curves = shapes.cluster_states(
        *read_tables(spark, data_dir, "global_reports", "demographics")
    )
    write_table(
        mean_curves.coalesce(1), f"{resolve_output_folder(spark, output)}/mean_curves"
    )
    return assignments


def correlation_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the correlations between state totals and demographics."""
    return factors.correlations_with_intervals(state_profile(spark, data_dir))


def regress_death_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress state deaths per 100,000 people on urban percentage, HDI and log population."""
    return factors.regress_death_rates(
        *read_tables(spark, data_dir, "global_reports", "demographics")
    )


def profile_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of the state profile and their loadings."""
    return factors.principal_components(state_profile(spark, data_dir))


def impute_missing_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing GDP values in the demographics table from population, urban percentage and HDI."""
    return gdp.impute_gdp(read_table(spark, data_dir, "demographics"))


def forecast_place_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each place's cumulative cases for the 14 days from 1 March 2021, alongside the actuals."""
    return forecast.forecast_cases(read_table(spark, data_dir, "global_reports"))


def classify_corrupt_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a corrupt-report classifier on analyst labels and score every report from December 2020 onwards."""
    reports, reviews = read_tables(spark, data_dir, "global_reports", "point_reviews")
    return corrupt_points.train_and_score_points(
        reports, reviews, resolve_output_folder(spark, output)
    )
