"""Entry points for the main job and its stages, each reading the tables in a data directory.

Queries that write tables put them under ``output``, which defaults to a new folder in the cluster's shared directory.
Queries that read CSV files first restore them there from the archive tables. Queries that build the panel take a
``countries`` filter, where ``None`` selects all countries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.functions.calendar import utc_date
from casetally.names import GLOBAL_FEED, MEASURES, PROFILE_VARIABLES, STATE_KEY, US_FEED
from casetally.operators.charts import unpivot_measures
from casetally.operators.combining import join_dimension
from casetally.operators.statistics import (
    correlation_cells,
    correlation_matrix,
    histogram,
)
from casetally.plans import (
    corrections,
    details,
    end_to_end,
    exports,
    ingest,
    levels,
    panel,
    report,
    summary,
)
from casetally.plans.incremental import IncrementalSummary
from casetally.rules import COUNTRIES, REPORT_RULES, Countries, PanelRules
from casetally.session import run_concurrently
from casetally.sources import archive, demographics
from casetally.sources.tables import read_table, read_tables
from casetally.storage.sinks import write_table
from casetally.storage.workspace import materialize, resolve_output_folder


def _build_panel_from_tables(
    spark: SparkSession, data_dir: str, countries: Countries
) -> DataFrame:
    return panel.build_panel(
        *read_tables(spark, data_dir, "global_reports", "us_reports"),
        PanelRules(countries),
    )


def _load_totals_and_demographics(
    spark: SparkSession, data_dir: str, countries: Countries
) -> tuple[DataFrame, DataFrame]:
    return summary.compute_series_totals(
        _build_panel_from_tables(spark, data_dir, countries)
    ), read_table(spark, data_dir, "demographics")


def _restore_feeds(
    spark: SparkSession, data_dir: str, output: str, *feeds: str
) -> dict[str, str]:
    files, lines = read_tables(spark, data_dir, "snapshot_files", "snapshot_lines")
    folders = archive.restore_folders(
        files.filter(F.col("feed").isin(*feeds)), lines, f"{output}/feeds"
    )
    return {feed: folders[feed] for feed in feeds}


def _restore_sheet(spark: SparkSession, data_dir: str, output: str) -> str:
    sheet_path = f"{output}/demographics_sheet"
    demographics.write_sheet(read_table(spark, data_dir, "demographics"), sheet_path)
    return sheet_path


def _ingest_feed(
    spark: SparkSession, data_dir: str, output: str, feed: str
) -> DataFrame:
    reports = ingest.ingest_folders(
        spark, _restore_feeds(spark, data_dir, output, feed), output
    )
    return reports.select("report_date", *STATE_KEY, *MEASURES)


def run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    countries: Countries = COUNTRIES,
) -> DataFrame:
    """Run the full pipeline, from CSV snapshots and the demographics sheet to the export and the report tables."""
    output = resolve_output_folder(spark, output)
    folders, sheet_path = run_concurrently(
        spark,
        lambda: _restore_feeds(spark, data_dir, output, GLOBAL_FEED, US_FEED),
        lambda: _restore_sheet(spark, data_dir, output),
    )
    return end_to_end.run(
        spark,
        folders[GLOBAL_FEED],
        folders[US_FEED],
        sheet_path,
        output,
        PanelRules(countries),
    )


def build_panel_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    countries: Countries = COUNTRIES,
) -> DataFrame:
    """Merge both folders of CSV snapshots into one table of cumulative counts by feed, state and day."""
    output = resolve_output_folder(spark, output)
    folders = _restore_feeds(spark, data_dir, output, GLOBAL_FEED, US_FEED)
    return panel.load_panel(spark, folders, output, PanelRules(countries))


def ingest_global_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the global feed's CSV files, in all their layouts, into typed rows with duplicate lines removed."""
    return _ingest_feed(
        spark, data_dir, resolve_output_folder(spark, output), GLOBAL_FEED
    )


def ingest_us_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse five columns of the US feed's CSV files into typed, deduplicated rows."""
    return _ingest_feed(spark, data_dir, resolve_output_folder(spark, output), US_FEED)


def ingest_snapshot_details(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Read the fields that ingestion drops: place codes, counties, source timestamps, coordinates and tests."""
    output = resolve_output_folder(spark, output)
    folders = _restore_feeds(spark, data_dir, output, GLOBAL_FEED, US_FEED)
    return write_table(details.read_details(spark, folders), f"{output}/details")


def load_demographics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the demographics sheet from CSV, flagging incomplete and invalid rows."""
    output = resolve_output_folder(spark, output)
    return demographics.load_dimension(
        spark, _restore_sheet(spark, data_dir, output), f"{output}/demographics"
    )


def incremental_summary_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    countries: Countries = COUNTRIES,
) -> DataFrame:
    """Load the deliveries into a stored summary in quarterly batches, and return its change log."""
    output = resolve_output_folder(spark, output)
    files, lines = read_tables(spark, data_dir, "snapshot_files", "snapshot_lines")
    folders = archive.restore_deliveries(files, lines, f"{output}/inbox")
    quarter_start = F.trunc(utc_date("delivered_at"), "quarter")
    quarters = (
        files.select(quarter_start, F.add_months(quarter_start, 3)).distinct().collect()
    )
    incremental_summary = IncrementalSummary(spark, output, PanelRules(countries))
    for batch_start, batch_end in sorted(quarters):
        incremental_summary.load(folders, batch_start, delivered_before=batch_end)
    return incremental_summary.change_log()


def state_day_panel(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    countries: Countries = COUNTRIES,
) -> DataFrame:
    """Clean and combine the typed feeds into cumulative counts by feed, state and day, and list their overlaps."""
    return panel.store_panel(
        _build_panel_from_tables(spark, data_dir, countries),
        resolve_output_folder(spark, output),
    )


def feed_overlaps(
    spark: SparkSession, data_dir: str, countries: Countries = COUNTRIES
) -> DataFrame:
    """Return the state-days present in both feeds, with the case count the summary keeps and the one it drops."""
    return panel.feed_overlaps(_build_panel_from_tables(spark, data_dir, countries))


def stack_feeds_by_name(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union both raw feeds into one history table, flagging the rows retained by the feed cutover rule."""
    history = panel.union_raw_feeds(
        *read_tables(spark, data_dir, "global_reports", "us_reports")
    )
    return write_table(history, f"{resolve_output_folder(spark, output)}/history")


def daily_summary(
    spark: SparkSession, data_dir: str, countries: Countries = COUNTRIES
) -> DataFrame:
    """Return each state's daily increments and cumulative counts."""
    return summary.build_daily_summary(
        _build_panel_from_tables(spark, data_dir, countries)
    )


def export_summary_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    countries: Countries = COUNTRIES,
) -> DataFrame:
    """Export the daily summary as sorted CSV, then read it back with row numbers."""
    path = f"{resolve_output_folder(spark, output)}/summary_csv"
    # Materialize first: a global sort reads its input twice, once to sample the range boundaries.
    exports.write_summary(materialize(daily_summary(spark, data_dir, countries)), path)
    return exports.read_summary(spark, path, numbered=True)


def summary_beside_week_before(
    spark: SparkSession, data_dir: str, countries: Countries = COUNTRIES
) -> DataFrame:
    """Return each state's daily increments with the values from seven days and seven reports earlier."""
    return summary.with_prior_week(daily_summary(spark, data_dir, countries))


def summary_row_differences(
    spark: SparkSession, data_dir: str, countries: Countries = COUNTRIES
) -> DataFrame:
    """Compute differences between consecutive daily summary rows in key order, across series boundaries."""
    return summary.diff_in_key_order(daily_summary(spark, data_dir, countries))


def monthly_rollup(
    spark: SparkSession, data_dir: str, countries: Countries = COUNTRIES
) -> DataFrame:
    """Roll up new cases, deaths and recoveries by state, country and overall, per month and for all time."""
    return summary.roll_up_by_month(daily_summary(spark, data_dir, countries))


def place_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily increments per county, or per state if it has no county breakdown. Missing values stay null."""
    return levels.compute_latest_version_increments(
        read_table(spark, data_dir, "global_reports")
    )


def state_profile(
    spark: SparkSession, data_dir: str, countries: Countries = COUNTRIES
) -> DataFrame:
    """Return each state's total cases, deaths and recoveries joined to its demographics."""
    return report.build_profile_by_state_name(
        *_load_totals_and_demographics(spark, data_dir, countries)
    )


def state_profile_by_country(
    spark: SparkSession, data_dir: str, countries: Countries = COUNTRIES
) -> DataFrame:
    """Return the state profile with GDP, keyed by country and state so that same-named states stay separate."""
    return report.build_profile_by_country(
        *_load_totals_and_demographics(spark, data_dir, countries)
    )


def country_daily_series(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    countries: Countries = COUNTRIES,
) -> DataFrame:
    """Write each country's new cases, deaths and recoveries per day, partitioned by country."""
    country_daily = report.aggregate_country_daily(
        daily_summary(spark, data_dir, countries)
    )
    return report.write_country_series(
        country_daily, f"{resolve_output_folder(spark, output)}/country_series"
    )


def country_trend_lines(
    spark: SparkSession, data_dir: str, countries: Countries = COUNTRIES
) -> DataFrame:
    """Unpivot the country series to one row per country, day and measure for line charts."""
    return unpivot_measures(
        report.aggregate_country_daily(daily_summary(spark, data_dir, countries)),
        report.COUNTRY_DAY,
        MEASURES,
    )


def deaths_by_country(
    spark: SparkSession, data_dir: str, countries: Countries = COUNTRIES
) -> DataFrame:
    """Pivot daily deaths to one column per country."""
    country_daily = report.aggregate_country_daily(
        daily_summary(spark, data_dir, countries)
    )
    return report.pivot_by_country(country_daily, "deaths", countries)


def urban_rural_burden(
    spark: SparkSession, data_dir: str, countries: Countries = COUNTRIES
) -> DataFrame:
    """Estimate each country's urban and rural cases and deaths."""
    return report.split_urban_rural(
        state_profile_by_country(spark, data_dir, countries), ["country"]
    )


def urban_rural_trend(
    spark: SparkSession, data_dir: str, countries: Countries = COUNTRIES
) -> DataFrame:
    """Estimate each country's urban and rural new cases and deaths per day."""
    state_daily = report.filter_reportable_states(
        daily_summary(spark, data_dir, countries)
    )
    with_demographics = join_dimension(
        state_daily, read_table(spark, data_dir, "demographics"), STATE_KEY
    )
    return report.split_urban_rural(with_demographics, report.COUNTRY_DAY)


def correlation_heatmap(
    spark: SparkSession, data_dir: str, countries: Countries = COUNTRIES
) -> DataFrame:
    """Return the correlation matrix as heatmap cells, each with its sample size (number of states)."""
    return correlation_cells(
        state_profile(spark, data_dir, countries), PROFILE_VARIABLES
    )


def export_correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    countries: Countries = COUNTRIES,
) -> DataFrame:
    """Correlate state totals with demographics, export the matrix as CSV, then read it back."""
    path = f"{resolve_output_folder(spark, output)}/correlation_matrix"
    exports.write_matrix(
        correlation_matrix(
            state_profile(spark, data_dir, countries), PROFILE_VARIABLES
        ),
        path,
    )
    return exports.read_matrix(spark, path)


def profile_difference_histograms(
    spark: SparkSession, data_dir: str, countries: Countries = COUNTRIES
) -> DataFrame:
    """Build histograms of the differences between consecutive states of the profile, in alphabetical order."""
    return report.build_difference_histograms(state_profile(spark, data_dir, countries))


def profile_histograms(
    spark: SparkSession, data_dir: str, countries: Countries = COUNTRIES
) -> DataFrame:
    """Build histograms of the profile values, showing the distribution of totals and demographics across states."""
    return histogram(
        state_profile(spark, data_dir, countries), PROFILE_VARIABLES, REPORT_RULES.bins
    )


def build_report_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    countries: Countries = COUNTRIES,
) -> DataFrame:
    """Write all chart tables and return their data points as one long-format table."""
    output = resolve_output_folder(spark, output)
    stored_summary = write_table(
        daily_summary(spark, data_dir, countries), f"{output}/summary"
    )
    report_tables = report.build_report(
        stored_summary, read_table(spark, data_dir, "demographics"), f"{output}/report"
    )
    return report_tables.chart_points()


def compare_chosen_countries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    countries: Countries = None,
) -> DataFrame:
    """Write the summary and report for the given countries, and compare their totals, rates and peak weeks."""
    demographics_df = read_table(spark, data_dir, "demographics")
    stored_summary = end_to_end.publish(
        _build_panel_from_tables(spark, data_dir, countries),
        demographics_df,
        resolve_output_folder(spark, output),
    )
    return report.build_country_overview(
        report.aggregate_country_daily(stored_summary), demographics_df
    )


def patch_panel_cells(
    spark: SparkSession, data_dir: str, countries: Countries = COUNTRIES
) -> DataFrame:
    """Return the panel with individual values overwritten by their corrections."""
    return corrections.apply_panel_corrections(
        _build_panel_from_tables(spark, data_dir, countries),
        read_table(spark, data_dir, "corrections"),
    )


def merge_corrections(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    countries: Countries = COUNTRIES,
) -> DataFrame:
    """Store the daily summary, merge the corrections into it, and quarantine those with an incomplete key."""
    output = resolve_output_folder(spark, output)
    corrections_df = read_table(spark, data_dir, "corrections")
    summary_table = corrections.corrected_summary_table(
        spark, f"{output}/corrected_summary"
    )
    run_concurrently(
        spark,
        lambda: summary_table.replace(
            daily_summary(spark, data_dir, countries).withColumn(
                "corrected", F.lit(False)
            )
        ),
        lambda: write_table(
            corrections.rejected_corrections(corrections_df),
            f"{output}/rejected_corrections",
        ),
    )
    corrections.merge_into_summary(summary_table, corrections_df)
    return summary_table.read()


def correction_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an audit trail of the corrected values for each state and day, with their validity periods."""
    history = corrections.build_version_history(
        read_table(spark, data_dir, "corrections")
    )
    return write_table(
        history, f"{resolve_output_folder(spark, output)}/correction_history"
    )
