"""Data quality queries that run against the tables in a data folder.

Queries that write tables put them under ``output``, which defaults to a new subfolder of the cluster's shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from casetally.names import MEASURES, PLACE_KEY, STATE_KEY
from casetally.operators.combining import sum_by
from casetally.operators.evaluation import ensure_min_parallelism
from casetally.operators.series import fill_missing_dates
from casetally.plans.ingest import build_manifest
from casetally.plans.levels import place_days
from casetally.plans.panel import PANEL_KEY, build_panel
from casetally.plans.queries import daily_summary
from casetally.plans.summary import build_daily_summary
from casetally.quality import feeds, files, place_identity, series, state_names
from casetally.sources.tables import read_table, read_tables
from casetally.storage.sinks import write_table
from casetally.storage.workspace import materialize, resolve_output_folder


def _load_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    deliveries, lines = read_tables(spark, data_dir, "snapshot_files", "snapshot_lines")
    return materialize(build_manifest(deliveries)), ensure_min_parallelism(
        lines, "line_id"
    )


def validate_snapshot_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check whether each delivered file can be loaded and write the results as a manifest."""
    return write_table(
        files.summarize_file_status(*_load_archive(spark, data_dir)),
        f"{resolve_output_folder(spark, output)}/manifest",
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write malformed CSV lines to a quarantine table, each with a rejection reason."""
    return write_table(
        files.bad_lines(*_load_archive(spark, data_dir)),
        f"{resolve_output_folder(spark, output)}/quarantine",
    )


def gate_snapshot_load(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Run daily pre-load checks on both feeds. If ``strict``, fail when any file or line would be rejected."""
    validation_results = write_table(
        files.validate_daily_deliveries(*_load_archive(spark, data_dir)),
        f"{resolve_output_folder(spark, output)}/verdicts",
    )
    if strict:
        files.fail_if_blocked(validation_results)
    return validation_results


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the states whose counts changed when a daily file was redelivered."""
    return files.diff_redelivered_files(*_load_archive(spark, data_dir))


def snapshot_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's CSV columns: when they were present and how complete they were."""
    return files.profile_columns(*_load_archive(spark, data_dir))


def empty_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports in either feed that have no measure values."""
    return feeds.find_empty_reports(
        *read_tables(spark, data_dir, "global_reports", "us_reports")
    )


def subtract_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile US counts between the two feeds by state and date."""
    return feeds.compute_feed_differences(
        *read_tables(spark, data_dir, "global_reports", "us_reports")
    )


def row_fate_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by outcome: included in the panel, or dropped by a specific rule."""
    return feeds.count_row_outcomes(
        *read_tables(spark, data_dir, "global_reports", "us_reports")
    )


def conflicting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find places with conflicting reports on the same day, which are double-counted in state totals."""
    return feeds.find_conflicting_versions(
        read_table(spark, data_dir, "global_reports")
    )


def handover_double_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cases double-counted when a national series switches to state level or a state is renamed."""
    return feeds.compute_double_counted_cases(daily_summary(spark, data_dir))


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each country's report arrival delay, which shows how many days its counts take to stabilize."""
    return feeds.compute_arrival_delays(
        *read_tables(spark, data_dir, "global_reports", "us_reports")
    )


def country_totals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's point-in-time case total on every Monday with the total including late-arriving data."""
    return feeds.compute_point_in_time_totals(
        read_table(spark, data_dir, "global_reports")
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no case count for a place, including places that have stopped reporting."""
    return series.find_gaps(read_table(spark, data_dir, "global_reports"))


def fill_calendar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous daily series per place, spreading the change across each gap over the days it covers."""
    return fill_missing_dates(
        place_days(read_table(spark, data_dir, "global_reports")),
        PLACE_KEY,
        "confirmed",
    )


def carried_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's daily case total with missing counties forward-filled, alongside the reported sum."""
    return series.forward_fill_missing_places(
        read_table(spark, data_dir, "global_reports")
    )


def stale_count_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a place's cumulative count was unchanged, with the catch-up that followed."""
    return series.find_stale_runs(read_table(spark, data_dir, "global_reports"))


def downward_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a place's cumulative count decreased, and when it returned to its previous value."""
    return series.find_count_decreases(read_table(spark, data_dir, "global_reports"))


def spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates for removal: days on which a state's new cases are outliers within the surrounding weeks."""
    return series.find_spikes(read_table(spark, data_dir, "global_reports"))


def drop_reviewed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's series without the data points that analysts marked as corrupt."""
    return series.drop_corrupt_points(
        *read_tables(spark, data_dir, "global_reports", "point_reviews")
    )


def demographics_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which states have reports but no demographics, and which have demographics but no reports."""
    return state_names.check_demographics_coverage(
        daily_summary(spark, data_dir), read_table(spark, data_dir, "demographics")
    )


def match_misspelled_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unmatched state name in the global feed against the demographics table."""
    return state_names.suggest_spellings(
        *read_tables(spark, data_dir, "global_reports", "demographics")
    )


def resolve_state_aliases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resolve state aliases to canonical names and write the global feed with those names applied."""
    output = resolve_output_folder(spark, output)
    aliases, reports = read_tables(spark, data_dir, "state_aliases", "global_reports")
    name_mapping = write_table(
        state_names.resolve_alias_chains(aliases), f"{output}/final_names"
    )
    write_table(
        state_names.apply_canonical_state_names(reports, name_mapping),
        f"{output}/resolved_reports",
    )
    return state_names.with_report_counts(name_mapping, reports)


def link_uncoded_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing place IDs and write the global feed with those IDs filled in."""
    reports = read_table(spark, data_dir, "global_reports")
    imputed = place_identity.impute_place_ids(reports)
    write_table(
        place_identity.with_imputed_place_ids(reports, imputed),
        f"{resolve_output_folder(spark, output)}/linked_reports",
    )
    report_columns = [
        "report_date",
        *STATE_KEY,
        "county",
        "latitude",
        "longitude",
        "confirmed",
    ]
    return imputed.select(*report_columns, "place_id", "matched_by")


def place_name_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the place directory, listing each name a place was reported under and its validity period."""
    history = place_identity.build_name_history(
        read_table(spark, data_dir, "global_reports")
    )
    return write_table(
        history, f"{resolve_output_folder(spark, output)}/place_directory"
    )


def summary_under_final_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary using canonical state names, so that renaming a state does not double-count cases."""
    global_reports, us_reports, aliases = read_tables(
        spark, data_dir, "global_reports", "us_reports", "state_aliases"
    )
    canonical_panel = state_names.apply_canonical_state_names(
        build_panel(global_reports, us_reports),
        state_names.resolve_alias_chains(aliases),
    )
    return build_daily_summary(sum_by(canonical_panel, PANEL_KEY, MEASURES))
