"""Entry points that replay the tables of a data directory through the streaming jobs in several batches.

Each returns its stored table after the last batch. Input files, checkpoints and tables are written under ``output``,
which defaults to a new subdirectory of the cluster's shared directory.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.sources.archive import restore_deliveries
from casetally.sources.tables import read_table, read_tables
from casetally.storage.workspace import resolve_output_folder
from casetally.streaming import amendments, folders, monitors, totals
from casetally.streaming.job import StreamJob
from casetally.streaming.replay import NUM_BATCHES, build_batch_filters, replay


def _replay_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    define_job: Callable[..., StreamJob],
    *names: str,
    arrival: Column | None = None,
) -> DataFrame:
    tables = {name: read_table(spark, data_dir, name) for name in names}
    arrival = F.unix_micros("received_at") if arrival is None else arrival
    return replay(tables, arrival, define_job, resolve_output_folder(spark, output))


def stream_snapshot_folders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the panel as files arrive in both feeds' directories, including late and redelivered files."""
    output = resolve_output_folder(spark, output)
    files_df, lines_df = read_tables(
        spark, data_dir, "snapshot_files", "snapshot_lines"
    )
    for batch_filter in build_batch_filters(
        [files_df], F.unix_micros("delivered_at"), NUM_BATCHES
    ):
        input_dirs = restore_deliveries(
            files_df.filter(batch_filter), lines_df, f"{output}/inbox"
        )
        panel_df = folders.create_panel_job(spark, input_dirs, output).catch_up()
    return panel_df


def stream_state_day_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain state-day totals from a stream of county reports, ignoring duplicate rows."""
    return _replay_tables(
        spark, data_dir, output, totals.keep_state_day_totals, "global_reports"
    )


def stream_place_increments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert streaming cumulative counts to increments, restating earlier rows when a late report arrives."""
    return _replay_tables(
        spark, data_dir, output, totals.keep_place_increments, "global_reports"
    )


def stream_latest_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest counts for each place. Late-arriving older reports never overwrite newer ones."""
    return _replay_tables(
        spark, data_dir, output, totals.keep_latest_counts, "global_reports"
    )


def stream_arrival_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the global feed's volume, delays and null counts per country over 7-day sliding arrival windows."""
    return _replay_tables(
        spark, data_dir, output, monitors.watch_arrivals, "global_reports"
    )


def stream_threshold_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise one alert when a state's reported cases first reach 1, 2, 5 and 10 percent of its population."""
    job_factory = partial(
        monitors.watch_thresholds,
        demographics=read_table(spark, data_dir, "demographics"),
    )
    return _replay_tables(spark, data_dir, output, job_factory, "us_reports")


def stream_feed_mismatches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile the two streaming feeds and maintain a table of the state-days on which they disagree."""
    return _replay_tables(
        spark,
        data_dir,
        output,
        monitors.watch_mismatches,
        "global_reports",
        "us_reports",
    )


def stream_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of active overrides from a stream of corrections that may be duplicated or out of order."""
    return _replay_tables(
        spark,
        data_dir,
        output,
        amendments.keep_overrides,
        "corrections",
        arrival=F.col("correction_id"),
    )
