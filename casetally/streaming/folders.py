"""The streaming job that ingests CSV snapshots from each feed's directory."""

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.functions.calendar import year_month
from casetally.operators.combining import union_all
from casetally.plans.ledger import LoadLedger
from casetally.plans.panel import build_panel_from_snapshots
from casetally.rules import PANEL_RULES, PanelRules
from casetally.session import create_small_df
from casetally.sources.snapshots import (
    LINE_SCHEMA,
    Delivery,
    scan_snapshots,
    with_source_columns,
)
from casetally.storage.files import path_depth, to_uri
from casetally.storage.stored_table import StoredTable
from casetally.streaming.job import FILE_SOURCE_OPTIONS, StreamJob, each_batch

_PANEL_SCHEMA = """
    feed string, country string, state string, report_date date,
    confirmed bigint, deaths bigint, recovered bigint, file_id bigint
"""


def create_panel_job(
    spark: SparkSession,
    feed_dirs: Mapping[str, str],
    output: str,
    rules: PanelRules = PANEL_RULES,
) -> StreamJob:
    """Create a job that updates the panel from each feed's directory, tagging rows with their source ``file_id``.

    A redelivered snapshot, under the same or a new file name, replaces all rows for its feed and date, and leaves none
    if its layout is invalid. ``output`` holds the table, the checkpoint and the :class:`LoadLedger` with the rejected
    files and malformed lines. Every trigger lists the directories, so start the job with a trigger interval.
    """
    table = StoredTable(
        spark, f"{output}/table", _PANEL_SCHEMA, year_month("report_date")
    )
    ledger = LoadLedger(spark, output)

    def process_batch(batch_df: DataFrame) -> None:
        def read_delivery_lines(deliveries: list[Delivery]) -> DataFrame:
            entries = batch_df.select("feed", "entry").dropna().distinct().collect()
            batch_files = {(feed, unquote(entry)) for feed, entry in entries}
            overwritten = [
                delivery
                for delivery in deliveries
                if (delivery.feed, delivery.entry) not in batch_files
            ]
            return union_all(batch_df, scan_snapshots(spark, overwritten))

        if deliveries := ledger.pending(feed_dirs):
            with ledger.loading(deliveries, read_delivery_lines) as load:
                panel_df = build_panel_from_snapshots(load.rows, rules).join(
                    load.sources, ["feed", "report_date"]
                )
                # A reloaded date may end up with no rows, so add a tombstone per date to delete the old ones.
                tombstones_df = create_small_df(
                    spark, zip(load.days), "report_date date"
                )
                table.merge(
                    union_all(panel_df, tombstones_df),
                    ["report_date"],
                    delete=F.isnull("file_id"),
                )

    # Spark never rereads a path, so an overwritten file starts no batch. An empty heartbeat row per trigger forces one.
    heartbeat_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    ).select()
    stream_df = union_all(
        *[_read_csv_stream(spark, feed, folder) for feed, folder in feed_dirs.items()],
        heartbeat_df,
    )
    return StreamJob(table, (each_batch(stream_df, process_batch, output),))


def _read_csv_stream(spark: SparkSession, feed: str, folder: str) -> DataFrame:
    """Stream the lines of the CSV files in ``folder``, excluding subdirectories."""
    lines_df = (
        spark.readStream.schema(LINE_SCHEMA)
        .options(**FILE_SOURCE_OPTIONS, pathGlobFilter="*.csv")
        .text(folder)
    )
    path = F.col("_metadata.file_path")
    num_prefix_parts = F.when(path.contains("://"), 3).otherwise(1)
    nested_segment = F.split_part(
        path, F.lit("/"), num_prefix_parts + path_depth(to_uri(spark, folder)) + 2
    )
    return with_source_columns(lines_df.filter(nested_segment == ""), feed)
