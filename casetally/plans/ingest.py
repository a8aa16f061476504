"""Parse delivered CSV files into typed rows, recording a status per file and a reason per malformed line.

Validation runs on a files table and a lines table, read from either the feed folders or the archive. The files
table has about one row per feed and day, so Spark broadcasts it when joining to the lines.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from casetally.functions import csv_text
from casetally.functions.predicates import any_of
from casetally.names import MEASURES, STATE_KEY
from casetally.operators.cleaning import dedupe_rows
from casetally.operators.evaluation import compute_once
from casetally.rules import LAYOUTS, Layout
from casetally.session import create_small_df
from casetally.sources.snapshots import (
    Delivery,
    list_deliveries,
    read_headers,
    scan_snapshots,
)
from casetally.storage.files import exists, to_uri
from casetally.storage.sinks import write_table

_log = logging.getLogger(__name__)

# File statuses, in order of precedence.
IGNORED = "ignored"
BAD_NAME = "bad_name"
REPLACED = "replaced"
BAD_LAYOUT = "bad_layout"
ACCEPTED = "accepted"
# Statuses of CSV files that cannot be loaded, and the error code for an accepted file with malformed lines.
REJECTIONS = (BAD_NAME, BAD_LAYOUT)
BAD_LINES = "bad_lines"

_KEPT_COLUMNS = (*STATE_KEY, *MEASURES)
_ROW_SCHEMA = """
    file_id bigint, feed string, report_date date,
    country string, state string, confirmed bigint, deaths bigint, recovered bigint
"""
_QUARANTINE_SCHEMA = "file_id bigint, feed string, file_name string, reason string, line_text string, copies bigint"


class BlockedLoadError(Exception):
    """Raised when a strict load cannot fully load some files. ``files`` lists each one's feed, name and error."""

    def __init__(self, files: Iterable[tuple[str, str, str]]) -> None:
        self.files = sorted(map(tuple, files))
        details = "".join(
            f"\n  {name!r} in the {feed} feed: {error}"
            for feed, name, error in self.files
        )
        super().__init__(f"Nothing was published, because of{details}")


def with_file_date(files: DataFrame) -> DataFrame:
    """Add ``report_date``, parsed solely from ``file_name``, or null if the name is not a valid date."""
    return files.withColumn("report_date", csv_text.parse_file_date(F.col("file_name")))


def _choose_layout(layouts: Sequence[Layout]) -> Column:
    """Return the first layout that matches a file's ``feed`` and ``width``, as a struct."""
    width = F.col("width")

    def match_layout(layout_no: int, layout: Layout) -> Column:
        matches_wider = F.lit(layout.may_be_wider) & (width > max(layout.widths))
        layout_struct = F.struct(
            F.lit(layout_no).alias("number"),
            F.lit(list(layout.positions)).alias("positions"),
            F.create_map(
                *map(F.lit, chain.from_iterable(layout.headers.items()))
            ).alias("headers"),
            F.lit(layout.repeats_match_all_cells).alias("repeats_match_all_cells"),
        )
        return F.when(
            (F.col("feed") == layout.feed)
            & (width.isin(*layout.widths) | matches_wider),
            layout_struct,
        )

    return F.coalesce(
        *[match_layout(*indexed_layout) for indexed_layout in enumerate(layouts)]
    )


def bind_layouts(files: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Resolve each file's layout from its ``header_line``.

    Adds ``width``; ``layout_no``; ``positions``, the index of each required column, or null if no layout matches;
    and ``other_positions``, the indexes of the additional cells compared when deduplicating lines.
    """
    header = F.col("header")
    width = F.col("width")
    layout = F.col("layout")
    found = F.col("found")
    columns_found = F.transform(
        layout["positions"], lambda i: layout["headers"][F.get(header, i)]
    )
    has_all_columns = F.size(
        F.array_intersect(found, F.lit(list(_KEPT_COLUMNS)))
    ) == len(_KEPT_COLUMNS)
    positions = [
        F.get(layout["positions"], F.array_position(found, name) - 1).alias(name)
        for name in _KEPT_COLUMNS
    ]
    other_positions = F.array_except(
        F.sequence(F.lit(0), width - 1), layout["positions"]
    )
    return (
        files.withColumn("header", csv_text.parse_header(F.col("header_line")))
        .withColumn("width", F.array_size(header))
        .withColumn("layout", _choose_layout(layouts))
        .withColumn("found", columns_found)
        .select(
            *files.columns,
            width,
            layout["number"].alias("layout_no"),
            F.when(has_all_columns, F.struct(*positions)).alias("positions"),
            F.when(layout["repeats_match_all_cells"], other_positions).alias(
                "other_positions"
            ),
        )
    )


def assign_file_status(files: DataFrame) -> DataFrame:
    """Add ``status`` to files with resolved dates and layouts. Only the latest per feed and day can be accepted."""
    name = F.col("file_name")
    newest_first = Window.partitionBy("feed", "report_date").orderBy(
        F.desc("delivered_at"), F.desc("file_id")
    )
    status = (
        F.when(name.contains("/") | ~name.endswith(".csv"), IGNORED)
        .when(F.isnull("report_date"), BAD_NAME)
        .when(F.row_number().over(newest_first) > 1, REPLACED)
        .when(F.isnull("positions"), BAD_LAYOUT)
        .otherwise(ACCEPTED)
    )
    return files.withColumn("status", status)


def build_manifest(files: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Classify each delivered file based on its name, its header and any later deliveries.

    ``status`` is the first match among ``ignored`` (in a subfolder, or not a ``.csv`` file), ``bad_name``,
    ``replaced``, ``bad_layout`` and ``accepted``.
    """
    return assign_file_status(bind_layouts(with_file_date(files), layouts))


def filter_accepted_files(manifest: DataFrame) -> DataFrame:
    """Return the manifest rows for files accepted for loading."""
    return manifest.filter(F.col("status") == ACCEPTED)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines of any layout into a common schema. Each line must already be joined to its manifest row.

    Adds ``cells``, the five required columns, and ``reason``: ``bad_quotes``, ``too_wide`` or ``bad_count``
    for a malformed line, and null for a valid one. Blank lines are dropped.
    """
    line, cells = F.col("line_text"), F.col("cells")
    raw_values = {
        name: csv_text.cell_at(cells, F.col("positions")[name])
        for name in _KEPT_COLUMNS
    }
    counts = {name: csv_text.parse_count(raw_values[name]) for name in MEASURES}
    reason = (
        F.when(cells.isNull(), "bad_quotes")
        .when(F.size(cells) > F.col("width"), "too_wide")
        .when(
            any_of(F.isnull(name) & raw_values[name].isNotNull() for name in MEASURES),
            "bad_count",
        )
    )
    return (
        lines.filter(F.trim(line) != "")
        .transform(compute_once, "cells", csv_text.split_cells(line))
        .withColumns(raw_values | counts)
        .withColumn("reason", reason)
    )


def deduplicate_lines(parsed_lines: DataFrame, *extra_keys: Column) -> DataFrame:
    """Deduplicate lines within each file, counting occurrences in ``copies``.

    Lines are compared by parsed value, so ``7`` equals ``7.0`` and quoting is ignored.
    """
    other_cells = F.transform(
        "other_positions", lambda i: F.ifnull(F.get("cells", i), F.lit(""))
    ).alias("other_cells")
    projected = parsed_lines.select(
        "file_id", "feed", "report_date", *_KEPT_COLUMNS, other_cells, *extra_keys
    )
    return dedupe_rows(projected, copies="copies").drop("other_cells")


def store_lines(lines: DataFrame, manifest: DataFrame, path: str) -> None:
    """Parse the scanned lines of accepted files and write them to two partitions of ``path`` in a single pass.

    ``outcome=loaded`` holds the typed rows and ``outcome=quarantined`` holds malformed lines with their reasons.
    """
    files = filter_accepted_files(manifest).withColumn(
        "header", csv_text.strip_bom(F.col("header_line"))
    )
    is_malformed = F.isnotnull("reason")
    # The scan cannot distinguish headers from data lines. Each header fails as bad_count and is subtracted below.
    header_count = (F.col("line_text") == F.col("header")).cast("int")
    deduplicated = deduplicate_lines(
        parse_lines(lines.join(files, ["feed", "entry"])),
        *[
            F.when(is_malformed, F.col(name)).alias(name)
            for name in ("reason", "file_name", "line_text")
        ],
        header_count.alias("first_lines"),
    )
    outcome = F.when(is_malformed, "quarantined").otherwise("loaded")
    classified = deduplicated.withColumns(
        {"copies": F.col("copies") - F.col("first_lines"), "outcome": outcome}
    )
    # Sorting enables data skipping when later reads filter by feed or date.
    clustered = (
        classified.filter("copies > 0")
        .drop("first_lines")
        .sortWithinPartitions("outcome", "feed", "report_date")
    )
    write_table(clustered, path, partition_by=["outcome"])


def _read_outcome(
    spark: SparkSession, paths: Sequence[str], outcome: str, schema: str
) -> DataFrame:
    existing_uris = [
        uri
        for path in paths
        if exists(uri := f"{to_uri(spark, path)}/outcome={outcome}")
    ]
    return (
        spark.read.schema(schema).parquet(*existing_uris)
        if existing_uris
        else create_small_df(spark, [], schema)
    )


def read_loaded(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the typed rows that :func:`store_lines` wrote to ``paths``."""
    return _read_outcome(spark, paths, "loaded", _ROW_SCHEMA)


def read_quarantined(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the quarantined lines that :func:`store_lines` wrote to ``paths``."""
    return _read_outcome(spark, paths, "quarantined", _QUARANTINE_SCHEMA)


def log_rejected_files(files: Iterable[Row]) -> None:
    """Log a warning for each rejected CSV file in the manifest rows, since it may leave a day without data."""
    for file in files:
        if file.status in REJECTIONS:
            _log.warning(
                "Rejected %r in the %s feed: %s", file.file_name, file.feed, file.status
            )


def fail_on_rejected_input(files: Iterable[Row], quarantined: DataFrame) -> None:
    """Raise :class:`BlockedLoadError` if any of the given files is rejected or any line is quarantined."""
    rejected_files = [
        (file.feed, file.file_name, file.status)
        for file in files
        if file.status in REJECTIONS
    ]
    malformed_files = (
        quarantined.select("feed", "file_name", F.lit(BAD_LINES)).distinct().collect()
    )
    if rejected_files or malformed_files:
        raise BlockedLoadError([*rejected_files, *malformed_files])


def scan_accepted(
    spark: SparkSession, deliveries: Sequence[Delivery], files: Iterable[Row]
) -> DataFrame:
    """Scan the lines of the deliveries marked as accepted in the given manifest rows."""
    file_ids = {file.file_id for file in files if file.status == ACCEPTED}
    return scan_snapshots(
        spark, [delivery for delivery in deliveries if delivery.file_id in file_ids]
    )


def ingest_folders(
    spark: SparkSession,
    folders: Mapping[str, str],
    output: str,
    layouts: Sequence[Layout] = LAYOUTS,
    strict: bool = False,
) -> DataFrame:
    """Ingest each feed's folder and return the deduplicated typed rows.

    Writes ``<output>/manifest``, which lists every file with its status, and ``<output>/lines``. If ``strict``,
    raises :class:`BlockedLoadError` after writing if any CSV file was rejected or any line was quarantined.
    """
    deliveries = list_deliveries(spark, folders)
    manifest = write_table(
        build_manifest(read_headers(spark, deliveries), layouts), f"{output}/manifest"
    )
    files = manifest.select("file_id", "feed", "file_name", "status").collect()
    log_rejected_files(files)
    store_lines(scan_accepted(spark, deliveries, files), manifest, f"{output}/lines")
    if strict:
        fail_on_rejected_input(files, read_quarantined(spark, f"{output}/lines"))
    return read_loaded(spark, f"{output}/lines")
