"""Restore feed folders from the ``snapshot_files`` and ``snapshot_lines`` archive tables.

Each delivery is restored as a single file, written by one task that streams its lines in sorted order.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetally.functions.csv_text import parse_file_date
from casetally.names import GLOBAL_FEED, US_FEED
from casetally.operators.combining import union_all
from casetally.sources.snapshots import NAME_FILE_TEMPLATE, format_stamped_name
from casetally.storage.files import publish, to_uri, touch

# Safe names are dot-free folders followed by a file with an extension, which prevents path traversal and collisions.
# Any other delivery is stored under a placeholder name, with its original name in a hidden sidecar file for readers.
_SAFE_NAME_PATTERN = (
    r"^([A-Za-z0-9][\w -]{0,99}/){0,9}[A-Za-z0-9][\w .()-]{0,99}\.\w{1,9}\z"
)


def restore_folders(files: DataFrame, lines: DataFrame, path: str) -> dict[str, str]:
    """Restore each feed's folder to its latest state, where a redelivery overwrites that day's file.

    Returns the folder URI for each feed.
    """
    file_name = F.col("file_name")
    dedup_key = F.coalesce(
        F.concat(F.lit("day "), parse_file_date(file_name)),
        F.concat(F.lit("name "), file_name),
    )
    recency_window = Window.partitionBy("feed", dedup_key).orderBy(
        F.desc("delivered_at"), F.desc("file_id")
    )
    latest_files = files.withColumn("age", F.row_number().over(recency_window)).filter(
        F.col("age") == 1
    )
    return _restore_files(
        latest_files.withColumn("entry", _safe_file_name()), lines, path
    )


def restore_deliveries(files: DataFrame, lines: DataFrame, path: str) -> dict[str, str]:
    """Write every delivery in ``files`` to its feed's folder under a timestamped name and return the folder URIs."""
    entry = format_stamped_name(
        _safe_file_name(), F.col("delivered_at"), F.col("file_id")
    )
    return _restore_files(files.withColumn("entry", entry), lines, path)


def _safe_file_name() -> Column:
    file_name = F.col("file_name")
    return F.when(file_name.rlike(_SAFE_NAME_PATTERN), file_name).otherwise(
        F.format_string("renamed~%d", "file_id")
    )


def _restore_files(files: DataFrame, lines: DataFrame, path: str) -> dict[str, str]:
    root = to_uri(files.sparkSession, path)
    folders = {feed: f"{root}/{feed}" for feed in (GLOBAL_FEED, US_FEED)}
    files = files.filter(F.col("feed").isin(*folders))

    def build_target_path(entry: Column) -> Column:
        return F.concat_ws("/", "feed", entry).alias("target")

    def append_newline(column: str) -> Column:
        return F.coalesce(F.concat(column, F.lit("\n")), F.lit("")).alias("text")

    sidecars = files.filter(~F.col("file_name").rlike(_SAFE_NAME_PATTERN)).select(
        build_target_path(F.format_string(NAME_FILE_TEMPLATE, "entry")),
        F.col("file_name").alias("text"),
    )
    headers = files.select(
        build_target_path(F.col("entry")), append_newline("header_line")
    )
    # There is about one file per feed per day, so this table is small enough for Spark to auto-broadcast.
    targets = files.filter(F.isnotnull("header_line")).select(
        "file_id", build_target_path(F.col("entry"))
    )
    data_lines = lines.join(targets, "file_id").select(
        "target", append_newline("line_text"), "line_id"
    )
    sorted_lines = (
        union_all(sidecars, headers, data_lines)
        .repartition("target")
        .sortWithinPartitions("target", "line_id")
    )
    written_files = sorted_lines.drop("line_id").mapInArrow(
        lambda batches: _write_files(root, batches), "target string"
    )
    written_files.write.save(format="noop", mode="append")
    for folder in folders.values():
        touch(f"{folder}/_SUCCESS")
    return folders


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream text rows, sorted by target path, to their files. Idempotent across task retries."""

    def iter_chunks() -> Iterator[tuple[str, pa.Buffer]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["target"])
            lines_by_target = pa.ListArray.from_arrays(
                [0, *runs.run_ends.to_pylist()], batch["text"].cast(pa.string())
            )
            yield from zip(
                runs.values.to_pylist(),
                (text.as_buffer() for text in pc.binary_join(lines_by_target, "")),
            )

    for target, chunks in groupby(iter_chunks(), key=itemgetter(0)):
        with publish(f"{root}/{target}") as file:
            for _, chunk in chunks:
                file.write(chunk)
        yield pa.record_batch({"target": [target]})
