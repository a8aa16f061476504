"""List and read daily CSV snapshots, stored in one folder per feed.

A snapshot is a file named after its date, such as ``03-22-2020.csv``. Subfolders are never read, regardless of name.
In folders that retain every delivery rather than the latest per day, names are prefixed with the delivery timestamp
in microseconds and a sequence number: ``1584921600000000_61_03-22-2020.csv``.
"""

import codecs
import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from datetime import date, timedelta
from typing import NamedTuple

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.operators.combining import union_all
from casetally.session import default_settings, get_file_listing_config, create_small_df
from casetally.storage.files import first_line, list_folder, read_bytes, to_uri

LINE_SCHEMA = "line_text string"
# Hidden sidecar file that stores an entry's original name when that name is unsafe to use on a file system.
NAME_FILE_TEMPLATE = ".%s.name"

_STAMPED_NAME_PATTERN = re.compile(
    r"(?P<micros>-?[0-9]{15,18})_(?P<id>-?[0-9]{1,19})_(?P<name>[^/]+)"
)


class Delivery(NamedTuple):
    """Metadata for one entry in a feed's folder.

    Attributes:
        file_id: Unique ID of the delivery. A redelivery under the same name has a different ID.
        feed: The feed it belongs to.
        entry: Its name in the feed's folder.
        file_name: The original name it was delivered under. Subfolder names end in a slash.
        delivered_micros: Delivery time in microseconds since the Unix epoch.
        uri: Its full URI.
        has_lines: Whether it is a non-empty file.
    """

    file_id: int
    feed: str
    entry: str
    file_name: str
    delivered_micros: int
    uri: str
    has_lines: bool

    @property
    def delivered_on(self) -> date:
        """The delivery date in UTC."""
        return date(1970, 1, 1) + timedelta(microseconds=self.delivered_micros)


def format_stamped_name(
    file_name: Column, delivered_at: Column, file_id: Column
) -> Column:
    """Build the timestamped file name used in folders that retain every delivery."""
    return F.format_string(
        "%016d_%d_%s", F.unix_micros(delivered_at), file_id, file_name
    )


def _get_delivery_metadata(
    feed: str, name: str, file_info: fs.FileInfo
) -> tuple[int, str, int]:
    """Parse a delivery's ID, name and time from its timestamped name, falling back to file system metadata."""
    if match := _STAMPED_NAME_PATTERN.fullmatch(name):
        return int(match["id"]), match["name"], int(match["micros"])
    micros = (file_info.mtime_ns or 0) // 1000
    digest = hashlib.blake2b(
        f"{feed}/{name}/{micros}/{file_info.size}".encode(), digest_size=7
    ).digest()
    return int.from_bytes(digest, "big"), name, micros


def _iter_deliveries(feed: str, folder: str) -> Iterator[Delivery]:
    entries = {entry.base_name: entry for entry in list_folder(folder)}
    for name, entry in entries.items():
        if name.startswith((".", "_")):
            continue
        file_id, file_name, micros = _get_delivery_metadata(
            feed, name if entry.is_file else f"{name}/", entry
        )
        if NAME_FILE_TEMPLATE % name in entries:
            file_name = read_bytes(f"{folder}/{NAME_FILE_TEMPLATE % name}").decode(
                errors="replace"
            )
        has_lines = entry.is_file and entry.size > len(codecs.BOM_UTF8)
        yield Delivery(
            file_id, feed, name, file_name, micros, f"{folder}/{name}", has_lines
        )


def list_deliveries(spark: SparkSession, folders: Mapping[str, str]) -> list[Delivery]:
    """List each feed's folder non-recursively. Expect about one entry per feed per day, regardless of data volume.

    A file without a timestamped name uses its modification time as the delivery time and gets a ``file_id``
    that changes when it is overwritten. Hidden files are skipped, matching Spark's behavior.
    """
    return [
        delivery
        for feed, folder in folders.items()
        for delivery in _iter_deliveries(feed, to_uri(spark, folder))
    ]


def read_headers(spark: SparkSession, deliveries: Sequence[Delivery]) -> DataFrame:
    """Return the deliveries as a DataFrame with their ``header_line``. Tasks read only the start of each file."""

    @F.pandas_udf("string")
    def read_header_line(uris: pd.Series) -> pd.Series:
        return uris.map(first_line, na_action="ignore")

    schema = """
        file_id bigint, feed string, entry string, file_name string,
        delivered_micros bigint, uri string, has_lines boolean
    """
    return create_small_df(spark, deliveries, schema).select(
        "file_id",
        "feed",
        "entry",
        "file_name",
        read_header_line(F.when(F.col("has_lines"), F.col("uri"))).alias("header_line"),
        F.timestamp_micros("delivered_micros").alias("delivered_at"),
    )


def with_source_columns(lines: DataFrame, feed: str) -> DataFrame:
    """Add the ``feed`` and source file name (``entry``) to text lines read from a feed's folder."""
    return lines.select(
        F.lit(feed).alias("feed"),
        F.col("_metadata.file_name").alias("entry"),
        "line_text",
    )


def scan_snapshots(spark: SparkSession, deliveries: Sequence[Delivery]) -> DataFrame:
    """Read all lines of the deliveries, including headers, with one scan per feed. Large files are read in splits."""
    uris_by_feed = defaultdict(list)
    for delivery in deliveries:
        uris_by_feed[delivery.feed].append(delivery.uri)
    with default_settings(spark, get_file_listing_config(spark)):
        scans = [
            with_source_columns(spark.read.schema(LINE_SCHEMA).text(paths), feed)
            for feed, paths in uris_by_feed.items()
        ]
    return (
        union_all(*scans)
        if scans
        else create_small_df(spark, [], f"feed string, entry string, {LINE_SCHEMA}")
    )
