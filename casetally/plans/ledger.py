"""Load deliveries in incremental batches with exactly-once tracking."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.functions.predicates import is_in_large_list
from casetally.operators.combining import union_all
from casetally.plans import ingest
from casetally.session import create_small_df
from casetally.sources.snapshots import (
    Delivery,
    list_deliveries,
    read_headers,
    scan_snapshots,
)
from casetally.storage.files import to_uri
from casetally.storage.journal import Journal
from casetally.storage.sinks import write_table


@dataclass(frozen=True)
class LoadBatch:
    """The current data in both feeds for the days affected by a load.

    Attributes:
        days: The report dates for which a new file was delivered.
        sources: The currently accepted ``file_id``, if any, for each ``feed`` and affected ``report_date``.
        rows: The typed rows of those files, from this load or earlier ones.
    """

    days: list[date]
    sources: DataFrame
    rows: DataFrame


class LoadLedger:
    """Track loaded deliveries and store their typed rows and quarantined lines under ``path``.

    Each load writes ``manifest/load=<n>``, with the status of every file so far, and ``lines/load=<n>``. A load
    is committed once the ``finished`` journal lists its deliveries. If ``strict``, a load with any rejected file
    or quarantined line fails.
    """

    def __init__(self, spark: SparkSession, path: str, strict: bool = False) -> None:
        self._spark = spark
        self._strict = strict
        self._uri = to_uri(spark, path)
        self._finished = Journal(f"{self._uri}/finished")

    def pending(self, folders: Mapping[str, str]) -> list[Delivery]:
        """Return the deliveries in the feed folders that no committed load has processed."""
        processed_ids = {file_id for file_ids in self._finished for file_id in file_ids}
        return [
            delivery
            for delivery in list_deliveries(self._spark, folders)
            if delivery.file_id not in processed_ids
        ]

    def manifest(self) -> DataFrame:
        """Return every processed file with its current status. Requires at least one committed load."""
        return self._spark.read.parquet(
            self._folder("manifest", len(self._finished) - 1)
        )

    def quarantined(self) -> DataFrame:
        """Return the quarantined lines from all committed loads."""
        folders = [
            self._folder("lines", load_no) for load_no in range(len(self._finished))
        ]
        return ingest.read_quarantined(self._spark, *folders)

    @contextmanager
    def loading(
        self,
        deliveries: Sequence[Delivery],
        line_reader: Callable[[list[Delivery]], DataFrame] | None = None,
    ) -> Iterator[LoadBatch]:
        """Parse new deliveries and commit the load only if the ``with`` block succeeds.

        After a failure the deliveries remain pending, so the block must be idempotent. Pass ``line_reader`` to
        override how the lines of accepted deliveries are read.
        """
        load_no = len(self._finished)
        manifest = self._extend_manifest(load_no, deliveries)
        files = manifest.select(
            "file_id", "feed", "file_name", "report_date", "status", "loaded_in"
        ).collect()
        new_files = [file for file in files if file.loaded_in == load_no]
        ingest.log_rejected_files(new_files)
        days = {file.report_date for file in new_files} - {None}
        current_files = {
            file.file_id: file
            for file in files
            if file.report_date in days and file.status == ingest.ACCEPTED
        }

        accepted = [
            delivery for delivery in deliveries if delivery.file_id in current_files
        ]
        lines = (
            line_reader(accepted)
            if line_reader
            else scan_snapshots(self._spark, accepted)
        )
        ingest.store_lines(
            lines,
            manifest.filter(F.col("loaded_in") == load_no),
            self._folder("lines", load_no),
        )
        if self._strict:
            ingest.fail_on_rejected_input(
                new_files,
                ingest.read_quarantined(self._spark, self._folder("lines", load_no)),
            )

        folders = {
            self._folder("lines", file.loaded_in) for file in current_files.values()
        }
        sources = [
            (file.feed, file.report_date, file.file_id)
            for file in current_files.values()
        ]
        yield LoadBatch(
            days=sorted(days),
            sources=create_small_df(
                self._spark, sources, "feed string, report_date date, file_id bigint"
            ),
            rows=ingest.read_loaded(self._spark, *folders).filter(
                is_in_large_list("file_id", current_files)
            ),
        )
        self._finished.add(load_no, [delivery.file_id for delivery in deliveries])

    def _extend_manifest(
        self, load_no: int, deliveries: Sequence[Delivery]
    ) -> DataFrame:
        """Write this load's manifest, recomputing all statuses because new files may supersede earlier ones."""
        files = ingest.bind_layouts(
            ingest.with_file_date(read_headers(self._spark, deliveries))
        )
        files = files.withColumn("loaded_in", F.lit(load_no))
        if load_no > 0:
            previous_files = self._spark.read.schema(files.schema).parquet(
                self._folder("manifest", load_no - 1)
            )
            files = union_all(files, previous_files)
        return write_table(
            ingest.assign_file_status(files), self._folder("manifest", load_no)
        )

    def _folder(self, table: str, load_no: int) -> str:
        return f"{self._uri}/{table}/load={load_no}"
