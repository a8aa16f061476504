"""Incrementally update a stored daily summary from new, late-arriving or redelivered snapshot files."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.functions.calendar import year_month
from casetally.functions.predicates import is_in_large_list
from casetally.names import MEASURES, STATE_KEY, STATE_DAY_KEY
from casetally.operators.combining import union_all
from casetally.operators.restating import select_rows_around_changes
from casetally.plans.ledger import LoadLedger
from casetally.plans.panel import build_panel_from_snapshots
from casetally.plans.summary import (
    FIGURES,
    SUMMARY_SCHEMA,
    prefer_us_feed,
    to_cumulative_rows,
    restate,
)
from casetally.rules import PANEL_RULES, PanelRules
from casetally.storage.stored_table import SERIES_PER_BUCKET, StoredTable
from casetally.storage.workspace import materialize


def compute_summary_changes(
    table: StoredTable, panel: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compute the changes to a stored summary when ``panel`` replaces all data for ``days``.

    Each row has the new values and a ``change`` of ``insert``, ``update`` or ``delete``. A changed day also
    affects the increments of the next row in its series. Only historical rows adjacent to days with changed counts
    are shuffled, so redelivering a file with one amended state recomputes only that state.
    """
    existing = to_cumulative_rows(
        table.read().filter(is_in_large_list("report_date", days))
    )
    counts = F.struct(*MEASURES)
    # Deleted days have null measures.
    changed_rows = materialize(
        prefer_us_feed(panel)
        .join(
            existing.select(*STATE_DAY_KEY, counts.alias("before")),
            list(STATE_DAY_KEY),
            "full",
        )
        .filter(~counts.eqNullSafe(F.col("before")))
        .select(*STATE_DAY_KEY, *MEASURES, F.lit(True).alias("is_new"))
    )
    context_rows = to_cumulative_rows(
        select_rows_around_changes(
            table.read_buckets_of(changed_rows), changed_rows, STATE_KEY
        )
    )
    latest_measures = [
        F.max_by(name, F.isnotnull("is_new")).alias(name) for name in MEASURES
    ]
    amended = (
        union_all(context_rows, changed_rows)
        .repartition(*STATE_KEY)
        .groupBy(*STATE_DAY_KEY)
        .agg(
            *latest_measures,
            *[
                F.first(name, ignorenulls=True).alias(name)
                for name in ("stored", "is_baseline")
            ],
        )
    )
    return (
        restate(amended)
        .filter("change IS NOT NULL AND is_baseline IS NOT TRUE")
        .drop("is_baseline")
    )


class IncrementalSummary:
    """A daily summary stored under ``path`` that always matches a full rebuild from the files loaded so far.

    ``ledger`` tracks rejected files and quarantined lines. If ``strict``, a load with any rejected file or
    quarantined line fails, and its files stay pending.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: PanelRules = PANEL_RULES,
        strict: bool = False,
        states_per_bucket: int = SERIES_PER_BUCKET,
    ) -> None:
        self._rules = rules
        self.ledger = LoadLedger(spark, path, strict)
        month = year_month("report_date")
        self._table = StoredTable(
            spark,
            f"{path}/summary",
            SUMMARY_SCHEMA,
            month,
            STATE_KEY,
            states_per_bucket,
        )

    def load(
        self,
        folders: Mapping[str, str],
        batch_start: date,
        delivered_before: date = date.max,
    ) -> int:
        """Merge new files from the feed folders into the summary, logging the changes under ``batch_start``.

        Files delivered on or after the UTC date ``delivered_before`` are deferred to a later load. Changes are
        detected by comparison with the stored rows, so retrying an interrupted load logs no duplicates.
        Returns the number of new files, including rejected ones.
        """
        pending = self.ledger.pending(folders)
        deliveries = [
            delivery for delivery in pending if delivery.delivered_on < delivered_before
        ]
        if not deliveries:
            return 0
        with self.ledger.loading(deliveries) as batch:
            if batch.days:
                changes = compute_summary_changes(
                    self._table,
                    build_panel_from_snapshots(batch.rows, self._rules),
                    batch.days,
                )
                batch_changes = changes.withColumn("batch_start", F.lit(batch_start))
                self._table.merge(
                    batch_changes, STATE_DAY_KEY, delete=F.col("change") == "delete"
                )
        return len(deliveries)

    def read(self) -> DataFrame:
        """Return the current summary."""
        return self._table.read()

    def change_log(self) -> DataFrame:
        """Return every insert, update and delete so far, with the values after each change."""
        log = self._table.change_log(
            f"{SUMMARY_SCHEMA}, batch_start date, change string"
        )
        return log.select("batch_start", *STATE_DAY_KEY, "change", *FIGURES)
