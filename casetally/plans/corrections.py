"""Apply corrections, which amend or withdraw a state's cumulative counts for one day.

Corrections are ordered by ``issued_at`` and then ``correction_id``. Their net effect is computed using only
aggregations, so batch and streaming inputs give the same result regardless of arrival order.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetally.functions.calendar import year_month
from casetally.functions.predicates import all_null, all_not_null
from casetally.names import MEASURES, STATE_KEY, STATE_DAY_KEY
from casetally.operators.cleaning import distinct_on_columns
from casetally.operators.combining import join_with_suffixes, update_cells, union_all
from casetally.operators.ordering import scan_in_order
from casetally.plans.summary import (
    SUMMARY_COLUMNS,
    SUMMARY_SCHEMA,
    to_cumulative_rows,
    restate,
)
from casetally.storage.stored_table import SERIES_PER_BUCKET, StoredTable
from casetally.storage.workspace import materialize

ISSUE_ORDER = ("issued_at", "correction_id")


def clean_corrections(corrections: DataFrame) -> DataFrame:
    """Deduplicate corrections, dropping free-text columns and rows with a null state-day key column."""
    columns = [*ISSUE_ORDER, *STATE_DAY_KEY, *MEASURES, "withdrawn"]
    return distinct_on_columns(corrections.filter(all_not_null(STATE_DAY_KEY)), columns)


def rejected_corrections(corrections: DataFrame) -> DataFrame:
    """Return corrections that cannot be applied, listing their null key columns in ``missing``."""
    missing_keys = F.concat_ws(
        ", ", *[F.when(F.isnull(key), key) for key in STATE_DAY_KEY]
    )
    return corrections.filter(~all_not_null(STATE_DAY_KEY)).withColumn(
        "missing", missing_keys
    )


def get_active_overrides(corrections: DataFrame) -> DataFrame:
    """Aggregate corrections into one override row per state-day.

    Each measure takes its latest non-null value after the last withdrawal, or null if there is none. ``withdrawn``
    and ``last_correction_id`` describe the latest correction; ``ever_withdrawn`` is true if any was a withdrawal.
    """
    sort_key = F.struct(*ISSUE_ORDER)
    last_correction = F.max(sort_key)
    last_withdrawal = F.max(F.when(F.col("withdrawn"), sort_key))

    def get_active_value(measure: str) -> Column:
        latest = F.max(
            F.when(F.isnotnull(measure), F.struct(sort_key.alias("place"), measure))
        )
        return F.when(
            last_withdrawal.isNull() | (latest["place"] > last_withdrawal),
            latest[measure],
        )

    return (
        clean_corrections(corrections)
        .groupBy(*STATE_DAY_KEY)
        .agg(
            *[get_active_value(measure).alias(measure) for measure in MEASURES],
            last_correction.eqNullSafe(last_withdrawal).alias("withdrawn"),
            last_correction["correction_id"].alias("last_correction_id"),
            F.count("*").alias("correction_count"),
            last_withdrawal.isNotNull().alias("ever_withdrawn"),
        )
    )


def apply_panel_corrections(panel: DataFrame, corrections: DataFrame) -> DataFrame:
    """Update panel cells with their latest corrected values and count the changes in ``cells_changed``.

    Rows are never inserted or deleted, so withdrawals are ignored.
    """
    updates = get_active_overrides(corrections.filter(~F.col("withdrawn"))).select(
        *STATE_DAY_KEY, *MEASURES
    )
    return update_cells(panel, updates, STATE_DAY_KEY, changed="cells_changed")


def build_version_history(corrections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per correction, effective from ``valid_from`` until ``valid_to``."""

    def get_measure_update(measure: str) -> Column:
        """Return the new value in a struct, or null if the measure is not set. A withdrawal wraps a null value."""
        withdrawn = F.col("withdrawn")
        value = F.when(~withdrawn, F.col(measure)).alias("value")
        return F.when(withdrawn | F.isnotnull(measure), F.struct(value))

    versions = scan_in_order(
        clean_corrections(corrections),
        ISSUE_ORDER,
        STATE_DAY_KEY,
        total_before={"earlier_versions": F.lit(1)},
        last_before={
            f"{measure}_before": get_measure_update(measure) for measure in MEASURES
        },
        next_after={"valid_to": F.col("issued_at")},
    )
    return versions.select(
        "correction_id",
        *STATE_DAY_KEY,
        (F.col("earlier_versions") + 1).cast("int").alias("version_no"),
        F.col("issued_at").alias("valid_from"),
        "valid_to",
        "withdrawn",
        *[
            F.coalesce(get_measure_update(measure), f"{measure}_before")["value"].alias(
                measure
            )
            for measure in MEASURES
        ],
    )


def corrected_summary_table(
    spark: SparkSession, path: str, states_per_bucket: int = SERIES_PER_BUCKET
) -> StoredTable:
    """Return the correctable summary table. A correction rewrites one or two months of its state's bucket."""
    schema = f"{SUMMARY_SCHEMA}, corrected boolean"
    return StoredTable(
        spark, path, schema, year_month("report_date"), STATE_KEY, states_per_bucket
    )


def _read_rows_near_corrections(table: StoredTable, overrides: DataFrame) -> DataFrame:
    """Read the stored rows for corrected days plus the previous and next rows, regardless of date gaps.

    Rows flagged ``follows_correction`` need their increments recomputed. Preceding rows only provide the baseline
    counts to subtract.
    """
    series_keys = overrides.select(*STATE_KEY).distinct()
    # A sort-merge join would buffer the rows in a second sort. A task never has more series keys than marker rows.
    join_hint = (
        "broadcast" if series_keys.count() <= SERIES_PER_BUCKET else "shuffle_hash"
    )
    markers = overrides.select(*STATE_DAY_KEY, F.lit(True).alias("is_mark"))
    stored = table.read_buckets_of(series_keys).withColumn("is_mark", F.lit(False))
    window = Window.partitionBy(*STATE_KEY).orderBy("report_date", "is_mark")
    # A marker sorts after its day's stored row, if any, so the previous reported day is one or two rows before it.
    precedes_marker = F.lead("is_mark", 1, False).over(window) | F.lead(
        "is_mark", 2, False
    ).over(window)
    return (
        union_all(stored, markers)
        .join(series_keys.hint(join_hint), list(STATE_KEY))
        .withColumns(
            {
                "leads_up": precedes_marker,
                "follows_correction": F.lag("is_mark", 1, False).over(window),
            }
        )
        .filter("NOT is_mark AND (leads_up OR follows_correction)")
        .drop("is_mark", "leads_up")
    )


def merge_into_summary(table: StoredTable, corrections: DataFrame) -> None:
    """Atomically merge corrections into a stored summary as updates, inserts and deletes.

    Only rows on or adjacent to corrected days are recomputed, and only changed rows are merged.
    """
    overrides = materialize(get_active_overrides(corrections))
    stored = to_cumulative_rows(_read_rows_near_corrections(table, overrides))
    has_correction = F.isnotnull("last_correction_id")

    def resolve_measure(measure: str) -> Column:
        retained_value = F.when(~F.col("ever_withdrawn"), F.col(measure))
        corrected_value = F.coalesce(f"{measure}_override", retained_value, F.lit(0))
        return F.when(~has_correction, F.col(measure)).when(
            ~F.col("withdrawn"), corrected_value
        )

    amended = join_with_suffixes(
        stored, overrides, STATE_DAY_KEY, right_suffix="_override", how="full"
    ).withColumns(
        {
            **{measure: resolve_measure(measure) for measure in MEASURES},
            "corrected": has_correction | F.col("corrected"),
        }
    )
    is_restated = F.col("follows_correction") & F.isnotnull("change")
    changes = (
        restate(amended)
        .filter(has_correction | is_restated)
        .select(*SUMMARY_COLUMNS, "corrected")
    )
    table.merge(changes, STATE_DAY_KEY, delete=all_null(MEASURES))
