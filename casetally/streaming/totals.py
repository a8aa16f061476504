"""Streaming jobs that maintain the global feed's metrics. Each stores its table and checkpoint under ``output``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetally.functions.calendar import year_month
from casetally.functions.predicates import all_not_null
from casetally.names import MEASURES, PLACE_KEY, PLACE_DAY_KEY, STATE_KEY, STATE_DAY_KEY
from casetally.operators.cleaning import fill_null_measures
from casetally.operators.combining import union_all
from casetally.operators.restating import select_rows_around_changes
from casetally.operators.series import series_window
from casetally.plans.levels import greatest_counts, filter_place_reports
from casetally.storage.stored_table import SERIES_PER_BUCKET, StoredTable
from casetally.streaming.counting import create_dedup_aggregation_job, row_digest
from casetally.streaming.job import StreamJob, each_batch, create_upsert_job


def keep_state_day_totals(reports: DataFrame, output: str) -> StreamJob:
    """Aggregate reports by state and day. Duplicate rows are counted once, no matter how late they arrive."""

    def aggregate_totals(df: DataFrame, *extra_aggs: Column) -> DataFrame:
        totals_df = df.groupBy(*STATE_DAY_KEY).agg(
            F.count("*").alias("report_count"),
            *[F.sum(measure).alias(measure) for measure in MEASURES],
            F.max("received_at").alias("last_received_at"),
            *extra_aggs,
        )
        return fill_null_measures(totals_df, MEASURES)

    valid_df = reports.filter(all_not_null(STATE_KEY))
    return create_dedup_aggregation_job(
        valid_df,
        row_digest(valid_df),
        STATE_DAY_KEY,
        [*MEASURES, "received_at"],
        aggregate_totals,
        output,
    )


def keep_latest_counts(reports: DataFrame, output: str) -> StreamJob:
    """Upsert the latest report for each place. A late-arriving older report never overwrites a newer one."""
    fields = ["report_date", "received_at", *MEASURES]
    latest_report = F.max(F.struct(*fields))
    latest_df = (
        filter_place_reports(reports)
        .groupBy("place_id")
        .agg(
            *[latest_report[field].alias(field) for field in fields],
            F.min("report_date").alias("first_date"),
        )
    )
    # Nearly every place reports in every batch, so partitioning this table would not reduce rewrites.
    return create_upsert_job(latest_df, PLACE_KEY, None, output)


def restate_increments(stored_df: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the rows to insert or update in the place increments table, given new reports.

    A report that falls between two existing dates, or increases an existing count, also changes the next date's row.
    Only the stored rows adjacent to the new reports are shuffled.
    """
    report_date = F.col("report_date")
    cumulative_count = F.col("confirmed_cumulative")
    incoming_df = greatest_counts(reports).withColumnRenamed(
        "confirmed", "confirmed_cumulative"
    )
    row_values = F.struct("previous_date", "confirmed", cumulative_count)
    adjacent_df = select_rows_around_changes(
        stored_df, filter_place_reports(reports), PLACE_KEY
    )
    # Deduplicate by keeping the last row per date: the higher count, or the stored row on a tie.
    dedup_window = Window.partitionBy(*PLACE_KEY).orderBy(
        report_date, cumulative_count, F.isnotnull("stored")
    )
    place_window = series_window(PLACE_KEY)
    return (
        union_all(
            adjacent_df.select(
                *PLACE_DAY_KEY,
                cumulative_count,
                "is_baseline",
                row_values.alias("stored"),
            ),
            incoming_df,
        )
        .withColumn(
            "beaten", F.lead(report_date).over(dedup_window).eqNullSafe(report_date)
        )
        .filter("NOT beaten")
        .withColumn("previous_date", F.lag(report_date).over(place_window))
        .withColumn(
            "confirmed",
            cumulative_count - F.lag(cumulative_count, default=0).over(place_window),
        )
        .filter(
            ~F.col("is_baseline").eqNullSafe(True)
            & ~row_values.eqNullSafe(F.col("stored"))
        )
        .select(*stored_df.columns)
    )


def keep_place_increments(
    reports: DataFrame, output: str, places_per_bucket: int = SERIES_PER_BUCKET
) -> StreamJob:
    """Convert each place's cumulative counts to increments, restating existing rows when a report arrives late.

    The job needs no state other than the output table.
    """
    schema = "place_id bigint, report_date date, previous_date date, confirmed bigint, confirmed_cumulative bigint"
    month = year_month("report_date")
    table = StoredTable(
        reports.sparkSession,
        f"{output}/table",
        schema,
        month,
        PLACE_KEY,
        places_per_bucket,
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        table.merge(
            restate_increments(table.read_buckets_of(batch_df), batch_df), PLACE_DAY_KEY
        )

    return StreamJob(
        table,
        (
            each_batch(
                filter_place_reports(reports).select(*PLACE_DAY_KEY, "confirmed"),
                upsert_batch,
                output,
            ),
        ),
    )
