"""Streaming jobs that monitor the feeds. Each stores its table and checkpoint under ``output``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.calendar import arrival_delay_days, utc_date
from casetally.names import GLOBAL_FEED, STATE_KEY, US_FEED
from casetally.operators.combining import union_all
from casetally.plans.panel import US_DEDUP_KEY, with_feed_column
from casetally.rules import PANEL_RULES, PanelRules
from casetally.storage.stored_table import StoredTable
from casetally.streaming.counting import create_dedup_aggregation_job, row_digest
from casetally.streaming.job import StreamJob, each_batch

THRESHOLDS_PCT = (1, 2, 5, 10)

_ARRIVALS_SCHEMA = """
    country string, window_start date, row_count bigint, late_count bigint, missing_count bigint, max_delay int
"""
_ALERTS_SCHEMA = """
    country string, state string, threshold_pct int, alerted_at timestamp, report_date date, confirmed bigint
"""


def watch_arrivals(
    reports: DataFrame, output: str, max_timely_delay: int = 1
) -> StreamJob:
    """Count total rows, late rows and null case counts per country over 7-day sliding windows of arrival time.

    A window starts at every UTC midnight. A row's delay is the number of days from its report date to its arrival.
    The stream pre-aggregates by day so each row is processed once; only the daily totals are expanded into windows.
    """
    count_exprs = {
        "row_count": F.count("*"),
        "late_count": F.count_if(arrival_delay_days() > max_timely_delay),
        "missing_count": F.count_if(F.isnull("confirmed")),
    }
    daily_df = (
        reports.filter(F.isnotnull("country"))
        .groupBy("country", utc_date("received_at").alias("received_on"))
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.max(arrival_delay_days()).alias("max_delay"),
        )
    )
    table = StoredTable(reports.sparkSession, f"{output}/table", _ARRIVALS_SCHEMA)

    def process_batch(all_days_df: DataFrame) -> None:
        window_starts = F.explode(
            F.sequence(F.date_sub("received_on", 6), "received_on")
        )
        windows = all_days_df.withColumn("window_start", window_starts).groupBy(
            "country", "window_start"
        )
        table.replace(
            windows.agg(
                *[F.sum(name).alias(name) for name in count_exprs],
                F.max("max_delay").alias("max_delay"),
            )
        )

    return StreamJob(
        table, (each_batch(daily_df, process_batch, output, mode="complete"),)
    )


def watch_mismatches(
    global_reports: DataFrame,
    us_reports: DataFrame,
    output: str,
    tolerance_pct: int = 1,
    rules: PanelRules = PANEL_RULES,
) -> StreamJob:
    """Track the US state-days on which the feeds' case counts differ by more than ``tolerance_pct`` percent.

    The feeds are unioned and aggregated instead of joined, so either can lag the other by any amount. Mismatches
    resolved by later rows are deleted from the table.
    """
    group_keys = ["state", "report_date"]

    def sum_confirmed(feed: str) -> Column:
        return F.sum(F.when(F.col("feed") == feed, F.zeroifnull("confirmed"))).alias(
            f"{feed}_confirmed"
        )

    def select_state_reports(reports: DataFrame, feed: str) -> DataFrame:
        states_df = reports.filter(
            (F.col("country") == rules.handover_country) & F.isnotnull("state")
        )
        return with_feed_column(states_df, feed)

    def aggregate_feed_totals(df: DataFrame, *extra_aggs: Column) -> DataFrame:
        return (
            df.groupBy(*group_keys)
            .agg(sum_confirmed(GLOBAL_FEED), sum_confirmed(US_FEED), *extra_aggs)
            .dropna()
        )

    global_df = select_state_reports(global_reports, GLOBAL_FEED)
    us_df = select_state_reports(us_reports.select(*US_DEDUP_KEY), US_FEED)
    digest = F.when(F.col("feed") == GLOBAL_FEED, row_digest(global_df)).otherwise(
        row_digest(us_df)
    )
    combined_df = union_all(global_df, us_df)
    us_cases = F.col("us_confirmed")
    is_mismatch = 100 * F.abs(
        F.col("global_confirmed") - us_cases
    ) > tolerance_pct * F.abs(us_cases)
    return create_dedup_aggregation_job(
        combined_df,
        digest,
        group_keys,
        ["feed", "confirmed"],
        aggregate_feed_totals,
        output,
        delete=~is_mismatch,
    )


def find_first_threshold_crossings(
    reports: DataFrame, demographics: DataFrame, thresholds_pct: tuple[int, ...]
) -> DataFrame:
    """Return, per state and threshold, the first report received whose cases reach that share of the population."""
    population = F.col("population")
    earliest_report = F.min(
        F.struct(F.col("received_at").alias("alerted_at"), "report_date", "confirmed")
    )
    return (
        reports.join(demographics.filter(population > 0), list(STATE_KEY))
        .withColumn("threshold_pct", F.explode(F.lit(list(thresholds_pct))))
        .filter(F.col("confirmed") * 100 >= F.col("threshold_pct") * population)
        .groupBy(*STATE_KEY, "threshold_pct")
        .agg(earliest_report.alias("first"))
        .select(*STATE_KEY, "threshold_pct", "first.*")
    )


def watch_thresholds(
    reports: DataFrame,
    output: str,
    demographics: DataFrame,
    thresholds_pct: tuple[int, ...] = THRESHOLDS_PCT,
) -> StreamJob:
    """Append one alert when a state's cases first reach each threshold, given as a percentage of its population.

    An existing alert is never raised again, even if cases drop and recross the threshold or the job restarts.
    """
    table = StoredTable(reports.sparkSession, f"{output}/table", _ALERTS_SCHEMA)

    def process_batch(batch_df: DataFrame) -> None:
        crossings_df = find_first_threshold_crossings(
            batch_df, demographics, thresholds_pct
        )
        table.append(
            crossings_df.join(table.read(), [*STATE_KEY, "threshold_pct"], "left_anti")
        )

    projected_df = reports.select(*STATE_KEY, "received_at", "report_date", "confirmed")
    return StreamJob(table, (each_batch(projected_df, process_batch, output),))
