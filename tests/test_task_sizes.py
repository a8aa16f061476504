"""Test that task count scales with input size while task size stays bounded. All reports are synthetic."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from casetally.indicators import comparisons, trends
from casetally.models import curve_fits, forecast
from casetally.operators import evaluation, statistics
from casetally.plans import levels
from casetally.quality import feeds, series
from casetally.storage.stored_table import StoredTable
from casetally.storage.workspace import materialize
from casetally.streaming import counting, monitors, totals
from casetally.streaming.job import read_table_stream
from tests.support import make_arrow_table, day, rows, table

PLACES, DAYS, ROWS_PER_TASK = 120, 10, 100


def make_report_history(days=range(DAYS)):
    return [
        {
            "country": "US",
            "state": f"State {place_id}",
            "place_id": place_id,
            "report_date": day(offset),
            "confirmed": 7,
        }
        for place_id in range(PLACES)
        for offset in days
    ]


def max_keys_per_task(df, key):
    grouped_by_task = df.withColumn("task", F.spark_partition_id()).groupBy("task")
    return (
        grouped_by_task.agg(F.count_distinct(key).alias("keys"))
        .agg(F.max("keys"))
        .first()[0]
    )


def assert_partitioned_by_state(plan):
    assert re.search(
        rf"hashpartitioning\(country#\d+, state#\d+, {PLACES * DAYS // ROWS_PER_TASK}\)",
        plan,
    )


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(evaluation, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def reports(spark):
    return table(spark, "global_reports", make_report_history())


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes a Parquet file to a table's input directory and reads the directory as a stream."""

    def write_and_read(table_name, file_stem, records):
        (tmp_path / table_name).mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, records),
            tmp_path / table_name / f"{file_stem}.parquet",
        )
        return read_table_stream(spark, str(tmp_path / table_name), table_name)

    return write_and_read


def test_find_stale_runs_bounds_places_per_task(reports):
    stale_runs_df = series.find_stale_runs(reports)
    assert rows(stale_runs_df) == [
        (place_id, day(0), day(DAYS - 1), DAYS, 7, None) for place_id in range(PLACES)
    ]
    assert max_keys_per_task(stale_runs_df, "place_id") * DAYS <= 2 * ROWS_PER_TASK


def test_micro_batch_shuffles_hashes_once_and_updates_only_affected_totals(
    deliver, plan_of, monkeypatch, tmp_path
):
    plans, original_append = [], StoredTable.append

    def explain_and_append(stored_table, new_rows_df, **kwargs):
        plans.append(plan_of(new_rows_df))
        original_append(stored_table, new_rows_df, **kwargs)

    monkeypatch.setattr(StoredTable, "append", explain_and_append)
    first_batch = make_report_history([0, 1])
    for batch_id, records in enumerate(
        [
            first_batch,
            [
                first_batch[0],
                first_batch[0] | {"confirmed": 1},
                *make_report_history([2]),
            ],
        ]
    ):
        job = totals.keep_state_day_totals(
            deliver("global_reports", batch_id, records), str(tmp_path / "out")
        )
        totals_df = job.catch_up()
    assert rows(totals_df, "report_count", "confirmed") == [(1, 7)] * (
        3 * PLACES - 1
    ) + [(2, 8)]
    assert job.table.change_log("state string").count() == 3 * PLACES + 1
    assert [(plan.count("Exchange"), plan.count("Join")) for plan in plans] == [
        (1, 0),
        (1, 0),
    ]
    assert len(list((tmp_path / "out/counted").rglob("*.parquet"))) > len(plans)


def test_skewed_key_is_split_across_tasks(spark):
    skewed_df = spark.range(3000).select(F.least("id", F.lit(1000)).alias("key"))

    def count_by_task(df):
        return (
            df.withColumn("task", F.spark_partition_id()).groupBy("key", "task").count()
        )

    counts = rows(
        evaluation.aggregate_after_repartition(
            skewed_df.repartition(10), ["key"], 3000, count_by_task
        ),
        "count",
    )
    assert sum(count for count, in counts) == 3000
    assert max(counts) <= (3 * ROWS_PER_TASK,)


def test_forecast_cases_bounds_places_per_task(reports, monkeypatch):
    max_key_counts = []

    def measure_and_materialize(df):
        materialized_df = materialize(df)
        max_key_counts.append(max_keys_per_task(materialized_df, "place_id"))
        return materialized_df

    monkeypatch.setattr(forecast, "materialize", measure_and_materialize)
    forecast_df = forecast.forecast_cases(reports, last_day=day(DAYS - 2), horizon=1)
    assert rows(forecast_df) == [
        (place_id, day(DAYS - 1), 7, 7.0, 7) for place_id in range(PLACES)
    ]
    assert max(max_key_counts) * (DAYS - 1) <= 2 * ROWS_PER_TASK


def test_drop_corrupt_points_bounds_places_per_task(spark, reports):
    review_results = [
        (0, 0, True),
        (0, 3, True),
        (1, 0, True),
        (1, 0, False),
        (2, DAYS, True),
    ]
    reviews = [
        {
            "review_id": review_id,
            "place_id": place_id,
            "report_date": day(offset),
            "corrupt": is_corrupt,
        }
        for review_id, (place_id, offset, is_corrupt) in enumerate(review_results)
    ]
    valid_df = series.drop_corrupt_points(
        reports, table(spark, "point_reviews", reviews)
    )
    points = rows(valid_df)
    assert (len(points), points[0]) == (PLACES * DAYS - 2, (0, day(1), 7, 0, 7))
    assert (
        max_keys_per_task(valid_df.filter("confirmed_bridged >= 0"), "place_id") * DAYS
        <= 2 * ROWS_PER_TASK
    )


def test_count_row_outcomes_avoids_map_side_aggregation(spark, reports, plan_of):
    outcomes_df = feeds.count_row_outcomes(reports, table(spark, "us_reports", []))
    assert "Aggregate" not in plan_of(outcomes_df).rsplit("Exchange", 1)[1]


def test_count_row_outcomes_counts_rare_and_frequent_duplicates(spark):
    first, second, *others = make_report_history([-60])
    reports_df = table(spark, "global_reports", [first] * 1000 + [second] * 2 + others)
    outcomes_df = feeds.count_row_outcomes(reports_df, table(spark, "us_reports", []))
    assert rows(outcomes_df, "fate", "row_count", "confirmed") == [
        ("counted", PLACES, 7 * PLACES),
        ("repeat", 1000, 7000),
    ]


def test_find_conflicting_versions_uses_single_shuffle(spark, plan_of):
    first, *others = make_report_history()
    reports_df = table(
        spark, "global_reports", [first, first, first | {"confirmed": 9}, *others]
    )
    conflicts_df = feeds.find_conflicting_versions(reports_df)
    assert plan_of(conflicts_df).count("Exchange") == 1
    assert rows(conflicts_df) == [(0, day(0), 3, 2, 7, 9, 7, True)]


def test_mismatch_stream_reads_both_feeds_without_hashing_rows(
    deliver, plan_of, monkeypatch, tmp_path
):
    monkeypatch.setattr(counting, "each_batch", lambda stream, *_: stream)
    input_streams = [
        deliver(table_name, 0, make_report_history([0]))
        for table_name in ("global_reports", "us_reports")
    ]
    (stream,) = monitors.watch_mismatches(*input_streams, str(tmp_path / "out")).writers
    plan = plan_of(stream)
    assert (plan.count("StreamingRelation"), plan.count("sha2(")) == (2, 0)


def test_get_latest_state_days_bounds_states_per_task(reports):
    latest_df = levels.get_latest_state_days(reports)
    assert rows(latest_df, "report_date", "confirmed") == [(day(DAYS - 1), 7)] * PLACES
    assert max_keys_per_task(latest_df, "state") * DAYS <= 2 * ROWS_PER_TASK


def test_align_curves_bounds_states_per_task(reports, monkeypatch):
    max_key_counts = []
    original_spread_by = comparisons.spread_by

    def measure_and_spread(aligned_df, *args):
        max_key_counts.append(max_keys_per_task(aligned_df, "state"))
        return original_spread_by(aligned_df, *args)

    monkeypatch.setattr(comparisons, "spread_by", measure_and_spread)
    curves_df = comparisons.align_curves(reports, threshold=7)
    assert rows(curves_df) == [
        ("US", offset, PLACES, 7, 7.0, 7) for offset in range(DAYS)
    ]
    assert max(max_key_counts) * DAYS <= 2 * ROWS_PER_TASK


def test_curve_median_ranking_bounds_distinct_values_per_task(spark, monkeypatch):
    max_key_counts = []
    original_scan_in_order = statistics.scan_in_order

    def scan_and_measure(*args, **kwargs):
        ranked_df = original_scan_in_order(*args, **kwargs)
        max_key_counts.append(
            max_keys_per_task(ranked_df.filter("below >= 0"), "confirmed")
        )
        return ranked_df

    monkeypatch.setattr(statistics, "scan_in_order", scan_and_measure)
    distinct_reports = [
        report | {"confirmed": 100 + index}
        for index, report in enumerate(make_report_history())
    ]
    curves_df = comparisons.align_curves(
        table(spark, "global_reports", distinct_reports)
    )
    assert rows(curves_df) == [
        ("US", offset, PLACES, 100 + offset, 695.0 + offset, 1290 + offset)
        for offset in range(DAYS)
    ]
    assert max(max_key_counts) <= 4 * ROWS_PER_TASK


def test_fit_growth_curves_sizes_partitions_by_row_count(reports, plan_of):
    assert_partitioned_by_state(plan_of(curve_fits.fit_growth_curves(reports)))


def test_compute_state_increments_bounds_states_per_task(reports):
    increases_df = levels.compute_state_increments(reports).filter("confirmed > 0")
    assert rows(increases_df, "report_date", "confirmed") == [(day(0), 7)] * PLACES
    assert max_keys_per_task(increases_df, "state") * DAYS <= 2 * ROWS_PER_TASK


def test_case_fatality_sizes_partitions_by_row_count(reports, plan_of):
    assert_partitioned_by_state(plan_of(trends.case_fatality(reports)))


def test_get_latest_state_days_avoids_map_side_aggregation(reports, plan_of):
    assert (
        "Aggregate"
        not in plan_of(levels.get_latest_state_days(reports)).rsplit("Exchange", 1)[1]
    )


def test_recent_incidence_sizes_partitions_by_row_count(spark, reports, plan_of):
    assert_partitioned_by_state(
        plan_of(trends.recent_incidence(reports, table(spark, "demographics", [])))
    )


def test_find_spikes_sizes_partitions_by_row_count(reports, plan_of):
    assert_partitioned_by_state(plan_of(series.find_spikes(reports)))
