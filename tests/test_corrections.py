"""Tests for merging corrections into a stored summary, compared with applying them sequentially."""

from pyspark.sql import functions as F

from casetally.names import CUMULATIVE_MEASURES, MEASURES, STATE_DAY_KEY
from casetally.plans import corrections
from casetally.plans.panel import build_panel
from casetally.plans.queries import correction_history, daily_summary
from casetally.plans.summary import build_daily_summary
from casetally.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    day,
    timestamp_at_offset,
    rows,
    run_statement,
    table,
)


def test_merge_matches_sequential_updates_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    summary_df = daily_summary(spark, awkward_dir)
    corrections_df = read_table(spark, awkward_dir, "corrections")
    expected = {
        row[:3]: row[3:]
        for row in rows(summary_df, *STATE_DAY_KEY, *CUMULATIVE_MEASURES)
    }
    for correction in (
        corrections_df.dropna(subset=STATE_DAY_KEY)
        .orderBy("issued_at", "correction_id")
        .collect()
    ):
        key, new_values = tuple(correction[name] for name in STATE_DAY_KEY), [
            correction[name] for name in MEASURES
        ]
        old_values = expected.pop(key, (0, 0, 0))
        if not correction.withdrawn:
            expected[key] = tuple(
                old if new is None else new for old, new in zip(old_values, new_values)
            )

    summary_table = corrections.corrected_summary_table(spark, str(tmp_path))
    summary_table.replace(summary_df.withColumn("corrected", F.lit(False)))
    corrections.merge_into_summary(summary_table, corrections_df)
    first_merge_df = summary_table.read()
    assert {
        row[:3]: row[3:]
        for row in rows(first_merge_df, *STATE_DAY_KEY, *CUMULATIVE_MEASURES)
    } == expected
    corrections.merge_into_summary(summary_table, corrections_df)
    assert rows(summary_table.read()) == rows(first_merge_df)


def test_correction_history_matches_sql_when_key_spans_range_partitions(
    spark, awkward_dir, scattered
):
    assert_same_rows(
        correction_history(spark, awkward_dir).toArrow(),
        run_statement("correction_history", awkward_dir),
    )


def test_single_correction_rewrites_one_month_of_one_bucket(spark, tmp_path):
    def make_report(state_id, offset):
        return {
            "country": "US",
            "state": f"S{state_id}",
            "report_date": day(offset),
            "confirmed": offset,
        }

    reports_df = table(
        spark,
        "us_reports",
        [
            make_report(state_id, offset)
            for state_id in range(12)
            for offset in range(0, 90, 5)
        ],
    )
    summary_df = build_daily_summary(
        build_panel(table(spark, "global_reports", []), reports_df)
    ).withColumn("corrected", F.lit(False))
    corrections.corrected_summary_table(
        spark, str(tmp_path), states_per_bucket=3
    ).replace(summary_df)

    reopened_table = corrections.corrected_summary_table(spark, str(tmp_path))
    files_before = set(reopened_table.read().inputFiles())
    correction = make_report(4, 5) | {
        "correction_id": 1,
        "issued_at": timestamp_at_offset(0),
        "withdrawn": False,
        "confirmed": 7,
    }
    corrections.merge_into_summary(
        reopened_table, table(spark, "corrections", [correction])
    )
    assert len(files_before) > 3
    assert len(files_before - set(reopened_table.read().inputFiles())) == 1
    assert rows(
        reopened_table.read().exceptAll(summary_df), "report_date", "confirmed"
    ) == [(day(5), 7), (day(10), 3)]


def test_merge_recomputes_only_rows_near_corrections(spark, tmp_path, monkeypatch):
    def make_report(offset, state="Ohio"):
        return {
            "country": "US",
            "state": state,
            "report_date": day(offset),
            "confirmed": offset,
        }

    reports = [
        make_report(offset, state)
        for state in ("Ohio", "Utah")
        for offset in range(0, 200, 2)
    ]
    panel_df = build_panel(
        table(spark, "global_reports", []), table(spark, "us_reports", reports)
    )
    summary_table = corrections.corrected_summary_table(spark, str(tmp_path))
    summary_table.replace(
        build_daily_summary(panel_df).withColumn("corrected", F.lit(False))
    )
    before_df = summary_table.read()

    # Synthetic edge cases: two consecutive withdrawals, dates in a gap and beyond both ends of the series,
    # null measures, a new state and a null state.
    edge_cases = [make_report(offset) | {"withdrawn": True} for offset in (20, 22)] + [
        make_report(-3),
        make_report(101),
        make_report(300),
    ]
    edge_cases += [
        make_report(50) | {"confirmed": None},
        make_report(7, "Iowa"),
        make_report(8, None),
    ]
    correction_records = [
        {
            "correction_id": correction_id,
            "issued_at": timestamp_at_offset(0),
            "withdrawn": False,
        }
        | edge_case
        for correction_id, edge_case in enumerate(edge_cases)
    ]
    restated_row_counts = []
    original_restate = corrections.restate

    def count_and_restate(df):
        restated_row_counts.append(df.count())
        return original_restate(df)

    monkeypatch.setattr(corrections, "restate", count_and_restate)
    corrections.merge_into_summary(
        summary_table, table(spark, "corrections", correction_records * 2)
    )
    corrections.merge_into_summary(summary_table, table(spark, "corrections", []))

    expected_increments = {-3: -3, 0: 3, 7: 7, 24: 6, 50: 2, 101: 1, 102: 1, 300: 102}
    changed_rows = rows(
        summary_table.read().exceptAll(before_df), "report_date", "confirmed"
    )
    assert changed_rows == [
        (day(offset), increment) for offset, increment in expected_increments.items()
    ]
    assert summary_table.read().count() == len(reports) + 2
    assert max(restated_row_counts) <= 4 * len(correction_records)
