"""Tests for incremental loads of new, late-arriving and overwritten files, including crash recovery."""

from datetime import date

import pytest

from casetally.plans.incremental import IncrementalSummary
from casetally.storage import files, journal
from tests.support import day, rows, write_files

NARROW_HEADER = "Province/State,Country/Region,Updated,Confirmed,Deaths,Recovered"
US = "Province_State,Country_Region,Updated,Lat,Lon,Confirmed,Deaths,Recovered"


def april(day_of_month):
    return date(2020, 4, day_of_month)


@pytest.mark.parametrize(
    "stops_in", ["versions", "finished"], ids=["before the merge", "after the merge"]
)
def test_late_and_overwritten_files_are_merged_exactly_once_after_crash(
    spark, tmp_path, monkeypatch, stops_in
):
    def load_batch(day_offset):
        folders = {feed: str(tmp_path / feed) for feed in ("global", "us")}
        return IncrementalSummary(spark, str(tmp_path / "store")).load(
            folders, day(day_offset)
        )

    def publish_or_crash(uri):
        if f"/{stops_in}/" in uri:
            raise InterruptedError
        return files.publish(uri)

    initial_files = {
        "global/04-09-2020.csv": [NARROW_HEADER, "Ohio,US,a,10,0,0"],
        "global/04-11-2020.csv": [NARROW_HEADER, "Ohio,US,a,25,0,0"],
        "us/04-11-2020.csv": [US, "Ohio,US,a,,,30,0,0", "Utah,US,a,,,1,0,0"],
        "us/05-02-2020.csv": [US, "Ohio,US,a,,,50,0,0"],
    }
    write_files(tmp_path, initial_files)
    assert load_batch(0) == 4

    # Add a late-arriving file, and redeliver a US file with no rows so that Ohio falls back to the global feed.
    write_files(
        tmp_path,
        {
            "global/04-10-2020.csv": [NARROW_HEADER, "Ohio,US,a,18,0,0"],
            "us/04-11-2020.csv": [US],
        },
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(journal, "publish", publish_or_crash)
        load_batch(1)
    assert load_batch(1) == 2
    assert load_batch(2) == 0

    summary = IncrementalSummary(spark, str(tmp_path / "store"))
    assert rows(summary.ledger.manifest().groupBy("status").count()) == [
        ("accepted", 5),
        ("replaced", 1),
    ]
    assert rows(summary.read(), "state", "confirmed_cumulative", "confirmed") == [
        ("Ohio", 10, 10),
        ("Ohio", 18, 8),
        ("Ohio", 25, 7),
        ("Ohio", 50, 25),
    ]
    assert rows(
        summary.change_log(),
        "batch_start",
        "state",
        "report_date",
        "change",
        "confirmed",
    ) == [
        (day(0), "Ohio", april(9), "insert", 10),
        (day(0), "Ohio", april(11), "insert", 20),
        (day(0), "Ohio", date(2020, 5, 2), "insert", 20),
        (day(0), "Utah", april(11), "insert", 1),
        (day(1), "Ohio", april(10), "insert", 8),
        (day(1), "Ohio", april(11), "update", 7),
        (day(1), "Ohio", date(2020, 5, 2), "update", 25),
        (day(1), "Utah", april(11), "delete", None),
    ]


def test_redelivered_file_recomputes_only_changed_state(spark, tmp_path):
    def write_snapshot(month, day_of_month, adjustment=0):
        lines = [
            f"S{state_id},US,a,,,{100 * month + day_of_month + adjustment * (state_id == 4)},0,0"
            for state_id in range(12)
        ]
        write_files(tmp_path, {f"us/{month}-{day_of_month}-2020.csv": [US, *lines]})

    summary = IncrementalSummary(spark, str(tmp_path / "store"), states_per_bucket=3)
    for month in (5, 6, 7):
        write_snapshot(month, 1)
        write_snapshot(month, 9)
    summary.load({"us": str(tmp_path / "us")}, day(0))
    files_before = set(summary.read().inputFiles())
    write_snapshot(5, 1, adjustment=3)
    summary.load({"us": str(tmp_path / "us")}, day(1))
    assert len(files_before) > 3
    assert len(files_before - set(summary.read().inputFiles())) == 1
    changes = rows(summary.change_log(), "batch_start", "state", "confirmed")
    assert changes[72:] == [(day(1), "S4", 5), (day(1), "S4", 504)]
