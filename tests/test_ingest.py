"""Tests for snapshot folder ingestion. The malformed file names, headers and lines are synthetic."""

import os
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from casetally.plans import details, ingest
from casetally.quality.queries import gate_snapshot_load
from casetally.rules import LAYOUTS
from casetally.sources.archive import restore_deliveries, restore_folders
from casetally.sources.tables import read_tables
from tests.support import (
    assert_same_rows,
    timestamp_at_offset,
    rows,
    run_statement,
    table,
    write_data_folder,
    write_files,
)

NARROW_HEADER = "Province/State,Country/Region,Updated,Confirmed,Deaths,Recovered"
US = "Province_State,Country_Region,Updated,Lat,Lon,Confirmed,Deaths,Recovered"
SAMPLE_LINE = "Goa,India,a,1,2,3"

INPUT_FILES = {
    "global/1-2-2020.csv": [
        "\ufeff" + NARROW_HEADER + "\r",
        "Goa,India,a,7,NA\r",
        '"Goa",India,"a",7.0,,""\r',
        "Goa,India,b,7,,",
        '" Say ""when"", please\\",India,a,-0,-4,007',
        "",
        "  ",
        'Goa,"India,a,1,1,1',
        "Goa,India,a,1,1,1,",
        "Goa,India,a,17.5,1,1",
        "Goa,India,a,17.5,1,1",
        NARROW_HEADER,
    ],
    "global/01-02-2020.csv": [NARROW_HEADER, SAMPLE_LINE],
    "global/01-03-2020.csv": [
        "Country/Region,Province/State,Updated,Deaths,Recovered,Confirmed",
        "India,Goa,a,2,3,1",
    ],
    "global/01-04-2020.csv": [NARROW_HEADER + ",Seventh", SAMPLE_LINE],
    "global/01-05-2020.csv": [],
    "global/01-06-2020.csv": [NARROW_HEADER],
    "global/02-30-2020.csv": [NARROW_HEADER, SAMPLE_LINE],
    "global/notes.csv": [NARROW_HEADER, SAMPLE_LINE],
    "global/01-07-2020.txt": [NARROW_HEADER, SAMPLE_LINE],
    "global/year=2020/01-03-2020.csv": [NARROW_HEADER, SAMPLE_LINE],
    "global/01-08-2020.csv/part-0.csv": [NARROW_HEADER, SAMPLE_LINE],
    "us/01-03-2020.csv": [US, "Ohio,US,a,,,5,,", "Ohio,US,a,,,6,,", "Ohio,US,b,,,5,,"],
    "us/1-3-2020.csv/part-0.csv": [US, "Ohio,US,a,,,500,3,"],
    "us/1-3-2020.csv/part-1.csv": [
        US.replace("Confirmed,Deaths", "Deaths,Confirmed"),
        "Utah,US,a,,,3,500,",
    ],
    "us/1-3-2020.csv/_SUCCESS": [],
}


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    folder = write_files(tmp_path_factory.mktemp("feeds"), INPUT_FILES)
    os.utime(folder / "global/01-02-2020.csv", (0, 0))
    ingest.ingest_folders(
        spark,
        {feed: str(folder / feed) for feed in ("global", "us")},
        str(folder / "out"),
    )
    return folder / "out"


def test_manifest_lists_every_file_with_status(spark, output):
    assert rows(
        spark.read.parquet(str(output / "manifest")), "feed", "file_name", "status"
    ) == [
        ("global", "01-02-2020.csv", "replaced"),
        ("global", "01-03-2020.csv", "accepted"),
        ("global", "01-04-2020.csv", "bad_layout"),
        ("global", "01-05-2020.csv", "bad_layout"),
        ("global", "01-06-2020.csv", "accepted"),
        ("global", "01-07-2020.txt", "ignored"),
        ("global", "01-08-2020.csv/", "ignored"),
        ("global", "02-30-2020.csv", "bad_name"),
        ("global", "1-2-2020.csv", "accepted"),
        ("global", "notes.csv", "bad_name"),
        ("global", "year=2020/", "ignored"),
        ("us", "01-03-2020.csv", "accepted"),
        ("us", "1-3-2020.csv/", "ignored"),
    ]


def test_maps_columns_by_header_and_deduplicates_per_feed(spark, output):
    loaded_df = ingest.read_loaded(spark, str(output / "lines"))
    assert rows(
        loaded_df, "report_date", "state", "confirmed", "deaths", "recovered"
    ) == [
        (date(2020, 1, 2), ' Say "when", please\\', 0, -4, 7),
        (date(2020, 1, 2), "Goa", 7, None, None),
        (date(2020, 1, 2), "Goa", 7, None, None),
        (date(2020, 1, 3), "Goa", 1, 2, 3),
        (date(2020, 1, 3), "Ohio", 5, None, None),
        (date(2020, 1, 3), "Ohio", 6, None, None),
    ]


def test_quarantines_malformed_lines_but_not_leading_headers(spark, output):
    quarantined_df = ingest.read_quarantined(spark, str(output / "lines"))
    assert rows(quarantined_df, "file_name", "reason", "line_text", "copies") == [
        ("1-2-2020.csv", "bad_count", "Goa,India,a,17.5,1,1", 2),
        ("1-2-2020.csv", "bad_count", NARROW_HEADER, 1),
        ("1-2-2020.csv", "bad_quotes", 'Goa,"India,a,1,1,1', 1),
        ("1-2-2020.csv", "too_wide", "Goa,India,a,1,1,1,", 1),
    ]


def test_reads_fields_by_position_and_returns_null_when_out_of_range(spark, output):
    layout = replace(LAYOUTS[-1], details={"updated": 2, "cases": 5, "beyond": 30})
    fields_df = details.scan_columns(spark, {"us": str(output.parent / "us")}, [layout])
    assert rows(fields_df, *layout.details) == [
        ("a", "5", None),
        ("a", "6", None),
        ("b", "5", None),
    ]


@pytest.mark.parametrize(
    "spelling", ["{}/a #1?/", "file:{}//a #1?", "file://{}/./other/../a #1?"]
)
def test_reads_folder_from_equivalent_path_formats(spark, tmp_path, spelling):
    write_files(tmp_path, {"a #1?/01-02-2020.csv": [NARROW_HEADER, SAMPLE_LINE]})
    fields_df = details.scan_columns(spark, {"global": spelling.format(tmp_path)})
    assert rows(fields_df, "report_date", "state") == [(date(2020, 1, 2), "Goa")]


def test_missing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest.ingest_folders(
            spark, {"global": str(tmp_path / "absent")}, str(tmp_path / "out")
        )


def test_restore_preserves_line_order_and_prevents_path_traversal(spark, tmp_path):
    names = ["01-02-2020.csv", "old/01-02-2020.csv", "../../escape.csv"]
    files = [
        {
            "file_id": file_id,
            "feed": "global",
            "file_name": name,
            "header_line": "head",
            "delivered_at": timestamp_at_offset(0),
        }
        for file_id, name in enumerate(names)
    ]
    lines = [
        {"line_id": -index, "file_id": 0, "line_text": text}
        for index, text in enumerate(["z", "", "州"])
    ]
    archive = table(spark, "snapshot_files", files), table(
        spark, "snapshot_lines", lines
    )
    restore_folders(*archive, str(tmp_path / "feeds"))
    visible_files = [path for path in tmp_path.rglob("[!._]*") if path.is_file()]
    assert sorted(
        str(path.relative_to(tmp_path / "feeds/global")) for path in visible_files
    ) == [
        "01-02-2020.csv",
        "old/01-02-2020.csv",
        "renamed~2",
    ]
    assert (tmp_path / "feeds/global/01-02-2020.csv").read_text(
        encoding="utf-8"
    ) == "head\n州\n\nz\n"


def test_ingesting_restored_folders_matches_archive_sql(spark, awkward_dir, tmp_path):
    files_df, lines_df = read_tables(
        spark, awkward_dir, "snapshot_files", "snapshot_lines"
    )
    folders = restore_folders(files_df, lines_df, str(tmp_path / "feeds"))
    loaded_df = ingest.ingest_folders(spark, folders, str(tmp_path / "out")).filter(
        "feed = 'global'"
    )
    expected = run_statement("ingest_global_snapshots", awkward_dir)
    assert_same_rows(loaded_df.select(*expected.column_names).toArrow(), expected)
    (quarantined_count,) = (
        ingest.read_quarantined(spark, str(tmp_path / "out/lines"))
        .agg(F.sum("copies"))
        .first()
    )
    assert (
        quarantined_count == run_statement("quarantine_bad_lines", awkward_dir).num_rows
    )


@pytest.mark.parametrize("restore", [restore_folders, restore_deliveries])
def test_restored_files_are_validated_by_original_name(spark, tmp_path, restore):
    statuses = dict.fromkeys(
        ["résumé.csv", "_hidden.csv", "x" * 300 + ".csv", "line\nbreak.csv"], "bad_name"
    )
    statuses |= dict.fromkeys(["a+b.txt", "README", "../01-02-2020.csv", ""], "ignored")
    files = [
        {
            "file_id": file_id,
            "feed": "us",
            "file_name": name,
            "header_line": US,
            "delivered_at": timestamp_at_offset(0),
        }
        for file_id, name in enumerate(statuses)
    ]
    folders = restore(
        table(spark, "snapshot_files", files),
        table(spark, "snapshot_lines", []),
        str(tmp_path),
    )
    ingest.ingest_folders(spark, folders, str(tmp_path / "out"))
    assert rows(
        spark.read.parquet(str(tmp_path / "out/manifest")), "file_name", "status"
    ) == sorted(statuses.items())


def test_detail_fields_are_null_unless_strictly_formatted(spark, tmp_path):
    timestamps = [
        "2020-06-01 00:00:00",
        "06/01/20 00:00",
        "2020-02-30 00:00:00",
        "06/01/20 24:00",
        "6/1/20 0:00",
    ]
    lines = [f"Ohio,US,{timestamp},-4.50,7,1,,,28.0" for timestamp in timestamps] + [
        "Utah,US,2020-06-01T00:00:00,.5,1e3,1,,,17.5"
    ]
    write_files(
        tmp_path, {"06-01-2020.csv": [US + ",Tests", *lines, "Iowa,US,,,,pending"]}
    )
    details_df = details.read_details(spark, {"us": str(tmp_path)}).withColumn(
        "last_update", F.unix_seconds("last_update")
    )
    assert rows(
        details_df,
        "state",
        "last_update",
        "latitude",
        "longitude",
        "tested",
        "line_count",
    ) == [
        ("Ohio", None, -4.5, 7, 28, 3),
        ("Ohio", timestamp_at_offset(0).timestamp(), -4.5, 7, 28, 2),
        ("Utah", None, None, None, None, 1),
    ]


def test_quality_gate_checks_every_day_and_raises_only_in_strict_mode(spark, tmp_path):
    names = [
        "5-1-2020.csv",
        "05-01-2020.csv",
        "05-03-2020.csv",
        "05-04-2020.csv",
        "05-05-2020.csv",
        "x.csv",
        "x.txt",
    ]
    files = [
        {
            "file_id": file_id,
            "feed": "us",
            "file_name": name,
            "header_line": US,
            "delivered_at": timestamp_at_offset(0),
        }
        for file_id, name in enumerate(names)
    ]
    files[4]["header_line"] = None
    file_lines = [
        (0, 'a"'),
        (1, "Ohio,US"),
        (1, "Ohio,US"),
        (2, "Ohio,US"),
        (2, 'a"'),
        (3, " "),
        (4, "Ohio,US"),
    ]
    lines = [
        {"line_id": line_id, "file_id": file_id, "line_text": text}
        for line_id, (file_id, text) in enumerate(file_lines)
    ]
    data_dir = write_data_folder(
        tmp_path, {"snapshot_files": files, "snapshot_lines": lines}
    )
    assert rows(gate_snapshot_load(spark, data_dir).drop("feed", "file_name")) == [
        (None, 5, None, None, "bad_name", True),
        (date(2020, 5, 1), 1, 2, 0, "ok", False),
        (date(2020, 5, 2), None, None, None, "missing", False),
        (date(2020, 5, 3), 2, 1, 1, "bad_lines", True),
        (date(2020, 5, 4), 3, 0, 0, "empty", False),
        (date(2020, 5, 5), 4, None, None, "bad_layout", True),
    ]
    with pytest.raises(ingest.BlockedLoadError) as exc_info:
        gate_snapshot_load(spark, data_dir, strict=True)
    assert [name for _, name, _ in exc_info.value.files] == [
        "05-03-2020.csv",
        "05-05-2020.csv",
        "x.csv",
    ]
