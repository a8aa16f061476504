"""Test WARC writing, reading and capture assembly. All pages and records are synthetic."""

import gzip
import hashlib
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from casetally.llm.frames import store
from casetally.llm.queries import SCHEMAS
from casetally.llm.warc_captures import assemble_captures, resolve_revisits
from casetally.llm.warc_files import read_records, write_archives
from casetally.session import create_small_df
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import rows

FETCHED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)


def make_warc_record(
    record_type: str,
    record_id: str | None,
    *concurrent_ids: str,
    block: str = "",
    more: str = "",
) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\n" + (
        f"WARC-Record-ID: {record_id}\r\n" if record_id else ""
    )
    header += (
        "".join(
            f"WARC-Concurrent-To: {concurrent_id}\r\n"
            for concurrent_id in concurrent_ids
        )
        + more
    )
    return (
        f"{header}Content-Length: {len(block.encode())}\r\n\r\n{block}\r\n\r\n".encode()
    )


def test_pages_round_trip_as_complete_captures(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    injected_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    pages = [
        (1, "http://a.example/é\r\nWARC-Type: x", large_html),
        (7, None, large_html),
        (None, "u", large_html),
        (3, "", small_html),
    ]
    pages += [
        (4, "http://b.example", small_html),
        (5, "u", None),
        (6, "u", injected_header),
        (6, "u", injected_header),
    ]
    pages += [(8, "https://c.example/p?q#f", generate_text(1, 200_000))]
    output_dir = tmp_path / "a folder+%20"
    pages_df = with_conflicting_columns(
        create_small_df(spark, pages, SCHEMAS["pages"]), "payload", "sha1"
    ).repartition(2)
    archives = write_archives(pages_df, str(output_dir), FETCHED_AT, archive_bytes=2000)
    assert sum(archive.captures for archive in archives.collect()) == len(pages)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in output_dir.glob("*.warc.gz")
    )

    captures = store(
        resolve_revisits(
            store(assemble_captures(store(read_records(spark, str(output_dir)))))
        )
    )
    result = captures.select(
        F.col("metadata")[0]["fields"]["page-id"].cast("long"),
        F.coalesce("original.response.payload", "response.payload").cast("string"),
        "response.record_type",
        F.col("original.metadata")[0]["fields"]["page-id"].cast("long"),
    )
    assert rows(result) == [
        (None, large_html, "revisit", 7),
        (1, large_html, "revisit", 7),
        *[
            (page_id, html or "", "response", None)
            for page_id, _, html in sorted({*pages[3:], pages[1]})
        ],
    ]
    for capture in captures.withColumn("date", F.unix_seconds("date")).collect():
        payload = (capture.original or capture).response.payload
        assert (
            capture.response.declared_digest
            == f"sha1:{hashlib.sha1(payload).hexdigest()}"
        )
        assert (len(capture.requests), len(capture.metadata), capture.date) == (
            1,
            1,
            FETCHED_AT.timestamp(),
        )
    (request,) = (
        captures.filter(F.col("target_uri").contains("c.example")).first().requests
    )
    assert (request.first_line, request.fields) == (
        "GET /p?q HTTP/1.1",
        {"host": "c.example"},
    )


def test_task_output_is_deterministic_regardless_of_page_order(spark, tmp_path):
    pages = [(i, f"http://a.example/{i}", generate_text(i % 7, 400)) for i in range(20)]
    outputs = []
    for run_name, input_pages in ("first", pages), ("second", pages[::-1]):
        pages_df = store(
            create_small_df(spark, input_pages, SCHEMAS["pages"]).coalesce(1)
        )
        write_archives(
            pages_df, str(tmp_path / run_name), FETCHED_AT, archive_bytes=4000
        )
        outputs.append(
            {
                file.name: file.read_bytes()
                for file in (tmp_path / run_name).glob("*.warc.gz")
            }
        )
    assert len(outputs[0]) > 2
    assert outputs[0] == outputs[1]


def test_resolves_record_links_in_either_direction_and_across_archives(spark, tmp_path):
    content_type_header = "Content-Type: application/http;\r\n msgtype=response\r\n"
    response_record = make_warc_record(
        "response",
        "<a>",
        "<ask-a>",
        block="HTTP/1.0 404 No\nVia: 1\nVIA: 2\n\nbody",
        more=content_type_header,
    )
    first_archive = [
        make_warc_record("warcinfo", "<info>"),
        response_record,
        make_warc_record("request", "<ask-b>", "<b>"),
        make_warc_record("request", "<failed>"),
    ]
    second_archive = [
        make_warc_record("request", "<ask-a>"),
        make_warc_record("metadata", "<note-a>", "<ask-a>"),
        response_record,
        make_warc_record("revisit", "<b>"),
    ]
    second_archive += [
        make_warc_record("metadata", "<z>", "<b>", "<ask-b>"),
        make_warc_record("metadata", "<y>", "<b>", "<gone>"),
    ]
    second_archive += [
        make_warc_record("metadata", "<why>", "<failed>"),
        make_warc_record("metadata", "<lost>", "<gone>"),
    ]
    second_archive.append(make_warc_record("resource", None))
    (tmp_path / "1.warc").write_bytes(b"".join(first_archive))
    (tmp_path / "2.warc.gz").write_bytes(b"".join(map(gzip.compress, second_archive)))
    (tmp_path / "3.warc").touch()
    (tmp_path / "notes.txt").write_text("no archive")

    captures = store(assemble_captures(store(read_records(spark, str(tmp_path)))))
    short_capture_id = F.substring_index("capture_id", "/", -1)
    assert rows(
        captures.select(
            short_capture_id,
            "response.record_type",
            "requests.record_id",
            "metadata.record_id",
        )
    ) == [
        ("2.warc.gz#8", "resource", [], []),
        ("<a>", "response", ["<ask-a>"], ["<note-a>"]),
        ("<b>", "revisit", ["<ask-b>"], ["<z>", "<y>"]),
        ("<failed>", None, ["<failed>"], ["<why>"]),
        ("<lost>", None, [], ["<lost>"]),
    ]
    response = captures.filter(F.col("capture_id") == "<a>").first().response
    assert (response.first_line, response.fields, response.payload) == (
        "HTTP/1.0 404 No",
        {"via": "1, 2"},
        b"body",
    )
    assert rows(resolve_revisits(captures), "original") == [(None,)] * 5


def test_oversized_capture_is_split_across_rows_without_data_loss(spark, tmp_path):
    metadata_ids = [f"<note-{i}>" for i in range(600)]
    raw_records = [
        make_warc_record("response", "<hot>"),
        make_warc_record("request", "<ask>", "<hot>"),
        make_warc_record("response", "<calm>"),
    ]
    raw_records += [
        make_warc_record("metadata", record_id, "<hot>" if i % 2 else "<ask>")
        for i, record_id in enumerate(metadata_ids)
    ]
    (tmp_path / "1.warc").write_bytes(b"".join(raw_records))
    records = with_conflicting_columns(
        read_records(spark, str(tmp_path)), "part", "capture_id", "record", "other"
    )
    captures = assemble_captures(store(records), part_records=100)

    unsplit_row, *split_rows = rows(
        captures,
        "capture_id",
        "part",
        "response.record_id",
        "requests.record_id",
        "metadata.record_id",
    )
    assert unsplit_row == ("<calm>", 0, "<calm>", [], [])
    assert [row[:3] for row in split_rows] == [
        ("<hot>", part, None if part else "<hot>") for part in range(7)
    ]
    record_ids_by_part = [requests + metadata for *_, requests, metadata in split_rows]
    assert sorted(
        record_id for part in record_ids_by_part for record_id in part
    ) == sorted(["<ask>", *metadata_ids])
    assert max(map(len, record_ids_by_part)) < 130


@pytest.mark.parametrize(
    "damage",
    [
        make_warc_record("response", "<a>", block="0123456789")[:-9],
        b"no archive at all\n",
    ],
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, damage):
    (tmp_path / "damaged.warc").write_bytes(damage)
    with pytest.raises(PythonException, match="damaged.warc"):
        read_records(spark, str(tmp_path)).count()


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    empty_df = create_small_df(spark, [], SCHEMAS["pages"])
    assert write_archives(empty_df, str(tmp_path), FETCHED_AT).count() == 0
    assert assemble_captures(read_records(spark, str(tmp_path))).count() == 0
    with pytest.raises(FileExistsError):
        write_archives(empty_df, str(tmp_path), FETCHED_AT)
