"""Write pages to folders of WARC archives as HTTP transactions, and read the records back as rows."""

import hashlib
import itertools
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote, unquote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.llm.frames import checkpoint, map_rows, store
from casetally.llm.warc_format import (
    Fields,
    format_fields,
    format_record,
    parse_fields,
    parse_http,
    parse_records,
)
from casetally.storage.files import list_folder, open_file, publish, to_uri, touch

RECORD_SCHEMA = """
    archive string, position long, record_id string, record_type string, concurrent_to array<string>,
    refers_to string, target_uri string, date string, declared_digest string, first_line string,
    fields map<string, string>, payload_bytes long, payload_sha1 string, payload binary
"""
_ARCHIVE_SCHEMA = "name string, captures long, size long"

# The standard WARC profile for a revisit record with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Printable ASCII left unescaped in a URI. Everything else, notably line breaks, is percent-encoded.
_URI_SAFE_CHARACTERS = "!#$%&'()*+,/:;=?@[]~"


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    *,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
    level: int = 1,
) -> DataFrame:
    """Write a request, a response or revisit, and a metadata record with the ``page_id`` for each page.

    The payload is ``html`` encoded as UTF-8, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest ``page_id`` gets the response and the others get revisit records. A null
    ``url`` or ``page_id`` omits that field. Duplicate rows get the same record ids, as copies of one capture.

    Args:
        pages: Rows with ``page_id``, ``url`` and ``html``.
        folder: The output folder, which must be empty or new. A ``_SUCCESS`` marker is written on completion.
        fetched_at: The ``WARC-Date`` of the records.
        min_revisit_bytes: Payloads smaller than this are never deduplicated.
        archive_bytes: The size at which a task rolls over to a new archive.
        level: The gzip compression level.

    Returns:
        The name, number of captures and size of each archive.
    """
    folder = to_uri(pages.sparkSession, folder)
    if list_folder(folder, missing_ok=True):
        raise FileExistsError(f"{folder} is not empty")
    date = fetched_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    originals = store(
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .drop("copies")
    )
    write = partial(
        _write_partition,
        folder=folder,
        date=date,
        archive_bytes=archive_bytes,
        level=level,
    )
    # Sort so that every task attempt writes a page to the same archive, making files from different attempts compatible.
    sorted_captures = captures.join(originals, "sha1", "left").sortWithinPartitions(
        "sha1", "page_id", "url"
    )
    archives = checkpoint(map_rows(sorted_captures, write, _ARCHIVE_SCHEMA))
    touch(f"{folder}/_SUCCESS")
    return archives


def read_records(
    spark: SparkSession, folder: str, *, payloads: bool = True
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into :data:`RECORD_SCHEMA` rows. One task streams each file.

    For an HTTP message, ``first_line`` and ``fields`` hold the start line and headers, and the payload is the body.
    An ``application/warc-fields`` block is also parsed into ``fields``. Field names are lowercased, and the values of
    a repeated name are joined with commas. If ``payloads`` is false, only the payload size and digest are kept.
    A corrupt archive fails the job with an error that names the file.
    """

    def read_partition(files: Iterator) -> Iterator[tuple]:
        for uri in (unquote(file.file_path) for file in files):
            with open_file(uri) as file:
                try:
                    for position, (header, block) in enumerate(parse_records(file)):
                        yield uri, position, *_extract_record_fields(
                            header, block, payloads
                        )
                except (OSError, ValueError) as error:
                    raise ValueError(
                        f"Cannot read the archive {uri}: {error}"
                    ) from error

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    records = map_rows(
        files_df.select("_metadata.file_path"), read_partition, RECORD_SCHEMA
    )
    return records.withColumn("date", F.col("date").try_cast("timestamp"))


def _extract_record_fields(
    header: Fields, block: bytes, include_payload: bool
) -> tuple:
    header_map = dict(header)
    record_type = header_map.get("warc-type", "").lower()
    content_type = header_map.get("content-type", "").lower()
    first_line, fields, payload = None, [], block
    if content_type.startswith("application/http"):
        first_line, fields, payload = parse_http(block)
    elif content_type.startswith("application/warc-fields"):
        fields = parse_fields(block)
    values_by_name: dict[str, list[str]] = {}
    for name, value in fields:
        values_by_name.setdefault(name, []).append(value)
    return (
        header_map.get("warc-record-id"),
        record_type,
        [value for name, value in header if name == "warc-concurrent-to"],
        *map(
            header_map.get,
            ("warc-refers-to", "warc-target-uri", "warc-date", "warc-payload-digest"),
        ),
        first_line,
        [(name, ", ".join(values)) for name, values in values_by_name.items()],
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        payload if include_payload else None,
    )


def _write_partition(
    pages: Iterator, folder: str, date: str, archive_bytes: int, level: int
) -> Iterator[tuple]:
    """Write one partition. Archives are published atomically under deterministic names, so a retry overwrites them."""
    for archive_index, first_page in enumerate(pages):
        name = f"part-{TaskContext.get().partitionId():08d}-{archive_index:04d}.warc.gz"
        count = 0
        with publish(f"{folder}/{name}") as file:
            for page in itertools.chain([first_page], pages):
                file.write(
                    b"".join(
                        format_record(*record, level)
                        for record in _build_page_records(page, date)
                    )
                )
                count += 1
                if (size := file.tell()) >= archive_bytes:
                    break
        yield name, count, size


def _generate_record_ids(
    sha1: str, date: str, page_id: int | None, url: str | None
) -> list[str]:
    """Return a page's request, response and metadata record ids: version 8 (custom) UUIDs derived from one digest."""
    digest = hashlib.sha1(ascii((sha1, date, page_id, url)).encode()).hexdigest()
    prefix = (
        f"{digest[:8]}-{digest[8:12]}-8{digest[12:15]}-8{digest[15:18]}-{digest[18:29]}"
    )
    return [f"<urn:uuid:{prefix}{suffix}>" for suffix in "012"]


def _build_page_records(page, date: str) -> Iterator[tuple[dict, bytes]]:
    """Yield the header and block of each record of a page. Ids are deterministic, so a revisit can reference one."""

    def build_header(record_type: str, record_id: str, content_type: str) -> dict:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "Content-Type": content_type,
        }

    uri = page.url and quote(page.url, safe=_URI_SAFE_CHARACTERS)
    request_id, response_id, metadata_id = _generate_record_ids(
        page.sha1, date, page.page_id, page.url
    )
    concurrent_to = {"WARC-Concurrent-To": response_id}

    host, _, path = (uri or "").partition("#")[0].split("//", 1)[-1].partition("/")
    http_request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    yield build_header(
        "request", request_id, "application/http; msgtype=request"
    ) | concurrent_to, http_request

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page.payload),
    }
    response_head = b"HTTP/1.1 200 OK\r\n" + format_fields(http_headers) + b"\r\n"
    fields = build_header("response", response_id, "application/http; msgtype=response")
    fields["WARC-Payload-Digest"] = f"sha1:{page.sha1}"
    original_id = (
        _generate_record_ids(page.sha1, date, **page.original)[1]
        if page.original
        else response_id
    )
    if original_id == response_id:
        yield fields, response_head + page.payload
    else:
        yield fields | {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original_id,
        }, response_head

    yield build_header(
        "metadata", metadata_id, "application/warc-fields"
    ) | concurrent_to, format_fields({"page-id": page.page_id})
