"""Serialize and parse WARC 1.1 records (ISO 28500)."""

import io
import itertools
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa

Fields = list[tuple[str, str]]

_GZIP_MAGIC = b"\x1f\x8b"
# Adding this to wbits makes zlib write a gzip member.
_GZIP_WBITS_OFFSET = 16
# Smaller records consist mostly of ids, which compress poorly, so their gzip members are stored uncompressed.
_MIN_COMPRESS_BYTES = 512
_LINE_FOLDING_PATTERN = re.compile(r"\r?\n[ \t]+")


def format_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize fields as ``name: value`` lines, omitting those whose value is ``None``."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ).encode()


def format_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a separate gzip member, so that a reader can start at any record."""
    header = format_fields({**fields, "Content-Length": len(block)})
    record = b"".join((b"WARC/1.1\r\n", header, b"\r\n", block, b"\r\n\r\n"))
    # Size the window to the record: initializing full-size zlib tables takes longer than compressing a small record.
    window_bits = min(max(len(record).bit_length(), 9), zlib.MAX_WBITS)
    effective_level = level if len(record) >= _MIN_COMPRESS_BYTES else 0
    compressor = zlib.compressobj(
        effective_level,
        wbits=_GZIP_WBITS_OFFSET + window_bits,
        memLevel=window_bits - 7,
    )
    return compressor.compress(record) + compressor.flush()


def parse_fields(content: bytes) -> Fields:
    """Parse fields into (lowercase name, value) pairs. A line starting with whitespace continues the previous one."""
    text = content.decode(errors="replace")
    if "\n " in text or "\n\t" in text:
        text = _LINE_FOLDING_PATTERN.sub(" ", text)
    lines = [line.partition(":") for line in text.split("\n")]
    return [
        (name.strip().lower(), value.strip(" \t\r"))
        for name, colon, value in lines
        if colon
    ]


def parse_http(block: bytes) -> tuple[str, Fields, bytes]:
    """Parse an HTTP message into its start line, headers and body. The body is not decoded."""
    stream = io.BytesIO(block)
    first_line = stream.readline().decode(errors="replace").strip()
    return first_line, parse_fields(_read_header_lines(stream)), stream.read()


def parse_records(file: pa.NativeFile) -> Iterator[tuple[Fields, bytes]]:
    """Yield the header and block of each record in a plain or gzipped archive."""
    is_gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(0)
    stream = io.BufferedReader(
        pa.CompressedInputStream(file, "gzip") if is_gzipped else file, 1 << 20
    )
    while line := stream.readline():
        if line.isspace():
            continue
        fields = parse_fields(_read_header_lines(stream))
        length = dict(fields).get("content-length", "")
        if not (line.startswith(b"WARC/") and length.isdecimal()):
            raise ValueError(f"No record with a length begins at {line[:40]!r}")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise ValueError("The last record is cut short")
        yield fields, block


def _read_header_lines(stream: BinaryIO) -> bytes:
    """Read up to the next blank line, which is consumed but not returned."""
    return b"".join(itertools.takewhile(bytes.strip, stream))
