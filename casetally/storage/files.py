"""File operations that the DataFrame API lacks: listing directories, reading first lines and accessing named files.

These use ``pyarrow.fs`` and take full URIs, so they behave the same on the driver and on executors, and across
mounted storage, HDFS and object stores.
"""

import io
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import PurePosixPath
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(
    r"(?P<system>[A-Za-z][\w+.-]*:(?://[^/]*)?)/*(?P<path>.*)", re.DOTALL
)


def to_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to a normalised URI, using Spark's default file system if it has no scheme."""
    if match := _URI_PATTERN.fullmatch(path):
        return match["system"] + posixpath.normpath(f"/{match['path']}").rstrip("/")
    default_fs = spark.sql("SET fs.defaultFS").collect()[0]["value"]
    if default_fs.startswith("file:"):
        return to_uri(spark, f"file://{os.path.abspath(path)}")
    if not path.startswith("/"):
        raise ValueError(f"Give an absolute path or a URI in place of {path!r}")
    return to_uri(spark, default_fs + path)


def path_depth(uri: str) -> int:
    """Return the number of path segments below the file system root in a URI from :func:`to_uri`."""
    return len(PurePosixPath(_URI_PATTERN.fullmatch(uri)["path"]).parts)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))


def exists(uri: str) -> bool:
    """Return whether a file or directory exists at ``uri``."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def list_folder(uri: str, *, missing_ok: bool = False) -> list[fs.FileInfo]:
    """List a directory's files and subdirectories non-recursively, sorted by name."""
    filesystem, path = _resolve_filesystem(uri)
    entries = filesystem.get_file_info(
        fs.FileSelector(path, allow_not_found=missing_ok)
    )
    return sorted(entries, key=lambda entry: entry.base_name)


def read_bytes(uri: str) -> bytes:
    """Read a small file into memory."""
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read()


def open_file(uri: str) -> pa.NativeFile:
    """Open a file of any size for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def first_line(uri: str) -> str | None:
    """Return a file's first line without reading the rest, or ``None`` if the file is empty."""
    filesystem, path = _resolve_filesystem(uri)
    with io.TextIOWrapper(
        filesystem.open_input_stream(path, compression=None), "utf-8", errors="replace"
    ) as reader:
        line = reader.readline()
    return line.removesuffix("\n") if line else None


@contextmanager
def publish(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file, then move it to ``uri`` so that readers never see a partial write."""
    filesystem, path = _resolve_filesystem(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def touch(uri: str) -> None:
    """Write an empty file."""
    with publish(uri):
        pass
