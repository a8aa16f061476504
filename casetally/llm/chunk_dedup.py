"""Deduplicate repeated passages using content-defined chunking.

A rolling gear hash is computed over each text, with a chunk boundary at every strict local minimum. Boundaries depend
only on the surrounding bytes, so an insertion affects only the adjacent chunks and a passage is split the same way in
every document. Chunks are then deduplicated by their 128-bit digests.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.llm.arrays import (
    to_byte_buffer,
    splitmix64,
    concat_ranges,
    find_runs,
    sliding_minimum,
)
from casetally.llm.frames import DOCUMENT_KEY, document_key, store
from casetally.llm.spans import remove_spans

# A random 32-bit number for each byte value. The hash shifts two bits per byte, so it covers only the last 16 bytes.
GEAR_TABLE = splitmix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
GEAR_SHIFT = 2
GEAR_WINDOW = 32 // GEAR_SHIFT

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_CHUNK_SCHEMA = "doc long, version int, start long, stop long, digest_high long, digest_low long, again boolean"
_NO_BOUNDARY = np.uint32(0xFFFFFFFF)
_BLOCK_SIZE = 1 << 17


def remove_repeated_chunks(
    docs: DataFrame, radius: int = 20, max_chunk: int = 256, min_run: int = 96
) -> DataFrame:
    """Deduplicate chunks, keeping the first occurrence by ``doc_id`` and then position.

    Null and empty texts have no chunks and are returned unchanged. A null ``doc_id`` sorts first. Rows with the same
    id, including duplicate rows, are not deduplicated against each other. Boundaries never split a character.

    Args:
        docs: Input documents.
        radius: See :func:`chunk_documents`.
        max_chunk: See :func:`chunk_documents`.
        min_run: Minimum combined size, in bytes, for a run of adjacent duplicate chunks to be removed. This
            preserves short phrases that repeat by chance.

    Returns:
        ``docs`` with the columns added by :func:`casetally.llm.spans.remove_spans`.
    """
    # Recomputing the chunks is cheaper than materializing them, as the chunk table is about as large as the corpus.
    chunks_df = chunk_documents(docs, radius, max_chunk)
    first_occurrences_df = store(
        chunks_df.groupBy(*_DIGEST_COLUMNS)
        .agg(F.min("doc").alias("owner"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    duplicates_df = chunks_df.join(
        first_occurrences_df.hint("shuffle_hash"), _DIGEST_COLUMNS
    ).filter("again OR doc > owner")
    return remove_spans(docs, duplicates_df, min_run=min_run)


def chunk_documents(
    docs: DataFrame, radius: int = 20, max_chunk: int = 256
) -> DataFrame:
    """Return one row per chunk: document key, byte offsets, digest, and whether it occurs earlier in the same text.

    A boundary has the lowest hash within ``radius`` bytes on either side, so interior chunks are longer than
    ``radius`` and average twice that length. Low-entropy text without such minima is split about every ``max_chunk``
    bytes.
    """
    if radius < 1 or max_chunk < 4:
        raise ValueError(
            "radius must be positive, and max_chunk must hold a character of four bytes"
        )
    chunker = partial(_chunk_batches, radius=radius, max_chunk=max_chunk)
    return docs.select(*document_key(), "text").mapInArrow(chunker, _CHUNK_SCHEMA)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << GEAR_SHIFT) + GEAR_TABLE[byte]`` after each byte, by doubling the window width."""
    hashes, width = GEAR_TABLE.take(data), 1
    while width < GEAR_WINDOW:
        hashes[width:] += hashes[:-width] << np.uint32(GEAR_SHIFT * width)
        width *= 2
    return hashes


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, radius: int, max_chunk: int
) -> np.ndarray:
    """Return all chunk boundaries of the texts concatenated in ``data``, including the boundaries between texts."""
    lookback = radius + GEAR_WINDOW
    boundary_arrays = [offsets]
    for block_start in range(0, len(data) - lookback - radius, _BLOCK_SIZE):
        block = data[block_start : block_start + _BLOCK_SIZE + lookback + radius]
        hashes = gear_hashes(block)[GEAR_WINDOW - 1 : -1]
        hashes[_is_utf8_continuation(block[GEAR_WINDOW:])] = _NO_BOUNDARY
        window_min = sliding_minimum(hashes, radius)
        center_hashes = hashes[radius:-radius]
        candidates = (
            np.flatnonzero(
                (center_hashes < window_min[: len(center_hashes)])
                & (center_hashes < window_min[radius + 1 :])
            )
            + block_start
            + lookback
        )
        # Drop candidates whose window overlaps an adjacent text, as they would depend on row order.
        row_indices = np.searchsorted(offsets, candidates, side="right") - 1
        boundary_arrays.append(
            candidates[
                (candidates - lookback >= offsets[row_indices])
                & (candidates + radius < offsets[row_indices + 1])
            ]
        )
    boundaries = np.sort(np.concatenate(boundary_arrays))

    forced_counts = np.maximum(np.diff(boundaries) - 1, 0) // max_chunk
    forced_boundaries = np.repeat(
        boundaries[:-1], forced_counts
    ) + max_chunk * concat_ranges(np.ones_like(forced_counts), forced_counts)
    for _ in range(3):
        forced_boundaries -= _is_utf8_continuation(data[forced_boundaries])
    boundaries = np.sort(np.append(boundaries, forced_boundaries))
    return boundaries[find_runs(boundaries)[0]]


def _is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], radius: int, max_chunk: int
) -> Iterator[pa.RecordBatch]:
    for input_batch in batches:
        for first_row, n_rows in zip(
            *find_runs(to_byte_buffer(input_batch["text"])[1][:-1] >> 20)
        ):
            batch = input_batch.slice(first_row, n_rows)
            data, offsets = to_byte_buffer(batch["text"])
            boundaries = find_chunk_boundaries(data, offsets, radius, max_chunk)
            row_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1

            content, boundary_list = data.tobytes(), boundaries.tolist()
            digests = b"".join(
                [
                    xxhash.xxh3_128_digest(content[start:stop])
                    for start, stop in zip(boundary_list, boundary_list[1:])
                ]
            )
            high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
            order = np.lexsort((low, high))
            is_duplicate = np.zeros(len(order), bool)
            is_duplicate[order[1:]] = ~(
                np.diff([high[order], low[order], row_indices[order]]).any(axis=0)
            )

            columns = [
                boundaries[:-1] - offsets[row_indices],
                boundaries[1:] - offsets[row_indices],
                high,
                low,
                is_duplicate,
            ]
            yield pa.record_batch(
                [*batch.select(DOCUMENT_KEY).take(row_indices).columns, *columns],
                [*DOCUMENT_KEY, "start", "stop", *_DIGEST_COLUMNS, "again"],
            )
