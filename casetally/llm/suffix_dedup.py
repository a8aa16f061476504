"""Exact substring deduplication using a distributed sparse suffix array.

A *window* is any ``length`` consecutive bytes of a document. Each window has an *anchor* (a minimizer) that depends
only on its content, so equal windows have their anchors at the same offset and only the suffixes at anchors need
sorting. Adjacent windows usually share an anchor; their bytes form one *segment* (the ``stretch`` column), which is
the only text shuffled with the suffix.

1. Suffixes whose leading bytes are unique are filtered out before any text is shuffled.
2. The rest are range-partitioned into equal-sized buckets using sampled bounds, which can split groups of equal
   suffixes.
3. Each bucket sorts its suffixes and the reversed bytes that precede them. Two windows are equal if both halves match.
4. A window can have a duplicate in another bucket only if its second half is a prefix of the bucket's first or last
   suffix. These segments are reversed and go through steps 2 and 3 again, which partitions them by their first
   halves. The few windows that fall on a bucket boundary in both passes are compared directly.

Every match is verified on the actual bytes, and no group of duplicates has to be processed by a single task.

Passages of a given number of words go through the same steps, with each word replaced by its 64-bit hash. Their
windows and anchors are aligned to hash boundaries.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetally.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    sliding_uint64,
    concat_ranges,
    find_runs,
    sliding_minimum,
    iter_text_slices,
)
from casetally.llm.frames import DOCUMENT_KEY, checkpoint, document_key, map_rows, store
from casetally.llm.spans import merge_spans, remove_span_tiers, remove_spans
from casetally.llm.suffix_sort import Substrings
from casetally.llm.words import WordBatch, build_byte_class_table
from casetally.session import default_settings, get_shuffle_partitions

_SPAN_SCHEMA = "doc long, version int, start long, stop long"
_ANCHOR_SCHEMA = (
    "doc long, version int, start long, stop long, anchor long, lead_hash long"
)
_SEGMENT_SCHEMA = (
    "doc long, version int, start long, stop long, anchor long, stretch binary"
)
# Windows per block when computing anchors. Keeps the working arrays in the CPU cache regardless of text length.
_BLOCK_SIZE = 1 << 16
# Limit the sample size: suffixes are long keys, and the range bounds are computed from a sample on the driver.
_RANGE_SAMPLING_CONF = {"spark.sql.execution.rangeExchange.sampleSizePerPartition": 20}
_WORD_BYTES = build_byte_class_table(rb"[^\x20\x09-\x0D]")
_HASH_BYTES = 8
# Documents to tokenize per chunk. Each distinct word is hashed only once per chunk.
_DOCUMENTS_PER_SPLIT = 512


def remove_repeated_strings(
    docs: DataFrame,
    length: int = 400,
    *,
    words: int | None = None,
    apart: bool = False,
    as_bytes: bool = False,
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or lie in the same document, but never cross
    document boundaries. Null, empty and shorter texts are returned unchanged. Duplicate rows count as repeats of each
    other. A null or non-unique ``doc_id`` does not affect the result.

    If ``words`` is set, repeated passages of that many words (see :func:`find_repeated_passages`) are also removed,
    regardless of their byte length. Both kinds of repeat are detected on the original input.

    Returns:
        ``docs`` with the columns added by :func:`casetally.llm.spans.remove_spans`. If ``apart`` is true, these
        columns cover only the repeated substrings, and a ``cleaned`` struct holds the same fields with both
        substrings and passages removed.
    """
    if apart and words is None:
        raise ValueError("apart needs words")
    spans = find_repeated_spans(docs, length, bucket_bytes)
    if apart:
        return remove_span_tiers(
            docs,
            spans,
            find_repeated_passages(docs, words, bucket_bytes),
            as_bytes=as_bytes,
        )
    if words is not None:
        spans = spans.union(find_repeated_passages(docs, words, bucket_bytes))
    return remove_spans(docs, spans, as_bytes=as_bytes)


def find_repeated_passages(docs: DataFrame, words: int, bucket_bytes: int) -> DataFrame:
    """Return the maximal byte spans covered by sequences of ``words`` words that occur more than once.

    Words are split on ASCII whitespace. Matching ignores the type and amount of whitespace, as well as ASCII case.
    """
    if words < 1:
        raise ValueError("words must be positive")
    hash_spans = checkpoint(
        find_repeated_spans(docs, words * _HASH_BYTES, bucket_bytes, hashed=True)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.flatten(F.collect_set(F.array("start", "stop"))).alias("bounds"))
    )
    texts = docs.select(*document_key(), F.col("text").cast("binary"))
    return checkpoint(
        map_rows(texts.join(hash_spans, DOCUMENT_KEY), _to_text_spans, _SPAN_SCHEMA)
    )


def find_repeated_spans(
    docs: DataFrame, length: int, bucket_bytes: int, *, hashed: bool = False
) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the repeated windows.

    Each task sorts about ``bucket_bytes`` of data. If ``hashed`` is true, windows and spans refer to a document's
    concatenated word hashes instead of its text.
    """
    if length < 1:
        raise ValueError("length must be positive")
    step = _HASH_BYTES if hashed else 1
    if length % step:
        raise ValueError("length must be that of a whole number of hashes")
    # ``lead`` is the number of leading suffix bytes to hash. A larger value filters out more suffixes, but leaves
    # fewer candidate anchor positions per window and so produces more anchors.
    lead = math.ceil(length / step / 4) * step
    texts = docs.select(*document_key(), F.col("text").cast("binary")).filter(
        F.length("text") >= length // step
    )

    anchors = store(
        texts.mapInArrow(
            partial(_find_anchors, length=length, lead=lead, hashed=hashed),
            _ANCHOR_SCHEMA,
        )
    )
    duplicate_leads = checkpoint(
        anchors.dropna(subset="lead_hash")
        .groupBy("lead_hash")
        .agg(
            F.count("*").alias("suffixes"),
            F.sum(F.col("stop") - F.col("start")).alias("size"),
        )
        .filter("suffixes > 1")
    )
    candidate_bounds = (
        anchors.join(duplicate_leads, "lead_hash", "left_semi")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.flatten(F.collect_set(F.array("start", "stop", "anchor"))).alias("bounds")
        )
    )
    segments = map_rows(
        texts.join(candidate_bounds, DOCUMENT_KEY),
        partial(_extract_segments, hashed=hashed),
        _SEGMENT_SCHEMA,
    )
    search_bucket = partial(_search_bucket, length=length, lead=lead, step=step)

    def partition_and_search(df: DataFrame, sizes: DataFrame) -> DataFrame:
        min_buckets = math.ceil(
            (sizes.agg(F.sum("size")).first()[0] or 0) / bucket_bytes
        )
        suffix = F.substr("stretch", F.col("anchor").cast("int") + 1)
        buckets = df.repartitionByRange(
            max(min_buckets, get_shuffle_partitions(docs.sparkSession)),
            suffix,
            "doc",
            "start",
        )
        with default_settings(docs.sparkSession, _RANGE_SAMPLING_CONF):
            return checkpoint(buckets.mapInArrow(search_bucket, _SEGMENT_SCHEMA))

    forward_pass = partition_and_search(segments, duplicate_leads)
    reversed_segments = forward_pass.dropna(subset="stretch")
    backward_pass = partition_and_search(
        reversed_segments, reversed_segments.select(F.length("stretch").alias("size"))
    )
    span_columns = [*DOCUMENT_KEY, "start", "stop"]
    return (
        anchors.filter(F.isnull("lead_hash"))
        .select(*span_columns)
        .union(forward_pass.filter(F.isnull("stretch")).select(*span_columns))
        .union(
            backward_pass.filter(F.isnull("stretch")).select(
                *DOCUMENT_KEY, -F.col("stop"), -F.col("start")
            )
        )
        .union(
            _match_boundary_windows(
                backward_pass.dropna(subset="stretch"), length, step
            )
        )
    )


def _hash_words(texts: pa.Array) -> pa.Array:
    word_batches = (
        WordBatch(text_slice, _WORD_BYTES) for text_slice in iter_text_slices([texts])
    )
    return pa.concat_arrays(
        [
            to_binary_array(words.digests(), words.offsets * _HASH_BYTES)
            for words in word_batches
        ]
    )


def _to_text_spans(documents: Iterator) -> Iterator[tuple]:
    """Convert spans over word hashes to byte spans in the original text."""
    while chunk := list(islice(documents, _DOCUMENTS_PER_SPLIT)):
        words = WordBatch(
            pa.array([document.text for document in chunk], pa.large_binary()),
            _WORD_BYTES,
        )
        for (doc, version, _, bounds), word_offset in zip(
            chunk, words.offsets.tolist()
        ):
            for start, stop in merge_spans(zip(bounds[0::2], bounds[1::2])):
                first_word = word_offset + start // _HASH_BYTES
                last_word = word_offset + stop // _HASH_BYTES - 1
                yield doc, version, int(words.starts[first_word]), int(
                    words.starts[last_word] + words.lengths[last_word]
                )


def _find_anchors(
    batches: Iterator[pa.RecordBatch], length: int, lead: int, hashed: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the bounds of all segments. Rows with a null ``lead_hash`` are spans already known to be duplicates."""
    step = _HASH_BYTES if hashed else 1
    overlap = length - step
    for batch in batches:
        data, offsets = to_byte_buffer(
            _hash_words(batch["text"]) if hashed else batch["text"]
        )
        for block_start in range(0, len(data) - overlap, _BLOCK_SIZE * step):
            block = data[block_start : block_start + _BLOCK_SIZE * step + overlap]
            range_starts, range_stops = (
                np.clip(
                    [offsets[:-1] - block_start, offsets[1:] - block_start - overlap],
                    0,
                    len(block) - overlap,
                )
                // step
            )
            start, stop, anchor = _find_segments(
                block,
                concat_ranges(range_starts, np.maximum(range_stops - range_starts, 0)),
                length,
                lead,
                step,
            )

            content = block.tobytes()
            is_first, duplicate_start, duplicate_stop = _deduplicate_segments(
                content, start, stop
            )
            lead_hashes = b"".join(
                [
                    xxhash.xxh3_64_digest(content[pos : pos + lead])
                    for pos in anchor[is_first].tolist()
                ]
            )
            null_padding = pa.nulls(len(duplicate_start), pa.int64())
            anchor_columns = [
                anchor[is_first] - start[is_first],
                np.frombuffer(lead_hashes, np.int64),
            ]
            start = np.append(start[is_first], duplicate_start) + block_start
            stop = np.append(stop[is_first], duplicate_stop) + block_start
            row_indices = np.searchsorted(offsets, start, side="right") - 1
            yield pa.record_batch(
                [
                    *batch.select(DOCUMENT_KEY).take(row_indices).columns,
                    start - offsets[row_indices],
                    stop - offsets[row_indices],
                    *(
                        pa.concat_arrays([pa.array(values), null_padding])
                        for values in anchor_columns
                    ),
                ],
                [*DOCUMENT_KEY, "start", "stop", "anchor", "lead_hash"],
            )


def _find_segments(
    block: np.ndarray, window_starts: np.ndarray, length: int, lead: int, step: int
) -> tuple[np.ndarray, ...]:
    """Return the start, stop and anchor of each run of windows that share an anchor.

    ``window_starts`` is in units of ``step`` bytes. Among the positions with at least ``lead`` bytes left in the
    window, the anchor is the first one whose next eight bytes have the minimum hash.
    """
    ranks = sliding_uint64(block)[::step] >> np.uint64(8 * max(8 - lead, 0))
    ranks *= np.uint64(0x9E3779B97F4A7C15)
    ranks &= np.uint64(0xFFFFFFFF << 32)
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    min_ranks = sliding_minimum(ranks, (length - lead) // step + 1)[window_starts]
    run_starts, run_lengths = find_runs(min_ranks)
    start = window_starts[run_starts]
    anchor = (min_ranks[run_starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return start * step, (start + run_lengths - 1) * step + length, anchor * step


def _deduplicate_segments(
    content: bytes, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a first-occurrence mask for a block's segments, and the merged bounds of the duplicated segments.

    A run of one repeated character has an anchor at every byte. This collapses it to one segment and one span.
    """
    seen: dict[bytes, int] = {}
    bounds = enumerate(zip(start.tolist(), stop.tolist()))
    first_indices = np.array(
        [seen.setdefault(content[begin:end], i) for i, (begin, end) in bounds], np.int64
    )
    is_duplicate = np.bincount(first_indices)[first_indices] > 1
    start = start[is_duplicate]
    stop = stop[is_duplicate]
    is_disjoint = start[1:] >= stop[:-1]
    start = np.append(start[:1], start[1:][is_disjoint])
    stop = np.append(stop[:-1][is_disjoint], stop[-1:])
    return first_indices == np.arange(len(first_indices)), start, stop


def _extract_segments(documents: Iterator, hashed: bool) -> Iterator[tuple]:
    while chunk := list(islice(documents, _DOCUMENTS_PER_SPLIT)):
        texts = [document.text for document in chunk]
        if hashed:
            texts = _hash_words(pa.array(texts, pa.large_binary())).to_pylist()
        for (doc, version, _, bounds), text in zip(chunk, texts):
            for start, stop, anchor in zip(bounds[0::3], bounds[1::3], bounds[2::3]):
                yield doc, version, start, stop, anchor, text[start:stop]


def _search_bucket(
    batches: Iterator[pa.RecordBatch], length: int, lead: int, step: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans that repeat within a bucket (with a null ``stretch``), then its reversed boundary segments.

    A reversed segment has its bytes in reverse order and its positions negated.
    """
    bucket = _collect_bucket(batches)
    if bucket is None:
        return
    # Identical segments are repeats in full. They are the slowest to sort, so keep one representative of each.
    segment_codes = bucket["stretch"].dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(
        segment_codes, return_index=True, return_counts=True
    )
    duplicates = bucket.select(bucket.schema.names[:-1]).filter(
        counts[segment_codes] > 1
    )
    yield pa.record_batch(
        [*duplicates.columns, pa.nulls(len(duplicates), pa.binary())],
        bucket.schema.names,
    )

    bucket = bucket.take(first_indices)
    data, offsets = to_byte_buffer(bucket["stretch"])
    prefix_lengths = bucket["anchor"].to_numpy()
    buffer_anchors = offsets[:-1] + prefix_lengths
    doc_anchors = bucket["start"].to_numpy() + prefix_lengths
    column_names = bucket.schema.names
    doc_keys = bucket.select(DOCUMENT_KEY)
    repeated_windows, boundary_windows = _match_windows(
        data,
        buffer_anchors,
        prefix_lengths,
        np.diff(offsets) - prefix_lengths,
        length,
        lead,
        step,
    )

    rows, left, right = repeated_windows.bounds()
    span_columns = [
        doc_anchors[rows] - left,
        doc_anchors[rows] + right,
        left,
        pa.nulls(len(rows), pa.binary()),
    ]
    yield pa.record_batch([*doc_keys.take(rows).columns, *span_columns], column_names)

    rows, left, right = boundary_windows.bounds()
    reversed_bytes = [
        data[start:stop][::-1].tobytes()
        for start, stop in zip(
            buffer_anchors[rows] - left, buffer_anchors[rows] + right
        )
    ]
    reversed_columns = [
        -doc_anchors[rows] - right,
        left - doc_anchors[rows],
        right - lead,
        pa.array(reversed_bytes, pa.binary()),
    ]
    yield pa.record_batch(
        [*doc_keys.take(rows).columns, *reversed_columns], column_names
    )


def _collect_bucket(batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch | None:
    """Collect a bucket into one batch, keeping at most two copies of each segment row.

    Range partitioning cannot separate the segments of duplicate rows, and two copies are enough to detect a repeat.
    """
    counts: dict[tuple, int] = {}
    filtered_batches = []
    for batch in batches:
        keep_mask = []
        for segment_key in zip(
            *(
                batch[name].to_numpy().tolist()
                for name in (*DOCUMENT_KEY, "start", "stop")
            )
        ):
            counts[segment_key] = counts.get(segment_key, 0) + 1
            keep_mask.append(counts[segment_key] <= 2)
        filtered_batches.append(batch if all(keep_mask) else batch.filter(keep_mask))
    return (
        pa.Table.from_batches(filtered_batches).combine_chunks().to_batches()[0]
        if counts
        else None
    )


class _WindowExtents:
    """Tracks, for each suffix, how far its selected windows extend to the left and right of the anchor."""

    def __init__(self, count: int):
        self._behind = np.zeros(count, np.int64)
        self._ahead = np.zeros(count, np.int64)

    def add(self, rows: np.ndarray, left: int, right: int) -> None:
        self._behind[rows] = np.maximum(self._behind[rows], left)
        self._ahead[rows] = np.maximum(self._ahead[rows], right)

    def bounds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = np.flatnonzero(self._ahead)
        return rows, self._behind[rows], self._ahead[rows]


def _match_windows(
    data: np.ndarray,
    anchors: np.ndarray,
    prefix_lengths: np.ndarray,
    suffix_lengths: np.ndarray,
    length: int,
    lead: int,
    step: int,
) -> tuple[_WindowExtents, _WindowExtents]:
    """Return the windows duplicated within the bucket, and one copy of each that may also occur in another bucket."""
    suffixes = Substrings(data, anchors, suffix_lengths)
    order = suffixes.sorted_order()
    suffix_lcp = suffixes.common_prefixes(order)
    prefix_lengths = prefix_lengths[order]
    suffix_lengths = suffix_lengths[order]
    prefixes = Substrings(data[::-1], len(data) - anchors[order], prefix_lengths)
    prefix_order = prefixes.sorted_order()
    prefix_lcp = prefixes.common_prefixes(prefix_order)
    prefix_rank = np.argsort(prefix_order)

    repeated_windows = _WindowExtents(len(order))
    boundary_windows = _WindowExtents(len(order))
    for left in range(0, length - lead + 1, step):
        right = length - left
        # In sorted order, strings with a common prefix form runs. The run ids of its two halves identify a window.
        right_run_ids = np.cumsum(suffix_lcp < right)
        left_run_ids = np.cumsum(prefix_lcp < left)
        positions = np.flatnonzero((prefix_lengths >= left) & (suffix_lengths >= right))
        window_keys = (
            right_run_ids[positions] * (len(order) + 1)
            + left_run_ids[prefix_rank[positions]]
        )
        key_order = np.argsort(window_keys, kind="stable")
        positions, (run_starts, run_lengths) = positions[key_order], find_runs(
            window_keys[key_order]
        )
        repeated_windows.add(
            order[positions[np.repeat(run_lengths > 1, run_lengths)]], left, right
        )

        positions = positions[run_starts]
        is_boundary = (right_run_ids[positions] == right_run_ids[0]) | (
            right_run_ids[positions] == right_run_ids[-1]
        )
        boundary_windows.add(order[positions[is_boundary]], left, right)
    return repeated_windows, boundary_windows


def _match_boundary_windows(segments: DataFrame, length: int, step: int) -> DataFrame:
    """Return the spans of the windows that occur more than once among the few boundary segments of each bucket."""
    offset = F.explode(F.sequence(F.lit(0), F.length("stretch") - length, F.lit(step)))
    windows = segments.withColumn("offset", offset).select(
        *DOCUMENT_KEY,
        (F.col("start") + F.col("offset")).alias("start"),
        F.substring("stretch", F.col("offset") + 1, length).alias("content"),
    )
    window_counts = windows.withColumn(
        "copies", F.count("*").over(Window.partitionBy("content"))
    )
    return window_counts.filter("copies > 1").select(
        *DOCUMENT_KEY, "start", F.col("start") + length
    )
