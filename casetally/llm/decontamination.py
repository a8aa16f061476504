"""Detect and remove test set passages in training documents.

The test items are compiled into a suffix automaton, and each task streams the words of its documents through it. The
corpus is never shuffled. A test set too large for one automaton is split into shards. A prefilter built from all of
their word windows then selects the candidate documents, and only those are scanned with each shard's automaton. The
corpus is therefore read at most twice, regardless of the number of shards.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.llm.arrays import (
    to_byte_buffer,
    find_runs,
    slice_by_size,
    iter_text_slices,
)
from casetally.llm.frames import batch_udf, checkpoint, store, with_struct_fields
from casetally.llm.spans import (
    ARROW_SPANS_TYPE,
    SPANS_TYPE,
    Span,
    merge_spans,
    split_around_spans,
)
from casetally.llm.suffix_automaton import SuffixAutomaton
from casetally.llm.text_measures import let
from casetally.llm.window_filter import build_filter
from casetally.llm.words import WordBatch, build_byte_class_table
from casetally.operators.ordering import scan_in_order

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD_BYTES = build_byte_class_table(_WORD_PATTERN.encode())
_CONTAMINATION_SCHEMA = f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>, remainder string"


@dataclass(frozen=True)
class _BenchmarkShard:
    """A shard of test items: their distinct words and a suffix automaton over the word indices."""

    vocabulary: pa.Array
    automaton: SuffixAutomaton


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = 1 << 20,
    filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Flag the words in each document that overlap with test items, ignoring punctuation and ASCII case.

    Each row is evaluated on its text alone, so ids and duplicate rows do not affect the result. A null text has no
    words and stays null. Items without words match nothing. Items with the same ``item_id`` are listed once, and an
    item with a null ``item_id`` still matches words but is not listed.

    Args:
        docs: Input documents.
        items: Test items, with ``item_id`` and ``text`` columns.
        window: N-gram length. A word is a hit if it is part of a match with this many consecutive words of an item,
            or with the whole of a shorter item.
        min_percent: Coverage threshold. A document is contaminated if at least this percentage of its words are hits.
        shard_bytes: Maximum size of the item text broadcast as one automaton, not counting the shard's last item.
            Longer items are split into overlapping chunks.
        filter_bytes: Maximum size of the prefilter. False positives stay rare with about one filter byte per two
            bytes of item text. Neither size limit affects the result.

    Returns:
        ``docs`` with ``n_words``, ``n_hit``, ``hit_spans`` (in bytes), ``item_ids`` (sorted as strings),
        ``remainder`` (the text with the spans removed) and ``contaminated``.
    """
    if window < 1:
        raise ValueError("window must be positive")
    broadcast = docs.sparkSession.sparkContext.broadcast
    item_chunks = F.explode(_split_item_text(F.col("text"), window, shard_bytes))
    items = (
        items.dropna(subset="text")
        .select(F.col("item_id").cast("string"), item_chunks.alias("text"))
        .distinct()
    )
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    empty_result = F.struct(F.lit(0), F.lit(0), F.array(), F.array(), F.lit(None)).cast(
        f"struct<{_CONTAMINATION_SCHEMA}>"
    )
    result_df = with_struct_fields(docs, empty_result)

    if total_bytes <= shard_bytes:
        result_df = _scan(result_df, broadcast(_build_shard(items.toArrow(), window)))
    else:
        prefiltered_df = _prefilter_documents(
            result_df,
            broadcast(
                build_filter(items, _WORD_BYTES, window, min(total_bytes, filter_bytes))
            ),
        )
        candidates_df = prefiltered_df.filter(F.isnull("n_hit"))
        for shard in _split_into_shards(items, total_bytes, shard_bytes):
            candidates_df = _scan(
                store(candidates_df), broadcast(_build_shard(shard.toArrow(), window))
            )
        result_df = prefiltered_df.filter(F.isnotnull("n_hit")).union(candidates_df)
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )
    return result_df.withColumns(
        {"remainder": F.coalesce("remainder", "text"), "contaminated": is_contaminated}
    )


def _split_item_text(text: Column, window: int, shard_bytes: int) -> Column:
    """Split an oversized item into overlapping chunks with exactly the same windows. Smaller items are kept whole."""
    step = max(shard_bytes // 32, window)

    def chunk_words(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - window + 1, F.lit(1)), F.lit(step)
        )
        return F.transform(
            starts,
            lambda start: F.array_join(F.slice(words, start, step + window - 1), " "),
        )

    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    return F.when(
        F.octet_length(text) > shard_bytes, let(words, chunk_words)
    ).otherwise(F.array(text))


def _split_into_shards(
    items: DataFrame, total: int, shard_bytes: int
) -> list[DataFrame]:
    hashed_df = items.withColumn("draw", F.xxhash64("item_id", "text"))
    offsets_df = checkpoint(
        scan_in_order(
            hashed_df, ["draw"], total_before={"offset": F.octet_length("text")}
        )
    )
    return [
        offsets_df.filter(F.col("offset").between(start, start + shard_bytes - 1))
        for start in range(0, total, shard_bytes)
    ]


def _build_shard(items: pa.Table, window: int) -> _BenchmarkShard:
    words = WordBatch(items["text"].combine_chunks(), _WORD_BYTES)
    encoded = words.values.dictionary_encode()
    tokens = (
        item_tokens.tolist()
        for item_tokens in np.split(encoded.indices.to_numpy(), words.offsets[1:-1])
    )
    return _BenchmarkShard(
        encoded.dictionary,
        SuffixAutomaton(zip(items["item_id"].to_pylist(), tokens), window),
    )


def _prefilter_documents(docs: DataFrame, window_filter: Broadcast) -> DataFrame:
    """Count words and set ``n_hit`` to 0 where the filter rules out a match, or to null for candidate documents."""

    def prefilter_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            words = WordBatch(texts, _WORD_BYTES)
            hit_counts = pa.array(
                np.zeros(len(texts), np.int64), mask=window_filter.value.suspects(words)
            )
            yield pa.StructArray.from_arrays(
                [pa.array(np.diff(words.offsets)), hit_counts], ["n_words", "n_hit"]
            )

    return with_struct_fields(
        docs, batch_udf(prefilter_batches, "n_words long, n_hit long")("text")
    )


def _scan(docs: DataFrame, shard: Broadcast) -> DataFrame:
    """Scan documents against one shard and merge its matches with those from previous shards."""

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slice_by_size(
                batch, to_byte_buffer(batch.field("text"))[1], 1 << 20
            ):
                yield _find_contamination(*rows.flatten(), shard.value)

    return with_struct_fields(
        docs,
        batch_udf(scan_batches, _CONTAMINATION_SCHEMA)(
            F.struct("text", "hit_spans", "item_ids")
        ),
    )


def _find_contamination(
    texts: pa.Array,
    previous_spans: pa.Array,
    previous_ids: pa.Array,
    shard: _BenchmarkShard,
) -> pa.StructArray:
    words = WordBatch(texts, _WORD_BYTES)
    spans = [
        [(span["start"], span["stop"]) for span in row]
        for row in previous_spans.to_pylist()
    ]
    item_ids = previous_ids.to_pylist()
    for row, (hits, states) in _find_window_matches(words, shard).items():
        spans[row] = merge_spans(spans[row] + hits)
        item_ids[row] = sorted(
            set(item_ids[row]).union(
                *(shard.automaton.items_at[state] for state in states)
            )
            - {None}
        )

    hit_counts = np.zeros(len(texts), np.int64)
    remainders = [None] * len(texts)
    for row, row_spans in enumerate(spans):
        if row_spans:
            starts = words.starts[words.offsets[row] : words.offsets[row + 1]]
            hit_counts[row] = np.diff(np.searchsorted(starts, row_spans)).sum()
            remainders[row] = b"".join(
                split_around_spans(texts[row].as_buffer().to_pybytes(), row_spans)
            )
    fields = {
        "n_words": pa.array(np.diff(words.offsets)),
        "n_hit": pa.array(hit_counts),
        "hit_spans": pa.array(spans, ARROW_SPANS_TYPE),
        "item_ids": pa.array(item_ids, pa.list_(pa.string())),
        "remainder": pa.array(remainders, pa.binary()).view(pa.string()),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _find_window_matches(
    words: WordBatch, shard: _BenchmarkShard
) -> dict[int, tuple[list[Span], set[int]]]:
    """Map the index of each text with matches to the byte spans and automaton states of its matching windows."""
    tokens = pc.index_in(words.values, shard.vocabulary).fill_null(-1).to_numpy()
    # An out-of-vocabulary word resets the automaton, so short runs between such words can be skipped.
    row_indices = np.where(tokens >= 0, words.text_indices(), -1)
    run_starts, run_lengths = find_runs(row_indices)
    is_candidate = (row_indices[run_starts] >= 0) & (
        run_lengths >= shard.automaton.shortest_window
    )

    matches = defaultdict(lambda: ([], set()))
    word_ends = words.starts + words.lengths
    for run_start, run_length in zip(
        run_starts[is_candidate].tolist(), run_lengths[is_candidate].tolist()
    ):
        for start, stop, state in shard.automaton.windows_in(
            tokens[run_start : run_start + run_length].tolist()
        ):
            hits, states = matches[int(row_indices[run_start])]
            hits.append(
                (
                    int(words.starts[run_start + start]),
                    int(word_ends[run_start + stop - 1]),
                )
            )
            states.add(state)
    return matches
