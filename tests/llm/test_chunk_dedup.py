"""Tests for content-defined chunk deduplication, using a byte-by-byte gear hash as the reference."""

import numpy as np
import pyarrow as pa

from casetally.llm.arrays import to_byte_buffer
from casetally.llm.chunk_dedup import (
    GEAR_TABLE,
    GEAR_SHIFT,
    GEAR_WINDOW,
    find_chunk_boundaries,
    remove_repeated_chunks,
)
from casetally.llm.spans import merge_spans, split_around_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    collect_in_input_order,
    generate_text,
    with_conflicting_columns,
)


def plain_bounds(content: bytes, radius: int = 20, max_chunk: int = 256) -> list[int]:
    rolling_hash, hashes = 0, [None]
    for byte, next_byte in zip(content, content[1:]):
        rolling_hash = ((rolling_hash << GEAR_SHIFT) + int(GEAR_TABLE[byte])) % 2**32
        hashes.append(2**32 if 0x80 <= next_byte < 0xC0 else rolling_hash)
    cut_points = [
        pos
        for pos in range(radius + GEAR_WINDOW, len(content) - radius)
        if hashes[pos]
        < min(hashes[pos - radius : pos] + hashes[pos + 1 : pos + radius + 1])
    ]
    bounds = {0, *cut_points, len(content)}
    for start, stop in zip([0, *cut_points], [*cut_points, len(content)]):
        for pos in range(start + max_chunk, stop, max_chunk):
            bounds.add(len(content[:pos].decode(errors="ignore").encode()))
    return sorted(bounds)


def split_into_chunks(*texts: str | None) -> list[bytes]:
    data, offsets = to_byte_buffer(pa.array(texts, pa.string()))
    bounds = find_chunk_boundaries(data, offsets, 20, 256)
    return [chunk.tobytes() for chunk in np.split(data, bounds[1:-1])]


def test_batch_chunking_matches_per_document_reference():
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 15_000),
        "a" * 1000,
        "x" + "🙂" * 500,
        generate_text(2, 40),
    ]
    contents = [(text or "").encode() for text in texts]
    bounds = map(plain_bounds, contents)
    expected = [
        content[start:stop]
        for content, doc_bounds in zip(contents, bounds)
        for start, stop in zip(doc_bounds, doc_bounds[1:])
    ]
    assert split_into_chunks(*texts) == expected
    assert max(map(len, expected)) <= 256 + 3


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(3, 2000)
    assert (
        len(
            set(split_into_chunks(text))
            - set(split_into_chunks(text[:5000] + "an insertion" + text[5000:]))
        )
        <= 3
    )


def test_duplicate_removal_matches_sequential_reference(spark):
    passage = generate_text(4, 60)
    texts = [
        generate_text(5, 50) + passage,
        *EDGE_CASE_TEXTS,
        passage + generate_text(6, 50),
        generate_text(7, 9) + passage * 3,
        "é" * 3000,
    ]
    texts += [generate_text(8, 20_000), texts[0]]
    seen, expected = set(), []
    for text in texts:
        content, duplicate_spans = (text or "").encode(), []
        bounds = plain_bounds(content)
        for start, stop in zip(bounds, bounds[1:]):
            if content[start:stop] in seen:
                duplicate_spans.append((start, stop))
            seen.add(content[start:stop])
        removed_spans = [
            (start, stop)
            for start, stop in merge_spans(duplicate_spans)
            if stop - start >= 96
        ]
        expected.append(
            text and b"".join(split_around_spans(content, removed_spans)).decode()
        )
    remainders = collect_in_input_order(
        remove_repeated_chunks(documents(spark, list(enumerate(texts))), min_run=96),
        "remainder",
    )
    assert remainders == expected
    assert (remainders[0], remainders[-2], remainders[-1]) == (texts[0], texts[-2], "")


def test_detects_fifty_word_duplicates_at_any_offset(spark):
    originals = [
        generate_text(1000 + i, 40)
        + generate_text(i, 51, vocabulary=300)
        + generate_text(2000 + i, 40)
        for i in range(100)
    ]
    shifted_copies = [
        generate_text(3000 + i, i)
        + generate_text(i, 51, vocabulary=300)
        + generate_text(4000 + i, 7)
        for i in range(100)
    ]
    removed_counts = collect_in_input_order(
        remove_repeated_chunks(
            documents(spark, list(enumerate(originals + shifted_copies)))
        ),
        "n_removed",
    )
    assert not any(removed_counts[:100])
    assert all(removed_counts[100:])


def test_handles_null_and_duplicate_ids_and_preserves_input_columns(spark):
    text = generate_text(9, 80)
    other_text = generate_text(10, 80)
    docs = documents(
        spark, [(1, text), (None, text), (2, other_text), (2, other_text), (2, text)]
    )
    result = remove_repeated_chunks(
        with_conflicting_columns(docs, "n_removed", "owner")
    )
    assert collect_in_input_order(result, "remainder") == [
        "",
        text,
        other_text,
        other_text,
        "",
    ]
    assert_input_columns_preserved(result)


def test_handles_empty_input(spark):
    assert remove_repeated_chunks(documents(spark, [])).count() == 0
