"""Test suffix-array deduplication against a brute-force count of all sliding windows."""

import os
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from casetally.llm.arrays import lengths_to_offsets
from casetally.llm.suffix_dedup import (
    remove_repeated_strings,
    find_repeated_passages,
    find_repeated_spans,
)
from casetally.llm.suffix_sort import Substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    collect_in_input_order,
    generate_text,
    with_conflicting_columns,
)


def reference_remove_repeats(
    texts: list[str | None], length: int
) -> list[bytes | None]:
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        content[i : i + length]
        for content in contents
        for i in range(len(content) - length + 1)
    )
    remainders = []
    for text, content in zip(texts, contents):
        keep_mask = np.ones(len(content), bool)
        for i in range(len(content) - length + 1):
            if window_counts[content[i : i + length]] > 1:
                keep_mask[i : i + length] = False
        remainders.append(
            None
            if text is None
            else np.frombuffer(content, np.uint8)[keep_mask].tobytes()
        )
    return remainders


def reference_passage_spans(
    texts: list[str | None], length: int
) -> list[list[tuple[int, int]]]:
    matches = [
        list(re.finditer(rb"\S+", (text or "").encode().lower())) for text in texts
    ]
    sequences = [[word[0] for word in words] for words in matches]
    windows = [
        [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        for words in sequences
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    spans = []
    for words, doc_windows in zip(matches, windows):
        repeated_positions = {
            i + offset
            for i, window in enumerate(doc_windows)
            if window_counts[window] > 1
            for offset in range(length)
        }
        passages = [
            list(run)
            for is_repeated, run in groupby(
                range(len(words)), repeated_positions.__contains__
            )
            if is_repeated
        ]
        spans.append(
            [(words[run[0]].start(), words[run[-1]].end()) for run in passages]
        )
    return spans


def reference_remove_repeats_and_passages(
    texts: list[str | None], length: int, min_words: int
) -> list[tuple[int, str | None]]:
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        content[i : i + length]
        for content in contents
        for i in range(len(content) - length + 1)
    )
    cleaned = []
    for text, content, passage_spans in zip(
        texts, contents, reference_passage_spans(texts, min_words)
    ):
        substring_spans = [
            (i, i + length)
            for i in range(len(content))
            if window_counts[content[i : i + length]] > 1
        ]
        # Byte 255 never occurs in valid UTF-8, so decoding drops it along with any adjacent partial characters.
        masked = bytearray(content)
        for start, stop in substring_spans + passage_spans:
            masked[start:stop] = b"\xff" * (stop - start)
        cleaned.append(
            (
                masked.count(255),
                None if text is None else masked.decode(errors="ignore"),
            )
        )
    return cleaned


def assert_matches_reference(spark, rows, length, **options):
    result = remove_repeated_strings(
        documents(spark, rows), length, as_bytes=True, **options
    )
    assert collect_in_input_order(result, "remainder") == reference_remove_repeats(
        [text for _, text in rows], length
    )


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=24).map(bytes), max_size=40
    )
)
def test_multikey_quicksort_matches_bytewise_order(strings):
    lengths = np.array([len(string) for string in strings], np.int64)
    substrings = Substrings(
        np.frombuffer(b"".join(strings), np.uint8),
        lengths_to_offsets(lengths)[:-1],
        lengths,
    )
    order = substrings.sorted_order()
    ordered = [strings[i] for i in order]
    assert ordered == sorted(strings)
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *ordered], ordered)
    ]
    assert substrings.common_prefixes(order).tolist() == prefix_lengths


@pytest.mark.parametrize("length", [1, 5, 14, 40])
def test_small_alphabet_texts_in_many_small_buckets(spark, length):
    rng = random.Random(length)
    blocks = [
        "".join(rng.choices("ab\0é", k=rng.randrange(1, length + 2))) for _ in range(7)
    ]
    rows = [
        (doc_id, "".join(rng.choices(blocks, k=rng.randrange(9))))
        for doc_id in range(120)
    ]
    assert_matches_reference(spark, rows, length, bucket_bytes=30 * length)


def test_frequent_passage_is_matched_across_buckets(spark):
    # The passage alone is too short, so each match depends on the bytes before or after it.
    rng = random.Random(1)
    passage = generate_text(0, 60).encode()[:392].decode(errors="ignore")
    padded_passages = (
        "".join(rng.choices("xy", k=9)) + passage + "".join(rng.choices("xy", k=9))
        for _ in range(150)
    )
    rows = [
        (i, generate_text(i + 1, 30) + padded + generate_text(i + 500, 30))
        for i, padded in enumerate(padded_passages)
    ]
    assert_matches_reference(spark, rows, 400, bucket_bytes=8000)


@pytest.mark.parametrize("bucket_bytes", [3000, 1 << 20])
def test_matches_excerpts_of_heavily_duplicated_text(spark, bucket_bytes):
    duplicated_text = generate_text(1, 300)
    excerpts = [
        generate_text(i + 2, 40)
        + duplicated_text[i : i + 410]
        + generate_text(i + 3, 40)
        for i in range(0, 2500, 500)
    ]
    assert_matches_reference(
        spark,
        list(enumerate([duplicated_text] * 20 + excerpts)),
        400,
        bucket_bytes=bucket_bytes,
    )


def test_length_threshold_is_exact_and_matches_do_not_span_documents(spark):
    letters = "".join(random.Random(2).choices("abcdefgh", k=2000))
    at_threshold = letters[:400]
    below_threshold = letters[400:799]
    split_text = letters[800:1200]
    texts = [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
        split_text[:200],
        split_text[200:],
        split_text,
    ]
    result = remove_repeated_strings(
        documents(spark, list(enumerate(texts)), partitions=1)
    )
    assert collect_in_input_order(result, "remainder", "n_removed") == [
        ("12", 400),
        ("34", 400),
        *((text, 0) for text in texts[2:]),
    ]


def test_edge_case_rows_long_texts_and_character_runs(spark):
    long_text = generate_text(3, 30_000)
    duplicated_text = generate_text(4, 90)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text + long_text[1000:1500],
        "a" * 400,
        "b" * 401,
        "x" + "é🙂" * 30_000,
        duplicated_text,
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(5, 80) + duplicated_text),
        (None, generate_text(6, 80)),
        (3, generate_text(7, 80)),
    ]
    assert_matches_reference(
        spark, rows + [(99, generate_text(8, 90))] * 5, 400, bucket_bytes=2000
    )


def test_single_character_run_produces_few_spans(spark):
    assert (
        find_repeated_spans(
            documents(spark, [(1, "a" * 1_000_000)]), 400, 1 << 20
        ).count()
        < 100
    )


def test_drops_partial_characters_and_preserves_input_columns(spark):
    # é and è share their first byte, so the repeat ends in the middle of a character.
    docs = with_conflicting_columns(
        documents(spark, [(1, "0123456789é!"), (2, "0123456789è?")]), "remainder"
    )
    result = remove_repeated_strings(docs, 8)
    assert collect_in_input_order(result, "remainder", "removed_spans") == [
        ("!", [(0, 11)]),
        ("?", [(0, 11)]),
    ]
    assert_input_columns_preserved(result)


def test_empty_input(spark):
    assert remove_repeated_strings(documents(spark, [])).count() == 0


@pytest.mark.parametrize("words", [1, 7, 50])
def test_word_level_passage_matching_in_many_small_buckets(spark, words):
    rng = random.Random(words)
    blocks = [
        rng.choices(["a", "A", "é", "b\0", "cc"], k=rng.randrange(1, words + 2))
        for _ in range(12)
    ]
    sequences = [sum(rng.choices(blocks, k=rng.randrange(5)), []) for _ in range(60)]
    texts = [
        "".join(word + rng.choice([" ", "\n", " \t"]) for word in sequence)
        for sequence in sequences
    ]
    rows = [
        *enumerate(texts),
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, generate_text(1, 55))] * 2,
        (None, generate_text(2, 55)),
    ]
    result = remove_repeated_strings(
        documents(spark, rows), 10_000, words=words, bucket_bytes=200 * words
    )
    assert collect_in_input_order(result, "removed_spans") == reference_passage_spans(
        [text for _, text in rows], words
    )


def test_long_texts_below_word_threshold_are_unchanged(spark):
    texts = [
        " " * 300,
        generate_text(1, 30),
        generate_text(1, 30),
        generate_text(1, 30),
        "\n" * 300,
    ]
    result = remove_repeated_strings(
        documents(spark, list(enumerate(texts)), partitions=1), 1000, words=50
    )
    assert collect_in_input_order(result, "remainder") == texts


def test_finds_passages_throughout_multi_block_text(spark):
    words = generate_text(1, 140_000).split()
    excerpts = [
        words[:50],
        words[65_500:65_560],
        words[70_000:70_049],
        words[131_071:131_121],
        words[-50:],
    ]
    texts = [
        " ".join(words),
        *(" ".join(passage) for passage in excerpts),
        "so " * 70_000,
    ]
    result = find_repeated_passages(
        documents(spark, list(enumerate(texts)), partitions=1), 50, 1 << 20
    )
    expected = [
        (doc_id, *span)
        for doc_id, spans in enumerate(reference_passage_spans(texts, 50))
        for span in spans
    ]
    assert sorted(result.select("doc", "start", "stop").collect()) == expected


def test_word_windows_align_to_hash_boundaries(spark):
    # With this many words adjacent to the shared passage, some of their hashes begin or end with the same byte.
    docs = documents(spark, [(i, f"x{i} a b c y{i}") for i in range(200)])
    spans = (
        find_repeated_spans(docs, 24, 1 << 20, hashed=True)
        .select("start", "stop")
        .distinct()
    )
    assert spans.collect() == [(8, 32)]


def test_reports_substring_and_passage_removal_separately(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "1 a b c d 2",
        "3 A  b c\nd 4",
        "012345678901é! e f g h",
        "012345678901è? e f g h i",
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "cleaned"
    )
    result = remove_repeated_strings(docs, 12, words=4, apart=True, as_bytes=True)
    assert collect_in_input_order(result, "remainder") == reference_remove_repeats(
        texts, 12
    )
    assert collect_in_input_order(
        result, "cleaned.n_removed", "cleaned.remainder"
    ) == reference_remove_repeats_and_passages(texts, 12, 4)
    assert_input_columns_preserved(result)
    with pytest.raises(ValueError, match="needs words"):
        remove_repeated_strings(docs, apart=True)
