"""Tests for the suffix automaton and decontamination, using a brute-force window search as the reference."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from casetally.llm import decontamination
from casetally.llm.decontamination import decontaminate
from casetally.llm.suffix_automaton import SuffixAutomaton
from casetally.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    collect_in_input_order,
    generate_text,
    with_conflicting_columns,
)

TOKENS = st.lists(st.integers(0, 2), max_size=12)


def create_items_df(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_window_matches(
    stream: tuple, items: list[tuple], width: int
) -> set[tuple]:
    """Return ``(start, stop, item_id)`` for every occurrence of an item's window in the token stream."""
    item_ids_by_window = {}
    for item_id, tokens in items:
        for i in range(max(len(tokens) - width + 1, min(len(tokens), 1))):
            item_ids_by_window.setdefault(tuple(tokens[i : i + width]), set()).add(
                item_id
            )
    spans = (
        (i, i + size)
        for size in set(map(len, item_ids_by_window))
        for i in range(len(stream) - size + 1)
    )
    return {
        (start, stop, item_id)
        for start, stop in spans
        for item_id in item_ids_by_window.get(stream[start:stop], ())
    }


def reference_contamination_stats(
    text: str | None, items: list[tuple], width: int = 13
) -> tuple:
    words = tokenize(text)
    matches = reference_window_matches(
        words, [(item_id, tokenize(item_text)) for item_id, item_text in items], width
    )
    n_hit = len({pos for start, stop, _ in matches for pos in range(start, stop)})
    return (
        len(words),
        n_hit,
        sorted({str(item_id) for *_, item_id in matches if item_id is not None}),
        0 < len(words) <= 20 * n_hit,
    )


@given(
    st.lists(TOKENS, max_size=5),
    st.lists(st.integers(0, 3), max_size=30),
    st.integers(1, 6),
)
def test_automaton_finds_longest_matches_and_all_windows(items, stream, width):
    automaton = SuffixAutomaton(enumerate(items), width)
    for stop, (_, match_length) in enumerate(automaton.longest_matches(stream), 1):
        suffix_match_lengths = (
            stop - start
            for start in range(stop)
            if any(bytes(stream[start:stop]) in bytes(item) for item in items)
        )
        assert match_length == next(suffix_match_lengths, 0)
    matches = {
        (start, stop, item_id)
        for start, stop, state in automaton.windows_in(stream)
        for item_id in automaton.items_at[state]
    }
    assert matches == reference_window_matches(
        tuple(stream), list(enumerate(items)), width
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 700}, {"shard_bytes": 700, "filter_bytes": 8}],
    ids=str,
)
def test_results_match_brute_force_with_single_or_multiple_shards(spark, sizes):
    rng = random.Random(0)
    items = [
        (9, generate_text(1, 30)),
        (10, generate_text(1, 20)),
        (10, generate_text(1, 20)),
        (None, generate_text(2, 15)),
        (4, None),
        (5, "?!"),
    ]
    items += [
        (6, "It's"),
        (7, "École"),
        (8, generate_text(3, 40)),
        (11, generate_text(4, 13)),
        (11, generate_text(5, 12)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(6, 30_000)} {generate_text(4, 13)}",
        generate_text(4, 13).replace(" ", "-\n").replace("a", "A"),
    ]
    for i in range(60):
        words = (rng.choice(items)[1] or "").split()[rng.randrange(3) :][
            : rng.randrange(10, 25)
        ]
        texts.append(
            " ".join(
                [
                    generate_text(100 + i, rng.randrange(200)),
                    *words,
                    generate_text(200 + i, rng.randrange(200)),
                ]
            )
        )
    result = decontaminate(
        documents(spark, list(enumerate(texts))), create_items_df(spark, items), **sizes
    )
    assert collect_in_input_order(
        result, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [reference_contamination_stats(text, items) for text in texts]


def test_shards_scan_only_documents_with_matching_window(spark, monkeypatch):
    scanned_ids = []
    original_scan = decontamination._scan

    def scan_spy(docs, shard):
        scanned_ids.append(collect_in_input_order(docs, "doc_id"))
        return original_scan(docs, shard)

    monkeypatch.setattr(decontamination, "_scan", scan_spy)
    items = [*((i, generate_text(i, 40)) for i in range(30)), (30, "a short item")]
    texts = [
        f"{generate_text(50, 9)} {generate_text(3, 13)}",
        "A short item!",
        "a short",
        "item",
        *EDGE_CASE_TEXTS,
    ]
    texts += [generate_text(100 + i, 100) for i in range(50)]
    result = decontaminate(
        documents(spark, list(enumerate(texts)), 1),
        create_items_df(spark, items),
        shard_bytes=6000,
    )
    assert collect_in_input_order(result, "n_hit") == [13, 3, *[0] * (len(texts) - 2)]
    assert scanned_ids == [[0, 1]] * 3


def test_item_larger_than_shard_has_no_missed_or_spurious_matches(spark):
    words = generate_text(1, 120).upper().split()
    items = [(1, ", ".join(words)), (2, "few" + "." * 1500 + "words")]
    texts = [
        " ".join(words[i : i + width]) for i in range(120) for width in (12, 13)
    ] + ["few words", "few"]
    result = decontaminate(
        documents(spark, list(enumerate(texts))),
        create_items_df(spark, items),
        shard_bytes=1200,
    )
    expected = [reference_contamination_stats(text, items) for text in texts]
    assert (
        collect_in_input_order(result, "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )


@pytest.mark.parametrize("shard_bytes", [1 << 20, 10])
def test_removes_matched_spans_without_crossing_document_boundaries(spark, shard_bytes):
    rows = [
        (1, "Él said: One, two; THREE! Done."),
        (1, "one two"),
        (None, "three"),
        (2, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows, partitions=1), "hit_spans", "item_ids", "remainder"
    )
    result = decontaminate(
        docs,
        create_items_df(spark, [(1, "one two three")]),
        min_percent=50,
        shard_bytes=shard_bytes,
    )
    expected = [
        ("Él said: ! Done.", True),
        ("one two", False),
        ("three", False),
        (None, False),
    ]
    assert collect_in_input_order(result, "remainder", "contaminated") == expected
    assert_input_columns_preserved(result)


def test_handles_empty_benchmark_and_empty_input(spark):
    empty_items_df = create_items_df(spark, [])
    assert collect_in_input_order(
        decontaminate(documents(spark, [(1, "a b")]), empty_items_df),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
    assert (
        decontaminate(documents(spark, []), create_items_df(spark, [(1, "a")])).count()
        == 0
    )
    assert (
        decontaminate(
            documents(spark, []), create_items_df(spark, [(1, "a b")]), shard_bytes=2
        ).count()
        == 0
    )
