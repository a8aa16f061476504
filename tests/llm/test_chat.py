"""Tests for the chat template and token-budgeted windows. All conversations are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from casetally.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    parse_turns,
    split_markers,
    format_turn_parts,
    unescape,
)
from casetally.llm.chat_windows import WindowBudget, format_conversations
from casetally.llm.queries import BYTE_RANKS_FILE, SCHEMAS, conversation_digests
from casetally.llm.vocabulary import resolve_tokenizer_path
from casetally.session import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.llm.test_byte_bpe import load_tiktoken_encoding
from tests.support import rows

ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"<[\\/]>s\n", "INST", "/s>", "ROLE]"]),
    max_size=8,
).map("".join)


def collect_windows(spark, turns, budget=WindowBudget()):
    turns_df = with_conflicting_columns(
        create_small_df(spark, turns, SCHEMAS["conversations"]), "offset", "section"
    )
    windows_df = format_conversations(
        turns_df.repartition(3), resolve_tokenizer_path(BYTE_RANKS_FILE), budget
    )
    return windows_df.orderBy("conv_id", "first_turn").collect()


def get_loss_span_texts(window) -> list[str]:
    return [unescape(window.text[start:stop]) for start, stop in window.loss_spans]


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        max_size=4,
    )
)
def test_text_and_role_cannot_inject_control_markers(turns):
    assert not any(
        marker in escape(text) for _, text in turns for marker in CONTROL_STRINGS
    )
    assert (
        list(
            parse_turns(
                "".join(part for turn in turns for part in format_turn_parts(*turn))
            )
        )
        == turns
    )


def test_splits_conversation_into_expected_windows(spark):
    # Each turn is one token between two markers, and each window starts with one additional marker.
    messages = [("system", "s"), *zip(["user", "assistant"] * 3, "abcdef")]
    windows = collect_windows(
        spark,
        [(1, i, *turn) for i, turn in enumerate(messages)],
        WindowBudget(13, 1, 5),
    )
    assert [
        (
            window.first_turn,
            window.n_context_turns,
            window.text,
            get_loss_span_texts(window),
        )
        for window in windows
    ] == [
        (0, 0, "<s>[SYS]s[/SYS][INST]a[/INST][REPLY]b</s>", ["b"]),
        (3, 2, "<s>[SYS]s[/SYS][REPLY]b</s>[INST]c[/INST][REPLY]d</s>", ["d"]),
        (5, 2, "<s>[SYS]s[/SYS][REPLY]d</s>[INST]e[/INST][REPLY]f</s>", ["f"]),
    ]


@pytest.mark.parametrize("section_windows", [1, 3, 1000])
def test_long_conversation_satisfies_window_invariants(
    spark, scattered, section_windows
):
    rng = random.Random(0)
    budget = WindowBudget(200, 2, 60, section_windows)
    roles = [
        "system",
        *rng.choices(["user", "assistant", "tool", "system"], [10, 10, 2, 1], k=400),
    ]
    messages = [
        (role, generate_text(i, 1 if role == "system" else rng.choice([0, 1, 2, 3, 8])))
        for i, role in enumerate(roles)
    ]
    messages[200] = ("assistant", generate_text(1, 20_000))
    windows = collect_windows(
        spark, [(1, i, *turn) for i, turn in enumerate(messages)], budget
    )
    encoding = load_tiktoken_encoding(resolve_tokenizer_path(BYTE_RANKS_FILE))

    def count_tokens(formatted: str) -> int:
        parts = split_markers(formatted)
        return len(parts[1::2]) + sum(
            len(encoding.encode_ordinary(part)) for part in parts[::2]
        )

    offset = 0
    for window in windows:
        turns = list(parse_turns(window.text))
        context, new_turns = (
            turns[: window.n_context_turns],
            turns[window.n_context_turns :],
        )
        assert (window.first_turn, new_turns) == (
            offset,
            messages[offset : offset + len(new_turns)],
        )
        assert get_loss_span_texts(window) == [
            text for role, text in new_turns if role == "assistant"
        ]
        assert window.n_tokens == count_tokens(window.text)
        assert (
            window.over_budget
            == (window.n_tokens > budget.tokens)
            == (new_turns == [messages[200]])
        )

        system_turns = [
            turn for turn in messages[:offset] if turn[0] == "system" != new_turns[0][0]
        ][-1:]
        history_candidates = [
            messages[max(offset - count, 0) : offset] for count in (2, 1, 0)
        ]
        token_counts = [
            count_tokens(
                "".join(part for turn in candidate for part in format_turn_parts(*turn))
            )
            for candidate in history_candidates
        ]
        history = next(
            candidate
            for candidate, n_tokens in zip(history_candidates, token_counts)
            if n_tokens <= (0 if window.over_budget else 60)
        )
        assert context == system_turns + [
            turn for turn in history if turn[0] != "system"
        ]
        offset += len(new_turns)
    assert offset == len(messages)


def test_digests_cover_each_turn_once_in_order_for_short_and_sectioned_conversations(
    spark, scattered
):
    def sha256(texts) -> str:
        return hashlib.sha256("".join(texts).encode()).hexdigest()

    lengths = {
        None: 90,
        **{
            conv_id: 120 if conv_id % 10 == 0 else 1 + conv_id % 6
            for conv_id in range(40)
        },
    }
    turns, expected = [], []
    for conv_id, length in lengths.items():
        messages = [
            ("assistant" if i % 2 else "user", f"{conv_id} {i}") for i in range(length)
        ]
        turns += [(conv_id, i, *turn) for i, turn in enumerate(messages)]
        assistant_texts = [text for role, text in messages if role == "assistant"]
        expected.append(
            (
                conv_id,
                length,
                sha256(f"{role}\n{text}\n" for role, text in messages),
                sha256(assistant_texts),
            )
        )
    turns_df = create_small_df(spark, turns, SCHEMAS["conversations"]).repartition(5)
    digests_df = conversation_digests(
        turns_df, WindowBudget(20, 1, 6, section_windows=10)
    )
    assert (
        rows(digests_df, "conv_id", "n_turns", "turns_sha256", "loss_sha256")
        == expected
    )


def test_oversized_turn_of_one_repeated_character_is_not_truncated(spark):
    texts = ["a" * 1_200_000, " " * 1_200_000]
    windows = collect_windows(
        spark, [(1, i, "assistant", text) for i, text in enumerate(texts)]
    )
    assert [
        (window.over_budget, get_loss_span_texts(window)) for window in windows
    ] == [(True, [text]) for text in texts]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    turns = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    turns += [
        (None, -1, None, None),
        *[(2, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)],
    ]
    null_id_window, edge_case_window = collect_windows(spark, turns)
    assert list(parse_turns(null_id_window.text)) == [
        ("", ""),
        *[("user", text) for text in ("a", "a", "b", "last")],
    ]
    assert get_loss_span_texts(edge_case_window) == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


def test_handles_empty_input_and_rejects_invalid_budget(spark):
    assert collect_windows(spark, []) == []
    with pytest.raises(ValueError):
        WindowBudget(tokens=100, history_tokens=100)
