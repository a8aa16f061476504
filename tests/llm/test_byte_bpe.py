"""Tests for the SQL byte-level BPE implementation, using tiktoken as the reference."""

import base64
import random

import pytest
import tiktoken

from casetally.llm.byte_bpe import decode_ids, encode_texts
from casetally.llm.queries import BYTE_RANKS_FILE
from casetally.llm.vocabulary import SPLIT_PATTERN, read_ranks, resolve_tokenizer_path
from casetally.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    collect_in_input_order,
    generate_text,
    with_conflicting_columns,
)


def load_tiktoken_encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(path),
        special_tokens={},
    )


def assert_matches_tiktoken(spark, texts, path):
    result = encode_texts(
        documents(spark, [(None, text) for text in texts], partitions=2),
        path,
        round_trip=True,
    )
    encoding = load_tiktoken_encoding(path)
    expected = [
        (encoding.encode_ordinary(text or ""), (text or "").encode()) for text in texts
    ]
    assert collect_in_input_order(result, "ids", "decoded") == expected


@pytest.mark.parametrize("name", [BYTE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(0)
    characters = sorted(set("".join(filter(None, EDGE_CASE_TEXTS))))
    random_texts = [
        "".join(rng.choices([*characters, *"    \n'"], k=rng.randrange(60)))
        for _ in range(400)
    ]
    assert_matches_tiktoken(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *random_texts,
            generate_text(1, 40_000),
            generate_text(1, 9),
            generate_text(1, 9),
        ],
        resolve_tokenizer_path(name),
    )


def test_unicode_splitting_matches_tiktoken(spark):
    characters = [
        chr(code_point)
        for code_point in range(0x33500)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{character}'s" for character in characters[i : i + 512])
        for i in range(0, len(characters), 512)
    ]
    assert_matches_tiktoken(spark, texts, resolve_tokenizer_path(BYTE_RANKS_FILE))


def test_trailing_whitespace_is_tokenized_independently_of_next_document(spark):
    assert_matches_tiktoken(
        spark, ["word\n\n"] * 9, resolve_tokenizer_path(BYTE_RANKS_FILE)
    )


def test_very_long_words(spark):
    rng = random.Random(1)
    random_words = [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("acgt", "etaoinsh", "日本語のテ")
    ]
    repetitive_texts = [
        " " + "a" * 100_000,
        "=" * 20_001,
        " " * 5000,
        "7" * 1025,
        "abc" * 9000,
    ]
    assert_matches_tiktoken(
        spark, random_words + repetitive_texts, resolve_tokenizer_path(BYTE_RANKS_FILE)
    )


def test_vocabulary_with_shuffled_ranks_matches_tiktoken(spark, tmp_path):
    # Use a synthetic vocabulary in which a merge can enable a lower-ranked merge and some tokens are unreachable by merging.
    rng = random.Random(2)
    multibyte_tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randrange(2, 6))).encode() for _ in range(40)}
    )
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *rng.sample(multibyte_tokens, len(multibyte_tokens)),
    ]
    path = tmp_path / "ranks"
    path.write_text(
        "".join(
            f"{base64.b64encode(token).decode()} {rank}\n"
            for rank, token in enumerate(tokens)
        )
    )
    sizes = [*range(60), 127, 128, 129, 255, 256, 257, 513, 700, 1100]
    words = ["".join(rng.choices("ab", k=size)) for size in sizes]
    assert_matches_tiktoken(
        spark, [*words, *(token.decode() for token in multibyte_tokens)], str(path)
    )


def test_unknown_ids_decode_to_null(spark):
    id_lists = [None, [], [64, 65], [64, 60_000], [None], [-1]]
    decoded_df = decode_ids(
        create_small_df(spark, enumerate(id_lists), "row long, ids array<int>"),
        resolve_tokenizer_path(BYTE_RANKS_FILE),
    )
    assert collect_in_input_order(decoded_df, "decoded") == [
        b"",
        b"",
        b"ab",
        None,
        None,
        None,
    ]


def test_preserves_input_columns_and_handles_empty_input(spark):
    path = resolve_tokenizer_path(BYTE_RANKS_FILE)
    result = encode_texts(
        with_conflicting_columns(documents(spark, [(1, None), (2, "")]), "ids"), path
    )
    assert collect_in_input_order(result, "ids") == [[], []]
    assert_input_columns_preserved(result)
    assert encode_texts(documents(spark, []), path).collect() == []
