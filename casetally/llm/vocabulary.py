"""Tokenizer file loading, and cached encoding that tokenizes each distinct word once per partition."""

import base64
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from casetally.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    find_runs,
)

# The pre-tokenization regex that byte-level BPE vocabularies of about 50,000 tokens were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that cannot start a UTF-8 whitespace character. All non-ASCII whitespace starts with one of the four listed.
_IS_NON_SPACE_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

Encoder = Callable[[pa.Array], pa.ListArray]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file, in which each line holds a base64-encoded token and its rank."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def compile_split_pattern() -> re.Pattern:
    """Compile :data:`SPLIT_PATTERN` with its character classes expanded to the code point ranges tiktoken uses.

    Each Unicode version adds thousands of letters, and regex engines follow different versions.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}

    def expand_char_class(name: str) -> str:
        matcher = tiktoken.Encoding(
            name, pat_str=name, mergeable_ranks=byte_ranks, special_tokens={}
        )
        codepoints = np.frombuffer(
            bytes(matcher.encode_ordinary(all_chars)).decode().encode("utf-32-le"),
            "<u4",
        )
        runs = zip(*find_runs(codepoints - np.arange(len(codepoints))))
        return "".join(
            f"\\U{codepoints[start]:08x}-\\U{codepoints[start + length - 1]:08x}"
            for start, length in runs
        )

    class_ranges = {
        name: expand_char_class(name) for name in (r"\s", r"\p{L}", r"\p{N}")
    }
    pattern = SPLIT_PATTERN.replace(
        "".join(class_ranges), "".join(class_ranges.values())
    )
    for name, ranges in {r"\S": "^" + class_ranges[r"\s"], **class_ranges}.items():
        pattern = pattern.replace(name, f"[{ranges}]")
    return re.compile(pattern)


class CachingEncoder:
    """An encoder that calls ``encode`` only on cache misses. It caches up to ``capacity`` bytes and never evicts."""

    def __init__(self, encode: Encoder, capacity: int = 48 << 20):
        self._encode, self._capacity = encode, capacity
        self._strings = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, strings: pa.Array) -> pa.ListArray:
        dict_array = strings.dictionary_encode()
        dict_indices = (
            pc.index_in(self._strings, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1, np.int32)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )

        misses = np.flatnonzero(cache_indices < 0)
        ids = self._ids
        if len(misses):
            new_strings = dict_array.dictionary.take(misses)
            cache_indices[misses] = len(ids) + np.arange(len(new_strings))
            ids = pa.concat_arrays([ids, self._encode(new_strings)])
            if self._strings.nbytes + ids.nbytes <= self._capacity:
                self._strings, self._ids = (
                    pa.concat_arrays([self._strings, new_strings]),
                    ids,
                )
        return ids.take(cache_indices[dict_array.indices.to_numpy()])


def encode_by_segments(texts: pa.Array, encode: Encoder) -> pa.ListArray:
    """Encode texts in roughly word-sized segments, which repeat far more often than texts. A null yields no ids.

    Texts are split before a space or around a newline that precedes a word, and between a letter and a period or
    comma. The ids match those of the whole text if the tokenizer also splits there, as :data:`SPLIT_PATTERN` does.
    """
    data, offsets = to_byte_buffer(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = True
    spaces, newlines = (np.flatnonzero(data[:-1] == ord(char)) for char in " \n")
    spaces, newlines = (
        idx[_IS_NON_SPACE_BYTE[data[idx + 1]] & ~is_start[idx + 1]]
        for idx in (spaces, newlines)
    )
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    for idx in (
        spaces,
        newlines,
        newlines + 1,
        punctuation[_IS_ASCII_LETTER[data[punctuation - 1]]],
    ):
        is_start[idx] = True
    segment_offsets = np.flatnonzero(is_start)
    return concat_lists(
        encode(to_binary_array(data, segment_offsets)),
        np.searchsorted(segment_offsets, offsets),
    )


def concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets``."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[group_offsets])
