"""Split batches of texts into words."""

import re

import numpy as np
import pyarrow as pa
import xxhash

from casetally.llm.arrays import to_binary_array, to_byte_buffer, lengths_to_offsets


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


class WordBatch:
    """The words of a batch of texts, with ASCII letters lowercased. A word is a maximal run of ``word_bytes``.

    Attributes:
        values: All words, in order.
        offsets: The offsets into ``values`` that delimit each text's words.
        starts: Each word's byte offset within its text.
        lengths: Each word's length in bytes.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes):
        data, text_offsets = to_byte_buffer(texts)
        lowered = data.tobytes().lower()
        in_word = np.frombuffer(b"\0" + lowered.translate(word_bytes) + b"\0", bool)
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        boundaries = prev_in_word != next_in_word
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        starts = boundaries[next_in_word[boundaries]]
        stops = boundaries[prev_in_word[boundaries]]

        self.lengths = stops - starts
        self.values = to_binary_array(
            np.frombuffer(lowered, np.uint8)[in_word[1:-1]],
            lengths_to_offsets(self.lengths),
        )
        self.offsets = np.searchsorted(starts, text_offsets)
        self.starts = starts - np.repeat(text_offsets[:-1], np.diff(self.offsets))

    def digests(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        dict_array = self.values.dictionary_encode()
        distinct_hashes = b"".join(
            map(
                xxhash.xxh3_64_digest,
                dict_array.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        return np.frombuffer(distinct_hashes, np.uint64)[dict_array.indices.to_numpy()]

    def text_indices(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
