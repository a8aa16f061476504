"""A Bloom filter over test-item n-grams that rules out most uncontaminated documents without running an automaton."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.llm.arrays import splitmix64, iter_text_slices
from casetally.llm.words import WordBatch

# Each n-gram sets _BITS bits in each of _SLOTS 64-bit slots.
_BITS, _SLOTS = 4, 4


@dataclass(frozen=True)
class WindowFilter:
    """A Bloom filter of word n-grams. It has no false negatives; saturation only raises the false positive rate.

    Attributes:
        slots: The bit array, stored as 64-bit integers.
        widths: A bitmask of the indexed n-gram lengths, with bit ``n`` set if any n-gram has ``n`` words.
    """

    slots: np.ndarray
    widths: int

    def suspects(self, words: WordBatch) -> np.ndarray:
        """Return a boolean mask of the texts that may contain an indexed n-gram."""
        is_candidate = np.zeros(len(words.offsets) - 1, bool)
        for width, text_indices, hashes in _iter_ngram_hashes(
            words, self.widths.bit_length() - 1
        ):
            if self.widths >> width & 1:
                for probe in range(_SLOTS):
                    slot_indices, masks = _probe(hashes, probe, len(self.slots))
                    is_present = self.slots[slot_indices] & masks == masks
                    text_indices = text_indices[is_present]
                    hashes = hashes[is_present]
                is_candidate[text_indices] = True
        return is_candidate


def build_filter(
    items: DataFrame, word_bytes: bytes, window: int, size: int
) -> WindowFilter:
    """Build a filter of ``size`` bytes over the ``window``-word n-grams of ``text``. Shorter texts are indexed whole.

    The bits are computed on the executors, and only the aggregated slots are collected to the driver.
    """
    # Cap the n-gram length so that the width bitmask fits in one integer. Longer windows match on their sub-n-grams.
    window, num_slots = min(window, 62), max(size // 8, 1)

    def compute_slot_masks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_slices(batch["text"] for batch in batches):
            words = WordBatch(chunk, word_bytes)
            widths = np.diff(words.offsets).clip(max=window)
            for width, text_indices, hashes in _iter_ngram_hashes(words, window):
                for probe in range(_SLOTS):
                    indices, masks = _probe(
                        hashes[widths[text_indices] == width], probe, num_slots
                    )
                    yield pa.record_batch(
                        {
                            "slot": indices,
                            "bits": masks,
                            "width": np.full(len(indices), 1 << width),
                        }
                    )

    slot_table = (
        items.select("text")
        .mapInArrow(compute_slot_masks, "slot long, bits long, width long")
        .groupBy("slot")
        .agg(F.bit_or("bits").alias("bits"), F.bit_or("width").alias("widths"))
        .toArrow()
    )
    slots = np.zeros(num_slots, np.int64)
    slots[slot_table["slot"].to_numpy()] = slot_table["bits"].to_numpy()
    return WindowFilter(
        slots, int(np.bitwise_or.reduce(slot_table["widths"].to_numpy()))
    )


def _iter_ngram_hashes(
    words: WordBatch, max_width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each width up to ``max_width`` with the text indices and hashes of its n-grams, which never span texts."""
    word_hashes = hashes = words.digests()
    text_indices = words.text_indices()
    for width in range(1, max_width + 1):
        starts = np.flatnonzero(
            text_indices[: len(hashes)] == text_indices[width - 1 :]
        )
        yield width, text_indices[starts], hashes[starts]
        hashes = splitmix64(hashes[:-1]) + word_hashes[width:]


def _probe(
    hashes: np.ndarray, probe: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot index and bitmask of each hash for the given probe."""
    probe_hashes = splitmix64(hashes + np.uint64(probe)).view(np.int64)
    masks = np.bitwise_or.reduce(
        [1 << (probe_hashes >> 6 * i & 63) for i in range(_BITS)]
    )
    return (probe_hashes >> 6 * _BITS) % num_slots, masks
