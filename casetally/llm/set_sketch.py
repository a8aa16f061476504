"""Word shingle hashing and SetSketch similarity estimation (Ertl, 2021)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from casetally.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from casetally.llm.words import WordBatch, build_byte_class_table

_WORD_BYTES = build_byte_class_table(rb"[^\x20\x09-\x0D]")
# Fixed-point scale for arrival times. They are summed as integers so that rounding does not depend on the batch.
_TICKS = 2.0**44


def hash_shingles(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles, ignoring ASCII case.

    A text with fewer words produces a single shingle. A text that is null or has no words produces none.
    """
    words = WordBatch(texts, _WORD_BYTES)
    word_counts = np.diff(words.offsets)

    # Zero-pad each text so that a short one still fills a whole shingle.
    starts = words.offsets[:-1] + shingle_size * np.arange(len(word_counts))
    padded = np.zeros(
        len(words.values) + shingle_size * (len(word_counts) + 1), np.uint64
    )
    padded[concat_ranges(starts, word_counts)] = words.digests()
    hashes = padded[:-shingle_size]
    for offset in range(1, shingle_size):
        hashes = splitmix64(hashes) + padded[offset : offset - shingle_size]

    shingle_sets = []
    for start, n_words in zip(starts.tolist(), word_counts.tolist()):
        sorted_hashes = np.sort(
            hashes[start : start + max(n_words - shingle_size + 1, min(n_words, 1))]
        )
        shingle_sets.append(
            np.append(
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            )
        )
    return shingle_sets


@dataclass(frozen=True)
class SetSketch:
    """Builds and compares sketches of ``size`` 16-bit registers.

    Each element generates an exponentially distributed value with the given ``rate`` for each register. The register
    stores the minimum, quantized to a power of ``base`` and clipped to its range. The probability that two sets match
    in a register is at least their Jaccard similarity.
    """

    size: int
    base: float = 1.001
    rate: float = 20.0

    def registers(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one row of registers per set of hashes. An empty set produces all zeros.

        Each element draws its values in ascending order, as Poisson arrivals that are each assigned to a random
        register. It stops once it cannot lower any register's minimum, so a large set costs about one draw per element.
        """
        set_sizes = np.array([len(elements) for elements in sets])
        min_arrivals = np.full(
            (len(sets), self.size), np.iinfo(np.uint64).max, np.uint64
        )
        seeds = np.concatenate(sets).view(np.int64)
        set_idx = np.repeat(np.arange(len(sets)), set_sizes)
        last_arrivals = np.zeros(len(seeds), np.uint64)
        while len(seeds):
            n_active = find_runs(set_idx)[1]
            n_draws = np.repeat(-(-self.size // n_active), n_active).clip(
                max=-(-2 * self.size // set_sizes[set_idx])
            )
            random_bits = splitmix64(concat_ranges(seeds, n_draws).view(np.uint64))
            uniform = ((random_bits >> np.uint64(20)).view(np.int64) + 1) * 2.0**-44
            gaps = (np.log(uniform) * -_TICKS).astype(np.int64).view(np.uint64)
            register_idx = (random_bits.view(np.int64) & 0xFFFFF) * self.size >> 20

            offsets = lengths_to_offsets(n_draws)
            arrivals = np.cumsum(gaps)
            arrivals += np.repeat(
                last_arrivals + gaps[offsets[:-1]] - arrivals[offsets[:-1]], n_draws
            )
            np.minimum.at(
                min_arrivals.reshape(-1),
                np.repeat(set_idx * self.size, n_draws) + register_idx,
                arrivals,
            )
            last_arrivals = arrivals[offsets[1:] - 1]
            is_active = last_arrivals < min_arrivals.max(axis=1)[set_idx]
            seeds = (seeds + n_draws)[is_active]
            set_idx = set_idx[is_active]
            last_arrivals = last_arrivals[is_active]

        values = (min_arrivals + 1.0) / (_TICKS * self.size * self.rate)
        levels = np.floor(1 - np.log(values) / math.log(self.base)).clip(0, 0xFFFF)
        return (levels * (set_sizes > 0)[:, None]).astype("<u2")

    @staticmethod
    def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the registers of the union of two sets."""
        return np.maximum(first, second)

    def similarity(
        self, n_greater: np.ndarray, n_less: np.ndarray, size_fraction: np.ndarray
    ) -> np.ndarray:
        """Return the maximum-likelihood estimate of Jaccard similarity, using the closed form for a base near 1.

        Args:
            n_greater: Number of registers in which the first set has the larger value.
            n_less: Number of registers in which the first set has the smaller value.
            size_fraction: Size of the first set divided by the sum of both sizes.
        """
        other_fraction = 1 - size_fraction
        first_term = size_fraction**2 * (self.size - n_greater)
        second_term = other_fraction**2 * (self.size - n_less)
        root = np.sqrt(
            (first_term - second_term) ** 2
            + 4 * n_greater * n_less * (size_fraction * other_fraction) ** 2
        )
        return (first_term + second_term - root) / (
            2 * self.size * size_fraction * other_fraction
        )

    def log_likelihood(
        self,
        similarity: np.ndarray | float,
        n_greater: np.ndarray,
        n_less: np.ndarray,
        size_fraction: np.ndarray,
    ) -> np.ndarray:
        """Return the log-likelihood of ``similarity`` given two sketches' register comparison, up to a constant."""

        def compute_prob_greater(exclusive_fraction: np.ndarray) -> np.ndarray:
            return np.maximum(
                -np.log1p(-exclusive_fraction * (1 - 1 / self.base))
                / math.log(self.base),
                1e-12,
            )

        p_greater = compute_prob_greater(
            size_fraction - (1 - size_fraction) * similarity
        )
        p_less = compute_prob_greater(1 - size_fraction - size_fraction * similarity)
        p_equal = np.maximum(1 - p_greater - p_less, 1e-12)
        return (
            n_greater * np.log(p_greater)
            + n_less * np.log(p_less)
            + (self.size - n_greater - n_less) * np.log(p_equal)
        )
