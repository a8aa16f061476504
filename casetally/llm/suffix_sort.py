"""In-memory sorting of one bucket of suffixes."""

import numpy as np

from casetally.llm.arrays import sliding_uint64, find_runs

# Maximum string bytes per sort key. The key's lowest byte stores the byte count, so that a prefix sorts first.
_KEY_BYTES = 7
_KEY_MASKS = np.array(
    [(1 << 64) - (1 << (64 - 8 * count)) for count in range(_KEY_BYTES + 1)], np.uint64
)
_COUNT_MASK = np.uint64(0xFF)


class Substrings:
    """Substrings of a shared buffer, each defined by a start offset and length, and compared as unsigned bytes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._bytes_at = sliding_uint64(data)
        self._starts = starts
        self._lengths = lengths

    def _keys(self, indices: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        count = np.minimum(self._lengths[indices] - depth, _KEY_BYTES)
        return self._bytes_at[self._starts[indices] + depth] & _KEY_MASKS[
            count
        ] | count.astype(np.uint64)

    def sorted_order(self) -> np.ndarray:
        """Return the indices that sort the strings ascending, using multikey quicksort (Bentley and Sedgewick, 1997).

        Each partition is split three ways around a random pivot's key, and only the strings equal to the pivot
        advance to their next key. Each step is vectorized across all unsorted partitions.
        """
        rng = np.random.default_rng(0)
        order = np.arange(len(self._starts))
        positions = order.copy()
        partition_ids = np.zeros_like(order)
        depth = np.zeros_like(order)
        while len(positions):
            indices = order[positions]
            keys = self._keys(indices, depth)
            partition_starts, sizes = find_runs(partition_ids)
            pivots = np.repeat(keys[partition_starts + rng.integers(sizes)], sizes)
            partition_ids = (
                np.repeat(3 * partition_starts, sizes)
                + (keys >= pivots)
                + (keys > pivots)
            )

            permutation = np.argsort(partition_ids, kind="stable")
            order[positions], partition_ids, keys = (
                indices[permutation],
                partition_ids[permutation],
                keys[permutation],
            )
            equals_pivot = keys == pivots
            exhausted = equals_pivot & (keys & _COUNT_MASK < _KEY_BYTES)
            sizes = find_runs(partition_ids)[1]
            unsorted = np.repeat(sizes > 1, sizes) & ~exhausted
            positions = positions[unsorted]
            partition_ids = partition_ids[unsorted]
            depth = (depth + _KEY_BYTES * equals_pivot)[unsorted]
        return order

    def common_prefixes(self, order: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each string in ``order`` and its predecessor.

        Lengths are in bytes. The first entry is 0.
        """
        lcp = np.zeros(len(order), np.int64)
        positions, depth = np.arange(1, len(order)), 0
        while len(positions):
            keys = self._keys(order[positions], depth)
            previous_keys = self._keys(order[positions - 1], depth)
            finished = (keys != previous_keys) | (keys & _COUNT_MASK < _KEY_BYTES)
            keys = keys[finished]
            previous_keys = previous_keys[finished]
            equal_bytes = ((keys ^ previous_keys)[:, None] & _KEY_MASKS[1:] == 0).sum(
                axis=1
            )
            valid_bytes = np.minimum(
                keys & _COUNT_MASK, previous_keys & _COUNT_MASK
            ).astype(np.int64)
            lcp[positions[finished]] = depth + np.minimum(equal_bytes, valid_bytes)
            positions = positions[~finished]
            depth = depth + _KEY_BYTES
        return lcp
