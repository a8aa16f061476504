"""NumPy views of Arrow arrays, for vectorized text processing inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from bytes and offsets. Inverse of :func:`to_byte_buffer`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and boundary offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_list_buffer(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and offsets, treating nulls as empty. Inverse of :func:`to_list_array`."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(values))


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``window_size`` values, in a logarithmic number of passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer, using its published constants."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the next eight bytes at each offset, including the end offset, as a zero-padded big-endian integer."""
    return np.ndarray(
        len(data) + 1,
        ">u8",
        np.concatenate((data, np.zeros(8, np.uint8))),
        strides=(1,),
    )


def slice_by_size(
    values: pa.Array, offsets: np.ndarray, target_size: int
) -> Iterator[pa.Array]:
    """Yield slices of ``values`` that each span less than ``target_size`` in ``offsets``, excluding their last value."""
    for start, length in zip(*find_runs(offsets[:-1] // target_size)):
        yield values.slice(start, length)


def iter_text_slices(
    batches: Iterable[pa.Array], target_size: int = 1 << 20
) -> Iterator[pa.Array]:
    """Split batches of texts into slices of about ``target_size`` bytes to bound memory usage."""
    for texts in batches:
        yield from slice_by_size(texts, to_byte_buffer(texts)[1], target_size)
