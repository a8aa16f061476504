"""Elias-Fano encoding of non-decreasing integer sequences, with random access by index."""

import struct

import numpy as np

# Header fields: value count, low bits per value, and size of the high-bits vector in bytes.
_HEADER_FORMAT = "<IBI"
# Sampling interval for the stored positions of set bits. The samples cost half a bit per value.
_SAMPLE_STEP = 64

_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_POPCOUNT_TABLE = _BYTE_BITS.sum(axis=1, dtype=np.int64)
_SELECT_TABLE = np.argsort(1 - _BYTE_BITS, axis=1, kind="stable")


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing unsigned 64-bit integers in about ``2.5 + log2(largest / count)`` bits each.

    The low bits of the values are packed contiguously. The high bits of the i-th value, plus i, give the position of
    the i-th set bit in a bit vector.
    """
    values = np.asarray(values, np.uint64)
    if np.any(values[1:] < values[:-1]):
        raise ValueError("The values must not fall")
    count = len(values)
    width = min(max((int(values[-1]) // count).bit_length() - 1, 0), 63) if count else 0
    low_bits = np.zeros((count, width), np.uint8)
    for bit in range(width):
        low_bits[:, bit] = (values >> np.uint64(bit)) & np.uint64(1)
    positions = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
    high_bits = np.zeros(positions[-1] + 1 if count else 0, np.uint8)
    high_bits[positions] = 1
    packed_high_bits = np.packbits(high_bits, bitorder="little")
    parts = (
        positions[::_SAMPLE_STEP].astype("<u4"),
        packed_high_bits,
        np.packbits(low_bits, bitorder="little"),
    )
    return struct.pack(_HEADER_FORMAT, count, width, len(packed_high_bits)) + b"".join(
        part.tobytes() for part in parts
    )


class EliasFano:
    """Zero-copy reader for a sequence written by :func:`encode`, starting at byte ``offset`` and ending at ``stop``."""

    def __init__(self, buffer: bytes, offset: int = 0):
        self._count, self._width, high_bytes = struct.unpack_from(
            _HEADER_FORMAT, buffer, offset
        )
        offset += struct.calcsize(_HEADER_FORMAT)
        self._samples = np.frombuffer(
            buffer, "<u4", -(-self._count // _SAMPLE_STEP), offset
        )
        offset += self._samples.nbytes
        self._highs = np.frombuffer(buffer, np.uint8, high_bytes, offset)
        self._lows = np.frombuffer(
            buffer, np.uint8, -(-self._count * self._width // 8), offset + high_bytes
        )
        self.stop = offset + high_bytes + len(self._lows)

    def __len__(self) -> int:
        return self._count

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``. Each lookup is a short scan from a sample; no other values are decoded."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self._count)):
            raise IndexError(f"The sequence has {self._count} values")
        values = (self._place_of_one(indices) - indices).astype(np.uint64) << np.uint64(
            self._width
        )
        for bit in range(self._width):
            positions = indices * self._width + bit
            values |= ((self._lows[positions >> 3] >> (positions & 7)) & 1).astype(
                np.uint64
            ) << np.uint64(bit)
        return values

    def _place_of_one(self, indices: np.ndarray) -> np.ndarray:
        sample_positions = self._samples[indices // _SAMPLE_STEP].astype(np.int64)
        byte_idx = sample_positions >> 3
        to_skip = (
            indices % _SAMPLE_STEP
            + _POPCOUNT_TABLE[
                self._highs[byte_idx] & ((1 << (sample_positions & 7)) - 1)
            ]
        )
        active = np.arange(len(indices))
        while len(
            active := active[
                to_skip[active] >= _POPCOUNT_TABLE[self._highs[byte_idx[active]]]
            ]
        ):
            to_skip[active] -= _POPCOUNT_TABLE[self._highs[byte_idx[active]]]
            byte_idx[active] += 1
        return 8 * byte_idx + _SELECT_TABLE[self._highs[byte_idx], to_skip]
