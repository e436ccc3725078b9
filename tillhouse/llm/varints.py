"""Vectorized LEB128 varint coding (seven bits per byte, low bits first) for unsigned integers below 2 ** 56.

Each integer is processed within a single machine word: four bytes if that is wide enough, otherwise eight.
"""

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import (
    lengths_to_offsets,
    split_bytes,
    concat_bytes,
    byte_lengths,
)


def pack(numbers: np.ndarray, offsets: np.ndarray | None = None) -> pa.BinaryArray:
    """Encode ``numbers`` as one binary value per slice defined by ``offsets``, or as a single value by default."""
    max_width = (int(numbers.max(initial=0)).bit_length() + 6) // 7
    encoded = numbers.astype(_dtype_for_width(max_width))
    used_bytes = np.ones_like(encoded)
    for byte in range(1, max_width):
        high_bits = encoded >> 8 * byte - 1
        encoded += high_bits << 8 * byte - 1
        used_bytes |= np.minimum(high_bits, 1) << 8 * byte
    encoded |= used_bytes >> 1
    byte_indices = np.flatnonzero(used_bytes.view(bool))
    offsets = np.array([0, len(numbers)]) if offsets is None else offsets
    return split_bytes(
        encoded.view(np.uint8).take(byte_indices),
        np.searchsorted(byte_indices, offsets * encoded.itemsize),
    )


def unpack(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary values into a flat integer array and the offsets that delimit each value in it."""
    data = np.concatenate(
        [np.zeros(1, np.uint8), concat_bytes(values), np.full(8, 128, np.uint8)]
    )
    starts = np.flatnonzero(data < 128)
    max_width = np.diff(starts).max(initial=0)
    word_dtype = _dtype_for_width(max_width)
    encoded = np.ndarray(len(data) - 8, word_dtype, data, offset=1, strides=(1,))[
        starts[:-1]
    ]
    stop_bits = ~encoded & int.from_bytes(b"\x80" * word_dtype.itemsize)
    encoded &= stop_bits ^ stop_bits - 1
    numbers = encoded & 127
    for byte in range(1, max_width):
        numbers |= encoded >> byte & 127 << 7 * byte
    return numbers.astype(np.int64), np.searchsorted(
        starts, lengths_to_offsets(byte_lengths(values))
    )


def _dtype_for_width(width: int) -> np.dtype:
    return np.dtype("<u4" if width <= 4 else "<u8")
