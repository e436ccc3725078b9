"""Utilities for processing Arrow record batches within a task, in chunks of bounded size."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded words: ``codes`` index into ``vocabulary``, and text i has ``counts[i]`` words."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    offsets = token_lists.offsets.to_numpy()
    empty_indices = np.flatnonzero(byte_lengths(tokens) == 0)
    encoded = tokens.dictionary_encode()
    counts = np.diff(offsets - np.searchsorted(empty_indices, offsets))
    return TokenizedTexts(
        encoded.dictionary, np.delete(encoded.indices.to_numpy(), empty_indices), counts
    )


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the length in bytes of each string or binary value."""
    return pc.binary_length(values).to_numpy().astype(np.int64)


def concat_bytes(values: pa.Array) -> np.ndarray:
    """Concatenate binary values into a single byte array."""
    return np.frombuffer(
        pc.binary_join(to_single_row_list(values), pa.scalar(b"", values.type))[
            0
        ].as_buffer(),
        np.uint8,
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split an array's bytes into binary values at the given offsets, without copying the data."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_single_row_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    """Wrap all values in a list array with a single row."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``lengths[i]`` consecutive integers beginning at ``starts[i]``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def encode_row_keys(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Encode columns of non-negative integers as one integer key per row, preserving equality and sort order."""
    first, *others = columns
    codes = first.astype(np.int64)
    for column in others:
        base = int(column.max(initial=0)) + 1
        if (int(codes.max(initial=0)) + 1) * base >= 1 << 63:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * base + column
    return codes


def distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct non-negative code, in ascending code order, and the inverse mapping."""
    index_bits = len(codes).bit_length()
    if int(codes.max(initial=0)).bit_length() + index_bits < 64:
        # Packing the index into the low bits and sorting is several times faster than argsort.
        order = np.sort(codes << index_bits | np.arange(len(codes)))
        codes = order >> index_bits
        order &= (1 << index_bits) - 1
    else:
        order = np.argsort(codes)
        codes = codes.take(order)
    is_first = np.ones(len(codes), bool)
    is_first[1:] = codes[1:] != codes[:-1]
    inverse = np.empty(len(codes), np.int32)
    inverse[order] = np.cumsum(is_first.astype(np.int32), dtype=np.int32) - 1
    return order[is_first], inverse


def rebatch_by_bytes(batches: Batches, column: str, target_bytes: int) -> Batches:
    """Rebatch rows so that each batch ends with the row at which ``column`` reaches ``target_bytes``."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        # Add a fixed overhead per row so that batches of empty values are also bounded.
        offsets = lengths_to_offsets(byte_lengths(batch[column]) + 8)
        start = 0
        while (
            end := np.searchsorted(offsets, offsets[start] + remaining_bytes)
        ) <= len(batch):
            yield pa.concat_batches([*buffered, batch[start:end]])
            buffered = []
            remaining_bytes = target_bytes
            start = end
        if start < len(batch):
            buffered.append(batch[start:])
            remaining_bytes -= offsets[-1] - offsets[start]
    if buffered:
        yield pa.concat_batches(buffered)


def rebatch_by_group(batches: Batches, column: str) -> Batches:
    """Rebatch rows already sorted by an integer ``column`` so that no group is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[column].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start or (
            buffered and buffered[-1][column][-1].as_py() != keys[0]
        ):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)
