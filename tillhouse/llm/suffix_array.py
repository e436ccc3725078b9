"""Longest previous factor (LPF) computation over a byte array, using a suffix array.

Among all suffixes that start before a given one, the longest match is one of two candidates: its
nearest predecessor or its nearest successor in suffix order (Crochemore and Ilie, "Computing longest
previous factor in linear time and applications", 2008).
"""

import numpy as np


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, max_length: int, shortest: int = 1
) -> np.ndarray:
    """For each of the ascending ``starts``, return the length of its longest match at an earlier start, up to ``max_length``.

    At least ``max_length`` bytes must be available from each start. Matches below ``shortest`` are pruned and reported as 0.
    """
    suffix_array, lcp = _build_suffix_array(data, starts, max_length)
    left_lcp = _lcp_with_previous_smaller(suffix_array, lcp, shortest)
    right_lcp = _lcp_with_previous_smaller(
        suffix_array[::-1], np.roll(lcp, -1)[::-1], shortest
    )[::-1]
    factors = np.empty_like(lcp)
    factors[suffix_array] = np.maximum(left_lcp, right_lcp)
    return factors


def _build_suffix_array(
    data: np.ndarray, starts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array, comparing only the first ``max_length`` bytes.

    Each pass sorts the remaining tied suffixes by an integer key that packs their group id and next few bytes.
    """
    uint64_view = np.ndarray(
        len(data), ">u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    suffix_array = np.arange(len(starts))
    lcp = np.zeros(len(starts), np.int64)
    tied = suffix_array.copy()
    group_ids = np.zeros(len(starts), np.uint64)
    offset = 0
    while len(tied) and offset < max_length:
        step = min((63 - int(group_ids[-1]).bit_length()) // 8, max_length - offset)
        suffixes = suffix_array[tied]
        keys = (
            group_ids << 8 * step
            | uint64_view[starts[suffixes] + offset] >> 64 - 8 * step
        )
        sort_indices = np.argsort(keys)
        suffix_array[tied], keys = suffixes[sort_indices], keys[sort_indices]
        unmatched_bytes = np.searchsorted(
            256 ** np.arange(step + 1, dtype=np.uint64), keys[1:] ^ keys[:-1], "right"
        )
        lcp[tied[1:]] += np.maximum(step - unmatched_bytes, 0)
        equals_previous = np.append(False, unmatched_bytes == 0)
        still_tied = equals_previous | np.roll(equals_previous, -1)
        tied = tied[still_tied]
        group_ids = np.cumsum(~equals_previous[still_tied], dtype=np.uint64)
        offset = offset + step
    return suffix_array, lcp


def _lcp_with_previous_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray, shortest: int
) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that starts earlier, using pointer jumping."""
    pointers = np.arange(len(suffix_array)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= shortest)
    while len(active := active[suffix_array[pointers[active]] > suffix_array[active]]):
        skipped = pointers[active]
        match_lengths[active], pointers[active] = (
            np.minimum(match_lengths[active], match_lengths[skipped]),
            pointers[skipped],
        )
        active = active[match_lengths[active] >= shortest]
    return np.where(match_lengths >= shortest, match_lengths, 0)
