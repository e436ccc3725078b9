"""Hamming distance self-join over a binary trie of 64-bit fingerprints."""

from collections.abc import Iterator

import numpy as np

# Maximum number of node pairs processed per batch. The rest stay on the stack, which bounds memory use.
_PAIRS_AT_ONCE = 1 << 16


def find_close_pairs(
    subtree_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield index pairs, as 2 x n arrays, of all rows in the same subtree that differ in at most ``max_distance`` bits.

    Rows must be distinct and sorted by subtree and fingerprint. Any two leaves diverge at exactly one node,
    so the traversal starts from the two children of every internal node. It counts the differing bits in
    the two prefixes, prunes the pair if there are too many, and otherwise descends into the higher node.
    """
    num_leaves = len(fingerprints)
    paths, suffix_bits, children = _build_compressed_trie(
        subtree_ids, fingerprints.view(np.uint64)
    )
    stack = [children[:, num_leaves:]]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_AT_ONCE:
            stack += np.array_split(pairs, 2, axis=1)
            continue
        higher, lower = np.where(
            suffix_bits[pairs[0]] >= suffix_bits[pairs[1]], pairs, pairs[::-1]
        )
        is_close = (
            np.bitwise_count((paths[higher] ^ paths[lower]) >> suffix_bits[higher])
            <= max_distance
        )
        is_match = is_close & (higher < num_leaves)
        should_descend = is_close & (higher >= num_leaves)
        if is_match.any():
            yield np.stack([higher[is_match], lower[is_match]])
        if should_descend.any():
            stack.append(
                np.stack(
                    [
                        children[:, higher[should_descend]].ravel(),
                        np.tile(lower[should_descend], 2),
                    ]
                )
            )


def label_components(count: int, links: Iterator[np.ndarray]) -> np.ndarray:
    """Label each of ``count`` rows with the smallest index in its connected component, using ``links`` as edges."""
    parents = np.arange(count)
    for edges in links:
        while (edges := parents[edges[:, parents[edges[0]] != parents[edges[1]]]]).size:
            np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
            while ((grandparents := parents[parents]) != parents).any():
                parents = grandparents
    return parents


def _build_compressed_trie(
    subtree_ids: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's representative fingerprint, number of low bits after its prefix, and children, leaves first.

    Each pair of adjacent leaves in a subtree defines one internal node. Working bottom-up, each node merges the
    runs of leaves on its left and right. The first and last leaf of a run point to its root and to each other.
    """
    num_leaves = len(fingerprints)
    splits = np.flatnonzero(subtree_ids[1:] == subtree_ids[:-1])
    heights = np.searchsorted(
        1 << np.arange(64, dtype=np.uint64),
        fingerprints[splits] ^ fingerprints[splits + 1],
        "right",
    )
    children = np.zeros((2, num_leaves + len(splits)), np.int64)
    run_roots = np.arange(num_leaves)
    opposite_ends = np.arange(num_leaves)
    for height in np.unique(heights):
        nodes = np.flatnonzero(heights == height)
        inner_ends = np.stack([splits[nodes], splits[nodes] + 1])
        outer_ends = opposite_ends[inner_ends]
        children[:, num_leaves + nodes] = run_roots[inner_ends]
        run_roots[outer_ends], opposite_ends[outer_ends] = (
            num_leaves + nodes,
            outer_ends[::-1],
        )
    suffix_bits = np.append(np.zeros(num_leaves, np.uint64), heights.astype(np.uint64))
    return np.append(fingerprints, fingerprints[splits]), suffix_bits, children
