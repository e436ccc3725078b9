"""One shard of an n-gram model: a trie with Elias-Fano encoded levels, stored in one memory-mapped file.

Each level has ``pointers``, the offset of each parent node's first child, and ``words``, the last
word id of each node. Word ids are only sorted among siblings, so each sibling range is offset by the
preceding value to make the sequence monotonic. A child is then found by a successor search for its
word id plus the same offset (Pibiri and Venturini, "Efficient data structures for massive n-gram
datasets", 2017).

The model is interpolated: ``P(w | h) = probability(h w) + backoff(h) * P(w | h without its first word)``.
Each node stores both terms, quantised to one byte each.
"""

import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tillhouse.llm import elias_fano
from tillhouse.llm.batches import lengths_to_offsets, distinct, encode_row_keys
from tillhouse.llm.elias_fano import EliasFano

# Dequantisation table, indexed by byte: 1 down to 1e-14, with the finest log-scale steps near 1, followed by 0.
QUANTISATION_LEVELS = np.append(10 ** (-14 * np.linspace(0, 1, 255) ** 2), 0.0)
_ONE, _ZERO = 0, 255

# Sized so that one batch of searches fits in the CPU cache.
_SEARCH_BATCH_SIZE = 1 << 14


def backoff_pseudo_counts(context_counts: np.ndarray) -> np.ndarray:
    """Return the pseudo-counts that each context reserves for backing off to lower orders.

    Witten-Bell smoothing uses the number of distinct words that follow the context. Those are spread
    across many shards, so the number is estimated from the context's count using Heaps' law.
    """
    return 6.0 * np.maximum(context_counts, 1) ** 0.75


def backoff_weight(context_counts: np.ndarray) -> np.ndarray:
    pseudo_counts = backoff_pseudo_counts(context_counts)
    return pseudo_counts / (context_counts + pseudo_counts)


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and path."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def write_trie(
    uri: str, ngrams: np.ndarray, counts: np.ndarray, get_word_counts: Callable
) -> None:
    """Write a trie of ``ngrams`` (one per column). N-grams sharing their first two words must be written together.

    The write is atomic and deterministic, so task retries are safe.
    """
    levels, context_counts = [], np.zeros(1)
    for depth, (parents, words, nodes) in enumerate(_iter_levels(ngrams)):
        node_counts = np.bincount(nodes, counts) if depth else get_word_counts(words)
        totals = context_counts + backoff_pseudo_counts(context_counts)
        is_first_child = np.diff(parents, prepend=-1) > 0
        gaps = np.where(is_first_child, words + 1, np.diff(words, prepend=0))
        levels.append(
            {
                "pointers": elias_fano.encode(lengths_to_offsets(np.bincount(parents))),
                "words": elias_fano.encode(lengths_to_offsets(gaps)),
                "probabilities": (
                    _quantise(node_counts / totals[parents]) if depth else b""
                ),
                "backoffs": (
                    _quantise(backoff_weight(node_counts))
                    if 0 < depth < len(ngrams) - 1
                    else b""
                ),
            }
        )
        context_counts = node_counts
    table = pa.Table.from_pylist(levels)
    file_system, path = resolve_uri(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, table.schema
    ) as writer:
        writer.write_table(table)
    file_system.move(temp_path, path)


def lookup_ngrams(uri: str | None, ngrams: np.ndarray) -> np.ndarray:
    """Return the quantised values for the prefixes of each column of ``ngrams``: probability, backoff, ..., probability.

    Values start at the bigram prefix. An unseen prefix gets probability 0 and backoff 1, as does
    every prefix when the shard has no file.
    """
    results = np.full((2 * len(ngrams) - 3, ngrams.shape[1]), _ONE, np.uint8)
    results[::2] = _ZERO
    result_rows = iter(results)
    trie_nodes = np.zeros(1, np.int64)
    for level, (parents, words, nodes) in zip(
        _load_levels(uri) if uri else (), _iter_levels(ngrams)
    ):
        trie_nodes = _find_children(level, trie_nodes[parents], words)
        ngram_nodes = trie_nodes[nodes]
        matched = np.flatnonzero(ngram_nodes >= 0)
        for values in filter(len, (level["probabilities"], level["backoffs"])):
            next(result_rows)[matched] = np.frombuffer(values, np.uint8)[
                ngram_nodes[matched]
            ]
    return results


def _iter_levels(
    ngrams: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each level, yield the parents and last words of its sorted distinct prefixes, and each n-gram's prefix index."""
    nodes = np.zeros(ngrams.shape[1], np.int32)
    for words in ngrams:
        parents, (unique_indices, nodes) = nodes, distinct(
            encode_row_keys([nodes, words])
        )
        yield parents.take(unique_indices).astype(np.int64), words[
            unique_indices
        ], nodes


def _find_children(
    level: dict[str, pa.Buffer], parents: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Return the child node for each (parent, word) pair, or -1 if there is none. A parent of -1 has no children."""
    pointers = EliasFano(level["pointers"])
    cumulative_words = EliasFano(level["words"])
    children = np.full(len(parents), -1)
    for batch_indices in np.array_split(
        np.flatnonzero(parents >= 0), 1 + len(parents) // _SEARCH_BATCH_SIZE
    ):
        batch_parents = parents[batch_indices]
        run_offsets = np.flatnonzero(np.diff(batch_parents, prepend=-1, append=-1))
        contexts = batch_parents[run_offsets[:-1]]
        run_lengths = np.diff(run_offsets)
        word_offsets = np.repeat(cumulative_words[pointers[contexts]], run_lengths)
        ends = np.repeat(pointers[contexts + 1], run_lengths)
        index, is_equal = cumulative_words.successor(
            word_offsets + words[batch_indices] + 1
        )
        children[batch_indices] = (is_equal & (index <= ends)) * index - 1
    return children


def _quantise(probabilities: np.ndarray) -> bytes:
    return (
        np.rint(254 * np.sqrt(np.clip(np.log10(probabilities) / -14, 0, 1)))
        .astype(np.uint8)
        .tobytes()
    )


def _load_levels(uri: str) -> list[dict[str, pa.Buffer]]:
    """Load the trie's levels, memory-mapping the file on a local file system and reading it in full otherwise."""
    file_system, path = resolve_uri(uri)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else file_system.open_input_file(path)
    ) as source:
        table = pa.ipc.open_file(source).read_all()
    return [
        {name: table[name][depth].as_buffer() for name in table.column_names}
        for depth in range(len(table))
    ]
