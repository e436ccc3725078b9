import random

import numpy as np
import pyarrow.parquet
import pytest
import xxhash

from tests.llm.corpus import (
    documents,
    ascii_lower,
    make_edge_case_documents,
    generate_text,
    split,
)
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_dir
from tillhouse.llm import hamming_trie, queries
from tillhouse.llm.simhash import find_groups, one_of_each_group


def reference_fingerprint(text):
    words = split(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_clusters(rows, distance):
    """Cluster by all-pairs comparison and return (doc_id, fingerprint, smallest ID in the cluster) per row."""
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    is_close = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance
    null_sentinel = 2**63 - 1
    min_ids = np.array(
        [null_sentinel if doc_id is None else doc_id for doc_id, _ in rows]
    )
    while (
        (propagated_ids := np.where(is_close, min_ids, null_sentinel).min(axis=1))
        != min_ids
    ).any():
        min_ids = propagated_ids
    cluster_ids = (
        None if min_id == null_sentinel else min_id for min_id in min_ids.tolist()
    )
    return list(zip((doc_id for doc_id, _ in rows), fingerprints.tolist(), cluster_ids))


def make_near_duplicate_chain(seed, count):
    """Yield texts that each differ from the previous one by one word, so the endpoints match only transitively."""
    rng = random.Random(seed)
    words = generate_text(seed, 500).split()
    for i in range(count):
        words[rng.randrange(len(words))] = f"new{i}"
        yield " ".join(words)


@pytest.mark.parametrize("distance", [0, 1, 2, 5])
def test_trie_join_matches_brute_force_within_each_subtree(monkeypatch, distance):
    monkeypatch.setattr(hamming_trie, "_PAIRS_AT_ONCE", 500)
    rng = np.random.default_rng(distance)
    flip_masks = np.bitwise_xor.reduce(1 << rng.integers(0, 64, (3, 900)), axis=0)
    subtrees, values = np.unique(
        [rng.integers(0, 3, 900), rng.choice([0, -1, 12345 << 40], 900) ^ flip_masks],
        axis=1,
    )
    actual = [
        sorted(pair)
        for pairs in hamming_trie.find_close_pairs(subtrees, values.copy(), distance)
        for pair in pairs.T
    ]
    is_close = np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= distance
    assert_same_rows(
        actual,
        np.argwhere(np.triu(is_close & (subtrees[:, None] == subtrees), 1)).tolist(),
    )


@pytest.mark.parametrize(("distance", "subtree_size"), [(2, 1000), (3, 8)])
def test_clusters_match_brute_force(spark, distance, subtree_size):
    texts = [
        *make_near_duplicate_chain(1, 60),
        *make_near_duplicate_chain(2, 30),
        *[generate_text(3, 20)] * 50,
        "a B",
        "A\tb",
    ]
    rows = [
        *zip(random.Random(0).sample(range(1000, 2000), len(texts)), texts),
        *make_edge_case_documents(),
    ]
    result = find_groups(
        documents(spark, rows), distance, subtree_size=subtree_size
    ).collect()
    expected = brute_force_clusters(rows, distance)
    assert_same_rows(
        [(row.key.doc_id, row.fingerprint % 2**64, row.first.doc_id) for row in result],
        expected,
    )
    assert (
        len({cluster_id for _, _, cluster_id in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) - 20
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, "a b c"),
        (2, "A  b c"),
        (2, "A  b c"),
        (2, "other"),
        (None, "other"),
        (None, "alone"),
    ]
    input_df = documents(spark, [*rows, (5, None), (6, "")])
    deduplicated_df = one_of_each_group(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (2, "A  b c"),
        (2, "other"),
        (5, None),
        (None, "alone"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert one_of_each_group(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark):
    data_dir = get_sample_dir("sf0.01")
    table = pyarrow.parquet.read_table(f"{data_dir}/documents.parquet").to_pydict()
    reference_rows = brute_force_clusters(list(zip(table["doc_id"], table["text"])), 2)
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in reference_rows
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, data_dir).collect(), expected)
