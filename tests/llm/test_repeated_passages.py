import hashlib
import random
import re

import numpy as np
import pyarrow.parquet
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_dir
from tillhouse.llm import queries
from tillhouse.llm.repeated_passages import remove_repeated_passages
from tillhouse.llm.suffix_array import longest_previous_factors


def brute_force_dedup(rows, length):
    """Deduplicate with a set of seen windows, returning (doc_id, n_bytes, n_removed, span count, kept bytes) per row."""

    def sort_key(document):
        doc_id, data = document
        return (
            doc_id is None,
            doc_id or 0,
            int.from_bytes(xxhash.xxh64_digest(data, 42), signed=True),
        )

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen, results = set(), {}
    for doc_id, data in sorted(set(encoded), key=sort_key):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(window)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id, data] = (
            doc_id,
            len(data),
            removal_mask.count(b"x"),
            len(re.findall(b"x+", removal_mask)),
            kept_bytes,
        )
    return [results[document] for document in encoded]


def assert_matches_brute_force(spark, rows, length, **options):
    result = remove_repeated_passages(
        documents(spark, rows), length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, row.n_removed, len(row.spans), bytes(row.kept))
        for row in result
    ]
    assert_same_rows(actual, brute_force_dedup(rows, length))


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"a" * 9]), min_size=25, max_size=60
    ),
    st.integers(1, 25),
)
def test_longest_previous_factors_match_brute_force(chunks, depth):
    data = b"".join(chunks)
    starts = [start for start in range(len(data) - depth + 1) if start % 7 != 3]
    seen, expected = {b""}, []
    for start in starts:
        prefixes = {data[start : start + size] for size in range(depth + 1)}
        expected.append(max(map(len, prefixes & seen)))
        seen |= prefixes
    assert (
        longest_previous_factors(
            np.frombuffer(data, np.uint8), np.array(starts), depth
        ).tolist()
        == expected
    )


def test_keeps_first_occurrence_and_does_not_match_across_document_boundaries(spark):
    rows = [
        (2, "..abcde.."),
        (1, "abcde"),
        (3, "vwx"),
        (4, "yz"),
        (5, "vwxyz"),
        (6, "oooooo"),
        (7, "abcd"),
    ]
    result = collect_sorted_rows(
        remove_repeated_passages(documents(spark, rows), 5), "doc_id", "kept"
    )
    assert [bytes(data) for _, data in result] == [
        b"abcde",
        b"....",
        b"vwx",
        b"yz",
        b"vwxyz",
        b"o",
        b"abcd",
    ]


def test_edge_cases_and_boundary_length_passages_match_brute_force(spark):
    passage = generate_text(1, 60).encode().hex()
    long_doc_excerpt = (
        generate_text(905, 60_000).encode()[130_900:131_300].decode(errors="ignore")
    )
    texts = [
        passage,
        f"<{passage[:99]}>",
        f"[{passage[50:150]}]",
        "z" * 100,
        "y" * 101,
        "xyz" * 34 + "x",
        long_doc_excerpt,
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *make_edge_case_documents()], 100
    )


def test_splitting_skewed_anchors_preserves_all_matches(spark):
    rng = random.Random(0)
    shared_text = generate_text(0, 30)
    rows = [
        (
            n,
            generate_text(n % 40, 12)
            + shared_text[: rng.randrange(40, 160)]
            + generate_text(n % 50, 12),
        )
        for n in range(150)
    ]
    assert_matches_brute_force(spark, rows, 100, pieces_per_anchor=2)


@pytest.mark.parametrize("length", [1, 14])
def test_binary_alphabet_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    assert_matches_brute_force(
        spark, [(n, "".join(rng.choices("ab", k=n * 3))) for n in range(40)], length
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark):
    data_dir = get_sample_dir("sf0.001")
    table = pyarrow.parquet.read_table(f"{data_dir}/documents.parquet").to_pydict()
    reference_rows = brute_force_dedup(zip(table["doc_id"], table["text"]), 100)
    expected = [
        (*counts, hashlib.sha256(kept_bytes).hexdigest())
        for *counts, kept_bytes in reference_rows
    ]
    assert_same_rows(queries.repeated_bytes(spark, data_dir).collect(), expected)
