import math
import re

import duckdb
import pytest

from tests.llm.corpus import (
    documents,
    ascii_lower,
    make_edge_case_documents,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    get_sample_dir,
)
from tillhouse.llm import decontamination, queries, statements
from tillhouse.llm.decontamination import find_contamination, drop_contaminated

BENCHMARK_ITEMS = [
    (1, generate_text(1, 40)),
    (2, generate_text(2, 10)),
    (10, generate_text(2, 10)),
    (10, "Seven short words make this whole item"),
    (3, "two words"),
    (None, "ÄB"),
    (4, "ha " * 12),
    (5, None),
    (6, " ,.! "),
]


def extract_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


LONG_ITEM_WORDS = extract_normalized_words(BENCHMARK_ITEMS[0][1])
DOCUMENTS = [
    (
        1,
        f"{generate_text(11, 30)} {' -- '.join(LONG_ITEM_WORDS[5:22])}! {generate_text(12, 30)}",
    ),
    (2, " ".join(LONG_ITEM_WORDS[:9])),
    (3, " ".join([*LONG_ITEM_WORDS[:9], "changed", *LONG_ITEM_WORDS[10:19]])),
    (4, " ".join(LONG_ITEM_WORDS[-10:] + LONG_ITEM_WORDS[:10])),
    (5, f"{BENCHMARK_ITEMS[1][1]} SEVEN short, words make this whole item; TWO words"),
    (6, " ".join(reversed(LONG_ITEM_WORDS))),
    (7, "äb two"),
    *make_edge_case_documents(),
]


def brute_force_contamination(text, containment):
    words = extract_normalized_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = extract_normalized_words(item_text)
        window_size, ngram_size = min(len(item_words), 10), min(len(item_words), 5)
        for window in (
            item_words[start : start + window_size]
            for start in range(len(item_words) - window_size + 1)
            if item_words
        ):
            offsets = range(window_size - ngram_size + 1)
            for start in range(len(words) - window_size + 1):
                match_count = sum(
                    words[start + i : start + i + ngram_size]
                    == window[i : i + ngram_size]
                    for i in offsets
                )
                if match_count >= math.ceil(containment * len(offsets)):
                    matched_positions.update(range(start, start + window_size))
                    matched_item_ids.add("" if item_id is None else str(item_id))
    return len(words), len(matched_positions), sorted(matched_item_ids)


@pytest.fixture
def benchmark(spark):
    return documents(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize(
    ("containment", "bitmap", "rows"),
    [(1.0, 10**6, DOCUMENTS), (0.5, 1, DOCUMENTS[:-1])],
)
def test_find_contamination_matches_brute_force(
    spark, benchmark, monkeypatch, containment, bitmap, rows
):
    monkeypatch.setattr(decontamination, "BITMAP_WORDS", bitmap)
    result_df = find_contamination(
        documents(spark, rows), benchmark, containment=containment
    )
    expected = [
        (doc_id, *brute_force_contamination(text, containment)) for doc_id, text in rows
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids").collect(), expected
    )
    assert expected[4][2:] == (19, ["10", "2", "3"])


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark, benchmark):
    input_df = documents(
        spark,
        [
            (1, "two words"),
            (1, "clean"),
            (1, "clean"),
            (None, "Two words!"),
            (None, None),
        ],
    )
    clean_df = drop_contaminated(input_df, benchmark)
    assert clean_df.columns == input_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (1, "clean"),
        (1, "clean"),
        (None, None),
    ]


def test_handles_empty_corpus_or_benchmark(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).count() == 0
    empty_df = create_df(spark, "item_id long, text string", [])
    assert collect_sorted_rows(
        find_contamination(documents(spark, [(1, "two words")]), empty_df),
        "n_words",
        "n_hit",
    ) == [(2, 0)]


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_dir("sf0.001")
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(statements.BENCHMARK_LEAKS)
        result_df = queries.benchmark_leaks(spark, data_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
    assert result_df.filter("contaminated").count() > 0
