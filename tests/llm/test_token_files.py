import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    get_sample_dir,
)
from tillhouse.llm import queries, range_coder
from tillhouse.llm.corpus import storage_order_key
from tillhouse.llm.token_files import read_tokens, write_tokens


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(name, texts):
    encodings = Tokenizer.from_file(get_tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 200_000), min_size=1, max_size=50),
    st.integers(1, 40),
)
def test_range_coder_round_trips_any_block(pattern, repeats):
    ids = np.tile(np.array(pattern, np.uint32), repeats)
    assert np.array_equal(range_coder.decode(range_coder.encode(ids)), ids)


def bits_per_id(ids):
    block = range_coder.encode(ids.astype(np.uint32))
    assert np.array_equal(range_coder.decode(block), ids)
    return 8 * len(block) / len(ids)


def test_each_context_order_compresses_patterns_that_lower_orders_miss():
    rng = np.random.default_rng(0)
    skewed_ids = rng.geometric(0.5, 400_000)
    order1_ids = np.tile(rng.permutation(1001), 400)
    order2_ids = np.tile(rng.integers(0, 256, 4001), 100)
    assert (
        bits_per_id(skewed_ids) < 2.5
        and bits_per_id(order1_ids) < 0.5
        and bits_per_id(order2_ids) < 1.5
    )
    assert bits_per_id(rng.integers(0, 4096, 400_000)) < 12.8


@pytest.mark.parametrize("place", [0, 5, 10, 30, -1])
def test_decode_rejects_corrupted_or_truncated_block(place):
    # The corruption is injected deliberately for this test.
    block = bytearray(range_coder.encode(np.arange(100, dtype=np.uint32)))
    truncated = bytes(block[:place])
    block[place] ^= 1
    for corrupt_block in (bytes(block), truncated):
        with pytest.raises(range_coder.CorruptBlockError):
            range_coder.decode(corrupt_block)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_multi_block_files_contain_all_rows_in_doc_id_order(
    spark, tmp_path, name, by_word
):
    rows = [
        *make_edge_case_documents(),
        *((n, generate_text(n, 100)) for n in range(60)),
    ]
    write_tokens(
        documents(spark, rows),
        f"{tmp_path}/ids",
        get_tokenizer_path(name),
        2,
        by_word,
        block_ids=2000,
    )
    actual = read_tokens(spark, f"{tmp_path}/ids").orderBy("start").collect()
    expected = zip(
        (n for n, _ in rows),
        reference_token_ids(name, [text or "" for _, text in rows]),
    )
    assert_same_rows([(row.doc_id, bytes(row.ids)) for row in actual], expected)
    assert [row.doc_id for row in actual] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
        None,
        None,
    ]
    assert [row.start for row in actual] == list(
        accumulate((len(row.ids) // 4 for row in actual[:-1]), initial=0)
    )


def test_rows_can_be_written_in_file_or_partition_order(spark, tmp_path):
    def round_trip_doc_ids(df):
        result_df = queries.round_trip_token_files(df, order=storage_order_key(df))
        return [
            doc_id for _, doc_id in collect_sorted_rows(result_df, "start", "doc_id")
        ]

    for part_number, ids in {
        "00007": [9],
        "99999": [3, None, 3],
        "100000": [5, 1, 8, 2, 3],
    }.items():
        table = pyarrow.table(
            {
                "doc_id": ids,
                "text": [generate_text(1, 50 * len(ids))] * len(ids),
                "_metadata": ids,
            }
        )
        pyarrow.parquet.write_table(
            table, tmp_path / f"part-{part_number}.parquet", row_group_size=2
        )
    assert round_trip_doc_ids(spark.read.parquet(str(tmp_path))) == [
        9,
        3,
        None,
        3,
        5,
        1,
        8,
        2,
        3,
    ]
    assert round_trip_doc_ids(
        create_df(spark, "doc_id long, text string", [(2, "b"), (None, None), (1, "a")])
    ) == [2, None, 1]


def test_empty_input_returns_no_rows_and_existing_output_path_is_rejected(
    spark, tmp_path
):
    assert (
        queries.round_trip_token_files(
            documents(spark, []), f"{tmp_path}/ids"
        ).collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        queries.round_trip_token_files(documents(spark, []), f"{tmp_path}/ids")


def test_token_blocks_query_matches_reference_tokenizer(spark):
    sample_dir = get_sample_dir("sf0.001")
    table = (
        pyarrow.parquet.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    ids = reference_token_ids(queries.TOKENIZER_FILE, table["text"])
    lengths = [len(token_bytes) // 4 for token_bytes in ids]
    expected = zip(
        table["doc_id"], accumulate(lengths, initial=0), lengths, map(zlib.crc32, ids)
    )
    assert collect_sorted_rows(queries.token_blocks(spark, sample_dir)) == list(
        expected
    )
