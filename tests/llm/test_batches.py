import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split
from tillhouse.llm import batches, varints


def make_batches(column_name, values, batch_size):
    return pa.table({column_name: values}).to_batches(batch_size)


@settings(deadline=None)
@given(st.lists(st.text("aé \t\n\x0b\x1c ", max_size=12), min_size=2))
def test_split_words_splits_on_ascii_whitespace(texts):
    words = batches.split_words(pa.array(texts)[1:])
    assert words.counts.tolist() == [len(split(text)) for text in texts[1:]]
    assert words.vocabulary.take(words.codes).to_pylist() == split(" ".join(texts[1:]))


@settings(deadline=None)
@given(
    st.lists(st.binary(max_size=40), min_size=1), st.integers(1, 5), st.integers(1, 100)
)
def test_rebatch_by_bytes_ends_batch_once_limit_is_reached(
    values, batch_size, byte_limit
):
    rebatched = [
        batch["v"].to_pylist()
        for batch in batches.rebatch_by_bytes(
            make_batches("v", values, batch_size), "v", byte_limit
        )
    ]
    assert [value for batch in rebatched for value in batch] == values
    assert all(batch and sum(map(len, batch[:-1])) < byte_limit for batch in rebatched)


@settings(deadline=None)
@given(st.lists(st.integers(-3, 3), min_size=1), st.integers(1, 5))
def test_rebatch_by_group_never_splits_a_group(values, batch_size):
    rebatched = [
        batch["v"].to_pylist()
        for batch in batches.rebatch_by_group(
            make_batches("v", sorted(values), batch_size), "v"
        )
    ]
    assert [value for batch in rebatched for value in batch] == sorted(values)
    assert all(rebatched) and sum(len(set(batch)) for batch in rebatched) == len(
        set(values)
    )


def test_encode_row_keys_preserves_sort_order_for_keys_wider_than_64_bits():
    columns = np.random.default_rng(0).choice([0, 5, 2**40], (4, 300))
    assert np.array_equal(
        np.argsort(batches.encode_row_keys(columns), kind="stable"),
        np.lexsort(columns[::-1]),
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 200) | st.integers(0, 2**56 - 1)), min_size=1))
def test_varint_round_trip_preserves_values_and_offsets(int_lists):
    values = np.array([value for int_list in int_lists for value in int_list], np.int64)
    offsets = batches.lengths_to_offsets([len(int_list) for int_list in int_lists])
    packed = varints.pack(values, offsets)
    assert [array.tolist() for array in varints.unpack(packed)] == [
        values.tolist(),
        offsets.tolist(),
    ]
    assert batches.byte_lengths(packed).sum() == sum(
        max((n.bit_length() + 6) // 7, 1) for n in values.tolist()
    )
