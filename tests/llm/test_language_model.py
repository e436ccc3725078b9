import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    ascii_lower,
    make_edge_case_documents,
    generate_text,
    split,
)
from tests.support import collect_sorted_rows, get_sample_dir
from tillhouse.llm import elias_fano, language_model, ngram_trie, queries

END_TOKEN = "\n"


def tokens(text):
    return [*split(ascii_lower(text)), END_TOKEN]


def quantise(value):
    return (
        ngram_trie.QUANTISATION_LEVELS[round(254 * math.sqrt(math.log10(value) / -14))]
        if value
        else 0.0
    )


class ReferenceModel:
    """Dictionary-based n-gram model with the same smoothing as ``language_model``."""

    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for text in texts:
            self.counts.update(
                ngram for ngrams in self.grams_by_token(text) for ngram in ngrams
            )
        self.words = {
            ngram[0]: count for ngram, count in self.counts.items() if len(ngram) == 1
        }
        self.total = sum(self.words.values())

    def grams_by_token(self, text):
        padded = (END_TOKEN, *tokens(text))
        ends = range(2, len(padded) + 1)
        return [
            [padded[end - n : end] for n in range(1, min(self.order, end) + 1)]
            for end in ends
        ]

    def summary(self, text):
        base_score = score = 0.0
        for unigram, *higher_order_ngrams in self.grams_by_token(text):
            probability = (self.counts[unigram] + 1) / (
                self.total + len(self.words) + 1
            )
            base_score += math.log10(probability)
            for ngram in higher_order_ngrams:
                context_count = self.counts[ngram[:-1]]
                pseudo_count = 6 * max(context_count, 1) ** 0.75
                backoff = pseudo_count / (context_count + pseudo_count)
                discounted_probability = quantise(
                    self.counts[ngram] / (context_count + pseudo_count)
                )
                probability = (
                    discounted_probability
                    + (quantise(backoff) if len(ngram) > 2 else backoff) * probability
                )
            score += math.log10(min(probability, 1))
        return (
            len(tokens(text)),
            sum(word in self.words for word in tokens(text)),
            self.total,
            base_score,
            score,
        )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**45), min_size=1, max_size=300),
    st.lists(st.integers(0, 2**46)),
)
def test_elias_fano_lookup_and_search_match_numpy(numbers, extra_targets):
    values = np.sort(numbers)
    targets = np.array([*numbers, *extra_targets, max(numbers) + 1])
    packed = elias_fano.EliasFano(elias_fano.encode(values))
    indexes, is_equal = packed.successor(targets)
    assert np.array_equal(packed[np.arange(len(values))], values)
    assert np.array_equal(indexes, np.searchsorted(values, targets))
    assert np.array_equal(is_equal, np.isin(targets, values))


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(elias_fano.encode(values)) / len(values) < 12.1


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    rows = [
        *((n, generate_text(n, 50, vocabulary=60)) for n in range(40)),
        *make_edge_case_documents(),
    ]
    scores_df = language_model.train_and_score(
        documents(spark, rows), str(tmp_path), F.col("doc_id") % 5 != 0, order
    )
    reference = ReferenceModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 5], order
    )
    actual = sorted(
        map(tuple, scores_df.drop("learned").collect()),
        key=lambda row: (str(row[0]), row[-1]),
    )
    expected = sorted(
        ((doc_id, *reference.summary(text)) for doc_id, text in rows),
        key=lambda row: (str(row[0]), row[-1]),
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_saved_model_scores_new_texts_and_is_sensitive_to_word_order(spark, tmp_path):
    model_dir = str(tmp_path / "a modèl")
    language_model.train(
        documents(spark, [(n, "a b c a b d" if n % 3 else "c b a") for n in range(60)]),
        model_dir,
    )
    texts = ["a b c a b d", "b a d b c a", "never seen"]
    scores = dict(
        collect_sorted_rows(
            language_model.score(documents(spark, enumerate(texts)), model_dir),
            "doc_id",
            "score",
        )
    )
    assert scores[0] > scores[1] + 1
    reference = ReferenceModel(["a b c a b d"] * 40 + ["c b a"] * 20, 3)
    assert list(scores.values()) == pytest.approx(
        [reference.summary(text)[-1] for text in texts]
    )


def test_scores_are_zero_without_training_data(spark, tmp_path):
    assert (
        language_model.train_and_score(
            documents(spark, []), str(tmp_path), F.lit(True)
        ).count()
        == 0
    )
    scores_df = language_model.score(
        documents(spark, [(1, "a b"), (2, None)]), str(tmp_path)
    )
    assert collect_sorted_rows(scores_df) == [
        (1, 3, 0, 0, 0.0, 0.0),
        (2, 1, 0, 0, 0.0, 0.0),
    ]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    data_dir = get_sample_dir("sf0.01")
    result = queries.language_model_scores(spark, data_dir).collect()
    held_out = [row for row in result if row.held_out]
    table = pyarrow.parquet.read_table(f"{data_dir}/documents.parquet").to_pydict()
    texts = dict(zip(table["doc_id"], table["text"]))
    assert {row.doc_id for row in held_out} == {
        n for n in texts if zlib.crc32(str(n).encode()) % 7 == 2
    }
    assert {row.doc_id: row.n_tokens for row in result} == {
        n: len(tokens(text)) for n, text in texts.items()
    }
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
