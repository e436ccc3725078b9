import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    make_labelled_documents,
    make_edge_case_documents,
    generate_text,
    split,
)
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    get_sample_dir,
)
from tillhouse.llm import quality_rules, queries

LABEL_SCHEMA = "doc_id long, quality int"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def model(spark):
    labelled_docs = make_labelled_documents(120)
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [*((n, quality) for n, _, quality in labelled_docs), (None, 1), (3, None)],
    )
    return quality_rules.fit(
        documents(
            spark,
            [*(row[:2] for row in labelled_docs[:100]), *make_edge_case_documents()],
        ),
        labels_df,
    )


def test_counts_match_reference_implementation(spark, model):
    half_repeated = " ".join(["x"] * 30 + [f"w{n}" for n in range(30)])
    texts = [
        "a b",
        "c a b",
        "c",
        "a b c\na b c\n \n \na b c \n<#>",
        half_repeated,
        "x " + half_repeated,
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    result_df = quality_rules.evaluate_quality(
        documents(spark, rows).coalesce(1), model
    )
    assert_same_rows(
        result_df.select("row.doc_id", *COUNT_COLUMNS).collect(),
        [(n, *reference_counts(text)) for n, text in rows],
    )
    assert (
        result_df.filter(
            "base_failed AND kept OR NOT probability BETWEEN 0 AND 1"
        ).count()
        == 0
    )


def test_model_rejects_unseen_low_quality_documents_that_pass_base_rules(spark, model):
    unseen_docs = make_labelled_documents(300)[200:]
    result_df = quality_rules.evaluate_quality(
        documents(spark, [row[:2] for row in unseen_docs]), model
    )
    assert collect_sorted_rows(result_df, "row.doc_id", "kept") == [
        (n, bool(quality)) for n, _, quality in unseen_docs
    ]
    assert result_df.filter("NOT base_failed AND NOT kept").count() > 20


def test_probability_is_independent_of_other_rows_in_batch(spark, model):
    corpus_df = documents(
        spark, enumerate(["", "a", generate_text(1, 30), None, "ab", "### b", ""])
    )
    unbatched, batched = (
        collect_sorted_rows(
            quality_rules.evaluate_quality(df, model), "row.doc_id", "probability"
        )
        for df in (
            corpus_df.repartitionById(7, F.col("doc_id").cast("int")),
            corpus_df.coalesce(1),
        )
    )
    assert np.allclose(unbatched, batched)


def test_probabilities_are_calibrated_to_noisy_labels(spark):
    rng = random.Random(0)
    labelled_docs = make_labelled_documents(1200)
    noisy_labels = [
        (n, quality if rng.random() < 0.8 else 1 - quality)
        for n, _, quality in labelled_docs[:1000]
    ]
    corpus_df = documents(spark, [row[:2] for row in labelled_docs])
    result_df = quality_rules.evaluate_quality(
        corpus_df.filter("doc_id >= 1000"),
        quality_rules.fit(corpus_df, create_df(spark, LABEL_SCHEMA, noisy_labels)),
    )
    means = dict(
        result_df.groupBy(F.col("row.doc_id") % 4 > 0).avg("probability").collect()
    )
    assert means == {
        True: pytest.approx(0.8, abs=0.1),
        False: pytest.approx(0.2, abs=0.12),
    }


def test_falls_back_to_base_rules_without_labels(spark):
    untrained_model = quality_rules.fit(
        documents(spark, []), create_df(spark, LABEL_SCHEMA, [])
    )
    result_df = quality_rules.evaluate_quality(
        documents(spark, [(1, generate_text(1, 80)), (2, "short")]), untrained_model
    )
    assert collect_sorted_rows(result_df, "row.doc_id", "probability", "kept") == [
        (1, 0.5, True),
        (2, 0.5, False),
    ]
    assert (
        quality_rules.evaluate_quality(documents(spark, []), untrained_model).collect()
        == []
    )


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(spark):
    data_dir = get_sample_dir("sf0.01")
    labels_df = queries.read_table(spark, data_dir, "labels").subtract(
        queries.read_training_labels(spark, data_dir)
    )
    result_df = (
        queries.quality_verdicts(spark, data_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    retention_rates = dict(
        result_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.1
