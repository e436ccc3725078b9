import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    make_labelled_documents,
    make_edge_case_documents,
)
from tests.support import create_df, collect_sorted_rows, get_sample_dir
from tillhouse.llm import queries, rule_ensemble
from tillhouse.llm.labelled import sample_labelled_documents
from tillhouse.llm.rule_ensemble import Condition, RuleEnsemble

LABEL_SCHEMA = "doc_id long, quality int"


def test_sparse_model_classifies_unseen_documents_despite_edge_case_rows_and_labels(
    spark,
):
    labelled_docs = make_labelled_documents(400)
    corpus_df = documents(
        spark, [*(row[:2] for row in labelled_docs), *make_edge_case_documents()]
    )
    labels_df = create_df(
        spark,
        LABEL_SCHEMA,
        [
            *((n, quality) for n, _, quality in labelled_docs[:100]),
            (None, 0),
            (1, None),
            (2, 1),
        ],
    )
    model = rule_ensemble.fit(corpus_df, labels_df)
    scores = collect_sorted_rows(
        rule_ensemble.score(corpus_df, model), "row.doc_id", "score"
    )
    assert 0 < len(model.weights) <= 20
    assert len(scores) == corpus_df.count() and all(
        0 < score < 1 for _, score in scores
    )
    assert [round(dict(scores)[n]) for n, _, _ in labelled_docs[200:]] == [
        quality for _, _, quality in labelled_docs[200:]
    ]
    assert model == rule_ensemble.fit(corpus_df.repartition(5), labels_df)


def test_handwritten_rules_produce_expected_scores_and_description(spark):
    long_and_varied = (
        Condition("words", True, 2),
        Condition("word_variety", True, 0.75),
    )
    model = RuleEnsemble(
        -1.0, {long_and_varied: 1.0, (Condition("words", False, 0),): -2.0}
    )
    scored_df = rule_ensemble.score(
        documents(spark, enumerate(["a b c", "a a a", None])), model
    )
    scores = [
        score for _, score in collect_sorted_rows(scored_df, "row.doc_id", "score")
    ]
    assert scores == pytest.approx([0.5, 0.269, 0.047], abs=1e-3)
    assert str(model).splitlines()[1] == "+1.00 if words > 2 and word_variety > 0.75"


def test_score_filter_computes_features_once_without_python_udfs_or_shuffles(
    spark, capsys
):
    model = RuleEnsemble(
        0.0, {(Condition("digits_per_char", True, n / 10),): 1.0 for n in range(5)}
    )
    corpus_df = queries.read_table(spark, get_sample_dir("sf0.001"), "documents")
    rule_ensemble.score(corpus_df, model).filter("score > 0.3").explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("[0-9]") == 1 and "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_is_constant_with_fewer_than_two_label_classes(spark, labels, score):
    corpus_df = documents(spark, [(1, "some words"), (2, None), (3, "### ###")])
    model = rule_ensemble.fit(corpus_df, create_df(spark, LABEL_SCHEMA, labels))
    assert [
        value
        for (value,) in collect_sorted_rows(
            rule_ensemble.score(corpus_df, model), "score"
        )
    ] == pytest.approx([score] * 3)


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        rule_ensemble.score(
            empty_df,
            rule_ensemble.fit(empty_df, create_df(spark, LABEL_SCHEMA, [(1, 1)])),
        ).count()
        == 0
    )


def test_sample_size_is_bounded_with_duplicate_ids(spark):
    corpus_df = documents(spark, [(n % 5, f"text {n}") for n in range(100)])
    assert (
        sample_labelled_documents(
            corpus_df, create_df(spark, LABEL_SCHEMA, [(n, 1) for n in range(50)]), 3
        ).count()
        == 3
    )


def test_held_out_accuracy_exceeds_threshold(spark):
    data_dir = get_sample_dir("sf0.01")
    held_out_df = queries.quality_scores(spark, data_dir).filter("held_out")
    predictions_df = held_out_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    assert (
        predictions_df.agg(
            F.avg((F.col("predicted") == F.col("quality")).cast("int"))
        ).first()[0]
        > 0.97
    )
