from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    make_labelled_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows, settings
from tillhouse.llm.token_files import read_tokens
from tillhouse.storage.scratch import materialize_as_files

pytestmark = pytest.mark.slow

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
BENCHMARK_QUESTION = generate_text(5000, 30)
LABELLED_DOCUMENTS = make_labelled_documents(100)
DUPLICATE_DOCUMENTS = [
    (1001, LABELLED_DOCUMENTS[1][1]),
    (1002, LABELLED_DOCUMENTS[2][1].replace("b", "B", 1)),
]
CONTAMINATED_DOCUMENT = (
    1003,
    f"{generate_text(5001, 40)} {BENCHMARK_QUESTION} {generate_text(5002, 40)}",
)


def write_tables(spark, data_dir, rows):
    rows_with_source = [
        (doc_id, text, ["a", "b", None][(doc_id or 0) % 3]) for doc_id, text in rows
    ]
    documents(spark, rows_with_source, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, quality) for doc_id, _, quality in LABELLED_DOCUMENTS]
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(
        spark, "item_id long, text string", [(1, BENCHMARK_QUESTION)]
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def collect_stage_outputs(spark, data_dir):
    outputs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize_as_files(stage(spark, outputs[-1], data_dir)))
    return outputs


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    data_dir = write_tables(
        spark,
        tmp_path,
        [
            *(row[:2] for row in LABELLED_DOCUMENTS),
            *DUPLICATE_DOCUMENTS,
            CONTAMINATED_DOCUMENT,
        ],
    )
    outputs = collect_stage_outputs(spark, data_dir)
    raw, filtered, deduplicated, decontaminated, mixed, written = (
        Counter(n for (n,) in collect_sorted_rows(df, "doc_id")) for df in outputs
    )
    assert all(df.schema == outputs[0].schema for df in outputs[:-1])
    assert set(raw - filtered) == {
        doc_id for doc_id, _, quality in LABELLED_DOCUMENTS if not quality
    }
    assert set(filtered - deduplicated) == {1001, 1002}
    assert set(deduplicated - decontaminated) == {1003}
    assert (
        set(mixed) <= set(decontaminated)
        and max(mixed.values()) == 2
        and mixed.total() > 1.3 * decontaminated.total()
    )
    assert written == mixed
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/tokens")
    ) == collect_sorted_rows(outputs[-1])
    assert read_tokens(spark, f"{data_dir}/tokens").count() == mixed.total()


def test_token_files_preserve_curriculum_order(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, [row[:2] for row in LABELLED_DOCUMENTS])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mixed_df = corpus_pipeline.mix_sources(
            spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
        )
        expected_order = [row.doc_id for row in mixed_df.collect()]
        materialized_df = materialize_as_files(mixed_df)
    assert len(materialized_df.inputFiles()) > 1 and expected_order != sorted(
        expected_order
    )
    index_df = corpus_pipeline.write_token_ids(spark, materialized_df, data_dir)
    assert [
        doc_id for _, doc_id in collect_sorted_rows(index_df, "start", "doc_id")
    ] == expected_order


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_cases_without_adding_ids(spark, tmp_path, stage):
    data_dir = write_tables(spark, tmp_path, make_edge_case_documents())
    result_df = stage(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert (
        {None}
        < {doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")}
        <= {doc_id for doc_id, _ in make_edge_case_documents()}
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
