from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.llm.corpus import documents, make_edge_case_documents, split
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    get_sample_dir,
    settings,
)
from tillhouse.llm import queries
from tillhouse.llm.curriculum import (
    expand_to_training_order,
    plan_mix,
    assign_schedules_round_robin,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SCHEDULE_SCHEMA = "source string, schedule array<double>"


def make_uniform_documents(spark, **counts_by_source):
    sources = Counter(counts_by_source).elements()
    return documents(
        spark,
        [(n, "ten " * 10, source) for n, source in enumerate(sources)],
        DOCUMENT_SCHEMA,
    )


def test_schedules_are_assigned_in_code_point_order_with_nulls_last(spark):
    corpus_df = documents(
        spark,
        [(1, "", source) for source in ("😀", None, "b", "Ａ", "B", "", "b")],
        DOCUMENT_SCHEMA,
    )
    schedules_df = assign_schedules_round_robin(corpus_df, [(5, 5), (2, 2), (1, 1)])
    initial_weights = {
        source: schedule[0] for source, schedule in schedules_df.collect()
    }
    assert initial_weights == {"": 5, "B": 2, "b": 1, "Ａ": 5, "😀": 2, None: 1}


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    corpus_df = make_uniform_documents(spark, a=10, b=40, c=50)
    plan_df = plan_mix(
        corpus_df,
        assign_schedules_round_robin(corpus_df, queries.SCHEDULES),
        budget=1.5,
    )
    assert collect_sorted_rows(
        plan_df.select("row.source", "source_size", "target").distinct()
    ) == [
        ("a", 100, 200.0),
        ("b", 400, 800.0),
        ("c", 500, 500.0),
    ]


def test_cumulative_samples_per_source_match_schedule_integral(spark):
    weights = {
        "falling": [4.0, 0.0],
        "late": [0.0, 0.0, 8.0],
        "level": [2.0, 2.0, 2.0, 2.0],
    }
    integrals = {
        "falling": lambda t: 2 * t - t * t,
        "late": lambda t: max(2 * t - 1, 0) ** 2,
        "level": lambda t: t,
    }
    plan_df = plan_mix(
        make_uniform_documents(spark, falling=300, late=200, level=400),
        create_df(spark, SCHEDULE_SCHEMA, weights.items()),
    )
    positions_by_source = defaultdict(list)
    for source, positions in plan_df.select("row.source", "positions").collect():
        positions_by_source[source] += positions
    for source, integral in integrals.items():
        for progress in np.linspace(0, 1, 21):
            assert sum(
                position <= progress for position in positions_by_source[source]
            ) == pytest.approx(300 * integral(progress), abs=1)
    ordered_sources = [
        row.source for row in expand_to_training_order(plan_df).collect()
    ]
    assert (
        "late" not in ordered_sources[:370]
        and Counter(ordered_sources[-100:]).most_common(1)[0][0] == "late"
    )


def test_plan_for_edge_cases_is_independent_of_partitioning(spark):
    rows = [
        (n, text, [None, "a"][len(text or "") % 2])
        for n, text in make_edge_case_documents()
    ] + [(1, "", "blank")]
    corpus_df = documents(spark, rows, DOCUMENT_SCHEMA)
    schedules_df = assign_schedules_round_robin(corpus_df, queries.SCHEDULES)
    columns = "row.doc_id", "size", "positions"
    plan_df = plan_mix(corpus_df, schedules_df, 1.5)
    plan_rows = plan_df.select(*columns).collect()
    assert_same_rows(
        [row[:2] for row in plan_rows], [(n, len(split(text))) for n, text, _ in rows]
    )
    assert all(len(positions) <= (2 if size else 0) for _, size, positions in plan_rows)
    assert expand_to_training_order(plan_df).columns == corpus_df.columns
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert_same_rows(
            plan_mix(corpus_df.coalesce(1), schedules_df, 1.5)
            .select(*columns)
            .collect(),
            plan_rows,
        )


def test_unscheduled_source_is_excluded_and_invalid_schedule_raises(spark):
    corpus_df = make_uniform_documents(spark, a=3, b=3)
    mixed_df = expand_to_training_order(
        plan_mix(
            corpus_df, create_df(spark, SCHEDULE_SCHEMA, [("a", [1.0, 1.0])]), budget=5
        )
    )
    assert collect_sorted_rows(mixed_df, "source") == [("a",)] * 6
    with pytest.raises(PySparkException, match="needs one schedule"):
        plan_mix(corpus_df, create_df(spark, SCHEDULE_SCHEMA, [("a", [1.0, -1.0])]))


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [], DOCUMENT_SCHEMA)
    assert (
        expand_to_training_order(
            plan_mix(
                empty_df, assign_schedules_round_robin(empty_df, queries.SCHEDULES)
            )
        ).count()
        == 0
    )


def test_each_source_is_within_half_a_document_of_its_target(spark):
    data_dir = get_sample_dir("sf0.01")
    sources_df = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "source"
    )
    mix_pdf = queries.source_mix(spark, data_dir).join(sources_df, "doc_id").toPandas()
    by_source = mix_pdf.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert by_source.target.sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert ((by_source.taken - by_source.target).abs() <= by_source["size"] / 2).all()
    assert (mix_pdf.taken <= 2 * mix_pdf["size"]).all() and (
        mix_pdf.target <= 2 * mix_pdf.source_size
    ).all()
