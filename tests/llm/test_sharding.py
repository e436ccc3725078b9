from collections import defaultdict

import pytest

from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    get_sample_dir,
    settings,
)
from tillhouse.llm import queries
from tillhouse.llm.sharding import assign_shards, write_shards


def get_checked_shard_sizes(rows):
    """Assert that each shard's slots are contiguous from zero and return the shard sizes in bytes."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in rows_by_shard.items()
    }


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed corpus in which a third of the rows share one text and the remaining texts are generated in pairs."""
    return documents(
        spark, [(n, generate_text(n // 3 if n % 3 else -1, 12)) for n in range(9000)]
    )


def test_shards_are_balanced_and_only_oversized_groups_are_split(skewed):
    rows = assign_shards(skewed, 7).collect()
    sizes = get_checked_shard_sizes(rows)
    assert sizes == dict.fromkeys(
        range(7), pytest.approx(sum(sizes.values()) / 7, rel=0.01)
    )
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        generate_text(-1, 12)
    ]


def test_assignment_is_independent_of_shuffle_partition_count(spark, skewed):
    columns = "row.doc_id", "shard", "slot"
    expected = collect_sorted_rows(assign_shards(skewed, 8), *columns)
    with settings(spark, {"spark.sql.shuffle.partitions": "90"}):
        assert collect_sorted_rows(assign_shards(skewed, 8), *columns) == expected


@pytest.mark.parametrize("shards", [1, 40])
def test_assigns_slot_to_every_edge_case_row(spark, shards):
    rows = assign_shards(documents(spark, make_edge_case_documents()), shards).collect()
    assert set(get_checked_shard_sizes(rows)) <= set(range(shards))
    expected = [
        (n, len((text or "").encode()) + 8) for n, text in make_edge_case_documents()
    ]
    assert_same_rows([(row.row.doc_id, row.size) for row in rows], expected)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3).count() == 0


def test_write_shards_partitions_by_shard_and_preserves_documents(
    spark, skewed, tmp_path
):
    write_shards(assign_shards(skewed, 3), str(tmp_path / "shards"))
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("row.*")
    ) == collect_sorted_rows(skewed)


def test_query_balances_shards_with_one_shuffle_and_no_python_udfs(spark, capsys):
    result_df = queries.balanced_shards(spark, get_sample_dir("sf0.01"))
    result_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan
    rows = result_df.collect()
    sizes = get_checked_shard_sizes(rows)
    max_row_size = max(row.size for row in rows)
    assert sizes == dict.fromkeys(
        range(24), pytest.approx(sum(sizes.values()) / 24, abs=max_row_size)
    )
