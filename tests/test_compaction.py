from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    executed_plans,
    list_files_by_partition,
    create_df,
    collect_sorted_rows,
    count_table_scans,
    settings,
)
from tillhouse.session import holding
from tillhouse.storage.compaction import compact, compact_up_to, get_file_stats
from tillhouse.storage.scratch import unique_name
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse

EVENTS = Table("events", "load bigint, text string, ds string")
MONDAY, TUESDAY = "2025-06-23", "2025-06-24"


@pytest.fixture
def rows(spark, warehouse):
    """Append four batches with duplicates and nulls to three partitions and return the stored rows."""
    for load_id in range(4):
        batch = [
            (load_id, text, day)
            for text in ("a", "a", "b", None)
            for day in (MONDAY, TUESDAY, None)
        ]
        warehouse.append(
            EVENTS,
            create_df(spark, EVENTS.columns, batch),
            known_by=F.col("load") == load_id,
        )
    return collect_sorted_rows(warehouse.read(EVENTS))


def test_rewrites_only_selected_partitions_with_too_many_files(warehouse, rows):
    files_before = list_files_by_partition(warehouse, EVENTS)
    assert compact(warehouse, EVENTS, ~F.col("ds").eqNullSafe(TUESDAY)) == {
        MONDAY,
        None,
    }
    files_after = list_files_by_partition(warehouse, EVENTS)
    assert (len(files_after[MONDAY]), len(files_after[None]), files_after[TUESDAY]) == (
        1,
        1,
        files_before[TUESDAY],
    )
    assert compact(warehouse, EVENTS, F.lit(True)) == {TUESDAY}
    assert list_files_by_partition(warehouse, EVENTS)[MONDAY] == files_after[MONDAY]
    assert collect_sorted_rows(warehouse.read(EVENTS)) == rows


def test_splits_large_partitions_by_target_file_size(warehouse, rows):
    max_bytes = max(
        size
        for (size,) in collect_sorted_rows(
            get_file_stats(warehouse, EVENTS, F.lit(True)), "bytes"
        )
    )
    compact(warehouse, EVENTS, F.lit(True), target_bytes=max_bytes // 2 + 1)
    assert (
        collect_sorted_rows(get_file_stats(warehouse, EVENTS, F.lit(True)), "files")
        == [(2,)] * 3
    )


def test_compaction_writes_without_sorting(spark, warehouse, rows):
    with executed_plans(spark) as plans:
        compact(warehouse, EVENTS, F.lit(True))
    write_plans = [
        plan
        for plan in plans
        if "InsertIntoHadoopFsRelation" in plan and "CollectMetrics" in plan
    ]
    assert len(write_plans) == 2
    assert not any(") Sort" in plan for plan in write_plans)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_compaction_report_adds_only_one_scan(spark, warehouse, rows):
    with executed_plans(spark) as plans:
        compact_up_to(warehouse, EVENTS, date.fromisoformat(TUESDAY)).collect()
    # One scan each to collect file stats, copy the rows, verify the new files and build the report.
    assert count_table_scans(EVENTS, plans) == 4


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_report_counts_null_and_duplicate_rows_but_ignores_empty_files(
    spark, tmp_path, file_format
):
    warehouse = Warehouse(spark, unique_name(), str(tmp_path), file_format)
    end_date = date.fromisoformat(MONDAY)
    assert collect_sorted_rows(compact_up_to(warehouse, EVENTS, end_date)) == []
    warehouse.clear(EVENTS, ["2025-06-22", MONDAY, TUESDAY])
    for load_id in range(2):
        batch = [
            (load_id, text, day)
            for text in ("a", "a", None)
            for day in (MONDAY, TUESDAY, None)
        ]
        warehouse.append(
            EVENTS,
            create_df(spark, EVENTS.columns, batch),
            known_by=F.col("load") == load_id,
        )
    partition_bytes = dict(
        collect_sorted_rows(
            get_file_stats(warehouse, EVENTS, F.lit(True)), "ds", "bytes"
        )
    )

    report_df = compact_up_to(warehouse, EVENTS, end_date)
    assert report_df.columns == [
        "ds",
        "row_count",
        "files_before",
        "bytes_before",
        "files_after",
    ]
    assert collect_sorted_rows(report_df) == [
        (day, 6, 2, partition_bytes[day], file_count)
        for day, file_count in [(MONDAY, 1), (TUESDAY, 2), (None, 2)]
    ]


def test_file_split_across_tasks_is_counted_once(spark, warehouse):
    events_df = spark.range(20_000, numPartitions=1).selectExpr(
        "id AS load", "string(id) AS text", f"'{MONDAY}' AS ds"
    )
    with holding(spark, "parquet.block.size", "16384"):
        warehouse.write(EVENTS, events_df, regroup=False)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        assert (
            warehouse.read(EVENTS).select(F.spark_partition_id()).distinct().count() > 1
        )
        report_df = compact_up_to(warehouse, EVENTS, date.fromisoformat(MONDAY))
        assert collect_sorted_rows(
            report_df, "row_count", "files_before", "files_after"
        ) == [(20_000, 1, 1)]


def test_recovers_from_failure_during_file_swap_without_data_loss(
    warehouse, rows, monkeypatch
):
    original_write = warehouse.write

    def fail_during_swap(table, *args, **kwargs):
        if table is EVENTS:
            warehouse.clear(EVENTS, [MONDAY])
            raise OSError("made up for the test")
        return original_write(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "write", fail_during_swap)
        compact(warehouse, EVENTS, F.lit(True))
    compact(warehouse, EVENTS, F.lit(True))
    assert collect_sorted_rows(warehouse.read(EVENTS)) == rows
    assert (
        collect_sorted_rows(get_file_stats(warehouse, EVENTS, F.lit(True)), "files")
        == [(1,)] * 3
    )
