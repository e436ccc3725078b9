import re
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    executed_plans,
    list_files_by_partition,
    create_df,
    collect_sorted_rows,
    count_table_scans,
    settings,
)
from tillhouse.days import OPEN_END_DATE
from tillhouse.plans.runner import ALL_JOBS
from tillhouse.session import map_concurrently
from tillhouse.storage.scratch import (
    drop_scratch,
    materialize_with_metrics,
    get_shared_folder,
    staging,
    unique_name,
)
from tillhouse.storage.table import MissingSnapshot, SchemaMismatch, Table
from tillhouse.storage.upsert import PartitionMovement, upsert
from tillhouse.storage.warehouse import VerificationError, Warehouse

NOTES = Table("notes", "ds string, id bigint, text string", key=("id",))
MONDAY, TUESDAY = "2025-06-23", "2025-06-24"


@pytest.fixture
def notes(spark):
    return lambda *rows: create_df(spark, NOTES.columns, rows)


def test_write_overwrites_only_partitions_in_input(warehouse, notes):
    first_result = warehouse.write(
        NOTES, notes((MONDAY, 1, "a"), (TUESDAY, 2, "b"), (None, 3, "c"))
    )
    warehouse.write(NOTES, notes((TUESDAY, 4, "d")))
    warehouse.write(NOTES, notes())
    assert (first_result.row_count, first_result.days) == (3, {MONDAY, TUESDAY, None})
    assert collect_sorted_rows(warehouse.read(NOTES)) == [
        (MONDAY, 1, "a"),
        (TUESDAY, 4, "d"),
        (None, 3, "c"),
    ]


def test_task_with_interleaved_dates_writes_one_file_per_partition(warehouse, notes):
    df = notes(*((f"2025-06-{n % 30 + 1:02}", n, "a") for n in range(90)))
    assert warehouse.write(NOTES, df.coalesce(1), regroup=False).row_count == 90
    assert [
        len(files) for files in list_files_by_partition(warehouse, NOTES).values()
    ] == [1] * 30


def test_columns_are_matched_by_name(spark, warehouse, notes):
    warehouse.write(
        NOTES,
        create_df(
            spark, "text string, other int, id int, ds string", [("a", 9, 1, MONDAY)]
        ),
    )
    assert collect_sorted_rows(warehouse.read(NOTES)) == [(MONDAY, 1, "a")]
    with pytest.raises(SchemaMismatch, match="lack text"):
        warehouse.write(NOTES, notes().drop("text"))


def test_empty_snapshot_clears_partition_and_is_not_treated_as_missing(
    warehouse, notes
):
    day = date.fromisoformat(MONDAY)
    with pytest.raises(MissingSnapshot):
        warehouse.snapshot(NOTES, day)
    warehouse.write_snapshot(NOTES, day, notes((None, 1, "a")))
    assert collect_sorted_rows(warehouse.snapshot(NOTES, day)) == [(MONDAY, 1, "a")]
    warehouse.write_snapshot(NOTES, day, notes())
    assert collect_sorted_rows(warehouse.snapshot(NOTES, day)) == []


def test_failed_write_leaves_table_unchanged(warehouse, notes):
    warehouse.write(NOTES, notes((MONDAY, 1, "a")))
    with pytest.raises(PySparkException):
        warehouse.write(
            NOTES,
            warehouse.read(NOTES).withColumn("text", F.raise_error("no")),
            regroup=False,
        )
    assert collect_sorted_rows(warehouse.read(NOTES)) == [(MONDAY, 1, "a")]


def test_task_retries_do_not_duplicate_rows_or_metrics(spark, warehouse):
    def fail_midway_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("made up for the test")
            yield batch

    df = spark.range(80_000, numPartitions=2).selectExpr(
        f"'{MONDAY}' AS ds", "id", "'a' AS text"
    )
    df = df.mapInArrow(fail_midway_on_first_attempt, df.schema)
    assert warehouse.write(NOTES, df, regroup=False).row_count == 80_000
    assert materialize_with_metrics(df, count=F.count("*"))[1] == {"count": 80_000}


def test_verification_detects_duplicate_key(warehouse, notes):
    with pytest.raises(VerificationError, match="repeat a key"):
        warehouse.write(NOTES, notes((MONDAY, 1, "a"), (MONDAY, 1, "b")))


@pytest.mark.parametrize(
    "damage", [lambda df: df.filter("id = 1"), lambda df: df.replace("b", "B")]
)
def test_verification_detects_missing_or_modified_row(
    warehouse, notes, monkeypatch, damage
):
    read = warehouse.read
    monkeypatch.setattr(warehouse, "read", lambda table: damage(read(table)))
    with pytest.raises(VerificationError, match="read back"):
        warehouse.write(NOTES, notes((MONDAY, 1, "a"), (MONDAY, 2, "b")))


def test_excerpt_reuses_verification_scan_and_all_rows_are_still_verified(
    spark, warehouse, notes, monkeypatch
):
    table = replace(NOTES, key=())
    df = notes(
        (MONDAY, 1, None),
        (MONDAY, 1, None),
        (None, 1, "a"),
        (MONDAY, 2, "b"),
        (MONDAY, None, "c"),
    )

    def filter_first_id(stored_df):
        return stored_df.filter("id = 1")

    with executed_plans(spark) as plans:
        result = warehouse.write(table, df, excerpt=filter_first_id)
        assert (result.row_count, collect_sorted_rows(result.excerpt)) == (
            5,
            collect_sorted_rows(filter_first_id(df)),
        )
    assert count_table_scans(table, plans) == 1
    assert (
        collect_sorted_rows(
            warehouse.write(table, notes(), excerpt=filter_first_id).excerpt
        )
        == []
    )
    with pytest.raises(ValueError, match="has a key"):
        warehouse.write(NOTES, df, excerpt=filter_first_id)
    with pytest.raises(VerificationError, match="id may not be null"):
        warehouse.write(replace(table, required=("id",)), df, excerpt=filter_first_id)
    read = warehouse.read
    monkeypatch.setattr(warehouse, "read", lambda table: read(table).replace("b", "B"))
    with pytest.raises(VerificationError, match="read back"):
        warehouse.write(table, df, excerpt=filter_first_id)


def test_recovers_existing_partitions_missing_from_catalog(spark, tmp_path, notes):
    location = str(tmp_path / "the shop's tables")
    Warehouse(spark, unique_name(), location).write(
        NOTES, notes((MONDAY, 1, "a"), (None, 2, "b"))
    )
    reopened = Warehouse(spark, unique_name(), location)
    assert (
        map_concurrently(spark, lambda table: reopened.read(table).count(), [NOTES] * 4)
        == [2] * 4
    )
    reopened.write(NOTES, notes((TUESDAY, 3, "c")))
    assert collect_sorted_rows(reopened.read(NOTES), "id") == [(1,), (2,), (3,)]


def test_drop_scratch_preserves_persistent_warehouses(spark, tmp_path, notes):
    persistent = Warehouse(spark, unique_name(), str(tmp_path))
    scratch = Warehouse.scratch(spark)
    for warehouse in (persistent, scratch):
        warehouse.write(NOTES, notes((MONDAY, 1, "a")))
    drop_scratch(spark)
    assert not spark.catalog.databaseExists(scratch.namespace)
    assert list_files_by_partition(scratch, NOTES) == {}
    assert collect_sorted_rows(persistent.read(NOTES)) == [(MONDAY, 1, "a")]


def test_existing_table_must_match_declared_schema_location_and_partitioning(
    spark, tmp_path
):
    warehouse = Warehouse(spark, unique_name(), str(tmp_path / "our tables"))

    def reopen_warehouse():
        return Warehouse(spark, warehouse.namespace, warehouse.location)

    assert warehouse.create(NOTES) == reopen_warehouse().create(NOTES)
    with pytest.raises(SchemaMismatch, match="text should be int"):
        reopen_warehouse().create(
            replace(NOTES, columns="ds string, id bigint, text int")
        )
    with pytest.raises(SchemaMismatch, match="another warehouse"):
        Warehouse(spark, warehouse.namespace, str(tmp_path / "elsewhere")).create(NOTES)

    spark.sql(
        f"CREATE TABLE {warehouse.namespace}.by_text ({NOTES.columns}) USING parquet PARTITIONED BY (text)"
    )
    with pytest.raises(SchemaMismatch, match="not partitioned by ds"):
        reopen_warehouse().create(replace(NOTES, name="by_text"))


def test_write_to_externally_created_table_preserves_layout_and_other_partitions(
    spark, warehouse, tmp_path, notes
):
    table_name = f"{warehouse.namespace}.notes"
    layout = f"USING orc PARTITIONED BY (ds) LOCATION '{tmp_path}'"
    spark.sql(f"CREATE TABLE {table_name} (text string, id bigint, ds string) {layout}")
    spark.sql(
        f"INSERT INTO {table_name} VALUES ('a', 1, '{MONDAY}'), ('b', 2, '{TUESDAY}')"
    )
    warehouse.write(NOTES, notes((TUESDAY, 3, "c")))
    assert collect_sorted_rows(spark.table(table_name)) == [
        ("a", 1, MONDAY),
        ("c", 3, TUESDAY),
    ]
    assert len(list(tmp_path.glob("ds=*/*.orc"))) == 2
    assert (
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    )


@pytest.mark.parametrize(
    ("written", "read_back"),
    [([(1, 1), (1, 1)], [(9, 9), (9, 9)]), ([(5, None)], [(None, 5)])],
    ids=["equal rows", "moved null"],
)
def test_verification_detects_differences_missed_by_naive_checksum(
    spark, warehouse, monkeypatch, written, read_back
):
    table = Table("pairs", "a bigint, b bigint, ds string")
    monkeypatch.setattr(
        warehouse,
        "read",
        lambda _: create_df(
            spark, table.columns, [(*row, MONDAY) for row in read_back]
        ),
    )
    with pytest.raises(VerificationError, match="read back"):
        warehouse.write(
            table, create_df(spark, table.columns, [(*row, MONDAY) for row in written])
        )


def test_verification_avoids_shuffling_full_keys_and_decimal_arithmetic(
    spark, warehouse, notes
):
    with executed_plans(spark) as plans:
        warehouse.write(
            replace(NOTES, key=("ds", "text")),
            notes((MONDAY, 1, "a"), (MONDAY, 2, "b")),
        )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)",
        re.sub(r"xxhash64\(.*?, 42\)", "hash", plans[-1]),
    )
    assert shuffle_inputs and not any("text" in columns for columns in shuffle_inputs)
    assert not any("decimal" in plan for plan in plans)


@pytest.mark.parametrize(("count", "is_shuffled"), [(3, False), (20_000, True)])
def test_verification_skips_shuffle_only_for_small_snapshots(
    spark, warehouse, count, is_shuffled
):
    day = date.fromisoformat(MONDAY)
    df = spark.range(count, numPartitions=3).selectExpr(
        "nullif(id, 0) AS id", "NULL AS text"
    )
    with executed_plans(spark) as plans:
        assert warehouse.write_snapshot(NOTES, day, df).row_count == count
    assert ("Exchange" in plans[-1]) == is_shuffled
    with pytest.raises(VerificationError, match="1 rows repeat a key"):
        warehouse.write_snapshot(NOTES, day, df.union(df.filter("id IS NULL")))


def test_hash_collisions_are_not_reported_as_duplicate_keys(
    warehouse, notes, monkeypatch
):
    monkeypatch.setattr(
        "tillhouse.storage.warehouse._hash_of", lambda _columns: F.xxhash64("ds")
    )
    assert (
        warehouse.write(
            NOTES, notes((MONDAY, 1, "a"), (MONDAY, 2, "b"), (MONDAY, None, "c"))
        ).row_count
        == 3
    )
    with pytest.raises(VerificationError, match="1 rows repeat a key"):
        warehouse.write(
            NOTES, notes((MONDAY, 1, "a"), (MONDAY, None, "b"), (MONDAY, None, "c"))
        )


def test_files_follow_declared_sort_order(spark, warehouse, notes):
    warehouse.write(
        replace(NOTES, sorted_by=("id",)),
        notes(*((MONDAY, n * 7 % 50, "a") for n in range(50))),
    )
    assert [row.id for row in warehouse.read(NOTES).collect()] == list(range(50))


def test_verification_detects_null_in_required_column(warehouse, notes):
    with pytest.raises(VerificationError, match="id may not be null"):
        warehouse.write(
            replace(NOTES, required=("id",)),
            notes((MONDAY, 1, "a"), (MONDAY, None, "b")),
        )


def test_all_dws_and_ads_tables_declare_a_key():
    assert [
        job.name
        for job in ALL_JOBS
        if job.layer in ("dws", "ads") and not job.table.key
    ] == []


def test_upsert_rewrites_only_changed_partitions(warehouse, notes):
    warehouse.write(
        NOTES, notes((MONDAY, 1, None), (TUESDAY, 2, None), (TUESDAY, 3, "c"))
    )
    before = list_files_by_partition(warehouse, NOTES)
    updates_df = notes((MONDAY, 1, None), (TUESDAY, 2, "b"), (TUESDAY, None, "d"))

    assert upsert(warehouse, NOTES, updates_df) == {MONDAY, TUESDAY}
    after = list_files_by_partition(warehouse, NOTES)
    assert collect_sorted_rows(warehouse.read(NOTES), "id", "text") == [
        (1, None),
        (2, "b"),
        (3, "c"),
        (None, "d"),
    ]
    assert after[MONDAY] == before[MONDAY]

    assert upsert(warehouse, NOTES, updates_df) == {MONDAY, TUESDAY}
    assert list_files_by_partition(warehouse, NOTES) == after


def test_upsert_moves_last_row_out_of_open_partition(warehouse, notes):
    warehouse.write(NOTES, notes((MONDAY, 1, "done"), (OPEN_END_DATE, 2, "open")))
    upsert(
        warehouse,
        NOTES,
        notes((TUESDAY, 2, "done")),
        moves=PartitionMovement.TO_EARLIER_DAYS,
    )
    assert collect_sorted_rows(warehouse.read(NOTES)) == [
        (MONDAY, 1, "done"),
        (TUESDAY, 2, "done"),
    ]


def test_upsert_replaces_all_rows_with_matching_key(warehouse, notes):
    table = replace(NOTES, key=())
    warehouse.write(
        table,
        notes((MONDAY, 1, "a"), (MONDAY, 1, "a"), (MONDAY, 2, "b"), (None, 3, "c")),
    )
    upsert(
        warehouse,
        table,
        notes((TUESDAY, 1, "a"), (None, 3, "c"), (None, 3, "c")),
        by=["id"],
        moves=PartitionMovement.ANYWHERE,
    )
    assert collect_sorted_rows(warehouse.read(table)) == [
        (MONDAY, 2, "b"),
        (TUESDAY, 1, "a"),
        (None, 3, "c"),
        (None, 3, "c"),
    ]


@pytest.mark.parametrize(("most_ids", "is_shuffled"), [(2, False), (1, True)])
def test_upsert_uses_sort_merge_join_only_above_broadcast_threshold(
    spark, warehouse, notes, monkeypatch, most_ids, is_shuffled
):
    monkeypatch.setattr(
        "tillhouse.storage.upsert.BROADCAST_IDS", most_ids, raising=False
    )
    warehouse.write(
        NOTES, notes((MONDAY, 1, "a"), (MONDAY, 2, "b"), (MONDAY, None, "c"))
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), executed_plans(spark) as plans:
        upsert(warehouse, NOTES, notes((MONDAY, 2, "B"), (MONDAY, 3, "d")))
    assert any("SortMergeJoin" in plan for plan in plans) == is_shuffled
    assert collect_sorted_rows(warehouse.read(NOTES), "id", "text") == [
        (1, "a"),
        (2, "B"),
        (3, "d"),
        (None, "c"),
    ]


def mock_cluster_session(conf):
    """Return a mock cluster session with only the attributes that ``get_shared_folder`` uses."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    assert (
        get_shared_folder(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({}))


def test_staged_files_are_deleted_on_context_exit(spark, notes):
    with staging(spark) as stage:
        staged_df = stage(notes((MONDAY, 1, "a")))
        files = [Path(urlparse(uri).path) for uri in staged_df.inputFiles()]
        assert collect_sorted_rows(staged_df) == [(MONDAY, 1, "a")]
    assert files and not any(file.exists() for file in files)
