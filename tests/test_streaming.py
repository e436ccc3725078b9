"""Tests that streaming results are unaffected by out-of-order data and redelivered batches."""

import os
import re
import time
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    to_epoch_millis,
    executed_plans,
    list_files_by_partition,
    create_df,
    log_row,
    collect_sorted_rows,
    settings,
    write_parquet_file,
)
from tillhouse.days import DEFAULT_BUSINESS_DATE
from tillhouse.sources.reader import FileSources
from tillhouse.sources.schemas import BASE_INFO, LOG, ORDER_INFO, PAYMENT_INFO
from tillhouse.streaming import orders, page_views, sinks, traffic
from tillhouse.streaming.replay import process_available, replay

pytestmark = pytest.mark.slow


def read_output(warehouse, output):
    return (
        warehouse.read_view(output)
        if isinstance(output, str)
        else warehouse.published(output)
    )


def stream_out_of_order_with_crash(job, history, tables, warehouse):
    """Stream the rows in two out-of-order batches, simulating a crash just before the last batch is committed."""
    inbox = FileSources(history.spark, f"{warehouse.location}/inbox")
    for bucket in (0, 1):
        for table in tables:
            inbox.deliver(
                table,
                history.read(table).filter(F.pmod(F.xxhash64("*"), F.lit(2)) == bucket),
            )
        process_available(job, inbox, warehouse)

    (commits_dir,) = Path(urlparse(warehouse.location).path).glob("_progress/*/commits")
    for name in ("1", ".1.crc"):
        (commits_dir / name).unlink()
    process_available(job, inbox, warehouse)
    assert (commits_dir / "1").exists()


@pytest.mark.parametrize(
    ("name", "job", "tables", "output"),
    [
        (
            "stream_page_view_load",
            page_views.load_page_views,
            [LOG],
            page_views.LIVE_PAGE_VIEWS,
        ),
        (
            "stream_channel_hourly_traffic",
            traffic.track_channel_hours,
            [LOG],
            traffic.CHANNEL_HOURS,
        ),
        ("stream_session_summary", traffic.track_sessions, [LOG], traffic.SESSIONS),
        (
            "stream_order_payment_match",
            orders.match_payments,
            [ORDER_INFO, PAYMENT_INFO],
            orders.ORDER_PAYMENTS,
        ),
    ],
    ids=["page views", "channel hours", "sessions", "order payments"],
)
def test_final_output_matches_reference_sql(
    spark, odd_dir, warehouse, name, job, tables, output
):
    stream_out_of_order_with_crash(job, FileSources(spark, odd_dir), tables, warehouse)
    assert_matches_sql(read_output(warehouse, output), name, odd_dir)


def test_deduplicates_log_lines_across_batches(spark, odd_dir, warehouse):
    stream_out_of_order_with_crash(
        page_views.load_distinct_page_views,
        FileSources(spark, odd_dir),
        [LOG],
        warehouse,
    )
    counts_df = page_views.aggregate_views_by_day_and_page(
        warehouse.read(page_views.DISTINCT_PAGE_VIEWS)
    )
    assert_matches_sql(counts_df, "stream_log_dedup", odd_dir)


def test_province_totals_are_idempotent_on_batch_replay(spark, odd_dir, warehouse):
    history = FileSources(spark, odd_dir)
    job = partial(
        orders.track_province_orders,
        base=history.snapshot(BASE_INFO, DEFAULT_BUSINESS_DATE),
    )
    stream_out_of_order_with_crash(job, history, [ORDER_INFO], warehouse)
    assert_matches_sql(
        warehouse.published(orders.PROVINCE_ORDERS), "stream_province_orders", odd_dir
    )


def test_previously_read_table_reflects_new_batches(spark, odd_dir, warehouse):
    history = FileSources(spark, odd_dir)
    inbox = FileSources(spark, f"{warehouse.location}/inbox")
    assert warehouse.read(page_views.LIVE_PAGE_VIEWS).count() == 0
    for batch_count in (1, 2):
        inbox.deliver(LOG, history.read(LOG))
        process_available(page_views.load_page_views, inbox, warehouse)
        assert (
            warehouse.read(page_views.LIVE_PAGE_VIEWS).count()
            == batch_count * history.page_views().count()
        )


NOON = datetime(2025, 6, 25, 12)


def order(number, placed=NOON):
    return {"id": number, "create_time": placed, "ds": "20250625"}


def payment(number, paid=NOON):
    return {
        "id": number,
        "order_id": number,
        "payment_status": "1602",
        "callback_time": paid,
        "ds": "20250625",
    }


def write_source_batch(source_dir, file_name, rows_by_table):
    return [
        write_parquet_file(
            source_dir / f"{table.name}.parquet" / file_name, table, rows
        )
        for table, rows in rows_by_table.items()
    ]


def province_orders_without_names(sources, warehouse):
    return orders.track_province_orders(
        sources, warehouse, base=create_df(sources.spark, BASE_INFO.columns, [])
    )


@pytest.mark.parametrize(
    ("job", "output", "measure"),
    [
        (page_views.load_page_views, page_views.LIVE_PAGE_VIEWS, "count(*)"),
        (
            page_views.load_distinct_page_views,
            page_views.DISTINCT_PAGE_VIEWS,
            "count(*)",
        ),
        (traffic.track_channel_hours, traffic.CHANNEL_HOURS, "sum(view_count)"),
        (traffic.track_sessions, traffic.SESSIONS, "sum(page_count)"),
        (orders.match_payments, orders.ORDER_PAYMENTS, "count_if(paid_in_time)"),
        (province_orders_without_names, orders.PROVINCE_ORDERS, "sum(order_count)"),
    ],
    ids=[
        "page views",
        "distinct views",
        "channel hours",
        "sessions",
        "order payments",
        "province orders",
    ],
)
def test_processes_month_old_files_and_extreme_values_after_restart(
    spark, tmp_path, warehouse, job, output, measure
):
    def make_batch(record_ids, timestamps):
        views = [
            log_row(ts, during_time=2**63 - 1, item=str(record_id))
            for record_id, ts in zip(record_ids, timestamps)
        ]
        malformed = [{"log": views[0]["log"] + '],"x":[1', "ds": "20250625"}]
        return {
            LOG: views + malformed,
            ORDER_INFO: list(map(order, record_ids)),
            PAYMENT_INFO: list(map(payment, record_ids)),
        }

    sources = FileSources(spark, str(tmp_path))
    millis = to_epoch_millis(NOON)
    write_source_batch(
        tmp_path, "new", make_batch([1, 2, 3], [millis, millis, 2**63 - 1])
    )
    process_available(job, sources, warehouse)
    for path in write_source_batch(
        tmp_path, "backlog", make_batch([4, 5, 6], [millis, 1000 * millis, -(2**63)])
    ):
        os.utime(path, (time.time() - 30 * 24 * 3600,) * 2)
    process_available(job, sources, warehouse)
    assert read_output(warehouse, output).selectExpr(measure).first()[0] == 6


def deduplicate(warehouse, source_dir, file_name, lines):
    write_source_batch(source_dir, file_name, {LOG: lines})
    process_available(
        page_views.load_distinct_page_views,
        FileSources(warehouse.spark, str(source_dir)),
        warehouse,
    )
    return warehouse.read(page_views.DISTINCT_PAGE_VIEWS)


def test_distinct_views_write_uses_single_shuffle_and_sort(spark, tmp_path, warehouse):
    timestamps = [
        to_epoch_millis(NOON + timedelta(minutes=n * 7 % 1000)) for n in range(1000)
    ]
    with executed_plans(spark) as plans:
        stored_df = deduplicate(
            warehouse, tmp_path, "first", list(map(log_row, timestamps * 2))
        )
    (write_plan,) = (
        plan.partition("== Initial Plan ==")[0]
        for plan in plans
        if "InsertIntoHadoopFsRelation" in plan
    )
    assert re.findall(r"(Sort|Exchange) \(", write_plan) == ["Sort", "Exchange"]
    files_by_day = list_files_by_partition(warehouse, page_views.DISTINCT_PAGE_VIEWS)
    assert [len(files) for files in files_by_day.values()] == [1, 1]
    assert [
        row.ts
        for day in sorted(files_by_day)
        for row in stored_df.filter(F.col("ds") == day).collect()
    ] == sorted(timestamps)


def test_deduplication_handles_edge_case_lines_and_batches_without_new_rows(
    tmp_path, warehouse
):
    millis = to_epoch_millis(NOON)
    views = [
        log_row(ts, page_id=None)
        for ts in (millis, 1000 * millis, -1000 * millis, 2**63 - 1)
    ]
    # Synthetic test lines: none is a page view with a valid timestamp.
    invalid_lines = [
        {"log": text, "ds": "20250625"}
        for text in (None, "", "{", '{"page":{}}', '{"page":{},"ts":1.5}')
    ]
    padded = {"log": views[0]["log"] + " ", "ds": "20250626"}
    batches = [
        invalid_lines,
        views * 2 + invalid_lines,
        views,
        [padded, *views, padded],
    ]
    counts = [
        deduplicate(warehouse, tmp_path, f"batch-{n}", lines).count()
        for n, lines in enumerate(batches)
    ]
    assert counts == [0, 4, 4, 5]


def test_deduplication_avoids_skew_from_duplicates_and_hot_timestamps(
    spark, tmp_path, warehouse, monkeypatch
):
    shuffled_counts = []
    original_unseen = page_views._unseen
    monkeypatch.setattr(
        page_views,
        "_unseen",
        lambda df, seen: shuffled_counts.append(df.count())
        or original_unseen(df, seen),
    )
    same_ts_views = [
        log_row(to_epoch_millis(NOON), item=str(item_id)) for item_id in range(4000)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        stored_df = deduplicate(
            warehouse, tmp_path, "first", same_ts_views + same_ts_views[:1] * 5000
        )
    rows_per_file = [
        count
        for (count,) in collect_sorted_rows(
            stored_df.groupBy(F.input_file_name()).count(), "count"
        )
    ]
    assert shuffled_counts == [sum(rows_per_file)] == [4000]
    assert max(rows_per_file) < 1000


def test_replays_source_directory_in_place(spark, odd_dir, tmp_path):
    spark.read.parquet(f"{odd_dir}/ods_log.parquet").write.partitionBy("ds").parquet(
        f"{tmp_path}/ods_log.parquet"
    )
    warehouse = replay(
        page_views.load_page_views, FileSources(spark, str(tmp_path)), [LOG]
    )
    warehouse_dir = Path(urlparse(warehouse.location).path)
    assert not (warehouse_dir / "inbox").exists()
    assert len(list(warehouse_dir.glob("_progress/*/commits/[0-9]"))) == 2
    assert_matches_sql(
        warehouse.published(page_views.LIVE_PAGE_VIEWS),
        "stream_page_view_load",
        odd_dir,
    )


def get_hadoop_io_bytes(spark):
    """Return the total bytes this process has read and written through Hadoop file systems."""
    fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(stats.getBytesRead() + stats.getBytesWritten() for stats in fs_stats)


@pytest.mark.parametrize(
    ("job", "ledger"),
    [
        (page_views.load_distinct_page_views, page_views.DISTINCT_PAGE_VIEWS),
        (traffic.track_channel_hours, traffic.DEVICE_HOURS),
        (traffic.track_sessions, traffic.PARTIAL_SESSIONS),
        (orders.match_payments, orders.ORDER_VERSIONS),
    ],
    ids=["distinct views", "channel hours", "sessions", "order payments"],
)
def test_small_batch_io_stays_low_on_large_partition(
    spark, tmp_path, warehouse, monkeypatch, job, ledger
):
    def measure_batch_io(record_ids, start):
        event_times = {
            record_id: start + timedelta(milliseconds=97 * record_id)
            for record_id in record_ids
        }
        views = [
            log_row(to_epoch_millis(ts), sid=f"{hash(ts)}", mid=f"{hash(ts)}")
            for ts in event_times.values()
        ]
        rows_by_table = {
            LOG: views,
            ORDER_INFO: [order(*item) for item in event_times.items()],
            PAYMENT_INFO: [],
        }
        write_source_batch(tmp_path, f"from-{record_ids[0]}", rows_by_table)
        bytes_before = get_hadoop_io_bytes(spark)
        process_available(job, FileSources(spark, str(tmp_path)), warehouse)
        return get_hadoop_io_bytes(spark) - bytes_before

    monkeypatch.setattr(sinks, "FILE_TOLERANCE", 3)
    measure_batch_io(range(100_000), datetime(2025, 6, 25))
    initial_files = list_files_by_partition(warehouse, ledger)["2025-06-25"]
    stored_bytes = sum(
        path.stat().st_size
        for path in Path(urlparse(warehouse.location).path).rglob("part-*")
    )
    for record_id in range(100_000, 100_004):
        assert measure_batch_io([record_id], NOON) < stored_bytes / 4
        assert list_files_by_partition(warehouse, ledger)["2025-06-25"] > initial_files
    measure_batch_io([100_004], NOON)
    assert [
        len(files) for files in list_files_by_partition(warehouse, ledger).values()
    ] == [1]
    assert warehouse.read(ledger).count() == 100_005
