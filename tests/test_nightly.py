"""Compare a warehouse after an initial build and two nightly loads against a full rebuild."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.odd_shop import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    list_files_by_partition,
    log_row,
    collect_sorted_rows,
    fetch_sql_rows,
    write_parquet_file,
    write_sources,
)
from tillhouse.days import DEFAULT_BUSINESS_DATE, OPEN_END_DATE, add_days
from tillhouse.loads.nightly import (
    NightlyRunOutOfOrder,
    run_nightly_load,
    warehouse_nightly_run,
)
from tillhouse.plans import dim, dwd, dws
from tillhouse.plans.job import Grain, Run
from tillhouse.plans.runner import ALL_JOBS, build, finished_jobs
from tillhouse.sources.reader import FileSources
from tillhouse.sources.schemas import (
    CART_FAVOR_INFO,
    LOG,
    ORDER_DETAIL,
    SKU_INFO,
    SNAPSHOT_SOURCES,
)
from tillhouse.storage.table import MissingSnapshot, SchemaMismatch
from tillhouse.storage.warehouse import Warehouse

pytestmark = pytest.mark.slow

TODAY = DEFAULT_BUSINESS_DATE
YESTERDAY = add_days(TODAY, -1)


@pytest.fixture(scope="module")
def night(spark, odd_dir, tmp_path_factory):
    """Return the warehouse after its second nightly load, its files before that load, and the refreshed partitions.

    The first load runs on incomplete data: only the snapshot sources have arrived for its date,
    and part of an older partition is also missing.
    """

    def simulate_partial_arrival(table, rows):
        if table in SNAPSHOT_SOURCES:
            return rows + [
                row | {"ds": "20250623"} for row in rows if row["ds"] == "20250624"
            ]
        return [
            row
            for n, row in enumerate(rows)
            if row["ds"] != "20250624" and (row["ds"] != "20250617" or n % 2)
        ]

    tables = {
        table: simulate_partial_arrival(table, rows)
        for table, rows in generate_edge_case_tables(seed=1).items()
    }
    partial_sources = FileSources(
        spark, write_sources(tmp_path_factory.mktemp("early"), tables)
    )
    warehouse = Warehouse.scratch(spark)
    start_date = add_days(TODAY, -2)
    build(Run(partial_sources.loaded_by(start_date), warehouse, start_date))
    run_nightly_load(partial_sources, warehouse, YESTERDAY)
    files_before = {
        job: list_files_by_partition(warehouse, job.table) for job in ALL_JOBS
    }
    return (
        warehouse,
        files_before,
        run_nightly_load(FileSources(spark, odd_dir), warehouse, TODAY),
    )


@pytest.fixture(scope="module")
def known_today(spark, tmp_path_factory):
    """Return a source directory that excludes rows loaded after the business date."""
    tables = {
        table: [row for row in rows if row["ds"] <= "20250625"]
        for table, rows in generate_edge_case_tables(seed=1).items()
    }
    return write_sources(tmp_path_factory.mktemp("today"), tables)


def test_newly_paid_lines_use_payment_names_as_of_load_date(night, known_today):
    paid_today_filter = """WHERE order_id IN (
        SELECT order_id FROM ods_payment_info WHERE ds = '20250625' AND payment_status = '1602')"""
    expected = fetch_sql_rows("dwd_pay_detail", known_today, rest=paid_today_filter)
    actual_df = (
        night[0]
        .read(dwd.PAY_DETAIL.table)
        .filter(F.col("order_id").isin([row[1] for row in expected]))
    )
    assert expected
    assert_same_rows(actual_df.collect(), expected)


def test_nightly_load_preserves_history_of_changed_users(night, known_today):
    history_df = night[0].read(dim.USER_ZIP.table)
    current_df = history_df.filter(F.col("ds") == OPEN_END_DATE).drop("start_date")
    assert_same_rows(
        current_df.collect(),
        fetch_sql_rows("dim_user_zip", known_today, "* EXCLUDE (start_date)"),
    )
    assert collect_sorted_rows(history_df.select("ds").distinct()) == [
        ("2025-06-23",),
        ("2025-06-24",),
        (OPEN_END_DATE,),
    ]


def test_nightly_load_writes_only_reported_partitions(night):
    warehouse, files_before, refreshed = night
    assert (
        refreshed[dwd.PAGE_VIEW]
        == refreshed[dws.SESSION_PAGE_VIEW_1D]
        == {"2025-06-17", "2025-06-24", "2025-06-25"}
    )
    for job in ALL_JOBS:
        files_after = list_files_by_partition(warehouse, job.table)
        assert {
            day for day in files_after if files_after[day] != files_before[job].get(day)
        } <= refreshed[job], job.name


@pytest.mark.parametrize("day", [date(2025, 6, 24), date(2025, 6, 27)])
def test_nightly_load_rejects_out_of_order_dates(spark, odd_dir, night, day):
    with pytest.raises(NightlyRunOutOfOrder):
        run_nightly_load(FileSources(spark, odd_dir), night[0], day)


def test_missing_snapshot_or_schema_mismatch_leaves_finished_jobs_intact(
    spark, tmp_path, night
):
    warehouse = night[0]
    source_dir = write_sources(tmp_path, {SKU_INFO: [{"id": 1, "ds": "20250624"}]})
    with pytest.raises(MissingSnapshot, match="ods_sku_info"):
        run_nightly_load(FileSources(spark, source_dir), warehouse, TODAY)
    write_parquet_file(
        tmp_path / "ods_log.parquet", replace(LOG, columns="line string, ds string"), []
    )
    with pytest.raises(SchemaMismatch, match="ods_log"):
        run_nightly_load(FileSources(spark, source_dir), warehouse, TODAY)
    assert len(finished_jobs(warehouse, TODAY)) == len(ALL_JOBS)


def test_nightly_query_lists_partitions_affected_by_late_arriving_rows(spark, tmp_path):
    def make_event(event_id, event_day, load_ds, **fields):
        return {
            "id": event_id,
            "sku_id": 1,
            "create_time": datetime(2025, 6, event_day),
            "ds": load_ds,
            **fields,
        }

    tables = {
        LOG: [
            log_row("2025-06-20 10:00", loaded="20250620"),
            log_row("2025-06-21 10:00"),
        ],
        CART_FAVOR_INFO: [
            make_event(1, 18, "20250618", kind="cart"),
            make_event(2, 19, "20250625", kind="cart"),
        ],
        ORDER_DETAIL: [
            make_event(1, 22, "20250625", order_id=1),
            make_event(2, 23, "20250626", order_id=2),
        ],
    }
    refreshed = collect_sorted_rows(
        warehouse_nightly_run(spark, write_sources(tmp_path, tables)), "ds", "job"
    )
    snapshots = {
        ("2025-06-25", job.name) for job in ALL_JOBS if job.grain is Grain.SNAPSHOT
    }
    assert snapshots <= set(refreshed)
    assert [row for row in refreshed if row not in snapshots] == [
        ("2025-06-19", "dwd_cart_add"),
        ("2025-06-19", "dws_user_cart_add_1d"),
        ("2025-06-22", "dwd_order_detail"),
        ("2025-06-22", "dws_province_order_1d"),
        ("2025-06-22", "dws_user_order_1d"),
        ("2025-06-22", "dws_user_sku_order_1d"),
        ("2025-06-25", "dwd_page_view"),
        ("2025-06-25", "dwd_user_login"),
        ("2025-06-25", "dws_session_page_view_1d"),
        ("2025-06-25", "dws_visitor_page_view_1d"),
    ]
