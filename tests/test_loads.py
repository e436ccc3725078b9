"""Tests for which partitions the incremental loads rewrite and whether reruns are idempotent."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from tests.support import (
    assert_matches_sql,
    list_files_by_partition,
    collect_sorted_rows,
    write_sources,
)
from tillhouse.days import OPEN_END_DATE
from tillhouse.loads import running_totals
from tillhouse.loads.orders import (
    load_order_lines,
    merge_order_flow,
    trade_flow_daily_merge,
)
from tillhouse.loads.users import USER_HISTORY, merge_users, user_history_merge
from tillhouse.plans import dim, dwd, dws
from tillhouse.plans.job import Run
from tillhouse.sources import schemas
from tillhouse.sources.reader import FileSources
from tillhouse.storage.table import MissingSnapshot


def june_date(day):
    return date(2025, 6, day)


def row(load_day, event_day=1, **fields):
    return {
        "ds": f"202506{load_day:02}",
        "create_time": datetime(2025, 6, event_day, 12),
        **fields,
    }


def test_late_order_and_promo_update_existing_line_and_rewrite_only_its_partition(
    spark, tmp_path, warehouse
):
    tables = {
        schemas.ORDER_DETAIL: [
            row(2, 1, id=1, order_id=10, sku_id=5),
            row(2, 2, id=2, order_id=20, sku_id=5),
        ],
        schemas.ORDER_INFO: [row(3, id=10, user_id=7), row(1, id=20, user_id=8)],
        schemas.ORDER_DETAIL_PROMO: [
            row(4, order_detail_id=1, kind="coupon", coupon_id=9)
        ],
    }
    sources = FileSources(spark, write_sources(tmp_path, tables))
    table = dwd.ORDER_DETAIL.table

    load_order_lines(sources.loaded_by(june_date(2)), warehouse, june_date(2))
    files_before = list_files_by_partition(warehouse, table)
    assert collect_sorted_rows(warehouse.read(table), "id", "user_id", "coupon_id") == [
        (1, None, None),
        (2, 8, None),
    ]

    for load_date in (june_date(3), june_date(4)):
        assert load_order_lines(sources.loaded_by(load_date), warehouse, load_date) == {
            "2025-06-01"
        }
    files_after = list_files_by_partition(warehouse, table)
    assert collect_sorted_rows(warehouse.read(table), "id", "user_id", "coupon_id") == [
        (1, 7, 9),
        (2, 8, None),
    ]
    assert files_after["2025-06-02"] == files_before["2025-06-02"]

    load_order_lines(sources, warehouse, june_date(2))
    assert list_files_by_partition(warehouse, table) == files_after


def test_order_moves_from_open_partition_to_earliest_finish_date(
    spark, tmp_path, warehouse
):
    tables = {
        schemas.ORDER_INFO: [row(1, id=10)],
        schemas.ORDER_STATUS_LOG: [
            row(5, 5, id=1, order_id=10, order_status="1004"),
            row(6, 3, id=2, order_id=10, order_status="1004"),
        ],
    }
    sources = FileSources(spark, write_sources(tmp_path, tables))
    for day, partition in {1: OPEN_END_DATE, 5: "2025-06-05", 6: "2025-06-03"}.items():
        merge_order_flow(sources.loaded_by(june_date(day)), warehouse, june_date(day))
        assert collect_sorted_rows(
            warehouse.read(dwd.TRADE_FLOW.table), "order_id", "ds"
        ) == [(10, partition)]


def test_out_of_order_and_repeated_user_merges_produce_contiguous_history(
    spark, tmp_path, warehouse
):
    # The name is synthetic test data.
    users = [row(day, id=1, name="Ann", user_level=str(day)) for day in (1, 3, 3, 5)]
    sources = FileSources(spark, write_sources(tmp_path, {schemas.USER_INFO: users}))
    for day in (1, 5, 3, 1):
        merge_users(sources, warehouse, june_date(day))
    assert collect_sorted_rows(
        warehouse.read(USER_HISTORY), "user_level", "name", "start_date", "end_date"
    ) == [
        ("1", "A*", "2025-06-01", "2025-06-02"),
        ("3", "A*", "2025-06-03", "2025-06-04"),
        ("5", "A*", "2025-06-05", OPEN_END_DATE),
    ]


@pytest.mark.parametrize(
    ("job", "start", "advance"),
    [
        (
            dws.USER_ORDER_TD,
            lambda context: context.execute(dws.USER_ORDER_TD),
            running_totals.advance_order_totals,
        ),
        (
            dws.USER_LOGIN_TD,
            running_totals.start_login_totals,
            running_totals.advance_login_totals,
        ),
    ],
    ids=["orders", "logins"],
)
def test_running_totals_require_previous_snapshot_and_are_idempotent(
    spark, odd_dir, warehouse, job, start, advance
):
    context = Run(
        FileSources(spark, odd_dir), warehouse, june_date(25), from_sources=True
    )
    with pytest.raises(MissingSnapshot):
        advance(context)
    start(replace(context, date=june_date(24)))
    advance(context)
    advance(context)
    assert_matches_sql(warehouse.snapshot(job.table, context.date), job.name, odd_dir)


def test_rerunning_initial_load_removes_order_from_stale_partition(
    spark, tmp_path, warehouse
):
    finish_events = [
        row(5, 5, id=1, order_id=10, order_status="1004"),
        row(6, 3, id=2, order_id=10, order_status="1004"),
    ]
    tables = {
        schemas.ORDER_INFO: [row(1, id=10)],
        schemas.ORDER_STATUS_LOG: finish_events,
    }
    sources = FileSources(spark, write_sources(tmp_path, tables))
    dwd.dwd_trade_flow(spark, sources.loaded_by(june_date(5)), warehouse=warehouse)
    assert collect_sorted_rows(
        dwd.dwd_trade_flow(spark, sources, warehouse=warehouse), "order_id", "ds"
    ) == [(10, "2025-06-03")]


def test_late_user_row_predating_history_corrects_first_version(
    spark, tmp_path, warehouse
):
    users = [row(day, id=1, user_level=str(day)) for day in (1, 2, 4)]
    sources = FileSources(spark, write_sources(tmp_path, {schemas.USER_INFO: users}))
    Run(sources.loaded_by(june_date(1)), warehouse, june_date(3)).execute(dim.USER_ZIP)
    merge_users(
        sources.with_overdue({schemas.USER_INFO: [june_date(2)]}),
        warehouse,
        june_date(4),
    )
    assert collect_sorted_rows(
        warehouse.read(USER_HISTORY), "user_level", "start_date", "end_date"
    ) == [
        ("2", "2025-06-03", "2025-06-03"),
        ("4", "2025-06-04", OPEN_END_DATE),
    ]
