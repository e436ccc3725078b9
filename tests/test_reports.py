"""Boundary condition tests for the report definitions, using small datasets."""

from datetime import datetime, time
from decimal import Decimal

from tests.support import create_df, log_row, collect_sorted_rows, write_sources
from tillhouse.algorithms.trailing import compute_trailing_totals
from tillhouse.analytics.orders import order_outcomes_by_day
from tillhouse.days import DEFAULT_BUSINESS_DATE, OPEN_END_DATE, add_days
from tillhouse.operators import trade_reports, traffic_reports, user_reports
from tillhouse.plans import ads, dws
from tillhouse.sources.schemas import LOG, ORDER_INFO, PAYMENT_INFO

TODAY = DEFAULT_BUSINESS_DATE


def days_ago(days):
    return add_days(TODAY, -days).isoformat()


def test_trailing_windows_include_start_date_and_exclude_future_dates(spark):
    daily_rows = [
        ("edges", days_ago(days), 10**power)
        for power, days in enumerate([0, 6, 7, 29, 30, -1])
    ]
    daily_rows += [
        ("quiet week", days_ago(7), 5),
        ("unknown", days_ago(0), None),
        ("too old", days_ago(30), 5),
    ]
    totals_df = compute_trailing_totals(
        create_df(spark, "key string, ds string, units_1d bigint", daily_rows),
        ["key"],
        TODAY,
    )
    assert collect_sorted_rows(totals_df) == [
        ("edges", 11, 1111),
        ("quiet week", 0, 5),
        ("unknown", None, None),
    ]


def test_null_daily_revenue_stays_null_and_day_without_orders_has_no_row(spark):
    daily_rows = [
        (1, days_ago(0), 2, None),
        (1, days_ago(10), 3, Decimal("5.00")),
        (2, days_ago(10), 4, Decimal("7.00")),
    ]
    schema = "province_id bigint, ds string, order_count_1d bigint, order_total_amount_1d decimal(16,2)"
    assert collect_sorted_rows(
        trade_reports.aggregate_orders_by_province(
            create_df(spark, schema, daily_rows), TODAY
        )
    ) == [
        (1, 1, 2, None),
        (1, 7, 2, 0),
        (1, 30, 5, 5),
        (2, 7, 0, 0),
        (2, 30, 4, 7),
    ]


def test_order_streak_requires_three_consecutive_days_within_trailing_week(spark):
    offsets_by_user = {
        1: [0, 1, 2],
        2: range(7),
        3: [4, 5, 6],
        4: [0, 2, 4],
        5: [5, 6, 7],
        6: [-1, 0, 1],
        None: [0, 1, 2],
    }
    rows = [
        (user, days_ago(days))
        for user, offsets in offsets_by_user.items()
        for days in offsets
    ]
    report_df = trade_reports.count_consecutive_day_buyers(
        create_df(spark, "user_id bigint, ds string", rows), TODAY
    )
    assert collect_sorted_rows(report_df, "order_continuously_user_count") == [(3,)]


def test_top_three_keeps_ties_and_ranks_unmatched_skus_separately(spark):
    favorites_df = create_df(
        spark, "sku_id bigint, favor_add_count_1d bigint", enumerate([9, 8, 5, 5, 4, 1])
    )
    skus_df = create_df(
        spark,
        "id bigint, sku_name string, tm_id bigint, tm_name string",
        [(i, "", 1, "") for i in range(5)],
    )
    report_df = trade_reports.rank_favored_skus_by_brand(favorites_df, skus_df)
    assert collect_sorted_rows(report_df, "sku_id", "tm_id", "rk") == [
        (0, 1, 1),
        (1, 1, 2),
        (2, 1, 3),
        (3, 1, 3),
        (5, None, 1),
    ]


def test_order_to_pay_interval_includes_orders_paid_today_that_are_open_or_finished_today(
    spark,
):
    def make_order(seconds, payment_date, ds):
        return (
            datetime.combine(TODAY, time(9, 0, 0, 900_000)),
            datetime.combine(TODAY, time(9, 0, seconds)),
            payment_date,
            ds,
        )

    orders = [
        make_order(10, days_ago(0), OPEN_END_DATE),
        make_order(21, days_ago(0), days_ago(0)),
    ]
    orders += [
        make_order(50, days_ago(1), OPEN_END_DATE),
        make_order(50, days_ago(0), days_ago(-1)),
    ]
    schema = "order_time timestamp_ntz, payment_time timestamp_ntz, payment_date_id string, ds string"
    assert collect_sorted_rows(
        trade_reports.compute_order_to_pay_interval(
            create_df(spark, schema, orders), TODAY
        )
    ) == [(15,)]


def test_page_paths_sort_by_millisecond_keep_duplicates_and_end_in_null(spark):
    views = [
        ("s", 2, "cart"),
        ("s", 1, "home"),
        ("s", 1, "home"),
        ("t", 5, "home"),
        ("t", None, None),
    ]
    report_df = traffic_reports.count_page_transitions(
        create_df(spark, "session_id string, ts bigint, page_id string", views)
    )
    assert collect_sorted_rows(report_df) == [
        ("step-1:home", "null", 1),
        ("step-1:home", "step-2:home", 1),
        ("step-2:home", "step-3:cart", 1),
        ("step-3:cart", "null", 1),
        (None, "null", 1),
    ]


def test_users_churn_on_day_seven_and_count_as_returning_from_day_eight(spark):
    churned = {1: [7], 2: [7, 20]}
    returning = {3: [0, 8], 4: [0, 0, 30], 5: [0]}
    neither = {6: [6], 7: [8], 8: [0, 7], 9: [0, 1, 9]}
    unregistered = {10: [7]}
    accounts = [
        (user, datetime(2024, 1, 1), days_ago(40))
        for user in churned | returning | neither
    ]
    logins = [
        (user, days_ago(days))
        for user, offsets in (churned | returning | neither | unregistered).items()
        for days in offsets
    ]
    report_df = user_reports.compute_user_change(
        create_df(spark, "id bigint, create_time timestamp_ntz, ds string", accounts),
        create_df(spark, "user_id bigint, ds string", logins),
        TODAY,
    )
    assert collect_sorted_rows(report_df) == [(len(churned), len(returning))]


def test_retention_covers_seven_cohorts_before_business_date(spark):
    users = [
        (days_ago(first), days_ago(last))
        for first, last in [(0, 0), (1, 0), (1, 0), (1, 1), (7, 3), (8, 0)]
    ]
    report_df = user_reports.compute_retention(
        create_df(spark, "login_date_first string, login_date_last string", users),
        TODAY,
    )
    assert collect_sorted_rows(report_df) == [
        (days_ago(7), 7, 0, 1, Decimal("0.00")),
        (days_ago(1), 1, 2, 3, Decimal("66.67")),
    ]


def test_null_payment_time_counts_as_paid_but_is_excluded_from_average(spark, tmp_path):
    payments = [
        ("1602", datetime(2025, 6, 25, 0, 1)),
        ("1602", None),
        ("1603", datetime(2025, 6, 25, 0, 9)),
    ]
    tables = {
        ORDER_INFO: [
            {"id": n, "create_time": datetime(2025, 6, 25), "ds": "20250625"}
            for n in range(3)
        ],
        PAYMENT_INFO: [
            {
                "id": n,
                "order_id": n,
                "payment_status": status,
                "callback_time": callback_time,
                "ds": "20250625",
            }
            for n, (status, callback_time) in enumerate(payments)
        ],
    }
    report_df = order_outcomes_by_day(spark, write_sources(tmp_path, tables))
    assert collect_sorted_rows(
        report_df, "order_count", "paid_count", "avg_seconds_to_pay"
    ) == [(3, 2, 60)]


def test_dwell_time_overflow_does_not_fail_jobs(spark, tmp_path):
    max_long = 2**63 - 1
    source_dir = write_sources(
        tmp_path,
        {LOG: [log_row("2025-06-25", sid=sid, during_time=max_long) for sid in "aabc"]},
    )
    sessions_df = dws.dws_session_page_view_1d(spark, source_dir)
    assert collect_sorted_rows(sessions_df, "session_id", "during_time_1d") == [
        ("a", None),
        ("b", max_long),
        ("c", max_long),
    ]
    assert collect_sorted_rows(
        dws.dws_visitor_page_view_1d(spark, source_dir),
        "view_count_1d",
        "during_time_1d",
    ) == [(4, None)]
    assert (
        collect_sorted_rows(
            ads.ads_traffic_by_channel(spark, source_dir), "avg_duration_sec"
        )
        == [(max_long // 1000,)] * 3
    )
