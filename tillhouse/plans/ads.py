"""The report layer (``ads``).

Each report table keeps its history, with one partition per business date. A run overwrites only its
own partition, so reruns are idempotent and rows from other dates are never rewritten or re-dated.

Each query function runs one job standalone; see :func:`tillhouse.plans.job.run_standalone` for the options.
"""

from dataclasses import replace
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from tillhouse.algorithms.trailing import REPORT_WINDOWS
from tillhouse.days import add_days
from tillhouse.operators import (
    trade_facts,
    trade_reports,
    traffic_reports,
    traffic_summaries,
    user_reports,
)
from tillhouse.plans import dim, dwd, dws
from tillhouse.plans.job import Grain, Job, JobOptions, Run, run_standalone
from tillhouse.registry import query
from tillhouse.sources import schemas
from tillhouse.sources.reader import Origin
from tillhouse.storage.table import Table

_LONGEST_WINDOW = max(REPORT_WINDOWS)
_STREAK_WINDOW = 7

COUPON_STATS = Job(
    Table(
        "ads_coupon_stats",
        "ds string, coupon_id bigint, coupon_name string, used_count bigint, used_user_count bigint",
        key=("ds", "coupon_id"),
    ),
    Grain.SNAPSHOT,
    lambda run: trade_reports.compute_coupon_stats(
        run.read(dws.USER_COUPON_USED_1D, run.today)
    ),
    reads=(dws.USER_COUPON_USED_1D,),
    labels=dws.COUPON_LABELS,
)

NEW_ORDER_USER_STATS = Job(
    Table(
        "ads_new_order_user_stats",
        "ds string, recent_days int, new_order_user_count bigint",
        key=("ds", "recent_days"),
        required=("recent_days",),
    ),
    Grain.SNAPSHOT,
    lambda run: trade_reports.count_new_buyers(run.read(dws.USER_ORDER_TD), run.date),
    reads=(dws.USER_ORDER_TD,),
)

ORDER_BY_PROVINCE = Job(
    Table(
        "ads_order_by_province",
        f"ds string, recent_days int, {dws.PROVINCE_COLUMNS}, order_count bigint, order_total_amount decimal(16,2)",
        key=("ds", "recent_days", "province_id"),
        required=("recent_days",),
    ),
    Grain.SNAPSHOT,
    lambda run: trade_reports.aggregate_orders_by_province(
        run.read(dws.PROVINCE_ORDER_1D, run.last(_LONGEST_WINDOW)), run.date
    ),
    reads=(dws.PROVINCE_ORDER_1D,),
    labels=dws.PROVINCE_LABELS,
)

CONTINUOUS_ORDER_USERS = Job(
    Table(
        "ads_continuous_order_users",
        "ds string, recent_days int, order_continuously_user_count bigint",
        key=("ds", "recent_days"),
        required=("recent_days",),
    ),
    Grain.SNAPSHOT,
    lambda run: trade_reports.count_consecutive_day_buyers(
        run.read(dws.USER_ORDER_1D, run.last(_STREAK_WINDOW)), run.date, _STREAK_WINDOW
    ),
    reads=(dws.USER_ORDER_1D,),
)

ORDER_STATS_BY_CATEGORY = Job(
    Table(
        "ads_order_stats_by_category",
        f"ds string, recent_days int, {dws.CATEGORY_COLUMNS}, order_count bigint, order_user_count bigint",
        key=("ds", "recent_days", "category3_id"),
        required=("recent_days",),
    ),
    Grain.SNAPSHOT,
    lambda run: trade_reports.aggregate_orders_by_product_group(
        run.read(dws.USER_SKU_ORDER_1D, run.last(_LONGEST_WINDOW)),
        run.read(dim.SKU),
        trade_reports.CATEGORY_COLUMNS,
        run.date,
    ),
    reads=(dws.USER_SKU_ORDER_1D, dim.SKU),
)

ORDER_STATS_BY_BRAND = Job(
    Table(
        "ads_order_stats_by_brand",
        "ds string, recent_days int, tm_id bigint, tm_name string, order_count bigint, order_user_count bigint",
        key=("ds", "recent_days", "tm_id"),
        required=("recent_days",),
    ),
    Grain.SNAPSHOT,
    lambda run: trade_reports.aggregate_orders_by_product_group(
        run.read(dws.USER_SKU_ORDER_1D, run.last(_LONGEST_WINDOW)),
        run.read(dim.SKU),
        trade_reports.BRAND_COLUMNS,
        run.date,
    ),
    reads=(dws.USER_SKU_ORDER_1D, dim.SKU),
)


def _order_to_pay_interval_from_sources(run: Run) -> DataFrame:
    """Compute the interval using only orders paid on the business date, including their earlier payments."""
    filter_paid_orders = dwd.make_paid_order_filter(replace(run, days=run.today))
    order_flow = trade_facts.build_order_flow(
        filter_paid_orders(run.sources.read(schemas.ORDER_INFO), "id"),
        filter_paid_orders(run.sources.read(schemas.PAYMENT_INFO), "order_id"),
        filter_paid_orders(run.sources.read(schemas.ORDER_STATUS_LOG), "order_id"),
    )
    return trade_reports.compute_order_to_pay_interval(order_flow, run.date)


ORDER_TO_PAY_INTERVAL = Job(
    Table(
        "ads_order_to_pay_interval",
        "ds string, order_to_pay_interval_avg bigint",
        key=("ds",),
    ),
    Grain.SNAPSHOT,
    lambda run: trade_reports.compute_order_to_pay_interval(
        run.read(dwd.TRADE_FLOW), run.date
    ),
    reads=(dwd.TRADE_FLOW,),
    shortcut=_order_to_pay_interval_from_sources,
)

REPEAT_PURCHASE_BY_BRAND = Job(
    Table(
        "ads_repeat_purchase_by_brand",
        "ds string, recent_days int, tm_id bigint, tm_name string, order_repeat_rate decimal(16,2)",
        key=("ds", "tm_id"),
    ),
    Grain.SNAPSHOT,
    lambda run: trade_reports.compute_repeat_rate_by_brand(
        run.read(dws.USER_SKU_ORDER_ND), run.read(dim.SKU)
    ),
    reads=(dws.USER_SKU_ORDER_ND, dim.SKU),
)

SKU_FAVOR_TOP_THREE_BY_BRAND = Job(
    Table(
        "ads_sku_favor_top_three_by_brand",
        "ds string, tm_id bigint, tm_name string, sku_id bigint, sku_name string, favor_add_count_1d bigint, rk int",
        key=("ds", "sku_id"),
        required=("sku_id",),
    ),
    Grain.SNAPSHOT,
    lambda run: trade_reports.rank_favored_skus_by_brand(
        run.read(dws.SKU_FAVOR_1D, run.today), run.read(dim.SKU)
    ),
    reads=(dws.SKU_FAVOR_1D, dim.SKU),
)

SKU_CART_TOP_THREE_BY_CATEGORY = Job(
    Table(
        "ads_sku_cart_top_three_by_category",
        f"ds string, {dws.CATEGORY_COLUMNS}, sku_id bigint, sku_name string, cart_num bigint, rk int",
        key=("ds", "sku_id"),
        required=("sku_id",),
    ),
    Grain.SNAPSHOT,
    lambda run: trade_reports.rank_carted_skus_by_category(
        run.read(dwd.CART_SNAPSHOT), run.read(dim.SKU)
    ),
    reads=(dwd.CART_SNAPSHOT, dim.SKU),
)

PAGE_PATH = Job(
    Table(
        "ads_page_path",
        "ds string, source string, target string, path_count bigint",
        key=("ds", "source", "target"),
        required=("target",),
    ),
    Grain.SNAPSHOT,
    lambda run: traffic_reports.count_page_transitions(
        run.read(dwd.PAGE_VIEW, run.today)
    ),
    reads=(dwd.PAGE_VIEW,),
)

TRAFFIC_BY_CHANNEL = Job(
    Table(
        "ads_traffic_by_channel",
        """ds string, recent_days int, channel string, uv_count bigint, avg_duration_sec bigint,
        avg_page_count bigint, sv_count bigint, bounce_rate decimal(16,2)""",
        key=("ds", "recent_days", "channel"),
        required=("recent_days",),
    ),
    Grain.SNAPSHOT,
    lambda run: traffic_reports.aggregate_traffic_by_channel(
        run.read(dws.SESSION_PAGE_VIEW_1D, run.last(_LONGEST_WINDOW)), run.date
    ),
    reads=(dws.SESSION_PAGE_VIEW_1D,),
)

USER_ACTION_FUNNEL = Job(
    Table(
        "ads_user_action_funnel",
        """ds string, home_count bigint, good_detail_count bigint, cart_count bigint, order_count bigint,
        payment_count bigint""",
        key=("ds",),
    ),
    Grain.SNAPSHOT,
    lambda run: traffic_reports.compute_action_funnel(
        run.read(dws.VISITOR_PAGE_VIEW_1D, run.today),
        run.read(dws.USER_CART_ADD_1D, run.today),
        run.read(dws.USER_ORDER_1D, run.today),
        run.read(dws.USER_PAYMENT_1D, run.today),
    ),
    reads=(
        dws.VISITOR_PAGE_VIEW_1D,
        dws.USER_CART_ADD_1D,
        dws.USER_ORDER_1D,
        dws.USER_PAYMENT_1D,
    ),
)


def _user_change_from_history(run: Run) -> DataFrame:
    user_info = run.sources.read(schemas.USER_INFO, run.so_far)
    return user_reports.compute_user_change(
        user_info, run.read(dwd.USER_LOGIN, run.so_far), run.date
    )


def _build_user_change(run: Run) -> DataFrame:
    """Compare login totals with the previous day's. The initial load has none, so it uses the full login history."""
    totals_job = dws.USER_LOGIN_TD
    previous_day = add_days(run.date, -1)
    if not run.warehouse.has_day(totals_job.table, previous_day):
        return _user_change_from_history(run)
    return user_reports.compute_user_change_from_totals(
        run.warehouse.snapshot(totals_job.table, previous_day),
        run.read(totals_job),
        run.date,
    )


USER_CHANGE = Job(
    Table(
        "ads_user_change",
        "ds string, user_churn_count bigint, user_back_count bigint",
        key=("ds",),
    ),
    Grain.SNAPSHOT,
    _build_user_change,
    reads=(dwd.USER_LOGIN, dws.USER_LOGIN_TD),
    shortcut=_user_change_from_history,
)


def _retention_from_sources(run: Run) -> DataFrame:
    """Compute retention from the business date's logins only; earlier logins do not affect who is retained."""
    login_totals = traffic_summaries.aggregate_user_logins_to_date(
        run.read(dim.USER_ZIP), run.read(dwd.USER_LOGIN, run.today)
    )
    return user_reports.compute_retention(login_totals, run.date)


USER_RETENTION = Job(
    Table(
        "ads_user_retention",
        """ds string, create_date string, retention_day int, retention_count bigint, new_user_count bigint,
        retention_rate decimal(16,2)""",
        key=("ds", "create_date"),
        required=("create_date",),
    ),
    Grain.SNAPSHOT,
    lambda run: user_reports.compute_retention(run.read(dws.USER_LOGIN_TD), run.date),
    reads=(dws.USER_LOGIN_TD,),
    shortcut=_retention_from_sources,
)

USER_STATS = Job(
    Table(
        "ads_user_stats",
        "ds string, recent_days int, new_user_count bigint, active_user_count bigint",
        key=("ds", "recent_days"),
        required=("recent_days",),
    ),
    Grain.SNAPSHOT,
    lambda run: user_reports.compute_user_stats(run.read(dws.USER_LOGIN_TD), run.date),
    reads=(dws.USER_LOGIN_TD,),
)

JOBS = (
    COUPON_STATS,
    NEW_ORDER_USER_STATS,
    ORDER_BY_PROVINCE,
    CONTINUOUS_ORDER_USERS,
    ORDER_STATS_BY_CATEGORY,
    ORDER_STATS_BY_BRAND,
    ORDER_TO_PAY_INTERVAL,
    REPEAT_PURCHASE_BY_BRAND,
    SKU_FAVOR_TOP_THREE_BY_BRAND,
    SKU_CART_TOP_THREE_BY_CATEGORY,
    PAGE_PATH,
    TRAFFIC_BY_CHANNEL,
    USER_ACTION_FUNNEL,
    USER_CHANGE,
    USER_RETENTION,
    USER_STATS,
)


@query
def ads_coupon_stats(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Count redemptions and users per coupon on the business date."""
    return run_standalone(COUPON_STATS, spark, origin, **options)


@query
def ads_new_order_user_stats(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Count first-time buyers for the last 1, 7 and 30 days."""
    return run_standalone(NEW_ORDER_USER_STATS, spark, origin, **options)


@query
def ads_order_by_province(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Aggregate order count and revenue per province for the last 1, 7 and 30 days."""
    return run_standalone(ORDER_BY_PROVINCE, spark, origin, **options)


@query
def ads_continuous_order_users(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Count users who ordered on three consecutive days within the last 7 days."""
    return run_standalone(CONTINUOUS_ORDER_USERS, spark, origin, **options)


@query
def ads_order_stats_by_category(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Count order lines and buyers per category for the last 1, 7 and 30 days."""
    return run_standalone(ORDER_STATS_BY_CATEGORY, spark, origin, **options)


@query
def ads_order_stats_by_brand(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Count order lines and buyers per brand for the last 1, 7 and 30 days."""
    return run_standalone(ORDER_STATS_BY_BRAND, spark, origin, **options)


@query
def ads_order_to_pay_interval(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compute the average seconds from order to payment for orders paid on the business date."""
    return run_standalone(ORDER_TO_PAY_INTERVAL, spark, origin, **options)


@query
def ads_repeat_purchase_by_brand(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compute each brand's 30-day repeat purchase rate: the share of its buyers who bought more than once."""
    return run_standalone(REPEAT_PURCHASE_BY_BRAND, spark, origin, **options)


@query
def ads_sku_favor_top_three_by_brand(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Return the top three SKUs per brand by favourites added on the business date, including ties."""
    return run_standalone(SKU_FAVOR_TOP_THREE_BY_BRAND, spark, origin, **options)


@query
def ads_sku_cart_top_three_by_category(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Return the top three SKUs per category by quantity in open carts, including ties."""
    return run_standalone(SKU_CART_TOP_THREE_BY_CATEGORY, spark, origin, **options)


@query
def ads_page_path(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Count page transitions by step number, for a Sankey diagram of the business date's sessions."""
    return run_standalone(PAGE_PATH, spark, origin, **options)


@query
def ads_traffic_by_channel(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compute visitors, sessions, session length and bounce rate per channel for the last 1, 7 and 30 days."""
    return run_standalone(TRAFFIC_BY_CHANNEL, spark, origin, **options)


@query
def ads_user_action_funnel(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compute the business date's conversion funnel: home page, product page, cart, order and payment."""
    return run_standalone(USER_ACTION_FUNNEL, spark, origin, **options)


@query
def ads_user_change(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Count newly churned users (inactive for exactly 7 days) and users reactivated after a longer gap."""
    return run_standalone(USER_CHANGE, spark, origin, **options)


@query
def ads_user_retention(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compute retention on the business date for the registration cohort of each of the previous 7 days."""
    return run_standalone(USER_RETENTION, spark, origin, **options)


@query
def ads_user_stats(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Count new and active users for the last 1, 7 and 30 days."""
    return run_standalone(USER_STATS, spark, origin, **options)
