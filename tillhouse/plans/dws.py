"""Summary layer (``dws``): daily (``1d``), trailing 7- and 30-day (``nd``) and to-date (``td``) aggregates.

Each query function runs one job standalone; see :func:`tillhouse.plans.job.run_standalone` for the options.
"""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from tillhouse.algorithms.trailing import SUMMARY_WINDOWS, compute_trailing_totals
from tillhouse.operators import (
    trade_facts,
    trade_summaries,
    traffic_summaries,
    user_history,
)
from tillhouse.operators.traffic_summaries import DEVICE_COLUMNS
from tillhouse.plans import dim, dwd
from tillhouse.plans.job import Grain, Job, JobOptions, DimensionLookup, run_standalone
from tillhouse.registry import query
from tillhouse.sources.reader import Origin
from tillhouse.sources.schemas import ORDER_DETAIL, PAYMENT_INFO
from tillhouse.storage.table import Table

_LONGEST_WINDOW = max(SUMMARY_WINDOWS)

PROVINCE_COLUMNS = "province_id bigint, province_name string, area_code string, iso_code string, iso_3166_2 string"
CATEGORY_COLUMNS = """category1_id bigint, category1_name string, category2_id bigint, category2_name string,
    category3_id bigint, category3_name string"""
SKU_COLUMNS = (
    f"sku_id bigint, sku_name string, {CATEGORY_COLUMNS}, tm_id bigint, tm_name string"
)

PROVINCE_LABELS = DimensionLookup(dim.PROVINCE, "province_id")
SKU_LABELS = DimensionLookup(dim.SKU, "sku_id")
COUPON_LABELS = DimensionLookup(dim.COUPON, "coupon_id")


def _amount_columns_ddl(period: str) -> str:
    names = (
        "order_original_amount",
        "activity_reduce_amount",
        "coupon_reduce_amount",
        "order_total_amount",
    )
    return ", ".join(f"{name}_{period} decimal(16,2)" for name in names)


PROVINCE_ORDER_1D = Job(
    Table(
        "dws_province_order_1d",
        f"{PROVINCE_COLUMNS}, order_count_1d bigint, {_amount_columns_ddl('1d')}, ds string",
        key=("ds", "province_id"),
    ),
    Grain.DAILY,
    lambda ctx: trade_summaries.province_orders(ctx.read(dwd.ORDER_DETAIL)),
    reads=(dwd.ORDER_DETAIL,),
    labels=PROVINCE_LABELS,
)

PROVINCE_ORDER_ND = Job(
    Table(
        "dws_province_order_nd",
        f"""{PROVINCE_COLUMNS}, order_count_7d bigint, {_amount_columns_ddl("7d")},
        order_count_30d bigint, {_amount_columns_ddl("30d")}, ds string""",
        key=("ds", "province_id"),
    ),
    Grain.SNAPSHOT,
    lambda ctx: compute_trailing_totals(
        ctx.read(PROVINCE_ORDER_1D, ctx.last(_LONGEST_WINDOW)),
        ["province_id"],
        ctx.date,
    ),
    reads=(PROVINCE_ORDER_1D,),
    labels=PROVINCE_LABELS,
)

USER_ORDER_1D = Job(
    Table(
        "dws_user_order_1d",
        f"user_id bigint, order_count_1d bigint, order_num_1d bigint, {_amount_columns_ddl('1d')}, ds string",
        key=("ds", "user_id"),
    ),
    Grain.DAILY,
    lambda ctx: trade_summaries.aggregate_user_orders(ctx.read(dwd.ORDER_DETAIL)),
    reads=(dwd.ORDER_DETAIL,),
)

USER_ORDER_TD = Job(
    Table(
        "dws_user_order_td",
        """user_id bigint, order_date_first string, order_date_last string, order_count_td bigint,
        order_num_td bigint, original_amount_td decimal(16,2), activity_reduce_amount_td decimal(16,2),
        coupon_reduce_amount_td decimal(16,2), total_amount_td decimal(16,2), ds string""",
        key=("ds", "user_id"),
    ),
    Grain.SNAPSHOT,
    lambda ctx: trade_summaries.aggregate_user_orders_to_date(
        ctx.read(USER_ORDER_1D, ctx.so_far)
    ),
    reads=(USER_ORDER_1D,),
)

USER_SKU_ORDER_1D = Job(
    Table(
        "dws_user_sku_order_1d",
        f"user_id bigint, {SKU_COLUMNS}, order_count_1d bigint, order_num_1d bigint, {_amount_columns_ddl('1d')}, ds string",
        key=("ds", "user_id", "sku_id"),
        required=("sku_id",),
    ),
    Grain.DAILY,
    lambda ctx: trade_summaries.aggregate_user_sku_orders(ctx.read(dwd.ORDER_DETAIL)),
    reads=(dwd.ORDER_DETAIL,),
    labels=SKU_LABELS,
)

USER_SKU_ORDER_ND = Job(
    Table(
        "dws_user_sku_order_nd",
        f"""user_id bigint, {SKU_COLUMNS}, order_count_7d bigint, order_num_7d bigint, {_amount_columns_ddl("7d")},
        order_count_30d bigint, order_num_30d bigint, {_amount_columns_ddl("30d")}, ds string""",
        key=("ds", "user_id", "sku_id"),
        required=("sku_id",),
    ),
    Grain.SNAPSHOT,
    lambda ctx: compute_trailing_totals(
        ctx.read(USER_SKU_ORDER_1D, ctx.last(_LONGEST_WINDOW)),
        ["user_id", "sku_id"],
        ctx.date,
    ),
    reads=(USER_SKU_ORDER_1D,),
    labels=SKU_LABELS,
)

USER_PAYMENT_1D = Job(
    Table(
        "dws_user_payment_1d",
        "user_id bigint, payment_count_1d bigint, payment_num_1d bigint, payment_amount_1d decimal(16,2), ds string",
        key=("ds", "user_id"),
    ),
    Grain.DAILY,
    lambda ctx: trade_summaries.aggregate_user_payments(ctx.read(dwd.PAY_DETAIL)),
    reads=(dwd.PAY_DETAIL,),
    shortcut=lambda ctx: trade_summaries.aggregate_user_payments(
        trade_facts.build_paid_orders(
            dwd.make_paid_order_filter(ctx)(ctx.sources.read(ORDER_DETAIL), "order_id"),
            ctx.events(PAYMENT_INFO, "callback_time"),
        )
    ),
)

SKU_FAVOR_1D = Job(
    Table(
        "dws_sku_favor_1d",
        f"{SKU_COLUMNS}, favor_add_count_1d bigint, ds string",
        key=("ds", "sku_id"),
        required=("sku_id",),
    ),
    Grain.DAILY,
    lambda ctx: trade_summaries.aggregate_sku_favors(ctx.read(dwd.FAVOR_ADD)),
    reads=(dwd.FAVOR_ADD,),
    labels=SKU_LABELS,
)

USER_COUPON_USED_1D = Job(
    Table(
        "dws_user_coupon_used_1d",
        """user_id bigint, coupon_id bigint, coupon_name string, coupon_type_code string, coupon_type_name string,
        benefit_rule string, used_count_1d bigint, ds string""",
        key=("ds", "user_id", "coupon_id"),
    ),
    Grain.DAILY,
    lambda ctx: trade_summaries.aggregate_user_coupon_uses(ctx.read(dwd.COUPON_USED)),
    reads=(dwd.COUPON_USED,),
    labels=COUPON_LABELS,
)

USER_CART_ADD_1D = Job(
    Table(
        "dws_user_cart_add_1d",
        "user_id bigint, cart_add_count_1d bigint, cart_add_num_1d bigint, ds string",
        key=("ds", "user_id"),
    ),
    Grain.DAILY,
    lambda ctx: trade_summaries.aggregate_user_cart_adds(ctx.read(dwd.CART_ADD)),
    reads=(dwd.CART_ADD,),
)

VISITOR_PAGE_VIEW_1D = Job(
    Table(
        "dws_visitor_page_view_1d",
        """mid_id string, brand string, model string, operate_system string, page_id string,
        during_time_1d bigint, view_count_1d bigint, ds string""",
        key=("ds", *DEVICE_COLUMNS, "page_id"),
    ),
    Grain.DAILY,
    lambda ctx: traffic_summaries.aggregate_visitor_page_views(ctx.read(dwd.PAGE_VIEW)),
    reads=(dwd.PAGE_VIEW,),
)

SESSION_PAGE_VIEW_1D = Job(
    Table(
        "dws_session_page_view_1d",
        """session_id string, mid_id string, brand string, model string, operate_system string,
        version_code string, channel string, during_time_1d bigint, page_count_1d bigint, ds string""",
        key=("ds", "session_id", *DEVICE_COLUMNS, "version_code", "channel"),
    ),
    Grain.DAILY,
    lambda ctx: traffic_summaries.aggregate_session_page_views(ctx.read(dwd.PAGE_VIEW)),
    reads=(dwd.PAGE_VIEW,),
)

USER_LOGIN_TD = Job(
    Table(
        "dws_user_login_td",
        "user_id bigint, login_date_last string, login_date_first string, login_count_td bigint, ds string",
        key=("ds", "user_id"),
        required=("user_id",),
    ),
    Grain.SNAPSHOT,
    lambda ctx: traffic_summaries.aggregate_user_logins_to_date(
        user_history.get_versions_as_of(ctx.read(dim.USER_ZIP), ctx.date),
        ctx.read(dwd.USER_LOGIN, ctx.so_far),
    ),
    reads=(dim.USER_ZIP, dwd.USER_LOGIN),
)

JOBS = (
    PROVINCE_ORDER_1D,
    PROVINCE_ORDER_ND,
    USER_ORDER_1D,
    USER_ORDER_TD,
    USER_SKU_ORDER_1D,
    USER_SKU_ORDER_ND,
    USER_PAYMENT_1D,
    SKU_FAVOR_1D,
    USER_COUPON_USED_1D,
    USER_CART_ADD_1D,
    VISITOR_PAGE_VIEW_1D,
    SESSION_PAGE_VIEW_1D,
    USER_LOGIN_TD,
)


@query
def dws_province_order_1d(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Aggregate order count, original amount, discounts and revenue by day and province."""
    return run_standalone(PROVINCE_ORDER_1D, spark, origin, **options)


@query
def dws_province_order_nd(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Aggregate order count and amounts by province over the trailing 7 and 30 days."""
    return run_standalone(PROVINCE_ORDER_ND, spark, origin, **options)


@query
def dws_user_order_1d(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Aggregate order count, units and amounts by day and user."""
    return run_standalone(USER_ORDER_1D, spark, origin, **options)


@query
def dws_user_order_td(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compute each user's first and last order date and lifetime totals as of the business date."""
    return run_standalone(USER_ORDER_TD, spark, origin, **options)


@query
def dws_user_sku_order_1d(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Aggregate order line count, units and amounts by day, user and SKU."""
    return run_standalone(USER_SKU_ORDER_1D, spark, origin, **options)


@query
def dws_user_sku_order_nd(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Aggregate order line count, units and amounts by user and SKU over the trailing 7 and 30 days."""
    return run_standalone(USER_SKU_ORDER_ND, spark, origin, **options)


@query
def dws_user_payment_1d(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Aggregate paid order count, units and amount by day and user."""
    return run_standalone(USER_PAYMENT_1D, spark, origin, **options)


@query
def dws_sku_favor_1d(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Count additions to favourites by day and SKU."""
    return run_standalone(SKU_FAVOR_1D, spark, origin, **options)


@query
def dws_user_coupon_used_1d(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Count coupon uses by day, user and coupon."""
    return run_standalone(USER_COUPON_USED_1D, spark, origin, **options)


@query
def dws_user_cart_add_1d(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Aggregate add-to-cart count and units by day and user."""
    return run_standalone(USER_CART_ADD_1D, spark, origin, **options)


@query
def dws_visitor_page_view_1d(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Aggregate dwell time and view count by load date, device and page."""
    return run_standalone(VISITOR_PAGE_VIEW_1D, spark, origin, **options)


@query
def dws_session_page_view_1d(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Aggregate dwell time and page count by load date and session."""
    return run_standalone(SESSION_PAGE_VIEW_1D, spark, origin, **options)


@query
def dws_user_login_td(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Compute each user's sign-up date, last login date and login count as of the business date."""
    return run_standalone(USER_LOGIN_TD, spark, origin, **options)
