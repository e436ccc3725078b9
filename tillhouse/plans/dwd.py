"""The detail layer (``dwd``): cleaned fact tables, one row per event.

Each query function runs one job standalone; see :func:`tillhouse.plans.job.run_standalone` for the options.
"""

from collections.abc import Callable
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import codes
from tillhouse.algorithms.joins import IdSet
from tillhouse.days import ALL_DAYS
from tillhouse.operators import trade_facts, user_facts
from tillhouse.plans.job import Grain, Job, JobOptions, Run, run_standalone
from tillhouse.registry import query
from tillhouse.session import map_concurrently
from tillhouse.sources import applog, schemas
from tillhouse.sources.reader import Origin
from tillhouse.storage.table import Table

FAVOR_ADD = Job(
    Table(
        "dwd_favor_add",
        "id bigint, user_id bigint, sku_id bigint, date_id string, create_time timestamp_ntz, ds string",
        key=("id",),
        required=("id",),
    ),
    Grain.DAILY,
    lambda run: trade_facts.build_favor_adds(
        run.events(schemas.CART_FAVOR_INFO, "create_time")
    ),
)

COUPON_USED = Job(
    Table(
        "dwd_coupon_used",
        """id bigint, coupon_id bigint, user_id bigint, order_id bigint, date_id string,
        payment_time timestamp_ntz, ds string""",
        key=("id",),
        required=("id",),
    ),
    Grain.DAILY,
    lambda run: trade_facts.coupon_uses(run.events(schemas.COUPON_USE, "used_time")),
)

CART_ADD = Job(
    Table(
        "dwd_cart_add",
        """id bigint, user_id bigint, sku_id bigint, date_id string, create_time timestamp_ntz, sku_num bigint,
        ds string""",
        key=("id",),
        required=("id",),
    ),
    Grain.DAILY,
    lambda run: trade_facts.build_cart_adds(
        run.events(schemas.CART_FAVOR_INFO, "create_time")
    ),
)

CART_SNAPSHOT = Job(
    Table(
        "dwd_cart_snapshot",
        "id bigint, user_id bigint, sku_id bigint, sku_name string, sku_num bigint, ds string",
        key=("id",),
        required=("id",),
    ),
    Grain.SNAPSHOT,
    lambda run: trade_facts.get_open_cart_entries(
        run.sources.read(schemas.CART_FAVOR_INFO, run.so_far)
    ),
)


def _build_order_lines(run: Run) -> DataFrame:
    """Build order lines. Incremental runs prune older orders and promotion links at scan time."""
    lines = run.events(schemas.ORDER_DETAIL, "create_time")
    orders = run.sources.read(schemas.ORDER_INFO)
    promotion_links = run.sources.read(schemas.ORDER_DETAIL_PROMO)
    if run.days.first:
        order_ids, line_ids = map_concurrently(
            lines.sparkSession, IdSet, [lines.select("order_id"), lines.select("id")]
        )
        orders = order_ids.near(orders, "id")
        promotion_links = line_ids.near(promotion_links, "order_detail_id")
    return trade_facts.order_lines(lines, orders, promotion_links)


ORDER_DETAIL = Job(
    Table(
        "dwd_order_detail",
        """id bigint, order_id bigint, user_id bigint, sku_id bigint, province_id bigint, activity_id bigint,
        activity_rule_id bigint, coupon_id bigint, date_id string, create_time timestamp_ntz, sku_num bigint,
        split_original_amount decimal(16,2), split_activity_amount decimal(16,2),
        split_coupon_amount decimal(16,2), split_total_amount decimal(16,2), ds string""",
        key=("id",),
        required=("id",),
    ),
    Grain.DAILY,
    _build_order_lines,
)


def make_paid_order_filter(run: Run) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that filters a DataFrame, by its order ID column, to orders paid in the run's date range.

    A full load needs nearly every order, so the filter is a no-op in that case.
    """
    if run.days == ALL_DAYS:
        return lambda df, _column: df
    return IdSet(
        trade_facts.filter_successful_payments(
            run.events(schemas.PAYMENT_INFO, "callback_time")
        ).select("order_id")
    ).among


def _build_payments(run: Run) -> DataFrame:
    payments = run.events(schemas.PAYMENT_INFO, "callback_time")
    return trade_facts.build_payments(payments, run.snapshot(schemas.BASE_INFO))


def _paid_lines_from_sources(run: Run) -> DataFrame:
    """Build paid order lines, joining the province onto payments first so lines are shuffled by order only once."""
    filter_paid_orders = make_paid_order_filter(run)
    lines = filter_paid_orders(run.sources.read(schemas.ORDER_DETAIL), "order_id")
    promotion_links = run.sources.read(schemas.ORDER_DETAIL_PROMO)
    if run.days != ALL_DAYS:
        promotion_links = IdSet(lines.select("id")).among(
            promotion_links, "order_detail_id"
        )
    order_provinces = filter_paid_orders(
        run.sources.read(schemas.ORDER_INFO), "id"
    ).select(F.col("id").alias("order_id"), "province_id")
    enriched_lines = trade_facts.with_promotions(
        trade_facts.with_line_amounts(lines), promotion_links
    )
    return trade_facts.paid_lines(
        enriched_lines, _build_payments(run).join(order_provinces, "order_id", "left")
    )


PAY_DETAIL = Job(
    Table(
        "dwd_pay_detail",
        """id bigint, order_id bigint, user_id bigint, sku_id bigint, province_id bigint, activity_id bigint,
        activity_rule_id bigint, coupon_id bigint, payment_type_code string, payment_type_name string,
        date_id string, callback_time timestamp_ntz, sku_num bigint, split_original_amount decimal(16,2),
        split_activity_amount decimal(16,2), split_coupon_amount decimal(16,2),
        split_payment_amount decimal(16,2), ds string""",
    ),
    Grain.DAILY,
    lambda run: trade_facts.paid_lines(
        make_paid_order_filter(run)(run.read(ORDER_DETAIL, ALL_DAYS), "order_id"),
        _build_payments(run),
    ),
    reads=(ORDER_DETAIL,),
    shortcut=_paid_lines_from_sources,
)

TRADE_FLOW = Job(
    Table(
        "dwd_trade_flow",
        """order_id bigint, user_id bigint, province_id bigint, order_date_id string, order_time timestamp_ntz,
        payment_date_id string, payment_time timestamp_ntz, finish_date_id string, finish_time timestamp_ntz,
        original_amount decimal(16,2), activity_reduce decimal(16,2), coupon_reduce decimal(16,2),
        total_amount decimal(16,2), payment_amount decimal(16,2), ds string""",
        key=("order_id",),
        required=("order_id",),
    ),
    Grain.OPEN_ENDED,
    lambda run: trade_facts.build_order_flow(
        run.sources.read(schemas.ORDER_INFO),
        run.sources.read(schemas.PAYMENT_INFO),
        run.sources.read(schemas.ORDER_STATUS_LOG),
    ),
)

# Store the millisecond timestamp so downstream jobs can sort page views without re-parsing the JSON.
PAGE_VIEW = Job(
    Table(
        "dwd_page_view",
        """province_id bigint, brand string, channel string, is_new string, model string, mid_id string,
        operate_system string, user_id bigint, version_code string, page_item string, page_item_type string,
        last_page_id string, page_id string, from_pos_id bigint, from_pos_seq bigint, refer_id bigint,
        date_id string, view_time string, session_id string, during_time bigint, ts bigint, ds string""",
        internal=("ts",),
    ),
    Grain.DAILY,
    lambda run: run.sources.page_views(run.days),
    follows_load_days=True,
    excerpt=user_facts.register_clients,
)

USER_LOGIN = Job(
    Table(
        "dwd_user_login",
        """user_id bigint, date_id string, login_time string, channel string, province_id bigint,
        version_code string, mid_id string, brand string, model string, operate_system string, ds string""",
    ),
    Grain.DAILY,
    lambda run: user_facts.logins(run.read(PAGE_VIEW)),
    reads=(PAGE_VIEW,),
    shortcut=lambda run: user_facts.logins(
        run.sources.page_views(run.days, mentioning=[applog.USER_KEY])
    ),
)

USER_REGISTER = Job(
    Table(
        "dwd_user_register",
        """user_id bigint, date_id string, create_time timestamp_ntz, channel string, province_id bigint,
        version_code string, mid_id string, brand string, model string, operate_system string, ds string""",
    ),
    Grain.DAILY,
    lambda run: user_facts.build_registrations(
        run.sources.read(schemas.USER_INFO), run.read_excerpt(PAGE_VIEW), run.days
    ),
    reads=(PAGE_VIEW,),
    shortcut=lambda run: user_facts.build_registrations(
        run.sources.read(schemas.USER_INFO),
        run.sources.page_views(mentioning=[codes.REGISTER_PAGE]),
        run.days,
    ),
)

JOBS = (
    PAGE_VIEW,
    ORDER_DETAIL,
    PAY_DETAIL,
    TRADE_FLOW,
    FAVOR_ADD,
    COUPON_USED,
    CART_ADD,
    CART_SNAPSHOT,
    USER_LOGIN,
    USER_REGISTER,
)


@query
def dwd_favor_add(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build add-to-favourites events, partitioned by event date."""
    return run_standalone(FAVOR_ADD, spark, origin, **options)


@query
def dwd_coupon_used(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build coupon redemptions, partitioned by the date the coupon was used in a payment."""
    return run_standalone(COUPON_USED, spark, origin, **options)


@query
def dwd_cart_add(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build add-to-cart events, partitioned by event date."""
    return run_standalone(CART_ADD, spark, origin, **options)


@query
def dwd_cart_snapshot(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build a snapshot of the cart entries loaded up to the business date that have not been ordered."""
    return run_standalone(CART_SNAPSHOT, spark, origin, **options)


@query
def dwd_order_detail(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build order lines with buyer, province, promotions and amounts, partitioned by order date."""
    return run_standalone(ORDER_DETAIL, spark, origin, **options)


@query
def dwd_pay_detail(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build one row per order line and successful payment, partitioned by payment date."""
    return run_standalone(PAY_DETAIL, spark, origin, **options)


@query
def dwd_trade_flow(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build the initial load of the accumulating snapshot of each order's placement, payment and completion times."""
    return run_standalone(TRADE_FLOW, spark, origin, **options)


@query
def dwd_page_view(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Flatten page view events from the JSON log, partitioned by load date. Other log lines are skipped."""
    return run_standalone(PAGE_VIEW, spark, origin, **options)


@query
def dwd_user_login(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build login events from each session's first authenticated page view, partitioned by load date."""
    return run_standalone(USER_LOGIN, spark, origin, **options)


@query
def dwd_user_register(
    spark: SparkSession, origin: Origin, **options: Unpack[JobOptions]
) -> DataFrame:
    """Build user registrations with their channel and device, partitioned by account creation date."""
    return run_standalone(USER_REGISTER, spark, origin, **options)
