"""Reconcile control totals across the source, fact and summary layers to detect lost or duplicated data."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import codes
from tillhouse.algorithms.joins import lookup_join, union_by_name
from tillhouse.days import DEFAULT_BUSINESS_DATE, OPEN_END_DATE, DateLike, parse_date
from tillhouse.functions.numbers import coalesce_zero
from tillhouse.functions.times import format_day
from tillhouse.operators.trade_facts import (
    filter_finished_statuses,
    filter_successful_payments,
)
from tillhouse.operators.user_history import get_latest_users
from tillhouse.plans import dwd, dws
from tillhouse.plans.job import Grain, Job, Run
from tillhouse.plans.runner import ALL_JOBS, run_in_dependency_order, with_upstream
from tillhouse.registry import query
from tillhouse.sources import applog
from tillhouse.sources.reader import Origin, Sources, open_sources
from tillhouse.sources.schemas import (
    CART_FAVOR_INFO,
    COUPON_USE,
    ORDER_DETAIL,
    ORDER_INFO,
    ORDER_STATUS_LOG,
    PAYMENT_INFO,
    USER_INFO,
    filter_by_kind,
)
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

ROW_COUNT_EXPR = "1"


@dataclass(frozen=True)
class ControlTotal:
    """A daily total that must match between a source and its downstream tables.

    Attributes:
        source: the source rows, with ``ds`` set to the date each row is attributed to.
        term: the SQL expression to sum over the source.
        tables: maps each downstream job to the SQL expression to sum over its table.
    """

    measure: str
    source: DataFrame
    term: str
    tables: Mapping[Job, str]


def _with_ds(df: DataFrame, time_column: str) -> DataFrame:
    return df.withColumn("ds", format_day(time_column))


def _order_controls(sources: Sources) -> Iterator[ControlTotal]:
    order_lines_df = _with_ds(sources.read(ORDER_DETAIL), "create_time")
    order_summary_jobs = dws.PROVINCE_ORDER_1D, dws.USER_ORDER_1D
    amount_exprs = dict.fromkeys(
        (*order_summary_jobs, dws.USER_SKU_ORDER_1D), "order_total_amount_1d"
    )
    yield ControlTotal(
        "order_amount",
        order_lines_df,
        "split_total_amount",
        {dwd.ORDER_DETAIL: "split_total_amount"} | amount_exprs,
    )
    yield ControlTotal(
        "order_lines",
        order_lines_df,
        ROW_COUNT_EXPR,
        {dwd.ORDER_DETAIL: ROW_COUNT_EXPR, dws.USER_SKU_ORDER_1D: "order_count_1d"},
    )
    orders_df = order_lines_df.select("ds", "order_id").distinct()
    yield ControlTotal(
        "orders_with_lines",
        orders_df,
        ROW_COUNT_EXPR,
        dict.fromkeys(order_summary_jobs, "order_count_1d"),
    )

    finished_by_order = filter_finished_statuses(
        sources.read(ORDER_STATUS_LOG)
    ).groupBy(F.col("order_id").alias("id"))
    finish_dates_df = finished_by_order.agg(
        format_day(F.min("create_time")).alias("ds")
    )
    trade_flow_df = (
        sources.read(ORDER_INFO)
        .select("id")
        .join(finish_dates_df, "id", "left")
        .fillna({"ds": OPEN_END_DATE})
    )
    yield ControlTotal(
        "orders", trade_flow_df, ROW_COUNT_EXPR, {dwd.TRADE_FLOW: ROW_COUNT_EXPR}
    )


def _payment_controls(sources: Sources) -> Iterator[ControlTotal]:
    agg_exprs = (
        F.count("*").alias("lines"),
        F.sum("sku_num").alias("units"),
        F.sum("split_total_amount").alias("amount"),
    )
    order_totals_df = sources.read(ORDER_DETAIL).groupBy("order_id").agg(*agg_exprs)
    payments_df = lookup_join(
        _with_ds(
            filter_successful_payments(sources.read(PAYMENT_INFO)), "callback_time"
        ),
        order_totals_df,
        "order_id",
        "inner",
    )
    daily_totals_df = materialize(
        payments_df.groupBy("ds").agg(
            *(F.sum(name).alias(name) for name in ("lines", "units", "amount"))
        )
    )
    fact_job = dwd.PAY_DETAIL
    summary_job = dws.USER_PAYMENT_1D
    yield ControlTotal(
        "paid_amount",
        daily_totals_df,
        "amount",
        {fact_job: "split_payment_amount", summary_job: "payment_amount_1d"},
    )
    yield ControlTotal(
        "paid_units",
        daily_totals_df,
        "units",
        {fact_job: "sku_num", summary_job: "payment_num_1d"},
    )
    yield ControlTotal(
        "paid_lines", daily_totals_df, "lines", {fact_job: ROW_COUNT_EXPR}
    )


def _interaction_controls(sources: Sources) -> Iterator[ControlTotal]:
    cart_adds_df, favor_adds_df = (
        _with_ds(filter_by_kind(sources.read(CART_FAVOR_INFO), kind), "create_time")
        for kind in ("cart", "favor")
    )
    coupon_uses_df = _with_ds(
        sources.read(COUPON_USE).filter(F.isnotnull("used_time")), "used_time"
    )
    cart_exprs = {
        dwd.CART_ADD: ROW_COUNT_EXPR,
        dws.USER_CART_ADD_1D: "cart_add_count_1d",
    }
    yield ControlTotal("cart_additions", cart_adds_df, ROW_COUNT_EXPR, cart_exprs)
    yield ControlTotal(
        "favourites",
        favor_adds_df,
        ROW_COUNT_EXPR,
        {dwd.FAVOR_ADD: ROW_COUNT_EXPR, dws.SKU_FAVOR_1D: "favor_add_count_1d"},
    )
    yield ControlTotal(
        "coupon_uses",
        coupon_uses_df,
        ROW_COUNT_EXPR,
        {dwd.COUPON_USED: ROW_COUNT_EXPR, dws.USER_COUPON_USED_1D: "used_count_1d"},
    )


def _traffic_controls(sources: Sources) -> Iterator[ControlTotal]:
    """Yield the traffic control totals. The raw log is parsed once into per-session counts shared by all three."""
    sign_up_user_id = F.when(
        F.col("page_id") == codes.REGISTER_PAGE, F.col("user_id")
    ).alias("user_id")
    group_keys = (
        "ds",
        "session_id",
        F.isnotnull("user_id").alias("is_signed_in"),
        sign_up_user_id,
    )
    view_counts_df = materialize(
        applog.page_views(sources.log())
        .groupBy(*group_keys)
        .agg(F.count("*").alias("views"))
    )
    summary_exprs = {
        dws.VISITOR_PAGE_VIEW_1D: "view_count_1d",
        dws.SESSION_PAGE_VIEW_1D: "page_count_1d",
    }
    yield ControlTotal(
        "page_views",
        view_counts_df,
        "views",
        {dwd.PAGE_VIEW: ROW_COUNT_EXPR} | summary_exprs,
    )

    login_sessions_df = (
        view_counts_df.filter("is_signed_in").select("ds", "session_id").distinct()
    )
    yield ControlTotal(
        "logins", login_sessions_df, ROW_COUNT_EXPR, {dwd.USER_LOGIN: ROW_COUNT_EXPR}
    )

    users_df = _with_ds(
        get_latest_users(sources.read(USER_INFO), "create_time"), "create_time"
    )
    users_df = users_df.join(
        view_counts_df.groupBy("user_id").agg(F.sum("views").alias("views")),
        "user_id",
        "left",
    )
    yield ControlTotal(
        "sign_ups", users_df, "coalesce(views, 1)", {dwd.USER_REGISTER: ROW_COUNT_EXPR}
    )


def audit(sources: Sources, warehouse: Warehouse) -> DataFrame:
    """Return the source total, the stored total and an ``agrees`` flag for each measure, table and date.

    Every daily fact and summary table, as well as the trade flow table, has at least one measure. A partition
    with a mismatch needs reprocessing, usually because late data arrived after it was written.
    """
    control_builders = (
        _order_controls,
        _payment_controls,
        _interaction_controls,
        _traffic_controls,
    )
    return union_by_name(
        *(
            _compare_totals(control, warehouse)
            for build_controls in control_builders
            for control in build_controls(sources)
        )
    )


def _compare_totals(control: ControlTotal, warehouse: Warehouse) -> DataFrame:
    inputs = {"source_total": (control.source, control.term)}
    inputs |= {
        job.name: (warehouse.read(job.table), expr)
        for job, expr in control.tables.items()
    }
    values_df = union_by_name(
        *(
            df.select("ds", F.expr(expr).alias(name))
            for name, (df, expr) in inputs.items()
        )
    )
    totals_df = values_df.groupBy("ds").agg(
        *(
            coalesce_zero(F.sum(name)).cast("decimal(26,2)").alias(name)
            for name in inputs
        )
    )
    return totals_df.unpivot(
        ["ds", "source_total"], None, "table_name", "stored_total"
    ).select(
        F.lit(control.measure).alias("measure"),
        "table_name",
        "ds",
        "source_total",
        "stored_total",
        (F.col("source_total") == F.col("stored_total")).alias("agrees"),
    )


@query
def warehouse_layer_audit(
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Build the daily tables as of the business date and audit them against all source rows, including later loads."""
    sources = open_sources(spark, origin)
    warehouse = Warehouse.scratch(spark)
    day = parse_date(business_date)
    jobs = with_upstream(
        [dwd.TRADE_FLOW, *(job for job in ALL_JOBS if job.grain is Grain.DAILY)]
    )
    run_in_dependency_order(
        spark, jobs, Run(sources.loaded_by(day), warehouse, day).execute
    )
    return audit(sources, warehouse)
