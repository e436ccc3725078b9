"""Daily loads for the order fact tables, whose source rows can arrive out of order and days apart.

Each load finds the order lines or orders affected by the newly arrived rows, recomputes only those
from all available source data, and upserts the result. No pending state is needed, and any date
can be rerun at any time.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.algorithms.joins import IdSet, union_by_name
from tillhouse.days import DateLike, DaySet, parse_date
from tillhouse.loads.catch_up import DEFAULT_FIRST_LOAD, catch_up
from tillhouse.operators import trade_facts
from tillhouse.plans import dwd
from tillhouse.plans.job import Run
from tillhouse.registry import query
from tillhouse.sources.reader import Origin, Sources, open_sources
from tillhouse.sources.schemas import (
    BASE_INFO,
    ORDER_DETAIL,
    ORDER_DETAIL_PROMO,
    ORDER_INFO,
    ORDER_STATUS_LOG,
    PAYMENT_INFO,
)
from tillhouse.storage.scratch import materialize
from tillhouse.storage.upsert import PartitionMovement, upsert
from tillhouse.storage.warehouse import Warehouse


def get_affected_order_lines(sources: Sources, day: date) -> DataFrame:
    """Return the order lines that arrived on ``day``, or whose order header or promotion link did."""
    lines = sources.read(ORDER_DETAIL)
    return union_by_name(
        sources.arrivals(ORDER_DETAIL, day),
        IdSet(sources.arrivals(ORDER_INFO, day).select("id")).among(lines, "order_id"),
        IdSet(
            sources.arrivals(ORDER_DETAIL_PROMO, day).select("order_detail_id")
        ).among(lines, "id"),
    ).distinct()


def load_order_lines(sources: Sources, warehouse: Warehouse, day: date) -> DaySet:
    """Upsert the order-line facts affected by the rows that arrived on ``day``."""
    lines = materialize(get_affected_order_lines(sources, day))
    orders = IdSet(lines.select("order_id")).among(sources.read(ORDER_INFO), "id")
    promo_links = IdSet(lines.select("id")).among(
        sources.read(ORDER_DETAIL_PROMO), "order_detail_id"
    )
    return upsert(
        warehouse,
        dwd.ORDER_DETAIL.table,
        trade_facts.order_lines(lines, orders, promo_links),
    )


def load_paid_lines(sources: Sources, warehouse: Warehouse, day: date) -> DaySet:
    """Recompute the paid lines of orders paid or changed on ``day``. Must run after :func:`load_order_lines`."""
    new_payments = trade_facts.filter_successful_payments(
        sources.arrivals(PAYMENT_INFO, day)
    )
    order_ids = union_by_name(
        new_payments.select("order_id"),
        get_affected_order_lines(sources, day).select("order_id"),
    )
    affected_ids = IdSet(materialize(order_ids))
    payments = affected_ids.among(sources.read(PAYMENT_INFO), "order_id")
    updates = trade_facts.paid_lines(
        affected_ids.among(warehouse.read(dwd.ORDER_DETAIL.table), "order_id"),
        trade_facts.build_payments(payments, sources.snapshot(BASE_INFO, day)),
    )
    return upsert(warehouse, dwd.PAY_DETAIL.table, updates, by=["order_id"])


def merge_order_flow(sources: Sources, warehouse: Warehouse, day: date) -> DaySet:
    """Upsert the orders whose header, payment or finished status arrived on ``day``.

    New rows can only make an order's finish date earlier, so an order moves from the open partition
    to a dated one, or to an earlier date, but never the reverse.
    """
    affected_ids = IdSet(
        union_by_name(
            sources.arrivals(ORDER_INFO, day).select("id").toDF("order_id"),
            trade_facts.filter_successful_payments(
                sources.arrivals(PAYMENT_INFO, day)
            ).select("order_id"),
            trade_facts.filter_finished_statuses(
                sources.arrivals(ORDER_STATUS_LOG, day)
            ).select("order_id"),
        )
    )
    updates = trade_facts.build_order_flow(
        affected_ids.among(sources.read(ORDER_INFO), "id"),
        affected_ids.among(sources.read(PAYMENT_INFO), "order_id"),
        affected_ids.among(sources.read(ORDER_STATUS_LOG), "order_id"),
    )
    return upsert(
        warehouse,
        dwd.TRADE_FLOW.table,
        updates,
        moves=PartitionMovement.TO_EARLIER_DAYS,
    )


@query
def order_detail_daily_load(
    spark: SparkSession,
    origin: Origin,
    *,
    first_load: DateLike = DEFAULT_FIRST_LOAD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the order-line table as of ``first_load``, load each later date incrementally, and return the table."""
    sources = open_sources(spark, origin)
    first_load_date = parse_date(first_load)
    warehouse = warehouse or Warehouse.scratch(spark)
    Run(sources.loaded_by(first_load_date), warehouse, first_load_date).execute(
        dwd.ORDER_DETAIL
    )
    catch_up(
        load_order_lines,
        sources,
        [ORDER_DETAIL, ORDER_INFO, ORDER_DETAIL_PROMO],
        warehouse,
        first_load_date,
    )
    return warehouse.read(dwd.ORDER_DETAIL.table)


@query
def trade_flow_daily_merge(
    spark: SparkSession,
    origin: Origin,
    *,
    first_load: DateLike = DEFAULT_FIRST_LOAD,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Build the order flow table as of ``first_load``, merge in each later date, and return the table."""
    sources = open_sources(spark, origin)
    first_load_date = parse_date(first_load)
    warehouse = warehouse or Warehouse.scratch(spark)
    Run(sources.loaded_by(first_load_date), warehouse, first_load_date).execute(
        dwd.TRADE_FLOW
    )
    catch_up(
        merge_order_flow,
        sources,
        [ORDER_INFO, PAYMENT_INFO, ORDER_STATUS_LOG],
        warehouse,
        first_load_date,
    )
    return warehouse.read(dwd.TRADE_FLOW.table)
