"""Streaming order-payment matching and daily revenue aggregation."""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.algorithms.joins import IdSet, lookup_join, union_by_name
from tillhouse.days import DEFAULT_BUSINESS_DATE, DateLike, parse_date
from tillhouse.functions.numbers import sum_amount
from tillhouse.functions.ordering import first_row
from tillhouse.functions.times import format_day
from tillhouse.operators import dimensions
from tillhouse.operators.trade_facts import filter_successful_payments
from tillhouse.registry import query
from tillhouse.sources.reader import FileSources, Origin, open_sources
from tillhouse.sources.schemas import BASE_INFO, ORDER_INFO, PAYMENT_INFO
from tillhouse.storage.scratch import materialize_with_days
from tillhouse.storage.table import Table
from tillhouse.storage.upsert import upsert
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.replay import replay
from tillhouse.streaming.sinks import IdempotentBatchSink, create_checkpointed_writer

PAYMENT_DEADLINE = timedelta(minutes=30)

# Orders and successful payments, partitioned by order date (for payments, each candidate order date).
ORDER_EVENTS = Table(
    "live_order_event",
    """order_id bigint, order_time timestamp_ntz, payment_id bigint, payment_time timestamp_ntz,
    batch_id bigint, ds string""",
    sorted_by=("order_id",),
)

# One version of an order per micro-batch that affected it. The view exposes the latest version.
ORDER_VERSIONS = replace(ORDER_EVENTS, name="live_order_version")
ORDER_PAYMENTS = "live_order_payment"
_LATEST_VERSIONS_SQL = """
    SELECT order_id, order_time, max_by(payment_id, batch_id) AS payment_id,
           max_by(payment_time, batch_id) AS payment_time, count(payment_time) > 0 AS paid_in_time
    FROM {versions} GROUP BY order_id, order_time"""

PROVINCE_ORDERS = Table(
    "live_province_order",
    """date_id string, province_id bigint, province_name string, region_name string, order_count bigint,
    total_amount decimal(16,2), ds string""",
    key=("date_id", "province_id"),
    internal=("ds",),
)


def match_payments(sources: FileSources, warehouse: Warehouse) -> DataStreamWriter:
    """Match each order to its first payment within the deadline, regardless of arrival order."""
    orders = sources.stream(ORDER_INFO).select(
        F.col("id").alias("order_id"), F.col("create_time").alias("order_time")
    )
    payments = filter_successful_payments(sources.stream(PAYMENT_INFO)).select(
        "order_id",
        F.col("id").alias("payment_id"),
        F.col("callback_time").alias("payment_time"),
    )
    event_sink = IdempotentBatchSink(warehouse, ORDER_EVENTS)
    version_sink = IdempotentBatchSink(warehouse, ORDER_VERSIONS)
    warehouse.define_view(
        ORDER_PAYMENTS, _LATEST_VERSIONS_SQL.format(versions=version_sink.name)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events, days = materialize_with_days(
            _assign_order_date_partitions(batch_df)
        )
        event_sink.add(new_events, days, batch_id)
        affected_order_events = IdSet(new_events.select("order_id")).among(
            event_sink.read(days), "order_id"
        )
        version_sink.add(
            _join_first_timely_payments(affected_order_events), days, batch_id
        )

    events = union_by_name(orders, payments.filter(F.isnotnull("payment_time")))
    return create_checkpointed_writer(events, warehouse, ORDER_VERSIONS).foreachBatch(
        process_batch
    )


def track_province_orders(
    sources: FileSources, warehouse: Warehouse, *, base: DataFrame | None = None
) -> DataStreamWriter:
    """Maintain order counts and revenue per day and province.

    The state has only one row per day and province, so it is never evicted and late orders always count.
    Province and region names come from the lookup snapshot ``base``, which defaults to the latest at job start.
    """
    if base is None:
        base = sources.snapshot(BASE_INFO, max(sources.load_days([BASE_INFO])))
    province_dim = dimensions.build_province_dim(base).select(
        F.col("id").alias("province_id"), "province_name", "region_name"
    )
    totals = (
        sources.stream(ORDER_INFO)
        .groupBy(format_day("create_time").alias("date_id"), "province_id")
        .agg(
            F.count("*").alias("order_count"),
            sum_amount("total_amount").alias("total_amount"),
        )
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        enriched_df = batch_df.join(province_dim, "province_id", "left")
        upsert(
            warehouse, PROVINCE_ORDERS, enriched_df.withColumn("ds", F.col("date_id"))
        )

    return (
        create_checkpointed_writer(totals, warehouse, PROVINCE_ORDERS)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )


def _assign_order_date_partitions(events: DataFrame) -> DataFrame:
    """Set ``ds`` to the order date. A payment just after midnight may match the prior day's order, so it gets both."""
    earliest = F.coalesce("order_time", F.col("payment_time") - F.lit(PAYMENT_DEADLINE))
    latest = F.coalesce("order_time", "payment_time")
    return events.withColumn(
        "ds",
        F.explode(F.array_distinct(F.array(format_day(earliest), format_day(latest)))),
    )


def _join_first_timely_payments(events: DataFrame) -> DataFrame:
    orders = events.filter(F.isnotnull("order_time")).select(
        "order_id", "order_time", "ds"
    )
    payments = events.filter(F.isnotnull("payment_time")).select(
        "order_id", "payment_id", "payment_time"
    )
    first_payments = (
        lookup_join(payments, orders, "order_id", "inner")
        .filter(
            F.col("payment_time").between(
                F.col("order_time"), F.col("order_time") + F.lit(PAYMENT_DEADLINE)
            )
        )
        .groupBy("order_id")
        .agg(first_row("payment_time", "payment_id").alias("first"))
    )
    return orders.join(first_payments, "order_id", "left").select(
        *orders.columns,
        "first.payment_id",
        "first.payment_time",
        F.isnotnull("first").alias("paid_in_time")
    )


@query
def stream_order_payment_match(spark: SparkSession, origin: Origin) -> DataFrame:
    """Stream orders and payments, and return each order with a flag for payment within 30 minutes."""
    return replay(
        match_payments, open_sources(spark, origin), [ORDER_INFO, PAYMENT_INFO]
    ).read_view(ORDER_PAYMENTS)


@query
def stream_province_orders(
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Stream orders and return daily order counts and revenue per province."""
    sources = open_sources(spark, origin)
    job = partial(
        track_province_orders,
        base=sources.snapshot(BASE_INFO, parse_date(business_date)),
    )
    return replay(job, sources, [ORDER_INFO]).published(PROVINCE_ORDERS)
