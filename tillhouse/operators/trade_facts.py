"""Fact tables for favourites, carts, coupons, orders and payments.

Rows can arrive days late, so a fact's ``ds`` is the event date rather than the load date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import codes
from tillhouse.algorithms.joins import lookup_join
from tillhouse.days import OPEN_END_DATE
from tillhouse.functions.numbers import AMOUNT_TYPE, coalesce_zero
from tillhouse.functions.ordering import first_row
from tillhouse.functions.times import format_day
from tillhouse.operators.dimensions import get_code_lookup
from tillhouse.sources.schemas import filter_by_kind


def build_favor_adds(cart_favor: DataFrame) -> DataFrame:
    """Return one row per add-to-favourites event."""
    favors = filter_by_kind(cart_favor, "favor")
    return favors.select(
        "id", "user_id", "sku_id", "create_time", *_date_columns("create_time")
    )


def build_cart_adds(cart_favor: DataFrame) -> DataFrame:
    """Return one row per add-to-cart event, whether or not the product was later ordered."""
    carts = filter_by_kind(cart_favor, "cart")
    return carts.select(
        "id",
        "user_id",
        "sku_id",
        "create_time",
        "sku_num",
        *_date_columns("create_time"),
    )


def get_open_cart_entries(cart_favor: DataFrame) -> DataFrame:
    """Return the cart entries that have not been ordered."""
    open_entries = filter_by_kind(cart_favor, "cart").filter(
        F.col("is_ordered") == codes.STILL_IN_CART
    )
    return open_entries.select("id", "user_id", "sku_id", "sku_name", "sku_num")


def coupon_uses(coupon_use: DataFrame) -> DataFrame:
    """Return one row per redeemed coupon, excluding coupons that were only issued."""
    return coupon_use.filter(F.isnotnull("used_time")).select(
        "id",
        "coupon_id",
        "user_id",
        "order_id",
        F.col("used_time").alias("payment_time"),
        *_date_columns("used_time"),
    )


def filter_successful_payments(payments: DataFrame) -> DataFrame:
    """Return the payment attempts that succeeded."""
    return payments.filter(F.col("payment_status") == codes.PAYMENT_SUCCEEDED)


def filter_finished_statuses(statuses: DataFrame) -> DataFrame:
    """Return the status changes that mark an order as finished."""
    return statuses.filter(F.col("order_status") == codes.ORDER_FINISHED)


def with_line_amounts(lines: DataFrame) -> DataFrame:
    """Return order lines with their amount at list price and null discounts replaced by 0."""
    return lines.select(
        "id",
        "order_id",
        "sku_id",
        "create_time",
        "sku_num",
        (F.col("sku_num") * F.col("order_price"))
        .cast(AMOUNT_TYPE)
        .alias("split_original_amount"),
        coalesce_zero("split_activity_amount").alias("split_activity_amount"),
        coalesce_zero("split_coupon_amount").alias("split_coupon_amount"),
        "split_total_amount",
        *_date_columns("create_time"),
    )


def order_lines(
    lines: DataFrame, orders: DataFrame, promotion_links: DataFrame
) -> DataFrame:
    """Return exactly one row per order line, with its buyer, province, activity and coupon if known."""
    order_headers = orders.select(
        F.col("id").alias("order_id"), "user_id", "province_id"
    )
    return with_promotions(
        lookup_join(with_line_amounts(lines), order_headers, "order_id"),
        promotion_links,
    )


def with_promotions(lines: DataFrame, promotion_links: DataFrame) -> DataFrame:
    """Add each order line's activity, activity rule and coupon ids."""

    def max_for_kind(kind: str, column: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col(column))).alias(column)

    # Pivot to one row per line so both link kinds share one join, which Spark prunes if its columns are unused.
    promotions = promotion_links.groupBy(F.col("order_detail_id").alias("id")).agg(
        max_for_kind("activity", "activity_id"),
        max_for_kind("activity", "activity_rule_id"),
        max_for_kind("coupon", "coupon_id"),
    )
    return lines.join(promotions, "id", "left")


def build_payments(payments: DataFrame, base: DataFrame) -> DataFrame:
    """Return successful payments with their payment type name. A null ``callback_time`` gives null dates."""
    successful_payments = filter_successful_payments(payments).select(
        "order_id",
        "user_id",
        F.col("payment_type").alias("payment_type_code"),
        "callback_time",
        *_date_columns("callback_time"),
    )
    return successful_payments.join(
        get_code_lookup(base, codes.PAYMENT_TYPES, "payment_type"),
        "payment_type_code",
        "left",
    )


def paid_lines(lines: DataFrame, successful_payments: DataFrame) -> DataFrame:
    """Join order lines to their order's payments from :func:`build_payments`, with the payer as ``user_id``.

    Unpaid lines are dropped, and lines paid twice produce two rows.
    """
    line_payments = lookup_join(
        lines.drop("user_id", "create_time", "date_id", "ds"),
        successful_payments,
        "order_id",
        "inner",
    )
    return line_payments.withColumnRenamed("split_total_amount", "split_payment_amount")


def build_paid_orders(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the units and amounts of :func:`paid_lines`, pre-aggregated by order before the payment join."""
    order_totals = lines.groupBy("order_id").agg(
        F.sum("sku_num").alias("sku_num"),
        F.sum("split_total_amount").alias("split_payment_amount"),
    )
    successful_payments = filter_successful_payments(payments).select(
        "order_id", "user_id", *_date_columns("callback_time")
    )
    return lookup_join(successful_payments, order_totals, "order_id", "inner")


def build_order_flow(
    orders: DataFrame, payments: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Build an accumulating snapshot: exactly one row per order, with its order, first payment and first finish times.

    ``ds`` is the finish date, or ``OPEN_END_DATE`` while the order is still open.
    """
    first_payments = (
        filter_successful_payments(payments)
        .groupBy("order_id")
        .agg(first_row("callback_time", "id", carry=["total_amount"]).alias("payment"))
    )
    finish_times = (
        filter_finished_statuses(statuses)
        .groupBy("order_id")
        .agg(F.min("create_time").alias("finish_time"))
    )
    milestones = (
        orders.withColumnRenamed("id", "order_id")
        .join(first_payments, "order_id", "left")
        .join(finish_times, "order_id", "left")
    )
    return milestones.select(
        "order_id",
        "user_id",
        "province_id",
        format_day("create_time").alias("order_date_id"),
        F.col("create_time").alias("order_time"),
        F.isnotnull("payment").alias("is_paid"),
        format_day("payment.callback_time").alias("payment_date_id"),
        F.col("payment.callback_time").alias("payment_time"),
        format_day("finish_time").alias("finish_date_id"),
        "finish_time",
        F.col("original_total_amount").alias("original_amount"),
        F.col("activity_reduce_amount").alias("activity_reduce"),
        F.col("coupon_reduce_amount").alias("coupon_reduce"),
        "total_amount",
        coalesce_zero("payment.total_amount").alias("payment_amount"),
        F.coalesce(format_day("finish_time"), F.lit(OPEN_END_DATE)).alias("ds"),
    )


def _date_columns(time_column: str) -> list[Column]:
    return [
        format_day(time_column).alias("date_id"),
        format_day(time_column).alias("ds"),
    ]
