"""Daily and cumulative (to-date) trade summaries.

Summaries group by ids only. Names and categories are joined after aggregation, when there are far fewer rows.

``order_count`` means distinct orders per day in the summaries by province and by user, and order
*lines* in the summaries by user and SKU.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import sum_amount

# Maps each daily summary amount to the order line column that it sums.
_DAILY_AMOUNTS = {
    "order_original_amount_1d": "split_original_amount",
    "activity_reduce_amount_1d": "split_activity_amount",
    "coupon_reduce_amount_1d": "split_coupon_amount",
    "order_total_amount_1d": "split_total_amount",
}

# Maps each user lifetime total to the daily metric that it sums.
_LIFETIME_TOTALS = {
    "order_count_td": "order_count_1d",
    "order_num_td": "order_num_1d",
    "original_amount_td": "order_original_amount_1d",
    "activity_reduce_amount_td": "activity_reduce_amount_1d",
    "coupon_reduce_amount_td": "coupon_reduce_amount_1d",
    "total_amount_td": "order_total_amount_1d",
}


def province_orders(order_lines: DataFrame) -> DataFrame:
    """Aggregate order count and amounts per day and province."""
    return order_lines.groupBy("ds", "province_id").agg(
        F.count_distinct("order_id").alias("order_count_1d"), *_sum_daily_amounts()
    )


def aggregate_user_orders(order_lines: DataFrame) -> DataFrame:
    """Aggregate order count, units and amounts per day and user."""
    return order_lines.groupBy("ds", "user_id").agg(
        F.count_distinct("order_id").alias("order_count_1d"),
        F.sum("sku_num").alias("order_num_1d"),
        *_sum_daily_amounts(),
    )


def aggregate_user_sku_orders(order_lines: DataFrame) -> DataFrame:
    """Aggregate order line count, units and amounts per day, user and SKU."""
    return order_lines.groupBy("ds", "user_id", "sku_id").agg(
        F.count("*").alias("order_count_1d"),
        F.sum("sku_num").alias("order_num_1d"),
        *_sum_daily_amounts(),
    )


def aggregate_user_payments(paid_lines: DataFrame) -> DataFrame:
    """Aggregate paid order count, units and amount per day and payer."""
    return paid_lines.groupBy("ds", "user_id").agg(
        F.count_distinct("order_id").alias("payment_count_1d"),
        F.sum("sku_num").alias("payment_num_1d"),
        sum_amount("split_payment_amount").alias("payment_amount_1d"),
    )


def aggregate_user_cart_adds(cart_adds: DataFrame) -> DataFrame:
    """Aggregate add-to-cart count and units per day and user."""
    return cart_adds.groupBy("ds", "user_id").agg(
        F.count("*").alias("cart_add_count_1d"),
        F.sum("sku_num").alias("cart_add_num_1d"),
    )


def aggregate_sku_favors(favor_adds: DataFrame) -> DataFrame:
    """Count add-to-favourites events per day and SKU."""
    return favor_adds.groupBy("ds", "sku_id").agg(
        F.count("*").alias("favor_add_count_1d")
    )


def aggregate_user_coupon_uses(coupon_uses: DataFrame) -> DataFrame:
    """Count redemptions per day, user and coupon."""
    return coupon_uses.groupBy("ds", "user_id", "coupon_id").agg(
        F.count("*").alias("used_count_1d")
    )


def aggregate_user_orders_to_date(
    daily_user_orders: DataFrame, previous_totals: DataFrame | None = None
) -> DataFrame:
    """Compute each user's first and last order dates and lifetime totals.

    For a full refresh, pass the entire history of :func:`aggregate_user_orders`. For an incremental
    update, pass ``previous_totals`` and only the days since it was computed.
    """
    partial_totals = daily_user_orders.select(
        "user_id",
        F.col("ds").alias("order_date_first"),
        F.col("ds").alias("order_date_last"),
        *(
            F.col(daily_column).alias(total_column)
            for total_column, daily_column in _LIFETIME_TOTALS.items()
        ),
    )
    if previous_totals is not None:
        partial_totals = partial_totals.unionByName(
            previous_totals.select(*partial_totals.columns)
        )
    # Take min/max over dates rather than strings so that Spark uses a hash aggregate instead of a sort aggregate.
    return partial_totals.groupBy("user_id").agg(
        F.min(F.to_date("order_date_first")).cast("string").alias("order_date_first"),
        F.max(F.to_date("order_date_last")).cast("string").alias("order_date_last"),
        *(F.sum(total_column).alias(total_column) for total_column in _LIFETIME_TOTALS),
    )


def _sum_daily_amounts() -> list[Column]:
    return [sum_amount(column).alias(name) for name, column in _DAILY_AMOUNTS.items()]
