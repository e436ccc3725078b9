"""Reports on orders, payments, coupons and products for one business date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.algorithms.trailing import (
    REPORT_WINDOWS,
    build_window_columns,
    compute_trailing_totals,
    unpivot_windows,
)
from tillhouse.days import OPEN_END_DATE, Days
from tillhouse.functions.numbers import integer_divide, rounded_ratio
from tillhouse.functions.times import days_before, to_whole_seconds

# SKU dimension columns that describe each product grouping; the first column is the grouping key.
BRAND_COLUMNS = ("tm_id", "tm_name")
CATEGORY_COLUMNS = (
    "category3_id",
    "category3_name",
    "category2_id",
    "category2_name",
    "category1_id",
    "category1_name",
)


def compute_coupon_stats(daily_coupon_uses: DataFrame) -> DataFrame:
    """Count redemptions and users per day and coupon. Redemptions with a null ``user_id`` count as one user."""
    return daily_coupon_uses.groupBy("ds", "coupon_id").agg(
        F.sum("used_count_1d").alias("used_count"),
        F.count("*").alias("used_user_count"),
    )


def count_new_buyers(
    user_totals: DataFrame, report_date: date, windows: Sequence[int] = REPORT_WINDOWS
) -> DataFrame:
    """Count users whose first order falls in each window. Windows with no new buyers are omitted."""
    counts = build_window_columns(
        windows,
        lambda n: {
            "new_order_user_count": F.count_if(
                Days.trailing(report_date, n).holds("order_date_first")
            )
        },
    )
    report = user_totals.agg(*counts).select(
        unpivot_windows(windows, "new_order_user_count")
    )
    return report.filter(F.col("new_order_user_count") > 0)


def aggregate_orders_by_province(
    daily_province_orders: DataFrame,
    report_date: date,
    windows: Sequence[int] = REPORT_WINDOWS,
) -> DataFrame:
    """Aggregate order count and revenue per window and province."""
    totals = compute_trailing_totals(
        daily_province_orders, ["province_id"], report_date, windows
    )
    report = totals.select(
        "province_id", unpivot_windows(windows, "order_count", "order_total_amount")
    )
    return _drop_empty_daily_rows(report)


def aggregate_orders_by_product_group(
    daily_user_sku_orders: DataFrame,
    skus: DataFrame,
    group_columns: Sequence[str],
    report_date: date,
    windows: Sequence[int] = REPORT_WINDOWS,
) -> DataFrame:
    """Count order lines and distinct buyers per window, grouped by ``BRAND_COLUMNS`` or ``CATEGORY_COLUMNS``.

    Distinct buyer counts are not additive across days, so lines are first aggregated to one row per
    group and buyer. This also mitigates skew by spreading a dominant group across tasks by buyer.
    """
    group_key = group_columns[0]
    lines = _with_product_columns(
        daily_user_sku_orders.select("ds", "user_id", "sku_id", "order_count_1d"),
        skus,
        [group_key],
    )
    buyer_totals = compute_trailing_totals(
        lines, [group_key, "user_id"], report_date, windows
    )
    counts = build_window_columns(
        windows,
        lambda n: {
            "order_count": F.sum(f"order_count_{n}d"),
            "order_user_count": F.count_if(
                F.isnotnull("user_id") & (F.col(f"order_count_{n}d") > 0)
            ),
        },
    )
    group_totals = _with_group_names(
        buyer_totals.groupBy(group_key).agg(*counts), skus, group_columns
    )
    return _drop_empty_daily_rows(
        group_totals.select(
            *group_columns, unpivot_windows(windows, "order_count", "order_user_count")
        )
    )


def compute_repeat_rate_by_brand(
    user_sku_totals: DataFrame, skus: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute the share of each brand's buyers who have two or more order lines in the window."""
    line_counts = user_sku_totals.select(
        "user_id", "sku_id", F.col(f"order_count_{window_days}d").alias("lines")
    )
    buyer_totals = (
        _with_product_columns(line_counts, skus, ["tm_id"])
        .groupBy("tm_id", "user_id")
        .agg(F.sum("lines").alias("lines"))
    )
    repeat_rate = rounded_ratio(
        F.count_if(F.col("lines") >= 2), F.count_if(F.col("lines") >= 1)
    )
    brand_rates = buyer_totals.groupBy("tm_id").agg(
        repeat_rate.alias("order_repeat_rate")
    )
    return _with_group_names(brand_rates, skus, BRAND_COLUMNS).withColumn(
        "recent_days", F.lit(window_days)
    )


def count_consecutive_day_buyers(
    daily_user_orders: DataFrame,
    report_date: date,
    window_days: int = 7,
    streak_days: int = 3,
) -> DataFrame:
    """Return a single row counting the users who ordered on ``streak_days`` consecutive days in the window.

    Each user's order dates are encoded as a bitmask, which avoids a sort.
    """
    if not 1 <= streak_days <= window_days < 64:
        raise ValueError("the streak must fit in the window, and the window in 63 days")
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), days_before(report_date, "ds")
    )
    user_bitmasks = (
        daily_user_orders.filter(
            Days.trailing(report_date, window_days).holds() & F.isnotnull("user_id")
        )
        .groupBy("user_id")
        .agg(F.bit_or(day_bit).alias("days"))
    )
    streak_mask = F.col("days")
    for offset in range(1, streak_days):
        streak_mask = streak_mask.bitwiseAND(F.shiftright("days", offset))
    report = user_bitmasks.agg(
        F.count_if(streak_mask != 0).alias("order_continuously_user_count")
    )
    return report.withColumn("recent_days", F.lit(window_days))


def compute_order_to_pay_interval(
    order_flow: DataFrame, report_date: date
) -> DataFrame:
    """Return a single row with the mean seconds from order to payment.

    Only includes orders paid on ``report_date`` that are still open or finished on that date.
    """
    ds = report_date.isoformat()
    paid_orders = order_flow.filter(
        F.col("ds").isin(ds, OPEN_END_DATE) & (F.col("payment_date_id") == ds)
    )
    seconds_to_pay = to_whole_seconds("payment_time") - to_whole_seconds("order_time")
    return paid_orders.agg(
        integer_divide(F.sum(seconds_to_pay), F.count("*")).alias(
            "order_to_pay_interval_avg"
        )
    )


def rank_favored_skus_by_brand(
    sku_favors: DataFrame, skus: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each brand's ``top_n`` SKUs by favourite count in one day's summary, including ties."""
    return _top_n_per_group(
        sku_favors, "favor_add_count_1d", skus, BRAND_COLUMNS, top_n
    )


def rank_carted_skus_by_category(
    cart_entries: DataFrame, skus: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each category's ``top_n`` SKUs by units in carts, including ties."""
    cart_units = cart_entries.groupBy("sku_id").agg(F.sum("sku_num").alias("cart_num"))
    return _top_n_per_group(cart_units, "cart_num", skus, CATEGORY_COLUMNS, top_n)


def _top_n_per_group(
    sku_metrics: DataFrame,
    metric: str,
    skus: DataFrame,
    group_columns: Sequence[str],
    top_n: int,
) -> DataFrame:
    # Spark applies the rank filter within each task before the shuffle, so only top-N candidates are shuffled.
    products = _with_product_columns(
        sku_metrics.select("sku_id", metric), skus, ["sku_name", *group_columns]
    )
    rank = F.rank().over(
        Window.partitionBy(group_columns[0]).orderBy(F.desc_nulls_last(metric))
    )
    return products.withColumn("rk", rank).filter(F.col("rk") <= top_n)


def _with_product_columns(
    df: DataFrame, skus: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add columns from the SKU dimension; unmatched SKUs get nulls and are grouped together."""
    return df.join(skus.select(F.col("id").alias("sku_id"), *columns), "sku_id", "left")


def _with_group_names(
    df: DataFrame, skus: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    return df.join(skus.select(*group_columns).distinct(), group_columns[0], "left")


def _drop_empty_daily_rows(report: DataFrame) -> DataFrame:
    """Drop rows with no orders from the one-day window; longer windows keep their zero rows."""
    return report.filter((F.col("recent_days") > 1) | (F.col("order_count") > 0))
