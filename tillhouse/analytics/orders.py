"""Order analytics: breakdowns by customer level, area and day type, and order outcomes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import codes
from tillhouse.algorithms.sequences import as_of_join
from tillhouse.days import DEFAULT_BUSINESS_DATE, DateLike, parse_date
from tillhouse.functions.numbers import integer_divide, sum_amount
from tillhouse.functions.times import format_day, to_whole_seconds
from tillhouse.operators.dimensions import get_name_lookup
from tillhouse.operators.trade_facts import build_order_flow
from tillhouse.registry import query
from tillhouse.sources import schemas
from tillhouse.sources.reader import Origin, open_sources
from tillhouse.sources.schemas import filter_by_kind


def orders_by_level(orders: DataFrame, user_info: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and revenue by day and by the buyer's level as of that day."""
    daily_buyer_totals = orders.groupBy(
        "user_id", F.to_date("create_time").alias("day")
    ).agg(*_buyer_aggregates())
    level_history = user_info.select(
        F.col("id").alias("user_id"), F.to_date("ds").alias("day"), "user_level"
    ).distinct()
    return (
        as_of_join(daily_buyer_totals, level_history, "user_id", "day")
        .groupBy(format_day("day").alias("date_id"), "user_level")
        .agg(
            F.sum("orders").alias("order_count"),
            F.count("user_id").alias("user_count"),
            sum_amount("amount").alias("total_amount"),
        )
    )


def orders_by_area_and_day_type(orders: DataFrame, base: DataFrame) -> DataFrame:
    """Roll up orders, exact distinct buyers and revenue per ``is_workday`` at province, region and overall level."""
    calendar = (
        filter_by_kind(base, "date_info")
        .groupBy(F.col("calendar_date").alias("day"))
        .agg(F.min_by("is_workday", "id").alias("is_workday"))
    )
    # Pre-aggregate per buyer so the rollup does not expand every order into three rows.
    buyer_totals = (
        orders.withColumn("day", F.to_date("create_time"))
        .join(calendar, "day", "left")
        .groupBy("is_workday", "province_id", "user_id")
        .agg(*_buyer_aggregates())
        .join(
            get_name_lookup(base, "base_province", "province", parent="region"),
            "province_id",
            "left",
        )
    )
    group_cols = ["is_workday", "region_id", "province_id"]
    area_level = (
        F.when(F.grouping("province_id") == 0, "province")
        .when(F.grouping("region_id") == 0, "region")
        .otherwise("all")
    )
    rollup = buyer_totals.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        area_level.alias("area_level"),
        F.sum("orders").alias("order_count"),
        F.count_distinct("user_id").alias("user_count"),
        sum_amount("amount").alias("total_amount"),
    )
    return rollup.select(
        "is_workday",
        "area_level",
        "region_id",
        "province_id",
        "order_count",
        "user_count",
        "total_amount",
    )


def outcomes_by_order_day(
    orders: DataFrame, payments: DataFrame, status_log: DataFrame
) -> DataFrame:
    """Count the orders that reached each outcome per order date, with the average time to payment and completion.

    An order whose payment has no timestamp counts as paid but is excluded from the average.
    """
    cancellations_and_refunds = status_log.filter(
        F.col("order_status").isin(codes.ORDER_CANCELLED, codes.REFUND_REQUESTED)
    )
    cancellations_and_refunds = cancellations_and_refunds.groupBy("order_id").agg(
        F.bool_or(F.col("order_status") == codes.ORDER_CANCELLED).alias("cancelled"),
        F.bool_or(F.col("order_status") == codes.REFUND_REQUESTED).alias(
            "refund_asked"
        ),
    )

    def avg_seconds_to(milestone_col: str) -> Column:
        return integer_divide(
            F.sum(to_whole_seconds(milestone_col) - to_whole_seconds("order_time")),
            F.count(milestone_col),
        )

    return (
        build_order_flow(orders, payments, status_log)
        .join(cancellations_and_refunds, "order_id", "left")
        .groupBy(F.col("order_date_id").alias("date_id"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_if("is_paid").alias("paid_count"),
            F.count("finish_time").alias("finished_count"),
            F.count_if("cancelled").alias("cancelled_count"),
            F.count_if("refund_asked").alias("refund_asked_count"),
            avg_seconds_to("payment_time").alias("avg_seconds_to_pay"),
            avg_seconds_to("finish_time").alias("avg_seconds_to_finish"),
        )
    )


def _buyer_aggregates() -> list[Column]:
    return [F.count("*").alias("orders"), F.sum("total_amount").alias("amount")]


@query
def orders_by_user_level_asof(spark: SparkSession, origin: Origin) -> DataFrame:
    """Aggregate daily orders and revenue by the buyer's point-in-time level; later level changes do not affect past days."""
    sources = open_sources(spark, origin)
    return orders_by_level(
        sources.read(schemas.ORDER_INFO), sources.read(schemas.USER_INFO)
    )


@query
def region_workday_order_rollup(
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Roll up orders, buyers and revenue for workdays and non-workdays at province, region and overall level."""
    sources = open_sources(spark, origin)
    base = sources.snapshot(schemas.BASE_INFO, parse_date(business_date))
    return orders_by_area_and_day_type(sources.read(schemas.ORDER_INFO), base)


@query
def order_outcomes_by_day(spark: SparkSession, origin: Origin) -> DataFrame:
    """Count each day's paid, finished, cancelled and refund-requested orders, with average times to pay and finish."""
    read = open_sources(spark, origin).read
    return outcomes_by_order_day(
        read(schemas.ORDER_INFO),
        read(schemas.PAYMENT_INFO),
        read(schemas.ORDER_STATUS_LOG),
    )
