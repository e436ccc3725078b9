"""Customer analytics: profiles, acquisition channels, retention and identity resolution."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import codes
from tillhouse.algorithms.components import connected_components
from tillhouse.algorithms.joins import lookup_join
from tillhouse.days import DEFAULT_BUSINESS_DATE, DateLike, Days, parse_date
from tillhouse.functions.numbers import coalesce_zero, rounded_ratio, share, sum_amount
from tillhouse.functions.ordering import first_row
from tillhouse.functions.times import format_day, days_before
from tillhouse.operators.trade_facts import coupon_uses, filter_successful_payments
from tillhouse.operators.user_facts import filter_register_views
from tillhouse.operators.user_history import get_latest_users
from tillhouse.registry import query
from tillhouse.sources import schemas
from tillhouse.sources.applog import USER_KEY
from tillhouse.sources.reader import Origin, open_sources
from tillhouse.storage.scratch import materialize

FIRST_WEEK = timedelta(days=7)


def build_user_profiles(
    user_info: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    cart_favor: DataFrame,
    coupon_use: DataFrame,
    page_views: DataFrame,
) -> DataFrame:
    """Return one row per known user with their totals from every table, defaulting to 0 for no activity.

    Each table is aggregated to one row per user first, and all the joins reuse those shuffles.
    """
    device_views = page_views.groupBy("user_id", "mid_id").agg(
        F.count("*").alias("views")
    )
    user_aggregates = (
        orders.groupBy("user_id").agg(
            F.count("*").alias("order_count"),
            sum_amount("total_amount").alias("order_amount"),
            F.max("create_time").alias("last_order_time"),
        ),
        filter_successful_payments(payments)
        .groupBy("user_id")
        .agg(sum_amount("total_amount").alias("paid_amount")),
        cart_favor.groupBy("user_id").agg(
            F.count_if(F.col("kind") == "cart").alias("cart_add_count"),
            F.count_if(F.col("kind") == "favor").alias("favor_count"),
        ),
        coupon_uses(coupon_use)
        .groupBy("user_id")
        .agg(F.count("*").alias("coupon_used_count")),
        device_views.groupBy("user_id").agg(
            F.sum("views").alias("page_view_count"),
            F.count("mid_id").alias("device_count"),
        ),
    )
    profiles = get_latest_users(user_info, "user_level")
    for aggregate_df in user_aggregates:
        profiles = profiles.join(aggregate_df, "user_id", "left")
    return profiles.fillna(0)


def conversion_by_channel(
    user_info: DataFrame, page_views: DataFrame, orders: DataFrame, signup_range: Days
) -> DataFrame:
    """Count new users and first-week buyers by the channel of each user's first sign-up page view."""
    new_users = get_latest_users(user_info, "create_time").filter(
        signup_range.holds_time("create_time")
    )
    new_users = new_users.withColumnRenamed("create_time", "since")
    channels = (
        filter_register_views(page_views)
        .groupBy("user_id")
        .agg(first_row("ts", "channel")["channel"].alias("channel"))
    )
    in_first_week = (F.col("create_time") >= F.col("since")) & (
        F.col("create_time") < F.col("since") + F.lit(FIRST_WEEK)
    )
    first_week_spend = (
        lookup_join(orders, new_users, "user_id", "inner")
        .filter(in_first_week)
        .groupBy("user_id")
        .agg(F.sum(coalesce_zero("total_amount")).alias("spend"))
    )
    return (
        new_users.join(channels, "user_id", "left")
        .join(first_week_spend, "user_id", "left")
        .groupBy("channel")
        .agg(
            F.count("*").alias("register_count"),
            F.count("spend").alias("buyer_count"),
            sum_amount(coalesce_zero("spend")).alias("order_amount"),
        )
        .withColumn("conversion_rate", share("buyer_count", "register_count"))
    )


def cohort_matrix(
    user_info: DataFrame,
    page_views: DataFrame,
    observation_range: Days,
    horizon: int = 30,
) -> DataFrame:
    """Count the active users in each daily sign-up cohort on each of the following ``horizon`` days.

    Only sign-up and retention days within ``observation_range`` are included, so 0 means that no user returned.
    """
    cohort_users = (
        get_latest_users(user_info, "create_time")
        .filter(observation_range.holds_time("create_time"))
        .select("user_id", format_day("create_time").alias("create_date"))
    )
    cohort_days = (
        cohort_users.groupBy("create_date")
        .agg(F.count("*").alias("new_user_count"))
        .withColumn("retention_day", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .filter(
            F.col("retention_day") <= days_before(observation_range.last, "create_date")
        )
    )
    retention_counts = (
        page_views.select("user_id", "ds")
        .distinct()
        .join(cohort_users, "user_id")
        .groupBy("create_date", F.datediff("ds", "create_date").alias("retention_day"))
        .agg(F.count("*").alias("retention_count"))
    )
    matrix = cohort_days.join(
        retention_counts, ["create_date", "retention_day"], "left"
    ).fillna({"retention_count": 0})
    return matrix.withColumn(
        "retention_rate",
        rounded_ratio(F.col("retention_count") * 100, F.col("new_user_count")),
    )


def resolve_identities(page_views: DataFrame) -> DataFrame:
    """Map each user seen on a device to a group of users linked by shared devices, with its user and device counts."""
    user_devices = materialize(
        page_views.select("user_id", "mid_id").dropna().distinct()
    )
    # Linking each user to the device's minimum user id connects them all with one edge per user instead of one per pair.
    anchors = user_devices.groupBy("mid_id").agg(F.min("user_id").alias("anchor"))
    edges = materialize(
        lookup_join(user_devices, anchors, "mid_id", "inner").select(
            "user_id", "anchor"
        )
    )

    users = (
        edges.groupBy("user_id")
        .agg(F.count_if(F.col("user_id") == F.col("anchor")).alias("anchored_devices"))
        .join(
            connected_components(edges).withColumnRenamed("node", "user_id"),
            "user_id",
            "left",
        )
    )
    users = materialize(
        users.withColumn("component", F.coalesce("component", "user_id"))
    )
    identities = users.groupBy("component").agg(
        F.min("user_id").alias("identity_id"),
        F.count("*").alias("user_count"),
        F.sum("anchored_devices").alias("device_count"),
    )
    return lookup_join(users, identities, "component", "inner").select(
        "user_id", "identity_id", "user_count", "device_count"
    )


@query
def user_profile_wide(spark: SparkSession, origin: Origin) -> DataFrame:
    """Build one wide row per user from orders, payments, carts, favourites, coupons and page views."""
    sources = open_sources(spark, origin)
    return build_user_profiles(
        sources.read(schemas.USER_INFO),
        sources.read(schemas.ORDER_INFO),
        sources.read(schemas.PAYMENT_INFO),
        sources.read(schemas.CART_FAVOR_INFO),
        sources.read(schemas.COUPON_USE),
        sources.page_views(mentioning=[USER_KEY]),
    )


@query
def register_channel_conversion(
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Compute seven-day order conversion by sign-up channel for users who registered in the last 30 days."""
    sources = open_sources(spark, origin)
    return conversion_by_channel(
        sources.read(schemas.USER_INFO),
        sources.page_views(mentioning=[codes.REGISTER_PAGE]),
        sources.read(schemas.ORDER_INFO),
        Days.trailing(parse_date(business_date), 30),
    )


@query
def retention_cohort_matrix(
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Compute day 1 to day 30 retention for each daily sign-up cohort since the start of the log."""
    sources = open_sources(spark, origin)
    day = parse_date(business_date)
    log_start = min(sources.load_days([schemas.LOG]), default=day)
    observation_range = Days(log_start, day)
    return cohort_matrix(
        sources.read(schemas.USER_INFO),
        sources.page_views(observation_range, mentioning=[USER_KEY]),
        observation_range,
    )


@query
def device_user_identity(spark: SparkSession, origin: Origin) -> DataFrame:
    """Group accounts that are linked by shared devices, directly or transitively."""
    return resolve_identities(
        open_sources(spark, origin).page_views(mentioning=[USER_KEY])
    )
