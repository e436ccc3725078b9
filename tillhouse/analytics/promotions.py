"""Promotion costs, coupon redemption, and order attribution to promotion positions and referrers."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import codes
from tillhouse.algorithms.joins import lookup_join, union_by_name
from tillhouse.algorithms.sequences import as_of_join
from tillhouse.days import DEFAULT_BUSINESS_DATE, DateLike, parse_date
from tillhouse.functions.numbers import coalesce_zero, share, sum_amount
from tillhouse.functions.times import millis_to_shop_time
from tillhouse.operators import dimensions
from tillhouse.operators.trade_facts import with_line_amounts
from tillhouse.registry import query
from tillhouse.sources import schemas
from tillhouse.sources.reader import Origin, open_sources
from tillhouse.sources.schemas import filter_by_kind
from tillhouse.storage.scratch import materialize

ATTRIBUTION_WINDOW = timedelta(days=7)


def subsidies_by_rule(
    order_lines: DataFrame, promos: DataFrame, base: DataFrame
) -> DataFrame:
    """Aggregate line and order counts, original amount, discount and subsidy rate per promotion rule."""
    line_rules = filter_by_kind(promos, "activity").select(
        F.col("order_detail_id").alias("id"), "activity_rule_id"
    )
    totals = (
        with_line_amounts(order_lines)
        .join(line_rules, "id")
        .groupBy("activity_rule_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            sum_amount(coalesce_zero("split_original_amount")).alias("original_amount"),
            sum_amount("split_activity_amount").alias("activity_amount"),
        )
    )
    rules = dimensions.get_name_lookup(
        base, "activity_rule", "activity_rule", parent="activity"
    )
    return (
        totals.join(rules, "activity_rule_id", "left")
        .join(
            dimensions.get_name_lookup(base, "activity_info", "activity"),
            "activity_id",
            "left",
        )
        .select(
            "activity_rule_id",
            "activity_name",
            "line_count",
            "order_count",
            "original_amount",
            "activity_amount",
        )
        .withColumn("subsidy_rate", share("activity_amount", "original_amount"))
    )


def redemptions_by_coupon(
    coupon_use: DataFrame, lines: DataFrame, promos: DataFrame, base: DataFrame
) -> DataFrame:
    """Aggregate issued, applied and redeemed counts, plus discount and order amounts, per coupon."""
    issued = coupon_use.select(
        "coupon_id", F.col("id").alias("issue_id"), "order_id", "used_time"
    )
    line_coupons = filter_by_kind(promos, "coupon").select(
        F.col("order_detail_id").alias("id"), "coupon_id"
    )
    discounted = lines.join(line_coupons, "id").select(
        "coupon_id", "split_coupon_amount", "split_total_amount"
    )
    agg_exprs = {
        "issued_count": F.count("issue_id"),
        "applied_count": F.count("order_id"),
        "used_count": F.count("used_time"),
        "redemption_rate": share(F.count("used_time"), F.count("issue_id")),
        "discount_amount": sum_amount(coalesce_zero("split_coupon_amount")),
        "order_amount": sum_amount(coalesce_zero("split_total_amount")),
    }
    return (
        union_by_name(issued, discounted)
        .groupBy("coupon_id")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .join(
            dimensions.get_name_lookup(base, "coupon_info", "coupon"),
            "coupon_id",
            "left",
        )
        .select("coupon_id", "coupon_name", *agg_exprs)
    )


def attribute_last_touch(
    orders: DataFrame,
    page_views: DataFrame,
    base: DataFrame,
    lookback: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Return one row per order, attributed to the user's last referred page view within ``lookback``, if any."""
    touches = (
        page_views.select(
            "user_id", "refer_id", millis_to_shop_time("ts").alias("time")
        )
        .dropna()
        .groupBy("user_id", "time")
        .agg(F.min("refer_id").alias("refer_id"))
        .withColumn("touch_time", F.col("time"))
    )
    order_events = orders.select(
        F.col("id").alias("order_id"), "user_id", F.col("create_time").alias("time")
    )
    is_within_lookback = F.col("touch_time") >= F.col("time") - F.lit(lookback)
    attributed = as_of_join(
        order_events, materialize(touches), "user_id", "time"
    ).withColumns(
        {
            name: F.when(is_within_lookback, F.col(name))
            for name in ("refer_id", "touch_time")
        }
    )
    enriched = attributed.join(
        dimensions.get_name_lookup(base, "promotion_refer", "refer"), "refer_id", "left"
    )
    return enriched.select(
        "order_id", "user_id", "refer_id", "refer_name", "touch_time"
    )


def traffic_by_source(page_views: DataFrame, base: DataFrame) -> DataFrame:
    """Count views, visitors, sessions and sessions with a later order per promotion position and per referrer."""
    is_order = F.col("page_id") == codes.ORDER_PLACED_PAGE
    visits = materialize(
        page_views.filter(
            F.isnotnull("from_pos_id") | F.isnotnull("refer_id") | is_order
        )
        .groupBy(
            F.col("from_pos_id").alias("pos"),
            F.col("refer_id").alias("refer"),
            "session_id",
            "mid_id",
        )
        .agg(
            F.count("*").alias("views"),
            F.min("ts").alias("first_ts"),
            F.max(F.when(is_order, F.col("ts"))).alias("order_ts"),
        )
    )
    last_orders = (
        visits.dropna(subset=["session_id", "order_ts"])
        .groupBy("session_id")
        .agg(F.max("order_ts").alias("order_ts"))
    )
    source_visits = visits.unpivot(
        ["session_id", "mid_id", "views", "first_ts"],
        ["pos", "refer"],
        "source_kind",
        "source_id",
    ).filter(F.isnotnull("source_id"))
    converted_session_id = F.when(
        F.col("order_ts") > F.col("first_ts"), F.col("session_id")
    )
    agg_exprs = {
        "view_count": F.sum("views"),
        "visitor_count": F.count_distinct("mid_id"),
        "session_count": F.count_distinct("session_id"),
        "ordering_session_count": F.count_distinct(converted_session_id),
    }
    return (
        lookup_join(source_visits, last_orders, "session_id")
        .groupBy("source_kind", "source_id")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .join(_get_source_names(base), ["source_kind", "source_id"], "left")
        .select("source_kind", "source_id", "source_name", *agg_exprs)
    )


def _get_source_names(base: DataFrame) -> DataFrame:
    positions = dimensions.build_promotion_position_dim(base).select(
        F.lit("pos"), "id", "pos_location"
    )
    referrers = dimensions.build_promotion_referrer_dim(base).select(
        F.lit("refer"), "id", "refer_name"
    )
    return union_by_name(
        *(
            df.toDF("source_kind", "source_id", "source_name")
            for df in (positions, referrers)
        )
    )


@query
def activity_subsidy_stats(
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Report sales and subsidy rate (discount over original amount) for each promotion rule."""
    sources = open_sources(spark, origin)
    base = sources.snapshot(schemas.BASE_INFO, parse_date(business_date))
    return subsidies_by_rule(
        sources.read(schemas.ORDER_DETAIL),
        sources.read(schemas.ORDER_DETAIL_PROMO),
        base,
    )


@query
def coupon_redemption_stats(
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Report each coupon's funnel from issue to redemption, its discount cost and its associated sales."""
    sources = open_sources(spark, origin)
    return redemptions_by_coupon(
        sources.read(schemas.COUPON_USE),
        sources.read(schemas.ORDER_DETAIL),
        sources.read(schemas.ORDER_DETAIL_PROMO),
        sources.snapshot(schemas.BASE_INFO, parse_date(business_date)),
    )


@query
def order_referrer_attribution(
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Attribute each order to a referrer using last-touch attribution with a seven-day lookback."""
    sources = open_sources(spark, origin)
    base = sources.snapshot(schemas.BASE_INFO, parse_date(business_date))
    return attribute_last_touch(
        sources.read(schemas.ORDER_INFO),
        sources.page_views(mentioning=["refer_id"]),
        base,
    )


@query
def promotion_source_traffic(
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Report views, visitors and converted sessions for each promotion position and referrer."""
    sources = open_sources(spark, origin)
    views = sources.page_views(
        mentioning=["from_pos_id", "refer_id", codes.ORDER_PLACED_PAGE]
    )
    return traffic_by_source(
        views, sources.snapshot(schemas.BASE_INFO, parse_date(business_date))
    )
