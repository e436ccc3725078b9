"""Product analytics: conversion, market basket analysis and browse ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import codes
from tillhouse.algorithms.cooccurrence import find_frequent_pairs
from tillhouse.algorithms.joins import lookup_join
from tillhouse.algorithms.pagerank import pagerank
from tillhouse.algorithms.sequences import sequence_events
from tillhouse.days import DEFAULT_BUSINESS_DATE, DateLike, parse_date
from tillhouse.functions.numbers import share, whole_number
from tillhouse.operators.trade_facts import filter_successful_payments
from tillhouse.registry import query
from tillhouse.sources import schemas
from tillhouse.sources.reader import Origin, open_sources
from tillhouse.storage.scratch import materialize


def filter_product_views(page_views: DataFrame) -> DataFrame:
    """Return product page views whose ``page_item`` is an integer, parsed into ``sku_id``."""
    is_product_page = (F.col("page_id") == codes.PRODUCT_PAGE) & (
        F.col("page_item_type") == codes.SKU_ITEM
    )
    views = page_views.filter(is_product_page).withColumn(
        "sku_id", whole_number(F.col("page_item"))
    )
    return views.filter(F.isnotnull("sku_id"))


def conversion_by_product(
    skus: DataFrame,
    page_views: DataFrame,
    cart_favor: DataFrame,
    order_lines: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Count views, visitors, favourites, cart additions, order lines and paid lines per catalogue SKU."""
    paid_orders = (
        filter_successful_payments(payments)
        .select("order_id")
        .distinct()
        .withColumn("paid", F.lit(True))
    )
    is_canonical_sku_id = F.col("page_item") == F.col("sku_id").cast("string")
    stages = (
        filter_product_views(page_views)
        .filter(is_canonical_sku_id)
        .groupBy("sku_id")
        .agg(
            F.count("*").alias("view_count"),
            F.count_distinct("mid_id").alias("visitor_count"),
        ),
        cart_favor.groupBy("sku_id").agg(
            F.count_if(F.col("kind") == "favor").alias("favor_count"),
            F.count_if(F.col("kind") == "cart").alias("cart_add_count"),
        ),
        lookup_join(order_lines, paid_orders, "order_id")
        .groupBy("sku_id")
        .agg(
            F.count("*").alias("order_line_count"),
            F.count("paid").alias("paid_line_count"),
        ),
    )
    funnel = skus.select(F.col("id").alias("sku_id"))
    for stage in stages:
        funnel = funnel.join(stage, "sku_id", "left")
    return funnel.fillna(0).withColumn(
        "conversion_rate", share("order_line_count", "view_count")
    )


def find_products_bought_together(
    order_lines: DataFrame, min_orders: int = 3
) -> DataFrame:
    """Find SKU pairs that co-occur in at least ``min_orders`` orders, with lift and confidence in both directions."""
    pairs = find_frequent_pairs(order_lines.select("order_id", "sku_id"), min_orders)
    return pairs.select(
        F.col("a").alias("sku_a"),
        F.col("b").alias("sku_b"),
        F.col("together").alias("order_count"),
        share("together", "baskets_a").alias("confidence_a"),
        share("together", "baskets_b").alias("confidence_b"),
        (share("together", "baskets_a") / share("baskets_b", "all_baskets")).alias(
            "lift"
        ),
    )


def build_browse_graph(page_views: DataFrame) -> DataFrame:
    """Build weighted edges that count in-session transitions from a ``source`` SKU to a different ``target`` SKU."""
    # sequence_events reads its input twice, so materialize it to avoid parsing the log twice.
    views = materialize(
        filter_product_views(page_views).select("session_id", "ts", "sku_id").dropna()
    )
    transitions = sequence_events(views, "session_id", "ts", "sku_id").filter(
        F.col("next_value") != F.col("sku_id")
    )
    return transitions.groupBy(
        F.col("sku_id").alias("source"), F.col("next_value").alias("target")
    ).agg(F.count("*").alias("weight"))


@query
def sku_conversion_stats(
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Report each SKU's conversion funnel: views, favourites, cart additions, order lines and paid lines."""
    sources = open_sources(spark, origin)
    return conversion_by_product(
        sources.snapshot(schemas.SKU_INFO, parse_date(business_date)),
        sources.page_views(mentioning=[codes.SKU_ITEM]),
        sources.read(schemas.CART_FAVOR_INFO),
        sources.read(schemas.ORDER_DETAIL),
        sources.read(schemas.PAYMENT_INFO),
    )


@query
def sku_pairs_bought_together(spark: SparkSession, origin: Origin) -> DataFrame:
    """Find SKU pairs that are ordered together at least three times, with confidence and lift."""
    return find_products_bought_together(
        open_sources(spark, origin).read(schemas.ORDER_DETAIL)
    )


@query
def sku_browse_rank(spark: SparkSession, origin: Origin) -> DataFrame:
    """Rank SKUs by PageRank over the graph of transitions between product pages."""
    graph = build_browse_graph(
        open_sources(spark, origin).page_views(mentioning=[codes.SKU_ITEM])
    )
    return pagerank(graph).withColumnRenamed("node", "sku_id")
