"""Search keyword conversion metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import codes
from tillhouse.algorithms.joins import lookup_join
from tillhouse.functions.numbers import share
from tillhouse.registry import query
from tillhouse.sources.reader import Origin, open_sources
from tillhouse.storage.scratch import materialize


def conversion_by_keyword(page_views: DataFrame) -> DataFrame:
    """Count searches, sessions, and sessions that reached a product page and then an order, per keyword.

    A search converts if it precedes the last product view before the session's last order. This
    takes only two aggregations per session and avoids sorting each session's page views.
    """

    def is_page(page_id: str) -> Column:
        return F.col("page_id") == page_id

    keyword = F.when(
        is_page(codes.SEARCH_PAGE) & (F.col("page_item_type") == codes.KEYWORD_ITEM),
        F.col("page_item"),
    )
    is_funnel_step = F.isnotnull("session_id") & (
        is_page(codes.PRODUCT_PAGE) | is_page(codes.ORDER_PLACED_PAGE)
    )
    views = page_views.select("session_id", "page_id", "ts", keyword.alias("keyword"))
    views = materialize(views.filter(is_funnel_step | F.isnotnull("keyword")))

    orders = (
        views.filter(is_page(codes.ORDER_PLACED_PAGE))
        .groupBy("session_id")
        .agg(F.max("ts").alias("last_order"))
    )
    ts_before_last_order = F.when(F.col("ts") < F.col("last_order"), F.col("ts"))
    last_product_views = (
        lookup_join(views.filter(is_page(codes.PRODUCT_PAGE)), orders, "session_id")
        .groupBy("session_id")
        .agg(
            F.max("ts").alias("last_detail"),
            F.max(ts_before_last_order).alias("last_fruitful_detail"),
        )
    )
    searches = (
        views.filter(F.isnotnull("keyword"))
        .groupBy("keyword", "session_id")
        .agg(F.count("*").alias("searches"), F.min("ts").alias("first"))
    )
    counts = (
        lookup_join(searches, last_product_views, "session_id")
        .groupBy("keyword")
        .agg(
            F.sum("searches").alias("search_count"),
            F.count("session_id").alias("session_count"),
            F.count_if(F.col("first") < F.col("last_detail")).alias(
                "detail_session_count"
            ),
            F.count_if(F.col("first") < F.col("last_fruitful_detail")).alias(
                "ordering_session_count"
            ),
        )
    )
    return counts.withColumn(
        "conversion_rate", share("ordering_session_count", "session_count")
    )


@query
def search_keyword_conversion(spark: SparkSession, origin: Origin) -> DataFrame:
    """Report each keyword's search count and session conversion to a product view and an order."""
    filter_terms = [codes.KEYWORD_ITEM, codes.PRODUCT_PAGE, codes.ORDER_PLACED_PAGE]
    return conversion_by_keyword(
        open_sources(spark, origin).page_views(mentioning=filter_terms)
    )
