"""Profile late-arriving data to show how long a day's metrics keep changing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.algorithms.joins import union_by_name
from tillhouse.functions.numbers import share
from tillhouse.registry import query
from tillhouse.sources import schemas
from tillhouse.sources.reader import Origin, open_sources

# The event time column of each event source.
EVENT_TIME_COLUMNS = {
    schemas.ORDER_INFO: "create_time",
    schemas.ORDER_DETAIL: "create_time",
    schemas.PAYMENT_INFO: "callback_time",
    schemas.ORDER_STATUS_LOG: "create_time",
    schemas.CART_FAVOR_INFO: "create_time",
    schemas.COUPON_USE: "used_time",
}


def compute_arrival_delays(
    df: DataFrame, table_name: str, time_column: str
) -> DataFrame:
    """Compute ``days_late``, from event date to load date, for rows with an event time. Clock skew can make it negative."""
    days_late = F.datediff("ds", F.to_date(time_column)).alias("days_late")
    return df.select(F.lit(table_name).alias("table_name"), days_late).dropna()


def compute_completeness(delays_df: DataFrame) -> DataFrame:
    """Return the row count and the cumulative share of rows loaded for each table and delay."""
    counts_df = delays_df.groupBy("table_name", "days_late").agg(
        F.count("*").alias("row_count")
    )
    table_window = Window.partitionBy("table_name")
    cumulative_count = F.sum("row_count").over(table_window.orderBy("days_late"))
    return counts_df.withColumn(
        "arrived_share", share(cumulative_count, F.sum("row_count").over(table_window))
    )


@query
def source_lateness_profile(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the distribution of arrival delays, in days, and the cumulative completeness of each event source."""
    sources = open_sources(spark, origin)
    delay_dfs = (
        compute_arrival_delays(sources.read(table), table.name, time_column)
        for table, time_column in EVENT_TIME_COLUMNS.items()
    )
    return compute_completeness(
        union_by_name(
            compute_arrival_delays(sources.page_views(), schemas.LOG.name, "date_id"),
            *delay_dfs
        )
    )
