"""Traffic analytics: active users, new and returning visitors, sessionization and the purchase funnel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import codes
from tillhouse.algorithms.sequences import sessionize, count_funnel_steps
from tillhouse.algorithms.trailing import REPORT_WINDOWS
from tillhouse.functions.numbers import floor_to_multiple, share
from tillhouse.functions.times import format_day, millis_to_shop_time
from tillhouse.registry import query
from tillhouse.sources.reader import Origin, open_sources
from tillhouse.storage.scratch import materialize

PURCHASE_FUNNEL_PAGES = (
    codes.HOME_PAGE,
    codes.PRODUCT_PAGE,
    codes.CART_PAGE,
    codes.ORDER_PLACED_PAGE,
    codes.PAYMENT_PAGE,
)

VISIT_GAP_MILLIS = 30 * 60 * 1000


def count_rolling_actives(
    page_views: DataFrame, windows: Sequence[int] = REPORT_WINDOWS
) -> DataFrame:
    """Count exact distinct users and devices in each rolling window that ends on a load date with page views.

    A user or device is in a window if and only if its latest active day as of the window's end is.
    Each active day therefore counts until the next one or until it leaves the window. These intervals
    do not overlap, so they can be summed without exploding each user into every window they fall in.
    """
    user_key = F.struct(F.col("user_id"), F.lit(None).alias("mid_id"))
    device_key = F.struct(F.lit(None).alias("user_id"), F.col("mid_id"))
    active_days = page_views.select(
        F.to_date("ds").alias("day"), F.inline(F.array(user_key, device_key))
    ).distinct()
    next_active_day = F.lead("day").over(
        Window.partitionBy("user_id", "mid_id").orderBy("day")
    )
    intervals = (
        active_days.withColumn(
            "length", F.least(F.datediff(next_active_day, "day"), F.lit(max(windows)))
        )
        .groupBy("day", "length")
        .agg(F.count("user_id").alias("users"), F.count("mid_id").alias("devices"))
    )
    return (
        intervals.withColumn("recent_days", F.explode(F.lit(list(windows))))
        .withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.least("length", "recent_days") - 1))
        )
        .groupBy(format_day(F.date_add("day", "age")).alias("ds"), "recent_days")
        .agg(
            F.sum("users").alias("user_count"),
            F.sum("devices").alias("visitor_count"),
            F.min("age").alias("age"),
        )
        .filter(F.col("age") == 0)
        .drop("age")
    )


def compute_ordered_funnel(
    page_views: DataFrame, pages: Sequence[str] = PURCHASE_FUNNEL_PAGES
) -> DataFrame:
    """Return one row per funnel step, counting the sessions that reached it and all earlier steps in order."""
    sessions = count_funnel_steps(
        page_views.dropna(subset=["session_id", "ts"]),
        "session_id",
        "ts",
        "page_id",
        pages,
    )
    counts = F.array(
        *(F.count_if(F.col("reached") > index) for index in range(len(pages)))
    )
    steps = sessions.agg(counts.alias("counts")).select(
        "counts", F.posexplode("counts").alias("index", "sessions")
    )
    return steps.select(
        (F.col("index") + 1).alias("step"),
        F.get(F.lit(list(pages)), "index").alias("page_id"),
        F.col("sessions").alias("session_count"),
        share("sessions", F.get("counts", F.col("index") - 1)).alias("step_rate"),
    )


def build_visits(
    page_views: DataFrame, gap_millis: int = VISIT_GAP_MILLIS
) -> DataFrame:
    """Return one row per device and visit, starting a new visit after at least ``gap_millis`` of inactivity."""
    spans = (
        page_views.dropna(subset=["mid_id", "ts"])
        .groupBy(
            "mid_id",
            "session_id",
            floor_to_multiple(F.col("ts"), gap_millis).alias("slot"),
        )
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("views"),
        )
        .drop("slot")
    )
    return (
        sessionize(materialize(spans), "mid_id", gap_millis)
        .groupBy("mid_id", "visit_no")
        .agg(
            millis_to_shop_time(F.min("first_ts")).alias("start_time"),
            millis_to_shop_time(F.max("last_ts")).alias("end_time"),
            F.sum("views").alias("page_count"),
            F.count_distinct("session_id").alias("session_count"),
        )
    )


def count_new_and_returning_devices(page_views: DataFrame) -> DataFrame:
    """Count new devices, returning devices, and returning devices flagged as new, per event date and channel."""
    device_days = (
        page_views.dropna(subset=["mid_id", "ts"])
        .groupBy("mid_id", F.to_date(millis_to_shop_time("ts")).alias("day"), "channel")
        .agg(F.bool_or(F.col("is_new") == "1").alias("claims_new"))
    )
    # Each device has at most one row per day and channel here, so high-traffic devices do not skew the window.
    devices = device_days.withColumn(
        "returning", F.col("day") > F.min("day").over(Window.partitionBy("mid_id"))
    )
    return devices.groupBy(format_day("day").alias("date_id"), "channel").agg(
        F.count_if(~F.col("returning")).alias("new_count"),
        F.count_if("returning").alias("returning_count"),
        F.count_if(F.col("returning") & F.col("claims_new")).alias("false_new_count"),
    )


@query
def rolling_active_users(spark: SparkSession, origin: Origin) -> DataFrame:
    """Count exact daily, weekly and monthly active users and devices for every day in the log."""
    return count_rolling_actives(open_sources(spark, origin).page_views())


@query
def session_ordered_funnel(spark: SparkSession, origin: Origin) -> DataFrame:
    """Count sessions that reach the home, product, cart, order and payment pages in that order."""
    return compute_ordered_funnel(open_sources(spark, origin).page_views())


@query
def device_visits_by_gap(spark: SparkSession, origin: Origin) -> DataFrame:
    """Sessionize each device's page views by a 30-minute inactivity gap instead of relying on session IDs."""
    return build_visits(open_sources(spark, origin).page_views())


@query
def new_returning_visitors(spark: SparkSession, origin: Origin) -> DataFrame:
    """Count new and returning devices per day and channel by first-seen date, plus false is_new flags."""
    return count_new_and_returning_devices(open_sources(spark, origin).page_views())
