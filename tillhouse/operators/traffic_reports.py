"""Traffic, page path and funnel reports for one business date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import codes
from tillhouse.algorithms.joins import union_by_name
from tillhouse.algorithms.sequences import sequence_events, repeat_rows
from tillhouse.algorithms.trailing import (
    REPORT_WINDOWS,
    compute_trailing_totals,
    unpivot_windows,
)
from tillhouse.functions.numbers import WIDE_COUNT_TYPE, integer_divide, rounded_ratio


def aggregate_traffic_by_channel(
    daily_sessions: DataFrame,
    report_date: date,
    windows: Sequence[int] = REPORT_WINDOWS,
) -> DataFrame:
    """Aggregate unique visitors, sessions, mean session length and bounce rate per window and channel.

    Channels with no sessions in a window are omitted. Unique visitor counts are not additive across
    days, so sessions are first aggregated to one row per channel and device.
    """
    metrics = {
        "sessions": F.lit(1),
        "bounces": (F.col("page_count_1d") == 1).cast("int"),
        "pages": F.col("page_count_1d"),
        "timed_sessions": F.isnotnull("during_time_1d").cast("int"),
        "millis": F.col("during_time_1d").cast(WIDE_COUNT_TYPE),
    }
    session_metrics = daily_sessions.select(
        "ds",
        "channel",
        "mid_id",
        *(metric.alias(f"{name}_1d") for name, metric in metrics.items()),
    )
    device_totals = (
        compute_trailing_totals(
            session_metrics, ["channel", "mid_id"], report_date, windows
        )
        .select("channel", "mid_id", unpivot_windows(windows, *metrics))
        .filter(F.col("sessions") > 0)
    )
    return device_totals.groupBy("recent_days", "channel").agg(
        F.count("mid_id").alias("uv_count"),
        integer_divide(F.sum("millis"), F.sum("timed_sessions") * 1000).alias(
            "avg_duration_sec"
        ),
        integer_divide(F.sum("pages"), F.sum("sessions")).alias("avg_page_count"),
        F.sum("sessions").alias("sv_count"),
        rounded_ratio(F.sum("bounces"), F.sum("sessions")).alias("bounce_rate"),
    )


def count_page_transitions(page_views: DataFrame) -> DataFrame:
    """Count page-to-page transitions at each step of a session, with no depth limit.

    Nodes are labelled ``step-<n>:<page>`` to keep the flow graph acyclic. The target is the
    string ``null`` where the session ends.
    """
    run_counts = (
        sequence_events(page_views, "session_id", "ts", "page_id")
        .groupBy("events_before", "page_id", "copies", "next_value")
        .agg(F.count("*").alias("sessions"))
    )
    # In a run of duplicate views, only the last transitions to the next page; the rest transition to the same page.
    next_page = F.when(
        F.col("copy_no") == F.col("copies"), F.col("next_value")
    ).otherwise(F.col("page_id"))
    step = F.col("events_before") + F.col("copy_no")
    source = _node_label(step, F.col("page_id"))
    target = F.coalesce(_node_label(step + 1, next_page), F.lit("null"))
    return (
        repeat_rows(run_counts, "copies")
        .groupBy(source.alias("source"), target.alias("target"))
        .agg(F.sum("sessions").alias("path_count"))
    )


def compute_action_funnel(
    visitor_pages: DataFrame,
    cart_users: DataFrame,
    order_users: DataFrame,
    payment_users: DataFrame,
) -> DataFrame:
    """Return a single row of funnel counts from one day's summaries.

    The home and product page stages count devices; the cart, order and payment stages count users.
    Each stage has one row per device or user, so row counts are exact without deduplication.
    """
    stage_flags = union_by_name(
        visitor_pages.select(
            (F.col("page_id") == codes.HOME_PAGE).alias("home_count"),
            (F.col("page_id") == codes.PRODUCT_PAGE).alias("good_detail_count"),
        ),
        cart_users.select(F.lit(True).alias("cart_count")),
        order_users.select(F.lit(True).alias("order_count")),
        payment_users.select(F.lit(True).alias("payment_count")),
    )
    return stage_flags.agg(
        *(F.count_if(stage).alias(stage) for stage in stage_flags.columns)
    )


def _node_label(step: Column, page: Column) -> Column:
    return F.concat(F.lit("step-"), step.cast("string"), F.lit(":"), page)
