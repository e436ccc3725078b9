"""Hourly traffic and session summaries from the log stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.algorithms.joins import IdSet, lookup_join, union_by_name
from tillhouse.days import isin_null_safe
from tillhouse.functions.numbers import (
    WIDE_COUNT_TYPE,
    floor_to_multiple,
    integer_divide,
)
from tillhouse.functions.ordering import first_row, last_row
from tillhouse.functions.times import HOUR_MILLIS, format_day, millis_to_shop_time
from tillhouse.registry import query
from tillhouse.sources import applog
from tillhouse.sources.reader import FileSources, Origin, open_sources
from tillhouse.sources.schemas import LOG
from tillhouse.storage.scratch import materialize_with_days
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.replay import replay
from tillhouse.streaming.sinks import IdempotentBatchSink, create_checkpointed_writer

# Views with an out-of-range ts are still counted, under this sentinel hour, whose window start is null.
_NULL_HOUR_SENTINEL = 10**12

DEVICE_HOURS = Table(
    "live_device_hour",
    f"""epoch_hour bigint, channel string, mid_id string, view_count bigint, during_time {WIDE_COUNT_TYPE},
    batch_id bigint, ds string""",
    sorted_by=("epoch_hour",),
)

CHANNEL_HOURS = Table(
    "live_channel_hour",
    """window_start timestamp_ntz, channel string, view_count bigint, visitor_count bigint, during_time bigint,
    ds string""",
    key=("window_start", "channel"),
    internal=("ds",),
)

# Partial session aggregates per micro-batch. The structs sort views in session order, with null pages last.
_VIEW_STRUCT_TEMPLATE = (
    "struct<_no_time: boolean, time: timestamp_ntz, _no_value: boolean, value: {}>"
)
PARTIAL_SESSIONS = Table(
    "live_session_part",
    f"""session_id string, first_view {_VIEW_STRUCT_TEMPLATE.format("string")}, last_view {_VIEW_STRUCT_TEMPLATE.format("string")},
    sign_in {_VIEW_STRUCT_TEMPLATE.format("bigint")}, page_count bigint, batch_id bigint, ds string""",
    sorted_by=("session_id",),
)

SESSIONS = "live_session"
_MERGED_SESSIONS_SQL = """
    SELECT session_id, min(sign_in).value AS user_id, min(first_view).time AS start_time,
           max(last_view).time AS end_time, sum(page_count) AS page_count, min(first_view).value AS entry_page,
           max(last_view).value AS exit_page
    FROM {parts} GROUP BY session_id"""


def track_channel_hours(sources: FileSources, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain view counts, exact distinct visitor counts and dwell time per hour and channel.

    Distinct counts are not additive, so each micro-batch recomputes the hours it affects, and only those.
    """
    sink = IdempotentBatchSink(warehouse, DEVICE_HOURS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_device_hours, days = materialize_with_days(
            _aggregate_device_hours(batch_df)
        )
        if sink.add(new_device_hours, days, batch_id):
            # The interrupted run may already have deleted these days' aggregates, so recompute all their hours.
            warehouse.write(CHANNEL_HOURS, _aggregate_channel_hours(sink.read(days)))
            return
        affected_device_hours = IdSet(
            new_device_hours.select("epoch_hour").distinct()
        ).among(sink.read(days), "epoch_hour")
        existing_df = warehouse.read(CHANNEL_HOURS).filter(isin_null_safe("ds", days))
        unchanged_df = lookup_join(
            existing_df,
            new_device_hours.select(_window_start()).distinct(),
            "window_start",
            "left_anti",
        )
        warehouse.write(
            CHANNEL_HOURS,
            union_by_name(
                unchanged_df, _aggregate_channel_hours(affected_device_hours)
            ),
        )

    return create_checkpointed_writer(
        _read_timestamped_views(sources), warehouse, CHANNEL_HOURS
    ).foreachBatch(process_batch)


def track_sessions(sources: FileSources, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain each session's start and end time, page count, entry and exit pages and first signed-in user.

    Each micro-batch appends partial aggregates without reading stored state. The ``live_session``
    view merges them, so a late page view can update a session of any age.
    """
    sink = IdempotentBatchSink(warehouse, PARTIAL_SESSIONS)
    warehouse.define_view(SESSIONS, _MERGED_SESSIONS_SQL.format(parts=sink.name))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.add(
            *materialize_with_days(_aggregate_partial_sessions(batch_df)), batch_id
        )

    views = _read_timestamped_views(sources).filter(F.isnotnull("session_id"))
    return create_checkpointed_writer(views, warehouse, PARTIAL_SESSIONS).foreachBatch(
        process_batch
    )


def _aggregate_partial_sessions(views: DataFrame) -> DataFrame:
    return (
        views.withColumn("time", millis_to_shop_time("ts"))
        .groupBy("session_id")
        .agg(
            first_row("time", "page_id").alias("first_view"),
            last_row("time", "page_id").alias("last_view"),
            first_row("time", "user_id", where=F.isnotnull("user_id")).alias("sign_in"),
            F.count("*").alias("page_count"),
        )
        .withColumn("ds", format_day("first_view.time"))
    )


def _read_timestamped_views(sources: FileSources) -> DataFrame:
    views = applog.page_views(sources.stream(LOG)).filter(F.isnotnull("ts"))
    return views.select(
        "ts", "session_id", "user_id", "mid_id", "channel", "page_id", "during_time"
    )


def _aggregate_device_hours(views: DataFrame) -> DataFrame:
    # The shop's UTC offset is a whole number of hours, so local hour boundaries align with epoch hours.
    epoch_hour = F.when(
        millis_to_shop_time("ts").isNotNull(),
        integer_divide(floor_to_multiple(F.col("ts"), HOUR_MILLIS), F.lit(HOUR_MILLIS)),
    )
    return (
        views.groupBy(
            F.coalesce(epoch_hour, F.lit(_NULL_HOUR_SENTINEL)).alias("epoch_hour"),
            "channel",
            "mid_id",
        )
        .agg(
            F.count("*").alias("view_count"),
            F.sum(F.col("during_time").cast(WIDE_COUNT_TYPE)).alias("during_time"),
        )
        .withColumn("ds", format_day(_window_start()))
    )


def _aggregate_channel_hours(device_hours: DataFrame) -> DataFrame:
    return device_hours.groupBy("ds", _window_start(), "channel").agg(
        F.sum("view_count").alias("view_count"),
        F.count_distinct("mid_id").alias("visitor_count"),
        F.sum("during_time").try_cast("bigint").alias("during_time"),
    )


def _window_start() -> Column:
    return millis_to_shop_time(F.col("epoch_hour") * HOUR_MILLIS).alias("window_start")


@query
def stream_channel_hourly_traffic(spark: SparkSession, origin: Origin) -> DataFrame:
    """Stream the log and return hourly views, visitors and dwell time per channel."""
    return replay(track_channel_hours, open_sources(spark, origin), [LOG]).published(
        CHANNEL_HOURS
    )


@query
def stream_session_summary(spark: SparkSession, origin: Origin) -> DataFrame:
    """Stream the log and return one summary row per session."""
    return replay(track_sessions, open_sources(spark, origin), [LOG]).read_view(
        SESSIONS
    )
