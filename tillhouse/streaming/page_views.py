"""Streaming ingestion of page views from the log, with or without deduplication."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.algorithms.joins import IdSet, union_by_name
from tillhouse.plans import dwd
from tillhouse.registry import query
from tillhouse.session import holding
from tillhouse.sources import applog
from tillhouse.sources.reader import FileSources, Origin, open_sources
from tillhouse.sources.schemas import LOG
from tillhouse.storage.scratch import materialize, materialize_with_days
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.replay import replay
from tillhouse.streaming.sinks import IdempotentBatchSink, create_checkpointed_writer

# Spark's file sink tracks committed files in its own metadata log, so it cannot share the nightly table.
LIVE_PAGE_VIEWS = replace(
    dwd.PAGE_VIEW.table, name="live_page_view", file_format="parquet"
)

# Here ds is the event date, so duplicates land in the same partition regardless of arrival time.
DISTINCT_PAGE_VIEWS = Table(
    "live_distinct_page_view",
    f"line_digest binary, {dwd.PAGE_VIEW.table.columns}, batch_id bigint",
    sorted_by=("ts",),
)

# Columns that identify duplicate log lines, ordered to match the table's partitioning and sort order.
_DEDUP_KEYS = ("ds", "ts", "line_digest")

# Hot keys are those among a batch's top _MAX_HOT_KEYS lines that occur more than _HOT_KEY_MIN_COUNT times.
_MAX_HOT_KEYS = 1_000
_HOT_KEY_MIN_COUNT = 1_000

# Unless this is disabled, Spark spreads even a small batch over all cores, producing many small files.
_PARALLELISM_FIRST_CONF = "spark.sql.adaptive.coalescePartitions.parallelismFirst"


def load_page_views(sources: FileSources, warehouse: Warehouse) -> DataStreamWriter:
    """Append page views from the log to a table partitioned by load date, with exactly-once semantics."""
    views = LIVE_PAGE_VIEWS.conform(applog.page_views(sources.stream(LOG)))
    writer = create_checkpointed_writer(views, warehouse, LIVE_PAGE_VIEWS)
    return (
        writer.format(LIVE_PAGE_VIEWS.file_format)
        .partitionBy("ds")
        .option("path", warehouse.path(LIVE_PAGE_VIEWS))
    )


def load_distinct_page_views(
    sources: FileSources, warehouse: Warehouse
) -> DataStreamWriter:
    """Deduplicate and store timestamped page views, no matter how late the duplicates arrive.

    The output table serves as the deduplication state: each batch is compared, by the SHA-256 of the
    raw log line, with the rows that earlier batches stored for the same timestamps.
    """
    sink = IdempotentBatchSink(warehouse, DISTINCT_PAGE_VIEWS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hashed_lines = batch_df.withColumn("line_digest", F.unhex(F.sha2("log", 256)))
        timestamped_views = (
            applog.page_views(hashed_lines)
            .filter(F.isnotnull("ts"))
            .withColumn("ds", F.col("date_id"))
        )
        views, days = materialize_with_days(timestamped_views)
        existing_views = (
            IdSet(views.select("ts"))
            .among(sink.read(days), "ts")
            .filter(F.col("batch_id") < batch_id)
        )
        new_views = _unseen(_deduplicate_hot_keys(views), existing_views)
        with holding(new_views.sparkSession, _PARALLELISM_FIRST_CONF, "false"):
            sink.add(new_views, days, batch_id, regroup=False)

    return create_checkpointed_writer(
        sources.stream(LOG), warehouse, DISTINCT_PAGE_VIEWS
    ).foreachBatch(process_batch)


def _unseen(views: DataFrame, seen: DataFrame) -> DataFrame:
    """Deduplicate ``views`` and drop those already in ``seen``. The result is range-partitioned by day and time.

    Duplicates share a timestamp, so one range shuffle serves both deduplication and the output file layout.
    """
    # Range partitioning runs a separate sampling pass. Materialize to avoid scanning the table twice.
    existing_keys = materialize(
        seen.select(*_DEDUP_KEYS, F.lit(True).alias("_is_stored"))
    )
    partitioned_df = union_by_name(views, existing_keys).repartitionByRange(
        *_DEDUP_KEYS
    )
    dedup_window = Window.partitionBy(*_DEDUP_KEYS).orderBy(
        F.asc_nulls_last("_is_stored")
    )
    deduplicated_df = partitioned_df.withColumn(
        "_copy_no", F.row_number().over(dedup_window)
    ).filter(F.col("_copy_no") == 1)
    return deduplicated_df.filter(F.isnull("_is_stored")).select(*views.columns)


def _deduplicate_hot_keys(views: DataFrame) -> DataFrame:
    """Deduplicate very frequent log lines on the map side to avoid skew in the shuffle.

    The counts are approximate, but only affect how early a duplicate is dropped.
    """
    hashed_df = views.withColumn("_line_hash", F.xxhash64("line_digest"))
    top_k = hashed_df.selectExpr(
        f"approx_top_k(_line_hash, {_MAX_HOT_KEYS})"
    ).collect()[0][0]
    hot_keys = [line_hash for line_hash, count in top_k if count > _HOT_KEY_MIN_COUNT]
    if not hot_keys:
        return views
    is_hot_key = F.col("_line_hash").isin(hot_keys)
    return union_by_name(
        hashed_df.filter(~is_hot_key), hashed_df.filter(is_hot_key).distinct()
    ).drop("_line_hash")


def aggregate_views_by_day_and_page(views: DataFrame) -> DataFrame:
    """Aggregate view count and dwell time by event date and page."""
    return views.groupBy("date_id", "page_id").agg(
        F.count("*").alias("view_count"), F.try_sum("during_time").alias("during_time")
    )


@query
def stream_page_view_load(spark: SparkSession, origin: Origin) -> DataFrame:
    """Stream the log into the page-view table, with restarts, and return the table."""
    return replay(load_page_views, open_sources(spark, origin), [LOG]).published(
        LIVE_PAGE_VIEWS
    )


@query
def stream_log_dedup(spark: SparkSession, origin: Origin) -> DataFrame:
    """Stream and deduplicate the log, and return view counts and dwell time per day and page."""
    warehouse = replay(load_distinct_page_views, open_sources(spark, origin), [LOG])
    return aggregate_views_by_day_and_page(warehouse.read(DISTINCT_PAGE_VIEWS))
