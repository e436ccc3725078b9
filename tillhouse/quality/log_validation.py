"""Validate raw log lines and route each to the accepted or quarantine table, so that none are dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.algorithms.joins import union_by_name
from tillhouse.days import DateLike, Days
from tillhouse.functions.numbers import whole_number
from tillhouse.registry import query
from tillhouse.sources.applog import parse_lines
from tillhouse.sources.reader import Origin, open_sources
from tillhouse.storage.scratch import staging
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse

ACCEPTED = Table("log_accepted", "log string, ds string")
QUARANTINE = Table("log_quarantine", "log string, status string, ds string")

STATUS_OK = "ok"


def with_status(log_df: DataFrame) -> DataFrame:
    """Add a ``status`` column with the first validation rule the line fails, or ``ok`` if it is valid."""
    status = (
        F.when(F.isnull("line"), "malformed")
        .when(F.isnull("line.page"), "no_page")
        .when(whole_number(F.col("line.ts")).isNull(), "bad_ts")
        .when(F.isnull("line.common.mid") | F.isnull("line.common.sid"), "no_session")
        .otherwise(STATUS_OK)
    )
    return parse_lines(log_df).select(*log_df.columns, status.alias("status"))


def validate(log_df: DataFrame, warehouse: Warehouse) -> None:
    """Write each line unchanged to the accepted or quarantine table, overwriting its date partition in both."""
    # Parse once and stage the lines in shared storage, partitioned by status, so each write reads only its own rows.
    with staging(warehouse.spark) as stage:
        staged_df = stage(with_status(log_df), "status")
        accepted_result = warehouse.write(
            ACCEPTED, staged_df.filter(F.col("status") == STATUS_OK), regroup=False
        )
        quarantine_result = warehouse.write(
            QUARANTINE,
            staged_df.filter(F.col("status") != STATUS_OK),
            covering=accepted_result.days,
        )
    warehouse.clear(ACCEPTED, quarantine_result.days - accepted_result.days)


@query
def log_validation_quarantine(
    spark: SparkSession,
    origin: Origin,
    *,
    day: DateLike | None = None,
    warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate the log for all load dates or a single ``day``, and count the stored lines by date and status."""
    days = Days.one_or_all(day)
    warehouse = warehouse or Warehouse.scratch(spark)
    validate(open_sources(spark, origin).log(days), warehouse)
    stored_df = union_by_name(
        warehouse.read(ACCEPTED, days).withColumn("status", F.lit(STATUS_OK)),
        warehouse.read(QUARANTINE, days),
    )
    return stored_df.groupBy("ds", "status").agg(F.count("*").alias("line_count"))
