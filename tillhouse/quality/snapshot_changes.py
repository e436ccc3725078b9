"""Detect changes between two daily snapshots of a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.days import DEFAULT_BUSINESS_DATE, DateLike, add_days, parse_date
from tillhouse.registry import query
from tillhouse.sources.reader import Origin, open_sources
from tillhouse.sources.schemas import SKU_INFO


def diff_snapshots(old_df: DataFrame, new_df: DataFrame, join_key: str) -> DataFrame:
    """Return one row per added, removed or changed key, with both versions as ``old`` and ``new`` structs.

    For changed rows, ``changed_columns`` lists the columns that differ, in alphabetical order.
    """
    value_columns = sorted(set(old_df.columns) - {join_key})
    joined_df = old_df.select(join_key, F.struct(*value_columns).alias("old")).join(
        new_df.select(join_key, F.struct(*value_columns).alias("new")), join_key, "full"
    )
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(~F.equal_null(f"old.{name}", f"new.{name}"), name)
            for name in value_columns
        ),
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(changed_columns != "", "changed")
    )
    return (
        joined_df.withColumn("change_type", change_type)
        .filter(F.isnotnull("change_type"))
        .withColumn(
            "changed_columns",
            F.when(F.col("change_type") == "changed", changed_columns),
        )
    )


@query
def sku_snapshot_changes(
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Return the SKUs added, removed or changed between the previous day's snapshot and the business date's."""
    sources = open_sources(spark, origin)
    day = parse_date(business_date)
    changes_df = diff_snapshots(
        sources.snapshot(SKU_INFO, add_days(day, -1)),
        sources.snapshot(SKU_INFO, day),
        "id",
    )
    return changes_df.select(
        F.col("id").alias("sku_id"),
        "change_type",
        "changed_columns",
        F.col("old.price").alias("old_price"),
        F.col("new.price").alias("new_price"),
    )
