"""Forecast next week's daily units per top-level category as a recent level times a weekly seasonal factor.

Both are medians, which makes the forecast robust to outliers such as promotions or wholesale orders.
Seasonality is pooled across categories because a single category has only four observations per weekday.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.days import DEFAULT_BUSINESS_DATE, DEFAULT_CUT_OFF, DateLike, parse_date
from tillhouse.functions.numbers import coalesce_zero, share
from tillhouse.functions.times import format_day, days_before
from tillhouse.operators.dimensions import with_categories
from tillhouse.registry import query
from tillhouse.sources import schemas
from tillhouse.sources.reader import Origin, open_sources
from tillhouse.storage.scratch import materialize

# Forecast horizon, and the lookback windows used to estimate the level and the weekly seasonality.
HORIZON_DAYS = 7
LEVEL_DAYS = 14
SEASONALITY_DAYS = 28


def aggregate_daily_units(
    order_lines: DataFrame, sku_info: DataFrame, base: DataFrame
) -> DataFrame:
    """Sum ordered ``units`` per top-level category and ``day``, dropping lines with no top-level category."""
    categories = (
        with_categories(sku_info, base)
        .select(F.col("id").alias("sku_id"), "category1_id")
        .dropna()
    )
    return (
        order_lines.join(categories, "sku_id")
        .groupBy("category1_id", F.to_date("create_time").alias("day"))
        .agg(coalesce_zero(F.sum("sku_num")).alias("units"))
    )


def forecast(daily_units: DataFrame, cut_off: date) -> DataFrame:
    """Return forecast and actual units for each day of the horizon, per category with sales by the cut-off."""
    series = materialize(_fill_missing_days(daily_units, cut_off))
    history = series.filter(F.col("age") >= 0)

    median_units = F.median("units").over(Window.partitionBy("category1_id"))
    seasonality = (
        history.withColumn("ratio", share("units", median_units))
        .groupBy("weekday")
        .agg(F.median("ratio").alias("factor"))
    )
    with_seasonality = series.join(seasonality, "weekday", "left").fillna(
        {"factor": 1.0}
    )

    recent_deseasonalized = F.when(
        F.col("age").between(0, LEVEL_DAYS - 1), share("units", "factor")
    )
    level = coalesce_zero(
        F.median(recent_deseasonalized).over(Window.partitionBy("category1_id"))
    )
    return (
        with_seasonality.withColumn("forecast_units", level * F.col("factor"))
        .filter(F.col("age") < 0)
        .select(
            "category1_id",
            format_day("day").alias("date_id"),
            "forecast_units",
            F.col("actual").alias("actual_units"),
        )
    )


def _fill_missing_days(daily_units: DataFrame, cut_off: date) -> DataFrame:
    """Zero-fill each category's series through the horizon, from its first sale or the seasonality window start if later."""
    days_ago = days_before(cut_off, "day")
    categories = daily_units.groupBy("category1_id").agg(
        F.max(days_ago).alias("oldest"),
        F.map_from_entries(F.collect_list(F.struct(days_ago, "units"))).alias("by_age"),
    )
    return (
        categories.filter(F.col("oldest") >= 0)
        .withColumn(
            "age",
            F.explode(
                F.sequence(
                    F.lit(-HORIZON_DAYS), F.least("oldest", F.lit(SEASONALITY_DAYS - 1))
                )
            ),
        )
        .select(
            "category1_id",
            "age",
            F.date_sub(F.lit(cut_off.isoformat()), "age").alias("day"),
            coalesce_zero(F.try_element_at("by_age", "age")).alias("actual"),
        )
        .withColumns(
            {"weekday": F.weekday("day"), "units": F.greatest("actual", F.lit(0))}
        )
    )


@query
def category_demand_forecast(
    spark: SparkSession,
    origin: Origin,
    *,
    cut_off: DateLike = DEFAULT_CUT_OFF,
    business_date: DateLike = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Return forecast and actual daily units per top-level category for the week after the cut-off."""
    sources = open_sources(spark, origin)
    snapshot_date = parse_date(business_date)
    daily_units = aggregate_daily_units(
        sources.read(schemas.ORDER_DETAIL),
        sources.snapshot(schemas.SKU_INFO, snapshot_date),
        sources.snapshot(schemas.BASE_INFO, snapshot_date),
    )
    return forecast(daily_units, parse_date(cut_off))
