"""Merchandising analytics: ABC classification, sales by attribute and remarketing audiences."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse import codes
from tillhouse.algorithms.joins import lookup_join, union_by_name
from tillhouse.analytics.products import filter_product_views
from tillhouse.days import DEFAULT_BUSINESS_DATE, DateLike, Days, parse_date
from tillhouse.functions.numbers import AMOUNT_TYPE, share, sum_amount
from tillhouse.plans import dim, dwd
from tillhouse.plans.job import Grain, Job, Run
from tillhouse.plans.runner import run_in_dependency_order
from tillhouse.registry import query
from tillhouse.sources.reader import Origin, open_sources
from tillhouse.sources.schemas import ORDER_DETAIL, SKU_INFO
from tillhouse.storage.scratch import materialize_with_metrics
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse

WINDOW_DAYS = 30

# A product qualifies for a class if higher-revenue products account for less than this percentage of total revenue.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}

REMARKETING_AUDIENCE = Table(
    "remarketing_audience",
    """user_id bigint, sku_id bigint, sku_name string, price decimal(16,2), view_count bigint, favor_count bigint,
    cart_add_count bigint, last_time timestamp_ntz, ds string""",
    key=("ds", "user_id", "sku_id"),
    required=("user_id", "sku_id"),
)

_ATTRIBUTE_VALUE_KEYS = ("kind", "attr_id", "value_id")


def classify_products_by_revenue(order_lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Return every sold or listed product with its revenue rank, cumulative revenue share and ABC class.

    Running totals are computed within narrow revenue bands and then across bands, so no task sorts all products.
    """
    sku_names = skus.select(F.col("id").alias("sku_id"), "sku_name")
    sku_revenue = (
        order_lines.groupBy("sku_id")
        .agg(F.sum("split_total_amount").alias("revenue"))
        .join(sku_names, "sku_id", "full")
    )
    sku_revenue = sku_revenue.withColumn(
        "revenue", F.greatest("revenue", F.lit(0)).cast(AMOUNT_TYPE)
    )
    products, metrics = materialize_with_metrics(sku_revenue, total=F.sum("revenue"))
    total_revenue = F.lit(metrics["total"]).cast("decimal(26,2)")

    def add_preceding_totals(
        df: DataFrame, window: WindowSpec, suffix: str
    ) -> DataFrame:
        return df.withColumns(
            {
                f"{measure}_{suffix}": F.sum(measure).over(window) - F.col(measure)
                for measure in ("skus", "sum")
            }
        )

    revenue_levels = products.groupBy("revenue").agg(
        F.count("*").alias("skus"), F.sum("revenue").alias("sum")
    )
    revenue_levels = revenue_levels.withColumn(
        "band", F.floor(100 * F.log1p("revenue"))
    )
    bands = revenue_levels.groupBy("band").agg(
        F.sum("skus").alias("skus"), F.sum("sum").cast("decimal(26,2)").alias("sum")
    )
    ranked = add_preceding_totals(
        revenue_levels, Window.partitionBy("band").orderBy(F.desc("revenue")), "within"
    ).join(
        add_preceding_totals(bands, Window.orderBy(F.desc("band")), "beyond").drop(
            "skus", "sum"
        ),
        "band",
    )
    preceding_revenue = (F.col("sum_within") + F.col("sum_beyond")).cast(
        "decimal(26,2)"
    )
    abc_class = F.when(F.col("revenue") == 0, "none")
    for class_name, threshold_pct in ABC_CLASS_THRESHOLDS.items():
        abc_class = abc_class.when(
            preceding_revenue * 100 < total_revenue * threshold_pct, class_name
        )
    return lookup_join(products, ranked, "revenue").select(
        "sku_id",
        "sku_name",
        "revenue",
        (F.col("skus_within") + F.col("skus_beyond") + 1).alias("rk"),
        share(preceding_revenue + F.col("sum"), total_revenue).alias(
            "cumulative_share"
        ),
        abc_class.otherwise("C").alias("abc_class"),
    )


def sales_by_attribute(order_lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Aggregate products, orders, buyers, units and revenue by attribute value.

    An order line counts in full toward each attribute value of its product.
    """
    name_cols = "attr_name", "value_name"
    exploded_attributes = union_by_name(
        *(
            skus.select("id", F.lit(kind), F.inline(f"{kind}s")).toDF(
                "sku_id", *_ATTRIBUTE_VALUE_KEYS, *name_cols
            )
            for kind in ("attr", "sale_attr")
        )
    )
    name_aggs = [F.min(name).alias(name) for name in name_cols]
    sku_attributes = exploded_attributes.groupBy("sku_id", *_ATTRIBUTE_VALUE_KEYS).agg(
        *name_aggs
    )

    def aggregate_by_attribute(df: DataFrame, *measures: Column) -> DataFrame:
        return (
            lookup_join(df, sku_attributes, "sku_id", "inner")
            .groupBy(*_ATTRIBUTE_VALUE_KEYS)
            .agg(*measures)
        )

    # Pre-aggregate additive measures per product, so only the ids needed for distinct counts fan out in the join.
    sku_sales = order_lines.groupBy("sku_id").agg(
        F.sum("sku_num").alias("units"), F.sum("split_total_amount").alias("amount")
    )
    sum_aggs = F.sum("units").alias("order_num"), sum_amount("amount").alias(
        "order_amount"
    )
    report = aggregate_by_attribute(
        sku_sales, *name_aggs, F.count("*").alias("sku_count"), *sum_aggs
    )
    for entity in ("order", "user"):
        distinct_counts = aggregate_by_attribute(
            order_lines, F.count_distinct(f"{entity}_id").alias(f"{entity}_count")
        )
        report = lookup_join(report, distinct_counts, _ATTRIBUTE_VALUE_KEYS)
    count_cols = "sku_count", "order_count", "user_count"
    return report.select(
        *_ATTRIBUTE_VALUE_KEYS, *name_cols, *count_cols, "order_num", "order_amount"
    )


def find_unconverted_interest(
    page_views: DataFrame,
    favorites: DataFrame,
    cart_adds: DataFrame,
    order_lines: DataFrame,
    skus: DataFrame,
) -> DataFrame:
    """Count each user's views, favourites and cart additions per product on sale since they last ordered it."""
    keys = ["user_id", "sku_id"]
    views = filter_product_views(page_views).filter(
        F.col("page_item") == F.col("sku_id").cast("string")
    )
    events_by_metric = {
        "view_count": views.withColumn(
            "create_time", F.col("view_time").cast("timestamp_ntz")
        ),
        "favor_count": favorites,
        "cart_add_count": cart_adds,
    }
    events = union_by_name(
        *(
            df.select(*keys, "create_time", F.lit(True).alias(metric))
            for metric, df in events_by_metric.items()
        )
    )
    last_orders = order_lines.groupBy(*keys).agg(
        F.max("create_time").alias("last_order")
    )
    interest_counts = (
        lookup_join(events.filter(F.isnotnull("user_id")), last_orders, keys)
        .filter(F.isnull("last_order") | (F.col("create_time") > F.col("last_order")))
        .groupBy(*keys)
        .agg(
            *(F.count(metric).alias(metric) for metric in events_by_metric),
            F.max("create_time").alias("last_time"),
        )
    )
    on_sale_skus = skus.filter(F.col("is_sale") == codes.ON_SALE).select(
        F.col("id").alias("sku_id"), "sku_name", "price"
    )
    return lookup_join(interest_counts, on_sale_skus, "sku_id", "inner")


def _ensure_tables(
    spark: SparkSession,
    origin: Origin,
    warehouse: Warehouse | None,
    day: date,
    jobs: Sequence[Job],
) -> Run:
    """Build any of the jobs' tables that are missing from the warehouse, and return the run context."""
    ctx = Run(open_sources(spark, origin), warehouse or Warehouse.scratch(spark), day)

    def is_built(job: Job) -> bool:
        stored_days = ctx.warehouse.days(job.table)
        return (
            day.isoformat() in stored_days
            if job.grain is Grain.SNAPSHOT
            else bool(stored_days)
        )

    run_in_dependency_order(
        spark, [job for job in jobs if not is_built(job)], ctx.execute
    )
    return ctx


@query
def sku_abc_classes(
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Classify all products by 30-day revenue as best sellers (A), mid-range (B), long tail (C) or no revenue."""
    sources = open_sources(spark, origin)
    day = parse_date(business_date)
    order_lines = sources.events(
        ORDER_DETAIL, "create_time", Days.trailing(day, WINDOW_DAYS)
    )
    return classify_products_by_revenue(order_lines, sources.snapshot(SKU_INFO, day))


@query
def catalog_attribute_sales(
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Aggregate the last 30 days of sales by product attribute value, from the catalog's product and order line tables."""
    ctx = _ensure_tables(
        spark, origin, warehouse, parse_date(business_date), [dim.SKU, dwd.ORDER_DETAIL]
    )
    report = sales_by_attribute(
        ctx.read(dwd.ORDER_DETAIL, ctx.last(WINDOW_DAYS)), ctx.read(dim.SKU)
    )
    return report.select(F.lit(ctx.date.isoformat()).alias("ds"), "*")


@query
def remarketing_audience(
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write and return the products each user showed interest in during the last 30 days and has not ordered since."""
    fact_jobs = dwd.FAVOR_ADD, dwd.CART_ADD, dwd.ORDER_DETAIL
    ctx = _ensure_tables(
        spark,
        origin,
        warehouse,
        parse_date(business_date),
        [dwd.PAGE_VIEW, *fact_jobs, dim.SKU],
    )
    date_range = ctx.last(WINDOW_DAYS)
    # Page views are partitioned by load date, which can be any day, so filter on the event date instead.
    views = ctx.read(dwd.PAGE_VIEW).filter(date_range.holds("date_id"))
    audience = find_unconverted_interest(
        views, *(ctx.read(job, date_range) for job in fact_jobs), ctx.read(dim.SKU)
    )
    ctx.warehouse.write_snapshot(REMARKETING_AUDIENCE, ctx.date, audience)
    return ctx.warehouse.snapshot(REMARKETING_AUDIENCE, ctx.date)
