"""Referential integrity checks for the raw source tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.algorithms.joins import union_by_name
from tillhouse.days import DEFAULT_BUSINESS_DATE, DateLike, parse_date
from tillhouse.functions.numbers import coalesce_zero
from tillhouse.operators.trade_facts import filter_successful_payments
from tillhouse.registry import query
from tillhouse.sources import schemas
from tillhouse.sources.reader import Origin, open_sources
from tillhouse.sources.schemas import filter_by_kind


def count_id_occurrences(**id_dfs: DataFrame) -> DataFrame:
    """Return one row per distinct ``id`` with its occurrence count in each single-column DataFrame.

    Every check can be derived from these counts, so the whole audit needs only one shuffle, of ids
    that are already partially aggregated on the map side.
    """
    tagged_dfs = (
        df.toDF("id").withColumn("origin", F.lit(tag))
        for tag, df in enumerate(id_dfs.values())
    )
    count_exprs = (
        F.count_if(F.col("origin") == tag).alias(name)
        for tag, name in enumerate(id_dfs)
    )
    return union_by_name(*tagged_dfs).groupBy("id").agg(*count_exprs)


def _build_check(name: str, count_column: str, failure_condition: Column) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        coalesce_zero(F.sum(count_column)).alias("checked_rows"),
        coalesce_zero(F.sum(F.when(failure_condition, F.col(count_column)))).alias(
            "failed_rows"
        ),
    )


def _is_missing_from(target_column: str) -> Column:
    return F.isnull("id") | (F.col(target_column) == 0)


@query
def source_integrity_audit(
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Count broken references and duplicate payments that would cause dropped rows, nulls or fan-out downstream.

    Always returns one row per check. A null foreign key counts as a broken reference.
    """
    sources = open_sources(spark, origin)
    day = parse_date(business_date)
    orders_df, order_lines_df, payments_df = map(
        sources.read, (schemas.ORDER_INFO, schemas.ORDER_DETAIL, schemas.PAYMENT_INFO)
    )
    id_counts_df = count_id_occurrences(
        order=orders_df.select("id"),
        order_of_line=order_lines_df.select("order_id"),
        order_of_payment=payments_df.select("order_id"),
        order_of_success=filter_successful_payments(payments_df).select("order_id"),
        order_of_status=sources.read(schemas.ORDER_STATUS_LOG).select("order_id"),
        line=order_lines_df.select("id"),
        line_of_link=sources.read(schemas.ORDER_DETAIL_PROMO).select("order_detail_id"),
        sku=sources.snapshot(schemas.SKU_INFO, day).select("id"),
        sku_of_line=order_lines_df.select("sku_id"),
        account=sources.read(schemas.USER_INFO).select("id"),
        account_of_order=orders_df.select("user_id"),
        province=filter_by_kind(
            sources.snapshot(schemas.BASE_INFO, day), "base_province"
        ).select("id"),
        province_of_order=orders_df.select("province_id"),
    )
    checks = F.array(
        _build_check("line_without_order", "order_of_line", _is_missing_from("order")),
        _build_check("line_unknown_sku", "sku_of_line", _is_missing_from("sku")),
        _build_check("order_without_line", "order", _is_missing_from("order_of_line")),
        _build_check(
            "order_unknown_user", "account_of_order", _is_missing_from("account")
        ),
        _build_check(
            "order_unknown_province", "province_of_order", _is_missing_from("province")
        ),
        _build_check("order_paid_twice", "order", F.col("order_of_success") > 1),
        _build_check(
            "payment_without_order", "order_of_payment", _is_missing_from("order")
        ),
        _build_check(
            "status_without_order", "order_of_status", _is_missing_from("order")
        ),
        _build_check("link_without_line", "line_of_link", _is_missing_from("line")),
    )
    return id_counts_df.agg(checks.alias("checks")).select(F.inline("checks"))
