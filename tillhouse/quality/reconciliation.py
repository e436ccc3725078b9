"""Reconcile order amounts across order headers, order lines and payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.algorithms.joins import union_by_name
from tillhouse.functions.numbers import sum_amount
from tillhouse.operators.trade_facts import filter_successful_payments
from tillhouse.registry import query
from tillhouse.sources import schemas
from tillhouse.sources.reader import Origin, open_sources


def find_amount_mismatches(
    orders_df: DataFrame, order_lines_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Return one row per mismatched order, with the first failed check as ``problem``. A missing payment is not a mismatch."""
    dfs_by_side = {
        "header": orders_df.select("id", "total_amount"),
        "line": order_lines_df.select("order_id", "split_total_amount"),
        "paid": filter_successful_payments(payments_df).select(
            "order_id", "total_amount"
        ),
    }
    amounts_df = union_by_name(
        *(
            df.toDF("order_id", "amount").withColumn("side", F.lit(side))
            for side, df in dfs_by_side.items()
        )
    )
    order_totals_df = amounts_df.groupBy("order_id").agg(
        *(
            sum_amount(F.when(F.col("side") == side, F.col("amount"))).alias(
                f"{side}_amount"
            )
            for side in dfs_by_side
        ),
        *(
            F.bool_or(F.col("side") == side).alias(f"has_{side}")
            for side in dfs_by_side
        ),
    )
    mismatch_reason = (
        F.when(~F.col("has_header"), "no_header")
        .when(~F.col("has_line"), "no_lines")
        .when(~F.equal_null("line_amount", "header_amount"), "lines_differ")
        .when(
            F.col("has_paid") & ~F.equal_null("paid_amount", "header_amount"),
            "payment_differs",
        )
    )
    classified_df = order_totals_df.select(
        "order_id",
        "header_amount",
        "line_amount",
        "paid_amount",
        mismatch_reason.alias("problem"),
    )
    return classified_df.filter(F.isnotnull("problem"))


@query
def order_amount_reconciliation(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the orders whose header, line and successful payment amounts do not match."""
    read = open_sources(spark, origin).read
    return find_amount_mismatches(
        read(schemas.ORDER_INFO), read(schemas.ORDER_DETAIL), read(schemas.PAYMENT_INFO)
    )
