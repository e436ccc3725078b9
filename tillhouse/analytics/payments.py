"""Success, failure and recovery metrics by payment method."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import codes
from tillhouse.days import DEFAULT_BUSINESS_DATE, DateLike, parse_date
from tillhouse.functions.numbers import AMOUNT_TYPE, coalesce_zero, share
from tillhouse.operators.dimensions import get_code_lookup
from tillhouse.registry import query
from tillhouse.sources.reader import Origin, open_sources
from tillhouse.sources.schemas import BASE_INFO, PAYMENT_INFO


def outcomes_by_method(payments: DataFrame, base: DataFrame) -> DataFrame:
    """Aggregate attempts, failures, paid amount and recovered orders per payment type.

    A failed order counts as recovered if a later payment of any type succeeded.
    """
    succeeded, failed = (
        F.col("payment_status") == code
        for code in (codes.PAYMENT_SUCCEEDED, codes.PAYMENT_FAILED)
    )
    # Pre-aggregate to one row per order and payment type, so heavily retried orders do not skew the window.
    attempts = payments.groupBy(
        "order_id", F.col("payment_type").alias("payment_type_code")
    ).agg(
        F.count("*").alias("attempts"),
        F.count_if(succeeded).alias("successes"),
        F.count_if(failed).alias("failures"),
        F.sum(F.when(succeeded, F.col("total_amount"))).alias("amount"),
        F.min(F.when(failed, F.col("callback_time"))).alias("first_failure"),
        F.max(F.when(succeeded, F.col("callback_time"))).alias("last_success"),
    )
    is_recovered = F.max("last_success").over(Window.partitionBy("order_id")) >= F.col(
        "first_failure"
    )
    stats = (
        attempts.withColumn("is_recovered", is_recovered)
        .groupBy("payment_type_code")
        .agg(
            F.sum("attempts").alias("attempt_count"),
            F.sum("successes").alias("success_count"),
            F.sum("failures").alias("failure_count"),
            share(F.sum("failures"), F.sum("successes") + F.sum("failures")).alias(
                "failure_rate"
            ),
            coalesce_zero(F.sum("amount")).cast(AMOUNT_TYPE).alias("paid_amount"),
            F.count_if(F.col("failures") > 0).alias("failed_order_count"),
            F.count_if("is_recovered").alias("recovered_order_count"),
        )
    )
    enriched = stats.join(
        get_code_lookup(base, codes.PAYMENT_TYPES, "payment_type"),
        "payment_type_code",
        "left",
    )
    return enriched.select("payment_type_code", "payment_type_name", *stats.columns[1:])


@query
def payment_method_stats(
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Report attempts, paid amount, failures and orders recovered after a failure for each payment method."""
    sources = open_sources(spark, origin)
    return outcomes_by_method(
        sources.read(PAYMENT_INFO),
        sources.snapshot(BASE_INFO, parse_date(business_date)),
    )
