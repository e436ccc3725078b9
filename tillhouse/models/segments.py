"""Buyer segmentation using k-means on recency, frequency and monetary (RFM) features."""

import logging
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.days import DEFAULT_BUSINESS_DATE, DateLike, Days, parse_date
from tillhouse.functions.numbers import AMOUNT_TYPE
from tillhouse.functions.times import days_before
from tillhouse.registry import query
from tillhouse.sources.reader import Origin, open_sources
from tillhouse.sources.schemas import ORDER_INFO
from tillhouse.storage.scratch import materialize_with_metrics

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 50

RFM_COLUMNS = ("recency_days", "order_count", "spend")

# A feature whose standard deviation does not exceed this is treated as constant.
FLOAT_TOLERANCE = 1e-12


def compute_rfm_features(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Compute each buyer's days since last order, order count and spend (floored at 0) up to ``as_of_date``."""
    return (
        orders.filter(
            F.isnotnull("user_id") & Days.up_to(as_of_date).holds_time("create_time")
        )
        .groupBy("user_id")
        .agg(
            days_before(as_of_date, F.max("create_time")).alias("recency_days"),
            F.count("*").alias("order_count"),
            F.greatest(F.sum("total_amount"), F.lit(0))
            .cast(AMOUNT_TYPE)
            .alias("spend"),
        )
    )


def with_segments(buyers: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Add a ``segment`` column, numbered from 1 by ascending mean spend.

    Features are log-transformed and standardized, so that neither their units nor outliers such as
    wholesalers dominate the result. There are fewer segments if there are too few distinct buyers.
    """
    moment_exprs = {
        name: F.array(F.avg(F.log1p(name)), F.stddev_pop(F.log1p(name)))
        for name in RFM_COLUMNS
    }
    buyers, moments = materialize_with_metrics(buyers, **moment_exprs)
    scaled_features = [
        (F.log1p(name) - mean) / stddev
        for name, (mean, stddev) in moments.items()
        if (stddev or 0) > FLOAT_TOLERANCE
    ]
    if not scaled_features:
        return buyers.withColumn("segment", F.lit(1))

    features_df = buyers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=0.01,
        predictionCol="cluster",
    ).fit(features_df)
    if model.summary.numIter == MAX_ITERATIONS:
        logger.warning(
            "the segments were still moving after %d iterations", MAX_ITERATIONS
        )
    clustered = model.transform(features_df)
    mean_spends = (
        clustered.groupBy("cluster").agg(F.avg("spend").alias("spend")).collect()
    )
    clusters_by_spend = [
        row.cluster
        for row in sorted(mean_spends, key=lambda row: (row.spend, row.cluster))
    ]
    segment = F.array_position(F.lit(clusters_by_spend), F.col("cluster")).cast("int")
    return clustered.select(*buyers.columns, segment.alias("segment"))


@query
def buyer_segments(
    spark: SparkSession,
    origin: Origin,
    *,
    business_date: DateLike = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Return every buyer with their RFM features and one of five segments, ordered from low to high spend."""
    orders = open_sources(spark, origin).read(ORDER_INFO)
    return with_segments(compute_rfm_features(orders, parse_date(business_date)))
