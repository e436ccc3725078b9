"""Product recommendations based on clusters of users with similar purchases.

Users and products are clustered by label propagation on the bipartite purchase graph (Barber and
Clark, "Detecting network communities by propagating labels under constraints", 2009). Each user is then
recommended the most popular products in their cluster that they have not already bought.

The model is count-based and deterministic. It avoids product-product and user-catalogue cross joins,
so its cost is linear in the number of purchases while still returning the exact top N for each user.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.algorithms.joins import lookup_join
from tillhouse.algorithms.sequences import rank_by_score, repeat_rows
from tillhouse.days import DEFAULT_CUT_OFF, DateLike, Days, parse_date
from tillhouse.functions.numbers import coalesce_zero
from tillhouse.registry import query
from tillhouse.sources.reader import Origin, open_sources
from tillhouse.sources.schemas import ORDER_DETAIL, ORDER_INFO
from tillhouse.storage.scratch import materialize, materialize_with_metrics

NUM_CLUSTERS = 32
NUM_ITERATIONS = 3

# Smoothing prior: each cluster is blended with this many average buyers to stabilize small clusters' scores.
PRIOR_BUYERS = 100

_CLUSTER_IDS = range(1, NUM_CLUSTERS + 1)


def get_distinct_purchases(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``sku_id``) pairs that have been ordered."""
    order_users = orders.select(F.col("id").alias("order_id"), "user_id").dropna()
    return (
        lookup_join(order_lines, order_users, "order_id", "inner")
        .select("user_id", "sku_id")
        .distinct()
    )


def recommend(purchases: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products that each user has not bought, as ``rk``, ``sku_id`` and ``score``.

    The score is the product's buyer count within the user's cluster plus the smoothing prior.
    """
    purchases = materialize(purchases)
    products = materialize(
        purchases.groupBy("sku_id").agg(F.count("*").alias("buyers"))
    )
    users = cluster_users(purchases, products)

    cluster_counts = (
        lookup_join(purchases, users, "user_id")
        .groupBy("group", "sku_id")
        .agg(F.count("*").alias("members"))
    )
    prior = F.col("buyers") * (PRIOR_BUYERS / max(users.count(), 1))
    scores = (
        products.withColumn("group", F.explode(F.lit(list(_CLUSTER_IDS))))
        .join(cluster_counts, ["group", "sku_id"], "left")
        .select("group", "sku_id", (coalesce_zero("members") + prior).alias("score"))
    )
    rankings = rank_by_score(materialize(scores), "group", "score", "sku_id")

    # For a user who has bought k products, the best new ones are within the cluster's first k + top_n ranks.
    user_ranks = repeat_rows(users.withColumn("depth", F.col("links") + top_n), "depth")
    candidates = lookup_join(
        user_ranks.withColumnRenamed("copy_no", "place"),
        rankings,
        ["group", "place"],
        "inner",
    )
    return (
        candidates.join(purchases, ["user_id", "sku_id"], "left_anti")
        .withColumn(
            "rk", F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
        )
        .filter(F.col("rk") <= top_n)
        .select("user_id", "rk", "sku_id", "score")
    )


def cluster_users(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Return each user's cluster (``group``) and number of purchased products (``links``)."""
    # Seed one cluster per bestseller. Users start with the rarest seed they bought, as it is the most informative.
    seed_products = (
        products.orderBy(F.desc("buyers"), "sku_id").limit(NUM_CLUSTERS).collect()
    )
    seed_label = F.array_position(
        F.lit([row.sku_id for row in seed_products]).cast("array<bigint>"),
        F.col("sku_id"),
    )
    users = purchases.groupBy("user_id").agg(
        F.greatest(F.max(seed_label), F.lit(1)).cast("int").alias("group"),
        F.count("*").alias("links"),
    )
    for _ in range(NUM_ITERATIONS):
        product_labels = _propagate_labels(
            purchases, users, leader="user_id", follower="sku_id"
        )
        users = _propagate_labels(
            purchases, product_labels, leader="sku_id", follower="user_id"
        )
    return materialize(users)


def _propagate_labels(
    purchases: DataFrame, labels: DataFrame, *, leader: str, follower: str
) -> DataFrame:
    """Propagate cluster labels from the ``leader`` nodes to the ``follower`` nodes.

    Each follower joins the cluster where its edge count most exceeds the count expected by chance.
    """
    cluster_degrees = F.array(
        *(
            F.sum(F.when(F.col("group") == cluster_id, F.col("links")))
            for cluster_id in _CLUSTER_IDS
        )
    )
    labels, metrics = materialize_with_metrics(
        labels, links=cluster_degrees, total=F.sum("links")
    )
    expected_share = F.element_at(
        F.lit([(degree or 0) / (metrics["total"] or 1) for degree in metrics["links"]]),
        F.col("group"),
    )

    votes = (
        lookup_join(purchases, labels, leader)
        .groupBy(follower, "group")
        .agg(F.count("*").alias("votes"))
    )
    modularity_gain = F.col("votes") - expected_share * F.sum("votes").over(
        Window.partitionBy(follower)
    )
    return (
        votes.withColumn("preference", F.struct(modularity_gain, -F.col("group")))
        .groupBy(follower)
        .agg(
            F.max_by("group", "preference").alias("group"),
            F.sum("votes").alias("links"),
        )
    )


@query
def sku_recommendations(
    spark: SparkSession, origin: Origin, *, cut_off: DateLike = DEFAULT_CUT_OFF
) -> DataFrame:
    """Recommend ten products that each buyer has not bought, based on orders up to the cut-off."""
    sources = open_sources(spark, origin)
    order_lines = sources.events(
        ORDER_DETAIL, "create_time", Days.up_to(parse_date(cut_off))
    )
    return recommend(get_distinct_purchases(order_lines, sources.read(ORDER_INFO)))
