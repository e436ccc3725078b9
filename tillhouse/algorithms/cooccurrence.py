"""Exact co-occurrence counts for item pairs that share several baskets, for baskets of any size.

Nearly all pairs in a large basket fall below the minimum support, so they must be pruned before the
shuffle. Each item therefore carries a list of its large baskets. When a pair is generated,
intersecting the two lists gives the number of large baskets it shares. The pair is emitted only from
the first of those, and only if that number meets the minimum support. Otherwise it can only qualify
through small baskets, which emit it themselves.

By prefix filtering (Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data
cleaning", 2006), the first of ``k`` shared baskets is never among an item's ``k - 1`` largest, so a
few huge baskets can skip pair generation. For a hot item with too many large baskets to list, those
baskets are counted the same way as small ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.algorithms.joins import (
    lookup_join,
    repartition_for_explode,
    union_by_name,
)
from tillhouse.storage.scratch import materialize, materialize_with_metrics

# Items per block. Pairs are generated block by block, so no task processes an entire large basket.
BLOCK_SIZE = 128

# The size above which a basket is large, and the maximum number of large baskets listed per item.
MAX_SMALL_BASKET_SIZE = 24
LISTED_BASKETS = 256


def find_frequent_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the item pairs ``a < b`` that share at least ``min_baskets`` baskets, given (basket, item) rows.

    Output columns: ``a``, ``b``, ``together``, ``baskets_a``, ``baskets_b`` and ``all_baskets``.
    """
    if min_baskets < 2:
        raise ValueError("a pair must be required to share at least two baskets")
    members = materialize(basket_items.toDF("basket", "item").distinct())
    sizes, metrics = materialize_with_metrics(
        members.groupBy("basket").agg(F.count("*").alias("size")), baskets=F.count("*")
    )
    members_with_size = lookup_join(members, sizes, "basket", "inner")
    frequent_items = _find_frequent_items(members_with_size, min_baskets)
    enriched = materialize(
        lookup_join(
            members_with_size.filter(F.col("size") > 1), frequent_items, "item", "inner"
        )
    )

    support = (F.count_if(~F.col("is_listed")) + F.max("shared")).alias("together")
    pairs = (
        sightings(enriched, min_baskets)
        .groupBy("a", "b", "baskets_a", "baskets_b")
        .agg(support)
    )
    return pairs.filter(F.col("together") >= min_baskets).select(
        "a",
        "b",
        "together",
        "baskets_a",
        "baskets_b",
        F.lit(metrics["baskets"]).alias("all_baskets"),
    )


def sightings(described: DataFrame, min_baskets: int) -> DataFrame:
    """Return the candidate pair occurrences to shuffle.

    ``shared`` is the number of listed baskets the two items have in common, and ``is_listed``
    indicates whether this occurrence comes from one of them.
    """
    is_past_prefix = F.coalesce(
        F.array_position("large", F.col("basket")) > _prefix_length(min_baskets),
        F.lit(False),
    )
    members = described.withColumn("member", F.struct("item", "baskets", "large"))
    hot_items = members.filter(F.isnull("large")).select(
        "basket", F.col("member").alias("y")
    )
    pruned = members.filter(is_past_prefix).select(
        "basket", "size", F.col("member").alias("x")
    )
    pairs = union_by_name(
        _generate_basket_pairs(members.filter(~is_past_prefix)),
        lookup_join(pruned, hot_items, "basket", "inner"),
    )
    # Wrap the intersection in a generator so it is not re-evaluated in every condition that uses it.
    common_baskets = F.explode(F.array(F.array_intersect("x.large", "y.large")))
    candidates = pairs.withColumn("common", common_baskets).withColumns(
        {
            "is_listed": (F.col("size") > MAX_SMALL_BASKET_SIZE)
            & F.isnotnull("common"),
            "shared": F.coalesce(F.array_size("common"), F.lit(0)),
        }
    )
    is_first_frequent_occurrence = (F.col("shared") >= min_baskets) & (
        F.get("common", 0) == F.col("basket")
    )
    a, b = F.least("x", "y"), F.greatest("x", "y")
    return candidates.filter(~F.col("is_listed") | is_first_frequent_occurrence).select(
        a["item"].alias("a"),
        b["item"].alias("b"),
        a["baskets"].alias("baskets_a"),
        b["baskets"].alias("baskets_b"),
        "is_listed",
        "shared",
    )


def _prefix_length(min_baskets: int) -> Column:
    return F.greatest(F.array_size("large") - (min_baskets - 1), F.lit(0))


def _find_frequent_items(members_with_size: DataFrame, min_baskets: int) -> DataFrame:
    """Return each frequent item with its basket count and its ``large`` baskets, smallest first (null if too many)."""
    is_large = F.col("size") > MAX_SMALL_BASKET_SIZE
    counts = members_with_size.groupBy("item").agg(
        F.count("*").alias("baskets"), F.count_if(is_large).alias("large_baskets")
    )
    frequent_items = counts.filter(F.col("baskets") >= min_baskets)
    is_listed = F.col("large_baskets") <= LISTED_BASKETS
    listed_members = lookup_join(
        members_with_size.filter(is_large),
        frequent_items.filter(is_listed),
        "item",
        "left_semi",
    )
    baskets_by_size = F.sort_array(F.collect_list(F.struct("size", "basket")))
    basket_lists = listed_members.groupBy("item").agg(
        baskets_by_size["basket"].alias("large")
    )
    large_baskets = F.when(is_listed, F.coalesce("large", F.array()))
    return frequent_items.join(basket_lists, "item", "left").select(
        "item", "baskets", large_baskets.alias("large")
    )


def _generate_basket_pairs(members: DataFrame) -> DataFrame:
    """Return one row of ``basket``, ``size``, ``x`` and ``y`` for each unordered pair of members in a basket."""
    num_blocks = F.ceil(F.col("size") / BLOCK_SIZE)
    replicated = members.select(
        "basket",
        "size",
        "member",
        F.pmod(F.xxhash64("item"), num_blocks).alias("own"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other"),
    ).withColumns(
        {"row": F.least("own", "other"), "column": F.greatest("own", "other")}
    )
    block_pairs = (
        repartition_for_explode(replicated, "basket", "row", "column")
        .groupBy("basket", "size", "row", "column")
        .agg(
            F.collect_list(F.when(F.col("own") == F.col("row"), F.col("member"))).alias(
                "row_members"
            ),
            F.collect_list(
                F.when(F.col("own") == F.col("column"), F.col("member"))
            ).alias("column_members"),
        )
    )
    return (
        block_pairs.withColumn("x", F.explode("row_members"))
        .withColumn("y", F.explode("column_members"))
        .filter((F.col("row") != F.col("column")) | (F.col("x.item") < F.col("y.item")))
        .select("basket", "size", "x", "y")
    )
