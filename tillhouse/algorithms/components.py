"""Connected components by iterative graph contraction.

In each iteration, every node selects a leader from itself and its neighbours, and the graph is contracted
to the smaller graph of those leaders. With randomised leader selection, the number of iterations is
logarithmic in the graph's size regardless of its diameter (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020). Adjacency lists are never collected into a
single task, so high-degree nodes do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.algorithms.joins import lookup_join
from tillhouse.storage.scratch import materialize, materialize_as_files


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node in an undirected edge list with two ID columns.

    Each component is identified by the ID of one of its nodes. Self-loops are ignored.
    """
    edges, edge_count = _deduplicate_edges(edges.toDF("a", "b"))
    leaders_by_level: list[DataFrame] = []
    order_by_id = True
    while edge_count:
        sort_key = (
            F.col("other")
            if order_by_id
            else F.xxhash64("other", F.lit(len(leaders_by_level)))
        )
        leaders_by_level.append(materialize(_select_leaders(edges, sort_key)))
        edges, remaining_count = _deduplicate_edges(
            _contract_edges(edges, leaders_by_level[-1])
        )
        # Minimum-ID selection contracts star graphs quickly. Switch to hash order once it stops halving the edge count.
        order_by_id = order_by_id and remaining_count <= edge_count / 2
        edge_count = remaining_count

    components = (leaders_by_level.pop() if leaders_by_level else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leaders_by_level):
        joined_df = lookup_join(
            leaders, components.toDF("leader", "component"), "leader"
        )
        components = joined_df.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct undirected edges, excluding self-loops, and their count."""
    normalized_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b"), F.greatest("a", "b")
    )
    distinct_edges = materialize_as_files(normalized_edges.toDF("a", "b").distinct())
    return distinct_edges, distinct_edges.count()


def _select_leaders(edges: DataFrame, sort_key: Column) -> DataFrame:
    candidates = edges.withColumn("node", F.explode(F.array("a", "b"))).withColumn(
        "other", F.explode(F.array("a", "b"))
    )
    return candidates.groupBy("node").agg(F.min_by("other", sort_key).alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = (
            lookup_join(edges, leaders.toDF(endpoint, "leader"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("leader", endpoint)
        )
    return edges
