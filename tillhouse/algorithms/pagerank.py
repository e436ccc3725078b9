"""Weighted PageRank by power iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.algorithms.joins import lookup_join, union_by_name
from tillhouse.functions.numbers import coalesce_zero
from tillhouse.storage.scratch import materialize, materialize_with_metrics

# Iterations that run as one Spark query between checkpoints. Convergence is checked at each checkpoint.
STEPS_PER_CHECKPOINT = 4

# Up to this many nodes (16 bytes each), scores are broadcast so the edges are never shuffled for the join.
MAX_BROADCAST_NODES = 2_000_000


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_steps: int = 400,
) -> DataFrame:
    """Return ``node`` and PageRank ``score`` for edges with ``source``, ``target`` and a positive ``weight``.

    Each node distributes its score in proportion to its edge weights. A dangling node (one with no
    outgoing edges) distributes it evenly over all nodes. Iteration stops when the total score change
    between checkpoints is below ``tolerance``. The scores sum to 1.
    """
    edges = materialize(edges)
    endpoints = union_by_name(
        edges.select(F.col("source").alias("node"), "weight"),
        edges.select(F.col("target").alias("node")),
    )
    nodes = endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    state, metrics = _checkpoint(
        nodes.withColumns({"score": F.lit(1.0), "previous": F.lit(0.0)})
    )

    for _ in range(0, max_steps, STEPS_PER_CHECKPOINT):
        if not metrics["nodes"] or metrics["change"] < tolerance * metrics["score"]:
            return state.select(
                "node", (F.col("score") / F.lit(metrics["score"])).alias("score")
            )
        # Hold the base score (teleport plus dangling mass) constant until the next checkpoint. This avoids
        # a global sum per iteration and converges to the same fixed point. Scaling the scores by it makes
        # every iteration generate identical code, which Spark then compiles only once.
        base_score = (
            (1 - damping) * metrics["score"] + damping * metrics["stranded"]
        ) / metrics["nodes"]
        scores = start = state.withColumn("score", F.col("score") / base_score)
        for _ in range(STEPS_PER_CHECKPOINT):
            scores = _run_iteration(edges, scores, start, damping, metrics["nodes"])
        state, metrics = _checkpoint(scores)
    raise RuntimeError(f"PageRank has not converged after {max_steps} steps")


def _run_iteration(
    edges: DataFrame,
    scores: DataFrame,
    start: DataFrame,
    damping: float,
    node_count: int,
) -> DataFrame:
    """Run one iteration and return the new scores, with the ``start`` scores of this checkpoint interval as ``previous``."""
    shares = scores.select(
        F.col("node").alias("source"),
        (F.col("score") / F.col("outgoing")).alias("share"),
    )
    if node_count <= MAX_BROADCAST_NODES:
        edge_shares = edges.join(F.broadcast(shares), "source")
    else:
        edge_shares = lookup_join(edges, shares, "source", "inner")
    contributions = edge_shares.select(
        F.col("target").alias("node"),
        (F.col("share") * F.col("weight")).alias("inflow"),
    )
    return (
        union_by_name(contributions, start.select("node", "outgoing", "score"))
        .groupBy("node")
        .agg(
            F.max("outgoing").alias("outgoing"),
            (1 + damping * coalesce_zero(F.sum("inflow"))).alias("score"),
            F.max("score").alias("previous"),
        )
    )


def _checkpoint(scores: DataFrame) -> tuple[DataFrame, dict]:
    return materialize_with_metrics(
        scores,
        nodes=F.count("*"),
        score=F.sum("score"),
        stranded=coalesce_zero(F.sum(F.when(F.isnull("outgoing"), F.col("score")))),
        change=F.sum(F.abs(F.col("score") - F.col("previous"))),
    )
