"""Weighted PageRank implemented with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, when

from stopclock.session import checkpoint, prepare_lookup_for_join

STEPS_PER_CHECKPOINT = 8


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the ``score`` of each ``node`` from distinct edges (``src``, ``dst``, ``weight``).

    A node distributes its score in proportion to its outgoing edge weights; a dangling node
    distributes it uniformly. Scores sum to 1, with an L1 error of at most ``tolerance``.

    Uniformly distributed score only rescales the solution, so it is restored by normalising rather
    than propagated. Each iteration scales the error by ``damping``, so the latest change in scores
    gives an error bound.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("leaving"))
    damped_weight = (col("weight") / col("leaving") * damping).alias("share")
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    # Self-loops with a null `share` keep every node and its previous score in each iteration.
    self_loops = nodes.select("node", "node", lit(None))
    weighted_edges = edges.join(prepare_lookup_for_join(out_weights), "src").select(
        "src", "dst", damped_weight
    )
    transitions = prepare_lookup_for_join(weighted_edges.union(self_loops))

    incoming_score = coalesce(F.sum(col("score") * col("share")), lit(0.0))
    previous_score = F.max(when(col("share").isNull(), col("earlier")))
    contraction_factor = damping**STEPS_PER_CHECKPOINT
    scores = nodes.withColumn("score", lit(1 / (1 - damping)))
    while True:
        scores = scores.withColumn("earlier", col("score"))
        for _ in range(STEPS_PER_CHECKPOINT):
            scores = (
                scores.join(transitions, col("node") == col("src"))
                .groupBy(col("dst").alias("node"))
                .agg(
                    (1 + incoming_score).alias("score"), previous_score.alias("earlier")
                )
            )
        scores = checkpoint(scores)
        total, delta = scores.agg(
            F.sum("score"), expr("sum(abs(score - earlier))")
        ).first()
        if (
            total is None
            or 2 * delta * contraction_factor / (1 - contraction_factor)
            <= tolerance * total
        ):
            return scores.select("node", (col("score") / total).alias("score"))
