"""All-pairs shortest paths in a weighted directed graph."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from stopclock.session import checkpoint, prepare_lookup_for_join

STEPS_PER_CHECKPOINT = 6


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``cost`` from each ``src`` to every other reachable ``dst``.

    Edges must be distinct (``src``, ``dst``) pairs with a positive ``cost``. ``hops`` is the
    smallest edge count among the minimum-cost paths.

    Runs Bellman-Ford from all nodes at once: each iteration extends the paths improved by the
    previous one, until convergence. Paths are partitioned by ``src``, so iterations between
    checkpoints need no shuffle as long as the edges are small enough to broadcast.
    """
    edges = checkpoint(
        edges.filter(col("src") != col("dst")).select("src", "dst", "cost")
    )
    edge_lookup = prepare_lookup_for_join(edges.toDF("via", "next", "step_cost"))
    # Ties favour the existing path (`is_new` is false), so no path is extended twice.
    existing_path = struct("dst", "cost", "hops", lit(False).alias("is_new"))
    extended_path = struct(
        col("next").alias("dst"),
        (col("cost") + col("step_cost")).alias("cost"),
        (col("hops") + 1).alias("hops"),
        lit(True).alias("is_new"),
    )
    best_paths = edges.withColumns({"hops": lit(1), "is_new": lit(True)}).repartition(
        "src"
    )
    for step in count(1):
        best_paths = (
            best_paths.join(
                edge_lookup, (col("dst") == col("via")) & col("is_new"), "left"
            )
            .select("src", inline(array(existing_path, extended_path)))
            .filter(col("src") != col("dst"))
            .groupBy("src", "dst")
            .agg(F.min(struct("cost", "hops", "is_new")).alias("path"))
            .select("src", "dst", "path.*")
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            best_paths = checkpoint(best_paths)
            if best_paths.filter("is_new").isEmpty():
                return best_paths.drop("is_new")
            best_paths = best_paths.repartition("src")
