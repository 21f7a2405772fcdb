"""Connected components via graph contraction, first within and then across partitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    greatest,
    least,
    lit,
    row_number,
    xxhash64,
)

from stopclock.session import checkpoint

# Approximate limit on the edges a task contracts at once, regardless of partition size.
CHUNK_EDGES = 1_000_000
# Tasks with very few edges merge almost nothing, so the final iterations use fewer tasks.
MIN_TASK_EDGES = 10_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` linked to another by an edge (``src``, ``dst``).

    The component label is an arbitrary node of that component.

    Each iteration range-partitions the edges, and every task merges its locally connected nodes
    into one leader. A node that appears in several tasks links their leaders, and those links are
    the next iteration's edges. If neighbours tend to have close ids, one iteration removes almost
    all edges. Otherwise, random leader selection still shrinks the graph by a constant factor.
    """
    edges = checkpoint(_normalize_edges(edges).distinct())
    labels = edges.toDF("node", "component").limit(0)
    leader_mappings: list[DataFrame] = []
    while edge_count := edges.count():
        num_partitions = max(edge_count // MIN_TASK_EDGES, 1)
        assignments = checkpoint(
            _contract(edges, num_partitions, seed=len(leader_mappings)).coalesce(
                num_partitions
            )
        )
        leader_mappings.append(assignments.filter("is_first").select("node", "leader"))
        edges = _normalize_edges(
            assignments.select("local_leader", "leader").toDF("src", "dst")
        )

    for leaders in reversed(leader_mappings):
        labels = leaders.join(
            labels.toDF("leader", "component"), "leader", "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return labels


def with_component(nodes: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add ``component`` for the ids in column ``node``. An isolated node is its own component."""
    labels = connected_components(edges).toDF(node, "component")
    return nodes.join(labels, node, "left").withColumn(
        "component", coalesce("component", node)
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(col("src") != col("dst")).select(
        least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    )


def _contract(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Return one row per ``node`` and task, with its ``local_leader`` and global ``leader``.

    Leader priorities are hashes, so a retried task selects the same leaders.
    """

    def hash_priority(node: str) -> Column:
        return xxhash64(lit(seed), node)

    priority_window = Window.partitionBy("node").orderBy(
        hash_priority("local_leader"), "local_leader"
    )
    return (
        edges.repartitionByRange("src", "dst")
        .coalesce(num_partitions)
        .withColumns(
            {"src_draw": hash_priority("src"), "dst_draw": hash_priority("dst")}
        )
        .mapInArrow(_find_local_leaders, edges.toDF("node", "local_leader").schema)
        .withColumn("leader", first("local_leader").over(priority_window))
        .withColumn("is_first", row_number().over(priority_window) == 1)
    )


def _find_local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= CHUNK_EDGES:
            yield _union_find(pa.concat_batches(chunk))
            chunk = []
    if chunk:
        yield _union_find(pa.concat_batches(chunk))


def _union_find(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each ``node`` to the node with the lowest hash in its component within this batch."""
    endpoints = pa.concat_arrays([edges["src"], edges["dst"]])
    priority_order = np.argsort(
        np.concatenate([edges["src_draw"], edges["dst_draw"]]), kind="stable"
    )
    encoded = endpoints.take(priority_order).dictionary_encode()
    nodes = encoded.dictionary
    node_indices = np.empty_like(priority_order)
    node_indices[priority_order] = encoded.indices
    src, dst = np.split(node_indices, 2)

    roots = merge_roots(np.arange(len(nodes)), src, dst)
    return pa.record_batch({"node": nodes, "local_leader": nodes.take(roots)})


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into a task-local union-find forest.

    ``roots`` maps each node to the smallest node index in its component.
    """
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
