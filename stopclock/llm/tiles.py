"""Shared helpers for near-duplicate joins: bucket tiling and connected components.

Every pair of rows in a bucket must be compared. A large bucket is split into blocks, and each pair
of blocks forms a tile that any task can process, so no task holds more than two of its blocks.
Each task emits a spanning forest of the edges it finds rather than the full edge list.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from stopclock.algorithms.components import connected_components, merge_roots
from stopclock.session import checkpoint, prepare_lookup_for_join

MIN_BLOCK_ROWS = 64
MAX_BLOCK_ROWS = 1024


def block_count(bucket_size: Column) -> Column:
    """Return the number of blocks to split a bucket into.

    Block size grows with the square root of the bucket size, so medium buckets are spread over
    several tasks while rows in very large ones are replicated only as much as memory requires.
    """
    block_size = least(
        greatest(2 * sqrt(bucket_size), lit(MIN_BLOCK_ROWS)), lit(MAX_BLOCK_ROWS)
    )
    return ceil(bucket_size / block_size).cast("int")


def block_id(node: str, num_blocks: Column) -> Column:
    """Assign a row to a block by hash, so the result is deterministic across task retries."""
    return pmod(xxhash64(node), num_blocks).cast("int")


def replicate_to_tiles(members: DataFrame, bucket: Sequence[str]) -> DataFrame:
    """Replicate each row to the tiles that pair its ``block`` with the first ``partners`` blocks.

    A tile is keyed by its bucket, ``low`` and ``high``. Its rows are contiguous in one partition.
    """
    tile_key = [*bucket, "low", "high"]
    return (
        members.withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partner", "partners")
        .repartition(*tile_key)
        .sortWithinPartitions(*tile_key, "block")
    )


def iter_complete_tiles(
    batches: Iterable[pa.RecordBatch], bucket: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch a partition so no tile is split, yielding each batch and its tile boundaries."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        keys = np.array([rows[name] for name in (*bucket, "low", "high")])
        bounds = np.flatnonzero(
            np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
        )
        pending = [rows.slice(bounds[-1])]
        if bounds[-1]:
            yield rows.slice(0, bounds[-1]), bounds
    for rows in pending:
        yield rows, np.array([0, len(rows)])


class UnionFind:
    """Task-local union-find over the distinct ``nodes`` of a set of rows."""

    def __init__(self, node_ids: np.ndarray):
        self.nodes, self.slot_of_row = np.unique(node_ids, return_inverse=True)
        self._root = np.arange(len(self.nodes))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        """Merge the components of each pair of rows."""
        node_index = self.slot_of_row
        self._root = merge_roots(
            self._root, node_index[left_rows], node_index[right_rows]
        )

    def leaders(self) -> np.ndarray:
        """Return the smallest node in each node's component."""
        return self.nodes[self._root]


def assign_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` reachable via ``links`` (``src``, ``dst``).

    Each ``node`` represents ``copies`` identical rows. Single-row components are dropped.
    """
    members = checkpoint(
        nodes.join(connected_components(links), "node", "left")
        .filter("component IS NOT NULL OR copies > 1")
        .withColumn("component", coalesce("component", "node"))
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return members.join(prepare_lookup_for_join(component_ids), "component").drop(
        "component"
    )
