"""Near-duplicate vector detection with spherical-cap filters, verified by exact cosine similarity.

Identical vectors are first deduplicated into one node. Each node is list-decoded to all filters
it passes, and nodes that share a filter are compared. Similar vectors share many filters, so a
pair is counted only in the largest one; most filters can then be pruned and receive no vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    exists,
    forall,
    max_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stopclock.functions.columns import finite_or_null, coalesce_to_zero
from stopclock.llm.product_codes import FILTERS_PER_VECTOR, ProductCode, l2_normalize
from stopclock.llm.tiles import (
    UnionFind,
    block_count,
    block_id,
    assign_components,
    replicate_to_tiles,
    iter_complete_tiles,
)
from stopclock.session import checkpoint, prepare_lookup_for_join

# Code size scales with the row count, so each filter gets about this many random collisions.
_RANDOM_COLLISIONS_PER_BUCKET = 0.02
# The collision rate barely depends on dimensionality, so estimate it on low-dimensional vectors.
_TRIAL_DIMENSIONS = 128
_DECODE_BATCH_SIZE = 2048
_BUCKET_KEY = ("dimensions", "filter")


@dataclass(frozen=True)
class FilterPlan:
    """The number of independent codes and directions per code for one vector dimensionality."""

    dimensions: int
    directions: int
    codes: int
    seed: int

    @classmethod
    def reaching(
        cls,
        recall: float,
        min_cosine: float,
        dimensions: int,
        num_vectors: int,
        seed: int,
    ) -> FilterPlan:
        """Create a plan that finds a pair at exactly ``min_cosine`` with probability ``recall``."""
        directions = math.ceil(
            num_vectors * FILTERS_PER_VECTOR / _RANDOM_COLLISIONS_PER_BUCKET
        )
        trial_code = ProductCode(
            min(dimensions, _TRIAL_DIMENSIONS), directions, (seed, 0)
        )
        rate = trial_code.collision_rate(min_cosine)
        if not rate:
            raise ValueError(f"a cosine of {min_cosine} is too low for cap filters")
        return cls(
            dimensions, directions, math.ceil(math.log(1 - recall, 1 - rate)), seed
        )

    def build(self) -> list[ProductCode]:
        """Build the product codes deterministically, so every task gets the same ones."""
        seeds = ((self.seed, code_index) for code_index in range(self.codes))
        return [ProductCode(self.dimensions, self.directions, seed) for seed in seeds]


def find_near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.95, recall: float = 0.999, seed: int = 0
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``) with cosine similarity of at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the minimum ``vec_id`` in the connected component) and ``kept``. Pairs below
    the threshold are never linked. A pair exactly at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different dimensionality. Duplicate rows link to each other. A row with a
    null id can be linked, but is kept only if all ids in its component are null. Other columns
    are ignored, and empty input returns no rows.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("the cosine must be in (0, 1] and the recall in (0, 1)")
    hashed = vectors.select(
        "vec_id", "embedding", _vector_digest(col("embedding")).alias("digest")
    )
    nodes = checkpoint(
        hashed.filter(_is_finite_nonzero(col("embedding")))
        .groupBy("digest", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumns(
            {"node": monotonically_increasing_id(), "dimensions": size("embedding")}
        )
    )
    plans = [
        FilterPlan.reaching(recall, min_cosine, dimensions, count, seed)
        for dimensions, count in nodes.groupBy("dimensions")
        .count()
        .filter("count > 1")
        .collect()
    ]
    payload = nodes.select("node", "dimensions", "embedding", "copies")
    node_filters = payload.mapInArrow(
        partial(_list_decode, plans=plans), "node long, filter long"
    )
    members = _select_candidate_members(checkpoint(node_filters)).join(payload, "node")
    matches = checkpoint(
        replicate_to_tiles(members, _BUCKET_KEY).mapInArrow(
            partial(_verify_candidates, min_cosine=min_cosine),
            "node long, leader long, links long",
        )
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = (
        assign_components(
            nodes.drop("embedding"), matches.select("node", "leader").toDF("src", "dst")
        )
        .join(link_counts, "node", "left")
        .select(
            "digest",
            "component_id",
            (coalesce_to_zero("links") + col("copies") - 1).alias("links"),
        )
    )
    component_id = coalesce("component_id", "vec_id")
    return hashed.join(prepare_lookup_for_join(components), "digest", "left").select(
        "vec_id",
        coalesce_to_zero("links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    return forall(vector, lambda x: finite_or_null(x).isNotNull()) & exists(
        vector, lambda x: x != 0
    )


def _vector_digest(vector: Column) -> Column:
    # Spark's hash skips nulls, so include both lengths to distinguish vectors that contain nulls.
    lengths = size(vector), size(array_compact(vector))
    return array(xxhash64(vector), xxhash64(*lengths, vector))


def _select_candidate_members(node_filters: DataFrame) -> DataFrame:
    """Select the (``node``, ``filter``) pairs that need comparing and assign blocks for tiling.

    Filters are ranked by descending size, and ``earlier`` lists a node's higher-ranked filters.
    Its top-ranked filter is its ``home``. Nodes with the same home are compared there, so in any
    other filter, nodes from the top-ranked home (``foremost``) go into ``settled_blocks``: they
    are compared with the other members (``open_blocks``), but not with each other. A group of
    near-duplicates is therefore compared roughly once, rather than once per filter.
    """
    sizes = (
        node_filters.groupBy("filter")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    filters_by_size = sort_array(collect_list(struct("size", "filter")), asc=False)
    shared_filters = node_filters.join(prepare_lookup_for_join(sizes), "filter")
    ranked = checkpoint(
        shared_filters.groupBy("node").agg(filters_by_size.alias("filters"))
    )
    members = ranked.selectExpr(
        "node", "filters[0] AS home", "posexplode(filters.filter) AS (place, filter)"
    )
    is_compared_elsewhere = col("foremost.filter") != col("filter")
    num_settled = when(is_compared_elsewhere, col("from_foremost")).otherwise(0)
    block_layouts = (
        members.groupBy("filter", "home")
        .count()
        .groupBy("filter")
        .agg(
            F.max("home").alias("foremost"),
            max_by("count", "home").alias("from_foremost"),
            F.sum("count").alias("size"),
        )
        .select(
            "filter",
            "foremost",
            block_count(col("size") - num_settled).alias("open_blocks"),
            block_count(num_settled).alias("settled_blocks"),
        )
        .filter("open_blocks > 0")
    )
    open_blocks = col("open_blocks")
    settled_blocks = col("settled_blocks")
    is_open = (settled_blocks == 0) | (col("home") != col("foremost"))
    candidates = members.join(prepare_lookup_for_join(block_layouts), "filter")
    return candidates.join(ranked, "node").select(
        "node",
        "filter",
        F.slice("filters.filter", 1, col("place")).alias("earlier"),
        when(is_open, block_id("node", open_blocks))
        .otherwise(open_blocks + block_id("node", settled_blocks))
        .alias("block"),
        when(is_open, open_blocks + settled_blocks)
        .otherwise(open_blocks)
        .alias("partners"),
    )


def _normalize_embeddings(embeddings: pa.ListArray) -> np.ndarray:
    return l2_normalize(
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _list_decode(
    batches: Iterator[pa.RecordBatch], plans: list[FilterPlan]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for plan in plans:
            rows = batch.filter(batch["dimensions"].to_numpy() == plan.dimensions)
            for start in range(0, len(rows), _DECODE_BATCH_SIZE):
                chunk = rows.slice(start, _DECODE_BATCH_SIZE)
                unit_vectors = _normalize_embeddings(chunk["embedding"])
                for code_index, code in enumerate(plan.build()):
                    row, direction = code.decode(unit_vectors)
                    filters = direction * plan.codes + code_index
                    yield pa.record_batch(
                        {"node": chunk["node"].take(row), "filter": filters}
                    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield each linked node in the tiles with its linked row count and component representative."""
    for rows, bounds in iter_complete_tiles(batches, _BUCKET_KEY):
        union_find = UnionFind(rows["node"].to_numpy())
        copies = rows["copies"].to_numpy()
        link_counts = np.zeros(len(union_find.nodes), np.int64)
        for start, end in pairwise(bounds):
            left, right = start + _find_new_edges(
                rows.slice(start, end - start), min_cosine
            )
            if len(left):
                union_find.link(left, right)
                np.add.at(link_counts, union_find.slot_of_row[left], copies[right])
                np.add.at(link_counts, union_find.slot_of_row[right], copies[left])
        result = pa.record_batch(
            {
                "node": union_find.nodes,
                "leader": union_find.leaders(),
                "links": link_counts,
            }
        )
        yield result.filter(link_counts > 0)


def _find_new_edges(tile: pa.RecordBatch, min_cosine: float) -> np.ndarray:
    """Return a (2, n) index array of the tile's similar row pairs that share no earlier filter."""
    block = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )
    unit_vectors = _normalize_embeddings(tile["embedding"])
    is_match = (unit_vectors[left] @ unit_vectors[right].T >= min_cosine) & (
        left[:, None] < right
    )
    if is_match.any():
        earlier_filters = tile["earlier"]
        filters, column = np.unique(earlier_filters.flatten(), return_inverse=True)
        membership = np.zeros((len(tile), len(filters)), np.float32)
        membership[
            np.repeat(np.arange(len(tile)), earlier_filters.value_lengths()), column
        ] = 1
        is_match &= membership[left] @ membership[right].T == 0
    left_indices, right_indices = np.nonzero(is_match)
    return np.stack([left[left_indices], right[right_indices]])
