"""SimHash near-duplicate detection using a grid join over per-segment popcounts.

A fingerprint is split into segments, and the number of set bits in each is one coordinate of a
point. Flipping a bit moves the point by one step, so the Manhattan distance between two points is
a lower bound on their fingerprints' Hamming distance.

The range join cannot probe one grid's neighbouring cells: in 32 dimensions there are hundreds of
thousands. It uses several grids instead, each of which has unit cells along some axes and ignores
the others. Points within distance ``r`` differ on at most ``r`` axes, and the grids are chosen so
that one of them ignores all those axes. Candidate pairs that share a cell are filtered by the
Manhattan bound, then verified by exact Hamming distance. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
)
from xxhash import xxh64_intdigest

from stopclock.llm.tables import text_hash, sanitize_text
from stopclock.llm.tasks import iter_values
from stopclock.llm.tiles import (
    UnionFind,
    block_count,
    block_id,
    assign_components,
    replicate_to_tiles,
    iter_complete_tiles,
)
from stopclock.session import checkpoint, prepare_lookup_for_join

BITS = 64
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**16
_CELL_KEY = ("grid", "cell")
# Approximate number of pairs a task can compare in the time it takes to shuffle one row.
_PAIRS_PER_ROW = 200


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of a text's word shingles as a signed long, or 0 if it has no words.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a
    shingle counts as one shingle. A bit is set if over half the shingles' XXH64 hashes have it.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [_simhash(value, shingle_words) for value in iter_values(texts)]
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return simhash(sanitize_text(text).cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    segment_bits: int = 2,
) -> DataFrame:
    """Cluster documents whose fingerprints differ in at most ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the minimum
    ``doc_id`` in its connected component), ``kept`` and ``text_hash``.

    Null and blank texts have fingerprint 0 and match like any other; long texts are not truncated.
    A row with a null id also matches, and is kept only if all ids in its component are null.
    Duplicate rows get the same verdict. Other columns are ignored. Empty input returns no rows.
    """
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprinted = checkpoint(docs.select("doc_id", fingerprint_col, text_hash()))
    nodes = checkpoint(
        fingerprinted.groupBy(col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("first_id"), count("*").alias("copies")
        )
    )
    edges = find_hamming_edges(nodes.select("node"), max_distance, segment_bits)
    components = assign_components(nodes, edges).select(
        col("node").alias("fingerprint"), "component_id"
    )
    component_id = coalesce("component_id", "doc_id")
    return fingerprinted.join(
        prepare_lookup_for_join(components), "fingerprint", "left"
    ).select(
        "doc_id",
        "fingerprint",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_hash",
    )


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, segment_bits: int = 2
) -> DataFrame:
    """Find edges (``src``, ``dst``) connecting all distinct ``node`` values within the distance."""
    if BITS % segment_bits or not 0 <= max_distance <= BITS // segment_bits - 2:
        raise ValueError(
            "segments must divide 64 bits, and be two more than the distance"
        )
    masks = grid_masks(nodes.count(), max_distance, segment_bits)
    cells = array(*(col("point").bitwiseAND(lit(mask).cast("long")) for mask in masks))
    points = nodes.withColumn("point", popcount_point("node", segment_bits))
    cell_points = points.select("node", "point", posexplode(cells).alias(*_CELL_KEY))
    block_counts = cell_points.groupBy(*_CELL_KEY).agg(
        block_count(count("*")).alias("partners")
    )
    members = (
        cell_points.join(
            prepare_lookup_for_join(block_counts.filter("partners > 1")),
            list(_CELL_KEY),
            "left",
        )
        .fillna({"partners": 1})
        .withColumn("block", block_id("node", col("partners")))
    )
    find_edges = partial(_find_cell_edges, max_distance=max_distance)
    return replicate_to_tiles(members, _CELL_KEY).mapInArrow(
        find_edges, "src long, dst long"
    )


def popcount_point(column: str, segment_bits: int) -> Column:
    """Replace each segment of a fingerprint with its unary-encoded popcount.

    With unary encoding, the Manhattan distance between two points is the popcount of their XOR.
    """
    segment_mask = 2**segment_bits - 1
    coordinates = (
        f"shiftleft(shiftleft(1L, bit_count({column} >>> {shift} & {segment_mask})) - 1, {shift})"
        for shift in range(0, BITS, segment_bits)
    )
    return expr(" | ".join(coordinates))


def grid_masks(n_points: int, max_distance: int, segment_bits: int) -> list[int]:
    """Return one bitmask per grid, as a signed long, selecting the axes it partitions on.

    Axes are grouped round-robin, with one grid for each way to ignore ``max_distance`` groups.
    Any number of groups finds the same pairs. More groups give more grids with sparser cells, so
    the count is chosen to minimize the estimated cost for ``n_points``. A grid uses at least two
    groups: one alone has so few cells that each holds a constant fraction of the corpus.
    """
    n_axes = BITS // segment_bits
    collision_prob = comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def estimate_cost(n_groups: int) -> float:
        points_per_cell = n_points * collision_prob ** (
            n_axes * (1 - max_distance / n_groups)
        )
        return comb(n_groups, max_distance) * (_PAIRS_PER_ROW + points_per_cell)

    n_groups = min(range(max_distance + 2, n_axes + 1), key=estimate_cost)
    axis_masks = [
        (2**segment_bits - 1) << shift for shift in range(0, BITS, segment_bits)
    ]
    group_masks = [sum(axis_masks[group::n_groups]) for group in range(n_groups)]
    masks = map(sum, combinations(group_masks, n_groups - max_distance))
    return np.fromiter(masks, np.uint64).view(np.int64).tolist()


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _find_cell_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each tile by increasing row offset and yield node-to-root edges."""
    for rows, offsets in iter_complete_tiles(batches, _CELL_KEY):
        nodes = rows["node"].to_numpy()
        points = rows["point"].to_numpy()
        tile_end = np.repeat(offsets[1:], np.diff(offsets))
        union_find = UnionFind(nodes)
        left, step = np.arange(len(rows)), 1
        while len(left := left[left + step < tile_end[left]]):
            candidates = left[
                _hamming_distance(points[left], points[left + step]) <= max_distance
            ]
            matches = candidates[
                _hamming_distance(nodes[candidates], nodes[candidates + step])
                <= max_distance
            ]
            union_find.link(matches, matches + step)
            step += 1
        roots = union_find.leaders()
        is_non_root = roots != union_find.nodes
        yield pa.record_batch(
            {"src": union_find.nodes[is_non_root], "dst": roots[is_non_root]}
        )


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
