"""Pack documents into training sequences with best-fit decreasing bin packing.

Only documents longer than the context window are split, into full windows plus a remainder
(Ding et al., "Fewer Truncations Improve Language Modeling", 2024). The pieces are hash-partitioned
into shards of a few thousand documents. Within a shard they are assigned, longest first, to the
open sequence with the tightest fit. Sharding itself wastes less than one window per shard.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stopclock.llm.tables import sanitize_text
from stopclock.llm.tasks import PerWorker, iter_text_slices
from stopclock.llm.vocabulary import Vocabulary, broadcast_vocabulary

WINDOW = 4096
DOCUMENTS_PER_SHARD = 4096

_ID_TYPE = np.dtype("<u4")
_SLICE_BYTES = 12 * 2**20
_PIECE_COLUMNS = ("start", "length", "doc_tokens", "ids")


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split it into pieces of at most ``window`` tokens.

    Each piece has ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``
    and ``ids``, packed as little-endian unsigned 32-bit integers.

    A null or empty text yields only the end id, and long texts are not truncated. Duplicate rows
    and rows with a null id are included. Other columns are ignored. Empty input returns no rows.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    return docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).mapInArrow(
        partial(_split_batches, vocabulary=vocabulary, end_id=end_id, window=window),
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def shard_count(docs: DataFrame, documents_per_shard: int = DOCUMENTS_PER_SHARD) -> int:
    """Return the number of shards to use for packing ``docs``."""
    return max(1, math.ceil(docs.count() / documents_per_shard))


def pack_pieces(pieces: DataFrame, shards: int, window: int = WINDOW) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, with no gaps between pieces.

    All columns go through a single shuffle, so drop ``ids`` first if only the plan is needed.
    Pieces of equal length are placed in ``doc_id`` order. Sequence ids need not be consecutive.
    """
    pieces = pieces.drop("sequence_id", "offset")
    output_schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    shard = pmod(xxhash64("doc_id", "start", "length"), lit(shards))
    return (
        pieces.select(shard.alias("shard"), struct("*").alias("piece"))
        .repartition("shard")
        .sortWithinPartitions(
            "shard", desc("piece.length"), "piece.doc_id", "piece.start"
        )
        .mapInArrow(partial(_pack_batches, shards=shards, window=window), output_schema)
    )


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``tokens`` and ``padding`` counts and packed ``ids``.

    A sequence is padded to the window size unless its length is a power of two.
    """
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    n_tokens = F.sum("length")
    padding = when(bit_count(n_tokens) == 1, 0).otherwise(window - n_tokens)
    content = aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids))
    n_bytes = ((n_tokens + padding) * _ID_TYPE.itemsize).cast("int")
    return packed_pieces.groupBy("sequence_id").agg(
        n_tokens.alias("tokens"),
        padding.alias("padding"),
        rpad(content, n_bytes, lit(np.array(pad_id, _ID_TYPE).tobytes())).alias("ids"),
    )


class OpenSequences:
    """A shard's open sequences, indexed by remaining capacity in a max segment tree.

    Leaf ``r`` holds ``r`` if some sequence has exactly that capacity left, and each internal node
    holds the maximum of its children. An empty sequence is always available.
    """

    def __init__(self, window: int):
        self._window = window
        self._leaves = 2 ** window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0
        self._open()

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fit sequence and return the sequence index and offset."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"a piece of {length} ids does not fit a window of {self._window}"
            )
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        capacity = node - self._leaves
        sequence_index = self._with_room[capacity].pop()
        self._refresh(capacity)
        if capacity > length:
            self._offer(sequence_index, capacity - length)
        if capacity == self._window:
            self._open()
        return sequence_index, self._window - capacity

    def _open(self) -> None:
        self._offer(self._opened, self._window)
        self._opened += 1

    def _offer(self, sequence_index: int, capacity: int) -> None:
        self._with_room[capacity].append(sequence_index)
        self._refresh(capacity)

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._tree[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def _split_batches(
    batches: Iterator[pa.RecordBatch],
    vocabulary: PerWorker[Vocabulary],
    end_id: int,
    window: int,
) -> Iterator[pa.RecordBatch]:
    for docs in iter_text_slices(batches, size=_SLICE_BYTES):
        row_indices, pieces = [], []
        for row_index, encoded in enumerate(vocabulary.get().encode(docs["text"])):
            ids = np.append(encoded.values, end_id).astype(_ID_TYPE)
            for start in range(0, len(ids), window):
                piece = ids[start : start + window]
                row_indices.append(row_index)
                pieces.append((start, len(piece), len(ids), piece.tobytes()))
        columns = dict(zip(_PIECE_COLUMNS, map(pa.array, zip(*pieces))))
        yield pa.record_batch({"doc_id": docs["doc_id"].take(row_indices), **columns})


def _pack_batches(
    batches: Iterator[pa.RecordBatch], shards: int, window: int
) -> Iterator[pa.RecordBatch]:
    current_shard, sequences = None, None
    for batch in filter(len, batches):
        pieces = pa.RecordBatch.from_struct_array(batch["piece"])
        assignments = []
        for shard, length in zip(
            batch["shard"].to_pylist(), pieces["length"].to_pylist()
        ):
            if shard != current_shard:
                current_shard = shard
                sequences = OpenSequences(window)
            sequence_index, offset = sequences.place(length)
            assignments.append((sequence_index * shards + shard, offset))
        sequence_ids, offsets = map(pa.array, zip(*assignments))
        yield pieces.append_column("sequence_id", sequence_ids).append_column(
            "offset", offsets
        )
