"""BPE encoding and decoding, with text shared between documents encoded only once.

Texts are split by content-defined chunking: a rolling hash picks boundaries from nearby bytes
only, so a shared passage yields the same chunks at any offset. Each duplicate chunk is encoded
once, and its token ids are joined to the documents that contain it. A boundary may fall inside a
word, so the text around it is re-encoded. The result is identical to encoding each text in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    inline,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest

from stopclock.llm.joins import sparse_left_join, split_by_keys
from stopclock.llm.ragged import (
    lengths_to_offsets,
    build_list_array,
    build_string_array,
    flatten_to_bytes,
    interleave,
)
from stopclock.llm.tables import row_key, sanitize_text
from stopclock.llm.tasks import PerWorker, iter_values, find_true_runs, iter_text_slices
from stopclock.llm.vocabulary import Vocabulary, is_lossless, broadcast_vocabulary
from stopclock.session import checkpoint

CHUNK_BYTES = 1024

_CHUNKS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "digest": pa.binary()})
)
_HASH_WINDOW = 32
_GEAR_TABLE = np.random.default_rng(0).integers(2**32, size=256, dtype=np.uint32)
_SLICE_BYTES = 3 * 2**20


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = CHUNK_BYTES,
    decoded: bool = False,
) -> DataFrame:
    """Encode each row's text with a lossless byte-level BPE, returning ``doc_id`` and ``ids``.

    ``reused_bytes`` counts the bytes that came from shared chunks. If ``decoded`` is set, a column
    of that name holds the decoded ids, which avoids a separate decoding pass.

    Null text is treated as empty and has no token ids; long texts are not truncated. Duplicate
    rows and rows with a null id each produce an output row. Other columns are ignored, and empty
    input returns no rows.
    """
    vocabulary = _load_lossless_vocabulary(docs.sparkSession, tokenizer_path)
    texts = docs.select(
        row_key(), col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    occurrences = checkpoint(find_shared_chunks(texts, chunk_bytes))
    encoded_chunks = _get_first_occurrences(texts, occurrences).mapInArrow(
        partial(_encode_chunks, vocabulary=vocabulary), "digest binary, ids binary"
    )
    reused_spans = _group_spans_by_document(
        occurrences.join(encoded_chunks, "digest"), "ids"
    )
    return sparse_left_join(
        texts, reused_spans, occurrences.select("row_key")
    ).mapInArrow(
        partial(_assemble_documents, vocabulary=vocabulary, decoded=decoded),
        "doc_id long, ids array<int>, reused_bytes long"
        + (", decoded string" if decoded else ""),
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into ``text``, including special tokens. Other columns pass through.

    A null array is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    vocabulary = _load_lossless_vocabulary(encoded.sparkSession, tokenizer_path)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.get().decode(ids)

    return encoded.withColumn("text", decode("ids"))


def find_shared_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return one row per occurrence of each duplicate chunk.

    The columns are ``row_key``, ``start``, ``end``, ``digest`` and ``is_first``.
    """

    @arrow_udf(from_arrow_type(_CHUNKS_TYPE))
    def chunk_texts(values: pa.Array) -> pa.Array:
        return pa.array(
            (_hash_chunks(text, chunk_bytes) for text in iter_values(values)),
            _CHUNKS_TYPE,
        )

    chunked = texts.select(
        "row_key", chunk_texts(col("text").cast("binary")).alias("chunks")
    )
    chunks = checkpoint(chunked).select("row_key", inline("chunks"))
    position = struct("row_key", "start")
    stats = chunks.groupBy("digest").agg(
        F.min(position).alias("first"), count("*").alias("uses")
    )
    duplicates = checkpoint(stats.filter("uses > 1"))
    candidates, _ = split_by_keys(chunks, duplicates.select("digest"))
    # Deduplicate before the join so that Spark can still split the partition of a skewed digest.
    occurrences = candidates.distinct().join(duplicates, "digest")
    return occurrences.select(
        *chunks.columns, (position == col("first")).alias("is_first")
    )


def find_chunk_boundaries(text: bytes, chunk_bytes: int) -> list[int]:
    """Return character-aligned offsets, about ``chunk_bytes`` apart, where the gear hash is low."""
    data = np.frombuffer(text, np.uint8)
    hashes, window = _GEAR_TABLE[data], 1
    while window < _HASH_WINDOW:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    min_bytes = chunk_bytes // 4
    bounds = [0]
    for offset in (
        np.flatnonzero(hashes[:-1] < 2**32 / (chunk_bytes - min_bytes)) + 1
    ).tolist():
        if offset - bounds[-1] >= min_bytes and text[offset] >> 6 != 0b10:
            bounds.append(offset)
    return [*bounds, len(text)] if text else bounds


def _load_lossless_vocabulary(spark: SparkSession, path: str) -> PerWorker[Vocabulary]:
    if not is_lossless(path):
        raise ValueError(f"{path} is not a lossless byte-level BPE")
    return broadcast_vocabulary(spark, path)


def _hash_chunks(text: bytes, chunk_bytes: int) -> list[tuple[int, int, bytes]]:
    spans = pairwise(find_chunk_boundaries(text, chunk_bytes))
    return [(start, end, xxh3_128_digest(text[start:end])) for start, end in spans]


def _get_first_occurrences(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each ``text`` in which shared chunks first occur, with those chunks' ``spans``."""
    first_chunks = occurrences.filter("is_first")
    matched, _ = split_by_keys(texts, first_chunks.select("row_key"))
    return matched.dropDuplicates(["row_key"]).join(
        _group_spans_by_document(first_chunks, "digest"), "row_key"
    )


def _group_spans_by_document(occurrences: DataFrame, content_col: str) -> DataFrame:
    spans = sort_array(collect_list(struct("start", "end", content_col)))
    return occurrences.groupBy("row_key").agg(spans.alias("spans"))


class _TextSegments:
    """A batch's texts in one byte buffer, split at the text and span boundaries in ``joins``."""

    def __init__(self, docs: pa.RecordBatch):
        self.data, self.bounds = flatten_to_bytes(docs["text"])
        counts = docs["spans"].value_lengths().fill_null(0).to_numpy()
        start, end, self.span_content = docs["spans"].flatten().flatten()
        starts, ends = np.repeat(self.bounds[:-1], counts) + np.array(
            [start, end], np.int64
        )
        self.span_bytes_of_text = np.diff(
            lengths_to_offsets(ends - starts)[lengths_to_offsets(counts)]
        )
        self.joins = np.unique(np.concatenate([self.bounds, starts, ends]))
        self.is_span = np.isin(self.joins[:-1], starts)
        self.texts = build_string_array(self.data, self.joins)


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], vocabulary: PerWorker[Vocabulary]
) -> Iterator[pa.RecordBatch]:
    """Encode shared chunks and pack their ids into the smallest type that fits the vocabulary."""
    for segments in map(_TextSegments, iter_text_slices(batches, size=_SLICE_BYTES)):
        encoder = vocabulary.get()
        ids = encoder.encode(segments.texts.filter(segments.is_span))
        packed = [
            row.values.to_numpy().astype(encoder.smallest_id_type).tobytes()
            for row in ids
        ]
        yield pa.record_batch(
            {"digest": segments.span_content, "ids": pa.array(packed, pa.binary())}
        )


def _assemble_documents(
    batches: Iterator[pa.RecordBatch], vocabulary: PerWorker[Vocabulary], decoded: bool
) -> Iterator[pa.RecordBatch]:
    for docs in iter_text_slices(batches, size=_SLICE_BYTES):
        encoder = vocabulary.get()
        segments = _TextSegments(docs)
        reused = _unpack_token_ids(segments.span_content, encoder.smallest_id_type)
        segment_ids = interleave(
            segments.is_span,
            reused,
            encoder.encode(segments.texts.filter(~segments.is_span)),
        )
        tokens = _reencode_boundaries(
            encoder,
            segments.data,
            segments.bounds,
            segment_ids.flatten().to_numpy(),
            segments.joins,
        )
        ids = build_list_array(
            tokens,
            np.searchsorted(
                lengths_to_offsets(encoder.token_bytes[tokens]), segments.bounds
            ),
        )
        result = {
            "doc_id": docs["doc_id"],
            "ids": ids,
            "reused_bytes": segments.span_bytes_of_text,
        }
        yield pa.record_batch(
            result | ({"decoded": encoder.decode(ids)} if decoded else {})
        )


def _unpack_token_ids(packed: pa.BinaryArray, id_type: np.dtype) -> pa.ListArray:
    data, bounds = flatten_to_bytes(packed)
    return build_list_array(
        data.view(id_type).astype(np.int32), bounds // id_type.itemsize
    )


def _reencode_boundaries(
    encoder: Vocabulary,
    data: np.ndarray,
    doc_bounds: np.ndarray,
    ids: np.ndarray,
    segment_bounds: np.ndarray,
) -> np.ndarray:
    """Re-encode a window around each segment boundary, expanding it until both ends match ``ids``.

    Windows expand by whole words. No token crosses a word boundary, so a match is exact rather
    than coincidental.
    """
    word_bounds = encoder.word_edges(data, doc_bounds)
    token_index = np.searchsorted(
        lengths_to_offsets(encoder.token_bytes[ids]), word_bounds
    )
    in_window = np.zeros(len(word_bounds) - 1, bool)
    next_word = np.searchsorted(word_bounds, segment_bounds)
    in_window[next_word[word_bounds[next_word] != segment_bounds] - 1] = True
    while in_window.any():
        start, end = find_true_runs(in_window)
        run_bounds = np.unique(np.concatenate([[0, len(in_window)], start, end]))
        is_window = in_window[run_bounds[:-1]]
        windows = encoder.encode(
            build_string_array(data, word_bounds[run_bounds]).filter(is_window)
        )
        tokens = windows.flatten().to_numpy()
        offsets = lengths_to_offsets(windows.value_lengths())
        grow_left = (tokens[offsets[:-1]] != ids[token_index[start]]) & ~np.isin(
            word_bounds[start], doc_bounds
        )
        grow_right = (tokens[offsets[1:] - 1] != ids[token_index[end] - 1]) & ~np.isin(
            word_bounds[end], doc_bounds
        )
        if not (grow_left.any() or grow_right.any()):
            unchanged = build_list_array(ids, token_index[run_bounds]).filter(
                ~is_window
            )
            return interleave(is_window, windows, unchanged).flatten().to_numpy()
        in_window[start[grow_left] - 1] = in_window[end[grow_right]] = True
    return ids
