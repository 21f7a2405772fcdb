"""Corpus-wide deduplication of lines, paragraphs and passages by grouping on their digests.

Each text unit is normalised and hashed. For each digest, the first occurrence in rank order is kept
and the rest are removed from their documents. Only digests and the affected texts are shuffled.

A passage can start at any word, and one digest per word would be larger than the corpus. Instead,
each passage gets an anchor, its n-gram with the minimum hash, and consecutive passages that share
an anchor are hashed together as one run (winnowing; Schleimer, Wilkerson and Aiken, 2003).
Identical passages have identical anchors. Runs inside a duplicated region also match and are
removed whole. Passages are hashed individually only where different runs share an anchor, such as
at the boundaries of a duplicated region. The result is the same as comparing every passage.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_max,
    array_union,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    row_number,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from stopclock.functions.columns import coalesce_to_zero
from stopclock.llm.joins import keyed_rows, split_by_keys
from stopclock.llm.tables import row_key, materialize_hashes, sanitize_text
from stopclock.llm.tasks import (
    code_points,
    iter_values,
    find_true_runs,
    iter_text_slices,
)
from stopclock.session import checkpoint, prepare_lookup_for_join

_OFFSET_FIELDS = dict.fromkeys(("start", "end"), pa.int32())
_UNITS_TYPE = pa.list_(
    pa.struct(_OFFSET_FIELDS | {"anchor": pa.int64(), "digest": pa.binary()})
)
_SPAN_TYPE = pa.struct(_OFFSET_FIELDS | {"words": pa.int32()})
_DEDUP_RESULT_TYPE = pa.struct({"text": pa.string(), "removed": pa.list_(_SPAN_TYPE)})
_POSITION_MASK = 2**32 - 1
# Set in run anchors and cleared in line anchors. A line's anchor is a hash of all its words.
_RUN_BIT = 1


@dataclass(frozen=True)
class UnitConfig:
    """Defines the text units to deduplicate. Units are compared by word after NFC and case folding.

    ``line_breaks`` is the number of newlines between two words that starts a new unit: 1 for lines,
    2 for paragraphs. Every non-blank unit counts, since boilerplate can be a single word.

    Line matching misses a passage pasted into the middle of a line, so any ``passage_words``
    consecutive words also form a unit, regardless of whitespace. Set it to None to disable this.
    """

    line_breaks: int = 1
    passage_words: int | None = 50

    def of(self, text: str) -> list[tuple]:
        """Return the units of ``text``: lines shorter than a passage, and runs of passages."""
        words = _WordIndex(text)
        return self._lines(words) + self._runs(words) if len(words) else []

    def passages_of(self, text: str, runs: list[dict]) -> list[tuple]:
        """Return (start, end, digest) for every passage in the given runs (``start``, ``end``)."""
        words, size = _WordIndex(text), self.passage_words
        bounds = np.searchsorted(
            words.starts, [(run["start"], run["end"]) for run in runs]
        )
        first = np.concatenate(
            [np.arange(start, end - size + 1) for start, end in bounds]
        )
        return words.units(first, first + size - 1)

    def _lines(self, words: _WordIndex) -> list[tuple]:
        last = np.flatnonzero(np.append(np.diff(words.lines) >= self.line_breaks, True))
        first = np.append(0, last[:-1] + 1)
        if self.passage_words:
            is_unit = last - first + 1 < self.passage_words
            first, last = first[is_unit], last[is_unit]
        anchors = (words.sums[last + 1] - words.sums[first]) & ~_RUN_BIT
        return words.units(first, last, anchors)

    def _runs(self, words: _WordIndex) -> list[tuple]:
        size = self.passage_words
        if not size or len(words) < size:
            return []
        ngram_size = max(size // 3, 1)
        ngram_hashes = words.sums[ngram_size:] - words.sums[:-ngram_size]
        anchor_positions = _sliding_window_argmin(ngram_hashes, size - ngram_size + 1)
        first = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
        last = np.append(first[1:], len(anchor_positions)) + size - 2
        anchors = ngram_hashes[anchor_positions[first]] | _RUN_BIT
        head_ends = words.ends[first + size - 1]
        runs = []
        first_head_end = {}
        for start, end, head_end, anchor, digest in words.units(
            first, last, head_ends, anchors
        ):
            # Runs overlap, so clip a duplicate to preserve the first passage of the original run.
            runs.append(
                (max(start, first_head_end.get(digest, 0)), end, anchor, digest)
            )
            first_head_end.setdefault(digest, head_end)
        return runs


class _WordIndex:
    """Word offsets (``starts``, ``ends``), line numbers and hash prefix sums for a text."""

    def __init__(self, text: str):
        char_codes = code_points(text)
        self.starts, self.ends = find_true_runs(
            ~np.strings.isspace(char_codes.view("<U1"))
        )
        self.lines = np.searchsorted(
            np.flatnonzero(char_codes == ord("\n")), self.starts
        )
        normalized = unicodedata.normalize("NFC", text).casefold()
        self._normal = " ".join(["", *normalized.split(), ""]).encode()
        self._gaps = np.flatnonzero(np.frombuffer(self._normal, np.uint8) == ord(" "))
        hashes = map(xxh3_64_intdigest, self._normal.split(b" "))
        self.sums = (
            np.fromiter(hashes, np.uint64, len(self) + 1).cumsum().view(np.int64)
        )

    def __len__(self) -> int:
        return len(self.starts)

    def units(
        self, first: np.ndarray, last: np.ndarray, *extras: np.ndarray
    ) -> list[tuple]:
        """Return original offsets, ``extras`` and digest for each word range [first, last]."""
        spans = map(slice, self._gaps[first].tolist(), self._gaps[last + 1].tolist())
        digests = map(xxh3_128_digest, map(self._normal.__getitem__, spans))
        fields = self.starts[first], self.ends[last], *extras
        return list(zip(*(field.tolist() for field in fields), digests))


def remove_duplicate_spans(
    docs: DataFrame, units: UnitConfig = UnitConfig(), rank: Column | None = None
) -> DataFrame:
    """Remove text units that occur earlier in the same document or in another one.

    Occurrences are ordered by ``rank`` if given (ascending, nulls first), then ``doc_id``, then
    position. Returns one row per input row: ``doc_id``, the remaining ``text``, the ``removed``
    spans (``start`` and exclusive ``end`` as character offsets in the original, and ``words``),
    ``removed_chars``, ``removed_words`` and ``has_passage`` (any span reaches passage length).

    Null and blank texts are unchanged, and long texts are not truncated. Rows with a null id sort
    last. Duplicate rows are treated as one document and get the same result. Other columns are
    ignored, and empty input returns no rows.
    """

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)

    removed = col("removed")
    max_span_words = coalesce_to_zero(array_max(removed["words"]))
    return _deduplicate_rows(docs, units, rank, ["doc_id", "text"]).select(
        "row.doc_id",
        "text",
        removed,
        (array_sum(removed["end"]) - array_sum(removed["start"])).alias(
            "removed_chars"
        ),
        array_sum(removed["words"]).alias("removed_words"),
        (max_span_words >= (units.passage_words or UnitConfig.passage_words)).alias(
            "has_passage"
        ),
    )


def deduplicate_substrings(
    docs: DataFrame, units: UnitConfig = UnitConfig(), rank: Column | None = None
) -> DataFrame:
    """Like ``remove_duplicate_spans``, but keep the input columns and drop fully removed texts."""
    return (
        _deduplicate_rows(docs, units, rank, ["*"])
        .filter("size(removed) = 0 OR text != ''")
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def find_duplicate_units(
    docs: DataFrame, units: UnitConfig, rank: Column | None = None
) -> DataFrame:
    """Return sorted duplicate ``spans`` per affected ``row_key``, excluding first occurrences.

    Each span is packed as ``start * 2**32 + end``. Digests are only aggregated, never used as a
    join key, so a unit shared by most documents costs just one row per task.
    """

    @arrow_udf(from_arrow_type(_UNITS_TYPE))
    def extract_units(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array([units.of(text)], _UNITS_TYPE) for text in iter_values(texts)]
        )

    owner = struct(row_key()) if rank is None else struct(rank.alias("rank"), row_key())
    hashed = materialize_hashes(
        docs.select(owner.alias("owner"), extract_units(sanitize_text()).alias("units"))
    )
    occurrences = hashed.select("owner", inline("units"))
    # Prefilter on the anchor: it is much smaller than the full row and rules out most occurrences.
    duplicate_anchors = checkpoint(
        occurrences.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    candidates, _ = split_by_keys(occurrences, duplicate_anchors)
    first_occurrences = checkpoint(
        candidates.groupBy("anchor", "digest")
        .agg(F.min(struct("owner", *_OFFSET_FIELDS)).alias("first"))
        .select("anchor", "first.*")
    )
    passages = _find_duplicate_passages(
        docs, units, _find_ambiguous_runs(first_occurrences)
    )
    duplicate_spans = array_except(collect_set("candidate"), collect_set("first"))
    return (
        _pack_spans(candidates, "candidate")
        .unionByName(_pack_spans(first_occurrences, "first"), allowMissingColumns=True)
        .unionByName(_pack_spans(passages, "passage"), allowMissingColumns=True)
        .groupBy("row_key")
        .agg(
            sort_array(array_union(duplicate_spans, collect_set("passage"))).alias(
                "spans"
            )
        )
        .filter("size(spans) > 0")
    )


def cut_spans(
    text: str, spans: list[tuple[int, int]]
) -> tuple[str, list[tuple[int, int, int]]]:
    """Remove the sorted ``spans``; return the remaining text and (start, end, words) per removal.

    Spans separated only by whitespace are merged. Whitespace is kept on the side of the span with
    more line breaks, so that no lines are joined or left empty.
    """
    merged: list[list[int]] = []
    for start, end in spans:
        if merged and not text[merged[-1][1] : start].strip():
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([end - len(text[start:end].lstrip()), end])
    segments, removed, position = [], [], 0
    for start, end in merged:
        padded_start, padded_end = start, end
        while padded_start and text[padded_start - 1].isspace():
            padded_start -= 1
        while padded_end < len(text) and text[padded_end].isspace():
            padded_end += 1
        if padded_start == 0 or padded_end == len(text):
            start, end = padded_start, padded_end
        elif text.count("\n", end, padded_end) > text.count("\n", padded_start, start):
            start = padded_start
        else:
            end = padded_end
        segments.append(text[position:start])
        removed.append((start, end, len(text[start:end].split())))
        position = end
    return "".join([*segments, text[position:]]), removed


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each ``width``-sized window by upper 32 bits, taking the first tie."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes))
    covered = 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima & _POSITION_MASK


def _pack_spans(occurrences: DataFrame, output_col: str) -> DataFrame:
    """Select each occurrence's ``row_key`` and its offsets packed into a long ``output_col``."""
    span = shiftleft(col("start").cast("long"), 32) + col("end")
    return occurrences.select("owner.row_key", span.alias(output_col))


def _find_ambiguous_runs(first_occurrences: DataFrame) -> DataFrame:
    """Collect first-seen ``runs`` that share an anchor, per ``owner`` and its ``row_key``."""
    runs = first_occurrences.filter(col("anchor").bitwiseAND(_RUN_BIT) != 0)
    shared_anchors = runs.groupBy("anchor").count().filter("count > 1").select("anchor")
    return checkpoint(
        runs.join(prepare_lookup_for_join(shared_anchors), "anchor")
        .groupBy("owner")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("runs"))
        .withColumn("row_key", col("owner.row_key"))
    )


def _find_duplicate_passages(
    docs: DataFrame, units: UnitConfig, ambiguous_runs: DataFrame
) -> DataFrame:
    """Return ``owner``, ``start`` and ``end`` of each duplicate passage in ``ambiguous_runs``."""
    texts = docs.select(row_key(), sanitize_text().alias("text"))
    matched_texts, _ = split_by_keys(texts, ambiguous_runs.select("row_key"))
    schema = (
        StructType([ambiguous_runs.schema["owner"]])
        .add("start", "integer")
        .add("end", "integer")
    )
    is_known_duplicate = col("digest").isNull()
    digest_window = Window.partitionBy(
        "digest", when(is_known_duplicate, xxhash64("owner"))
    ).orderBy("owner")
    return (
        matched_texts.dropDuplicates(["row_key"])
        .join(ambiguous_runs, "row_key")
        .sortWithinPartitions("owner")
        .mapInArrow(
            partial(_hash_passages, units=units), schema.add("digest", "binary")
        )
        .withColumn(
            "is_later", is_known_duplicate | (row_number().over(digest_window) > 1)
        )
        .filter("is_later")
        .select("owner", "start", "end")
    )


def _hash_passages(
    batches: Iterator[pa.RecordBatch], units: UnitConfig
) -> Iterator[pa.RecordBatch]:
    """Hash the passages of texts sorted by rank. Duplicates within a slice get a null digest.

    Each slice therefore emits a digest only once, however many of its documents share the passage.
    """
    for batch in iter_text_slices(batches):
        seen, records = {}, []
        passages_by_row = map(
            units.passages_of, iter_values(batch["text"]), iter_values(batch["runs"])
        )
        for row, passages in enumerate(passages_by_row):
            for start, end, digest in passages:
                first_row, first_end = seen.setdefault(digest, (row, end))
                if first_row < row:
                    records.append((row, start, end, None))
                elif first_end < end:
                    records.append((row, max(start, first_end), end, None))
                else:
                    records.append((row, start, end, digest))
        types = pa.int32(), pa.int32(), pa.int32(), pa.binary()
        indices, starts, ends, digests = map(pa.array, zip(*records), types)
        yield pa.record_batch(
            {
                "owner": batch["owner"].take(indices),
                "start": starts,
                "end": ends,
                "digest": digests,
            }
        )


def _deduplicate_rows(
    docs: DataFrame, units: UnitConfig, rank: Column | None, columns: list[str]
) -> DataFrame:
    """Return each document's ``columns`` as ``row``, its remaining ``text`` and ``removed``."""

    @arrow_udf(from_arrow_type(_DEDUP_RESULT_TYPE))
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        offsets = (
            [divmod(span, 2**32) for span in row or []] for row in iter_values(spans)
        )
        return pa.array(map(cut_spans, iter_values(texts), offsets), _DEDUP_RESULT_TYPE)

    # Stop Spark from inlining the UDF into downstream filters and running it in a second worker.
    remove_spans_udf = remove_spans.asNondeterministic()
    spans = checkpoint(find_duplicate_units(docs, units, rank))
    matched, unmatched = split_by_keys(
        keyed_rows(docs.select(columns)), spans.select("row_key")
    )
    remaining_text = when(col("spans").isNull(), col("row.text")).otherwise(
        col("cut.text")
    )
    return (
        matched.join(spans, "row_key", "left")
        .withColumn("cut", remove_spans_udf(sanitize_text("row.text"), "spans"))
        .select("row", remaining_text.alias("text"), "cut.removed")
        .unionByName(unmatched.select("row", "row.text", array().alias("removed")))
    )
