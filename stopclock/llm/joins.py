"""Joins between large text rows and sparse results that match only some of them.

Shuffling the text is the main cost of such a join. A Bloom filter on the join keys lets
non-matching rows skip the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from stopclock.llm.tables import row_key
from stopclock.session import checkpoint

# The Bloom filter is a table of at most 2**20 64-bit words, which caps its broadcast size.
_WORD_INDEX_BITS = 20
_BITS_PER_KEY = 4


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches on all columns of ``keys``.

    The false positive rate is low up to about ten million keys. Beyond that, the first output
    grows towards all rows, which is slower but still correct. Each output scans ``df``.
    """
    digest = xxhash64(*keys.columns)
    word_index = shiftrightunsigned(digest, 64 - _WORD_INDEX_BITS)
    mask = reduce(
        Column.bitwiseOR, (_bloom_bit_mask(digest, n) for n in range(_BITS_PER_KEY))
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_set")
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = col("_set").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(may_match).select(df.columns), joined.filter(
        ~may_match
    ).select(df.columns)


def sparse_left_join(left: DataFrame, right: DataFrame, keys: DataFrame) -> DataFrame:
    """Left-join ``right``, whose join keys are ``keys``, shuffling only rows that may match."""
    candidates, unmatched = split_by_keys(left, keys)
    joined = candidates.join(right, keys.columns, "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Add ``row_key`` and nest the original columns in a ``row`` struct to avoid name clashes."""
    return docs.select(row_key(), struct("*").alias("row"))


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows marked kept in ``verdicts`` (``doc_id``, ``text_hash``, ``kept``).

    All columns are preserved. Rows are deduplicated by id and text.
    """
    dropped_or_duplicated = checkpoint(
        verdicts.groupBy(row_key(col("text_hash")))
        .agg(bool_or("kept").alias("kept"), count("*").alias("repeats"))
        .filter("NOT kept OR repeats > 1")
    )
    candidates, unmatched = split_by_keys(
        keyed_rows(docs), dropped_or_duplicated.select("row_key")
    )
    dropped = dropped_or_duplicated.filter("NOT kept")
    retained = candidates.dropDuplicates(["row_key"]).join(
        dropped, "row_key", "left_anti"
    )
    return unmatched.unionByName(retained).select("row.*")


def _bloom_bit_mask(digest: Column, number: int) -> Column:
    position = shiftrightunsigned(digest, 6 * number).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), position)
