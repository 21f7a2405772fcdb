"""Exact deduplication against a persistent index of digests, bucketed and sorted by digest."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    regexp_replace,
    sha2,
    unhex,
    when,
)

from stopclock.llm.tables import text_hash, sanitize_text
from stopclock.session import checkpoint, prepare_lookup_for_join
from stopclock.sources.folders import Folder

# Matches runs of ASCII whitespace, except single spaces, which are already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_BUCKETS_FILE = "_buckets"


def text_digest() -> Column:
    """Return the binary SHA-256 of ``text`` after collapsing ASCII whitespace runs to one space."""
    return unhex(
        sha2(regexp_replace(sanitize_text(), _IRREGULAR_WHITESPACE_PATTERN, " "), 256)
    )


class DigestIndex:
    """A table mapping every ``digest`` seen so far to the ``keep_id`` of its first document.

    The index is stored in ``folder`` and can be reopened from any session. ``buckets`` applies
    only on creation and defaults to the session's shuffle partition count; allow one bucket per
    few million expected documents. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        index_folder = Folder(spark, folder)
        folder = index_folder.full_path()
        requested_buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
        index_folder.write_text(_BUCKETS_FILE, str(requested_buckets))
        self.buckets = int(index_folder.read_text(_BUCKETS_FILE))
        self._spark = spark
        self._name = f"digest_index_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name} (digest BINARY, keep_id BIGINT) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
            " LOCATION {folder}",
            folder=folder,
        )

    def read(self) -> DataFrame:
        """Refresh the table and return its current entries."""
        self._spark.catalog.refreshTable(self._name)
        return self._spark.table(self._name)

    def merge_join(self, digests: DataFrame, how: str) -> DataFrame:
        """Sort-merge join distinct ``digests`` to the entries without shuffling the index."""
        repartitioned = digests.repartition(self.buckets, "digest")
        return repartitioned.join(self.read().hint("merge"), "digest", how)

    def add(self, groups: DataFrame) -> None:
        """Append the ``digest`` and ``first_id`` of new groups, writing one file per bucket."""
        new_entries = self.merge_join(groups.select("digest", "first_id"), "left_anti")
        new_entries.write.insertInto(self._name)

    def compact_into(self, folder: str, buckets: int | None = None) -> DigestIndex:
        """Copy the entries to a new index with one file per bucket, leaving this one unchanged.

        Every batch adds a file to each bucket, so compact periodically and increase ``buckets``
        as the corpus grows. An interrupted compaction is safe to retry.
        """
        compacted = DigestIndex(self._spark, folder, buckets or self.buckets)
        compacted.add(self.read().withColumnRenamed("keep_id", "first_id"))
        return compacted


def find_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Deduplicate documents within the batch and against ``index``, and index the new digests.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size`` (the number of rows in
    the batch with that text), ``kept``, ``text_sha256`` and ``text_hash``. Previously indexed text
    retains its ``keep_id``; new text uses its minimum ``doc_id``. Rerunning a batch is idempotent,
    so a failed job is safe to retry.

    Null text is treated as empty, and text is hashed in full regardless of length. A row with a
    null id is kept only if no row with the same text has an id. Duplicate rows are all counted
    and get the same result. Other columns are ignored, and an empty batch returns no rows.
    """
    hashed = checkpoint(
        docs.select("doc_id", text_hash(), text_digest().alias("digest"))
    )
    groups = checkpoint(
        hashed.groupBy("digest").agg(
            F.min("doc_id").cast("long").alias("first_id"),
            count("*").alias("group_size"),
        )
    )
    index.add(groups)
    duplicates = index.merge_join(groups, "inner").filter(
        "group_size > 1 OR NOT keep_id <=> first_id"
    )
    keep_id = when(col("group_size").isNull(), col("doc_id")).otherwise(col("keep_id"))
    return hashed.join(
        prepare_lookup_for_join(duplicates.drop("first_id")), "digest", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )
