"""Corpus table schemas, I/O helpers and row key expressions."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from stopclock.functions.columns import ColumnOrName, coalesce_to_empty
from stopclock.llm.tasks import limit_arrow_batch_size
from stopclock.session import get_shared_dir

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
}
_MAX_ID = 2**63 - 1
# Hash cardinality is too high for dictionary encoding. Small row groups limit per-task buffering.
_HASH_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` with its declared schema, and cap Arrow batch size for long rows."""
    limit_arrow_batch_size(spark)
    return spark.read.schema(CORPUS_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the cluster's shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize_hashes(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared directory and read it back.

    Unlike a checkpoint, this adds no padding to each hash and supports column pruning.
    """
    path = new_scratch_path(df.sparkSession, "hashes")
    df.write.options(**_HASH_TABLE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce_to_empty(text))


def text_hash() -> Column:
    """Return a 64-bit hash of ``text`` to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64(coalesce_to_empty("text")).alias("text_hash")


def row_key(content_hash: Column | None = None) -> Column:
    """Build a non-null key that sorts by ``doc_id`` and is shared only by duplicate rows.

    ``content_hash`` is an optional precomputed ``text_hash()``. Rows with a null id sort last.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    content_hash = text_hash() if content_hash is None else content_hash
    return struct(doc_id.alias("id"), content_hash.alias("content")).alias("row_key")


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether ``crc32(str(doc_id)) % num_folds`` equals ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
