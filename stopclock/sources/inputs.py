"""Readers for input tables, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopclock.schemas import INPUT_TABLES
from stopclock.sources.folders import Folder

MAX_BATCH_BYTES = 64 * 2**30


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table exists in ``data_dir``."""
    return Folder(spark, data_dir).has(f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a file stream, processing any backlog in bounded micro-batches."""
    reader = spark.readStream.schema(INPUT_TABLES[name])
    # A literal path must be a directory, whereas a glob pattern can also match a single file.
    pattern = f"{data_dir}/{name}[.]parquet"
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(pattern)
