"""SparkSession setup and shared execution helpers."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Assumes narrow rows, for which this is a few tens of megabytes.
BROADCAST_MAX_ROWS = 500_000

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Timetable rows are highly compressible, so even 1 MB justifies a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Batches and runs reuse a few hundred generated classes; cache them to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}
_FOLDER_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect query results."""
    builder = SparkSession.builder.appName("stopclock")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not checkpoint_dir and sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that the cluster shares"
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="stopclock-"))
        return sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_small(
    rows: DataFrame, row_count: int, fallback_hint: str | None = None
) -> DataFrame:
    """Broadcast narrow ``rows`` if within the row limit; otherwise apply any ``fallback_hint``."""
    if row_count <= BROADCAST_MAX_ROWS:
        return broadcast(rows)
    return rows.hint(fallback_hint) if fallback_hint else rows


def prepare_lookup_for_join(rows: DataFrame) -> DataFrame:
    """Prepare a narrow lookup table with a unique key for a join to potentially skewed data.

    The lookup is checkpointed, then broadcast if it is small enough. Otherwise both sides of the
    join are plain shuffles, which adaptive query execution needs to split a hot key across tasks.
    """
    checkpointed_df = checkpoint(rows)
    return broadcast_if_small(checkpointed_df, checkpointed_df.count())


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the core count if it has fewer partitions, before expensive parsing.

    JSON is highly compressible, so a few input partitions can take minutes to process. Large scans
    already have enough partitions and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def clone_session_without_file_packing(spark: SparkSession) -> SparkSession:
    """Return a clone of the session whose scans never pack multiple files into one task.

    Spark has no per-read option for this, and concurrent jobs must keep their own split settings.
    Unlike ``newSession``, cloning preserves runtime configuration.
    """
    clone = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    clone.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
    return clone


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets small jobs use cores that a large job leaves idle. The first failure is raised after
    all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def checkpoint_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(checkpoint, df) for df in dfs)
    )
