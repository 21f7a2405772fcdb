"""Deduplicate bronze rows to one per stop, and filter the stops that each metric counts.

A journey is loaded several times: while it runs, the next morning, and again when corrected. The
metrics then apply different filters, from ``filter_measured_arrivals`` (the broadest) to
``filter_served_arrivals`` (the strictest).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc_nulls_last, lit, when

from stopclock.algorithms.ranking import first_per_key
from stopclock.functions.labels import stop_id
from stopclock.operators.buckets import BUCKET, Buckets
from stopclock.rules import ARRIVAL, LATE_THRESHOLD_MINUTES
from stopclock.schemas import JOURNEY_KEY, STOP_KEY
from stopclock.session import BROADCAST_MAX_ROWS, checkpoint

# Columns that order bronze rows by recency: ARCHIVE_ORDER for the archive of timestamped loads,
# FILE_ORDER for bronze converted from staged files.
ARCHIVE_ORDER = ("ingested_at", "stop_seq")
FILE_ORDER = ("feed_id", "file_date", "journey_seq", "stop_seq")


def drop_null_rows(df: DataFrame, *col_names: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this allows filter pushdown."""
    for name in col_names:
        df = df.filter(col(name).isNotNull())
    return df


def filter_valid_rows(bronze: DataFrame) -> DataFrame:
    """Keep rows with a non-null journey key and station code."""
    return drop_null_rows(bronze, "train_number", "departure_date", "station_code")


def keyed_rows(bronze: DataFrame) -> DataFrame:
    """Keep rows where every stop key column is non-null."""
    return drop_null_rows(bronze, *STOP_KEY)


def filter_missing_key_rows(bronze: DataFrame) -> DataFrame:
    """Keep rows that have a departure date and station code but an incomplete stop key."""
    has_null_key = col("stop_type").isNull() | col("train_number").isNull()
    return drop_null_rows(bronze, "departure_date", "station_code").filter(has_null_key)


def deduplicate_stops(
    df: DataFrame,
    load_order: Sequence[str] = ARCHIVE_ORDER,
    buckets: Buckets | None = None,
    id_grouping: Sequence[str] = (),
) -> DataFrame:
    """Keep the latest row per journey, station and stop type, preferring actuals over forecasts.

    Two visits to the same station on one journey therefore collapse into one row.

    Without ``buckets``, each task sorts its whole input split, which can be ten million archive
    rows. With ``buckets``, it sorts one bucket and the result stays partitioned by ``bucket``.
    Buckets skewed by duplicates are first deduplicated map-side.

    ``id_grouping`` only applies with ``buckets`` and lists the bucket column and some key columns.
    If set, ``stop_id`` is added and the output is sorted by those columns and ``stop_id``, ready
    for counting the IDs.
    """
    priority_order = [col("actual_time").isNull(), *map(desc_nulls_last, load_order)]
    if buckets is None:
        return first_per_key(df, STOP_KEY, priority_order)
    if skewed_buckets := buckets.crowded(df):
        is_skewed = buckets.number().isin(skewed_buckets)
        df = df.filter(~is_skewed).unionByName(
            deduplicate_stops(df.filter(is_skewed), load_order)
        )
    bucketed, key = buckets.deal(df), [*STOP_KEY, BUCKET]
    if id_grouping:
        bucketed = bucketed.withColumn("stop_id", stop_id())
        # Keep the natural key columns, since stop_id can be null or collide between stops.
        key = [
            *id_grouping,
            "stop_id",
            *(name for name in key if name not in id_grouping),
        ]
    return first_per_key(bucketed, key, priority_order)


def current_stops(
    bronze: DataFrame,
    load_order: Sequence[str] = ARCHIVE_ORDER,
    buckets: Buckets | None = None,
    id_grouping: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate the stops that have a complete key. See ``deduplicate_stops`` for the options."""
    return deduplicate_stops(keyed_rows(bronze), load_order, buckets, id_grouping)


def get_current_stops_where(archive: DataFrame, condition: Column) -> DataFrame:
    """Return the current stops that match a highly selective ``condition``.

    Only stops with at least one matching row are candidates. If their count is small enough, their
    keys are broadcast to filter a second scan, so the rest of the archive is never shuffled.
    """
    candidates = checkpoint(
        keyed_rows(archive).filter(condition).select(*STOP_KEY).distinct()
    )
    if candidates.count() <= BROADCAST_MAX_ROWS:
        candidate_rows = archive.join(
            broadcast(candidates), list(STOP_KEY), "left_semi"
        )
        return current_stops(candidate_rows).filter(condition)
    return (
        current_stops(archive, buckets=Buckets.fitting(archive))
        .drop(BUCKET)
        .filter(condition)
    )


def with_late_flag(
    stops: DataFrame, late_threshold: int = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Add ``is_late``, which is null unless the stop has both an actual time and a delay."""
    is_late = col("difference_minutes") > late_threshold
    return stops.withColumn("is_late", when(col("actual_time").isNotNull(), is_late))


def filter_measured_arrivals(stops: DataFrame) -> DataFrame:
    """Keep arrivals that have an actual time."""
    return stops.filter((col("stop_type") == ARRIVAL) & col("actual_time").isNotNull())


def filter_commercial_arrivals(stops: DataFrame) -> DataFrame:
    """Keep measured arrivals at passenger stops. Used for the daily metrics."""
    return filter_measured_arrivals(stops).filter("commercial_stop")


def filter_served_arrivals(stops: DataFrame) -> DataFrame:
    """Keep commercial arrivals where ``cancelled`` is false. Used for the station metrics."""
    return filter_measured_arrivals(stops).filter(is_served())


def is_served() -> Column:
    """Return whether the stop served passengers: it is commercial and not cancelled."""
    return col("commercial_stop") & ~col("cancelled")


def get_current_outcomes(
    archive: DataFrame, late_threshold: int = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Return the archive's current stops that have an actual time, with ``is_late`` added.

    Actuals always take precedence over forecasts, so forecasts can be filtered out at the scan.
    """
    return _get_latest_outcomes(keyed_rows(archive), STOP_KEY, late_threshold)


def get_current_arrivals(
    archive: DataFrame, late_threshold: int = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Return the arrivals subset of ``get_current_outcomes``, shuffling under half the archive."""
    arrivals = filter_valid_rows(archive).filter(col("stop_type") == ARRIVAL)
    latest = _get_latest_outcomes(
        arrivals, [*JOURNEY_KEY, "station_code"], late_threshold
    )
    return latest.withColumn("stop_type", lit(ARRIVAL))


def _get_latest_outcomes(
    df: DataFrame, key: Sequence[str], late_threshold: int
) -> DataFrame:
    latest_first = [desc_nulls_last(name) for name in ARCHIVE_ORDER]
    latest = first_per_key(drop_null_rows(df, "actual_time"), key, latest_first)
    return latest.withColumn("is_late", col("difference_minutes") > late_threshold)
