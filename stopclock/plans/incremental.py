"""Jobs that incrementally apply new archive loads to the fact and gold tables.

Each job records the latest ``ingested_at`` it has applied as a watermark, committed after its
writes. A failed job therefore replays its unfinished batch, and replays are idempotent.

Loads must reach the archive in ``ingested_at`` order. If rows arrive behind the watermark, a job
applies what it can and then raises. For such late-arriving data, use the streaming jobs, which
track the archive's files instead.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    inline,
    lit,
    struct,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from stopclock.functions.clock import utc_date
from stopclock.operators import gold, stops
from stopclock.operators.buckets import BUCKET, Buckets, day_sizes
from stopclock.operators.checks import QualityError
from stopclock.schemas import STOP_KEY
from stopclock.sources import layout
from stopclock.sources.warehouse import (
    Days,
    JobCheckpoint,
    Table,
    Warehouse,
    in_partitions,
)

MERGED_COLUMNS = (
    "scheduled_time",
    "actual_time",
    "difference_minutes",
    "cancelled",
    "commercial_stop",
    "commercial_track",
    *stops.ARCHIVE_ORDER,
)
_MERGE_KEY = (*STOP_KEY, BUCKET)


class Batch(NamedTuple):
    """The loads between two watermarks, in epoch microseconds, and the dates they affect.

    ``rows_so_far`` is the cumulative row count up to and including this batch.
    """

    month: date | None
    after: int | None
    through: int | None
    days: list[date]
    rows_so_far: int

    def is_earlier(self) -> Column:
        """Return whether a row belongs to an earlier batch."""
        return _is_ingested_by(self.after)

    def is_included(self) -> Column:
        """Return whether a row belongs to this batch or an earlier one."""
        return _is_ingested_by(self.through)


# Applied to create a job's empty tables when there is no input yet.
_EMPTY_BATCH = Batch(month=None, after=None, through=None, days=[], rows_so_far=0)


@contextmanager
def pending_batches(
    archive: DataFrame, progress: JobCheckpoint
) -> Iterator[list[Batch]]:
    """Yield the loads after the ``progress`` watermark as one batch per UTC month, oldest first.

    On exit, raise ``QualityError`` if the archive has more rows than have been applied.
    """
    watermark = progress.reached()
    cumulative_rows = 0 if watermark is None else progress.note(watermark)
    monthly_stats = (
        archive.filter(~_is_ingested_by(watermark))
        .groupBy(trunc(utc_date("ingested_at"), "month"))
        .agg(
            F.max(unix_micros("ingested_at")), collect_set("departure_date"), count("*")
        )
    )
    batches = []
    for month, batch_end, days, row_count in sorted(monthly_stats.collect()):
        cumulative_rows += row_count
        batches.append(Batch(month, watermark, batch_end, days, cumulative_rows))
        watermark = batch_end
    yield batches
    if (missed_count := archive.count() - cumulative_rows) > 0:
        raise QualityError(
            f"{missed_count} rows reached the archive after later loads had been applied"
        )


def upsert_fact(warehouse: Warehouse, archive: DataFrame) -> Table:
    """Upsert pending loads into the fact table, one month at a time."""
    fact = warehouse[layout.MERGED_FACT]
    progress = warehouse.progress("fact_upsert")
    with pending_batches(archive, progress) as pending:
        for batch in pending:
            loads = archive.filter(batch.is_included() & ~batch.is_earlier())
            merge_loads(fact, loads)
            progress.advance(batch.through, batch.rows_so_far)
    if not fact.exists():
        merge_loads(fact, archive)
    return fact


def merge_loads(fact: Table, loads: DataFrame) -> Days:
    """Merge a batch of bronze rows into ``fact``; rewrite and return only the affected dates.

    Actuals replace forecasts and corrections replace actuals, never the reverse. For each stop,
    ``first_batch`` is the month of the load that inserted it and ``updates`` is the number of later
    batches that replaced it. Ties keep the existing row, which makes replays idempotent.

    New and existing rows are shuffled once into the same buckets, then merged and written there.
    """
    row_counts = Counter(day_sizes(stops.keyed_rows(loads)))
    days = list(row_counts)
    existing = fact.read_if_stored(days)
    if existing is not None:
        row_counts.update(day_sizes(existing))
    buckets = Buckets.for_days(fact.spark, row_counts)
    fact_rows = stops.with_late_flag(
        stops.current_stops(loads, buckets=buckets)
    ).select(
        *_MERGE_KEY,
        *MERGED_COLUMNS,
        "is_late",
        trunc(utc_date("ingested_at"), "month").alias("first_batch"),
        lit(0).alias("updates"),
    )
    if existing is not None:
        fact_rows = _merged(buckets.deal(existing), fact_rows)
    fact.replace_parts(fact_rows.drop(BUCKET), days, grouped=True)
    return days


def _merged(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming into existing rows. Both have one row per stop, so the join has no hot key."""

    def pack_version(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *_MERGE_KEY, struct(incoming.drop(*_MERGE_KEY).columns).alias(name)
        )

    def get_precedence(version: Column) -> Column:
        has_actual_time = version["actual_time"].isNotNull()
        return struct(has_actual_time, *(version[name] for name in stops.ARCHIVE_ORDER))

    old, new = col("old"), col("new")
    replacement = new.withField("first_batch", old["first_batch"])
    merged_version = (
        when(old.isNull(), new)
        .when(
            get_precedence(new) > get_precedence(old),
            replacement.withField("updates", old["updates"] + 1),
        )
        .otherwise(old)
    )
    return (
        pack_version(existing, "old")
        .join(pack_version(incoming, "new"), list(_MERGE_KEY), "full")
        .withColumn("winner", merged_version)
        .select(*STOP_KEY, "winner.*")
    )


def refresh_daily_gold(warehouse: Warehouse, archive: DataFrame) -> Table:
    """Recompute the daily table only for the dates affected by pending loads.

    For each row, ``previous_pct`` is its punctuality before it was last recomputed, and
    ``applied_through`` is the latest load known at that time.
    """
    daily = warehouse[layout.INCREMENTAL_DAILY]
    progress = warehouse.progress("daily_gold")
    daily.create_if_absent()
    with pending_batches(archive, progress) as pending:
        if pending:
            days = sorted({day for batch in pending for day in batch.days})
            _recompute_days(daily, archive, days, pending[-1].through)
            progress.advance(pending[-1].through, pending[-1].rows_so_far)
    return daily


def _recompute_days(
    daily: Table, archive: DataFrame, days: Days, watermark: int
) -> None:
    affected_rows = archive.filter(
        in_partitions("departure_date", days) & _is_ingested_by(watermark)
    )
    metrics = gold.compute_daily_punctuality(stops.get_current_arrivals(affected_rows))
    is_replay = col("applied_through") == _micros_to_timestamp(watermark)
    previous_pct = when(is_replay, col("previous_pct")).otherwise(
        col("punctuality_pct")
    )
    previous = daily.read(days).select(
        "departure_date", previous_pct.alias("previous_pct")
    )
    daily_rows = metrics.join(previous, "departure_date", "left")
    daily.replace_parts(
        daily_rows.withColumn("applied_through", _micros_to_timestamp(watermark)), days
    )


def refresh_station_gold(warehouse: Warehouse, archive: DataFrame) -> Table:
    """Update the all-time station metrics and store a snapshot after each monthly batch.

    Medians cannot be merged, so the job maintains arrival counts per station and delay. Each batch
    adds its arrivals to those counts and subtracts the ones it supersedes, reading only the
    affected dates.
    """
    history = warehouse[layout.STATION_HISTORY]
    progress = warehouse.progress("station_gold")
    with pending_batches(archive, progress) as pending:
        for batch in pending:
            _update_station_counts(warehouse, archive, batch)
            progress.advance(batch.through, batch.rows_so_far)
    if not history.exists():
        _update_station_counts(warehouse, archive, _EMPTY_BATCH)
    return history


def _update_station_counts(
    warehouse: Warehouse, archive: DataFrame, batch: Batch
) -> None:
    """Write the counts after a batch, keeping the previous ones so a replay can start from them."""
    counts = warehouse[layout.STATION_DELAY_COUNTS]

    def read_counts_at(watermark: int | None) -> DataFrame:
        return counts.read().filter(col("batch") == watermark).drop("batch")

    deltas = _compute_count_deltas(archive, batch)
    if batch.after is not None:
        deltas = deltas.unionByName(read_counts_at(batch.after))
    totals = deltas.groupBy(*gold.DELAY_COUNT_KEY).agg(
        F.sum("arrivals").alias("arrivals")
    )
    counts.write_batch(totals.filter(col("arrivals") > 0), batch.through)

    metrics = gold.compute_station_metrics(read_counts_at(batch.through))
    snapshot = metrics.withColumn("batch_month", lit(batch.month).cast("date"))
    warehouse[layout.STATION_HISTORY].replace_parts(snapshot, [batch.month])


def _compute_count_deltas(archive: DataFrame, batch: Batch) -> DataFrame:
    """Return ``arrivals`` deltas: +1 per served arrival the batch adds, -1 per one it replaces."""
    arrivals = stops.filter_valid_rows(stops.filter_measured_arrivals(archive)).filter(
        in_partitions("departure_date", batch.days) & batch.is_included()
    )
    version = struct(
        *stops.ARCHIVE_ORDER,
        "difference_minutes",
        "is_late",
        stops.is_served().alias("is_served"),
    )
    deltas = array(
        col("before").withField("arrivals", lit(-1)),
        col("after").withField("arrivals", lit(1)),
    )
    return (
        stops.with_late_flag(arrivals)
        .groupBy(*STOP_KEY)
        .agg(
            F.max(when(batch.is_earlier(), version)).alias("before"),
            F.max(version).alias("after"),
        )
        .filter(~col("before").eqNullSafe(col("after")))
        .select("station_code", inline(deltas))
        .filter("is_served")
        .select(*gold.DELAY_COUNT_KEY, "arrivals")
    )


def _micros_to_timestamp(micros: int | None) -> Column:
    return timestamp_micros(lit(micros).cast("long"))


def _is_ingested_by(micros: int | None) -> Column:
    return (
        lit(False)
        if micros is None
        else col("ingested_at") <= _micros_to_timestamp(micros)
    )
