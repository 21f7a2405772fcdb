"""Shared streaming helpers for starting queries and maintaining deduplicated event logs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from stopclock.functions.clock import time_slot, utc_date
from stopclock.sources.warehouse import Table, Warehouse, get_partition_values

BatchHandler = Callable[[DataFrame, int], None]


def caching(apply_batch: BatchHandler) -> BatchHandler:
    """Cache each micro-batch while its handler runs, so the source is read only once.

    Use this when the batch is expensive to compute. A plain scan is faster to repeat than to cache.
    """

    def apply_cached(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            apply_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return apply_cached


def start(
    warehouse: Warehouse,
    job_name: str,
    stream_df: DataFrame,
    apply_batch: BatchHandler,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query on ``stream_df``, resuming from the job's checkpoint."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(apply_batch)
        .option("checkpointLocation", warehouse.progress_path(job_name))
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class TimeSlots:
    """Fixed-width event-time slots, numbered from the epoch, for tables partitioned by day.

    Rows in a micro-batch are close in event time, so filtering on ``slot`` lets Parquet skip the
    files of nearly all other batches.
    """

    seconds: int

    def stamp(self, df: DataFrame, time_col: str) -> DataFrame:
        """Add ``slot`` and ``event_day`` columns derived from ``time_col``."""
        slot = time_slot(time_col, self.seconds)
        return df.withColumns({"slot": slot, "event_day": utc_date(time_col)})

    def read(self, table: Table, slots: Collection[int]) -> DataFrame:
        """Read the table's rows in ``slots``."""
        return table.read(self.days(slots)).filter(_in_slots(slots))

    def replace(self, table: Table, df: DataFrame, slots: Collection[int]) -> None:
        """Overwrite ``slots`` in the table with the rows of ``df`` that fall in them."""
        df = df.filter(_in_slots(slots))
        days = self.days(slots)
        if table.exists():
            df = df.unionByName(table.read(days).filter(~_in_slots(slots)))
        table.replace_parts(df, days)

    def log_unseen(
        self,
        log_table: Table,
        batch_df: DataFrame,
        batch_id: int,
        key_cols: Sequence[str],
    ) -> list[int]:
        """Deduplicate a batch against earlier batches, append it to the log, and return its slots.

        ``batch_df`` must have the columns added by ``stamp``. Rows with the same key are duplicates
        and share a slot, so only the batch's slots need to be scanned.
        """
        slots = get_partition_values(batch_df, "slot")
        new_df = batch_df.distinct()
        if log_table.exists():
            existing_df = self.read(log_table, slots).filter(col("batch") < batch_id)
            new_df = new_df.join(existing_df, list(key_cols), "left_anti")
        log_table.write_batch(new_df, batch_id)
        return slots

    def days(self, slots: Collection[int]) -> set[date]:
        """Return the UTC dates that ``slots`` fall on."""
        return {
            datetime.fromtimestamp(slot * self.seconds, timezone.utc).date()
            for slot in slots
        }


FIVE_MINUTE_SLOTS = TimeSlots(300)


def _in_slots(slots: Collection[int]) -> Column:
    # Use a SQL string: a backlog has thousands of slots, and each literal would cost a JVM call.
    return expr(f"slot IN ({', '.join(map(str, slots))})") if slots else lit(False)
