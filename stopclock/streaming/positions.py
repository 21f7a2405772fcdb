"""Streaming jobs over position reports."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from stopclock.functions.clock import add_seconds, utc_date
from stopclock.functions.geo import has_coordinates
from stopclock.operators import positions
from stopclock.operators.push_feed import parse_deliveries
from stopclock.session import checkpoint
from stopclock.sources import layout
from stopclock.sources.warehouse import Table, Warehouse, get_partition_values
from stopclock.streaming.batches import FIVE_MINUTE_SLOTS, TimeSlots, caching, start

# Must not change for the lifetime of a stored latest-positions snapshot.
_TRAIN_BUCKETS = 32


def store_pushed_reports(
    warehouse: Warehouse, deliveries: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Deduplicate and append the position reports delivered by the push feed.

    ``deliveries`` streams ``channel_id``, ``message_seq`` and ``payload``, from a subscriber's log
    or directly from ``sources.push.stream_messages``. Messages that are not valid reports, such as
    those truncated by a disconnect, go to the ``unreadable_messages`` dead-letter table.
    """
    report_table = warehouse[layout.PUSHED_POSITIONS]
    dead_letter_table = warehouse[layout.UNREADABLE_MESSAGES]
    message_key = ["channel_id", "message_seq"]

    @caching
    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        reports = batch_df.filter("is_report").withColumn(
            "payload_hash", xxhash64("payload")
        )
        reports = FIVE_MINUTE_SLOTS.stamp(
            reports.drop("payload", "is_report"), "observed_at"
        )
        FIVE_MINUTE_SLOTS.log_unseen(
            report_table, reports, batch_id, [*message_key, "payload_hash"]
        )
        dead_letter_table.write_batch(
            batch_df.filter("NOT is_report").select(*message_key, "payload"), batch_id
        )

    parsed_df = parse_deliveries(deliveries.select(*message_key, "payload"))
    return start(warehouse, "push_feed", parsed_df, apply_batch, trigger_interval)


def maintain_latest_positions(
    warehouse: Warehouse, reports: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain a snapshot of each train's latest report. Streaming state is one report per train.

    The snapshot is hash-partitioned by train, and a micro-batch rewrites only the affected buckets.
    """
    snapshot_table = warehouse[layout.LATEST_POSITIONS]

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = checkpoint(batch_df)
        snapshot_table.upsert(
            updates,
            get_partition_values(updates, "train_bucket"),
            updates.select("train_number"),
        )

    bucket = pmod(F.hash("train_number"), lit(_TRAIN_BUCKETS))
    latest_reports = positions.get_latest_reports(reports).withColumn(
        "train_bucket", bucket
    )
    return start(
        warehouse,
        "latest_positions",
        latest_reports,
        apply_batch,
        trigger_interval,
        "update",
    )


def maintain_speed_windows(
    warehouse: Warehouse, reports: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain sliding-window aggregates of reporting trains and their speeds.

    Each micro-batch recomputes the affected windows from the report log.
    """
    report_log = warehouse[layout.SPEED_REPORTS]
    window_table = warehouse[layout.SPEED_WINDOWS]
    slide_slots = TimeSlots(positions.SPEED_SLIDE_SECONDS)
    offsets = range(positions.SPEED_WINDOW_SECONDS // slide_slots.seconds)

    @caching
    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        slots = slide_slots.log_unseen(report_log, batch_df, batch_id, ["report_id"])
        start_slots = {slot - offset for slot in slots for offset in offsets}
        window_reports = slide_slots.read(
            report_log, {slot + offset for slot in start_slots for offset in offsets}
        )
        window_metrics = slide_slots.stamp(
            positions.speed_windows(window_reports), "window_start"
        )
        slide_slots.replace(window_table, window_metrics, start_slots)

    return start(
        warehouse,
        "speed_windows",
        _select_log_fields(reports, slide_slots),
        apply_batch,
        trigger_interval,
    )


def maintain_tracking_sessions(
    warehouse: Warehouse, reports: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Incrementally sessionize each train's reports into periods of continuous tracking.

    Reports are deduplicated and merged only into existing sessions within the session gap.
    Sessions are partitioned by end date, so they are found regardless of when they started.

    Merging a batch twice would double its counts. The replaced and new sessions are therefore
    written to a staging table first, and a replay of a staged batch only repeats the upsert.
    """
    report_log = warehouse[layout.TRACKED_REPORTS]
    session_table = warehouse[layout.TRACKING_SESSIONS]
    staging_table = warehouse[layout.TRACKING_SESSIONS_STAGING]

    @caching
    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        slots = FIVE_MINUTE_SLOTS.log_unseen(
            report_log, batch_df, batch_id, ["report_id"]
        )
        is_current_batch = col("batch") == batch_id
        if (
            not staging_table.exists()
            or staging_table.read().filter(is_current_batch).isEmpty()
        ):
            new_reports = FIVE_MINUTE_SLOTS.read(report_log, slots).filter(
                is_current_batch
            )
            affected_sessions = _find_sessions_within_gap(
                session_table, new_reports, FIVE_MINUTE_SLOTS.days(slots)
            )
            changes = positions.tracking_sessions(
                new_reports, affected_sessions
            ).withColumn("is_new", lit(True))
            if affected_sessions is not None:
                changes = changes.unionByName(
                    affected_sessions.withColumn("is_new", lit(False))
                )
            staging_table.replace(
                changes.withColumn("batch", lit(batch_id).cast("long"))
            )
        staged_df = (
            staging_table.read()
            .drop("batch")
            .withColumn("end_day", utc_date("ended_at"))
        )
        session_table.upsert(
            staged_df.filter("is_new").drop("is_new"),
            get_partition_values(staged_df, "end_day"),
            staged_df.select("train_number", "started_at"),
        )

    located_reports = _select_log_fields(
        positions.flat_reports(reports).filter(has_coordinates()), FIVE_MINUTE_SLOTS
    )
    return start(
        warehouse, "tracking_sessions", located_reports, apply_batch, trigger_interval
    )


def _select_log_fields(reports: DataFrame, time_slots: TimeSlots) -> DataFrame:
    projected_df = reports.select("report_id", "train_number", "observed_at", "speed")
    return time_slots.stamp(projected_df, "observed_at")


def _find_sessions_within_gap(
    session_table: Table, reports: DataFrame, days: set[date]
) -> DataFrame | None:
    """Return the stored sessions within the session gap of their train's report time range."""
    if not days or not session_table.exists():
        return None
    gap_seconds = positions.TRACKING_GAP_SECONDS
    time_ranges = reports.groupBy(col("train_number").alias("reporter")).agg(
        add_seconds(F.min("observed_at"), -gap_seconds).alias("earliest"),
        add_seconds(F.max("observed_at"), gap_seconds).alias("latest"),
    )
    end_days = [
        day for day in session_table.days() if day >= min(days) - timedelta(days=1)
    ]
    # A literal bound is pushed down to the scan, skipping days whose sessions all started later.
    start_cutoff = datetime.combine(max(days) + timedelta(days=2), time(), timezone.utc)
    candidate_sessions = (
        session_table.read(end_days)
        .drop("end_day")
        .filter(col("started_at") < start_cutoff)
    )
    overlaps = expr(
        "train_number = reporter AND ended_at >= earliest AND started_at <= latest"
    )
    return candidate_sessions.join(time_ranges, overlaps, "left_semi")
