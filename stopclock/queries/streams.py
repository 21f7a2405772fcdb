"""Streaming jobs that process all currently available input files.

Each function returns the table that its job maintains. Rerunning with the same warehouse processes
only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from stopclock.functions.columns import coalesce_to_zero
from stopclock.operators.journeys import measured_delay
from stopclock.queries import inputs
from stopclock.sources import layout
from stopclock.sources.inputs import stream_table
from stopclock.sources.warehouse import Warehouse
from stopclock.streaming import disruptions, history, positions


def stream_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream staged files into bronze and return summary statistics per feed and day."""
    warehouse = inputs.get_or_create_warehouse(spark, warehouse)
    files = stream_table(spark, data_dir, "staged_files")
    history.ingest_files(warehouse, files).awaitTermination()
    bronze = warehouse[layout.BRONZE_STREAMED_STOPS].read()
    return bronze.groupBy("feed_id", "file_date").agg(
        count_if(coalesce_to_zero("stop_seq") == 0).alias("documents"),
        count("*").alias("bronze_rows"),
        count("actual_time").alias("measured_rows"),
        F.max("actual_time").alias("last_actual_time"),
        coalesce_to_zero(F.sum(measured_delay())).alias("delay_sum"),
    )


def stream_daily_punctuality(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream stop events into the fact table and return daily punctuality.

    Corrections are upserted, so the results always match a full rebuild.
    """
    warehouse = inputs.get_or_create_warehouse(spark, warehouse)
    stop_events = stream_table(spark, data_dir, "stop_events")
    history.maintain_daily_punctuality(warehouse, stop_events).awaitTermination()
    return (
        warehouse[layout.STREAMED_DAILY]
        .read()
        .drop("day_name", "is_weekend", "cancelled_stops")
    )


def stream_station_hourly(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream stop events and return total and late arrival counts per station and hour.

    Windows use event time rather than ingestion time, so delays are attributed to the station and
    hour in which they occurred.
    """
    warehouse = inputs.get_or_create_warehouse(spark, warehouse)
    stop_events = stream_table(spark, data_dir, "stop_events")
    stations = inputs.load_dim_stations(spark, data_dir)
    history.maintain_station_hours(warehouse, stop_events, stations).awaitTermination()
    hourly_stats = warehouse[layout.STATION_HOURS].read()
    return hourly_stats.select(
        "station_code",
        "window_start",
        "station_name",
        "arrivals",
        "late_arrivals",
        "max_delay_minutes",
    )


def stream_disruptions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream journey polls and return the disruption board with each date's traffic status."""
    warehouse = inputs.get_or_create_warehouse(spark, warehouse)
    journeys = stream_table(spark, data_dir, "journeys")
    cause_names = inputs.load_cause_names(spark, data_dir)
    disruptions.maintain_board(warehouse, journeys, cause_names).awaitTermination()
    board = warehouse[layout.DISRUPTION_BOARD].read()
    return board.join(warehouse[layout.TRAFFIC_STATUS].read(), "departure_date").select(
        "departure_date",
        "train_number",
        "max_delay_minutes",
        "worst_station_code",
        "cause",
        "status",
    )


def stream_disruption_alerts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream journey polls and return the raised and closed alerts.

    Each alert is raised once per journey, regardless of repeated polls, and closes on arrival.
    """
    warehouse = inputs.get_or_create_warehouse(spark, warehouse)
    journeys = stream_table(spark, data_dir, "journeys")
    disruptions.maintain_alerts(warehouse, journeys).awaitTermination()
    return warehouse[layout.ALERTS].read().drop("service_day")


def stream_disrupted_positions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream polls and position reports and return each disrupted train's position at poll time.

    Polls without a matching report are kept with null positions, because a late train that is not
    reporting needs the most attention.
    """
    warehouse = inputs.get_or_create_warehouse(spark, warehouse)
    journeys = stream_table(spark, data_dir, "journeys")
    reports = stream_table(spark, data_dir, "train_positions")
    disruptions.locate_disrupted_trains(warehouse, journeys, reports).awaitTermination()
    return warehouse[layout.DISRUPTED_POSITIONS].read().drop("event_hour")


def stream_latest_positions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream position reports and return the latest report for each train."""
    warehouse = inputs.get_or_create_warehouse(spark, warehouse)
    reports = stream_table(spark, data_dir, "train_positions")
    positions.maintain_latest_positions(warehouse, reports).awaitTermination()
    return warehouse[layout.LATEST_POSITIONS].read().drop("train_bucket")


def stream_speed_windows(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream position reports and return train counts and speeds per 15-minute sliding window.

    A drop in speed suggests congestion; a drop in train count suggests a feed failure.
    """
    warehouse = inputs.get_or_create_warehouse(spark, warehouse)
    reports = stream_table(spark, data_dir, "train_positions")
    positions.maintain_speed_windows(warehouse, reports).awaitTermination()
    return warehouse[layout.SPEED_WINDOWS].read().drop("event_day", "slot")


def stream_tracking_sessions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream position reports and return each train's continuous tracking sessions.

    Gaps between sessions are periods when the train was missing from the map.
    """
    warehouse = inputs.get_or_create_warehouse(spark, warehouse)
    reports = stream_table(spark, data_dir, "train_positions")
    positions.maintain_tracking_sessions(warehouse, reports).awaitTermination()
    return warehouse[layout.TRACKING_SESSIONS].read().drop("end_day")


def stream_push_feed(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stream push feed messages and return the deduplicated position reports.

    Excludes messages truncated by a disconnect and duplicates redelivered after reconnecting.
    """
    warehouse = inputs.get_or_create_warehouse(spark, warehouse)
    messages = stream_table(spark, data_dir, "push_messages")
    positions.store_pushed_reports(warehouse, messages).awaitTermination()
    stored_reports = warehouse[layout.PUSHED_POSITIONS].read()
    return stored_reports.drop("payload_hash", "slot", "event_day", "batch")
