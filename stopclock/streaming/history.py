"""Streaming jobs that incrementally update the bronze, fact and punctuality tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from stopclock.functions.clock import SECONDS_PER_HOUR
from stopclock.operators import bronze, gold, stops
from stopclock.plans.incremental import MERGED_COLUMNS, merge_loads
from stopclock.rules import LATE_THRESHOLD_MINUTES
from stopclock.schemas import STOP_KEY
from stopclock.session import repartition_to_cores
from stopclock.sources import layout
from stopclock.sources.warehouse import Warehouse, get_partition_values
from stopclock.streaming.batches import TimeSlots, caching, start


def ingest_files(
    warehouse: Warehouse, files: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Ingest each incoming journey file into bronze once, and record its ingestion status."""

    @caching
    def write_parsed_batch(parsed_df: DataFrame, batch_id: int) -> None:
        stop_rows = bronze.journey_file_rows(parsed_df)
        warehouse[layout.BRONZE_STREAMED_STOPS].write_batch(stop_rows, batch_id)
        warehouse[layout.STREAMED_FILE_REPORT].write_batch(
            bronze.file_report(parsed_df), batch_id
        )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_parsed_batch(
            bronze.parse_journey_files(repartition_to_cores(batch_df)), batch_id
        )

    return start(warehouse, "ingest_files", files, apply_batch, trigger_interval)


def maintain_daily_punctuality(
    warehouse: Warehouse, loads: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Merge incoming loads into the fact table and recompute daily punctuality for their dates."""
    fact_table = warehouse[layout.MERGED_FACT]
    daily_table = warehouse[layout.STREAMED_DAILY]

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = merge_loads(fact_table, batch_df)
        daily_table.replace_parts(
            gold.compute_daily_punctuality(fact_table.read(days)), days
        )

    stream_df = stops.keyed_rows(loads).select(*STOP_KEY, *MERGED_COLUMNS)
    return start(
        warehouse, "daily_punctuality", stream_df, apply_batch, trigger_interval
    )


def maintain_station_hours(
    warehouse: Warehouse,
    loads: DataFrame,
    dim_stations: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain counts of served and late arrivals per station and UTC hour.

    Arrivals are deduplicated by train, station and actual time, keeping the maximum reported
    delay.
    """
    arrival_log = warehouse[layout.REPORTED_ARRIVALS]
    hourly_table = warehouse[layout.STATION_HOURS]
    arrival_key = ["event_day", "slot", "station_code", "actual_time", "train_number"]
    hourly_slots = TimeSlots(SECONDS_PER_HOUR)
    hour_start = timestamp_seconds(col("slot") * SECONDS_PER_HOUR)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_slots = get_partition_values(batch_df, "slot")
        hourly_metrics = (
            hourly_slots.read(
                arrival_log.write_batch(batch_df, batch_id), affected_slots
            )
            .groupBy(arrival_key)
            .agg(F.max("difference_minutes").alias("delay"))
            .groupBy(
                "event_day", "slot", "station_code", hour_start.alias("window_start")
            )
            .agg(
                count("*").alias("arrivals"),
                count_if(col("delay") > LATE_THRESHOLD_MINUTES).alias("late_arrivals"),
                F.max("delay").alias("max_delay_minutes"),
            )
            .join(
                dim_stations.select("station_code", "station_name"),
                "station_code",
                "left",
            )
        )
        hourly_slots.replace(hourly_table, hourly_metrics, affected_slots)

    served_arrivals = stops.filter_served_arrivals(loads).filter(
        col("station_code").isNotNull()
    )
    stream_df = hourly_slots.stamp(served_arrivals, "actual_time").select(
        *arrival_key, "difference_minutes"
    )
    return start(warehouse, "station_hours", stream_df, apply_batch, trigger_interval)
