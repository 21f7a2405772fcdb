"""Delay onset, growth and recovery metrics along routes (origin-destination pairs)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    median,
    row_number,
    when,
)

from stopclock.algorithms.ranking import quantile, with_running_total
from stopclock.functions import measures
from stopclock.functions.clock import MICROS_PER_SECOND, micros_between
from stopclock.operators.journeys import (
    ROUTE_KEY,
    at_first_row,
    at_last_row,
    journey_rows,
    build_legs,
    measured_delay,
    build_route_end_aggregates,
    summarise_journeys,
)
from stopclock.rules import ARRIVAL, DEPARTURE, LATE_THRESHOLD_MINUTES

OVERSTAY_SECONDS = 60


def route_punctuality(
    archive: DataFrame, late_threshold: int = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Compute each route's punctuality at the destination, based on completed journeys."""
    has_arrived = (col("stop_type") == ARRIVAL) & col("actual_time").isNotNull()
    journeys = summarise_journeys(
        archive,
        **build_route_end_aggregates(),
        has_two_rows=at_first_row("stop_seq") < at_last_row("stop_seq"),
        has_arrived=at_last_row(has_arrived),
        difference_minutes=at_last_row(when(has_arrived, col("difference_minutes"))),
    )
    arrived_count = count_if("has_arrived")
    return (
        journeys.filter("has_two_rows")
        .withColumn("is_late", col("difference_minutes") > late_threshold)
        .groupBy(*ROUTE_KEY)
        .agg(
            count("*").alias("journey_count"),
            arrived_count.alias("arrived"),
            measures.percentage(measures.on_time_count(), arrived_count).alias(
                "punctuality_pct"
            ),
            measures.mean_positive_delay().alias("avg_delay_minutes"),
            median("difference_minutes").alias("median_delay_minutes"),
        )
    )


def compute_delay_onset(
    archive: DataFrame, late_threshold: int = LATE_THRESHOLD_MINUTES
) -> DataFrame:
    """Rank the stations where each route's journeys first become late, and count recoveries."""
    delay = measured_delay()
    journeys = summarise_journeys(
        archive,
        **build_route_end_aggregates(),
        onset_station=at_first_row("station_code", where=delay > late_threshold),
        last_delay=at_last_row(delay, where=delay.isNotNull()),
    )
    onsets = (
        journeys.filter(col("onset_station").isNotNull())
        .groupBy(*ROUTE_KEY, "onset_station")
        .agg(
            count("*").alias("late_journeys"),
            count_if(col("last_delay") <= late_threshold).alias("recovered"),
        )
    )
    route_window = Window.partitionBy(*ROUTE_KEY)
    rank_window = route_window.orderBy(desc("late_journeys"), "onset_station")
    share = measures.exact_percentage(
        "late_journeys", F.sum("late_journeys").over(route_window)
    )
    return onsets.withColumns(
        {"share_pct": share, "onset_rank": row_number().over(rank_window)}
    )


def route_delay_profile(archive: DataFrame) -> DataFrame:
    """Compute mean arrival delay per route and station; count journeys whose delay peaks there."""
    delay = col("delay")
    arrival_delay = when(col("stop_type") == ARRIVAL, measured_delay())
    return (
        journey_rows(
            archive.withColumn("delay", arrival_delay), "delay", peak_of="delay"
        )
        .filter(delay.isNotNull())
        .groupBy(*ROUTE_KEY, "station_code")
        .agg(
            count("*").alias("observations"),
            avg("stop_seq").alias("avg_stop_seq"),
            avg(delay).alias("mean_delay_minutes"),
            count_if(col("is_peak") & (delay > 0)).alias("peaks"),
        )
    )


def compute_leg_delay_gain(archive: DataFrame) -> DataFrame:
    """Compute the delay gained or recovered and the median running time per track section."""
    gain = col("gain")
    measured_legs = (
        build_legs(archive, "actual_time", "difference_minutes")
        .withColumns(
            {
                "gain": col("arrival.difference_minutes").cast("long")
                - col("departure.difference_minutes"),
                "micros": micros_between(
                    "departure.actual_time", "arrival.actual_time"
                ),
            }
        )
        .dropna(subset=["gain", "micros"])
    )
    section_key = ["from_station", "to_station"]
    duration_counts = measured_legs.groupBy(*section_key, "micros").agg(
        count("*").alias("legs"),
        count_if(gain > 0).alias("losing"),
        count_if(gain < 0).alias("recovering"),
        F.sum(gain).alias("total_gain"),
        F.max(gain).alias("max_gain"),
    )
    return (
        _order_by_duration(duration_counts, section_key, "legs")
        .groupBy(section_key)
        .agg(
            F.sum("legs").alias("legs"),
            F.sum("losing").alias("losing_legs"),
            F.sum("recovering").alias("recovering_legs"),
            (F.sum("total_gain") / F.sum("legs")).alias("mean_gain_minutes"),
            F.max("max_gain").alias("max_gain_minutes"),
            _median_seconds().alias("median_run_seconds"),
        )
    )


def compute_station_dwell(
    archive: DataFrame, overstay_seconds: int = OVERSTAY_SECONDS
) -> DataFrame:
    """Compare actual and scheduled dwell times for the passenger stops at each station."""
    rows = journey_rows(
        archive.withColumn("call_type", when(col("commercial_stop"), col("stop_type"))),
        "call_type",
        "scheduled_time",
        "actual_time",
    )
    dwell_times = (
        rows.filter(
            (col("previous.call_type") == ARRIVAL) & (col("call_type") == DEPARTURE)
        )
        .filter(col("previous.station_code") == col("station_code"))
        .select(
            "station_code",
            micros_between("previous.scheduled_time", "scheduled_time").alias(
                "planned"
            ),
            micros_between("previous.actual_time", "actual_time").alias("micros"),
        )
        .dropna()
    )
    excess_micros = col("micros") - col("planned")
    duration_counts = dwell_times.groupBy("station_code", "micros").agg(
        count("*").alias("calls"),
        F.sum(col("planned") / MICROS_PER_SECOND).alias("planned_seconds"),
        count_if(excess_micros > overstay_seconds * MICROS_PER_SECOND).alias(
            "overstays"
        ),
    )
    actual_seconds = col("micros") / MICROS_PER_SECOND * col("calls")
    return (
        _order_by_duration(duration_counts, ["station_code"], "calls")
        .groupBy("station_code")
        .agg(
            F.sum("calls").alias("calls"),
            (F.sum("planned_seconds") / F.sum("calls")).alias("mean_planned_seconds"),
            (F.sum(actual_seconds) / F.sum("calls")).alias("mean_actual_seconds"),
            _median_seconds().alias("median_actual_seconds"),
            F.sum("overstays").alias("overstays"),
        )
    )


def _order_by_duration(
    duration_counts: DataFrame, key: Sequence[str], count_column: str
) -> DataFrame:
    """Add running totals by duration for an exact median, sorting within 10-second buckets."""
    bucket = floor(col("micros") / (10 * MICROS_PER_SECOND))
    return with_running_total(duration_counts, key, ["micros"], count_column, [bucket])


def _median_seconds() -> Column:
    return quantile("micros", 0.5) / MICROS_PER_SECOND
