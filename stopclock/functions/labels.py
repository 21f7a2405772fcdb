"""Surrogate keys, display labels, and speed and delay bands for the live map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, when

from stopclock.functions.columns import ColumnOrName, as_column, coalesce_to_empty
from stopclock.rules import DISRUPTED_MINUTES, FAST_SPEED_KMH, MEDIUM_SPEED_KMH


def train_key() -> Column:
    """Build the journey key, e.g. ``1_2024-03-15``; null if any component is null."""
    return concat(
        col("train_number").cast("string"),
        lit("_"),
        col("departure_date").cast("string"),
    )


def stop_id() -> Column:
    """The key of a stop, like ``1_2024-03-15_AAA_ARRIVAL``; null if a part is."""
    return concat(train_key(), lit("_"), "station_code", lit("_"), "stop_type")


def train_label() -> Column:
    """Build the passenger-facing train name, e.g. ``IC29``, omitting the type if missing."""
    return concat(coalesce_to_empty("train_type"), col("train_number").cast("string"))


def station_label() -> Column:
    """Format a station as ``Name (CODE)``; null if the name is null."""
    return concat("station_name", lit(" ("), "station_code", lit(")"))


def speed_band(speed: ColumnOrName) -> Column:
    """Classify a speed as 'slow', 'medium' or 'fast'. A null speed is 'slow'."""
    speed = as_column(speed)
    return (
        when(speed >= FAST_SPEED_KMH, "fast")
        .when(speed >= MEDIUM_SPEED_KMH, "medium")
        .otherwise("slow")
    )


def delay_band(delay: ColumnOrName) -> Column:
    """Classify a delay as 'on_time' (<= 0), 'minor' or 'major' (>= ``DISRUPTED_MINUTES``)."""
    delay = as_column(delay)
    return (
        when(delay <= 0, "on_time")
        .when(delay < DISRUPTED_MINUTES, "minor")
        .when(delay.isNotNull(), "major")
    )


def format_stop_time(
    scheduled: ColumnOrName, actual: ColumnOrName, delay: ColumnOrName
) -> Column:
    """``10:35 (+4 min)`` for a stop that has been passed, otherwise its scheduled time."""
    delay = as_column(delay)
    prefix = when(delay > 0, " (+").otherwise(" (")
    return coalesce(
        concat(actual, prefix, delay.cast("string"), lit(" min)")), scheduled
    )
