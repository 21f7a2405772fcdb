"""Derive the state of running journeys from polled journey documents.

Each document is reduced to a few scalars map-side, so timetable arrays are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    lit,
    struct,
    when,
)

from stopclock.algorithms.ranking import with_rank
from stopclock.functions import timetable
from stopclock.functions.columns import coalesce_to_empty
from stopclock.functions.labels import train_label
from stopclock.operators.causes import CauseNames, with_cause_name
from stopclock.operators.polls import (
    get_latest_polls,
    filter_by_service_date,
    with_station_names,
)
from stopclock.rules import ALERT_SEVERE_TRAINS, DISRUPTED_MINUTES, SEVERE_MINUTES
from stopclock.schemas import JOURNEY_KEY

_TRAINS_PER_RANK_BAND = 100_000


def derive_poll_states(
    journeys: DataFrame, carried: Sequence[str] = ("fetched_at",)
) -> DataFrame:
    """Derive a journey's running status, position, delay and delay cause from each poll.

    ``max_delay_minutes`` is the maximum measured delay so far, and ``worst_station_code`` is the
    first station where it occurred. The feed's own running flag is not trusted.
    """
    delays = col("delays")
    stations = col("timetable_rows.station_code")
    current_index = col("reached")
    return (
        journeys.withColumn("delays", timetable.measured_delays("timetable_rows"))
        .withColumns(
            {
                "reached": timetable.last_measured_index(delays),
                "cause": timetable.peak_delay_cause(delays, "timetable_rows.causes"),
            }
        )
        .select(
            "departure_date",
            "train_number",
            *carried,
            timetable.is_running(delays).alias("is_running"),
            timetable.has_finished(delays).alias("has_finished"),
            train_label().alias("label"),
            coalesce_to_empty(timetable.first_element(stations)).alias("origin_code"),
            coalesce_to_empty(timetable.last_element(stations)).alias(
                "destination_code"
            ),
            greatest(array_max(delays), lit(0)).alias("max_delay_minutes"),
            coalesce_to_empty(get(stations, timetable.worst_index(delays))).alias(
                "worst_station_code"
            ),
            get(delays, current_index).alias("current_delay_minutes"),
            coalesce_to_empty(get(stations, current_index + 1)).alias(
                "next_station_code"
            ),
            "cause.*",
        )
    )


def journey_states(journeys: DataFrame, service_date: date | None = None) -> DataFrame:
    """Return each journey's state at its latest poll, optionally filtered by service date."""
    return get_latest_polls(
        derive_poll_states(filter_by_service_date(journeys, service_date))
    )


def is_disrupted() -> Column:
    """Return whether a train is running and its maximum delay meets the disruption threshold."""
    return col("is_running") & (col("max_delay_minutes") >= DISRUPTED_MINUTES)


def get_running_journeys(states: DataFrame) -> DataFrame:
    """Return running journeys with their endpoints, maximum and current delay, and next station."""
    return states.filter("is_running").select(
        "departure_date",
        "train_number",
        "label",
        "origin_code",
        "destination_code",
        "max_delay_minutes",
        "worst_station_code",
        "current_delay_minutes",
        "next_station_code",
    )


def get_disrupted_journeys(states: DataFrame, cause_names: CauseNames) -> DataFrame:
    """Return the disrupted journey states, with the resolved cause name in ``cause``."""
    enriched = with_cause_name(states.filter(is_disrupted()), cause_names)
    return enriched.withColumnRenamed("cause_name", "cause")


def disruption_board(
    states: DataFrame,
    station_names: DataFrame,
    cause_names: CauseNames,
    per: Sequence[str] = ("departure_date",),
) -> DataFrame:
    """Rank disrupted trains ``per`` service date or poll; ``board_rank`` 1 is the most delayed."""
    key_cols = [*per, "train_number"]
    entries = get_disrupted_journeys(states, cause_names).select(
        *key_cols,
        "label",
        "max_delay_minutes",
        "cause",
        col("worst_station_code").alias("worst_station"),
        col("origin_code").alias("origin"),
        col("destination_code").alias("destination"),
    )
    enriched = with_station_names(
        entries, station_names, "worst_station", "origin", "destination"
    )
    # Nearly all running trains share today's date, so rank in buckets to avoid one skewed sort.
    delay_desc = -col("max_delay_minutes")
    train_number = col("train_number")
    buckets = [delay_desc, floor(train_number / _TRAINS_PER_RANK_BAND)]
    board = with_rank(enriched, "board_rank", per, [delay_desc, train_number], buckets)
    return board.select(*key_cols, "board_rank", *entries.drop(*key_cols).columns)


def traffic_status(states: DataFrame, service_date: date | None = None) -> DataFrame:
    """Compute the ``status`` of each service date: 'ok', 'warning' or 'alert'.

    If ``service_date`` is given, always return one row, with 'unknown' if it has no journeys.
    """
    aggregates = build_status_aggregates(is_unknown=count("*") == 0)
    if service_date is None:
        return states.groupBy("departure_date").agg(*aggregates)
    requested_date = lit(service_date.isoformat()).alias("departure_date")
    return filter_by_service_date(states, service_date).agg(requested_date, *aggregates)


def build_status_aggregates(is_unknown: Column) -> list[Column]:
    """Build aggregates for running and disrupted counts and ``status``, given one row per train."""
    is_severe = col("max_delay_minutes") >= SEVERE_MINUTES
    severe_count = count_if(is_disrupted() & is_severe)
    mild_count = count_if(is_disrupted() & ~is_severe)
    status = (
        when(is_unknown, "unknown")
        .when(severe_count >= ALERT_SEVERE_TRAINS, "alert")
        .when(severe_count + mild_count > 0, "warning")
        .otherwise("ok")
    )
    return [
        count_if("is_running").alias("running_trains"),
        severe_count.alias("severe_count"),
        mild_count.alias("mild_count"),
        status.alias("status"),
    ]


def disruption_alerts(
    polls: DataFrame, thresholds: Sequence[int] = (DISRUPTED_MINUTES, SEVERE_MINUTES)
) -> DataFrame:
    """Build one alert per journey and delay threshold reached while running.

    ``polls`` is the output of ``derive_poll_states``. An alert is raised by the earliest matching
    poll and closed by the first later poll that shows the journey as finished.
    """
    alert_key = ["departure_date", "train_number", "threshold_minutes"]
    trigger = struct(
        col("fetched_at").alias("raised_at"),
        col("max_delay_minutes").alias("delay_minutes"),
    )
    alerts = (
        polls.filter("is_running")
        .withColumn("threshold_minutes", explode(lit(list(thresholds))))
        .filter(col("max_delay_minutes") >= col("threshold_minutes"))
        .groupBy(alert_key)
        .agg(F.min(trigger).alias("trigger"))
        .select(*alert_key, "trigger.*")
    )
    finished_polls = polls.filter("has_finished").select(*JOURNEY_KEY, "fetched_at")
    close_events = finished_polls.join(alerts, list(JOURNEY_KEY)).filter(
        "fetched_at > raised_at"
    )
    return (
        alerts.unionByName(close_events, allowMissingColumns=True)
        .groupBy(alerts.columns)
        .agg(F.min("fetched_at").alias("closed_at"))
    )
