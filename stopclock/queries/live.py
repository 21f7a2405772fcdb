"""Queries for the live views: running journeys and train positions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopclock.operators import disruptions, live_map, live_page, polls, positions
from stopclock.plans.live import refresh_live_views
from stopclock.queries import inputs
from stopclock.sources.inputs import read_table
from stopclock.sources.service import RecordedPolls
from stopclock.sources.warehouse import Warehouse


def live_refresh(
    spark: SparkSession,
    data_dir: str,
    service_date: date = inputs.SERVICE_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Refresh the live page for each recorded poll and summarize its late and located trains.

    Each poll uses only its own responses and yields partial results if some requests fail. Failed
    requests are written to ``live_failures``.
    """
    warehouse = inputs.get_or_create_warehouse(spark, warehouse)
    responses = read_table(spark, data_dir, "snapshot_responses")
    views = refresh_live_views(
        warehouse, RecordedPolls(responses), responses, service_date
    )
    return live_page.summarize_live_page(views)


def running_journeys(
    spark: SparkSession, data_dir: str, service_date: date | None = None
) -> DataFrame:
    """Return running journeys with their maximum delay, current delay and next station."""
    states = disruptions.journey_states(
        read_table(spark, data_dir, "journeys"), service_date
    )
    return disruptions.get_running_journeys(states)


def disruption_board(
    spark: SparkSession, data_dir: str, service_date: date | None = None
) -> DataFrame:
    """Return running trains that have been at least ten minutes late, most delayed first.

    A train stays on the board with its maximum delay until it arrives, even if it makes up time.
    """
    return disruptions.disruption_board(
        disruptions.journey_states(
            read_table(spark, data_dir, "journeys"), service_date
        ),
        inputs.load_dim_stations(spark, data_dir),
        inputs.load_cause_names(spark, data_dir),
    )


def disruption_status(
    spark: SparkSession, data_dir: str, service_date: date | None = None
) -> DataFrame:
    """Return the traffic status per service date, optionally filtered to ``service_date``.

    The status summarizes the disruption board as 'ok', 'warning', or 'alert' when at least three
    trains are severely late.
    """
    states = disruptions.journey_states(
        read_table(spark, data_dir, "journeys"), service_date
    )
    return disruptions.traffic_status(states, service_date)


def latest_day_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of the latest day's journeys.

    Shows the feed's content without its long timetable arrays.
    """
    return polls.preview_latest_day(read_table(spark, data_dir, "journeys"))


def station_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each station code in the live feed to its display name from the gold station table."""
    journeys = read_table(spark, data_dir, "journeys")
    return polls.station_name_lookup(journeys, inputs.gold_stations(spark, data_dir))


def live_positions(
    spark: SparkSession, data_dir: str, service_date: date = inputs.SERVICE_DATE
) -> DataFrame:
    """Return each train's latest position, label, origin, destination and scheduled arrival."""
    return live_map.live_positions(
        read_table(spark, data_dir, "train_positions"),
        read_table(spark, data_dir, "journeys"),
        inputs.load_dim_stations(spark, data_dir),
        service_date,
    )


def route_stops(
    spark: SparkSession, data_dir: str, service_date: date | None = None
) -> DataFrame:
    """Return the passenger stops of long-distance journeys for display on the map."""
    return live_map.route_stops(
        read_table(spark, data_dir, "journeys"),
        read_table(spark, data_dir, "stations"),
        inputs.load_dim_stations(spark, data_dir),
        service_date,
    )


def train_route_lookup(
    spark: SparkSession,
    data_dir: str,
    label: str | None = None,
    service_date: date = inputs.SERVICE_DATE,
) -> DataFrame:
    """Return each train's position and route line, optionally filtered by ``label``."""
    return live_map.build_train_routes(
        read_table(spark, data_dir, "train_positions"),
        read_table(spark, data_dir, "journeys"),
        read_table(spark, data_dir, "stations"),
        service_date,
        label,
    )


def moving_trains(
    spark: SparkSession, data_dir: str, hide_standing: bool = False
) -> DataFrame:
    """Return position reports with their speed band, optionally excluding stationary trains."""
    return positions.classify_train_movement(
        read_table(spark, data_dir, "train_positions"), hide_standing
    )


def marker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each train to a map cluster at three zoom levels.

    Trains that would overlap on the map share one marker, which splits apart at higher zoom
    levels.
    """
    return live_map.cluster_markers(read_table(spark, data_dir, "train_positions"))


def position_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each journey's distance covered, maximum speed and longest reporting gap.

    Position and speed outliers are kept because they help identify faulty receivers.
    """
    return positions.compute_trip_stats(read_table(spark, data_dir, "train_positions"))


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station to each position report.

    Maps raw coordinates to a recognizable location, with no limit on distance.
    """
    reports = read_table(spark, data_dir, "train_positions")
    return positions.find_nearest_stations(
        reports, read_table(spark, data_dir, "stations")
    )


def position_delay_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each position report to the delay known as of its timestamp, for map replay.

    Later polls are never used, so the replay matches what users saw at the time.
    """
    reports = read_table(spark, data_dir, "train_positions")
    return positions.join_delay_as_of_report(
        reports, read_table(spark, data_dir, "journeys")
    )


def standstill_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when and where trains were stationary for at least five minutes.

    Includes stops between stations, which the timetable does not record.
    """
    return positions.detect_standstills(read_table(spark, data_dir, "train_positions"))
