"""Build the live map layers: train markers, marker clusters and long-distance routes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from stopclock.algorithms.components import with_component
from stopclock.algorithms.ranking import first_per_key
from stopclock.functions import geo, labels
from stopclock.functions.clock import local_clock, parse_instant
from stopclock.functions.columns import coalesce_to_empty, coalesce_to_zero
from stopclock.functions.timetable import first_element, last_element
from stopclock.operators.polls import (
    get_latest_polls,
    filter_by_service_date,
    with_station_names,
)
from stopclock.operators.positions import get_latest_reports
from stopclock.rules import LONG_DISTANCE_TYPES
from stopclock.schemas import JOURNEY_KEY, get_lookup_join_key
from stopclock.session import checkpoint, prepare_lookup_for_join

# Adjacency is symmetric, so checking four of the eight neighbours finds every adjacent pair.
_FORWARD_NEIGHBOURS = ((1, -1), (1, 0), (1, 1), (0, 1))


def live_positions(
    positions: DataFrame,
    journeys: DataFrame,
    station_names: DataFrame,
    service_date: date,
) -> DataFrame:
    """Return each train's latest position with its origin, destination and scheduled arrival.

    Trains with no journey on ``service_date`` are kept and labelled by train number only.
    """
    day_journeys = filter_by_service_date(journeys, service_date)
    polls = day_journeys.select(
        *JOURNEY_KEY, "fetched_at", "train_type", *extract_journey_ends()
    )
    journey_ends = get_latest_polls(polls)
    return label_markers(
        _build_markers(positions), journey_ends, station_names, ["train_number"]
    )


def extract_journey_ends() -> list[Column]:
    """Return the ``origin`` and ``destination`` codes and the scheduled arrival, ``due``."""
    station_codes = col("timetable_rows.station_code")
    return [
        first_element(station_codes).alias("origin"),
        last_element(station_codes).alias("destination"),
        last_element("timetable_rows.scheduled_time").alias("due"),
    ]


def label_markers(
    markers: DataFrame,
    journey_ends: DataFrame,
    station_names: DataFrame,
    key: list[str],
) -> DataFrame:
    """Left join markers to ``journey_ends`` on ``key``, filling missing journey fields with ''."""
    named_ends = with_station_names(
        journey_ends, station_names, "origin", "destination"
    )
    return markers.join(named_ends, key, "left").select(
        *key,
        labels.train_label().alias("label"),
        "speed",
        coalesce_to_empty("origin").alias("origin"),
        coalesce_to_empty("destination").alias("destination"),
        coalesce_to_empty(local_clock(parse_instant("due"))).alias("arrival"),
        "lat",
        "lon",
    )


def get_station_coordinates(stations: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``lat`` and ``lon`` for stations in any country with non-zero coordinates."""
    return stations.filter((col("latitude") != 0) & (col("longitude") != 0)).select(
        *extra_columns,
        "station_code",
        col("latitude").alias("lat"),
        col("longitude").alias("lon"),
    )


def route_stops(
    journeys: DataFrame,
    stations: DataFrame,
    station_names: DataFrame,
    service_date: date | None = None,
) -> DataFrame:
    """Return long-distance passenger stops with coordinates, local times and delay bands."""
    routes = _get_latest_routes(journeys, service_date)
    coordinates = get_station_coordinates(stations)
    return build_timed_stops(
        routes, coordinates, station_names, ["departure_date", "train_number"]
    )


def extract_route_rows() -> Column:
    """Return timetable ``rows`` pruned to the route fields, or null if not long-distance."""
    fields = (
        "station_code",
        "commercial_stop",
        "scheduled_time",
        "actual_time",
        "difference_minutes",
    )
    rows = arrays_zip(*(col("timetable_rows")[name].alias(name) for name in fields))
    return when(col("train_type").isin(*LONG_DISTANCE_TYPES), rows).alias("rows")


def build_timed_stops(
    routes: DataFrame,
    coordinates: DataFrame,
    station_names: DataFrame,
    key: Sequence[str],
) -> DataFrame:
    """Build the map stops for each ``key`` from its route rows and the station coordinates."""
    stops = _get_first_passenger_stops(routes, coordinates, key)
    timed_stops = with_station_names(
        stops.withColumn("station_name", col("station_code")),
        station_names,
        "station_name",
    ).select(
        *key,
        "stop_seq",
        "station_code",
        "station_name",
        "lat",
        "lon",
        local_clock(parse_instant("scheduled_time")).alias("scheduled"),
        local_clock(parse_instant("actual_time")).alias("actual"),
        coalesce_to_zero("difference_minutes").alias("delay_minutes"),
    )
    is_past = col("actual").isNotNull()
    return timed_stops.withColumns(
        {
            "is_past": is_past,
            "delay_band": when(is_past, labels.delay_band("delay_minutes")).otherwise(
                "upcoming"
            ),
            "time_text": labels.format_stop_time(
                "scheduled", "actual", "delay_minutes"
            ),
        }
    )


def build_train_routes(
    positions: DataFrame,
    journeys: DataFrame,
    stations: DataFrame,
    service_date: date,
    label: str | None = None,
) -> DataFrame:
    """Build each train's marker and ``route_line``, optionally filtered by ``label``.

    The line lists [latitude, longitude] in route order, at most once per station, and is null
    if it has fewer than two points.
    """
    routes = _get_latest_routes(journeys, service_date)
    points = sort_array(
        collect_list(struct("stop_seq", array("lat", "lon").alias("at")))
    )
    route_lines = (
        _get_first_passenger_stops(
            routes, get_station_coordinates(stations), JOURNEY_KEY
        )
        .groupBy(*JOURNEY_KEY)
        .agg(when(count("*") >= 2, points["at"]).alias("route_line"))
    )
    trains = (
        _build_markers(positions)
        .join(
            routes.join(route_lines, list(JOURNEY_KEY), "left"), "train_number", "left"
        )
        .select(
            "train_number",
            labels.train_label().alias("label"),
            "lat",
            "lon",
            "route_line",
        )
    )
    return trains if label is None else trains.filter(col("label") == label)


def cluster_markers(
    positions: DataFrame, zooms: Sequence[int] = (4, 16, 64)
) -> DataFrame:
    """Cluster trains at each zoom level by connected components of adjacent occupied grid cells.

    A cell is ``1 / zoom`` degrees wide and half as high, roughly square at these latitudes. Graph
    nodes are cells rather than trains, so a crowded station adds one node and no pairwise edges.
    """

    def make_cell_id(dx: int = 0, dy: int = 0) -> Column:
        return concat_ws(":", "zoom", col("x") + dx, col("y") + dy)

    zoom = col("zoom")
    trains = checkpoint(
        _build_markers(positions)
        .filter(geo.is_located())
        .withColumn("zoom", explode(lit(list(zooms))))
        .withColumns({"x": floor(zoom * col("lon")), "y": floor(2 * zoom * col("lat"))})
        .withColumn("cell", make_cell_id())
    )
    cells = trains.select("zoom", "x", "y").distinct()
    neighbour_id = explode(
        array([make_cell_id(*offset) for offset in _FORWARD_NEIGHBOURS])
    )
    edges = cells.select(make_cell_id().alias("src"), neighbour_id.alias("dst")).join(
        cells.select(make_cell_id().alias("dst")), "dst", "left_semi"
    )
    members = checkpoint(with_component(trains, "cell", edges))
    clusters = members.groupBy("component").agg(
        F.min("train_number").alias("cluster_id"),
        count("*").alias("cluster_size"),
        avg("lat").alias("center_lat"),
        avg("lon").alias("center_lon"),
    )
    return (
        members.select("component", "zoom", "train_number")
        .join(prepare_lookup_for_join(clusters), "component")
        .drop("component")
    )


def _build_markers(positions: DataFrame) -> DataFrame:
    """Return each train's latest report if it has coordinates; older positions would be stale."""
    located_reports = get_latest_reports(positions).filter(geo.has_coordinates())
    return located_reports.select("train_number", "speed", "lat", "lon")


def _get_latest_routes(journeys: DataFrame, service_date: date | None) -> DataFrame:
    day_journeys = filter_by_service_date(journeys, service_date)
    return get_latest_polls(
        day_journeys.select(
            *JOURNEY_KEY, "fetched_at", "train_type", extract_route_rows()
        )
    )


def _get_first_passenger_stops(
    routes: DataFrame, coordinates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return each route's first passenger stop row at each station that has coordinates."""
    stops = (
        routes.select(*key, posexplode("rows").alias("stop_seq", "row"))
        .select(*key, "stop_seq", "row.*")
        .filter("commercial_stop")
    )
    first_stops = first_per_key(stops, [*key, "station_code"], ["stop_seq"])
    return first_stops.join(
        coordinates, get_lookup_join_key(coordinates, "station_code")
    )
