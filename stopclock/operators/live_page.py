"""Build the live page views for each poll from that poll's API responses.

A response is a row with the poll key and one endpoint's ``records``, null if the request failed.
Duplicate trains or codes within a response are deduplicated by keeping the last entry.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, desc, posexplode

from stopclock.algorithms.ranking import first_per_key
from stopclock.functions.geo import has_coordinates
from stopclock.operators import disruptions, live_map
from stopclock.operators.causes import CauseNames
from stopclock.operators.positions import flat_reports
from stopclock.schemas import POLL_KEY

_POLL_COLUMNS = list(POLL_KEY)
_POLL_TRAIN_KEY = [*POLL_KEY, "train_number"]


def build_live_views(
    responses: Mapping[str, DataFrame], station_names: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the ``status``, ``board``, ``markers`` and ``routes`` views for each poll.

    ``responses`` is keyed by endpoint. ``station_names`` defaults to the poll's own station list.
    A poll whose request for the day's journeys failed has status 'unknown' and shows no trains.
    """
    journeys = _explode_records(responses["today"], "train_number")
    stations = _explode_records(responses["stations"], "station_code")
    name_lookup = (
        _deduplicate_entries(stations, "station_code")
        if station_names is None
        else station_names
    )
    cause_names = CauseNames(
        _build_code_lookup(responses["cause_categories"], "category_code"),
        _build_code_lookup(responses["cause_details"], "detailed_category_code"),
    )

    states = disruptions.derive_poll_states(journeys, carried=[*POLL_KEY, "entry_seq"])
    delay_order = [desc("max_delay_minutes"), desc("entry_seq")]
    running_trains = first_per_key(
        states.filter("is_running"), _POLL_TRAIN_KEY, delay_order
    )
    polls = responses["today"].select(
        *POLL_KEY, col("records").isNull().alias("has_failed")
    )
    by_poll = polls.unionByName(running_trains, allowMissingColumns=True).groupBy(
        _POLL_COLUMNS
    )

    reports = flat_reports(
        _explode_records(responses["positions"], "train_number")
    ).filter(has_coordinates())
    markers = _deduplicate_entries(reports, "train_number").join(
        polls.filter("has_failed"), _POLL_COLUMNS, "left_anti"
    )
    base_columns = [*_POLL_TRAIN_KEY, "entry_seq", "train_type"]
    journey_ends = _deduplicate_entries(
        journeys.select(*base_columns, *live_map.extract_journey_ends()), "train_number"
    )
    routes = _deduplicate_entries(
        journeys.select(*base_columns, live_map.extract_route_rows()), "train_number"
    )
    coordinates = _deduplicate_entries(
        live_map.get_station_coordinates(stations, *POLL_KEY, "entry_seq"),
        "station_code",
    )
    return {
        "status": by_poll.agg(
            *disruptions.build_status_aggregates(is_unknown=bool_or("has_failed"))
        ),
        "board": disruptions.disruption_board(
            running_trains, name_lookup, cause_names, per=POLL_KEY
        ),
        "markers": live_map.label_markers(
            markers, journey_ends, name_lookup, _POLL_TRAIN_KEY
        ),
        "routes": live_map.build_timed_stops(
            routes, coordinates, name_lookup, _POLL_TRAIN_KEY
        ),
    }


def summarize_live_page(views: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per poll and late or mapped train; polls with none get a null train."""
    delays = views["board"].select(*_POLL_TRAIN_KEY, "max_delay_minutes")
    stop_counts = (
        views["routes"]
        .groupBy(_POLL_TRAIN_KEY)
        .agg(count("*").cast("int").alias("route_stations"))
    )
    trains = (
        delays.join(
            views["markers"].select(*_POLL_TRAIN_KEY, "lat", "lon"),
            _POLL_TRAIN_KEY,
            "full",
        )
        .join(stop_counts, _POLL_TRAIN_KEY, "left")
        .fillna({"route_stations": 0})
    )
    return (
        views["status"].select(*POLL_KEY, "status").join(trains, _POLL_COLUMNS, "left")
    )


def _explode_records(responses: DataFrame, id_column: str) -> DataFrame:
    exploded = responses.select(
        *POLL_KEY, posexplode("records").alias("entry_seq", "entry")
    )
    return exploded.select(*POLL_KEY, "entry_seq", "entry.*").dropna(subset=id_column)


def _build_code_lookup(responses: DataFrame, code_column: str) -> DataFrame:
    return _deduplicate_entries(_explode_records(responses, code_column), code_column)


def _deduplicate_entries(entries: DataFrame, id_column: str) -> DataFrame:
    return first_per_key(entries, [*POLL_KEY, id_column], [desc("entry_seq")]).drop(
        "entry_seq"
    )
