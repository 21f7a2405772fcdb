"""Tests the graph analyses against brute-force references and hand-crafted journeys."""

from collections import Counter
from datetime import datetime, time, timedelta
from itertools import combinations, combinations_with_replacement, count
from statistics import median_low
from zoneinfo import ZoneInfo

import pytest

from stopclock.operators import network
from stopclock.operators.stops import get_current_arrivals
from stopclock.queries import analysis
from tests import brute_force
from tests.builders import (
    DAY,
    after,
    make_stop_events_df,
    arrival,
    utc_time,
    day,
    departure,
    load,
)
from tests.comparing import values


def ends(link: tuple[dict, dict]) -> tuple[str, str]:
    return link[0]["station_code"], link[1]["station_code"]


def test_station_importance(spark, railway):
    data_dir, events = railway
    edges = [ends(link) for link in brute_force.get_route_links(events)]
    out_degree, in_degree = (Counter(codes) for codes in zip(*edges))
    assert values(analysis.station_importance(spark, data_dir)) == [
        (code, out_degree[code], in_degree[code], pytest.approx(score, abs=1e-10))
        for code, score in brute_force.pagerank(Counter(edges)).items()
    ]


def test_shortest_travel_times(spark, railway):
    data_dir, events = railway
    edge_weights = {}
    for edge, links in brute_force.group_by(
        brute_force.get_route_links(events), ends
    ).items():
        times = [(src["actual_time"], dst["actual_time"]) for src, dst in links]
        seconds = [
            (arrived_at - departed_at) // timedelta(seconds=1)
            for departed_at, arrived_at in times
            if departed_at and arrived_at
        ]
        if len(valid_durations := [value for value in seconds if value > 0]) >= 10:
            edge_weights[edge] = median_low(valid_durations)
    actual = values(analysis.shortest_travel_times(spark, data_dir))
    assert actual == brute_force.shortest_paths(edge_weights)
    assert max(hops for *_, hops in actual) >= 4


def test_earliest_arrivals(spark, railway):
    data_dir, events = railway
    routes = brute_force.get_routes(events)
    ((hub, _),) = Counter(
        row["station_code"] for route in routes for row in route
    ).most_common(1)
    expected = []
    routes_by_date = brute_force.group_by(
        routes, lambda rows: rows[0]["departure_date"]
    )
    for departure_date, journeys in routes_by_date.items():
        rides = [
            (
                boarding["station_code"],
                boarding["actual_time"],
                alighting["station_code"],
                alighting["actual_time"],
            )
            for route in journeys
            for boarding, alighting in combinations(
                filter(brute_force.is_served, route), 2
            )
            if (boarding["stop_type"], alighting["stop_type"])
            == ("DEPARTURE", "ARRIVAL")
            and None not in (boarding["actual_time"], alighting["actual_time"])
            and boarding["actual_time"] < alighting["actual_time"]
        ]
        initial_ready_at = {
            hub: datetime.combine(departure_date, time(6), ZoneInfo("Europe/Helsinki"))
        }
        earliest = {}
        for ride_count in count(1):
            previous = dict(earliest)
            ready_at = {
                code: arrived_at + timedelta(minutes=5)
                for code, (arrived_at, _) in earliest.items()
            }
            ready_at |= initial_ready_at
            for src, departed_at, dst, arrived_at in rides:
                if src in ready_at and departed_at >= ready_at[src]:
                    earliest[dst] = min(
                        earliest.get(dst, (arrived_at, ride_count)),
                        (arrived_at, ride_count),
                    )
            if earliest == previous:
                break
        expected += [
            (departure_date, code, *trip)
            for code, trip in earliest.items()
            if code != hub
        ]
    assert values(analysis.earliest_arrivals(spark, data_dir)) == sorted(expected)
    assert max(ride_count for *_, ride_count in expected) >= 3


def test_transfer_requires_five_minutes_and_can_beat_direct_train():
    def make_ride(train_number, src, departed_at, dst, arrived_at):
        rows = departure(src, actual_time=utc_time(departed_at)), arrival(
            dst, actual_time=utc_time(arrived_at)
        )
        return load(*rows, train_number=train_number)

    events_df = make_stop_events_df(
        *make_ride(1, "HUB", "03:59", "END", "04:10"),
        *make_ride(2, "HUB", "04:00", "END", "09:00"),
        *make_ride(3, "HUB", "04:00", "MID", "05:00"),
        *make_ride(4, "MID", "05:04:59", "END", "05:30"),
        *make_ride(5, "MID", "05:05", "END", "06:00"),
    )
    assert values(
        network.compute_earliest_arrivals(events_df, start_station="HUB")
    ) == [
        (DAY, "END", utc_time("06:00"), 2),
        (DAY, "MID", utc_time("05:00"), 1),
    ]


def test_earliest_arrivals_has_no_transfer_limit():
    def make_ride(index: int) -> list[dict]:
        boarding = departure(f"{index}", actual_time=after(600 * index))
        alighting = arrival(f"{index + 1}", actual_time=after(600 * index + 300))
        return load(boarding, alighting, train_number=index)

    events_df = make_stop_events_df(
        *(row for index in range(26) for row in make_ride(index))
    )
    assert values(network.compute_earliest_arrivals(events_df, "0"), "rides") == list(
        range(1, 27)
    )


def test_very_long_journey_counts_as_single_ride():
    pass_through_rows = [arrival("PASS", commercial_stop=False)] * 2500
    events_df = make_stop_events_df(
        *load(
            arrival("OLD", 5), departure("HUB"), *pass_through_rows, arrival("END", 5)
        )
    )
    assert values(network.compute_earliest_arrivals(events_df, "HUB")) == [
        (DAY, "END", after(300), 1)
    ]


def test_knock_on_chains(spark, railway):
    data_dir, events = railway
    late_arrivals = [
        row
        for row in brute_force.get_arrivals(events)
        if (row["difference_minutes"] or 0) > 3
    ]
    edges = [
        (brute_force.journey_of(left), brute_force.journey_of(right))
        for rows in brute_force.group_by(
            late_arrivals, lambda row: row["station_code"]
        ).values()
        for left, right in combinations_with_replacement(rows, 2)
        if abs(left["actual_time"] - right["actual_time"]) <= timedelta(minutes=15)
    ]
    first_late_at = {
        journey: min(row["actual_time"] for row in rows)
        for journey, rows in brute_force.group_by(
            late_arrivals, brute_force.journey_of
        ).items()
    }
    expected = [
        (
            *journey,
            *min(incident, key=lambda member: (first_late_at[member], member)),
            len(incident),
        )
        for incident in brute_force.connected_components(edges)
        for journey in incident
    ]
    assert values(analysis.knock_on_chains(spark, data_dir)) == sorted(expected)


def test_incident_propagates_across_stations_and_dates():
    def make_late_arrival(train_number, station_code, offset_seconds, **overrides):
        return arrival(
            station_code,
            4,
            train_number=train_number,
            actual_time=after(offset_seconds),
            **overrides,
        )

    events_df = make_stop_events_df(
        make_late_arrival(5, "AAA", 0),
        make_late_arrival(4, "AAA", 900),
        make_late_arrival(3, "AAA", 1800),
        make_late_arrival(3, "BBB", 50_000, stop_seq=1),
        make_late_arrival(2, "BBB", 50_900, departure_date=day(1)),
        make_late_arrival(1, "AAA", 2701),
    )
    incidents_df = network.find_knock_on_chains(get_current_arrivals(events_df))
    actual = values(incidents_df, "train_number", "lead_train", "incident_size")
    assert actual == [(1, 1, 1), (2, 5, 4), (3, 5, 4), (4, 5, 4), (5, 5, 4)]
