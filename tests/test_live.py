"""Test the live views with synthetic polls and position reports."""

import pytest

from stopclock.operators import disruptions, live_map, positions
from stopclock.operators.polls import build_header_history
from tests.builders import (
    DAY,
    after,
    ahead,
    make_cause,
    make_cause_names,
    day,
    passed,
    make_poll,
    make_polls_df,
    make_position_report,
    make_positions_df,
    make_station,
    make_stations_df,
)
from tests.comparing import only, values


def make_running_states(*delays: int, **fields):
    """Build journey states with one running train per delay."""
    rows = [
        make_poll(passed("AAA", delay, **fields), ahead("BBB"), train_number=number)
        for number, delay in enumerate(delays)
    ]
    return disruptions.journey_states(make_polls_df(*rows))


def test_journey_is_running_from_first_measurement_until_final_stop():
    journeys_df = make_polls_df(
        make_poll(
            passed("AAA", 7), passed("BBB", None), ahead("CCC", 40), ahead("DDD")
        ),
        make_poll(train_number=2),
        make_poll(
            ahead("AAA", actual_time=""),
            ahead("BBB"),
            train_number=3,
            running_currently=True,
        ),
        make_poll(passed("AAA"), ahead("BBB"), train_number=4),
        make_poll(passed("AAA"), passed("BBB"), train_number=4, fetched_at=after(1)),
    )
    actual = values(
        disruptions.get_running_journeys(disruptions.journey_states(journeys_df))
    )
    assert actual == [("2024-03-15", 1, "IC1", "AAA", "DDD", 7, "AAA", 0, "CCC")]


def test_disruption_cause_comes_from_latest_new_max_delay_with_a_cause():
    journey = make_poll(
        passed("AAA", 5, causes=[make_cause("A"), make_cause("C")]),
        passed("BBB", 12, causes=[]),
        passed("CCC", 12, causes=[make_cause("B")]),
        passed("DDD", 8, causes=[make_cause("C")]),
        ahead(None, 40),
    )
    board_df = disruptions.disruption_board(
        disruptions.journey_states(make_polls_df(journey)),
        make_stations_df(make_station("AAA", None), make_station("BBB", "Beeta")),
        make_cause_names({"A": "Track", "B": "Weather", "C": "Crew"}, {}),
    )
    assert values(board_df) == [
        ("2024-03-15", 1, 1, "IC1", 12, "Track", "Beeta", "AAA", "")
    ]


@pytest.mark.parametrize(
    "categories, details, expected",
    [
        ({"A": "Track"}, {"A.1": "Points"}, "Points"),
        ({"A": "Track"}, {"A.1": ""}, "Track"),
        ({}, {}, ""),
    ],
)
def test_cause_name_falls_back_from_detail_to_category(categories, details, expected):
    states_df = make_running_states(10, causes=[make_cause("A", "A.1")])
    result_df = disruptions.get_disrupted_journeys(
        states_df, make_cause_names(categories, details)
    )
    assert values(result_df, "cause") == [expected]


@pytest.mark.parametrize(
    "delays, expected",
    [
        ([], "unknown"),
        ([9], "ok"),
        ([10, 29, 30, 30], "warning"),
        ([30, 30, 30], "alert"),
    ],
)
def test_traffic_status(delays, expected):
    assert (
        only(disruptions.traffic_status(make_running_states(*delays), DAY))["status"]
        == expected
    )


def test_reverted_header_starts_new_validity_period():
    train_types = ["IC", "IC", None, "", "IC"]
    rows = [
        make_poll(train_type=train_type, fetched_at=after(2500 * n))
        for n, train_type in enumerate(train_types)
    ]
    history_df = build_header_history(make_polls_df(*rows, *rows))
    assert values(history_df, "period_no", "train_type", "polls", "valid_to") == [
        (1, "IC", 2, after(5000)),
        (2, None, 1, after(7500)),
        (3, "", 1, after(10000)),
        (4, "IC", 1, None),
    ]


def test_markers_use_latest_report_and_same_day_journey():
    positions_df = make_positions_df(
        make_position_report(2, speed=90),
        make_position_report(1, speed=10),
        make_position_report(3, train_number=77),
        make_position_report(4, train_number=5),
        make_position_report(5, 60, train_number=5, geo_location=None),
    )
    journeys_df = make_polls_df(
        make_poll(passed("AAA"), ahead("BBB")),
        make_poll(train_number=77, departure_date=str(day(-1))),
    )
    result_df = live_map.live_positions(
        positions_df, journeys_df, make_stations_df(make_station("AAA", "Aala")), DAY
    )
    assert values(result_df) == [
        (1, "IC1", 90, "Aala", "BBB", "10:31", 60, 25),
        (77, "77", 80, "", "", "", 60, 25),
    ]


def test_route_uses_first_commercial_stop_per_station_with_valid_coordinates():
    latitudes = {"AAA": 60.0, "BBB": 60.5, "ZER": 0.0, "END": 61.0}
    stations_df = make_stations_df(
        *(make_station(code, lat=lat) for code, lat in latitudes.items())
    )
    rows = [
        passed("AAA", 4),
        passed("AAA", 20),
        passed("BBB", commercial_stop=None),
        passed("ZER"),
        ahead("END"),
    ]
    journeys_df = make_polls_df(
        make_poll(*rows), make_poll(*rows, train_number=2, train_type="HL")
    )
    route_stops_df = live_map.route_stops(journeys_df, stations_df, stations_df)
    assert values(
        route_stops_df, "train_number", "stop_seq", "delay_band", "time_text"
    ) == [
        (1, 0, "minor", "10:35 (+4 min)"),
        (1, 4, "upcoming", "10:31"),
    ]
    positions_df = make_positions_df(
        make_position_report(1), make_position_report(2, train_number=2)
    )
    matched_routes_df = live_map.build_train_routes(
        positions_df, journeys_df, stations_df, DAY, label="IC1"
    )
    assert only(matched_routes_df)["route_line"] == [[60, 25], [61, 25]]


def test_stationary_trains_can_be_filtered_out():
    positions_df = make_positions_df(
        *(
            make_position_report(n, speed=speed)
            for n, speed in enumerate([None, -1, 0, 1])
        )
    )
    assert values(
        positions.classify_train_movement(positions_df, hide_standing=True), "speed"
    ) == [1]


def test_clusters_merge_adjacent_cells_and_split_at_higher_zoom():
    longitudes = [25.0, 25.3, 25.6, 27.0]
    positions_df = make_positions_df(
        *(
            make_position_report(n, train_number=n, lon=lon)
            for n, lon in enumerate(longitudes)
        )
    )
    result_df = live_map.cluster_markers(positions_df, zooms=[4, 16])
    clusters = values(result_df, "zoom", "train_number", "cluster_id")
    assert [cluster for *_, cluster in clusters] == [0, 0, 0, 3, 0, 1, 2, 3]


def test_standstill_requires_five_minutes_without_long_reporting_gap():
    speeds = {0: 0, 150: None, 300: 0, 901: 0, 1200: 0, 1201: 5, 1202: 0}
    positions_df = make_positions_df(
        *(
            make_position_report(seconds, seconds, speed)
            for seconds, speed in speeds.items()
        )
    )
    standstills_df = positions.detect_standstills(positions_df)
    assert values(standstills_df, "started_at", "ended_at", "reports") == [
        (after(0), after(300), 2)
    ]


def test_trip_distance_skips_reports_without_valid_coordinates():
    positions_df = make_positions_df(
        make_position_report(1),
        make_position_report(2, 4000, lon=0.0),
        make_position_report(3, 9000, lat=61.0),
        make_position_report(1),
    )
    trip = only(positions.compute_trip_stats(positions_df))
    assert (trip["reports"], trip["located_reports"], trip["longest_gap_seconds"]) == (
        3,
        2,
        5000,
    )
    assert trip["distance_km"] == pytest.approx(111.194927)


def test_asof_join_ignores_polls_after_report_time():
    journeys_df = make_polls_df(
        make_poll(passed("AAA", 2)), make_poll(passed("BBB", 5), fetched_at=after(9000))
    )
    positions_df = make_positions_df(
        make_position_report(1, -1),
        make_position_report(2, 0),
        make_position_report(3, 8999),
        make_position_report(4, 9000),
    )
    report_delays = values(
        positions.join_delay_as_of_report(positions_df, journeys_df),
        "report_id",
        "delay_minutes",
    )
    assert report_delays == [(1, None), (2, 2), (3, 2), (4, 5)]
