"""Test the route, train, cause, forecast and weather operators against hand-computed results."""

from datetime import date

import pytest

from stopclock.operators import causes, forecasts, journeys, routes, trains, weather
from stopclock.operators.stops import get_current_arrivals
from tests.builders import (
    DAY,
    after,
    make_stop_events_df,
    arrival,
    utc_time,
    make_cause,
    make_cause_names,
    day,
    departure,
    load,
    table,
)
from tests.comparing import only, values

EARLIER = utc_time("10:00")


def run(number: int, *delays: int, **overrides) -> list[dict]:
    """Build the four stop events of a journey from AAA to CCC via BBB, with one delay each."""
    event_specs = zip((departure, arrival) * 2, ("AAA", "BBB", "BBB", "CCC"), delays)
    return load(
        *(make_event(code, delay) for make_event, code, delay in event_specs),
        train_number=number,
        **overrides,
    )


def test_journey_rows_use_latest_load_and_preserve_order_across_blocks():
    rows = [
        arrival(f"S{position}", stop_seq=position) for position in (-1, 255, 256, 9000)
    ]
    incomplete_rows = [arrival(None, stop_seq=300), arrival(stop_seq=None)]
    superseded_row = arrival("OLD", ingested_at=EARLIER)
    route_df = journeys.journey_rows(
        make_stop_events_df(*rows, *rows, *incomplete_rows, superseded_row)
    )
    assert values(
        route_df, "place", "previous.station_code", "origin", "destination"
    ) == [
        (position, previous_station, "S-1", "S9000")
        for position, previous_station in enumerate(
            [None, "S-1", "S255", "S256"], start=1
        )
    ]


def test_latest_load_without_stops_supersedes_earlier_loads():
    events_df = make_stop_events_df(
        *run(1, 0, 5, 5, 5, ingested_at=EARLIER), arrival(None, stop_seq=None)
    )
    assert journeys.journey_rows(events_df).isEmpty()
    assert routes.route_punctuality(events_df).isEmpty()
    assert only(trains.build_cancellation_report(events_df))["without_stops"] == 1


def test_delay_onset_peak_and_recovery():
    events_df = make_stop_events_df(
        *run(1, 0, 6, 5, 3), *run(2, 0, 4, 4, 4), *run(3, 0, 0, 0, 11)
    )
    assert [row[2:] for row in values(routes.compute_delay_onset(events_df))] == [
        ("BBB", 2, 1, pytest.approx(200 / 3), 1),
        ("CCC", 1, 0, pytest.approx(100 / 3), 2),
    ]
    profile = values(routes.route_delay_profile(events_df), "station_code", "peaks")
    assert profile == [("BBB", 2), ("CCC", 1)]
    assert values(routes.compute_leg_delay_gain(events_df))[1] == (
        "BBB",
        "CCC",
        3,
        1,
        1,
        3,
        11,
        0,
    )
    assert values(routes.route_punctuality(events_df)) == [
        ("AAA", "CCC", 3, 3, 33.3, 6, 4)
    ]


def test_overstay_requires_dwell_more_than_one_minute_over_schedule():
    events_df = make_stop_events_df(*run(1, 0, 0, 1, 1), *run(2, 0, 0, 2, 2))
    assert values(routes.compute_station_dwell(events_df)) == [("BBB", 2, 0, 90, 90, 1)]


def test_late_streak_spans_non_service_days_and_resets_when_on_time():
    final_delays = {0: 4, 1: 9, 5: 4, 6: 3, 7: 4, 8: 4}
    rows = [
        arrival(delay=delay, departure_date=day(n)) for n, delay in final_delays.items()
    ]
    assert values(trains.find_late_streaks(make_stop_events_df(*rows))) == [
        (1, DAY, day(5), 3, 9, False)
    ]


def test_typical_arrival_time_after_midnight_ignores_dst_transition():
    overnight_arrival = arrival(
        departure_date=date(2024, 10, 26),
        actual_time=utc_time("03:00", date(2024, 10, 27)),
    )
    times = only(
        trains.compute_typical_arrival_times(
            get_current_arrivals(make_stop_events_df(overnight_arrival)), min_days=1
        )
    )
    assert times["median_seconds"] == (24 + 5) * 3600


def test_delay_by_cause_uses_first_cause_of_delayed_rows_and_groups_by_name():
    rows = load(
        departure("AAA", 2, causes=[make_cause("A"), make_cause("C")]),
        arrival("BBB", 5, causes=[make_cause("B", "B.1")]),
        arrival("CCC", 0, causes=[make_cause("C")]),
    )
    cause_names = make_cause_names({"A": "Weather", "C": "Crew"}, {"B.1": "Weather"})
    result_df = causes.delay_by_cause(make_stop_events_df(*rows, *rows), cause_names)
    assert values(result_df) == [("Weather", "AAA", "CCC", 14, 2, 1, 7, 1)]


def test_forecast_is_compared_with_actual_for_same_station_visit():
    forecast_rows = load(
        arrival("RING", 1), arrival("RING", 4), actual_time=None, ingested_at=EARLIER
    )
    actual_rows = load(arrival("RING", 0), arrival("RING", 10))
    result_df = forecasts.compute_forecast_accuracy(
        make_stop_events_df(*forecast_rows, *forecast_rows, *actual_rows)
    )
    assert values(result_df) == [(120, 1, -6, 6, 1, 100)]


def make_weather_reading(
    observed_at, temperature: float, precipitation: float, sensor_id: int = 1
) -> dict:
    return {
        "sensor_id": sensor_id,
        "station_code": "AAA",
        "observed_at": observed_at,
        "temperature_c": temperature,
        "precipitation_mm": precipitation,
    }


def test_weather_uses_lowest_sensor_id_and_expires_after_six_hours():
    readings = [
        make_weather_reading(after(0), -1, 0.5),
        make_weather_reading(after(0), 9, 0, sensor_id=2),
    ]
    offsets = (-1, 0, 6 * 3600, 6 * 3600 + 1)
    rows = [
        arrival(train_number=seconds, actual_time=after(seconds)) for seconds in offsets
    ]
    result_df = weather.weather_punctuality(
        get_current_arrivals(make_stop_events_df(*rows)),
        table("weather_readings", readings),
    )
    assert values(result_df, "weather", "arrivals") == [("snowfall", 2), ("unknown", 2)]


@pytest.mark.parametrize(
    "days, expected",
    [
        ([(0, 0), (-5, 1), (2, 3), (-8, 0)], pytest.approx((1, -2, 3, 1))),
        ([(0, 0), (1, 2), (2, 4), (3, 6)], (None,) * 4),
    ],
)
def test_regression_recovers_coefficients_unless_features_are_collinear(days, expected):
    readings = [
        make_weather_reading(utc_time("12:00", day(n)), *features)
        for n, features in enumerate(days)
    ]
    delays = [
        1 - 2 * temperature + 3 * precipitation for temperature, precipitation in days
    ]
    rows = [
        arrival(delay=delay, departure_date=day(n)) for n, delay in enumerate(delays)
    ]
    fit_df = weather.fit_delay_regression(
        get_current_arrivals(make_stop_events_df(*rows)),
        table("weather_readings", readings),
        min_arrivals=4,
    )
    assert values(fit_df, "intercept", "per_degree", "per_mm", "r_squared") == [
        expected
    ]
