"""Boundary tests for the catalog queries, using small inputs and hand-computed results."""

from datetime import date

import pytest

from stopclock.queries.catalog import QUERIES
from stopclock.schemas import INPUT_TABLES
from tests.builders import (
    DAY,
    add_file,
    after,
    ahead,
    arrival,
    utc_time,
    day,
    departure,
    load,
    passed,
    make_poll,
    make_position_report,
    make_staged_file,
    make_station,
    make_arrivals,
)
from tests.comparing import values

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables, leaving other inputs empty."""

    def run_query(query_name: str, **tables: list[dict]):
        for table in INPUT_TABLES:
            add_file(tmp_path, table, tables.get(table, []))
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def test_rollup_distinguishes_null_train_type_from_subtotal(run):
    rows = [arrival(delay=3), arrival(delay=4, departure_date=APRIL, train_type=None)]
    result_df = run("category_punctuality_rollup", stop_events=rows)
    columns = (
        "level",
        "train_type",
        "stat_month",
        "journey_count",
        "avg_delay_minutes",
    )
    assert values(result_df, *columns, "punctuality_pct") == [
        (0, None, None, 2, 3.5, 50),
        (1, None, None, 2, 3.5, 50),
        (2, None, None, 1, 4, 0),
        (2, "IC", None, 1, 3, 100),
        (3, None, APRIL, 1, 4, 0),
        (3, "IC", MARCH, 1, 3, 100),
    ]


def test_monthly_comparison_uses_latest_published_revision_even_if_null(run):
    revisions = [
        (MARCH, 40, 10.0),
        (MARCH, 41, 30.0),
        (APRIL, 60, 90.0),
        (APRIL, 61, None),
    ]
    published = [
        dict(
            zip(
                INPUT_TABLES["published_stats"].names,
                (month, "Long-distance", day(offset), pct),
            )
        )
        for month, offset, pct in revisions
    ]
    rows = make_arrivals([3, 4, None])
    result_df = run("monthly_vs_published", stop_events=rows, published_stats=published)
    assert values(
        result_df, "stat_month", "arrivals", "punctuality_pct", "gap_points"
    ) == [
        (MARCH, 3, 33.3, pytest.approx(3.3)),
        (APRIL, 0, None, None),
    ]


def test_section_matching_network_late_rate_splits_corridor(run):
    late_counts = {"AB": 4, "CB": 3, "CD": 2, "DE": 3, "EF": 0, "FG": 0}
    rows = [
        row
        for section_idx, ((start, end), late_count) in enumerate(late_counts.items())
        for n in range(10)
        for row in load(
            departure(start),
            arrival(end, 3 + (n < late_count)),
            train_number=10 * section_idx + n,
        )
    ]
    assert values(run("delay_corridors", stop_events=rows)) == [
        *((code, "A", 3, 2, 7) for code in "ABC"),
        *((code, "D", 2, 1, 3) for code in "DE"),
    ]


def test_weather_correlation_uses_local_dates_and_requires_ten_days(run):
    rows, readings = [], []
    for sensor_id, (code, num_days) in enumerate({"AAA": 10, "BBB": 9}.items()):
        for n in range(num_days):
            rows.append(
                arrival(code, 3 + n % 2, departure_date=day(n), stop_seq=sensor_id)
            )
            weather = {"temperature_c": -5.0 * (n % 2), "precipitation_mm": 1.0}
            midnight = {"observed_at": utc_time("22:00", day(n - 1))}
            readings.append(
                {"sensor_id": sensor_id, "station_code": code} | midnight | weather
            )
    result_df = run("weather_correlation", stop_events=rows, weather_readings=readings)
    assert values(result_df) == [("AAA", 10, pytest.approx(-1), None, None)]


def test_weekend_starts_at_local_midnight(run):
    rows = [
        arrival(delay=3, actual_time=utc_time("21:59")),
        arrival(delay=4, actual_time=utc_time("22:00"), train_number=2),
        departure(delay=9, actual_time=utc_time("23:00"), train_number=3),
    ]
    assert values(run("station_hourly_profile", stop_events=rows)) == [
        ("AAA", False, 23, 1, 0, 0, 100),
        ("AAA", True, 0, 1, 0, 1, 50),
        ("AAA", True, 1, 0, 1, 0, 50),
    ]


def test_field_census_counts_duplicate_json_key_once(run):
    json_by_date = {
        DAY: '[{"dup": 1, "dup": 2}, {}, 3]',
        day(1): '[{"dup": null}]',
        day(2): '[{"cut": 1',
    }
    result_df = run(
        "feed_field_census",
        staged_files=[make_staged_file(*item) for item in json_by_date.items()],
    )
    assert values(result_df) == [
        (DAY, "journey", "dup", 1, 0, 1, DAY),
        (day(1), "journey", "dup", 1, 1, 0, DAY),
    ]


def test_latest_day_preview_ignores_invalid_dates(run):
    journeys = [
        make_poll(ahead("OLD")),
        make_poll(ahead(None), ahead("BBB"), ahead("CCC"), fetched_at=after(1)),
        make_poll(train_number=2, timetable_rows=None),
        make_poll(departure_date="2024-13-01"),
    ]
    result_df = run("latest_day_preview", journeys=journeys)
    actual = values(
        result_df, "train_number", "total_stops", "first_stations", "day_journeys"
    )
    assert actual == [(1, 3, [None, "BBB"], 2), (2, 0, [], 2)]


def test_station_lookup_resolves_names_only_for_gold_stations(run):
    arrival_counts = {"AAA": 10, "BBB": 9, "CCC": 10}
    result_df = run(
        "station_name_lookup",
        journeys=[make_poll(*map(ahead, [*arrival_counts, None]))],
        stop_events=[
            row
            for code, n in arrival_counts.items()
            for row in make_arrivals([0] * n, code)
        ],
        stations=[
            make_station("AAA", " Aala"),
            make_station("BBB", "B"),
            make_station("CCC", "C", country="SE"),
        ],
    )
    assert values(result_df) == [
        ("AAA", True, " Aala"),
        ("BBB", False, "BBB"),
        ("CCC", True, "CCC"),
    ]


def test_delay_equal_to_threshold_is_on_time(run):
    result_df = run(
        "punctuality_by_threshold", stop_events=make_arrivals([2, 10, None])
    )
    actual = values(result_df, "threshold_minutes", "punctuality_pct")
    assert actual == list(enumerate([0, *[33.3] * 8, 66.7], start=1))


def test_weekday_punctuality_is_unweighted_mean_of_daily_rates(run):
    rows = make_arrivals([0, 9, 9]) + make_arrivals([0], departure_date=day(7))
    result_df = run("weekday_volume", stop_events=rows)
    assert values(result_df) == [(5, "Friday", False, 4, pytest.approx(66.65))]


def test_overview_includes_all_measured_stops_and_excludes_forecasts(run):
    rows = [
        *load(
            departure(delay=1, cancelled=True), arrival("BBB", 2, commercial_stop=False)
        ),
        arrival(delay=-5, departure_date=day(3)),
        arrival(delay=90, departure_date=day(9), actual_time=None),
    ]
    assert values(run("dataset_overview", stop_events=rows)) == [
        (2, 2, 3, DAY, day(3), 1.5)
    ]


def test_hotspots_treat_null_track_as_separate_group(run):
    rows = [
        *make_arrivals([3, 4, 4]),
        arrival(delay=4, train_number=9, commercial_track="1"),
    ]
    result_df = run("approx_late_hotspots", stop_events=rows)
    assert values(result_df) == [(1, "AAA", None, 14, 2, 3), (2, "AAA", "1", 14, 1, 3)]


def test_speed_window_includes_start_and_excludes_end(run):
    reports = [
        make_position_report(1, 0, speed=60),
        make_position_report(1, 0, speed=60),
        make_position_report(2, 300, speed=0),
    ]
    result_df = run("stream_speed_windows", train_positions=reports)
    assert values(result_df) == [
        (after(-600), 1, 1, 0, 1, 0, 60),
        (after(-300), 2, 1, 1, 1, 0, 60),
        (after(0), 2, 1, 1, 1, 0, 60),
        (after(300), 1, 1, 1, 0, 0, None),
    ]


def test_arrival_deduplication_key_includes_actual_time_but_not_delay(run):
    rows = [
        arrival(
            delay=delay,
            actual_time=after(seconds),
            ingested_at=utc_time("23:00", day(n)),
        )
        for n, (delay, seconds) in enumerate([(4, 3599), (3, 3599), (None, 3600)])
    ]
    assert values(run("stream_station_hourly", stop_events=rows)) == [
        ("AAA", after(0), None, 1, 1, 4),
        ("AAA", after(3600), None, 1, 0, None),
    ]


def test_alert_is_raised_once_and_closed_by_later_journey_completion(run):
    states = [
        (50, passed),
        (9, ahead),
        (10, ahead),
        (29, ahead),
        (29, passed),
        (30, ahead),
    ]
    journeys = [
        make_poll(passed("AAA", delay), make_last_stop("BBB"), fetched_at=after(n))
        for n, (delay, make_last_stop) in enumerate(states)
    ]
    result_df = run("stream_disruption_alerts", journeys=journeys)
    actual = values(
        result_df, "threshold_minutes", "raised_at", "delay_minutes", "closed_at"
    )
    assert actual == [(10, after(2), 10, after(4)), (30, after(5), 30, None)]


@pytest.mark.parametrize(
    "name, expected",
    [
        (
            "stream_push_feed",
            [(1, n, 7, None, after(0), None, None, None) for n in (10, 11)],
        ),
        ("push_feed_health", [(1, 2, 4, 2, 2, 2)]),
    ],
)
def test_truncated_message_is_counted_after_redelivery(run, name, expected):
    valid_json = '{"trainNumber": 7, "timestamp": "2024-03-15T14:00:00+02:00"}'
    # The last payload of each of the first two connections is deliberately truncated.
    connections = [
        {10: valid_json, 11: valid_json[:9]},
        {10: valid_json, 11: valid_json, 12: valid_json[:-1]},
        {15: "ping"},
    ]
    rows = [
        dict(
            zip(
                INPUT_TABLES["push_messages"].names,
                (1, connection_id, seq, after(0), payload),
            )
        )
        for connection_id, payloads in enumerate(connections, start=1)
        for seq, payload in payloads.items()
    ]
    assert values(run(name, push_messages=rows)) == expected
