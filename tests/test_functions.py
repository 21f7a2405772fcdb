"""Test column expressions on boundary values and edge cases."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stopclock.functions import bitmaps, clock, geo, labels, measures, timetable
from tests.builders import DAY, utc_time, evaluate, make_df
from tests.comparing import only, values


def test_parse_date_accepts_only_valid_iso_dates():
    date_strings = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        " 2024-02-29",
        "2024-02-29\n",
        "",
        None,
    ]
    assert (
        evaluate(clock.parse_date("x"), date_strings, "string")
        == [date(2024, 2, 29)] + [None] * 6
    )
    assert evaluate(clock.is_bad_date("x"), date_strings, "string") == [False] + [
        True
    ] * 5 + [False]


def test_parse_instant_requires_time_and_timezone():
    valid = [
        "2024-03-15T06:24:30Z",
        "2024-03-15T06:24:30.000Z",
        "2024-03-15T08:24:30+02:00",
    ]
    invalid = [
        "2024-03-15T06:24:30",
        "2024-03-15",
        "2024-03-15T25:00:00Z",
        "x",
        "",
        None,
    ]
    parsed = evaluate(clock.parse_instant("x"), valid + invalid, "string")
    assert parsed == [utc_time("06:24:30")] * len(valid) + [None] * len(invalid)


def test_parse_instant_allows_omitted_seconds():
    timestamp_strings = [
        "2024-03-15T08:24+02:00",
        "2024-03-15T06:24Z",
        "2024-03-15T06:24",
    ]
    assert evaluate(clock.parse_instant("x"), timestamp_strings, "string") == [
        utc_time("06:24"),
        utc_time("06:24"),
        None,
    ]


@pytest.fixture(params=["UTC", "America/Los_Angeles"])
def any_session_zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_local_time_handles_dst_in_any_session_timezone(any_session_zone):
    dst_start = date(2024, 3, 31)
    dst_end = date(2024, 10, 27)
    instants = [
        utc_time("00:59", dst_start),
        utc_time("01:00", dst_start),
        utc_time("00:30", dst_end),
        utc_time("01:30", dst_end),
    ]
    local_times = evaluate(clock.local_clock("x"), instants, "timestamp")
    assert local_times == ["02:59", "04:00", "03:30", "03:30"]
    assert evaluate(clock.local_hour("x"), instants, "timestamp") == [2, 4, 3, 3]
    assert evaluate(clock.local_date("x"), [utc_time("22:00")], "timestamp") == [
        date(2024, 3, 16)
    ]
    morning_instants = evaluate(
        clock.local_instant("x", 6), [dst_start, dst_end], "date"
    )
    assert morning_instants == [
        utc_time("03:00", dst_start),
        utc_time("04:00", dst_end),
    ]


def test_ratios_use_half_up_rounding():
    assert evaluate(measures.ratio("x", lit(40), decimals=2), [23, 0], "long") == [
        0.58,
        0.0,
    ]
    assert evaluate(measures.percentage(lit(1), "x"), [16, 3, 0], "long") == [
        6.3,
        33.3,
        None,
    ]


def test_keys_and_labels():
    df = make_df(
        [(29, DAY, "AAA", "ARRIVAL", "IC"), (7, DAY, "AAA", None, None)],
        "train_number long, departure_date date, station_code string, stop_type string,"
        " train_type string",
    )
    assert values(
        df.select(labels.train_label(), labels.train_key(), labels.stop_id())
    ) == [
        ("7", "7_2024-03-15", None),
        ("IC29", "29_2024-03-15", "29_2024-03-15_AAA_ARRIVAL"),
    ]


def test_speed_and_delay_band_boundaries():
    speed_bands = evaluate(labels.speed_band("x"), [None, -5, 59, 60, 139, 140], "int")
    assert speed_bands == ["slow", "slow", "slow", "medium", "medium", "fast"]
    delay_bands = evaluate(labels.delay_band("x"), [None, -1, 0, 1, 9, 10], "int")
    assert delay_bands == [None, "on_time", "on_time", "minor", "minor", "major"]


def test_format_stop_time_adds_plus_sign_only_for_positive_delay():
    time_text_expr = labels.format_stop_time(lit("10:31"), lit("10:35"), "x")
    formatted_times = evaluate(time_text_expr, [4, 0, -1], "int")
    assert formatted_times == ["10:35 (+4 min)", "10:35 (0 min)", "10:35 (-1 min)"]
    upcoming_text_expr = labels.format_stop_time(lit("10:31"), "x", lit(4))
    assert evaluate(upcoming_text_expr, [None], "string") == ["10:31"]


def test_great_circle_distance():
    distance = geo.distance_km(geo.point(lit(0.0), lit(0.0)), geo.point(lit(0.0), "x"))
    actual = evaluate(distance, [0.0, 1.0, 180.0], "double")
    assert actual == pytest.approx([0, 111.194927, 20015.086796])


def test_timetable_state():
    delay_arrays = [
        None,
        [],
        [None, None],
        [5, None],
        [5, 12, 12, None, 3, None],
        [None, -1],
    ]

    def evaluate_on_delays(build_expr):
        return evaluate(build_expr("x"), delay_arrays, "array<int>")

    assert evaluate_on_delays(timetable.is_running) == [
        False,
        False,
        False,
        True,
        True,
        False,
    ]
    assert evaluate_on_delays(timetable.worst_index) == [None, None, None, 0, 1, None]
    assert evaluate_on_delays(timetable.last_measured_index) == [
        None,
        None,
        None,
        0,
        4,
        1,
    ]


def test_bitmap_distinct_count_includes_null():
    numbers = [None, None, 0, 0, 63, 64, -1, -64, -65, 2**31 - 1, -(2**31), 5]
    grouped_by_word = make_df([(number,) for number in numbers], "x int").groupBy(
        bitmaps.word_index("x")
    )
    counts_df = grouped_by_word.agg(
        bitmaps.count_distinct_in_word("x", where=~col("x").eqNullSafe(5)).alias("n")
    )
    assert only(counts_df.agg(F.sum("n").alias("n"))) == {"n": len(set(numbers)) - 1}
