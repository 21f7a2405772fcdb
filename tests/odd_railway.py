"""Generate a small, random railway dataset covering the dirty data the input tables allow.

Every nullable field is sometimes null. Values cluster around business rule thresholds, timestamps
are coarse-grained to produce ties, and the dates span a DST transition and two month boundaries.
"""

import json
import math
from datetime import date, datetime, timedelta
from itertools import product
from random import Random

from tests.builders import (
    HEADER,
    make_responses,
    utc_time,
    make_cause,
    make_staged_file,
    make_station,
)

ROUTES = (
    ("HUB", "AAA", "BBB", "ÖRE"),
    ("ÖRE", "BBB", "AAA", "HUB"),
    ("HUB", "CCC", "DDD", "CCC", "HUB"),
    ("BBB", "DDD", "ｚ", "𝐳", "FAR"),
    ("AAA", "HUB", "UNL"),
    ("DDD", "NUL", "ZER"),
)
STATIONS = (
    make_station("HUB", "Keskus", 60.2, 24.9),
    make_station("AAA", "Äänelä", 60.4, 25.1),
    make_station("BBB", "Same", 60.6, 25.0),
    make_station("CCC", "Same", 60.6, 25.0),
    make_station("DDD", "", 61.0, 24.0),
    make_station("ÖRE", None, 62.0, 26.0),
    make_station("ｚ", " padded ", 63.0, 27.0),
    make_station("𝐳", 'The "End"', 63.5, 27.5),
    make_station("FAR", "Abroad", 65.0, 22.0, country="SE"),
    make_station("NUL", "Nowhere", None, 25.0, country=None),
    make_station("ZER", "Zero", 0.0, 0.0),
)
DELAYS = (0, 0, 0, 1, 2, 3, 3, 4, 4, 9, 10, 29, 30, -1, -2)
EDGE_CASE_DELAYS = (
    None,
    -10,
    -11,
    -15,
    -16,
    60,
    61,
    90,
    91,
    -60,
    -61,
    600,
    601,
    2**31 - 1,
    -(2**31),
)
EDGE_CASE_STATION_CODES = (None, "", "hub", " HUB ", "öre", "far")
CAUSE_CATEGORY_CODES = ("A", "B", "C", "D", "X", None)
CAUSE_DETAIL_CODES = ("A.1", "B.1", "C.1", "D.1", "X.1", None)
TRAIN_NUMBERS = (*range(1, 19), 0, -7, 2**40)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Return synthetic rows for every input table, keyed by table name."""
    rng = _EdgeCaseRandom(seed)
    return {
        "stop_events": rng.repeated(list(_generate_stop_events(rng))),
        "journeys": rng.repeated(list(_generate_journeys(rng))),
        "train_positions": rng.repeated(list(_generate_positions(rng))),
        "weather_readings": rng.repeated(list(_generate_weather(rng))),
        "feed_responses": list(_generate_responses(rng)),
        "staged_files": list(_generate_staged_files(rng)),
        "stations": list(STATIONS),
        "cause_categories": [
            {"category_code": code, "category_name": name}
            for code, name in {"A": "Track", "B": "Weather", "C": "", "D": None}.items()
        ],
        "cause_details": [
            {"detailed_category_code": code, "detailed_category_name": name}
            for code, name in {
                "A.1": "Points",
                "B.1": "Weather",
                "C.1": "",
                "D.1": None,
            }.items()
        ],
        "published_stats": [
            {
                "stat_month": date(2024, month, 1),
                "train_category": category,
                "published_on": date(2025, 1, revision),
                "published_pct": rng.usually(80.0 + month + revision, None, rate=0.3),
            }
            for month in (9, 10, 11)
            for category in ("Long-distance", "Cargo")
            for revision in (1, 2)
        ],
        "push_messages": rng.repeated(list(_generate_push_messages(rng))),
        "snapshot_responses": list(_generate_snapshot_responses(rng)),
    }


class _EdgeCaseRandom(Random):
    def usually(self, default, *alternatives, rate: float = 0.04):
        return self.choice(alternatives) if self.random() < rate else default

    def repeated(self, rows: list[dict]) -> list[dict]:
        """Return the rows in random order, with some duplicated and one heavily duplicated for skew."""
        rows = rows + self.sample(rows, len(rows) // 10) + [rows[1]] * (len(rows) // 2)
        return self.sample(rows, len(rows))


def _generate_header(rng: _EdgeCaseRandom, train_number: int) -> dict:
    base_header = HEADER | (
        {"train_type": "HL", "train_category": "Commuter"}
        if train_number % 4 == 0
        else {}
    )
    return {
        "train_number": train_number,
        "commuter_line_id": rng.usually(None, "", rate=0.01),
        **{
            name: rng.usually(value, None, True if value is False else "", rate=0.01)
            for name, value in base_header.items()
        },
    }


def _generate_timetable(
    rng: _EdgeCaseRandom, train_number: int, day: date, progress: float, odd_types: bool
) -> list[dict]:
    """Generate a journey's timetable rows, where ``progress`` is the fraction already completed."""
    route = ROUTES[train_number % len(ROUTES)]
    stops = [
        (code, stop_type) for code in route for stop_type in ("ARRIVAL", "DEPARTURE")
    ][1:-1]
    start = utc_time("02:30", day) + timedelta(
        minutes=25 * (train_number % 16) if train_number % 7 else 1140
    )
    rows = []
    for stop_seq, (code, stop_type) in enumerate(stops):
        scheduled = start + timedelta(minutes=5 * stop_seq)
        delay = rng.choice(DELAYS)
        actual = scheduled + timedelta(
            minutes=delay, seconds=rng.usually(0, 0.25, 1, rate=0.1)
        )
        is_completed = stop_seq < progress * len(stops)
        causes = [
            rng.usually(
                make_cause(
                    rng.choice(CAUSE_CATEGORY_CODES), rng.choice(CAUSE_DETAIL_CODES)
                ),
                None,
            )
            for _ in range(rng.choice((0, 0, 1, 2)))
        ]
        rows.append(
            {
                "station_code": rng.usually(code, *EDGE_CASE_STATION_CODES),
                "stop_type": rng.usually(
                    stop_type, None, "arrival", rate=0.04 * odd_types
                ),
                "commercial_stop": rng.usually(True, False, None, rate=0.1),
                "commercial_track": rng.choice(("1", "2", "", None)),
                "cancelled": rng.usually(False, True, None, rate=0.08),
                "scheduled_time": rng.usually(scheduled, None),
                "actual_time": rng.usually(actual, None) if is_completed else None,
                "difference_minutes": rng.usually(delay, *EDGE_CASE_DELAYS, rate=0.08),
                "causes": rng.usually(causes, None),
            }
        )
    return rows


def _generate_stop_events(rng: _EdgeCaseRandom):
    for day_offset in (*range(20), *range(22, 41)):
        day = date(2024, 10, 23) + timedelta(days=day_offset)
        for train_number in TRAIN_NUMBERS[:5] if day_offset == 30 else TRAIN_NUMBERS:
            for lag_days in rng.sample((0, 1, 9, 35), rng.choice((1, 1, 1, 2, 3))):
                common_fields = _generate_header(rng, train_number) | {
                    "departure_date": rng.usually(day, None, rate=0.01),
                    "ingested_at": utc_time("23:00", day)
                    + timedelta(days=lag_days, seconds=day_offset),
                }
                rows = _generate_timetable(
                    rng,
                    train_number,
                    day,
                    1 if lag_days else 0.5,
                    odd_types=day_offset % 3 == 0,
                )
                first_seq, step = rng.usually(
                    (0, 1), (-3, 1), (252, 1), (0, 300), rate=0.2
                )
                for index, row in enumerate(rng.usually(rows, rows[:1], [{}])):
                    stop_seq = first_seq + index * step
                    is_seq_null = not row or (index == 2 and rng.random() < 0.05)
                    yield common_fields | row | {
                        "stop_seq": None if is_seq_null else stop_seq
                    }


def _generate_timestamp_string(
    rng: _EdgeCaseRandom, timestamp: datetime | None
) -> str | None:
    if timestamp is None:
        return rng.usually(None, "")
    naive_iso = f"{timestamp:%Y-%m-%dT%H:%M:%S}"
    edge_cases = (
        f"{naive_iso}Z",
        f"{naive_iso}+02:00",
        naive_iso,
        naive_iso[:10],
        "soon",
        "2025-02-30T10:00:00.000Z",
    )
    return rng.usually(f"{naive_iso}.000Z", *edge_cases, rate=0.15)


def _stringify_timestamps(rng: _EdgeCaseRandom, row: dict) -> dict:
    return row | {
        name: _generate_timestamp_string(rng, row[name])
        for name in ("scheduled_time", "actual_time")
    }


def _generate_date_string(rng: _EdgeCaseRandom, day: date, rate: float) -> str | None:
    return rng.usually(
        str(day), None, "", "2025-02-30", "2025-13-01", "31.3.2025", rate=rate
    )


def _generate_journeys(rng: _EdgeCaseRandom):
    for day in (date(2025, 3, 29), date(2025, 3, 30), date(2025, 3, 31)):
        for train_number in TRAIN_NUMBERS:
            for minute in rng.sample(range(0, 180, 2), rng.randint(1, 6)):
                rows = _generate_timetable(
                    rng, train_number, day, rng.choice((0, 0.4, 0.6, 0.8, 1)), True
                )
                rows = [
                    rng.usually(_stringify_timestamps(rng, row), None, rate=0.01)
                    for row in rows
                ]
                yield _generate_header(rng, train_number) | {
                    "departure_date": _generate_date_string(rng, day, rate=0.06),
                    "fetched_at": utc_time("22:30", day) + timedelta(minutes=minute),
                    "running_currently": rng.choice((True, False, None)),
                    "journey_version": rng.usually(2**40 + minute, None),
                    "timetable_rows": rng.usually(rows, None, []),
                }


def _generate_positions(rng: _EdgeCaseRandom):
    report_id = 0
    for day in (date(2025, 3, 30), date(2025, 3, 31)):
        for train_number in (*TRAIN_NUMBERS, 77):
            observed_at, speed = utc_time("22:00", day), 0
            for _ in range(rng.randint(1, 50)):
                report_id += 1
                observed_at += timedelta(
                    seconds=rng.usually(120, 0, 60, 600, 600.5, 4000, rate=0.3)
                )
                speed = rng.usually(speed, 0, 0, 0, 59, 60, 139, 140, rate=0.25)
                lon = 25 + rng.gauss(0, 0.2)
                lat = 60.5 + rng.gauss(0, 0.1)
                edge_cases = (
                    None,
                    [],
                    [lon],
                    [None, lat],
                    [0.0, 0.0],
                    [-170.0, -45.0],
                    [lon, 95.0],
                )
                coordinates = rng.usually(
                    [lon, lat], [lon, lat, 9.0], *edge_cases, rate=0.15
                )
                yield {
                    "report_id": report_id,
                    "train_number": train_number,
                    "departure_date": _generate_date_string(rng, day, rate=0.03),
                    "observed_at": observed_at,
                    "speed": rng.usually(speed, None, -5, 2**31 - 1),
                    "geo_location": rng.usually({"coordinates": coordinates}, None),
                }


def _generate_weather(rng: _EdgeCaseRandom):
    for sensor_id, code in enumerate(("HUB", "HUB", "HUB", "AAA", "BBB", "CCC", None)):
        for step in rng.sample(range(41 * 8), 200):
            measurements = {
                "temperature_c": float(rng.randint(-5, 5)),
                "precipitation_mm": (
                    0.0 if code == "BBB" else rng.choice((0.0, 0.1, 0.7, 2.5))
                ),
                "snow_depth_cm": None if code == "CCC" else step / 40,
            }
            yield {
                "sensor_id": sensor_id,
                "station_code": code,
                "observed_at": utc_time("00:00", date(2024, 10, 23))
                + timedelta(hours=3 * step),
                **{
                    name: rng.usually(value, None, math.nan, math.inf, -math.inf)
                    for name, value in measurements.items()
                },
            }


def _generate_journeys_payload(rng: _EdgeCaseRandom, day: date) -> str | None:
    """Generate a day's journeys as JSON. Some payloads are deliberately truncated or not arrays."""
    documents = []
    for train_number in rng.choices(TRAIN_NUMBERS[:6], k=rng.randint(0, 3)):
        rows = [
            {
                "stationShortCode": row["station_code"],
                "type": row["stop_type"],
                "commercialStop": row["commercial_stop"],
                "scheduledTime": _generate_timestamp_string(rng, row["scheduled_time"]),
                "actualTime": _generate_timestamp_string(rng, row["actual_time"]),
                "differenceInMinutes": row["difference_minutes"],
                **rng.usually(
                    {"cancelled": row["cancelled"]}, {}, {"Novel": {"deep": 1}}
                ),
            }
            for row in _generate_timetable(
                rng, train_number, day, rng.choice((0.5, 1, 1)), True
            )
        ]
        documents.append(
            {
                "trainNumber": rng.usually(train_number, None),
                "departureDate": _generate_date_string(rng, day, rate=0.04),
                **rng.usually(
                    {"timeTableRows": rows}, {}, {"timeTableRows": []}, rate=0.1
                ),
            }
        )
    payload = json.dumps(documents, ensure_ascii=False, indent=rng.choice((None, 1)))
    return rng.usually(
        payload, payload[:-1], f"{payload} x", "", "null", "{}", None, rate=0.1
    )


def _generate_responses(rng: _EdgeCaseRandom):
    retry_sequences = (
        (429, 200),
        (429, 429, 200),
        (429, 429, 429, 200),
        (500, 200),
        (429, 404),
    )
    for feed_id in range(1, 5):
        for day in (date(2025, 3, day_of_month) for day_of_month in range(1, 31)):
            statuses = rng.usually(
                rng.usually((200,), *retry_sequences, rate=0.3), (), (429,), (None,)
            )
            yield from make_responses(
                day,
                *statuses,
                body=_generate_journeys_payload(rng, day),
                feed_id=feed_id,
            )


def _generate_staged_files(rng: _EdgeCaseRandom):
    stations_json = json.dumps(
        [{"stationShortCode": "HUB", "latitude": 60}, {"stationName": " Ö "}, {}]
    )
    invalid_filenames = (
        "trains_2025-02-30.json",
        "trains_.json",
        "Trains_2025-03-05.json",
        "notes.txt",
    )
    for feed_id, stations_payload in enumerate(
        (stations_json, stations_json[:-1], "[]", None, stations_json), start=2
    ):
        days = [
            date(2025, 3, day_of_month) for day_of_month in rng.sample(range(1, 31), 12)
        ]
        payloads = {
            day: _generate_journeys_payload(rng, day) for day in days
        } | dict.fromkeys(invalid_filenames, "[{}]")
        for name, payload in (payloads | {"stations.json": stations_payload}).items():
            age = timedelta(
                days=rng.choice((-1, 1, 14, 30)), seconds=rng.choice((-1, 0))
            )
            yield make_staged_file(
                name,
                payload,
                feed_id,
                written_at=utc_time("13:00", date(2025, 3, 31)) - age,
            )


def _generate_raw_position(rng: _EdgeCaseRandom, error_rate: float) -> dict:
    """Generate a position in the source API format. Some fields deliberately have the wrong type."""
    lon, lat = 25 + rng.random(), 60 + rng.random()
    observed_at = utc_time("23:00", date(2025, 3, 30)) + timedelta(
        minutes=rng.randrange(120)
    )
    coordinates = rng.usually([lon, lat], None, [lon], [None, lat], [0, 0], rate=0.2)
    invalid_fields = (
        {"speed": "12"},
        {"speed": 2**31},
        {"departureDate": 1},
        {"location": [lon, lat]},
    )
    return {
        "trainNumber": rng.usually(rng.choice(TRAIN_NUMBERS[:8]), None),
        "timestamp": _generate_timestamp_string(rng, observed_at),
        "speed": rng.usually(80, None),
        "location": rng.usually({"coordinates": coordinates}, None),
        **rng.usually({}, {"reportId": "unknown"}, *invalid_fields, rate=error_rate),
    }


def _generate_push_messages(rng: _EdgeCaseRandom):
    """Yield push messages, ending each connection with a deliberately truncated payload."""
    for channel_id, base_seq in enumerate((1, 2**33, -5)):
        edge_cases = (None, "", "ping", '{"notice": "restart"}', "{},{}", "[]")
        payloads = [
            rng.usually(json.dumps(_generate_raw_position(rng, 0.1)), *edge_cases)
            for _ in range(200)
        ]
        start = 0
        for connection_no in range(1, 5):
            end = start + rng.randint(5, 40)
            for offset in range(start, end + 1):
                yield {
                    "channel_id": channel_id,
                    "connection_no": connection_no,
                    "message_seq": base_seq + offset,
                    "received_at": utc_time("23:00", date(2025, 3, 30)),
                    "payload": (
                        payloads[offset] if offset < end else '{"trainNumber": 1'
                    ),
                }
            start = end + rng.choice((-3, 0, 1, 4))


def _generate_snapshot_responses(rng: _EdgeCaseRandom):
    def generate_raw_journey(train_number: int) -> dict:
        progress = rng.choice((0, 0.8, 0.8, 1))
        rows = [
            {
                "stationShortCode": row["station_code"],
                "commercialStop": row["commercial_stop"],
                "actualTime": _generate_timestamp_string(rng, row["actual_time"]),
                "differenceInMinutes": row["difference_minutes"],
            }
            for row in _generate_timetable(
                rng, train_number, date(2025, 3, 31), progress, True
            )
        ]
        return {
            "trainNumber": rng.usually(train_number, None),
            "trainType": rng.usually("IC", "HL", "ic", None, rate=0.3),
            "timeTableRows": rng.usually(rows, None, []),
        }

    def generate_raw_station(row: dict) -> dict:
        code = rng.usually(row["station_code"], None)
        latitude = rng.usually(row["latitude"], 0)
        return {
            "stationShortCode": code,
            "latitude": latitude,
            "longitude": row["longitude"],
        }

    for feed_id, minute in product(range(1, 5), range(0, 12, 2)):
        records_by_endpoint = dict.fromkeys(
            ("running_trains", "cause_categories", "cause_details"), []
        ) | {
            "today": [
                generate_raw_journey(n)
                for n in rng.choices(TRAIN_NUMBERS, k=rng.choice((0, 3, 25)))
            ],
            "positions": [
                _generate_raw_position(rng, 0.01) for _ in range(rng.choice((0, 12)))
            ],
            "stations": list(map(generate_raw_station, rng.choices(STATIONS, k=20))),
        }
        for endpoint, records in rng.sample(
            list(records_by_endpoint.items()), rng.usually(6, 5, rate=0.2)
        ):
            payload = json.dumps(records)
            yield {
                "feed_id": feed_id,
                "polled_at": utc_time("12:00", date(2025, 3, 31))
                + timedelta(minutes=minute),
                "endpoint": endpoint,
                "http_status": rng.usually(200, None, 429, 500, rate=0.08),
                "body": rng.usually(
                    payload, payload[:-1], "{}", "[null]", None, rate=0.08
                ),
            }
