"""Tests that quality checks detect injected errors and invalid loads never overwrite stored data."""

import pytest

from stopclock.operators import audits, stops
from stopclock.plans import quality
from stopclock.sources import layout
from tests.builders import (
    DAY,
    make_stop_events_df,
    arrival,
    utc_time,
    day,
    load,
    make_station,
    make_stations_df,
    make_arrivals,
)
from tests.comparing import only, values

CORRECTED_AT = utc_time("03:00", day(20))


def test_valid_data_passes_all_checks():
    report = quality.check_archive(
        make_stop_events_df(*make_arrivals([0] * 10)),
        make_stations_df(make_station("AAA")),
    )
    assert report.passed
    assert values(report.results, "failures") == [0] * 27


def test_invalid_day_does_not_overwrite_published_data(warehouse):
    dates = [day(offset) for offset in range(4)]
    initial_rows = [
        arrival("OLD", departure_date=departure_date) for departure_date in dates
    ]
    quality.publish_valid_days(warehouse, make_stop_events_df(*initial_rows))
    invalid_overrides = [
        {"stop_type": None},
        {"stop_type": "arrival"},
        {"train_type": "S"},
    ]
    reloaded_rows = [
        arrival("NEW", departure_date=departure_date) for departure_date in dates
    ] + [
        arrival(
            "NEW", departure_date=departure_date, ingested_at=CORRECTED_AT, **overrides
        )
        for departure_date, overrides in zip(dates, invalid_overrides)
    ]
    report_df = quality.publish_valid_days(
        warehouse, make_stop_events_df(*reloaded_rows)
    )

    assert values(report_df.filter("published"), "departure_date") == dates[3:]
    fact_rows = values(
        warehouse[layout.SILVER_FACT].read(), "departure_date", "station_code"
    )
    assert fact_rows == list(zip(dates, ["OLD", "OLD", "OLD", "NEW"]))
    assert values(
        warehouse[layout.QUALITY_GATE_VIOLATIONS].read(), "departure_date", "reasons"
    ) == [
        (dates[0], ["null_key"]),
        (dates[1], ["bad_type"]),
        *[(dates[2], ["header_conflict"])] * 2,
    ]


@pytest.mark.parametrize("broadcast_max_rows", [0, 100])
def test_flags_only_current_out_of_range_delays(monkeypatch, broadcast_max_rows):
    monkeypatch.setattr(stops, "BROADCAST_MAX_ROWS", broadcast_max_rows)
    correction = arrival(delay=5, train_number=4, ingested_at=CORRECTED_AT)
    events_df = make_stop_events_df(
        *make_arrivals([-61, -60, 600, 601, 999]), correction
    )
    violations_df = audits.implausible_delays(events_df)
    assert values(violations_df, "clock_minutes", "violation") == [
        (-61, "too_early"),
        (601, "too_late"),
    ]


def test_revision_audit_reconciles_row_counts():
    initial_rows = load(
        arrival("RING", 1), arrival("BBB", 1), arrival("RING", 1), arrival(None)
    )
    events_df = make_stop_events_df(
        *initial_rows, initial_rows[0], arrival("BBB", 7, ingested_at=CORRECTED_AT)
    )
    assert only(audits.revision_audit(events_df)) == {
        "departure_date": DAY,
        "bronze_rows": 6,
        "invalid_rows": 1,
        "repeated_rows": 1,
        "superseded_rows": 2,
        "fact_rows": 2,
        "reloaded_stops": 1,
        "revisited_stops": 1,
        "disputed_stops": 1,
    }


def test_orphan_stations_include_reason():
    stations_df = make_stations_df(
        make_station("ÖRE"), make_station("FAR", country="SE")
    )
    events_df = make_stop_events_df(*load(*map(arrival, ["ÖRE", " öre", "FAR", "XXX"])))
    assert values(
        audits.orphan_stations(events_df, stations_df), "station_code", "reason"
    ) == [
        (" öre", "misspelt"),
        ("FAR", "foreign"),
        ("XXX", "unlisted"),
    ]


def test_flags_low_volume_and_missing_days():
    rows = [
        row
        for offset, train_count in enumerate([6, 6, 0, 2, 2])
        for row in make_arrivals([0] * train_count, departure_date=day(offset))
    ]
    assert [
        row[1:] for row in values(audits.daily_volume(make_stop_events_df(*rows)))
    ] == [
        (6, None, "ok"),
        (6, 6, "ok"),
        (0, 6, "missing"),
        (2, 6, "low"),
        (2, 4, "ok"),
    ]
