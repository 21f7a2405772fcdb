"""Test the conversion of JSON payloads and files into bronze tables."""

import json
from pathlib import Path

import pyarrow.parquet as pq

from stopclock.operators import bronze
from stopclock.plans import bronze as jobs
from stopclock.sources import layout
from tests.builders import (
    DAY,
    ahead,
    utc_time,
    day,
    make_journey_document,
    make_staged_files_df,
    passed,
    make_poll,
    make_polls_df,
    make_staged_file,
)
from tests.comparing import get_data_file_mtimes, only, values

VALID_PAYLOAD = json.dumps([make_journey_document()])

# Synthetic payloads, deliberately malformed for the tests.
MALFORMED_PAYLOADS = {
    "cut off": VALID_PAYLOAD[:-1],
    "trailing text": f"{VALID_PAYLOAD} x",
    "two arrays": f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
    "lone object": VALID_PAYLOAD[1:-1],
    "single quotes": VALID_PAYLOAD.replace('"', "'"),
    "empty": "",
    "absent": None,
    "null": "null",
    "null journey": "[null]",
    "number for a journey": "[1]",
    "mistyped header": json.dumps(
        [make_journey_document(), make_journey_document(number="one")]
    ),
    "mistyped stop": json.dumps(
        [make_journey_document(), make_journey_document(delay="late")]
    ),
    "mistyped list": json.dumps([make_journey_document(timeTableRows="none")]),
    "list for a code": VALID_PAYLOAD.replace('"AAA"', "[1, 2]"),
    "flag for a code": VALID_PAYLOAD.replace('"AAA"', "\n true"),
    "number under an escaped name": VALID_PAYLOAD.replace(
        '"type": "ARRIVAL"', r'"t\u0079pe": 3'
    ),
    "object for a type": json.dumps([make_journey_document(trainType={"a": 1})]),
    "object with a repeated key for a type": '[{"trainType": {"a": 1, "a": 2}}]',
    "number for a cause": '[{"timeTableRows": [null, {"causes": [null, {"categoryCode": 1}]}]}]',
    "bare NaN": json.dumps([make_journey_document(novel=float("nan"))]),
    "impossible date": json.dumps(
        [make_journey_document(), make_journey_document(on="2024-02-30")]
    ),
}


def test_any_malformed_content_rejects_entire_file():
    valid_edge_cases = [
        make_journey_document(
            on=None, trainType=None, novel={"type": 1}, operatorShortCode="[1]"
        ),
        {},
    ]
    payloads = [
        *MALFORMED_PAYLOADS.values(),
        VALID_PAYLOAD,
        "[]",
        json.dumps(valid_edge_cases),
    ]
    parsed_df = bronze.parse_journey_files(
        make_staged_files_df(
            *(make_staged_file(DAY, payload, n) for n, payload in enumerate(payloads))
        )
    )
    report = values(bronze.file_report(parsed_df), "feed_id", "status", "records")
    assert [row[1:] for row in report] == [
        *[("rejected", None)] * len(MALFORMED_PAYLOADS),
        ("converted", 1),
        ("converted", 0),
        ("converted", 2),
    ]


def test_skips_files_without_exact_name_pattern_and_valid_date():
    names = [
        "trains_2024-02-30.json",
        f"trains_{DAY}.json.bak",
        "trains_.json",
        "stations.json",
    ]
    parsed_df = bronze.parse_journey_files(
        make_staged_files_df(*(make_staged_file(name, VALID_PAYLOAD) for name in names))
    )
    assert values(parsed_df, "status") == ["skipped"] * len(names)


def test_flattening_preserves_both_cancellation_flags_and_journeys_without_stops():
    flattened_df = bronze.flatten_journeys(
        make_polls_df(
            make_poll(
                passed("AAA", cancelled=True),
                ahead("BBB", actual_time="soon", cancelled=False),
            ),
            make_poll(train_number=2, train_cancelled=True),
            make_poll(train_number=3, timetable_rows=None),
        )
    )
    columns = (
        "train_number",
        "stop_seq",
        "train_cancelled",
        "cancelled",
        "actual_time",
    )
    assert values(flattened_df, *columns, "actual_reported") == [
        (1, 0, False, True, utc_time("08:35"), True),
        (1, 1, False, False, None, True),
        (2, None, True, None, None, False),
        (3, None, False, None, None, False),
    ]


def test_bronze_is_date_partitioned_zstd_parquet_with_nested_fields(warehouse):
    journey = make_journey_document()
    nested_fields = {"causes": [{"categoryCode": "A"}], "trainReady": {"source": "X"}}
    journey["timeTableRows"][0] |= nested_fields
    bronze_table = jobs.convert_journey_files(
        warehouse, make_staged_files_df(make_staged_file(DAY, [journey]))
    )

    (file,) = get_data_file_mtimes(bronze_table.path)
    assert file.startswith(f"file_date={DAY}/")
    assert (
        pq.read_metadata(Path(bronze_table.path, file))
        .row_group(0)
        .column(0)
        .compression
        == "ZSTD"
    )
    first_stop = only(bronze_table.read().filter("stop_seq = 0"))
    assert first_stop["causes"] == [
        {"category_code": "A", "detailed_category_code": None}
    ]
    assert first_stop["train_ready"]["ready_source"] == "X"


def test_rerun_overwrites_only_successfully_converted_files(warehouse):
    def make_staging_df(delay: int, *extra_files: dict):
        return make_staged_files_df(
            *(
                make_staged_file(file_date, [make_journey_document(delay=delay)])
                for file_date in (DAY, day(1))
            ),
            *extra_files,
        )

    bronze_table = jobs.convert_journey_files(
        warehouse,
        make_staging_df(1, make_staged_file(DAY, [make_journey_document(delay=2)], 2)),
    )
    other_partition_mtimes = get_data_file_mtimes(
        f"{bronze_table.path}/file_date={day(1)}"
    )
    jobs.convert_journey_files(
        warehouse,
        make_staging_df(9, make_staged_file(DAY, MALFORMED_PAYLOADS["cut off"], 2)),
        DAY,
    )

    arrivals_df = bronze_table.read().filter("stop_seq = 1")
    assert values(arrivals_df, "file_date", "feed_id", "difference_minutes") == [
        (DAY, 1, 9),
        (DAY, 2, 2),
        (day(1), 1, 1),
    ]
    assert (
        get_data_file_mtimes(f"{bronze_table.path}/file_date={day(1)}")
        == other_partition_mtimes
    )
    report_df = warehouse[layout.JOURNEY_FILE_REPORT].read()
    assert values(report_df, "feed_id", "status") == [(1, "converted"), (2, "rejected")]


def test_stations_are_stored_unchanged_and_failed_feeds_reported(warehouse):
    station_records = [
        {"stationShortCode": " ö ", "latitude": 60},
        {},
        {"stationShortCode": " ö "},
    ]
    staging_df = make_staged_files_df(
        make_staged_file("stations.json", station_records, 1),
        make_staged_file("stations.json", "[", 2),
        make_staged_file(DAY, [], 3),
    )
    stations_df = jobs.convert_station_files(warehouse, staging_df).read()
    assert values(stations_df, "entry_seq", "station_code", "latitude") == [
        (0, " ö ", 60.0),
        (1, None, None),
        (2, " ö ", None),
    ]
    assert values(
        warehouse[layout.STATION_FILE_REPORT].read(), "feed_id", "status"
    ) == [
        (1, "converted"),
        (2, "rejected"),
        (3, "missing"),
    ]


def test_rejects_station_files_with_type_mismatches():
    invalid_records = [
        {"latitude": "NaN"},
        {"latitude": float("inf")},
        {"latitude": "60"},
        {"type": 1},
        None,
    ]
    staging_df = make_staged_files_df(
        *(
            make_staged_file("stations.json", [record], n)
            for n, record in enumerate(invalid_records)
        )
    )
    assert values(bronze.parse_station_files(staging_df), "status") == [
        "rejected"
    ] * len(invalid_records)


def test_reconverting_polls_overwrites_only_target_partition(warehouse):
    def make_two_day_polls_df(*rows: dict):
        return make_polls_df(
            *(
                make_poll(*rows, departure_date=str(departure_date))
                for departure_date in (DAY, day(1))
            )
        )

    bronze_table = jobs.convert_polls(
        warehouse, make_two_day_polls_df(ahead("OLD"), ahead("OLD"))
    )
    initial_mtimes = get_data_file_mtimes(bronze_table.path)
    jobs.convert_polls(warehouse, make_polls_df(), DAY)
    assert get_data_file_mtimes(bronze_table.path) == initial_mtimes

    jobs.convert_polls(warehouse, make_two_day_polls_df(passed("NEW")), DAY)
    rows = values(bronze_table.read(), "departure_date", "station_code")
    assert rows == [(DAY, "NEW"), (day(1), "OLD"), (day(1), "OLD")]
    assert (
        len(get_data_file_mtimes(bronze_table.path).items() & initial_mtimes.items())
        == 1
    )


def test_quarantines_documents_with_invalid_dates(warehouse):
    journeys_df = make_polls_df(
        *(make_poll(departure_date=text) for text in ("2024-03-15", None, "2024-13-01"))
    )
    valid_df = jobs.quarantine_invalid_dates(warehouse, journeys_df)
    assert values(valid_df, "departure_date") == [None, "2024-03-15"]
    assert values(warehouse[layout.MISDATED_JOURNEYS].read(), "departure_date") == [
        "2024-13-01"
    ]
