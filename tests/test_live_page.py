"""Tests the live page for every recorded poll against a pure-Python reference implementation."""

import json
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import ArrayType, DataType, IntegerType, StructType

from stopclock.queries.live import live_refresh
from stopclock.schemas import LIVE_RECORDS
from stopclock.sources import layout
from tests.brute_force import group_by
from tests.comparing import values

JSON_TYPES = {"string": [str], "boolean": [bool], "double": [int, float], "long": [int]}


def is_well_typed(value, dtype: DataType) -> bool:
    if value is None:
        return True
    if isinstance(dtype, StructType):
        field_checks = (
            is_well_typed(value.get(field.name), field.dataType) for field in dtype
        )
        return type(value) is dict and all(field_checks)
    if isinstance(dtype, ArrayType):
        return type(value) is list and all(
            is_well_typed(item, dtype.elementType) for item in value
        )
    if isinstance(dtype, IntegerType):
        return type(value) is int and -(2**31) <= value < 2**31
    return type(value) in JSON_TYPES[dtype.typeName()]


def parse_response(response: dict) -> list | None:
    try:
        items = json.loads(response["body"] or "")
    except ValueError:
        return None
    schema = ArrayType(LIVE_RECORDS[response["endpoint"]].json)
    matches_schema = items is not None and is_well_typed(items, schema)
    return (
        items
        if response["http_status"] == 200 and matches_schema and None not in items
        else None
    )


def reference_live_page(payloads: dict) -> list[tuple]:
    if payloads.get("today") is None:
        return [("unknown", *[None] * 5)]
    stations = payloads.get("stations") or []
    geocoded_stations = {
        s.get("stationShortCode")
        for s in stations
        if s.get("latitude") and s.get("longitude")
    }
    delays, stop_counts, positions = {}, {}, {}
    for journey in payloads["today"]:
        train_number, rows = journey.get("trainNumber"), journey.get(
            "timeTableRows"
        ) or [{}]
        measured_rows = [row for row in rows if row.get("actualTime")]
        max_delay = max(
            (row.get("differenceInMinutes") or 0 for row in measured_rows), default=0
        )
        if (
            train_number is not None
            and max_delay >= 10
            and not rows[-1].get("actualTime")
        ):
            delays[train_number] = max(max_delay, delays.get(train_number, 0))
        commercial_stops = {
            row.get("stationShortCode") for row in rows if row.get("commercialStop")
        } - {None}
        stop_counts[train_number] = len(commercial_stops & geocoded_stations) * (
            journey.get("trainType") in "IC S P MUS AE".split()
        )
    for position in payloads.get("positions") or []:
        lon, lat, *_ = ((position.get("location") or {}).get("coordinates") or []) + [
            None
        ] * 2
        if None not in (position.get("trainNumber"), lon, lat):
            positions[position["trainNumber"]] = (lat, lon)
    severe_count = sum(delay >= 30 for delay in delays.values())
    status = "alert" if severe_count >= 3 else "warning" if delays else "ok"
    return [
        (
            status,
            train_number,
            delays.get(train_number),
            *positions.get(train_number, [None] * 2),
            stop_counts.get(train_number, 0),
        )
        for train_number in sorted({*delays, *positions})
    ] or [(status, *[None] * 5)]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_live_page_matches_reference_and_reports_failed_endpoints(
    spark, request, warehouse, folder
):
    data_dir = request.getfixturevalue(folder)
    responses = pq.read_table(f"{data_dir}/snapshot_responses.parquet").to_pylist()
    expected_rows, expected_failures = [], []
    for poll_key, poll_responses in sorted(
        group_by(responses, itemgetter("feed_id", "polled_at")).items()
    ):
        payloads = {
            response["endpoint"]: parse_response(response)
            for response in poll_responses
        }
        expected_rows += [(*poll_key, *row) for row in reference_live_page(payloads)]
        expected_failures += [
            (*poll_key, endpoint)
            for endpoint in sorted(LIVE_RECORDS)
            if payloads.get(endpoint) is None
        ]
    assert values(live_refresh(spark, data_dir, warehouse=warehouse)) == expected_rows
    failures_df = warehouse[layout.LIVE_VIEWS["failures"]].read()
    assert values(failures_df, "feed_id", "polled_at", "endpoint") == expected_failures
