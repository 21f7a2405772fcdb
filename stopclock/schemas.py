"""Schemas and key columns for the feeds, input tables and warehouse tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

JOURNEY_KEY = ("train_number", "departure_date")
STOP_KEY = (*JOURNEY_KEY, "station_code", "stop_type")
FILE_KEY = ("feed_id", "file_name")
POLL_KEY = ("feed_id", "polled_at")
HEADER_COLUMNS = (
    "operator_code",
    "train_type",
    "train_category",
    "commuter_line_id",
    "timetable_type",
    "train_cancelled",
)

_STRING = StringType()
_BOOLEAN = BooleanType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIMESTAMP = TimestampType()


def get_lookup_join_key(lookup: DataFrame, code_col: str) -> list[str]:
    """Return a lookup table's join key: any poll key columns it has, followed by ``code_col``."""
    return [*(name for name in POLL_KEY if name in lookup.columns), code_col]


class FeedType(NamedTuple):
    """A nested data type defined with both table field names and the feed's JSON field names.

    Both versions have the same field order, so either can be cast to the other.
    """

    table: DataType
    json: DataType


def _build_struct_type(*fields: tuple[str, str, DataType | FeedType]) -> FeedType:
    table_schema = StructType()
    json_schema = StructType()
    for name, json_name, field_type in fields:
        field_type = (
            field_type
            if isinstance(field_type, FeedType)
            else FeedType(field_type, field_type)
        )
        table_schema.add(name, field_type.table)
        json_schema.add(json_name, field_type.json)
    return FeedType(table_schema, json_schema)


def _build_array_type(element_type: FeedType) -> FeedType:
    return FeedType(ArrayType(element_type.table), ArrayType(element_type.json))


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def _get_column_types(record_type: FeedType, *names: str) -> dict[str, DataType]:
    return {
        name: record_type.table[name].dataType
        for name in names or record_type.table.names
    }


CAUSE = _build_struct_type(
    ("category_code", "categoryCode", _STRING),
    ("detailed_category_code", "detailedCategoryCode", _STRING),
)
TRAIN_READY = _build_struct_type(
    ("ready_source", "source", _STRING),
    ("accepted", "accepted", _BOOLEAN),
    ("ready_time", "timestamp", _STRING),
)
STOP = _build_struct_type(
    ("station_code", "stationShortCode", _STRING),
    ("station_uic_code", "stationUICCode", _LONG),
    ("country_code", "countryCode", _STRING),
    ("stop_type", "type", _STRING),
    ("train_stopping", "trainStopping", _BOOLEAN),
    ("commercial_stop", "commercialStop", _BOOLEAN),
    ("commercial_track", "commercialTrack", _STRING),
    ("cancelled", "cancelled", _BOOLEAN),
    ("scheduled_time", "scheduledTime", _STRING),
    ("actual_time", "actualTime", _STRING),
    ("difference_minutes", "differenceInMinutes", _INT),
    ("causes", "causes", _build_array_type(CAUSE)),
    ("train_ready", "trainReady", TRAIN_READY),
)
JOURNEY = _build_struct_type(
    ("train_number", "trainNumber", _LONG),
    ("departure_date", "departureDate", _STRING),
    ("operator_code", "operatorShortCode", _STRING),
    ("train_type", "trainType", _STRING),
    ("train_category", "trainCategory", _STRING),
    ("commuter_line_id", "commuterLineID", _STRING),
    ("timetable_type", "timetableType", _STRING),
    ("train_cancelled", "cancelled", _BOOLEAN),
    ("running_currently", "runningCurrently", _BOOLEAN),
    ("journey_version", "version", _LONG),
    ("timetable_accepted", "timetableAcceptanceDate", _STRING),
    ("timetable_rows", "timeTableRows", _build_array_type(STOP)),
)
STATION = _build_struct_type(
    ("station_code", "stationShortCode", _STRING),
    ("station_name", "stationName", _STRING),
    ("station_uic_code", "stationUICCode", _LONG),
    ("station_type", "type", _STRING),
    ("country_code", "countryCode", _STRING),
    ("passenger_traffic", "passengerTraffic", _BOOLEAN),
    ("latitude", "latitude", _DOUBLE),
    ("longitude", "longitude", _DOUBLE),
)
POSITION = _build_struct_type(
    ("report_id", "reportId", _LONG),
    ("train_number", "trainNumber", _LONG),
    ("departure_date", "departureDate", _STRING),
    ("observed_at", "timestamp", _TIMESTAMP),
    ("speed", "speed", _INT),
    ("geo_location", "location", _build_schema(coordinates=ArrayType(_DOUBLE))),
)
# Raw position from the service: it has no report ID, and its timestamp may be malformed.
POSITION_OBJECT = _build_struct_type(
    ("train_number", "trainNumber", _LONG),
    ("departure_date", "departureDate", _STRING),
    ("observed_at", "timestamp", _STRING),
    ("speed", "speed", _INT),
    ("geo_location", "location", _build_schema(coordinates=ArrayType(_DOUBLE))),
)
CAUSE_CATEGORY = _build_struct_type(
    ("category_code", "categoryCode", _STRING),
    ("category_name", "categoryName", _STRING),
)
CAUSE_DETAIL = _build_struct_type(
    ("detailed_category_code", "detailedCategoryCode", _STRING),
    ("detailed_category_name", "detailedCategoryName", _STRING),
)

SNAPSHOT_RECORDS = {
    "running_trains": JOURNEY,
    "positions": POSITION,
    "stations": STATION,
    "cause_categories": CAUSE_CATEGORY,
    "cause_details": CAUSE_DETAIL,
}
LIVE_RECORDS = SNAPSHOT_RECORDS | {"positions": POSITION_OBJECT, "today": JOURNEY}

INPUT_TABLES = {
    "stop_events": _build_schema(
        train_number=_LONG,
        departure_date=_DATE,
        **_get_column_types(JOURNEY, *HEADER_COLUMNS),
        stop_seq=_INT,
        **(
            _get_column_types(STOP)
            | {"scheduled_time": _TIMESTAMP, "actual_time": _TIMESTAMP}
        ),
        ingested_at=_TIMESTAMP,
    ),
    "journeys": _build_schema(**_get_column_types(JOURNEY), fetched_at=_TIMESTAMP),
    "train_positions": POSITION.table,
    "stations": STATION.table,
    "cause_categories": CAUSE_CATEGORY.table,
    "cause_details": CAUSE_DETAIL.table,
    "feed_responses": _build_schema(
        feed_id=_LONG,
        feed_date=_DATE,
        attempt=_INT,
        http_status=_INT,
        received_at=_TIMESTAMP,
        body=_STRING,
    ),
    "snapshot_responses": _build_schema(
        feed_id=_LONG,
        polled_at=_TIMESTAMP,
        endpoint=_STRING,
        http_status=_INT,
        body=_STRING,
    ),
    "push_messages": _build_schema(
        channel_id=_LONG,
        connection_no=_INT,
        message_seq=_LONG,
        received_at=_TIMESTAMP,
        payload=_STRING,
    ),
    "staged_files": _build_schema(
        feed_id=_LONG, file_name=_STRING, written_at=_TIMESTAMP, file_text=_STRING
    ),
    "weather_readings": _build_schema(
        sensor_id=_LONG,
        station_code=_STRING,
        observed_at=_TIMESTAMP,
        temperature_c=_DOUBLE,
        precipitation_mm=_DOUBLE,
        snow_depth_cm=_DOUBLE,
    ),
    "published_stats": _build_schema(
        stat_month=_DATE,
        train_category=_STRING,
        published_on=_DATE,
        published_pct=_DOUBLE,
    ),
}

STAGED_PAYLOADS = StructType(
    [*INPUT_TABLES["staged_files"], StructField("file_date", _DATE)]
)
CONVERTED_FILES = _build_schema(
    feed_id=_LONG,
    file_name=_STRING,
    file_date=_DATE,
    written_at=_TIMESTAMP,
    departure_dates=ArrayType(_DATE),
)

DIM_STATIONS = _build_schema(
    station_code=_STRING,
    station_name=_STRING,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    passenger_traffic=_BOOLEAN,
    country_code=_STRING,
)
DIM_TRAINS = _build_schema(
    train_key=_STRING,
    train_number=_LONG,
    departure_date=_DATE,
    train_type=_STRING,
    train_category=_STRING,
    commuter_line_id=_STRING,
    operator=_STRING,
    cancelled=_BOOLEAN,
    timetable_type=_STRING,
    header_versions=_LONG,
)
DIM_DATE = _build_schema(
    date_day=_DATE,
    year=_INT,
    month=_INT,
    day=_INT,
    day_of_week=_INT,
    day_name=_STRING,
    week_number=_INT,
    is_weekend=_BOOLEAN,
)
FACT_TRAIN_STOPS = _build_schema(
    stop_id=_STRING,
    train_key=_STRING,
    train_number=_LONG,
    station_code=_STRING,
    departure_date=_DATE,
    stop_type=_STRING,
    scheduled_time=_TIMESTAMP,
    actual_time=_TIMESTAMP,
    difference_minutes=_INT,
    cancelled=_BOOLEAN,
    commercial_stop=_BOOLEAN,
    track=_STRING,
)
GOLD_DAILY = _build_schema(
    departure_date=_DATE,
    day_name=_STRING,
    is_weekend=_BOOLEAN,
    total_trains=_LONG,
    total_stops=_LONG,
    on_time_stops=_LONG,
    late_stops=_LONG,
    cancelled_stops=_LONG,
    punctuality_pct=_DOUBLE,
    avg_delay_minutes=_DOUBLE,
)
INCREMENTAL_DAILY = StructType(
    [*GOLD_DAILY, *_build_schema(previous_pct=_DOUBLE, applied_through=_TIMESTAMP)]
)
