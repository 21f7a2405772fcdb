"""Test data builders. Tests override the fields they need; the rest use defaults.

All stations, trains and feeds in the tests are synthetic.
"""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from stopclock.operators.causes import CauseNames
from stopclock.schemas import INPUT_TABLES

DAY = date(2024, 3, 15)
HEADER = {
    "operator_code": "op",
    "train_type": "IC",
    "train_category": "Long-distance",
    "timetable_type": "REGULAR",
    "train_cancelled": False,
}


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``DAY``."""
    return DAY + timedelta(days=offset)


def utc_time(time_of_day: str, on: date = DAY) -> datetime:
    """Return the UTC timestamp for the given time of day and date."""
    return datetime.fromisoformat(f"{on}T{time_of_day}").replace(tzinfo=timezone.utc)


def after(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after noon UTC on ``DAY``."""
    return utc_time("12:00") + timedelta(seconds=seconds)


def arrival(station: str | None = "AAA", delay: int | None = 0, **fields) -> dict:
    """Build an archive row for a measured arrival at a passenger stop."""
    return {
        **HEADER,
        "train_number": 1,
        "departure_date": DAY,
        "ingested_at": utc_time("23:00"),
        "stop_seq": 0,
        "station_code": station,
        "stop_type": "ARRIVAL",
        "commercial_stop": True,
        "cancelled": False,
        "scheduled_time": after(0),
        "actual_time": after(60 * (delay or 0)),
        "difference_minutes": delay,
        **fields,
    }


def departure(station: str | None = "AAA", delay: int | None = 0, **fields) -> dict:
    """Build an archive row for a measured departure from a passenger stop."""
    return arrival(station, delay, stop_type="DEPARTURE", **fields)


def load(*rows: dict, **shared_fields) -> list[dict]:
    """Combine archive rows into a single load of one journey, assigning ``stop_seq`` in order."""
    return [
        row | {"stop_seq": stop_seq} | shared_fields
        for stop_seq, row in enumerate(rows)
    ]


def make_arrivals(
    delays: Iterable[int | None], station: str = "AAA", **fields
) -> list[dict]:
    """Build one arrival at ``station`` per delay, each for a different train."""
    stop_seq = sum(station.encode())
    return [
        arrival(station, delay, train_number=train_number, stop_seq=stop_seq, **fields)
        for train_number, delay in enumerate(delays)
    ]


def make_cause(category: str | None, detail: str | None = None) -> dict:
    return {"category_code": category, "detailed_category_code": detail}


def passed(station: str | None, delay: int | None = 0, **fields) -> dict:
    """Build a polled timetable row for a stop the train has already passed."""
    return ahead(station, delay) | {"actual_time": "2024-03-15T08:35:00.000Z"} | fields


def ahead(station: str | None, forecast: int | None = None, **fields) -> dict:
    """Build a polled timetable row for an upcoming stop."""
    return {
        "station_code": station,
        "stop_type": "ARRIVAL",
        "commercial_stop": True,
        "scheduled_time": "2024-03-15T08:31:00.000Z",
        "difference_minutes": forecast,
        **fields,
    }


def make_poll(*rows: dict | None, **fields) -> dict:
    """Build a polled journey document."""
    return {
        **HEADER,
        "train_number": 1,
        "departure_date": DAY.isoformat(),
        "fetched_at": after(0),
        "timetable_rows": list(rows),
        **fields,
    }


def make_position_report(
    report_id: int,
    seconds: float = 0,
    speed: int | None = 80,
    lon=25.0,
    lat=60.0,
    **fields,
) -> dict:
    """Build a position report observed ``seconds`` after noon."""
    return {
        "report_id": report_id,
        "train_number": 1,
        "departure_date": DAY.isoformat(),
        "observed_at": after(seconds),
        "speed": speed,
        "geo_location": {"coordinates": [lon, lat]},
        **fields,
    }


def make_station(
    code: str, name: str | None = None, lat=60.0, lon=25.0, country="FI"
) -> dict:
    return {
        "station_code": code,
        "station_name": name,
        "latitude": lat,
        "longitude": lon,
        "country_code": country,
    }


def make_journey_document(
    number: int = 1, on: date | str | None = DAY, delay: int = 4, **fields
) -> dict:
    """Build a raw feed journey that leaves AAA on time and reaches BBB ``delay`` minutes late."""

    def make_row(
        station_code: str, stop_type: str, time_of_day: str, delay_minutes: int
    ) -> dict:
        return {
            "stationShortCode": station_code,
            "type": stop_type,
            "commercialStop": True,
            "cancelled": False,
            "scheduledTime": f"{DAY}T{time_of_day}:00.000Z",
            "actualTime": f"{DAY}T{time_of_day}:30.000Z",
            "differenceInMinutes": delay_minutes,
        }

    rows = [
        make_row("AAA", "DEPARTURE", "06:00", 0),
        make_row("BBB", "ARRIVAL", "08:00", delay),
    ]
    return {
        "trainNumber": number,
        "departureDate": on and str(on),
        "timeTableRows": rows,
        **fields,
    }


def make_staged_file(
    name: date | str, content: list | str | None, feed_id: int = 1, **fields
) -> dict:
    """Build a staged file row, converting a date to that day's file name and a list to JSON."""
    return {
        "feed_id": feed_id,
        "file_name": f"trains_{name}.json" if isinstance(name, date) else name,
        "written_at": after(0),
        "file_text": (
            json.dumps(content, indent=2) if isinstance(content, list) else content
        ),
        **fields,
    }


def make_responses(
    on: date, *statuses: int | None, body: list | str = "[]", feed_id=1
) -> list[dict]:
    """Build the recorded HTTP responses for successive attempts to fetch one feed date."""
    body_text = json.dumps(body) if isinstance(body, list) else body
    return [
        {
            "feed_id": feed_id,
            "feed_date": on,
            "attempt": attempt,
            "http_status": status,
            "received_at": after(0),
            "body": body_text if status == 200 else None,
        }
        for attempt, status in enumerate(statuses, start=1)
    ]


def table(table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return SparkSession.active().createDataFrame(
        _to_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def make_stop_events_df(*rows: dict) -> DataFrame:
    return table("stop_events", rows)


def make_polls_df(*rows: dict) -> DataFrame:
    return table("journeys", rows)


def make_positions_df(*rows: dict) -> DataFrame:
    return table("train_positions", rows)


def make_stations_df(*rows: dict) -> DataFrame:
    return table("stations", rows)


def make_staged_files_df(*rows: dict) -> DataFrame:
    return table("staged_files", rows)


def make_cause_names(categories: dict[str, str], details: dict[str, str]) -> CauseNames:
    def make_lookup_df(table_name: str, names: dict[str, str]) -> DataFrame:
        return table(
            table_name,
            [dict(zip(INPUT_TABLES[table_name].names, item)) for item in names.items()],
        )

    return CauseNames(
        make_lookup_df("cause_categories", categories),
        make_lookup_df("cause_details", details),
    )


def make_df(rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    spark = SparkSession.active()
    schema = spark.createDataFrame([], schema_ddl).schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate(expression: Column, inputs: Iterable, data_type: str) -> list:
    """Evaluate an expression over column ``x`` of type ``data_type``, preserving input order."""
    df = make_df(enumerate(inputs), f"position int, x {data_type}")
    return (
        df.orderBy(col("position")).select(expression).toArrow().column(0).to_pylist()
    )


def add_file(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append rows to an input table under ``data_dir`` as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))
