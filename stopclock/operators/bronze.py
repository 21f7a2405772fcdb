"""Flatten nested feed documents into typed bronze rows, without filtering or cleansing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    exists,
    posexplode,
    posexplode_outer,
    when,
)

from stopclock import schemas
from stopclock.functions.clock import is_bad_date, parse_date, parse_instant
from stopclock.functions.columns import null_if_empty
from stopclock.sources.json_feeds import parse_json_records
from stopclock.sources.staging import STATIONS_FILE, file_date

CONVERTED = "converted"
REJECTED = "rejected"
SKIPPED = "skipped"
MISSING = "missing"

# These fields describe a document's state at poll time and are meaningless in historical data.
_POLL_STATE_COLUMNS = ("running_currently", "journey_version", "timetable_accepted")


def flatten_journeys(journeys: DataFrame) -> DataFrame:
    """Explode journeys into one row per timetable row, with its position in ``stop_seq``.

    A journey with no timetable rows yields one row with null stop fields. Unparseable timestamps
    become null; ``actual_reported`` flags whether the raw actual time was non-empty.
    """
    return (
        journeys.drop(*_POLL_STATE_COLUMNS)
        .withColumn("departure_date", parse_date("departure_date"))
        .select("*", posexplode_outer("timetable_rows").alias("stop_seq", "stop"))
        .select("*", "stop.*")
        .withColumns(
            {
                "scheduled_time": parse_instant("scheduled_time"),
                "actual_time": parse_instant("actual_time"),
                "actual_reported": null_if_empty("stop.actual_time").isNotNull(),
            }
        )
        .drop("timetable_rows", "stop")
    )


def split_by_date_validity(journeys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split journeys into (valid, invalid) by departure date. A missing date counts as valid."""
    has_invalid_date = is_bad_date("departure_date")
    return journeys.filter(~has_invalid_date), journeys.filter(has_invalid_date)


def parse_journey_files(files: DataFrame) -> DataFrame:
    """Parse staged journey files into ``records``, adding ``file_date`` and ``status``.

    A file is 'skipped' unless it is named for a valid date. The whole file is 'rejected' if it is
    truncated, has a type mismatch or contains an invalid departure date, because a partial day
    would be mistaken for a complete one.
    """
    dated_files = files.select(
        "feed_id",
        "file_name",
        "written_at",
        file_date().alias("file_date"),
        when(file_date().isNotNull(), col("file_text")).alias("file_text"),
    )
    is_valid = ~exists("records.departure_date", is_bad_date)
    status = when(col("file_date").isNull(), SKIPPED).when(is_valid, CONVERTED)
    return _with_status(
        parse_json_records(dated_files, "file_text", schemas.JOURNEY), status
    )


def journey_file_rows(parsed_files: DataFrame) -> DataFrame:
    """Flatten parsed files into bronze rows; ``journey_seq`` is a journey's index in its file."""
    documents = parsed_files.select(
        "feed_id", "file_date", posexplode("records").alias("journey_seq", "journey")
    )
    return flatten_journeys(
        documents.select("feed_id", "file_date", "journey_seq", "journey.*")
    )


def parse_station_files(files: DataFrame) -> DataFrame:
    """Parse each feed's station file into ``feed_id``, ``status`` and ``records``.

    Every feed with any staged file gets a row; its status is 'missing' if it has no station file.
    """
    station_files = files.filter(col("file_name") == STATIONS_FILE).select(
        "feed_id", "file_text"
    )
    status = when(col("records").isNotNull(), CONVERTED)
    parsed_files = _with_status(
        parse_json_records(station_files, "file_text", schemas.STATION), status
    )
    feeds = files.select("feed_id").distinct()
    return feeds.join(parsed_files, "feed_id", "left").fillna({"status": MISSING})


def station_file_rows(parsed_files: DataFrame) -> DataFrame:
    """Flatten parsed station files into bronze rows; ``entry_seq`` is the index in the file."""
    entries = parsed_files.select(
        "feed_id", posexplode("records").alias("entry_seq", "station")
    )
    return entries.select("feed_id", "entry_seq", "station.*")


def file_report(parsed_files: DataFrame) -> DataFrame:
    """Report the status of each parsed file, replacing ``records`` with the record count."""
    return parsed_files.withColumn("records", array_size("records"))


def _with_status(parsed_files: DataFrame, status: Column) -> DataFrame:
    status_df = parsed_files.withColumn("status", status.otherwise(REJECTED))
    return status_df.withColumn(
        "records", when(col("status") == CONVERTED, col("records"))
    )
