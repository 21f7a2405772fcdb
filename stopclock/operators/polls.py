"""Deduplication, change history and station name lookups for polled journey documents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    struct,
)

from stopclock.algorithms.intervals import find_runs
from stopclock.algorithms.ranking import first_per_key, with_rank
from stopclock.functions.clock import SECONDS_PER_HOUR, parse_date, time_slot
from stopclock.functions.columns import coalesce_to_empty, coalesce_to_zero
from stopclock.schemas import HEADER_COLUMNS, JOURNEY_KEY, get_lookup_join_key


def filter_by_service_date(journeys: DataFrame, service_date: date | None) -> DataFrame:
    """Filter to ``service_date``, or to all rows with a non-null date if none is given."""
    departure_date = col("departure_date")
    return journeys.filter(
        departure_date == service_date.isoformat()
        if service_date
        else departure_date.isNotNull()
    )


def get_latest_polls(polls: DataFrame) -> DataFrame:
    """Return the most recently fetched row for each journey."""
    return first_per_key(polls, JOURNEY_KEY, [desc("fetched_at")])


def get_earliest_polls(polls: DataFrame) -> DataFrame:
    """Return the earliest fetched row for each journey."""
    return first_per_key(polls, JOURNEY_KEY, ["fetched_at"])


def with_station_names(
    df: DataFrame, station_names: DataFrame, *columns: str
) -> DataFrame:
    """Replace station codes in ``columns`` with names, falling back to the code, or '' if null.

    ``station_names`` is any table with a unique ``station_code`` and a ``station_name``, such as
    the station dimension, the gold table, or the per-poll station lists.
    """
    *poll_key, code_column = get_lookup_join_key(station_names, "station_code")
    name_lookup = station_names.select(*poll_key, code_column, "station_name")
    result = df
    for column in columns:
        joined = result.join(
            name_lookup.toDF(*poll_key, column, "_name"), [*poll_key, column], "left"
        )
        result = joined.withColumn(column, coalesce_to_empty("_name", column)).drop(
            "_name"
        )
    return result.select(df.columns)


def station_name_lookup(journeys: DataFrame, gold_stations: DataFrame) -> DataFrame:
    """Map every station code in the documents to a ``display_name`` using the gold table."""
    codes = journeys.select(
        explode("timetable_rows.station_code").alias("station_code")
    )
    name_lookup = gold_stations.select(
        "station_code", "station_name", lit(True).alias("is_listed")
    )
    return (
        codes.dropna()
        .distinct()
        .join(name_lookup, "station_code", "left")
        .select(
            "station_code",
            col("is_listed").isNotNull().alias("in_gold"),
            coalesce("station_name", "station_code").alias("display_name"),
        )
    )


def preview_latest_day(journeys: DataFrame, max_stops: int = 2) -> DataFrame:
    """Return the header, first stations and counts for each journey on the latest valid date."""
    latest_date = journeys.agg(
        F.max(parse_date("departure_date")).cast("string")
    ).first()[0]
    # A literal date allows predicate pushdown, so the scan skips the arrays of older days.
    day_journeys = journeys.filter(col("departure_date") == lit(latest_date))
    first_stations = F.slice("timetable_rows.station_code", 1, max_stops)
    summaries = day_journeys.select(
        *JOURNEY_KEY,
        "fetched_at",
        "train_type",
        "train_category",
        "operator_code",
        "train_cancelled",
        coalesce_to_zero(array_size("timetable_rows.station_code")).alias(
            "total_stops"
        ),
        coalesce(first_stations, array()).alias("first_stations"),
    )
    train_count = day_journeys.agg(count_distinct("train_number")).scalar()
    return (
        get_latest_polls(summaries)
        .drop("fetched_at")
        .withColumn("day_journeys", train_count)
    )


def build_header_history(journeys: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of journey headers; the current row has a null ``valid_to``."""
    polls = (
        filter_by_service_date(journeys, None)
        .select(*JOURNEY_KEY, "fetched_at", *HEADER_COLUMNS)
        .distinct()
    )
    periods = find_runs(polls, JOURNEY_KEY, ["fetched_at"], struct(*HEADER_COLUMNS))
    valid_from = col("first.fetched_at")
    hour = time_slot(valid_from, SECONDS_PER_HOUR)
    return with_rank(periods, "period_no", JOURNEY_KEY, [valid_from], [hour]).select(
        *JOURNEY_KEY,
        "period_no",
        "state.*",
        valid_from.alias("valid_from"),
        col("followed_at").alias("valid_to"),
        col("row_count").alias("polls"),
    )


def count_document_contents(journeys: DataFrame, group_column: str) -> DataFrame:
    """Count documents, stop rows and causes per ``group_column`` to reconcile landed data."""

    def sum_or_zero(column: Column) -> Column:
        return coalesce_to_zero(F.sum(column))

    actual_times = col("timetable_rows.actual_time")
    measured_times = F.filter(actual_times, lambda actual_time: actual_time != "")
    causes = flatten(array_compact("timetable_rows.causes"))
    return journeys.groupBy(group_column).agg(
        count("*").alias("documents"),
        count_if(actual_times.isNull()).alias("null_lists"),
        count_if(array_size(actual_times) == 0).alias("empty_lists"),
        sum_or_zero(array_size(actual_times)).alias("stop_rows"),
        sum_or_zero(array_size(measured_times)).alias("measured_rows"),
        sum_or_zero(array_size(causes)).alias("cause_entries"),
        F.max("journey_version").alias("max_version"),
    )
