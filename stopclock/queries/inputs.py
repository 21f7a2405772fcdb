"""Shared input loaders and default dates for queries."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from stopclock.operators import gold, star, stops
from stopclock.operators.buckets import BUCKET, Buckets
from stopclock.operators.causes import CauseNames
from stopclock.sources.inputs import read_table
from stopclock.sources.warehouse import Warehouse

# Fixed rather than read from the system clock, so query results depend only on their input.
AS_OF = datetime(2025, 3, 31, 13, tzinfo=timezone.utc)
SERVICE_DATE = date(2025, 3, 31)
DAYS_BACK = 30
FIRST_SCORED_DAY = date(2025, 2, 1)
LOAD_CUTOFF = datetime(2025, 2, 1, tzinfo=timezone.utc)


def get_or_create_warehouse(
    spark: SparkSession, warehouse: Warehouse | None
) -> Warehouse:
    """Return the given warehouse, or create a scratch warehouse if none is provided."""
    return warehouse or Warehouse.scratch(spark)


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every loaded version of every timetable row."""
    return read_table(spark, data_dir, "stop_events")


def load_current_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per stop, including stops the train has not reached."""
    archive = read_archive(spark, data_dir)
    return stops.current_stops(archive, buckets=Buckets.fitting(archive)).drop(BUCKET)


def load_current_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per measured stop of any type, with its late flag."""
    return stops.get_current_outcomes(read_archive(spark, data_dir))


def load_current_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per measured arrival, with its late flag."""
    return stops.get_current_arrivals(read_archive(spark, data_dir))


def load_dim_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the station dimension."""
    return star.dim_stations(read_table(spark, data_dir, "stations"))


def gold_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold station table without writing it."""
    arrivals = load_current_arrivals(spark, data_dir)
    return gold.compute_station_punctuality(
        arrivals, load_dim_stations(spark, data_dir)
    )


def build_gold_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold daily table without writing it."""
    return gold.compute_daily_punctuality(load_current_arrivals(spark, data_dir))


def load_cause_names(spark: SparkSession, data_dir: str) -> CauseNames:
    """Load the cause category and cause detail lookup tables."""
    return CauseNames(
        read_table(spark, data_dir, "cause_categories"),
        read_table(spark, data_dir, "cause_details"),
    )
