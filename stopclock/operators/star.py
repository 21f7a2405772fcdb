"""Star schema: the stop fact table and the station, train and date dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    max_by,
    month,
    struct,
    weekofyear,
    year,
)

from stopclock import schemas
from stopclock.functions.clock import day_name, day_of_week, is_weekend
from stopclock.functions.labels import stop_id, train_key
from stopclock.operators.stops import ARCHIVE_ORDER, filter_valid_rows
from stopclock.rules import HOME_COUNTRY
from stopclock.schemas import HEADER_COLUMNS, JOURNEY_KEY


def dim_stations(stations: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Build one country's station dimension. Foreign stops stay in the fact table, unmatched."""
    return stations.filter(col("country_code") == country).select(
        schemas.DIM_STATIONS.names
    )


def get_header_versions(bronze: DataFrame) -> DataFrame:
    """Return the distinct header versions loaded for each journey."""
    return filter_valid_rows(bronze).select(*JOURNEY_KEY, *HEADER_COLUMNS).distinct()


def build_dim_trains(
    bronze: DataFrame, load_order: Sequence[str] = ARCHIVE_ORDER
) -> DataFrame:
    """Return one row per journey with its latest header and its header version count."""
    *load_cols, seq_col = load_order
    # Pre-aggregate each load to one row with a hash aggregate before comparing headers.
    loads = (
        filter_valid_rows(bronze)
        .groupBy(*JOURNEY_KEY, *HEADER_COLUMNS, *load_cols)
        .agg(F.max(seq_col).alias(seq_col))
    )
    versions = loads.groupBy(*JOURNEY_KEY, *HEADER_COLUMNS).agg(
        F.max(struct(*load_order)).alias("last_seen")
    )
    return (
        versions.groupBy(*JOURNEY_KEY)
        .agg(
            max_by(struct(*HEADER_COLUMNS), "last_seen").alias("header"),
            count("*").alias("header_versions"),
        )
        .select("*", "header.*", train_key().alias("train_key"))
        .withColumnsRenamed(
            {"operator_code": "operator", "train_cancelled": "cancelled"}
        )
        .select(schemas.DIM_TRAINS.names)
    )


def build_dim_date(df: DataFrame) -> DataFrame:
    """Return calendar attributes for each distinct ``departure_date``. Gaps are not filled."""
    day = col("departure_date")
    return (
        df.select(day)
        .distinct()
        .select(
            day.alias("date_day"),
            year(day).alias("year"),
            month(day).alias("month"),
            dayofmonth(day).alias("day"),
            day_of_week(day).alias("day_of_week"),
            day_name(day).alias("day_name"),
            weekofyear(day).alias("week_number"),
            is_weekend(day).alias("is_weekend"),
        )
    )


def build_fact_stops(stops: DataFrame, *extra_cols: str) -> DataFrame:
    """Build fact rows from the current stops, adding their keys and keeping any ``extra_cols``.

    The delay is taken from the feed and never recomputed.
    """
    return (
        stops.withColumns({"stop_id": stop_id(), "train_key": train_key()})
        .withColumnRenamed("commercial_track", "track")
        .select(*schemas.FACT_TRAIN_STOPS.names, *extra_cols)
    )
