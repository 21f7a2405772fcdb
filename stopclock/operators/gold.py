"""The gold tables: punctuality per station and per day.

``stops`` is the silver fact table, or any DataFrame of current stops with an ``is_late`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, percentile, when

from stopclock.functions import measures
from stopclock.functions.clock import day_name, is_weekend
from stopclock.operators.stops import filter_commercial_arrivals, filter_served_arrivals
from stopclock.rules import GOLD_MIN_STOPS

DELAY_COUNT_KEY = ("station_code", "difference_minutes", "is_late")


def compute_station_punctuality(
    stops: DataFrame, dim_stations: DataFrame, min_stops: int = GOLD_MIN_STOPS
) -> DataFrame:
    """Compute punctuality and delay of served arrivals per station, with name and coordinates."""
    return compute_enriched_station_metrics(
        count_station_delays(stops), dim_stations, min_stops
    )


def count_station_delays(stops: DataFrame, *group_cols: str) -> DataFrame:
    """Count served ``arrivals`` by station, delay and any additional ``group_cols``."""
    return (
        filter_served_arrivals(stops)
        .groupBy(*group_cols, *DELAY_COUNT_KEY)
        .agg(count("*").alias("arrivals"))
    )


def compute_enriched_station_metrics(
    counts: DataFrame, dim_stations: DataFrame, min_stops: int = GOLD_MIN_STOPS
) -> DataFrame:
    """Compute station metrics from ``count_station_delays`` output, with names and coordinates.

    Stations missing from the dimension are kept with null attributes. The join runs after the
    aggregation, so it sees one row per station and busy hubs cannot skew it.
    """
    metrics = compute_station_metrics(counts, min_stops)
    station_lookup = dim_stations.select(
        "station_code", "station_name", "latitude", "longitude"
    )
    return metrics.join(station_lookup, "station_code", "left").select(
        *station_lookup.columns, *metrics.drop("station_code").columns
    )


def compute_station_metrics(
    counts: DataFrame, min_stops: int = GOLD_MIN_STOPS
) -> DataFrame:
    """Compute station metrics from the count of ``arrivals`` per station and delay.

    Delays are whole minutes, so this frequency table is small. It gives the exact median and,
    unlike a median, can be updated incrementally by adding and subtracting counts.
    """
    delay = col("difference_minutes")
    arrivals = col("arrivals")

    def sum_if(condition: Column, value: Column = arrivals) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    on_time = sum_if(~col("is_late"))
    mean_delay = measures.ratio(sum_if(delay > 0, delay * arrivals), sum_if(delay > 0))
    return (
        counts.groupBy("station_code")
        .agg(
            F.sum(arrivals).alias("stop_count"),
            on_time.alias("on_time_count"),
            sum_if(col("is_late")).alias("late_count"),
            measures.percentage(on_time, F.sum(arrivals)).alias("punctuality_pct"),
            mean_delay.alias("avg_delay_minutes"),
            F.max(delay).alias("max_delay_minutes"),
            percentile(delay, 0.5, arrivals).alias("median_delay_minutes"),
        )
        .filter(col("stop_count") >= min_stops)
    )


def compute_daily_punctuality(stops: DataFrame) -> DataFrame:
    """Compute daily punctuality and delay of commercial arrivals, including cancelled ones.

    Arrivals after midnight count towards their train's departure date.
    """
    day = col("departure_date")
    return (
        filter_commercial_arrivals(stops)
        .groupBy(day)
        .agg(
            day_name(day).alias("day_name"),
            is_weekend(day).alias("is_weekend"),
            count_distinct("train_number").alias("total_trains"),
            count("*").alias("total_stops"),
            measures.on_time_count().alias("on_time_stops"),
            measures.late_count().alias("late_stops"),
            count_if("cancelled").alias("cancelled_stops"),
            measures.punctuality_pct().alias("punctuality_pct"),
            measures.mean_positive_delay().alias("avg_delay_minutes"),
        )
    )
