"""Station reports for the dashboard. ``gold`` is the gold table with one row per station."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    when,
)

from stopclock.algorithms.ranking import top_per_key, with_rank
from stopclock.functions import clock, measures
from stopclock.functions.geo import has_coordinates
from stopclock.functions.labels import station_label, stop_id
from stopclock.operators.stops import (
    filter_commercial_arrivals,
    is_served,
    filter_measured_arrivals,
)
from stopclock.rules import ARRIVAL, RANKING_LENGTH, REPORT_MIN_STOPS, STOP_TYPES
from stopclock.schemas import STOP_KEY
from stopclock.session import checkpoint


def filter_by_station(df: DataFrame, station_code: str | None) -> DataFrame:
    """Filter on an exact station code, or return all rows if none is given."""
    return (
        df if station_code is None else df.filter(col("station_code") == station_code)
    )


def filter_eligible_stations(
    gold: DataFrame, min_stops: int = REPORT_MIN_STOPS
) -> DataFrame:
    """Keep stations with enough arrivals for their metrics to be meaningful."""
    return gold.filter(col("stop_count") >= min_stops)


def station_map(gold: DataFrame, min_stops: int = REPORT_MIN_STOPS) -> DataFrame:
    """Return eligible stations that have coordinates, with ``map_rank`` 1 for the most punctual."""
    geolocated = filter_eligible_stations(gold, min_stops).filter(
        has_coordinates("latitude", "longitude")
    )
    return with_rank(
        geolocated, "map_rank", [], [desc("punctuality_pct"), "station_code"]
    )


def rank_stations(
    gold: DataFrame, limit: int = RANKING_LENGTH, min_stops: int = REPORT_MIN_STOPS
) -> DataFrame:
    """Return the 'best' and 'worst' ``ranking`` of eligible stations. ``place`` starts at 1."""
    candidates = filter_eligible_stations(gold, min_stops).withColumn(
        "ranking", explode(lit(["best", "worst"]))
    )
    direction = when(col("ranking") == "best", -1).otherwise(1)
    order_by = [direction * col("punctuality_pct"), "station_code"]
    return top_per_key(candidates, ["ranking"], order_by, limit, "place")


def build_station_directory(
    gold: DataFrame, station_code: str | None = None, min_stops: int = REPORT_MIN_STOPS
) -> DataFrame:
    """Return eligible stations with ``label`` and ``name_rank``, optionally filtered to one."""
    labelled = filter_eligible_stations(gold, min_stops).withColumn(
        "label", station_label()
    )
    order_by = [asc_nulls_last("station_name"), "station_code"]
    return filter_by_station(
        with_rank(labelled, "name_rank", [], order_by), station_code
    )


def station_daily(stops: DataFrame, station_code: str | None = None) -> DataFrame:
    """Compute the punctuality of commercial arrivals per station and departure date."""
    return (
        filter_commercial_arrivals(filter_by_station(stops, station_code))
        .groupBy("station_code", "departure_date")
        .agg(
            count("*").alias("stops"),
            measures.punctuality_pct().alias("punctuality_pct"),
            measures.mean_positive_delay().alias("avg_delay_minutes"),
            measures.on_time_count().alias("on_time_stops"),
        )
    )


def count_measured_arrivals(stops: DataFrame) -> DataFrame:
    """Count measured arrivals per station, including cancelled and non-commercial ones."""
    return _count_per_station(filter_measured_arrivals(stops))


def preview_arrivals(
    stops: DataFrame, station_code: str | None = None, limit: int = 10
) -> DataFrame:
    """Return each station's earliest measured arrivals, along with its total arrival count."""
    preview_cols = [*STOP_KEY, "difference_minutes", "is_late"]
    arrivals = checkpoint(
        filter_measured_arrivals(filter_by_station(stops, station_code)).select(
            preview_cols
        )
    )
    earliest = top_per_key(
        arrivals,
        ["station_code"],
        ["departure_date", "train_number"],
        limit,
        "preview_rank",
    )
    return earliest.join(_count_per_station(arrivals), "station_code").select(
        "station_code",
        "preview_rank",
        stop_id().alias("stop_id"),
        "departure_date",
        "difference_minutes",
        "is_late",
        "station_arrivals",
    )


def compute_hourly_profile(stops: DataFrame) -> DataFrame:
    """Aggregate station traffic by the local hour of ``actual_time``, for weekdays and weekends."""
    is_arrival = col("stop_type") == ARRIVAL
    hourly_counts = (
        stops.filter(
            col("stop_type").isin(*STOP_TYPES) & col("actual_time").isNotNull()
        )
        .filter(is_served())
        .groupBy(
            "station_code",
            clock.is_weekend(clock.local_date("actual_time")).alias("is_weekend"),
            clock.local_hour("actual_time").alias("local_hour"),
        )
        .agg(
            count_if(is_arrival).alias("arrivals"),
            count_if(~is_arrival).alias("departures"),
            count_if(is_arrival & col("is_late")).alias("late_arrivals"),
        )
    )
    traffic = col("arrivals") + col("departures")
    total_traffic = F.sum(traffic).over(
        Window.partitionBy("station_code", "is_weekend")
    )
    return hourly_counts.withColumn(
        "share_pct", measures.exact_percentage(traffic, total_traffic)
    )


def _count_per_station(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("station_code").agg(count("*").alias("station_arrivals"))
