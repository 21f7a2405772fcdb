"""Delay analysis queries covering routes, trains, causes, weather and the rail network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopclock.operators import causes, forecasts, network, routes, trains, weather
from stopclock.queries import inputs
from stopclock.sources import layout
from stopclock.sources.inputs import read_table
from stopclock.sources.warehouse import Warehouse


def route_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute punctuality at the destination of each route.

    A route is an origin-destination pair, so each direction is a separate route.
    """
    return routes.route_punctuality(inputs.read_archive(spark, data_dir))


def delay_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where delays start on each route and how often trains recover.

    The station where trains first become late is a better place to intervene than the downstream
    stations that inherit the delay.
    """
    return routes.compute_delay_onset(inputs.read_archive(spark, data_dir))


def route_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how delay accumulates along each route and where it peaks."""
    return routes.route_delay_profile(inputs.read_archive(spark, data_dir))


def leg_delay_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay gained or recovered on each track section.

    Using the change in delay separates a section's own contribution from upstream delay.
    """
    return routes.compute_leg_delay_gain(inputs.read_archive(spark, data_dir))


def station_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and scheduled dwell times at each station.

    Frequent overruns indicate that the scheduled dwell time is too short.
    """
    return routes.compute_station_dwell(inputs.read_archive(spark, data_dir))


def category_punctuality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up punctuality by train category, type and month, with subtotals.

    Frequent commuter trains dominate the overall metric and would mask long-distance performance.
    """
    return trains.compute_category_rollup(inputs.load_current_arrivals(spark, data_dir))


def typical_train_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median arrival time and typical range for each train and station.

    The range spans the 10th to 90th percentile, in seconds since the start of the service day.
    """
    return trains.compute_typical_arrival_times(
        inputs.load_current_arrivals(spark, data_dir)
    )


def cancellation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fully and partially cancelled journeys per day and category.

    Cancelled trains never count as late, so punctuality alone overstates performance.
    """
    return trains.build_cancellation_report(inputs.read_archive(spark, data_dir))


def chronic_late_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trains that finished three or more consecutive journeys late.

    Such a streak suggests a timetable or rolling stock problem rather than random variation.
    """
    return trains.find_late_streaks(inputs.read_archive(spark, data_dir))


def delay_by_cause(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return the gold table of delay by cause, route and hour.

    Delay is attributed only to a stop's primary cause to avoid double counting.
    """
    cause_delays = causes.delay_by_cause(
        inputs.read_archive(spark, data_dir), inputs.load_cause_names(spark, data_dir)
    )
    return (
        inputs.get_or_create_warehouse(spark, warehouse)[layout.GOLD_CAUSES]
        .replace(cause_delays)
        .publish()
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the feed's delay forecasts by lead time."""
    return forecasts.compute_forecast_accuracy(inputs.read_archive(spark, data_dir))


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate frost, precipitation and snow with late arrivals at each station.

    Each day's late arrival rate is paired with the worst weather measured at the station that day.
    """
    readings = read_table(spark, data_dir, "weather_readings")
    return weather.weather_correlation(
        inputs.load_current_arrivals(spark, data_dir), readings
    )


def weather_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's punctuality in frost, snowfall, rain and dry weather."""
    readings = read_table(spark, data_dir, "weather_readings")
    return weather.weather_punctuality(
        inputs.load_current_arrivals(spark, data_dir), readings
    )


def weather_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress delay on temperature and precipitation for each station.

    Coefficients are in minutes per degree and per millimetre. They are fitted jointly, so the
    effect of snowfall is not attributed to low temperature.
    """
    readings = read_table(spark, data_dir, "weather_readings")
    return weather.fit_delay_regression(
        inputs.load_current_arrivals(spark, data_dir), readings
    )


def station_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each station's importance in the traffic network.

    The score is PageRank over the legs travelled. Delays at high-scoring stations propagate
    furthest.
    """
    return network.compute_station_pagerank(inputs.read_archive(spark, data_dir))


def shortest_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest typical travel time between all pairs of connected stations.

    Uses measured running times and excludes waiting, so the result is a lower bound for any
    timetable.
    """
    return network.compute_shortest_travel_times(inputs.read_archive(spark, data_dir))


def delay_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corridors of adjacent track sections with above-average lateness.

    Adjacent delay-prone sections usually share a root cause and are best investigated together.
    """
    return network.delay_corridors(inputs.read_archive(spark, data_dir))


def earliest_arrivals(
    spark: SparkSession, data_dir: str, start_station: str | None = None
) -> DataFrame:
    """Compute the earliest possible arrival at each station per day.

    ``start_station`` defaults to the busiest station. Uses actual times and a five-minute minimum
    transfer time, so the result reflects connections missed because of delays.
    """
    return network.compute_earliest_arrivals(
        inputs.read_archive(spark, data_dir), start_station
    )


def knock_on_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group late journeys that closely follow each other into knock-on delay incidents.

    An incident's size shows how far the delay propagated. Its lead is the first train to be late.
    """
    return network.find_knock_on_chains(inputs.load_current_arrivals(spark, data_dir))
