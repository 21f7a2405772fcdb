"""Metric queries for the dashboard and the analysis report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stopclock.operators import daily_reports, distribution, station_reports
from stopclock.plans import reports
from stopclock.queries import inputs
from stopclock.rules import HISTOGRAM_RANGE, RANKING_LENGTH, REPORT_MIN_STOPS
from stopclock.sources.warehouse import Warehouse


def report_refresh(
    spark: SparkSession,
    data_dir: str,
    min_stops: int = REPORT_MIN_STOPS,
    ranking_length: int = RANKING_LENGTH,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write all dashboard datasets from one consistent snapshot and return their totals."""
    warehouse = inputs.get_or_create_warehouse(spark, warehouse)
    arrivals = inputs.load_current_arrivals(spark, data_dir)
    stations = inputs.load_dim_stations(spark, data_dir)
    reports.refresh_reports(warehouse, arrivals, stations, min_stops, ranking_length)
    return reports.summarize_reports(warehouse)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the measured data in one row: days, journeys, stops, date range and mean delay."""
    return daily_reports.dataset_overview(inputs.load_current_outcomes(spark, data_dir))


def network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily punctuality, gap to target, mean delay, and train and day counts.

    These are the dashboard's headline KPIs. All days are weighted equally.
    """
    return daily_reports.compute_network_kpis(inputs.build_gold_daily(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily punctuality with the target and the rolling seven-day rate.

    The rolling rate pools all arrivals in the window to smooth out weekday and weekend variation.
    """
    return daily_reports.compute_daily_trend(inputs.build_gold_daily(spark, data_dir))


def punctuality_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily punctuality for each late threshold from 1 to 10 minutes."""
    return daily_reports.punctuality_by_threshold(
        inputs.load_current_arrivals(spark, data_dir)
    )


def weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trains run on each day of the week."""
    return daily_reports.weekday_volume(inputs.build_gold_daily(spark, data_dir))


def weekday_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, punctuality and delay by day of the week."""
    weekdays = daily_reports.compute_weekday_punctuality(
        inputs.build_gold_daily(spark, data_dir)
    )
    return weekdays.drop("total_stops", "on_time_stops")


def eligible_stations(
    spark: SparkSession, data_dir: str, min_stops: int = REPORT_MIN_STOPS
) -> DataFrame:
    """Return gold rows for stations with enough arrivals to report, even if not on the map."""
    return station_reports.filter_eligible_stations(
        inputs.gold_stations(spark, data_dir), min_stops
    )


def station_map(
    spark: SparkSession, data_dir: str, min_stops: int = REPORT_MIN_STOPS
) -> DataFrame:
    """Return the stations for the punctuality map, ranked from most to least punctual."""
    return station_reports.station_map(
        inputs.gold_stations(spark, data_dir), min_stops
    ).select(
        "station_code",
        "map_rank",
        "station_name",
        "latitude",
        "longitude",
        "stop_count",
        "punctuality_pct",
        "avg_delay_minutes",
        "max_delay_minutes",
    )


def station_rankings(
    spark: SparkSession, data_dir: str, length: int = RANKING_LENGTH
) -> DataFrame:
    """Rank the most and least punctual stations.

    Stations with too few arrivals are excluded, since a small sample can top either list by chance.
    """
    return station_reports.rank_stations(
        inputs.gold_stations(spark, data_dir), length
    ).select(
        "ranking",
        "place",
        "station_code",
        "station_name",
        "stop_count",
        "punctuality_pct",
        "avg_delay_minutes",
    )


def station_directory(
    spark: SparkSession, data_dir: str, station_code: str | None = None
) -> DataFrame:
    """Return station picker labels and metrics ranked by name, optionally for one station."""
    gold_stations = inputs.gold_stations(spark, data_dir)
    return station_reports.build_station_directory(gold_stations, station_code).select(
        "station_code",
        "station_name",
        "label",
        "name_rank",
        "punctuality_pct",
        "median_delay_minutes",
        "max_delay_minutes",
    )


def station_daily(
    spark: SparkSession, data_dir: str, station_code: str | None = None
) -> DataFrame:
    """Compute daily punctuality per station, optionally for one station."""
    arrivals = inputs.load_current_arrivals(spark, data_dir)
    return station_reports.station_daily(arrivals, station_code).drop("on_time_stops")


def station_arrival_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all measured arrivals at each station."""
    return station_reports.count_measured_arrivals(
        inputs.load_current_arrivals(spark, data_dir)
    )


def station_arrival_preview(
    spark: SparkSession, data_dir: str, station_code: str | None = None
) -> DataFrame:
    """Return the first ten measured arrivals and the total count per station.

    Useful for tracing metrics back to individual stops. ``station_code`` filters to one station.
    """
    return station_reports.preview_arrivals(
        inputs.load_current_arrivals(spark, data_dir), station_code
    )


def station_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's traffic and late arrivals by local hour, for weekdays and weekends.

    Hours are based on actual times rather than scheduled times.
    """
    return station_reports.compute_hourly_profile(
        inputs.load_current_outcomes(spark, data_dir)
    )


def trimmed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arrival's delay, excluding the outliers omitted from the charts."""
    return distribution.trim_delay_outliers(
        inputs.load_current_arrivals(spark, data_dir)
    )


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of arrival delays with 50 equal-width bins, excluding outliers."""
    counts = distribution.count_arrivals_by_delay(
        inputs.load_current_arrivals(spark, data_dir), HISTOGRAM_RANGE
    )
    return distribution.delay_histogram(counts)


def delay_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative distribution of arrival delays.

    The CDF gives the punctuality rate for any late threshold.
    """
    counts = distribution.count_arrivals_by_delay(
        inputs.load_current_arrivals(spark, data_dir)
    )
    return distribution.compute_delay_cdf(counts)


def delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and 95th percentile delay, and the late rate for each threshold."""
    counts = distribution.count_arrivals_by_delay(
        inputs.load_current_arrivals(spark, data_dir)
    )
    return distribution.summarize_delays(counts)
