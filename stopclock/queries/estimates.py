"""Approximate queries based on sketches, sampling and fitted models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopclock.models import (
    destination_delay,
    late_arrivals,
    missing_causes,
    station_clusters,
)
from stopclock.models.training import ModelStore, split_by_date
from stopclock.operators import estimates
from stopclock.queries import inputs
from stopclock.sources import layout
from stopclock.sources.inputs import read_table
from stopclock.sources.warehouse import Warehouse


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's delay percentiles in seconds.

    Delays in seconds have too high a cardinality for exact frequency counts, so a bounded-size
    sketch is used instead.
    """
    return estimates.estimate_delay_quantiles(
        inputs.load_current_arrivals(spark, data_dir)
    )


def approx_distinct_journeys(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct journeys and trains per station.

    Distinct counts are not additive across months, but sketches merge without rereading the archive.
    """
    sketches = inputs.get_or_create_warehouse(spark, warehouse)[layout.STATION_SKETCHES]
    sketches.replace(
        estimates.build_monthly_sketches(inputs.read_archive(spark, data_dir))
    )
    return estimates.estimate_distinct_traffic(sketches.read())


def approx_late_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 50 combinations of station, track and hour with the most late arrivals.

    These show where a platform or schedule change would help most.
    """
    return estimates.find_late_hotspots(inputs.load_current_arrivals(spark, data_dir))


def sampled_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly punctuality from a deterministic 10% sample of journeys.

    Whole journeys are sampled because delays within a journey are strongly correlated.
    """
    return estimates.compute_sampled_punctuality(
        inputs.load_current_arrivals(spark, data_dir)
    )


def late_arrival_model(
    spark: SparkSession,
    data_dir: str,
    first_scored_day: date = inputs.FIRST_SCORED_DAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Train on earlier dates and predict the probability of a late arrival on later dates.

    The model uses only timetable features, so predictions are available before departure.
    """
    training_df, scoring_df = split_by_date(
        inputs.load_current_arrivals(spark, data_dir), first_scored_day
    )
    store = ModelStore(
        inputs.get_or_create_warehouse(spark, warehouse), "late_arrivals"
    )
    store.save(late_arrivals.fit(training_df))
    return late_arrivals.score(scoring_df, store.load())


def destination_delay_model(
    spark: SparkSession,
    data_dir: str,
    first_scored_day: date = inputs.FIRST_SCORED_DAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Train on earlier dates and predict later journeys' destination delay at their midpoint."""
    journeys = destination_delay.journeys_at_midpoint(
        inputs.read_archive(spark, data_dir)
    )
    training_df, scoring_df = split_by_date(journeys, first_scored_day)
    store = ModelStore(
        inputs.get_or_create_warehouse(spark, warehouse), "destination_delay"
    )
    store.save(destination_delay.fit(training_df))
    return destination_delay.score(scoring_df, store.load())


def missing_cause_model(
    spark: SparkSession,
    data_dir: str,
    first_scored_day: date = inputs.FIRST_SCORED_DAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Train on earlier dates and predict a delay cause for every late stop on later dates.

    Most late stops have no recorded cause, so reports by cause cover only a small part of the delay.
    """
    readings = read_table(spark, data_dir, "weather_readings")
    late_stops = missing_causes.late_stops(
        inputs.load_current_outcomes(spark, data_dir), readings
    )
    training_df, scoring_df = split_by_date(late_stops, first_scored_day)
    store = ModelStore(
        inputs.get_or_create_warehouse(spark, warehouse), "missing_causes"
    )
    store.save(missing_causes.fit(training_df))
    return missing_causes.score(scoring_df, store.load())


def station_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by delay profile.

    The clusters distinguish stations with many small delays from those with a few large ones.
    """
    profiles = station_clusters.delay_profiles(
        inputs.load_current_arrivals(spark, data_dir)
    )
    return station_clusters.cluster_stations(profiles)
