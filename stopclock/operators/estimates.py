"""Approximate aggregates over the full history, using bounded-size sketches and samples."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_format,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    trunc,
    when,
    xxhash64,
)

from stopclock.algorithms.ranking import with_rank
from stopclock.functions import measures
from stopclock.functions.clock import local_hour, seconds_between
from stopclock.operators.stops import (
    filter_commercial_arrivals,
    filter_served_arrivals,
    filter_valid_rows,
)
from stopclock.rules import GOLD_MIN_STOPS
from stopclock.schemas import JOURNEY_KEY
from stopclock.session import checkpoint

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# 2 ** 14 registers: about 8 kB per sketch, and a standard error of 0.8 percent.
SKETCH_LOG_SIZE = 14

_SAMPLE_SCALE = 1_000_000


def estimate_delay_quantiles(
    stops: DataFrame, min_stops: int = GOLD_MIN_STOPS
) -> DataFrame:
    """Estimate each station's delay percentiles in seconds, from scheduled and actual times."""
    delays = filter_served_arrivals(stops).select(
        "station_code", seconds_between("scheduled_time", "actual_time").alias("delay")
    )
    quantiles = percentile_approx("delay", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        delays.groupBy("station_code")
        .agg(
            count("delay").alias("arrivals"),
            quantiles[0].alias("p50_seconds"),
            quantiles[1].alias("p95_seconds"),
            quantiles[2].alias("p99_seconds"),
        )
        .filter(col("arrivals") >= min_stops)
    )


def build_monthly_sketches(archive: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the measured journeys and trains per station and month.

    Sketches ignore duplicates, so the archive does not need to be deduplicated first.
    """
    return (
        filter_valid_rows(archive)
        .filter(col("actual_time").isNotNull())
        .groupBy("station_code", trunc("departure_date", "month").alias("month"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64(*JOURNEY_KEY), SKETCH_LOG_SIZE).alias("journeys"),
            hll_sketch_agg("train_number", SKETCH_LOG_SIZE).alias("trains"),
        )
    )


def estimate_distinct_traffic(
    sketches: DataFrame, first_month: date | None = None, last_month: date | None = None
) -> DataFrame:
    """Estimate distinct journeys and trains per station, by month and over the range ('all')."""

    def estimate_cardinality(sketch_col: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_col))

    if first_month:
        sketches = sketches.filter(col("month") >= first_month)
    if last_month:
        sketches = sketches.filter(col("month") <= last_month)
    periods = array(date_format("month", "yyyy-MM"), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("station_code", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            estimate_cardinality("journeys").alias("journey_estimate"),
            estimate_cardinality("trains").alias("train_estimate"),
        )
    )


def find_late_hotspots(stops: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the combinations of station, track and local hour with the most late arrivals.

    The key's cardinality does not grow with traffic, so a full count is as cheap as a
    frequent-items sketch, and the results are exact.
    """
    group_cols = ["station_code", "commercial_track", "local_hour"]
    counts = checkpoint(
        filter_served_arrivals(stops)
        .filter("is_late")
        .withColumn("local_hour", local_hour("actual_time"))
        .groupBy(group_cols)
        .agg(count("*").alias("late_estimate"))
    )
    order_by = [desc("late_estimate"), *group_cols]
    return with_rank(
        counts.orderBy(order_by).limit(top_n), "place", [], order_by
    ).select(
        "place",
        *counts.columns,
        counts.agg(F.sum("late_estimate")).scalar().alias("total_late"),
    )


def is_in_journey_sample(fraction: float, seed: int = 0) -> Column:
    """Return a deterministic sampling predicate based on a seeded hash of the journey key.

    Applied to the archive, it downsamples the input of any analysis without splitting a journey.
    """
    hash_bucket = pmod(xxhash64(lit(seed), *JOURNEY_KEY), lit(_SAMPLE_SCALE))
    return hash_bucket < fraction * _SAMPLE_SCALE


def compute_sampled_punctuality(
    stops: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate monthly punctuality from a sample of whole journeys, and count all journeys."""
    journeys = (
        filter_commercial_arrivals(stops)
        .groupBy(*JOURNEY_KEY)
        .agg(count("*").alias("stops"), measures.on_time_count().alias("on_time"))
    )
    is_sampled = is_in_journey_sample(fraction, seed)
    on_time, total = (
        F.sum(when(is_sampled, col(name))) for name in ("on_time", "stops")
    )
    return journeys.groupBy(trunc("departure_date", "month").alias("stat_month")).agg(
        count("*").alias("journey_count"),
        count_if(is_sampled).alias("sampled_journeys"),
        measures.exact_percentage(on_time, total).alias("estimated_pct"),
    )
