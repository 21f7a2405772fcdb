"""Dashboard reports on network performance over time. ``daily`` is the daily-grain gold table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    lit,
    row_number,
    unix_date,
    when,
)

from stopclock.functions import measures
from stopclock.functions.clock import day_of_week, weekday_label
from stopclock.functions.columns import coalesce_to_zero
from stopclock.operators.stops import filter_commercial_arrivals
from stopclock.rules import SELECTABLE_THRESHOLDS, TARGET_PCT


def dataset_overview(stops: DataFrame) -> DataFrame:
    """Return a single-row summary of all measured stops, including departures."""
    positive_delay = when(col("difference_minutes") > 0, col("difference_minutes"))
    daily_totals = (
        stops.filter(col("actual_time").isNotNull())
        .groupBy("departure_date")
        .agg(
            count_distinct("train_number").alias("journeys"),
            count("*").alias("stops"),
            F.sum(positive_delay).alias("delay_minutes"),
            count(positive_delay).alias("delayed_stops"),
        )
    )
    return daily_totals.agg(
        count("*").alias("day_count"),
        coalesce_to_zero(F.sum("journeys")).alias("journey_count"),
        coalesce_to_zero(F.sum("stops")).alias("stop_count"),
        F.min("departure_date").alias("first_date"),
        F.max("departure_date").alias("last_date"),
        measures.ratio(F.sum("delay_minutes"), F.sum("delayed_stops")).alias(
            "avg_delay_minutes"
        ),
    )


def compute_network_kpis(daily: DataFrame, target_pct: float = TARGET_PCT) -> DataFrame:
    """Return the network KPIs in one row. Days are weighted equally, regardless of traffic."""
    punctuality = avg(measures.to_tenths("punctuality_pct")) / 10
    return daily.agg(
        punctuality.alias("avg_punctuality_pct"),
        (punctuality - target_pct).alias("gap_to_target"),
        (avg(measures.to_tenths("avg_delay_minutes")) / 10).alias("avg_delay_minutes"),
        coalesce_to_zero(F.sum("total_trains")).alias("total_trains"),
        count("*").alias("day_count"),
    )


def compute_daily_trend(daily: DataFrame, target_pct: float = TARGET_PCT) -> DataFrame:
    """Compare each day with the target and add rolling punctuality over 7 calendar days."""
    date_window = Window.orderBy(unix_date("departure_date"))
    rolling_window = date_window.rangeBetween(-6, Window.currentRow)
    week_pct = measures.exact_percentage(
        F.sum("on_time_stops").over(rolling_window),
        F.sum("total_stops").over(rolling_window),
    )
    return daily.select(
        "departure_date",
        row_number().over(date_window).alias("day_rank"),
        "total_trains",
        "punctuality_pct",
        "avg_delay_minutes",
        (col("punctuality_pct") >= target_pct).alias("meets_target"),
        week_pct.alias("week_pct"),
    )


def punctuality_by_threshold(
    stops: DataFrame, thresholds: Sequence[int] = SELECTABLE_THRESHOLDS
) -> DataFrame:
    """Compute daily punctuality per threshold, so switching thresholds needs no new gold table.

    Arrivals are pre-aggregated by delay, and only those counts are exploded per threshold.
    """
    on_time = when(col("difference_minutes") <= col("threshold_minutes"), col("count"))
    return (
        filter_commercial_arrivals(stops)
        .groupBy("departure_date", "difference_minutes")
        .count()
        .withColumn("threshold_minutes", explode(lit(list(thresholds))))
        .groupBy("departure_date", "threshold_minutes")
        .agg(
            F.sum("count").alias("total_stops"),
            measures.percentage(coalesce_to_zero(F.sum(on_time)), F.sum("count")).alias(
                "punctuality_pct"
            ),
        )
    )


def weekday_volume(daily: DataFrame) -> DataFrame:
    """Compute total trains and unrounded mean daily punctuality by day of week."""
    weekday = day_of_week("departure_date").alias("day_of_week")
    return daily.groupBy(weekday, "day_name", "is_weekend").agg(
        F.sum("total_trains").alias("total_trains"),
        (avg(measures.to_tenths("punctuality_pct")) / 10).alias("avg_punctuality"),
    )


def compute_weekday_punctuality(daily: DataFrame) -> DataFrame:
    """Compute traffic totals and unweighted means of daily punctuality and delay by day of week."""

    def rounded_mean(metric: str, decimals: int) -> Column:
        return measures.ratio(
            F.sum(measures.to_tenths(metric)), count(metric) * 10, decimals
        )

    return daily.groupBy(
        day_of_week("departure_date").alias("day_of_week"),
        "day_name",
        weekday_label("departure_date").alias("label"),
        "is_weekend",
    ).agg(
        F.sum("total_trains").alias("total_trains"),
        rounded_mean("punctuality_pct", 1).alias("avg_punctuality"),
        rounded_mean("avg_delay_minutes", 2).alias("avg_delay"),
        F.sum("total_stops").alias("total_stops"),
        F.sum("on_time_stops").alias("on_time_stops"),
    )
