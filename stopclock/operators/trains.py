"""Punctuality and cancellations by train, type and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lead,
    lit,
    max_by,
    struct,
    trunc,
    when,
)

from stopclock.algorithms.ranking import quantile, with_running_total
from stopclock.functions import clock, measures
from stopclock.functions.bitmaps import count_distinct_in_word, word_index
from stopclock.operators.journeys import (
    LOAD_KEY,
    at_last_row,
    measured_delay,
    filter_latest_load,
    summarise_journeys,
)
from stopclock.operators.stops import filter_commercial_arrivals, filter_served_arrivals
from stopclock.rules import ARRIVAL, LATE_THRESHOLD_MINUTES
from stopclock.schemas import JOURNEY_KEY


def compute_category_rollup(stops: DataFrame) -> DataFrame:
    """Compute punctuality by category, type and month (``level`` 3), with subtotals to level 0.

    ``stops`` must include the header columns. It is pre-aggregated to one row per journey and
    header, so the rollup expands journey rows rather than stop rows.
    """
    positive_delay = when(col("difference_minutes") > 0, col("difference_minutes"))
    journeys = (
        filter_commercial_arrivals(stops)
        .groupBy(*JOURNEY_KEY, "train_category", "train_type")
        .agg(
            count("*").alias("stops"),
            measures.on_time_count().alias("on_time"),
            F.sum(positive_delay).alias("delay"),
            count(positive_delay).alias("delayed"),
        )
        .withColumn("stat_month", trunc("departure_date", "month"))
    )
    group_cols = ["train_category", "train_type", "stat_month"]
    rolled_up = journeys.rollup(group_cols).agg(
        (len(group_cols) - bit_count(grouping_id())).alias("level"),
        F.sum("stops").alias("arrivals"),
        count_distinct(*JOURNEY_KEY).alias("journey_count"),
        measures.percentage(F.sum("on_time"), F.sum("stops")).alias("punctuality_pct"),
        measures.ratio(F.sum("delay"), F.sum("delayed")).alias("avg_delay_minutes"),
    )
    return rolled_up.select("level", *rolled_up.drop("level").columns)


def monthly_vs_published(stops: DataFrame, published: DataFrame) -> DataFrame:
    """Full outer join monthly punctuality per category with the latest published value."""
    join_key = ["stat_month", "train_category"]
    computed = (
        filter_commercial_arrivals(stops)
        .filter(col("train_category").isNotNull())
        .withColumn("stat_month", trunc("departure_date", "month"))
        .groupBy(join_key)
        .agg(
            count("*").alias("arrivals"),
            measures.punctuality_pct().alias("punctuality_pct"),
        )
    )
    latest_published = published.groupBy(join_key).agg(
        max_by("published_pct", "published_on").alias("published_pct")
    )
    return (
        computed.join(latest_published, join_key, "full")
        .fillna({"arrivals": 0})
        .withColumn("gap_points", col("punctuality_pct") - col("published_pct"))
    )


def compute_typical_arrival_times(stops: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute arrival time percentiles per train and station.

    Times are wall-clock seconds since midnight on the departure date. A train has one arrival per
    station and day, so group size is bounded by the number of days.
    """
    key = ["train_number", "station_code"]
    arrival_seconds = clock.wall_clock_seconds("actual_time") - clock.midnight_seconds(
        "departure_date"
    )
    arrival_times = filter_served_arrivals(stops).select(
        *key, arrival_seconds.alias("reading")
    )
    return (
        with_running_total(arrival_times, key, ["reading"], lit(1))
        .filter(col("key_total") >= min_days)
        .groupBy(key)
        .agg(
            count("*").alias("day_count"),
            quantile("reading", 0.1).alias("p10_seconds"),
            quantile("reading", 0.5).alias("median_seconds"),
            quantile("reading", 0.9).alias("p90_seconds"),
        )
    )


def build_cancellation_report(archive: DataFrame) -> DataFrame:
    """Count fully and partly cancelled journeys per day and category, using their latest loads."""
    header_cols = ["train_category", "train_cancelled"]
    partial_counts = (
        archive.filter(col("departure_date").isNotNull())
        .groupBy(*LOAD_KEY, *header_cols, word_index("stop_seq"))
        .agg(
            F.max("stop_seq").alias("last_seq"),
            count_distinct_in_word("stop_seq", where=col("cancelled")).alias(
                "cancelled_stops"
            ),
            count("station_code").alias("stops"),
        )
    )
    journeys = (
        filter_latest_load(partial_counts)
        .groupBy(*JOURNEY_KEY)
        .agg(
            F.max(struct("last_seq", *header_cols)).alias("last_row"),
            F.sum("cancelled_stops").alias("cancelled_stops"),
            F.sum("stops").alias("stops"),
        )
    )
    is_cancelled = col("last_row.train_cancelled").eqNullSafe(True)
    return journeys.groupBy("departure_date", "last_row.train_category").agg(
        count("*").alias("journey_count"),
        count_if(is_cancelled).alias("fully_cancelled"),
        count_if(~is_cancelled & (col("cancelled_stops") > 0)).alias(
            "partly_cancelled"
        ),
        count_if(col("stops") == 0).alias("without_stops"),
        F.sum("cancelled_stops").alias("cancelled_stops"),
    )


def find_late_streaks(
    archive: DataFrame,
    min_journeys: int = 3,
    late_threshold: int = LATE_THRESHOLD_MINUTES,
) -> DataFrame:
    """Find each train's consecutive journeys that ended late. Date gaps do not break a streak."""
    delay = when(col("stop_type") == ARRIVAL, measured_delay())
    summaries = summarise_journeys(
        archive, final_delay=at_last_row(delay, where=delay.isNotNull())
    )
    journeys = summaries.filter(col("final_delay").isNotNull())
    is_late = col("final_delay") > late_threshold
    train_window = Window.partitionBy("train_number").orderBy("departure_date")
    return (
        journeys.withColumns(
            {
                "streak": count_if(~is_late).over(train_window),
                "is_latest": lead("departure_date").over(train_window).isNull(),
            }
        )
        .filter(is_late)
        .groupBy("train_number", "streak")
        .agg(
            F.min("departure_date").alias("first_date"),
            F.max("departure_date").alias("last_date"),
            count("*").alias("journey_count"),
            F.max("final_delay").alias("max_delay_minutes"),
            bool_or("is_latest").alias("is_ongoing"),
        )
        .filter(col("journey_count") >= min_journeys)
        .drop("streak")
    )
