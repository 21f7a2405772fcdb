"""The distribution of arrival delays.

``count_arrivals_by_delay`` aggregates arrivals to one row per delay minute within a bounded range.
The histogram, CDF and exact quantiles are all computed from that small frequency table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    percentile,
    sequence,
    struct,
    when,
)

from stopclock.algorithms.ranking import with_running_total
from stopclock.functions.columns import coalesce_to_zero, integer_divide
from stopclock.functions.measures import exact_percentage
from stopclock.operators.stops import filter_measured_arrivals
from stopclock.rules import DISTRIBUTION_RANGE, SELECTABLE_THRESHOLDS
from stopclock.schemas import JOURNEY_KEY


def trim_delay_outliers(
    stops: DataFrame, bounds: tuple[int, int] = DISTRIBUTION_RANGE
) -> DataFrame:
    """Return measured arrivals with a non-null ``delay_minutes`` within ``bounds``, inclusive."""
    delay = col("difference_minutes")
    trimmed = filter_measured_arrivals(stops).filter(delay.between(*bounds))
    return trimmed.select(*JOURNEY_KEY, "station_code", delay.alias("delay_minutes"))


def count_arrivals_by_delay(
    stops: DataFrame, bounds: tuple[int, int] = DISTRIBUTION_RANGE
) -> DataFrame:
    """Count measured ``arrivals`` per ``delay_minutes``, excluding outliers."""
    delays = trim_delay_outliers(stops, bounds)
    return delays.groupBy("delay_minutes").agg(count("*").alias("arrivals"))


def delay_histogram(counts: DataFrame, bins: int = 50) -> DataFrame:
    """Count arrivals in equal-width bins from the minimum to maximum delay, including empty bins.

    Bins are left-inclusive, and the last also includes its upper edge. A single distinct delay
    yields one bin.
    """
    summary = counts.agg(
        F.min("delay_minutes").alias("least"),
        (F.max("delay_minutes") - F.min("delay_minutes")).alias("span"),
        collect_list(struct("delay_minutes", "arrivals")).alias("counts"),
    )
    min_delay = col("least")
    span = col("span")
    bin_number = col("bin")
    bin_count = when(span > 0, bins).when(span == 0, 1)

    def add_if_in_bin(acc: Column, entry: Column) -> Column:
        bin_index = integer_divide(
            (entry["delay_minutes"] - min_delay) * bins, greatest(span, lit(1))
        )
        in_bin = least(bin_index + 1, lit(bins)) == bin_number
        return acc + when(in_bin, entry["arrivals"]).otherwise(0)

    return summary.withColumn("bin", explode(sequence(lit(1), bin_count))).select(
        bin_number,
        ((min_delay * bins + span * (bin_number - 1)) / bins).alias("lower_edge"),
        ((min_delay * bins + span * bin_number) / bins).alias("upper_edge"),
        aggregate("counts", lit(0).cast("long"), add_if_in_bin).alias("arrivals"),
    )


def compute_delay_cdf(counts: DataFrame) -> DataFrame:
    """Compute the cumulative percentage of arrivals at or below each delay."""
    return with_running_total(counts, [], ["delay_minutes"], "arrivals").select(
        *counts.columns,
        exact_percentage("running_total", "key_total").alias("cumulative_pct"),
    )


def summarize_delays(
    counts: DataFrame, thresholds: Sequence[int] = SELECTABLE_THRESHOLDS
) -> DataFrame:
    """Compute the late percentage per threshold, with the exact median and 95th percentile."""
    delay = col("delay_minutes")
    arrivals = col("arrivals")
    late_counts = [
        struct(
            lit(threshold).alias("threshold_minutes"),
            F.sum(when(delay > threshold, arrivals).otherwise(0)).alias("late"),
        )
        for threshold in thresholds
    ]
    summary = counts.agg(
        array(late_counts).alias("by_threshold"),
        coalesce_to_zero(F.sum(arrivals)).alias("arrivals"),
        percentile(delay, 0.5, arrivals).alias("median_minutes"),
        percentile(delay, 0.95, arrivals).alias("p95_minutes"),
    )
    return summary.select("*", inline("by_threshold")).select(
        "threshold_minutes",
        arrivals,
        exact_percentage("late", arrivals).alias("late_pct"),
        "median_minutes",
        "p95_minutes",
    )
