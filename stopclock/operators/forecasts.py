"""Accuracy metrics for the feed's delay forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, when

from stopclock.functions.clock import seconds_between
from stopclock.functions.measures import percentage
from stopclock.operators.stops import get_current_outcomes
from stopclock.rules import LATE_THRESHOLD_MINUTES
from stopclock.schemas import STOP_KEY

# Lower bounds of the lead time buckets, in minutes.
LEAD_BANDS = (0, 15, 30, 60, 120)


def compute_forecast_accuracy(
    archive: DataFrame, lead_bands: Sequence[int] = LEAD_BANDS
) -> DataFrame:
    """Compute delay forecast error by lead time, measured from ingestion to the scheduled time.

    A forecast is compared with its stop's current outcome, provided that comes from a later load
    and has the same ``stop_seq``. A negative error means that the train was later than forecast.
    """
    join_key = [*STOP_KEY, "stop_seq"]
    lead_time = seconds_between("ingested_at", "scheduled_time") / 60
    bucket = coalesce(
        *(when(lead_time >= edge, edge) for edge in sorted(lead_bands, reverse=True))
    )
    delay = col("difference_minutes").cast("long")
    forecasts = (
        archive.filter(
            col("actual_time").isNull() & delay.isNotNull() & bucket.isNotNull()
        )
        .select(
            *join_key,
            "ingested_at",
            bucket.alias("lead_minutes"),
            delay.alias("forecast"),
        )
        .distinct()
    )
    outcomes = get_current_outcomes(archive).select(
        *join_key,
        col("ingested_at").alias("known_at"),
        delay.alias("outcome"),
        "is_late",
    )
    error = col("forecast") - col("outcome")
    late_stops = count_if("is_late")
    true_positives = count_if(
        col("is_late") & (col("forecast") > LATE_THRESHOLD_MINUTES)
    )
    return (
        forecasts.join(outcomes, join_key)
        .filter((col("known_at") > col("ingested_at")) & col("outcome").isNotNull())
        .groupBy("lead_minutes")
        .agg(
            count("*").alias("forecasts"),
            avg(error).alias("mean_error_minutes"),
            avg(F.abs(error)).alias("mean_absolute_error_minutes"),
            late_stops.alias("late_stops"),
            percentage(true_positives, late_stops).alias("late_foreseen_pct"),
        )
    )
