"""Predict a train's delay at its destination from data available at the journey's midpoint."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    log1p,
    max_by,
    min_by,
    signum,
    when,
)

from stopclock.functions.clock import SECONDS_PER_HOUR, seconds_between
from stopclock.functions.columns import coalesce_to_zero
from stopclock.models.training import fit_stages
from stopclock.operators.journeys import journey_rows, measured_delay
from stopclock.rules import PLAUSIBLE_RANGE
from stopclock.schemas import JOURNEY_KEY


def journeys_at_midpoint(archive: DataFrame) -> DataFrame:
    """Return journeys with a plausible midway and final delay, plus the rows and hours remaining."""
    delay, position = col("delay"), col("place")
    plausible_delay = when(measured_delay().between(*PLAUSIBLE_RANGE), measured_delay())
    first_half_position = when(
        (position * 2 <= col("row_count")) & delay.isNotNull(), position
    )
    scheduled_seconds_remaining = seconds_between(
        max_by("scheduled_time", first_half_position),
        max_by("scheduled_time", position),
    )
    return (
        journey_rows(
            archive.withColumn("delay", plausible_delay), "delay", "scheduled_time"
        )
        .groupBy(*JOURNEY_KEY)
        .agg(
            min_by(delay, first_half_position).alias("first_delay"),
            max_by(delay, first_half_position).alias("midway_delay"),
            max_by(delay, position).alias("final_delay"),
            (F.max(position) - F.max(first_half_position)).alias("rows_ahead"),
            coalesce_to_zero(scheduled_seconds_remaining / SECONDS_PER_HOUR).alias(
                "hours_ahead"
            ),
        )
        .dropna(subset=["midway_delay", "final_delay"])
    )


def fit(journeys: DataFrame) -> PipelineModel | None:
    """Fit a linear regression to the change in delay over the second half of each journey.

    Most trains recover a little time, while a few are severely delayed. The Huber loss keeps these
    outliers from biasing every prediction upwards.
    """
    features = _feature_columns()
    delay_change = col("final_delay") - col("midway_delay")
    training_df = journeys.withColumns(features).select(
        *features, delay_change.alias("label")
    )
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LinearRegression(loss="huber", maxIter=25, tol=1e-4),
    ]
    return fit_stages(stages, training_df)


def score(journeys: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each journey's ``predicted_delay``, falling back to its midway delay without a model."""
    delay_change = lit(0.0)
    if model:
        journeys = model.transform(journeys.withColumns(_feature_columns()))
        delay_change = col("prediction")
    predicted_delay = (col("midway_delay") + delay_change).alias("predicted_delay")
    return journeys.select(*JOURNEY_KEY, "midway_delay", "final_delay", predicted_delay)


def _feature_columns() -> dict[str, Column]:
    nonnegative_delay = greatest("midway_delay", lit(0))
    return {
        "behind": log1p(nonnegative_delay),
        "ahead": least("midway_delay", lit(0)),
        "recoverable": least(nonnegative_delay, "rows_ahead"),
        "trend": signum(col("midway_delay") - col("first_delay")),
        "rows_left": col("rows_ahead"),
        "hours_left": log1p(greatest("hours_ahead", lit(0))),
    }
