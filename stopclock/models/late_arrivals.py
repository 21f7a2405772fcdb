"""Predict the probability that a scheduled arrival is late, using only timetable features."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, log1p

from stopclock.functions.clock import is_weekend, local_hour
from stopclock.models.training import fit_stages
from stopclock.operators.stops import filter_served_arrivals
from stopclock.schemas import JOURNEY_KEY

# Feature hashing keeps the model size fixed for any number of trains, and handles unseen ones.
HASHED_FEATURES = 2**17
_DEFAULT_PROBABILITY = 0.5


def fit(stops: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression to the served arrivals in ``stops``.

    Timetables repeat daily, so identical examples are aggregated and weighted by count. The
    optimiser then iterates over distinct examples, whose number does not grow with the history.
    """
    features = _feature_columns()
    training_df = (
        _labelled_arrivals(stops)
        .withColumns(features)
        .groupBy(*features, col("is_late").cast("double").alias("label"))
        .count()
    )
    stages = [
        FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
        ),
        LogisticRegression(weightCol="count", regParam=0.1, maxIter=15, tol=1e-4),
    ]
    return fit_stages(stages, training_df)


def score(stops: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return served arrivals with their ``is_late`` label and predicted ``late_probability``."""
    arrivals = _labelled_arrivals(stops)
    probability = lit(_DEFAULT_PROBABILITY)
    if model:
        arrivals = model.transform(arrivals.withColumns(_feature_columns()))
        probability = vector_to_array(col("probability"))[1]
    return arrivals.select(
        *JOURNEY_KEY, "station_code", "is_late", probability.alias("late_probability")
    )


def _labelled_arrivals(stops: DataFrame) -> DataFrame:
    return filter_served_arrivals(stops).filter(col("is_late").isNotNull())


def _feature_columns() -> dict[str, Column]:
    """Return features known before departure. Strings and booleans are hashed as categories."""
    return {
        "train": col("train_number").cast("string"),
        "station": col("station_code"),
        "type": col("train_type"),
        "line": col("commuter_line_id"),
        "hour": local_hour("scheduled_time").cast("string"),
        "weekend": is_weekend("departure_date"),
        "distance": log1p(greatest("stop_seq", lit(0))),
    }
