"""Predict the cause category of late stops, training on the minority that are labelled."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, get, greatest, lit

from stopclock.functions.clock import local_date
from stopclock.functions.columns import finite_or_null
from stopclock.functions.timetable import first_element
from stopclock.models.training import fit_stages
from stopclock.schemas import STOP_KEY

HASHED_FEATURES = 2**13


def late_stops(stops: DataFrame, readings: DataFrame) -> DataFrame:
    """Return late stops with their ``known_category``, if any, joined to the daily weather.

    Most stations have no sensor, so readings are averaged over the whole network.
    """
    daily_weather = readings.groupBy(
        local_date("observed_at").alias("departure_date")
    ).agg(
        avg(finite_or_null("temperature_c")).alias("temperature"),
        avg(finite_or_null("precipitation_mm")).alias("precipitation"),
    )
    return (
        stops.filter("is_late")
        .select(
            *STOP_KEY, first_element("causes.category_code").alias("known_category")
        )
        .join(daily_weather, "departure_date", "left")
    )


def fit(late_stops_df: DataFrame) -> PipelineModel | None:
    """Fit a multinomial logistic regression to the stops with a known category."""
    features = _feature_columns()
    training_df = (
        late_stops_df.filter(col("known_category").isNotNull())
        .withColumns(features)
        .groupBy(*features, col("known_category").alias("category"))
        .count()
    )
    stages = [
        StringIndexer(inputCol="category", outputCol="label"),
        FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
        ),
        LogisticRegression(weightCol="count", regParam=0.05, maxIter=15, tol=1e-4),
    ]
    return fit_stages(stages, training_df)


def score(late_stops_df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return late stops with a ``predicted_category``, which is null only if there is no model."""
    category = lit(None).cast("string")
    if model:
        indexer, *scoring_stages = model.stages
        late_stops_df = PipelineModel(scoring_stages).transform(
            late_stops_df.withColumns(_feature_columns())
        )
        category = get(lit(indexer.labels), col("prediction").cast("int"))
    return late_stops_df.select(
        *STOP_KEY, "known_category", category.alias("predicted_category")
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "station": col("station_code"),
        "frost": greatest(-col("temperature"), lit(0.0)),
        "wetness": col("precipitation"),
    }
