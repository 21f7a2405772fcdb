"""Cluster stations by their delay distributions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit

from stopclock.functions.labels import delay_band
from stopclock.operators.stops import filter_served_arrivals
from stopclock.rules import GOLD_MIN_STOPS
from stopclock.session import checkpoint

_SHARE_COLUMNS = {
    "on_time_share": "on_time",
    "minor_share": "minor",
    "major_share": "major",
}


def delay_profiles(stops: DataFrame, min_stops: int = GOLD_MIN_STOPS) -> DataFrame:
    """Compute the share of each station's served arrivals in each delay band."""
    shares = [
        avg((delay_band("difference_minutes") == band).cast("int")).alias(column)
        for column, band in _SHARE_COLUMNS.items()
    ]
    return (
        filter_served_arrivals(stops)
        .groupBy("station_code")
        .agg(count("difference_minutes").alias("arrivals"), *shares)
        .filter(col("arrivals") >= min_stops)
        .drop("arrivals")
    )


def cluster_stations(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add a zero-based k-means ``cluster_id`` to the delay profiles."""
    features_df = checkpoint(profiles).withColumn(
        "features", array_to_vector(array(*_SHARE_COLUMNS))
    )
    if features_df.isEmpty():
        return features_df.drop("features").withColumn("cluster_id", lit(0))
    # The default solver fails if there are fewer distinct points than clusters.
    model = KMeans(
        k=num_clusters, seed=seed, solver="row", predictionCol="cluster_id"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
