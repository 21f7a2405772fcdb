"""Relationship between weather and delay at each station. All metrics use served arrivals."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    min_by,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from stopclock.algorithms.asof import asof_join
from stopclock.functions import measures
from stopclock.functions.clock import SECONDS_PER_HOUR, local_date
from stopclock.functions.columns import finite_or_null
from stopclock.operators.stops import filter_served_arrivals
from stopclock.rules import DISTRIBUTION_RANGE

READING_MAX_AGE_SECONDS = 6 * SECONDS_PER_HOUR
STATION_DAY_KEY = ["station_code", "departure_date"]

# Two regressors are treated as collinear when 1 - r^2 between them is at most this value.
_COLLINEARITY_TOLERANCE = 1e-12


def aggregate_daily_weather(readings: DataFrame) -> DataFrame:
    """Aggregate all sensors' readings to the worst conditions per station and local date."""
    return readings.groupBy(
        "station_code", local_date("observed_at").alias("departure_date")
    ).agg(
        F.min(finite_or_null("temperature_c")).alias("temperature"),
        F.max(finite_or_null("precipitation_mm")).alias("precipitation"),
        F.max(finite_or_null("snow_depth_cm")).alias("snow"),
    )


def weather_correlation(
    stops: DataFrame, readings: DataFrame, min_days: int = 10
) -> DataFrame:
    """Correlate the daily share of late arrivals with each weather variable, per station."""
    late_shares = (
        filter_served_arrivals(stops)
        .groupBy(STATION_DAY_KEY)
        .agg((measures.late_count() / F.count("*")).alias("late_share"))
    )

    def correlate_with(weather_col: str) -> Column:
        share = when(col(weather_col).isNotNull(), col("late_share"))
        stddev_product = stddev_pop(share) * stddev_pop(weather_col)
        return when(
            _has_variation(share) & _has_variation(weather_col),
            covar_pop(share, weather_col) / stddev_product,
        )

    return (
        late_shares.join(aggregate_daily_weather(readings), STATION_DAY_KEY)
        .groupBy("station_code")
        .agg(
            F.count("*").alias("day_count"),
            correlate_with("temperature").alias("corr_temperature"),
            correlate_with("precipitation").alias("corr_precipitation"),
            correlate_with("snow").alias("corr_snow"),
        )
        .filter(col("day_count") >= min_days)
    )


def weather_punctuality(
    stops: DataFrame,
    readings: DataFrame,
    max_age_seconds: int = READING_MAX_AGE_SECONDS,
) -> DataFrame:
    """Compute punctuality per station and weather type, using the latest reading as of arrival."""
    temperature = finite_or_null("temperature_c")
    precipitation = finite_or_null("precipitation_mm")
    is_freezing = min_by(temperature, "sensor_id") < 0
    has_precipitation = min_by(precipitation, "sensor_id") > 0
    weather_type = (
        when(is_freezing & has_precipitation, "snowfall")
        .when(is_freezing, "frost")
        .when(has_precipitation, "rain")
        .otherwise("dry")
    )
    conditions = (
        readings.filter(temperature.isNotNull() & precipitation.isNotNull())
        .groupBy("station_code", "observed_at")
        .agg(weather_type.alias("weather"))
    )
    arrivals = filter_served_arrivals(stops).select(
        "station_code", "actual_time", "difference_minutes", "is_late"
    )
    return (
        asof_join(
            arrivals,
            conditions,
            ["station_code"],
            "actual_time",
            "observed_at",
            max_age_seconds,
        )
        .fillna({"weather": "unknown"})
        .groupBy("station_code", "weather")
        .agg(
            F.count("*").alias("arrivals"),
            measures.punctuality_pct().alias("punctuality_pct"),
            measures.mean_positive_delay().alias("avg_delay_minutes"),
        )
    )


def fit_delay_regression(
    stops: DataFrame, readings: DataFrame, min_arrivals: int = 50
) -> DataFrame:
    """Fit a least-squares regression of delay on daily temperature and precipitation per station.

    Arrivals on the same day share their regressors, so they are pre-aggregated to a count, mean and
    variance. All stations are then solved at once from their centred moments. Outliers are dropped.
    """
    count = col("count")
    daily_stats = (
        filter_served_arrivals(stops)
        .filter(col("difference_minutes").between(*DISTRIBUTION_RANGE))
        .groupBy(STATION_DAY_KEY)
        .agg(
            F.count("*").alias("count"),
            avg("difference_minutes").alias("y"),
            var_pop("difference_minutes").alias("variance"),
        )
        .join(aggregate_daily_weather(readings), STATION_DAY_KEY)
        .withColumnsRenamed({"temperature": "t", "precipitation": "p"})
        .dropna(subset=["t", "p"])
    )
    station_window = Window.partitionBy("station_code")
    means = {
        f"mean_{name}": F.sum(count * col(name)).over(station_window)
        / F.sum(count).over(station_window)
        for name in "tpy"
    }
    centred = {name: col(name) - col(f"mean_{name}") for name in "tpy"}
    moments = (
        daily_stats.withColumns(means)
        .groupBy("station_code", *means)
        .agg(
            F.sum(count).alias("arrivals"),
            F.sum(count * col("variance")).alias("within_days"),
            (_has_variation("t") & _has_variation("p")).alias("weather_varies"),
            *(
                F.sum(count * centred[a] * centred[b]).alias(a + b)
                for a, b in combinations_with_replacement("tpy", 2)
            ),
        )
        .filter(col("arrivals") >= min_arrivals)
    )

    tt, tp, ty, pp, py, yy = map(col, ("tt", "tp", "ty", "pp", "py", "yy"))
    is_full_rank = col("weather_varies") & (
        tt * pp - tp * tp > _COLLINEARITY_TOLERANCE * tt * pp
    )
    determinant = when(is_full_rank, tt * pp - tp * tp)
    temp_coef = (pp * ty - tp * py) / determinant
    precip_coef = (tt * py - tp * ty) / determinant
    intercept = col("mean_y") - temp_coef * col("mean_t") - precip_coef * col("mean_p")
    return moments.select(
        "station_code",
        "arrivals",
        intercept.alias("intercept"),
        temp_coef.alias("per_degree"),
        precip_coef.alias("per_mm"),
        try_divide(temp_coef * ty + precip_coef * py, yy + col("within_days")).alias(
            "r_squared"
        ),
    )


def _has_variation(column: Column | str) -> Column:
    """Return whether a group's values differ. A constant's computed variance may not be exactly 0."""
    return F.min(column) < F.max(column)
