"""Coordinates and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    get,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from stopclock.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def longitude(location: ColumnOrName) -> Column:
    """Return the longitude (first coordinate) of a GeoJSON point, or null if missing."""
    return get(as_column(location)["coordinates"], 0)


def latitude(location: ColumnOrName) -> Column:
    """Return the latitude (second coordinate) of a GeoJSON point, or null if missing."""
    return get(as_column(location)["coordinates"], 1)


def has_coordinates(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check that both coordinates are non-null, without validating their values."""
    return as_column(lat).isNotNull() & as_column(lon).isNotNull()


def is_located(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check that both coordinates are in range and non-zero. Zero indicates no GPS fix."""
    lat, lon = as_column(lat), as_column(lon)
    return (lat != 0) & (lon != 0) & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def point(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Build the struct of ``lat`` and ``lon`` that ``distance_km`` expects."""
    return struct(as_column(lat).alias("lat"), as_column(lon).alias("lon"))


def distance_km(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the great-circle (haversine) distance between two points; null if either is null."""
    start, end = as_column(start), as_column(end)

    def haversine(axis: str) -> Column:
        return F.pow(sin(radians(end[axis] - start[axis]) / 2), 2)

    cos_lat_product = cos(radians(start["lat"])) * cos(radians(end["lat"]))
    half_chord = least(
        sqrt(haversine("lat") + cos_lat_product * haversine("lon")), lit(1.0)
    )
    return when(
        start.isNotNull() & end.isNotNull(), 2 * EARTH_RADIUS_KM * asin(half_chord)
    )
