"""Exact geospatial nearest-neighbour search, pruning candidates on successively finer grids."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    cos,
    explode,
    floor,
    greatest,
    least,
    lit,
    radians,
    struct,
    transform,
)

from stopclock.functions.geo import EARTH_RADIUS_KM, distance_km, point
from stopclock.session import broadcast_if_small, checkpoint

# Cell sizes in degrees. They are powers of two, so cells nest exactly; the first gives the four
# quadrants of the globe.
CELL_DEGREES = (256, 4, 1 / 4, 1 / 64)

_KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
_ROUNDING_MARGIN_KM = 0.001


def with_nearest_site(
    points: DataFrame, sites: DataFrame, site_id_col: str
) -> DataFrame:
    """Add ``site_id_col`` and ``distance_km`` of each point's nearest site, at any distance.

    Both inputs must have valid ``lat`` and ``lon``. Ties are broken by the lowest id, and both
    columns are null if ``sites`` is empty. Each point is compared only with the few candidate
    sites that can be nearest to some location in its grid cell.
    """
    finest_degrees = CELL_DEGREES[-1]
    indexed_points = points.withColumns(
        {
            "_x": floor(col("lon") / finest_degrees),
            "_y": floor(col("lat") / finest_degrees),
        }
    )
    occupied_cells = checkpoint(indexed_points.select("_x", "_y").distinct())
    candidates_by_cell = checkpoint(
        _find_candidate_sites(
            occupied_cells, sites.select(site_id_col, point().alias("_site"))
        )
        .groupBy("_x", "_y")
        .agg(collect_list(struct(site_id_col, "_site")).alias("_shortlist"))
    )
    candidate_count = candidates_by_cell.select(explode("_shortlist")).count()

    def to_distance_struct(candidate: Column) -> Column:
        distance = distance_km(point(), candidate["_site"])
        return struct(
            distance.alias("distance_km"), candidate[site_id_col].alias(site_id_col)
        )

    return (
        indexed_points.join(
            broadcast_if_small(candidates_by_cell, candidate_count),
            ["_x", "_y"],
            "left",
        )
        .withColumn("_nearest", array_min(transform("_shortlist", to_distance_struct)))
        .select(*points.columns, f"_nearest.{site_id_col}", "_nearest.distance_km")
    )


def _find_candidate_sites(occupied_cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the candidate nearest sites for each occupied cell of the finest grid."""
    quadrant_indices = lit([-1, 0])
    candidates = sites.withColumn("_x", explode(quadrant_indices)).withColumn(
        "_y", explode(quadrant_indices)
    )
    for parent_degrees, child_degrees in zip(CELL_DEGREES, CELL_DEGREES[1:]):
        cells = occupied_cells.select(
            *(_cell_index(axis, parent_degrees).alias(axis) for axis in ("_x", "_y")),
            *(
                _cell_index(axis, child_degrees).alias(f"_inner{axis}")
                for axis in ("_x", "_y")
            ),
        ).distinct()
        child_candidates = cells.join(candidates, ["_x", "_y"]).select(
            col("_inner_x").alias("_x"), col("_inner_y").alias("_y"), *sites.columns
        )
        candidates = _prune_candidates(child_candidates, child_degrees)
    return candidates


def _cell_index(finest_index_col: str, cell_degrees: float) -> Column:
    return floor(col(finest_index_col) * (CELL_DEGREES[-1] / cell_degrees))


def _prune_candidates(candidates: DataFrame, cell_degrees: float) -> DataFrame:
    """Drop sites that cannot be nearest anywhere in their cell, using the triangle inequality."""
    centre_lat = (col("_y") + 0.5) * cell_degrees
    centre_lon = (col("_x") + 0.5) * cell_degrees
    centre_lat = greatest(least(centre_lat, lit(90.0)), lit(-90.0))
    # Upper bound on the distance from the centre to any point in the cell: half a cell along the
    # centre's parallel plus half a cell along a meridian.
    radius_km = (1 + cos(radians(centre_lat))) * (_KM_PER_DEGREE * cell_degrees / 2)
    min_distance_km = F.min("_km").over(Window.partitionBy("_x", "_y"))
    return (
        candidates.withColumn(
            "_km", distance_km(point(centre_lat, centre_lon), "_site")
        )
        .withColumn("_reach_km", min_distance_km + 2 * radius_km + _ROUNDING_MARGIN_KM)
        .filter(col("_km") <= col("_reach_km"))
        .drop("_km", "_reach_km")
    )
