"""Geospatial top-k joins.

Every input has a unique id as its first column, plus ``latitude`` and ``longitude``. A *circle* also has
``radius_km``; one with an invalid point or radius matches nothing. All other columns are preserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearbite.functions.geo import geodesic_km, is_valid_point, position
from nearbite.operators.search import (
    DotProductInRadius,
    NearestOnEllipsoid,
    NearestOnSphere,
    SearchLimits,
    top_matches,
)
from nearbite.operators.spatial import is_valid_circle

_UNBOUNDED_RADIUS = "double('inf')"


def find_nearest_neighbours(
    places: DataFrame, k: int, limits: SearchLimits = SearchLimits()
) -> DataFrame:
    """Find each place's ``k`` nearest neighbours, excluding the place itself.

    Returns the place's id, ``rank``, ``neighbour_id`` and great-circle ``distance_km``.
    """
    vector = _position_with_radius(_UNBOUNDED_RADIUS, spherical=True).alias("vector")
    queries = places.where(is_valid_point()).select(places.columns[0], vector)
    candidates = queries.toDF("neighbour_id", "vector")
    return _with_distance(
        top_matches(
            queries, candidates, NearestOnSphere(), k, exclude_self=True, limits=limits
        )
    )


def find_nearest_in_radius(
    circles: DataFrame, places: DataFrame, k: int, limits: SearchLimits = SearchLimits()
) -> DataFrame:
    """Return the ``k`` places in each circle that are nearest to its centre, with ``rank`` and ``distance_km``."""
    queries = _as_vectors(
        circles.where(is_valid_circle()), _position_with_radius("radius_km")
    )
    candidates = _as_vectors(
        places.where(is_valid_point()), _position_with_radius(_UNBOUNDED_RADIUS)
    )
    return _with_distance(
        top_matches(queries, candidates, NearestOnEllipsoid(), k, limits=limits)
    )


def find_top_k_in_radius(
    circles: DataFrame, places: DataFrame, k: int, limits: SearchLimits = SearchLimits()
) -> DataFrame:
    """Return the ``k`` highest-scoring places in each circle, with ``rank``, ``score`` and ``distance_km``.

    The score is the dot product of the two inputs' ``vector`` columns.
    """
    queries = circles.where(is_valid_circle()).withColumn("_centre", position())
    candidates = places.where(is_valid_point()).withColumn("_place_at", position())
    matches = top_matches(
        _as_vectors(queries, F.concat(_position_with_radius("radius_km"), "vector")),
        _as_vectors(
            candidates, F.concat(_position_with_radius(_UNBOUNDED_RADIUS), "vector")
        ),
        DotProductInRadius(),
        k,
        limits=limits,
    )
    return matches.withColumn("distance_km", geodesic_km("_centre", "_place_at")).drop(
        "_centre", "_place_at"
    )


def _position_with_radius(radius_km_expr: str, spherical: bool = False) -> Column:
    return F.array_append(position(spherical=spherical), F.expr(radius_km_expr))


def _as_vectors(df: DataFrame, vector: Column) -> DataFrame:
    return df.withColumn("vector", vector).drop("latitude", "longitude", "radius_km")


def _with_distance(matches: DataFrame) -> DataFrame:
    return matches.withColumn("distance_km", F.abs("score")).drop("score")
