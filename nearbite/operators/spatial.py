"""Distance calculations, radius filters and point-in-circle spatial joins."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearbite.functions.geo import (
    ECCENTRICITY_SQUARED,
    EQUATORIAL_RADIUS_KM,
    POLAR_RADIUS_KM,
    geodesic_km,
    great_circle_km,
    is_valid_point,
    position,
    with_geodesic_km,
)
from nearbite.functions.planning import evaluate_once
from nearbite.operators.joins import skew_join

# The radius of curvature is smallest along a meridian at the equator, which bounds the angle covered per kilometre.
_MIN_CURVATURE_RADIUS_KM = EQUATORIAL_RADIUS_KM * (1 - ECCENTRICITY_SQUARED)
# Grid cells have an edge of 2 ** level Earth radii: from about six metres to more than the whole globe.
_FINEST_LEVEL, _COARSEST_LEVEL = -20, 2


@dataclass(frozen=True)
class Point:
    """A point in WGS-84 degrees."""

    latitude: float
    longitude: float

    def __post_init__(self):
        if not (abs(self.latitude) <= 90 and math.isfinite(self.longitude)):
            raise ValueError(
                f"({self.latitude}, {self.longitude}) is not a point on the globe"
            )


@dataclass(frozen=True)
class Circle(Point):
    """The area strictly within ``radius_km`` of a centre point, by geodesic distance."""

    radius_km: float


def with_distance(
    df: DataFrame,
    origin: Point,
    *,
    spherical: bool = False,
    exact_up_to_km: float = math.inf,
) -> DataFrame:
    """Add ``distance_km``, the geodesic or great-circle distance from ``origin``. Invalid points get null."""
    positions = _with_positions(df, origin, spherical)
    endpoint_cols = ("_origin", "_point")
    if spherical:
        distances = positions.withColumn("distance_km", great_circle_km(*endpoint_cols))
    elif exact_up_to_km < math.inf:
        distances = positions.withColumn(
            "distance_km", geodesic_km(*endpoint_cols, exact_up_to_km=exact_up_to_km)
        )
    else:
        distances = with_geodesic_km(positions, *endpoint_cols)
    return distances.withColumn(
        "distance_km", F.when(is_valid_point(), F.col("distance_km"))
    ).drop(*endpoint_cols)


def filter_within_circle(df: DataFrame, circle: Circle) -> DataFrame:
    """Return the rows located inside ``circle``, with their ``distance_km`` from its centre."""
    candidates = _with_positions(
        df.where(is_valid_point() & _bounding_box_predicate(circle)),
        circle,
        spherical=False,
    )
    distances = candidates.withColumn(
        "distance_km",
        evaluate_once(
            geodesic_km("_origin", "_point", exact_up_to_km=circle.radius_km)
        ),
    )
    return distances.where(F.col("distance_km") < circle.radius_km).drop(
        "_origin", "_point"
    )


def is_valid_circle() -> Column:
    """Return a predicate for rows with valid coordinates and a positive, non-NaN ``radius_km``."""
    return is_valid_point() & F.expr("radius_km > 0 AND NOT isnan(radius_km)")


def join_circles(points: DataFrame, circles: DataFrame) -> DataFrame:
    """Join each point to every circle that contains it, and add its ``distance_km`` from the centre.

    Both tables have ``latitude`` and ``longitude``, and ``circles`` has ``radius_km``; their other columns are kept.

    This is an equi-join on grid cells. The grids are 3D Cartesian, so the poles and the antimeridian need no special
    handling. Each circle is assigned the grid level at which it overlaps at most eight cells, and each point is
    looked up once per level in use.
    """
    scaled_radius = F.expr(f"least(radius_km / {POLAR_RADIUS_KM}D, 2)")
    level = F.expr(
        f"int(least(greatest(ceil(log2(2 * _reach)), {_FINEST_LEVEL}), {_COARSEST_LEVEL}))"
    )
    circle_cells = (
        circles.where(is_valid_circle())
        .withColumns({"_centre": position(), "_reach": scaled_radius})
        .withColumn("_level", level)
        .drop("latitude", "longitude")
    )
    # Safe to collect: one row per grid level in use, so 23 at most.
    max_radius_by_level = dict(
        circle_cells.groupBy("_level").agg(F.max("radius_km")).collect()
    )

    def cell_index_sql(coordinate: str) -> str:
        return f"floor(({coordinate}) / pow(2, _level))"

    axes = {"_x": 0, "_y": 1, "_z": 2}
    for name, axis in axes.items():
        cell_range = f"sequence({cell_index_sql(f'_centre[{axis}] - _reach')}, {cell_index_sql(f'_centre[{axis}] + _reach')})"
        circle_cells = circle_cells.withColumn(name, F.explode(F.expr(cell_range)))
    point_cells = (
        points.where(is_valid_point())
        .withColumn("_point", position())
        .withColumn(
            "_level", F.explode(F.lit(sorted(max_radius_by_level)).cast("array<int>"))
        )
        .withColumns(
            {
                name: F.expr(cell_index_sql(f"_point[{axis}]"))
                for name, axis in axes.items()
            }
        )
        .drop("latitude", "longitude")
    )
    distance = geodesic_km(
        "_centre", "_point", exact_up_to_km=max(max_radius_by_level.values(), default=0)
    )
    return (
        skew_join(point_cells, circle_cells, ["_level", *axes])
        .withColumn("distance_km", evaluate_once(distance))
        .where("distance_km < radius_km")
        .drop("_level", *axes, "_point", "_centre", "_reach", "radius_km")
    )


def _with_positions(df: DataFrame, origin: Point, spherical: bool) -> DataFrame:
    origin_position = position(origin.latitude, origin.longitude, spherical=spherical)
    return df.withColumns(
        {"_origin": origin_position, "_point": position(spherical=spherical)}
    )


def _bounding_box_predicate(circle: Circle) -> Column:
    """Build a bounding-box prefilter for ``circle``. Unlike a distance filter, it supports predicate pushdown."""
    if not circle.radius_km > 0:
        return F.lit(False)
    angular_radius = circle.radius_km / _MIN_CURVATURE_RADIUS_KM
    lat_delta = math.degrees(angular_radius)
    in_lat_range = F.col("latitude").between(
        circle.latitude - lat_delta, circle.latitude + lat_delta
    )
    if abs(circle.latitude) + lat_delta >= 90:
        return in_lat_range
    lon_delta = math.degrees(
        math.asin(math.sin(angular_radius) / math.cos(math.radians(circle.latitude)))
    )
    west, east = (
        math.remainder(circle.longitude + offset, 360)
        for offset in (-lon_delta, lon_delta)
    )
    longitude = F.col("longitude")
    if west > east:
        return in_lat_range & ((longitude >= west) | (longitude <= east))
    return in_lat_range & (
        longitude.between(west, east) | (longitude <= -180) | (longitude >= 180)
    )
