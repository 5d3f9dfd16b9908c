"""Distances between points given in WGS-84 degrees.

Each point is first converted to a *position*: a unit vector stored as an array of three doubles. Positions have no
discontinuity at the antimeridian or the poles, and short distances between them need no trigonometry. Long distances
use Vincenty's inverse formula (1975), with bisection for nearly antipodal points, where the iteration converges poorly.

The formulas are built as SQL strings. Their arguments are column names, or numbers for constant coordinates.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS-84 ellipsoid parameters, and the sphere radius used for great-circle distances.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563
SPHERE_RADIUS_KM = 6373.0

POLAR_RADIUS_KM = EQUATORIAL_RADIUS_KM * (1 - FLATTENING)
ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
SECOND_ECCENTRICITY_SQUARED = ECCENTRICITY_SQUARED / (1 - ECCENTRICITY_SQUARED)

# The closed-form approximation is accurate to a millimetre up to this distance.
SHORT_LINE_KM = 200.0
# Steps needed to solve for the longitude on the auxiliary sphere to double precision.
BISECTION_STEPS = 46
# Points at exactly opposite latitudes can have two shortest paths. Shifting one by millimetres breaks the tie.
ANTIPODAL_EPSILON = 1e-9

_ITERATIONS = 4

# Named SQL expressions, each of which may reference earlier ones.
_Bindings = dict[str, str]

# Great-circle arc terms on the auxiliary sphere. ``turn`` is Vincenty's lambda, the longitude difference in radians.
_ARC_TERMS: _Bindings = {
    "sine": "hypot(cos_b * sin(turn), cos_a * sin_b - sin_a * cos_b * cos(turn))",
    "cosine": "sin_a * sin_b + cos_a * cos_b * cos(turn)",
    "sin_azimuth": "try_divide(cos_a * cos_b * sin(turn), sine)",
    "cos2_azimuth": "1 - sin_azimuth * sin_azimuth",
    "middle": "cosine * cos2_azimuth - 2 * sin_a * sin_b",
    "ripple": "cosine * (2 * middle * middle - cos2_azimuth * cos2_azimuth)",
    "c": f"{FLATTENING}D / 16 * (4 + {FLATTENING}D * (4 - 3 * cos2_azimuth))",
}
# The geodesic's lambda is the fixed point of this update.
_NEXT_LAMBDA = f"""apart + {FLATTENING}D * (1 - c * cos2_azimuth) * sin_azimuth
    * (atan2(sine, cosine) + c * sine * (middle + c * ripple))"""
_SERIES_TERMS: _Bindings = {
    "u2": f"{SECOND_ECCENTRICITY_SQUARED}D * cos2_azimuth",
    "stretch": "1 + u2 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2))) / 16384",
    "lag": f"{SECOND_ECCENTRICITY_SQUARED}D * (256 + u2 * (-128 + u2 * (74 - 47 * u2))) / 1024",
    "wobble": "middle * (4 * sine * sine - 3) * (4 * middle * middle - 3 * cos2_azimuth * cos2_azimuth)",
}
_GEODESIC_LENGTH = f"""{POLAR_RADIUS_KM}D * stretch
    * (atan2(sine, cosine) - lag * sine * (middle + lag / 4 * (ripple - lag / 6 * wobble)))"""
_IS_NEARLY_ANTIPODAL = "sin_a * sin_b + cos_a * cos_b * cos(apart) < cos(radians(150))"


def is_valid_point(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Check that both coordinates are finite and the latitude is in [-90, 90]. Spark orders NaN above infinity."""
    return F.expr(f"{latitude} BETWEEN -90 AND 90 AND abs({longitude}) < double('inf')")


def site() -> Column:
    """Return the row-major id of the 0.01-degree grid cell containing the point, or 0 if the point is invalid."""
    cell_id = F.expr(
        "int((latitude + 90) * 100) * 36000 + int(pmod(longitude + 180, 360) * 100)"
    )
    return F.when(is_valid_point(), cell_id).otherwise(0)


def position(
    latitude: str | float = "latitude",
    longitude: str | float = "longitude",
    *,
    spherical: bool = False,
) -> Column:
    """Convert a valid point to a position for :func:`geodesic_km`, or for :func:`great_circle_km` if ``spherical``."""
    latitude, longitude = (
        value if isinstance(value, str) else f"{float(value)}D"
        for value in (latitude, longitude)
    )
    lat_rad = f"radians({latitude})"
    if not spherical:
        lat_rad = f"atan({1 - FLATTENING}D * tan({lat_rad}))"
    lon_rad = f"radians(if(abs({latitude}) = 90, 0, pmod({longitude}, 360)))"
    return F.expr(
        f"array(cos({lat_rad}) * cos({lon_rad}), cos({lat_rad}) * sin({lon_rad}), sin({lat_rad}))"
    )


def great_circle_km(a: str, b: str) -> Column:
    """Return the haversine distance between two spherical positions."""
    sum_norm_sq = " + ".join(f"pow({a}[{axis}] + {b}[{axis}], 2)" for axis in range(3))
    return F.expr(
        f"{2 * SPHERE_RADIUS_KM}D * atan2(sqrt({_squared_distance_sql(a, b)}), sqrt({sum_norm_sq}))"
    )


def geodesic_km(a: str, b: str, *, exact_up_to_km: float = math.inf) -> Column:
    """Return the geodesic distance between two positions on the ellipsoid, accurate to a centimetre.

    When filtering by radius, pass the radius as ``exact_up_to_km``. Values up to ``SHORT_LINE_KM`` omit the
    long-distance branch, which Spark evaluates without codegen. If many distances are long, use
    :func:`with_geodesic_km`.
    """
    if exact_up_to_km <= SHORT_LINE_KM:
        return F.expr(_short_distance_sql(a, b))
    iteration_sql = f"aggregate(sequence(1, {_ITERATIONS}), apart, (turn, step) -> {_let(_ARC_TERMS, _NEXT_LAMBDA)})"
    lambda_sql = f"if({_IS_NEARLY_ANTIPODAL}, {_bisect_lambda_sql()}, {iteration_sql})"
    return _short_distance_or_else(
        a,
        b,
        _let(
            {
                **_endpoint_bindings(a, b),
                "turn": lambda_sql,
                **_ARC_TERMS,
                **_SERIES_TERMS,
            },
            _GEODESIC_LENGTH,
        ),
    )


def with_geodesic_km(df: DataFrame, a: str, b: str) -> DataFrame:
    """Add :func:`geodesic_km` as ``distance_km``, computing each term in a separate column to enable codegen."""
    endpoint_terms = _endpoint_bindings(a, b)
    name_pattern = re.compile(
        rf"\b({'|'.join([*endpoint_terms, *_ARC_TERMS, *_SERIES_TERMS, 'turn'])})\b"
    )

    def prefix_names(expr: str) -> str:
        return name_pattern.sub(r"_\1", expr)

    def with_bindings(input_df: DataFrame, bindings: _Bindings) -> DataFrame:
        return input_df.selectExpr(
            "*", *(prefix_names(f"{expr} AS {name}") for name, expr in bindings.items())
        )

    def update_lambda(input_df: DataFrame, bindings: _Bindings, expr: str) -> DataFrame:
        return with_bindings(input_df, bindings).selectExpr(
            *input_df.columns[:-1], prefix_names(f"{expr} AS turn")
        )

    state_df = with_bindings(df, {**endpoint_terms, "turn": "apart"})
    for _ in range(_ITERATIONS):
        state_df = update_lambda(state_df, _ARC_TERMS, _NEXT_LAMBDA)
    state_df = update_lambda(
        state_df, {}, f"if({_IS_NEARLY_ANTIPODAL}, {_bisect_lambda_sql()}, turn)"
    )
    distance = _short_distance_or_else(a, b, prefix_names(_GEODESIC_LENGTH)).alias(
        "distance_km"
    )
    return with_bindings(state_df, {**_ARC_TERMS, **_SERIES_TERMS}).select(
        *df.columns, distance
    )


def _squared_distance_sql(a: str, b: str) -> str:
    return (
        "("
        + " + ".join(f"pow({a}[{axis}] - {b}[{axis}], 2)" for axis in range(3))
        + ")"
    )


def _short_distance_sql(a: str, b: str) -> str:
    """Build SQL that approximates a short geodesic as its chord length, corrected for the curvature along it."""
    distance_sq = _squared_distance_sql(a, b)
    chord_sq = f"({distance_sq} - {ECCENTRICITY_SQUARED}D * pow({a}[2] - {b}[2], 2))"
    normal_lengths = " + ".join(
        f"sqrt(1 + {SECOND_ECCENTRICITY_SQUARED}D * pow({point}[2], 2))"
        for point in (a, b)
    )
    curvature_term = (
        f"pow({distance_sq} / ({normal_lengths}), 2) / greatest({chord_sq}, 1e-300D)"
    )
    # The arc-to-chord ratio is asin(x) / x, where x * x is curvature_term. The power below matches it to order x ** 4.
    return f"{EQUATORIAL_RADIUS_KM}D * sqrt({chord_sq}) * pow(1 - 11D / 15 * {curvature_term}, -5D / 22)"


def _short_distance_or_else(a: str, b: str, long_distance_sql: str) -> Column:
    is_short = (
        f"{_squared_distance_sql(a, b)} <= {(SHORT_LINE_KM / POLAR_RADIUS_KM) ** 2}D"
    )
    return F.expr(f"if({is_short}, {_short_distance_sql(a, b)}, {long_distance_sql})")


def _endpoint_bindings(a: str, b: str) -> _Bindings:
    return {
        "sin_a": f"{a}[2]",
        "cos_a": f"hypot({a}[0], {a}[1])",
        "sin_b": f"if(abs(sin_a + {b}[2]) < {ANTIPODAL_EPSILON}D, {ANTIPODAL_EPSILON}D - sin_a, {b}[2])",
        "cos_b": f"hypot({b}[0], {b}[1])",
        "apart": f"atan2(abs({a}[0] * {b}[1] - {a}[1] * {b}[0]), {a}[0] * {b}[0] + {a}[1] * {b}[1])",
    }


def _bisect_lambda_sql() -> str:
    midpoint_terms = {
        "turn": f"low + {FLATTENING}D * pi() / pow(2, step)",
        **_ARC_TERMS,
    }
    next_lower_bound = _let(
        midpoint_terms, f"if(turn < least(pi(), {_NEXT_LAMBDA}), turn, low)"
    )
    return f"aggregate(sequence(1, {BISECTION_STEPS}), apart, (low, step) -> {next_lower_bound})"


def _let(bindings: _Bindings, body: str) -> str:
    """Build a single SQL expression that evaluates each binding once, then evaluates ``body``."""
    for name, expr in reversed(bindings.items()):
        body = f"aggregate(array({expr}), 0D, (unused, {name}) -> {body})"
    return body
