"""NumPy versions of the distance functions in :mod:`nearbite.functions.geo`. Inputs have one position per row."""

from __future__ import annotations

import numpy as np

from nearbite.functions.geo import (
    BISECTION_STEPS,
    ECCENTRICITY_SQUARED,
    EQUATORIAL_RADIUS_KM,
    FLATTENING,
    ANTIPODAL_EPSILON,
    POLAR_RADIUS_KM,
    SECOND_ECCENTRICITY_SQUARED,
    SHORT_LINE_KM,
    SPHERE_RADIUS_KM,
)


def great_circle_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (
        2
        * SPHERE_RADIUS_KM
        * np.arctan2(np.linalg.norm(a - b, axis=1), np.linalg.norm(a + b, axis=1))
    )


def geodesic_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    unit_chord_sq = np.square(a - b).sum(axis=1)
    chord_sq = unit_chord_sq - ECCENTRICITY_SQUARED * np.square(a[:, 2] - b[:, 2])
    normal_length_sum = sum(
        np.sqrt(1 + SECOND_ECCENTRICITY_SQUARED * np.square(point[:, 2]))
        for point in (a, b)
    )
    curvature_term = np.square(unit_chord_sq / normal_length_sum) / np.maximum(
        chord_sq, 1e-300
    )
    distance = (
        EQUATORIAL_RADIUS_KM
        * np.sqrt(chord_sq)
        * (1 - 11 / 15 * curvature_term) ** (-5 / 22)
    )
    if (is_long := distance > SHORT_LINE_KM).any():
        distance[is_long] = _long_geodesic_km(a[is_long], b[is_long])
    return distance


def _long_geodesic_km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    (x_a, y_a, sin_a), (x_b, y_b, sin_b) = a.T, b.T
    cos_a = np.hypot(x_a, y_a)
    cos_b = np.hypot(x_b, y_b)
    sin_b = np.where(
        np.abs(sin_a + sin_b) < ANTIPODAL_EPSILON, ANTIPODAL_EPSILON - sin_a, sin_b
    )
    aux_lon = lon_diff = np.arctan2(
        np.abs(x_a * y_b - y_a * x_b), x_a * x_b + y_a * y_b
    )

    def compute_arc_terms(aux_lon: np.ndarray) -> tuple[np.ndarray, ...]:
        sin_sigma = np.hypot(
            cos_b * np.sin(aux_lon), cos_a * sin_b - sin_a * cos_b * np.cos(aux_lon)
        )
        cos_sigma = sin_a * sin_b + cos_a * cos_b * np.cos(aux_lon)
        sin_azimuth = cos_a * cos_b * np.sin(aux_lon) / sin_sigma
        cos2_azimuth = 1 - sin_azimuth**2
        midpoint_term = cos_sigma * cos2_azimuth - 2 * sin_a * sin_b
        higher_order = cos_sigma * (2 * midpoint_term**2 - cos2_azimuth**2)
        return (
            np.arctan2(sin_sigma, cos_sigma),
            sin_sigma,
            sin_azimuth,
            cos2_azimuth,
            midpoint_term,
            higher_order,
        )

    for step in range(1, BISECTION_STEPS + 1):
        trial_lon = aux_lon + FLATTENING * np.pi / 2**step
        sigma, sin_sigma, sin_azimuth, cos2_azimuth, midpoint_term, higher_order = (
            compute_arc_terms(trial_lon)
        )
        c = FLATTENING / 16 * (4 + FLATTENING * (4 - 3 * cos2_azimuth))
        lon_correction = (
            (1 - c * cos2_azimuth)
            * FLATTENING
            * sin_azimuth
            * (sigma + c * sin_sigma * (midpoint_term + c * higher_order))
        )
        aux_lon = np.where(
            trial_lon < np.minimum(np.pi, lon_diff + lon_correction), trial_lon, aux_lon
        )

    sigma, sin_sigma, _, cos2_azimuth, midpoint_term, higher_order = compute_arc_terms(
        aux_lon
    )
    u2 = SECOND_ECCENTRICITY_SQUARED * cos2_azimuth
    coeff_b = (
        SECOND_ECCENTRICITY_SQUARED
        / 4
        * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
        / 256
    )
    higher_order -= (
        coeff_b
        / 6
        * midpoint_term
        * (4 * sin_sigma**2 - 3)
        * (4 * midpoint_term**2 - 3 * cos2_azimuth**2)
    )
    coeff_a = 1 + u2 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2))) / 16384
    return (
        POLAR_RADIUS_KM
        * coeff_a
        * (sigma - coeff_b * sin_sigma * (midpoint_term + coeff_b / 4 * higher_order))
    )
