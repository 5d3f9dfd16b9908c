"""Compute points at a known geodesic distance by numerical integration on the ellipsoid, without series expansions."""

from __future__ import annotations

import numpy as np

AXES_KM = np.array([6378.137, 6378.137, 6356.752314245179])


def compute_destination(
    latitude, longitude, azimuth, distance_km, steps: int = 2_000
) -> tuple[np.ndarray, np.ndarray]:
    """Return the destination in degrees, using RK4. A geodesic accelerates only along the surface normal."""
    lat, lon, heading = np.radians(np.broadcast_arrays(latitude, longitude, azimuth))
    up = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    east = np.column_stack([-np.sin(lon), np.cos(lon), np.zeros_like(lon)])
    point = up * AXES_KM**2 / np.linalg.norm(up * AXES_KM, axis=1, keepdims=True)
    state = np.array(
        [
            point,
            np.sin(heading)[:, None] * east
            + np.cos(heading)[:, None] * np.cross(up, east),
        ]
    )

    def derivative(state: np.ndarray) -> np.ndarray:
        normal, velocity = state[0] / AXES_KM**2, state[1]
        scale = np.square(velocity / AXES_KM).sum(axis=1, keepdims=True) / np.square(
            normal
        ).sum(axis=1, keepdims=True)
        return np.array([velocity, -scale * normal])

    step_size = np.reshape(distance_km, (-1, 1)) / steps
    for _ in range(steps):
        k1 = derivative(state)
        k2 = derivative(state + step_size / 2 * k1)
        k3 = derivative(state + step_size / 2 * k2)
        state = state + step_size / 6 * (
            k1 + 2 * k2 + 2 * k3 + derivative(state + step_size * k3)
        )
    x, y, z = (state[0] / AXES_KM**2).T
    return np.degrees(np.arctan2(z, np.hypot(x, y))), np.degrees(np.arctan2(y, x))
