"""The ways in which a seeker can rank candidates. Vectors come as the rows of two-dimensional arrays.

All rankings are bounded alike. A candidate's *coordinates* are a strength and a point, and a seeker's *probe* is a few
numbers and a point. The straight gap between the probe's point and a box of coordinates then limits every score in it.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

import numpy as np

from nearbite.functions.geo import (
    EQUATORIAL_RADIUS_KM,
    POLAR_RADIUS_KM,
    SPHERE_RADIUS_KM,
)
from nearbite.operators.search.distances import geodesic_km, great_circle_km

NO_MATCH = -np.inf

# The places in a probe. A bound within SLACK of a sort key ties with it, nothing matches from a gap of RADIUS on,
# OFFSET and REACH go into the ceiling, and the point takes up the rest.
SLACK, RADIUS, OFFSET, REACH, POINT = range(5)

_CENTRING_BATCH_SIZE = 8192


class Ranking(ABC):
    """A score for a seeker and a candidate, higher being better."""

    # Whether some candidates are stronger than others for nearly all seekers, and so worth setting apart.
    tiered = False
    # If set, scores that agree to this many decimals are tied.
    decimals: int | None = None
    # How many numbers at the start of a vector say where it is: none, or a position and a radius in km.
    n_leading = 0

    def fitted_to(self, candidates: np.ndarray) -> Ranking:
        """The same ranking, with bounds that are tight for candidates like these."""
        return self

    def sort_key(self, scores: np.ndarray) -> np.ndarray:
        return scores if self.decimals is None else np.round(scores, self.decimals)

    @abstractmethod
    def coordinates(self, candidates: np.ndarray) -> np.ndarray: ...

    @abstractmethod
    def probes(self, seekers: np.ndarray) -> np.ndarray: ...

    @abstractmethod
    def ceiling(self, offset, reach, strength, gap):
        """The highest score at that strength and at least that gap. Plain arithmetic, for arrays and columns alike."""

    @abstractmethod
    def screen(self, seekers: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """A matrix of seekers by candidates, each entry at least that pair's score, and close to it."""

    @abstractmethod
    def score(self, seekers: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """The score of each seeker with the candidate in the same row. Equal pairs get equal scores, to the bit."""


class Cosine(Ranking):
    """The dot product to nine decimals, which for vectors of length 1 is their cosine."""

    decimals = 9

    def coordinates(self, candidates):
        return _norm_and_unit_vector(candidates)

    def probes(self, seekers):
        return _stack_columns(
            0.5 * 10.0**-self.decimals, np.inf, 0.0, _norm_and_unit_vector(seekers)
        )

    def ceiling(self, offset, reach, strength, gap):
        return offset + reach * strength * (1 - gap * gap / 2)

    def screen(self, seekers, candidates):
        return seekers @ candidates.T

    def score(self, seekers, candidates):
        # Added up strictly from left to right; a matrix product may add in an order that depends on the row's place.
        return sum((seekers * candidates).T)


class DotProduct(Cosine):
    """The dot product.

    Shifting all candidates alike changes no seeker's order, and a linear map on them can be undone on the seekers. So
    bounds are taken where the candidates are centred and equally spread in all directions. There only the few that lie
    far out can lead a list, and their share falls as the catalogue grows.
    """

    tiered = True
    decimals = None

    def __init__(
        self, centre: np.ndarray | None = None, spread: np.ndarray | None = None
    ):
        self.centre, self.spread = centre, spread

    def fitted_to(self, candidates):
        centre = candidates.mean(axis=0, dtype=np.float64)
        parts = (
            part - centre
            for part in np.array_split(
                candidates, 1 + len(candidates) // _CENTRING_BATCH_SIZE
            )
        )
        variances, axes = np.linalg.eigh(
            sum(part.T @ part for part in parts) / len(candidates)
        )
        return DotProduct(
            centre,
            axes * np.sqrt(np.maximum(variances, 1e-4 * (variances.max() or 1.0))),
        )

    def coordinates(self, candidates):
        return _norm_and_unit_vector(
            (candidates - self.centre) @ np.linalg.inv(self.spread).T
        )

    def probes(self, seekers):
        slack = (
            1e-12
            * np.linalg.norm(seekers, axis=1)
            * (np.linalg.norm(self.centre) + np.linalg.norm(self.spread))
        )
        return _stack_columns(
            slack,
            np.inf,
            seekers @ self.centre,
            _norm_and_unit_vector(seekers @ self.spread),
        )


class NearestOnSphere(Ranking):
    """The negated great-circle distance between spherical positions, strictly within the seeker's radius."""

    decimals = 9
    n_leading = 4
    # Multiplying a position by these gives a point in space. No path is shorter than the line between two of them.
    axes_km = SPHERE_RADIUS_KM
    distance_km = staticmethod(great_circle_km)

    def coordinates(self, candidates):
        return _stack_columns(0.0, candidates[:, :3] * self.axes_km)

    def probes(self, seekers):
        return _stack_columns(
            0.5 * 10.0**-self.decimals,
            seekers[:, 3],
            0.0,
            0.0,
            seekers[:, :3] * self.axes_km,
        )

    def ceiling(self, offset, reach, strength, gap):
        return -gap

    def screen(self, seekers, candidates):
        a = seekers[:, :3] * self.axes_km
        b = candidates[:, :3] * self.axes_km
        lines = np.sqrt(
            sum(np.square(a[:, axis, None] - b[:, axis]) for axis in range(3))
        )
        return np.where(lines < seekers[:, 3, None], -lines, NO_MATCH)

    def score(self, seekers, candidates):
        distances = self.distance_km(seekers[:, :3], candidates[:, :3])
        return np.where(distances < seekers[:, 3], -distances, NO_MATCH)


class NearestOnEllipsoid(NearestOnSphere):
    """The negated geodesic distance, strictly within the seeker's radius."""

    axes_km = np.array([EQUATORIAL_RADIUS_KM, EQUATORIAL_RADIUS_KM, POLAR_RADIUS_KM])
    distance_km = staticmethod(geodesic_km)


class DotProductInRadius(Ranking):
    """The dot product of what follows position and radius, among the candidates strictly within the seeker's radius."""

    tiered = True
    n_leading = 4

    def __init__(self, product: DotProduct | None = None):
        self.product = product or DotProduct()
        self.nearness = NearestOnEllipsoid()

    def fitted_to(self, candidates):
        return DotProductInRadius(self.product.fitted_to(candidates[:, 4:]))

    def coordinates(self, candidates):
        strength = self.product.coordinates(candidates[:, 4:])[:, 0]
        return _stack_columns(strength, candidates[:, :3] * self.nearness.axes_km)

    def probes(self, seekers):
        slack, _, offset, reach = self.product.probes(seekers[:, 4:]).T[:POINT]
        return _stack_columns(
            slack, seekers[:, 3], offset, reach, seekers[:, :3] * self.nearness.axes_km
        )

    def ceiling(self, offset, reach, strength, gap):
        return offset + reach * strength

    def screen(self, seekers, candidates):
        least_cosine = (
            1
            - np.square(np.minimum(seekers[:, 3, None] / POLAR_RADIUS_KM, 2)) / 2
            - 1e-14
        )
        in_reach = seekers[:, :3] @ candidates[:, :3].T >= least_cosine
        return np.where(
            in_reach, self.product.screen(seekers[:, 4:], candidates[:, 4:]), NO_MATCH
        )

    def score(self, seekers, candidates):
        in_reach = self.nearness.score(seekers, candidates) > NO_MATCH
        return np.where(
            in_reach, self.product.score(seekers[:, 4:], candidates[:, 4:]), NO_MATCH
        )


def _norm_and_unit_vector(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.hstack([length, vectors / np.where(length > 0, length, 1)])


def _stack_columns(*columns: float | np.ndarray) -> np.ndarray:
    """Numbers and single columns, put in front of the matrix that comes last."""
    *leading, matrix = columns
    return np.column_stack(
        [*(np.broadcast_to(column, len(matrix)) for column in leading), matrix]
    )
