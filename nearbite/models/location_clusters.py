"""Spherical k-means on locations. Points are unit vectors, so clusters can span the antimeridian and the poles."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearbite.functions.geo import great_circle_km, is_valid_point, position
from nearbite.functions.planning import evaluate_once
from nearbite.workspace import materialize_with_metrics

# Points within this squared distance (about a millimetre apart) are treated as identical.
_SAME_POINT_TOLERANCE = 1e-20

Vector = list[float]


@dataclass(frozen=True)
class _ClusterStats:
    """Per-cluster statistics from one pass: the normalised mean, and the furthest member with its squared distance."""

    centre: Vector
    furthest_gap: float
    furthest_point: Vector


def cluster_locations(
    locations: DataFrame, k: int, seed: int, tolerance: float, max_iter: int
) -> tuple[DataFrame, bool]:
    """Add ``cluster``, ``centre_latitude``, ``centre_longitude`` and ``distance_km`` to rows with valid coordinates.

    MLlib computes the initial clusters. Its centres lie inside the sphere and it may leave clusters empty, so they are
    refined on the sphere until at most a ``tolerance`` fraction of rows is closer to another centre. There are fewer
    than ``k`` clusters only if there are fewer distinct points. Also returns whether it converged within ``max_iter``.
    """
    valid_locations = locations.where(is_valid_point()).withColumn(
        "point", position(spherical=True)
    )
    points, metrics = materialize_with_metrics(valid_locations, n_points=F.count("*"))
    assignments = _assign_clusters(points, [[0.0, 0.0, 1.0]])
    centres = [[0.0, 0.0, 1.0]]
    converged = True
    if metrics["n_points"]:
        if k > 1:
            features = points.select(array_to_vector(F.col("point")).alias("features"))
            model = KMeans(k=k, seed=seed, maxIter=max_iter).fit(features)
            centres = [
                _unit_vector(centre.tolist()) for centre in model.clusterCenters()
            ]
        for _ in range(max(max_iter, 1)):
            assignments, centres = _update_centres(points, centres, k)
            misassigned = assignments.withColumn(
                "gaps", _squared_distances(centres)
            ).where("gaps[cluster] > array_min(gaps)")
            if converged := misassigned.count() <= tolerance * metrics["n_points"]:
                break
    members = assignments.withColumn(
        "centre", F.expr(f"{_centres_sql(centres)}[cluster]")
    ).select(
        *locations.columns,
        "cluster",
        F.expr("degrees(atan2(centre[2], hypot(centre[0], centre[1])))").alias(
            "centre_latitude"
        ),
        F.expr("degrees(atan2(centre[1], centre[0]))").alias("centre_longitude"),
        great_circle_km("centre", "point").alias("distance_km"),
    )
    return members, converged


def _update_centres(
    points: DataFrame, centres: list[Vector], k: int
) -> tuple[DataFrame, list[Vector]]:
    """Assign each point to its nearest centre, and return the assignments and the recomputed centres.

    Empty clusters are dropped. While there are fewer than ``k``, the point furthest from its centre seeds a new one.
    """
    while True:
        assignments = _assign_clusters(points, centres)
        cluster_stats = _collect_cluster_stats(assignments)
        nonempty_centres = [centres[cluster] for cluster in sorted(cluster_stats)]
        widest_cluster = max(
            cluster_stats.values(), key=lambda stats: stats.furthest_gap
        )
        if (
            len(nonempty_centres) < k
            and widest_cluster.furthest_gap > _SAME_POINT_TOLERANCE
        ):
            centres = [*nonempty_centres, widest_cluster.furthest_point]
        elif len(nonempty_centres) < len(centres):
            centres = nonempty_centres
        else:
            return assignments, [
                cluster_stats[cluster].centre for cluster in sorted(cluster_stats)
            ]


def _collect_cluster_stats(assignments: DataFrame) -> dict[int, _ClusterStats]:
    stats = assignments.groupBy("cluster").agg(
        F.expr("array(sum(point[0]), sum(point[1]), sum(point[2]))"),
        F.expr("max(struct(array_min(gaps), point))"),
    )
    return {
        cluster: _ClusterStats(_unit_vector(vector_sum), *furthest)
        for cluster, vector_sum, furthest in stats.collect()
    }


def _assign_clusters(points: DataFrame, centres: list[Vector]) -> DataFrame:
    nearest_cluster = F.expr("int(array_position(gaps, array_min(gaps))) - 1")
    return points.withColumn("gaps", _squared_distances(centres)).withColumn(
        "cluster", nearest_cluster
    )


def _squared_distances(centres: list[Vector]) -> Column:
    sq_distance_sql = " + ".join(
        f"pow(point[{axis}] - centre[{axis}], 2)" for axis in range(3)
    )
    return evaluate_once(
        F.expr(f"transform({_centres_sql(centres)}, centre -> {sq_distance_sql})")
    )


def _centres_sql(centres: list[Vector]) -> str:
    return f"array({', '.join('array({!r}D, {!r}D, {!r}D)'.format(*centre) for centre in centres)})"


def _unit_vector(vector: Vector) -> Vector:
    norm = math.hypot(*vector)
    return [value / norm for value in vector] if norm else [1.0, 0.0, 0.0]
