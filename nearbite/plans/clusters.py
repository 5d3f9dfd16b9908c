"""Clustering jobs: users by rating preferences and restaurants by location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.models.location_clusters import cluster_locations
from nearbite.models.taste_clusters import cluster_tastes
from nearbite.operators.matrix import aggregate_rating_cells
from nearbite.operators.ratings import get_restaurant_points
from nearbite.plans.inputs import read_restaurant_ratings
from nearbite.sources.outputs import Folder, OutputWriter
from nearbite.sources.tables import InputSource, read_table
from nearbite.workspace import tidy


@tidy
def user_taste_clusters(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    k: int = 8,
    tolerance: float = 0.01,
    max_iter: int = 20,
) -> DataFrame:
    """Cluster users with k-means on their L2-normalised rating vectors.

    Converges when the fraction of users that would change cluster is at most ``tolerance``. Writes ``centres.parquet``,
    and reports whether it converged within ``max_iter`` iterations.
    """
    writer = OutputWriter(spark, output)
    clusters = cluster_tastes(
        aggregate_rating_cells(read_restaurant_ratings(spark, data)),
        k,
        tolerance,
        max_iter,
    )
    writer.store(centres=clusters.centres)
    writer.report(converged=clusters.converged)
    return clusters.members


@tidy
def restaurant_location_clusters(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    k: int = 20,
    seed: int = 42,
    tolerance: float = 0.01,
    max_iter: int = 20,
) -> DataFrame:
    """Cluster restaurant locations with k-means to suggest market centres.

    Converges when the fraction of restaurants that would change cluster is at most ``tolerance``. Writes
    ``centres.parquet``, and reports whether it converged within ``max_iter`` iterations.
    """
    writer = OutputWriter(spark, output)
    locations = get_restaurant_points(read_table(spark, data, "businesses"))
    assignments, converged = cluster_locations(locations, k, seed, tolerance, max_iter)
    by_cluster = assignments.groupBy("cluster", "centre_latitude", "centre_longitude")
    writer.store(centres=by_cluster.agg(F.count("*").alias("n_restaurants")))
    writer.report(converged=converged)
    return assignments.drop("latitude", "longitude")
