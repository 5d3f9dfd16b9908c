from __future__ import annotations

import pandas as pd
import pytest

from nearbite.models.location_clusters import cluster_locations
from nearbite.models.taste_clusters import cluster_tastes


def groups(assignments, id_column: str) -> set[frozenset]:
    return set(assignments.toPandas().groupby("cluster")[id_column].agg(frozenset))


def test_taste_cluster_count_is_capped_at_distinct_vectors(spark):
    rows = [
        ("a", "x", 2),
        ("b", "x", 5),
        ("c", "x", 3),
        ("c", "y", 4),
        ("d", "x", 4),
        ("d", "y", 3),
        ("e", "y", 0),
    ]
    ratings = spark.createDataFrame(
        pd.DataFrame(rows, columns=["user_id", "business_id", "stars_sum"])
    )
    assignments = cluster_tastes(ratings, k=5, tolerance=0, max_iter=5).members
    assert groups(assignments, "user_id") == set(map(frozenset, ["ab", "c", "d"]))
    assert assignments.toPandas().sq_distance.max() == pytest.approx(0)
    assert not cluster_tastes(ratings, k=2, tolerance=-1, max_iter=1).converged


@pytest.mark.parametrize(
    ("k", "expected"), [(2, ["abc", "de"]), (9, ["ab", "c", "de"])]
)
def test_location_clusters_are_not_split_at_antimeridian_or_pole(spark, k, expected):
    rows = [
        ("a", 0.0, 179.9),
        ("b", 0.0, 179.9),
        ("c", 0.0, -179.9),
        ("d", 90.0, 0.0),
        ("e", 90.0, 77.0),
    ]
    locations = spark.createDataFrame(
        pd.DataFrame(rows, columns=["business_id", "latitude", "longitude"])
    )
    assignments, converged = cluster_locations(
        locations, k, seed=1, tolerance=0, max_iter=5
    )
    assert converged and groups(assignments, "business_id") == set(
        map(frozenset, expected)
    )
