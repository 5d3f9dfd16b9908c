from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from nearbite.functions.geo import geodesic_km, position, with_geodesic_km
from nearbite.operators.search import distances
from nearbite.operators.spatial import Point, with_distance
from tests.geodesy import compute_destination

HALF_MERIDIAN_KM = 20_003.931_458


def compute_distances(spark, pairs: pd.DataFrame) -> pd.DataFrame:
    pairs_df = spark.createDataFrame(pairs).withColumns(
        {"a": position("lat1", "lon1"), "b": position("lat2", "lon2")}
    )
    result = (
        with_geodesic_km(pairs_df, "a", "b")
        .withColumn("back", geodesic_km("b", "a"))
        .toPandas()
    )
    return result.assign(
        in_tasks=distances.geodesic_km(np.stack(result.a), np.stack(result.b))
    )


def test_geodesic_distance_is_accurate_to_one_centimetre_at_all_scales(spark):
    rng = np.random.default_rng(0)
    lat1, lon1, azimuth = rng.uniform([-90, -180, 0], [90, 180, 360], (600, 3)).T
    expected_km = np.concatenate(
        [10 ** rng.uniform(-3, 4.2, 400), rng.uniform(16_000, 19_970, 200)]
    )
    lat2, lon2 = compute_destination(lat1, lon1, azimuth, expected_km)
    result = compute_distances(
        spark,
        pd.DataFrame({"lat1": lat1, "lon1": lon1, "lat2": lat2, "lon2": lon2 + 360}),
    )
    for column in ("distance_km", "back", "in_tasks"):
        assert np.abs(result[column] - expected_km).max() < 1e-5
        assert np.abs(result[column] - expected_km)[expected_km < 50].max() < 1e-9


def test_antipodal_distance_equals_half_meridian(spark):
    latitudes = np.array([0, 0.3, 45.39322, 90])
    pairs = pd.DataFrame(
        {"lat1": latitudes, "lon1": -73.493, "lat2": -latitudes, "lon2": 106.507}
    )
    assert np.allclose(
        compute_distances(spark, pairs)[["distance_km", "back", "in_tasks"]],
        HALF_MERIDIAN_KM,
        rtol=0,
        atol=1e-4,
    )


@pytest.mark.parametrize(
    ("spherical", "expected_km"), [(False, 14.522739), (True, 14.518464)]
)
def test_distance_is_zero_at_origin_and_null_for_invalid_coordinates(
    spark, spherical, expected_km
):
    points = [
        (45.39322, -73.493),
        (45.5, -73.6),
        (None, 0.0),
        (math.nan, 0.0),
        (0.0, math.inf),
        (90.01, 0.0),
    ]
    df = spark.createDataFrame(points, "latitude double, longitude double")
    actual = [
        row.distance_km
        for row in with_distance(df, Point(*points[0]), spherical=spherical).collect()
    ]
    assert actual == [0, pytest.approx(expected_km, abs=1e-6), None, None, None, None]


def test_point_rejects_out_of_range_latitude():
    with pytest.raises(ValueError):
        Point(-120, 45)
