from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from nearbite.operators.ratings import LOCAL_AREA, local_restaurants
from nearbite.operators.spatial import Circle, join_circles, filter_within_circle
from nearbite.sources.tables import read_table
from tests.geodesy import compute_destination
from tests.runs import get_query_plan

CIRCLES = [
    Circle(45.39322, -73.493, 20),
    Circle(-16.8, 179.97, 5),
    Circle(-89.97, 40, 10),
    Circle(0, 720, 0.002),
    Circle(70, 100, 2_000),
]


@pytest.fixture(scope="module")
def rims(spark):
    """Return points 1 cm inside and outside each circle's boundary, labelled by the ``inside`` column."""
    rings = []
    for index, circle in enumerate(CIRCLES):
        for offset_km in (-1e-5, 1e-5):
            ring = compute_destination(
                circle.latitude,
                circle.longitude,
                np.arange(0.0, 360, 5),
                circle.radius_km + offset_km,
                steps=200,
            )
            rings.append(
                {
                    "latitude": ring[0],
                    "longitude": ring[1],
                    "ring": index,
                    "inside": offset_km < 0,
                }
            )
    return spark.createDataFrame(pd.concat(map(pd.DataFrame, rings)))


@pytest.mark.parametrize("number", range(len(CIRCLES)))
def test_radius_filter_is_exact_at_every_bearing(rims, number):
    assert (
        filter_within_circle(rims, CIRCLES[number]).select("ring", "inside").collect()
        == [(number, True)] * 72
    )


def test_spatial_join_matches_points_to_containing_circles(spark, rims):
    circles = pd.DataFrame(
        map(vars, [*CIRCLES, Circle(0, 0, np.inf), Circle(0, 0, -1)])
    ).reset_index()
    pairs = join_circles(rims, spark.createDataFrame(circles)).toPandas()
    finite = pairs[pairs["index"] != len(CIRCLES)]
    assert (
        len(finite) == 72 * len(CIRCLES)
        and finite.inside.all()
        and (finite.ring == finite["index"]).all()
    )
    assert len(pairs) - len(finite) == rims.count()


def test_category_and_bounding_box_filters_are_pushed_down(spark, tables):
    plan = get_query_plan(
        local_restaurants(read_table(spark, tables, "businesses"), LOCAL_AREA)
    )
    (pushed_filters,) = (
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    for predicate in (
        "Contains(categories",
        "GreaterThanOrEqual(latitude,45.2",
        "LessThanOrEqual(longitude,-73.2",
    ):
        assert predicate in pushed_filters
