"""Test approximate, iterative and clustering jobs against exact results computed in memory."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from nearbite.plans import clusters, markets, rating_matrix, serving
from nearbite.plans.markets_sql import MARKET_LOCAL_RATINGS
from nearbite.plans.shared_sql import (
    ALL_SCORES,
    RATINGS,
    RESTAURANT_POINTS,
    top_k_per_user_sql,
)
from tests.comparison import frame


def test_approx_distinct_raters_are_within_five_percent(run_of, tables):
    exact = frame(
        f"""SELECT market_id, period, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users
        FROM (
            SELECT *, unnest([strftime(date, '%Y'), 'all']) AS period
            FROM ({MARKET_LOCAL_RATINGS}) JOIN (SELECT DISTINCT review_id, date FROM reviews) USING (review_id))
        WHERE user_id IS NOT NULL AND period IS NOT NULL GROUP BY ALL""",
        tables,
    )
    joined = run_of(markets.approx_distinct_raters).frame.merge(exact, "outer")
    assert len(joined) == len(exact)
    assert (
        (joined.approx_users - joined.n_users).abs()
        <= np.maximum(2, 0.05 * joined.n_users)
    ).all()


def test_approx_radius_quantiles_have_rank_error_within_one_percent(run_of, tables):
    distances = dict(
        list(
            frame(MARKET_LOCAL_RATINGS, tables)
            .dropna()
            .groupby("market_id")
            .distance_km
        )
    )
    quantiles = run_of(markets.approx_radius_quantiles).frame
    assert len(quantiles) == 4 * len(distances)
    for market_id, percentile, n_ratings, distance in quantiles.itertuples(index=False):
        values = distances[market_id]
        assert n_ratings == len(values) and np.isclose(values, distance).any()
        assert 100 * (values < distance - 1e-6).mean() <= percentile + 1
        assert 100 * (values <= distance + 1e-6).mean() >= percentile - 1


def test_approx_recommendations_return_k_items_with_exact_scores_and_high_recall(
    run_of, tables
):
    recommendations = run_of(serving.approx_recommendations).frame
    scores = frame(ALL_SCORES, tables)
    tenth_best = frame(top_k_per_user_sql(10), tables).groupby("user_id").score.min()
    joined = recommendations.merge(
        scores, on=["user_id", "business_id"], validate="1:1"
    )
    assert len(joined) == 10 * len(tenth_best) and np.allclose(
        joined.score_x, joined.score_y
    )
    assert 0.9 <= (joined.score_y >= joined.user_id.map(tenth_best)).mean() < 1


def test_biases_solve_normal_equations(run_of, tables):
    ratings = frame(RATINGS, tables)
    design = pd.get_dummies(
        ratings[["user_id", "business_id"]], prefix=["user", "business"], dtype=float
    )
    matrix = design.to_numpy()
    mean = ratings.stars.mean()
    biases = np.linalg.solve(
        matrix.T @ matrix + 10 * np.eye(matrix.shape[1]),
        matrix.T @ (ratings.stars - mean),
    )
    actual = run_of(rating_matrix.rating_biases).frame
    assert len(actual) == len(biases)
    actual = actual.set_index(actual.side + "_" + actual.entity_id).loc[design.columns]
    assert np.abs(actual.adjusted_stars - mean - biases).max() < 5e-7
    assert (actual.n_ratings == design.sum()).all()


def test_taste_clusters_are_stable_and_beat_single_cluster_inertia(run_of, tables):
    ratings = frame(RATINGS, tables).pivot_table(
        "stars", "user_id", "business_id", "sum"
    )
    ratings = ratings[ratings.fillna(0).any(axis=1)]
    vectors = ratings.fillna(0).div(np.sqrt(np.square(ratings).sum(axis=1)), axis=0)
    run = run_of(clusters.user_taste_clusters)
    members = run.frame.set_index("user_id").sort_index()
    centroids = vectors.groupby(members.cluster).mean()
    sq_distances = np.column_stack(
        [np.square(vectors - centroid).sum(axis=1) for centroid in centroids.to_numpy()]
    )

    assert (
        list(centroids.index) == list(range(8))
        and (members.n_businesses == ratings.count(axis=1)).all()
    )
    assert np.allclose(
        members.sq_distance, sq_distances[np.arange(len(vectors)), members.cluster]
    )
    assert (members.sq_distance <= sq_distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (
        members.sq_distance.sum()
        <= 0.95 * np.square(vectors - vectors.mean()).to_numpy().sum()
    )
    assert run.parquet("centres").groupby(
        "cluster"
    ).weight.sum().to_numpy() == pytest.approx(centroids.sum(axis=1))


def to_unit_vectors(latitude, longitude) -> np.ndarray:
    lat_rad = np.radians(latitude)
    lon_rad = np.radians(longitude)
    return np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )


def great_circle_km(points: np.ndarray, directions: np.ndarray) -> np.ndarray:
    sines = np.linalg.norm(np.cross(points, directions), axis=1)
    return 6373 * np.arctan2(sines, (points * directions).sum(axis=1))


def test_location_clusters_are_stable_and_beat_single_cluster_inertia_tenfold(
    run_of, tables
):
    run = run_of(clusters.restaurant_location_clusters)
    members = run.frame.merge(frame(RESTAURANT_POINTS, tables), "outer")
    points = to_unit_vectors(members.latitude, members.longitude)
    centroids = pd.DataFrame(points).groupby(members.cluster).mean()
    distances = np.column_stack(
        [great_circle_km(points, centroid) for centroid in centroids.to_numpy()]
    )

    assert list(centroids.index) == list(range(20)) and len(members) == len(run.table)
    assert np.allclose(
        members.distance_km,
        distances[np.arange(len(points)), members.cluster],
        atol=1e-6,
    )
    assert np.allclose(
        members.distance_km,
        great_circle_km(
            points, to_unit_vectors(*members.filter(like="centre").T.values)
        ),
    )
    assert (members.distance_km <= distances.min(axis=1) + 1e-6).mean() >= 0.95
    assert (
        np.square(members.distance_km).sum()
        <= np.square(great_circle_km(points, points.mean(axis=0))).sum() / 10
    )
    assert (
        run.parquet("centres").n_restaurants.sum() == len(members)
        and run.report["converged"]
    )
