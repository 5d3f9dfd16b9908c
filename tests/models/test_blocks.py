"""Tests that ALS training limits shuffle volume without changing the learned factors."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from nearbite.models.least_squares import (
    observation_terms,
    solve_equal_count_batch,
    solve_normal_equations,
)
from nearbite.models.settings import AlsSettings
from nearbite.models.training import EncodedRatings, fit, namespace_ids


def get_shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_iteration_shuffles_less_than_half_a_vector_per_rating(spark):
    rng = np.random.default_rng(0)
    als = AlsSettings(rank=13)
    cardinalities = {"user_id": 3_000, "business_id": 1_000, "stars": 5}
    ratings = pd.DataFrame(
        {
            name: rng.integers(1, cardinality + 1, 60_000)
            for name, cardinality in cardinalities.items()
        }
    )
    encoded = EncodedRatings.of(spark.createDataFrame(ratings))
    user_factors = encoded.iterate(encoded.starting_users(als), als, 1)["user"]
    bytes_before = get_shuffle_write_bytes(spark)
    encoded.iterate(user_factors, als, 1)
    assert (
        0
        < get_shuffle_write_bytes(spark) - bytes_before
        < 0.5 * len(ratings) * 4 * als.rank
    )


def test_partitioning_local_ratings_by_site_reduces_shuffle_and_preserves_factors(
    spark,
):
    als = AlsSettings(rank=13, max_iter=3, partitions=6)
    ratings = spark.range(40_000).selectExpr(
        "id", "id % 3000 AS user_id", "int(id % 6) AS site", "1 AS market_id"
    )
    ratings = ratings.selectExpr(
        "*",
        "pmod(hash(id), 300) * 6L + site AS business_id",
        "pmod(hash(-id), 5) AS stars",
    )

    def fit_and_measure_shuffle(by_site: bool) -> tuple[list, int]:
        bytes_before = get_shuffle_write_bytes(spark)
        user_factors = fit(
            namespace_ids(ratings, "market_id"), als, by_site=by_site
        ).users.select("user_id", "features")
        return [
            features for _, features in sorted(user_factors.collect())
        ], get_shuffle_write_bytes(spark) - bytes_before

    (baseline_factors, baseline_bytes), (by_site_factors, by_site_bytes) = (
        fit_and_measure_shuffle(False),
        fit_and_measure_shuffle(True),
    )
    assert np.allclose(baseline_factors, by_site_factors, rtol=0, atol=1e-5)
    assert by_site_bytes < 0.6 * baseline_bytes


@pytest.mark.parametrize(
    "variant", [{}, {"nonnegative": True}, {"implicit": True}], ids=str
)
@pytest.mark.parametrize("count", [1, 2, 5, 6, 40])
def test_batch_solver_matches_normal_equations_across_rating_counts(variant, count):
    rng = np.random.default_rng(count)
    als = AlsSettings(rank=6, **variant)
    fixed_factors = rng.normal(size=(300, count, 6))
    stars = rng.integers(-1, 6, (300, count)).astype(float)
    gram_matrix = np.eye(6) if als.implicit else 0.0
    summed_terms = np.array(
        [
            observation_terms(*observations, als).sum(axis=1)
            for observations in zip(fixed_factors, stars)
        ]
    )
    actual = solve_equal_count_batch(fixed_factors, stars, als, gram_matrix)
    expected = solve_normal_equations(summed_terms, als, gram_matrix)
    assert all(np.allclose(*pair, rtol=0, atol=1e-8) for pair in zip(actual, expected))
