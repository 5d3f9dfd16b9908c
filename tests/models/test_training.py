from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import recommendation

from nearbite.models.biases import fit_biases
from nearbite.models.settings import AlsSettings
from nearbite.models.training import EncodedRatings, fit
from nearbite.workspace import map_concurrently
from tests.algebra import solve_ridge_factors, predictions, rmse
from tests.runs import settings

ALS_SETTINGS = AlsSettings(rank=3, max_iter=2, reg_param=0.05)


@pytest.fixture(scope="module")
def ratings() -> pd.DataFrame:
    """Generate noisy rank-2 ratings, skewed so one user and one business each account for about a third."""
    rng = np.random.default_rng(0)
    user_ids, business_ids = (
        np.where(rng.random(3_000) < 1 / 3, 0, rng.integers(0, n, 3_000))
        for n in (120, 40)
    )
    user_factors = rng.uniform(0.3, 1.6, (120, 2))
    business_factors = rng.uniform(0.3, 1.6, (40, 2))
    stars = np.rint(
        (user_factors[user_ids] * business_factors[business_ids]).sum(axis=1)
        + rng.normal(0.5, 0.2, 3_000)
    ).astype(int)
    ids = {
        "review_id": np.arange(3_000),
        "user_id": user_ids,
        "business_id": business_ids,
    }
    return pd.DataFrame(ids).astype(str).assign(stars=stars)


def collect_vectors_by_key(factors, key_column: str) -> dict:
    return {row[key_column]: np.array(row.features) for row in factors.collect()}


@pytest.mark.parametrize(
    "variant", [{}, {"nonnegative": True}, {"implicit": True, "alpha": 2}], ids=str
)
def test_iteration_with_hot_key_splitting_matches_mllib(spark, ratings, variant):
    als = replace(ALS_SETTINGS, **variant)
    encoded = EncodedRatings.of(spark.createDataFrame(ratings), 200)
    assert encoded.hot_sides == {"user", "business"}

    def fit_mllib_factors(n_iterations: int) -> dict:
        params = {
            "nonnegative": als.nonnegative,
            "implicitPrefs": als.implicit,
            "alpha": als.alpha,
            "seed": 0,
        }
        estimator = recommendation.ALS(
            rank=als.rank, maxIter=n_iterations, regParam=als.reg_param, **params
        ).setNumBlocks(1)
        model = estimator.fit(
            encoded.rows.selectExpr(
                "user_idx AS user", "business_idx AS item", "stars AS rating"
            )
        )
        factors_by_side = {"user": model.userFactors, "business": model.itemFactors}
        return {
            side: factors.selectExpr(f"bigint(id) AS {side}_idx", "features")
            for side, factors in factors_by_side.items()
        }

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        updated_factors = encoded.iterate(fit_mllib_factors(2)["user"], als, 1)

    for side, factors in fit_mllib_factors(3).items():
        actual, expected = collect_vectors_by_key(
            updated_factors[side], f"{side}_idx"
        ), collect_vectors_by_key(factors, f"{side}_idx")
        assert actual.keys() == expected.keys()
        assert max(np.abs(actual[idx] - expected[idx]).max() for idx in actual) < 2e-3


def test_model_is_independent_of_hot_key_threshold_and_partitioning(spark, ratings):
    def fit_and_predict(hot_key_threshold: int, partitions: int) -> np.ndarray:
        shuffled_ratings = spark.createDataFrame(
            ratings.sample(frac=1, random_state=partitions)
        )
        model = fit(
            shuffled_ratings,
            replace(ALS_SETTINGS, max_iter=6, partitions=partitions),
            hot_key_threshold,
        )
        user_factors = collect_vectors_by_key(model.users, "user_id")
        business_factors = collect_vectors_by_key(model.businesses, "business_id")
        for user_id, expected in solve_ridge_factors(
            ratings, "user", business_factors, ALS_SETTINGS.reg_param
        ).items():
            assert np.allclose(user_factors[user_id], expected, atol=1e-5)
        return predictions(ratings, user_factors, business_factors)

    baseline, *variants = map_concurrently(
        spark, lambda args: fit_and_predict(*args), [(10_000, 1), (200, 2), (1, 5)]
    )
    assert all(
        np.allclose(baseline, variant, rtol=0, atol=1e-5) for variant in variants
    )
    assert rmse(ratings.stars, baseline) < 0.6 * ratings.stars.std()


def test_empty_ratings_produce_no_recommendations(spark, ratings):
    assert (
        fit(spark.createDataFrame(ratings).limit(0), ALS_SETTINGS)
        .recommend(3)
        .isEmpty()
    )


def test_biases_are_exact_with_hot_user_key(spark, ratings):
    result = (
        fit_biases(spark.createDataFrame(ratings), 10, hot_ratings=200)
        .toPandas()
        .set_index(["side", "entity_id"])
    )
    biases = result.adjusted_stars - ratings.stars.mean()
    for side, other_side in (("user", "business"), ("business", "user")):
        residuals = (
            ratings.stars
            - ratings.stars.mean()
            - ratings[f"{other_side}_id"].map(biases[other_side])
        )
        residuals = residuals.groupby(ratings[f"{side}_id"])
        assert (residuals.sum() / (residuals.size() + 10) - biases[side]).abs().max(
            skipna=False
        ) < 1e-6
