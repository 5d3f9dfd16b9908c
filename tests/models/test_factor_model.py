from __future__ import annotations

import math
from dataclasses import replace

import pandas as pd
import pytest

from nearbite.models.evaluation import compute_errors
from nearbite.models.factor_model import FactorModel, IncompleteModelError
from nearbite.models.settings import AlsSettings
from nearbite.sources.outputs import OutputWriter
from tests.runs import stopped_before_finishing


def make_random_model(spark, n_users: int, n_businesses: int, rank: int) -> FactorModel:
    def make_factors(side: str, n_rows: int) -> list:
        features = ", ".join(
            f"float(randn({100 * dim + n_rows}))" for dim in range(rank)
        )
        ids = spark.range(n_rows, numPartitions=2)
        return ids.selectExpr(
            f"id AS {side}_idx",
            f"string(id) AS {side}_id",
            f"array({features}) AS features",
        )

    return FactorModel(
        make_factors("user", n_users),
        make_factors("business", n_businesses),
        rank,
        AlsSettings(rank=rank),
    )


def test_load_returns_latest_complete_version(spark, tmp_path):
    for rank in (2, 3):
        make_random_model(spark, 5, 4, rank).save(OutputWriter(spark, tmp_path))
    with stopped_before_finishing("v000002"):
        make_random_model(spark, 5, 4, 4).save(OutputWriter(spark, tmp_path))
    assert FactorModel.load(spark, tmp_path).settings == AlsSettings(rank=3)


def test_load_rejects_model_with_only_settings(spark, tmp_path):
    OutputWriter(spark, tmp_path / "v000000").report(settings={"rank": 10})
    with pytest.raises(IncompleteModelError, match="saved_user_keys"):
        FactorModel.load(spark, tmp_path)


def test_load_rejects_model_with_mismatched_ranks(spark, tmp_path):
    replace(
        make_random_model(spark, 5, 4, 2), users=make_random_model(spark, 5, 4, 3).users
    ).save(OutputWriter(spark, tmp_path))
    with pytest.raises(IncompleteModelError, match="length 2 and 3"):
        FactorModel.load(spark, tmp_path)


def test_shortlist_is_small_and_has_high_recall(spark):
    model = make_random_model(spark, 6_000, 20_000, 4)
    shortlisted_model = model.shortlisted(5, hit_share=0.95, sample_share=1 / 15)
    exact, approximate = (
        set(recommender.recommend(5).drop("rank").collect())
        for recommender in (model, shortlisted_model)
    )
    assert shortlisted_model.businesses.count() < 1_000
    assert len(approximate) == len(exact) and len(approximate & exact) >= 0.94 * len(
        exact
    )


def test_error_metrics_count_null_predictions(spark):
    predictions = spark.createDataFrame(
        pd.DataFrame({"stars": [5, 3, 1], "guess": [4, 5, 0]})
    )
    predictions = predictions.selectExpr("stars", "nullif(guess, 0) AS prediction")
    assert compute_errors(predictions).first() == (2, 1, math.sqrt(2.5), 1.5)
    assert compute_errors(predictions.limit(0)).first() == (0, 0, None, None)
