"""Test jobs that consume files and models published by upstream jobs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.recommendation import ALS

from nearbite.models.factor_model import FactorModel, IncompleteModelError
from nearbite.models.mllib_folders import AmbiguousCodesError
from nearbite.models.settings import AlsSettings
from nearbite.plans import end_to_end, releases, serving
from nearbite.plans.ingest_sql import SUBMITTED_RATINGS
from nearbite.plans.shared_sql import (
    IS_TRAIN,
    LOCAL_RESTAURANTS,
    RATINGS,
    SPLIT_LOCAL_RATINGS,
    with_predictions,
)
from tests.algebra import (
    assert_top_k_recommendations,
    predictions,
    rmse,
    drop_cold_start_rows,
    load_latest_factors,
)
from tests.comparison import frame
from tests.runs import read_report, stopped_before_finishing

PREPARED_RATINGS_SQL = f"""SELECT user_id, business_id, stars, {IS_TRAIN} AS is_train
    FROM (SELECT * REPLACE (user_id || ':' || business_id AS review_id) FROM {SPLIT_LOCAL_RATINGS})
    WHERE user_id != '' AND business_id != ''"""


def test_pipeline_serves_all_users_from_upstream_outputs(run_of, tables):
    run = run_of(end_to_end.catalog_to_serving)
    prepared = frame(PREPARED_RATINGS_SQL, tables)
    recommendations = run.frame
    model = load_latest_factors(run.folder / "trained")
    train = pd.concat([prepared[prepared.is_train], frame(SUBMITTED_RATINGS, tables)])
    distances = (
        frame(LOCAL_RESTAURANTS, tables).groupby("business_id").distance_km.first()
    )

    assert set(recommendations.user_id) == set(train.user_id)
    assert_top_k_recommendations(recommendations, *model, 5)
    assert (
        recommendations.n_train
        == recommendations.user_id.map(train.user_id.value_counts())
    ).all()
    assert (
        recommendations.n_prepared
        == recommendations.user_id.map(prepared.user_id.value_counts()).fillna(0)
    ).all()
    assert np.allclose(
        recommendations.distance_km,
        recommendations.business_id.map(distances),
        equal_nan=True,
    )
    assert np.allclose(
        recommendations.train_rmse, rmse(train.stars, predictions(train, *model))
    )


def test_better_candidate_model_is_promoted(run_of, tables):
    run = run_of(releases.retrain_and_promote)
    ratings = frame(
        f"SELECT *, {IS_TRAIN} AS is_train FROM {with_predictions(RATINGS)}", tables
    )
    train = ratings[ratings.is_train]
    actual = run.frame
    expected = drop_cold_start_rows(ratings[~ratings.is_train], train).dropna(
        subset="prediction"
    )
    assert dict(zip(actual.review_id, actual.saved_score)) == pytest.approx(
        dict(zip(expected.review_id, expected.prediction))
    )
    assert (
        actual.review_id.is_unique
        and actual.promoted.all()
        and (actual.live_score == actual.candidate_score).all()
    )
    live_scores = predictions(actual, *load_latest_factors(run.folder))
    assert run.report["candidate_rmse"] == pytest.approx(
        rmse(actual.stars, live_scores)
    )
    assert run.report["candidate_rmse"] < 0.95 * rmse(actual.stars, train.stars.mean())


def test_saved_model_stays_live_after_worse_candidate_or_interrupted_promotion(
    spark, tables, tmp_path
):
    actual = releases.retrain_and_promote(
        spark, tables, output=tmp_path, als=AlsSettings(1, 1, 1e6)
    ).toPandas()
    assert not actual.promoted.any() and (actual.live_score == actual.saved_score).all()
    with stopped_before_finishing("model/v000001"):
        releases.retrain_and_promote(
            spark, tables, output=tmp_path, als=AlsSettings(1, 2, 0.1)
        )
    assert FactorModel.load(spark, tmp_path / "model").rank == 10


def test_imported_mllib_model_serves_recommendations(spark, tmp_path):
    triples = [(u, b, 1 + u * b % 5) for u in range(5) for b in range(4)]
    ratings_df = spark.createDataFrame(triples, "user int, item int, rating int")
    model = ALS(rank=3, maxIter=1, numUserBlocks=1, numItemBlocks=1).fit(ratings_df)
    model.save(str(tmp_path / "als"))
    header = "user_id,business_id,int_user_id,int_business_id\n"
    records = "".join(
        f"u{u},b{b},{u}.0,{b}.0\n" for u in (0, 1, 2, 9) for b in range(4)
    )

    def import_model(model_dir: str, extra_records: str = ""):
        (tmp_path / "coded.csv").write_text(header + records + extra_records)
        paths = {
            "model_folder": str(tmp_path / model_dir),
            "coded_ratings": str(tmp_path / "coded.csv"),
        }
        return releases.import_mllib_model(
            spark, tmp_path, output=tmp_path / "out", **paths
        )

    assert import_model("als").count() == (3 + 4) * 3
    assert read_report(tmp_path / "out")["user"] == {
        "n_without_id": 2,
        "n_without_features": 1,
    }
    recommendations = serving.recommend_all_users(
        spark, tmp_path / "out" / "model", k=4
    ).collect()
    expected = {
        (f"u{r.user}", f"b{r.item}"): r.prediction
        for r in model.transform(ratings_df.where("user < 3")).collect()
    }
    assert {
        (row.user_id, row.business_id): row.score for row in recommendations
    } == pytest.approx(expected, abs=1e-5)
    for conflicting_record in ("other,b0,0.0,0.0\n", "u0,b0,7.0,0.0\n"):
        with pytest.raises(AmbiguousCodesError):
            import_model("als", conflicting_record)
    (tmp_path / "bare" / "metadata").mkdir(parents=True)
    (tmp_path / "bare" / "metadata" / "part-00000").write_text("{}")
    with pytest.raises(IncompleteModelError, match="userFactors, itemFactors"):
        import_model("bare")
