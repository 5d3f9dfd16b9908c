"""Tests for training jobs. Learned factors are not unique, so they are checked by invariants and holdout error."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from nearbite.models.factor_model import FactorModel
from nearbite.models.settings import AlsSettings
from nearbite.plans import (
    backtests,
    end_to_end,
    market_models,
    preparation,
    serving,
    training,
)
from nearbite.plans.ingest_sql import (
    BUSINESS_CSV_INGEST,
    REVIEW_CSV_INGEST,
    SUBMITTED_RATINGS,
)
from nearbite.plans.markets_sql import MARKET_LOCAL_RATINGS
from nearbite.plans.shared_sql import (
    IS_TRAIN,
    BUSINESS_FACTORS,
    RATINGS,
    SPLIT_LOCAL_RATINGS,
)
from tests.algebra import (
    assert_top_k_recommendations,
    solve_ridge_factors,
    predictions,
    rmse,
    drop_cold_start_rows,
    load_latest_factors,
)
from tests.comparison import assert_same_table, frame
from tests.runs import Run, files_in, read_report, stopped_before_finishing

PAIR_KEY_COLUMNS = ["user_id", "business_id"]


def split_train_test(ratings: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return ratings[ratings.is_train], ratings[~ratings.is_train]


@pytest.fixture(scope="module")
def local(tables) -> pd.DataFrame:
    return frame(SPLIT_LOCAL_RATINGS, tables)


@pytest.fixture(scope="module")
def worldwide(tables) -> pd.DataFrame:
    return frame(f"SELECT *, {IS_TRAIN} AS is_train FROM {RATINGS}", tables)


@pytest.fixture(scope="module")
def saved_businesses(tables) -> dict[str, np.ndarray]:
    return (
        frame(BUSINESS_FACTORS, tables)
        .set_index("business_id")
        .traits.sort_index()
        .to_dict()
    )


def pivot_to_vectors(factors: pd.DataFrame, side: str) -> dict[str, np.ndarray]:
    wide = factors[factors.side == side].pivot(
        index="entity_id", columns="dim", values="value"
    )
    return dict(zip(wide.index, wide.to_numpy()))


def assert_complete_recommendations(
    recs: pd.DataFrame, user_ids, business_ids, k: int
) -> None:
    assert sorted(zip(recs.user_id, recs["rank"])) == [
        (u, r + 1) for u in sorted(set(user_ids)) for r in range(k)
    ]
    assert (
        set(recs.business_id) <= set(business_ids)
        and not recs.duplicated(PAIR_KEY_COLUMNS).any()
    )
    assert (
        recs.sort_values("rank").groupby("user_id").score.diff().dropna() <= 0
    ).all()


def assert_matches_stored_model(
    run: Run, recs: pd.DataFrame, warm_test: pd.DataFrame, k: int
) -> None:
    model = load_latest_factors(run.folder)
    assert_top_k_recommendations(recs, *model, k)
    assert run.report["test_rmse"] == pytest.approx(
        rmse(warm_test.stars, predictions(warm_test, *model))
    )


def test_als_final_user_factors_match_ridge_solution(run_of, local):
    factors, (train, _) = run_of(training.als_train).frame, split_train_test(local)
    users = pivot_to_vectors(factors, "user")
    businesses = pivot_to_vectors(factors, "business")
    expected = solve_ridge_factors(train, "user", businesses, 0.01)
    assert set(users) == set(expected) and set(businesses) == set(train.business_id)
    assert max(np.abs(users[user] - expected[user]).max() for user in expected) < 1e-3
    assert rmse(train.stars, predictions(train, users, businesses)) < train.stars.std()
    counts = (
        factors[(factors.side == "business") & (factors.dim == 9)]
        .set_index("entity_id")
        .n_ratings
    )
    assert counts.to_dict() == train.business_id.value_counts().to_dict()
    assert set(load_latest_factors(run_of(training.als_train).folder)[0]) == set(users)


def test_nonnegative_als_outperforms_mean_baseline(run_of, local):
    factors, (train, test) = run_of(training.als_nonnegative).frame, split_train_test(
        local
    )
    model = (pivot_to_vectors(factors, "user"), pivot_to_vectors(factors, "business"))
    warm_test = drop_cold_start_rows(test, train)
    assert factors.value.min() >= 0 and factors.dim.max() == 12
    assert rmse(train.stars, predictions(train, *model)) < 0.75 * train.stars.std()
    assert rmse(warm_test.stars, predictions(warm_test, *model)) < rmse(
        warm_test.stars, train.stars.mean()
    )


def test_reloaded_model_predictions_match_fitted_model(run_of, local):
    pairs, (train, _) = run_of(training.model_save_load).frame, split_train_test(local)
    assert pairs.set_index(PAIR_KEY_COLUMNS).mean_stars.to_dict() == pytest.approx(
        train.groupby(PAIR_KEY_COLUMNS).stars.mean().to_dict()
    )
    assert (pairs.prediction == pairs.reloaded_prediction).all()
    assert rmse(pairs.mean_stars, pairs.prediction) < train.stars.std()


def test_train_and_evaluate(run_of, local):
    run, (train, test) = run_of(training.train_and_evaluate), split_train_test(
        local[local.distance_km < 5]
    )
    assert_complete_recommendations(run.frame, train.user_id, train.business_id, 10)
    metrics = run.frame.iloc[0]
    n_scored = len(drop_cold_start_rows(test, train))
    assert (metrics.n_train, metrics.n_scored, metrics.n_dropped) == (
        len(train),
        n_scored,
        len(test) - n_scored,
    )
    assert (
        metrics.train_rmse < min(train.stars.std(), metrics.test_rmse)
        and run.report["test_rmse"] == metrics.test_rmse
    )
    assert_matches_stored_model(run, run.frame, drop_cold_start_rows(test, train), 10)


@pytest.mark.parametrize(
    "prepare", [preparation.local_ratings, preparation.indexed_local_ratings]
)
def test_training_reads_preparation_output(spark, run_of, tmp_path, prepare):
    prepared = run_of(prepare)
    path = str(prepared.folder / "ratings.csv")
    als = AlsSettings(rank=3, max_iter=1, partitions=5)
    metrics = training.train_and_evaluate(
        spark, tmp_path, prepared_ratings=path, als=als, k=1
    ).first()
    non_null_ratings = prepared.frame.drop(columns="name", errors="ignore").dropna()
    assert metrics.n_train + metrics.n_scored + metrics.n_dropped == len(
        non_null_ratings
    )


def test_every_submitter_gets_recommendations(run_of, tables, local):
    run = run_of(training.recommend_new_users)
    submitted = frame(SUBMITTED_RATINGS, tables)
    recs, (train, test) = run.frame, split_train_test(local)
    assert_matches_stored_model(
        run, recs, drop_cold_start_rows(test, pd.concat([train, submitted])), 5
    )
    assert_complete_recommendations(
        recs, submitted.user_id, [*train.business_id, *submitted.business_id], 5
    )
    assert (
        dict(zip(recs.user_id, recs.n_submitted))
        == submitted.user_id.value_counts().to_dict()
    )
    assert (
        set(recs.n_train) == {len(train) + len(submitted)}
        and recs.train_rmse.max() < train.stars.std()
    )
    assert len(run.documents("recommendations")) == submitted.user_id.nunique()
    assert (
        run.report["rows"]["malformed_payloads"] > 0
        and run.report["rows"]["unusable_entries"] > 0
    )


def test_implicit_recommendations_predict_first_visits(run_of, worldwide):
    run, (train, test) = run_of(training.implicit_recommendations), split_train_test(
        worldwide
    )
    rec_pairs, train_pairs, test_pairs = (
        set(zip(df.user_id, df.business_id))
        for df in (run.frame, train, drop_cold_start_rows(test, train))
    )
    assert_complete_recommendations(run.frame, train.user_id, train.business_id, 10)
    assert not rec_pairs & train_pairs
    assert run.report["hit_rate"] == pytest.approx(
        len(rec_pairs & test_pairs) / len(test_pairs - train_pairs)
    )
    assert run.report["hit_rate"] >= 30 / train.business_id.nunique()


def test_warm_start_matches_reference_and_resumes_after_failure(
    spark, tables, saved_businesses, tmp_path
):
    ratings = frame(
        f"FROM reviews SEMI JOIN {BUSINESS_FACTORS} USING (business_id)", tables
    )
    ratings = ratings.dropna(subset=["user_id", "stars"])
    businesses = saved_businesses
    expected_rmse = []
    for _ in range(5):
        users = solve_ridge_factors(ratings, "user", businesses, 0.18)
        businesses = solve_ridge_factors(ratings, "business", users, 0.18)
        expected_rmse.append(
            rmse(ratings.stars, predictions(ratings, users, businesses))
        )

    with stopped_before_finishing("iterations/v000002"):
        training.als_warm_start(spark, tables, output=tmp_path)
    completed_files = files_in(tmp_path / "iterations" / "v000001")
    pairs = training.als_warm_start(spark, tables, output=tmp_path).toPandas()

    assert (
        completed_files
        and files_in(tmp_path / "iterations" / "v000001") == completed_files
    )
    assert (
        pairs.set_index(PAIR_KEY_COLUMNS).n_ratings.to_dict()
        == ratings.groupby(PAIR_KEY_COLUMNS).size().to_dict()
    )
    assert np.allclose(
        pairs.prediction, predictions(pairs, users, businesses), rtol=0, atol=1e-9
    )
    assert read_report(tmp_path)["train_rmse"] == pytest.approx(expected_rmse)
    assert FactorModel.load(spark, tmp_path / "model").users.count() == len(users)


def test_fold_in_recommendations_match_reference(run_of, tables, saved_businesses):
    ratings = frame(
        f"FROM {SUBMITTED_RATINGS} SEMI JOIN {BUSINESS_FACTORS} USING (business_id)",
        tables,
    )
    business_ids = np.array(list(saved_businesses))
    factors = np.array(list(saved_businesses.values()))
    recs = dict(
        list(
            run_of(serving.fold_in_submitters)
            .frame.sort_values("rank")
            .groupby("user_id")
        )
    )
    assert {
        user: group.n_ratings.max() for user, group in recs.items()
    } == ratings.user_id.value_counts().to_dict()
    for user, vector in solve_ridge_factors(
        ratings, "user", saved_businesses, 0.01
    ).items():
        scores = (factors * vector).sum(axis=1)
        top_k = np.argsort(-scores.round(11), kind="stable")[:5]
        assert list(recs[user].business_id) == list(
            business_ids[top_k]
        ) and np.allclose(recs[user].score, scores[top_k])


def test_contribution_equals_score_with_other_ratings_zeroed(
    run_of, tables, saved_businesses
):
    ratings = frame(
        f"FROM {SUBMITTED_RATINGS} SEMI JOIN {BUSINESS_FACTORS} USING (business_id)",
        tables,
    )
    contributions = run_of(serving.explain_recommendations).frame
    recs = run_of(serving.fold_in_submitters).frame
    totals = (
        contributions.groupby([*PAIR_KEY_COLUMNS, "rank"])
        .contribution.sum()
        .reset_index()
        .merge(recs, "outer")
    )
    assert len(contributions) == 5 * len(
        ratings.drop_duplicates(PAIR_KEY_COLUMNS)
    ) and np.allclose(totals.contribution, totals.score)
    for row in contributions.sample(100, random_state=0).itertuples():
        user_ratings = ratings[ratings.user_id == row.user_id]
        user_ratings = user_ratings.assign(
            stars=user_ratings.stars
            * (user_ratings.business_id == row.rated_business_id)
        )
        vector = solve_ridge_factors(user_ratings, "user", saved_businesses, 0.01)[
            row.user_id
        ]
        assert row.stars_sum == user_ratings.stars.sum()
        assert row.contribution == pytest.approx(
            vector @ saved_businesses[row.business_id]
        )


def test_both_recommenders_exclude_rated_businesses_and_report_recall(run_of, local):
    run, (train, test) = run_of(backtests.compare_recommenders), split_train_test(local)
    rated = set(zip(train.user_id, train.business_id))
    counts = train.business_id.value_counts().sort_index()
    liked = (
        set(
            drop_cold_start_rows(test[test.stars > 3], train)[
                PAIR_KEY_COLUMNS
            ].itertuples(index=False)
        )
        - rated
    )
    n_liked = pd.Series([user for user, _ in liked]).value_counts()
    (_, model_recs), (_, popularity_recs) = by_method = run.frame.sort_values(
        "rank"
    ).groupby("method")
    for method, recs in by_method:
        assert_complete_recommendations(recs, train.user_id, train.business_id, 10)
        pairs = list(zip(recs.user_id, recs.business_id))
        assert rated.isdisjoint(pairs) and list(recs.is_hit) == [
            pair in liked for pair in pairs
        ]
        assert (recs.n_liked == recs.user_id.map(n_liked).fillna(0)).all()
        recalls = recs.groupby("user_id").is_hit.sum() / n_liked
        assert run.report[method]["recall_at_10"] == pytest.approx(recalls.mean())
    most_rated = counts.sort_values(ascending=False, kind="stable").index
    for user, recommended_ids in popularity_recs.groupby("user_id").business_id:
        assert (
            list(recommended_ids)
            == [business for business in most_rated if (user, business) not in rated][
                :10
            ]
        )
    assert (
        model_recs.business_id.map(train.groupby("business_id").stars.mean()).mean()
        > train.stars.mean() + 0.3
    )


def test_holdout_predictions_outperform_mean_baseline(run_of, worldwide):
    run, (train, test) = run_of(backtests.holdout_predictions), split_train_test(
        worldwide
    )
    predicted = run.frame
    assert sorted(predicted.review_id) == sorted(
        set(drop_cold_start_rows(test, train).review_id)
    )
    assert run.report["rmse"] == pytest.approx(
        rmse(predicted.stars, predicted.prediction)
    )
    assert run.report["rmse"] < 0.95 * rmse(predicted.stars, train.stars.mean())
    assert run.report["n_scored"] + run.report["n_dropped"] == test.review_id.nunique()


def test_time_split_backtest_predicts_ratings_after_cutoff(run_of, worldwide):
    run = run_of(backtests.time_split_backtest)
    dated = worldwide.dropna(subset="date")
    cutoff = sorted(dated.date)[-(-len(dated) * 4 // 5) - 1]
    train = dated[dated.date <= cutoff]
    test = dated[dated.date > cutoff]
    warm_test = run.frame.query("not is_cold")
    assert sorted(run.frame.review_id) == sorted(set(test.review_id)) and run.report[
        "cutoff"
    ] == str(cutoff)
    assert set(warm_test.review_id) == set(drop_cold_start_rows(test, train).review_id)
    assert (run.frame.is_cold == run.frame.prediction.isna()).all()
    assert rmse(warm_test.stars, warm_test.prediction) < 0.95 * rmse(
        warm_test.stars, train.stars.mean()
    )
    assert run.report["cold_share"] == pytest.approx(run.frame.is_cold.mean())


def test_trains_one_model_per_market_and_rerun_skips_completed_markets(
    spark, tables, tmp_path
):
    ratings = frame(
        f"SELECT *, {IS_TRAIN} AS is_train FROM ({MARKET_LOCAL_RATINGS})", tables
    ).dropna()
    by_market = {
        market: split_train_test(group)
        for market, group in ratings.groupby("market_id")
    }
    with stopped_before_finishing("markets/14"):
        market_models.market_models(spark, tables, output=tmp_path, markets_per_fit=12)
    completed_files = files_in(tmp_path / "markets" / "2")

    predicted = market_models.market_models(spark, tables, output=tmp_path).toPandas()

    assert completed_files and files_in(tmp_path / "markets" / "2") == completed_files
    expected = {
        (market, review)
        for market, (train, test) in by_market.items()
        for review in drop_cold_start_rows(test, train).review_id
    }
    assert sorted(zip(predicted.market_id, predicted.review_id)) == sorted(expected)
    means = predicted.market_id.map(
        {market: train.stars.mean() for market, (train, _) in by_market.items()}
    )
    assert rmse(predicted.stars, predicted.prediction) < rmse(predicted.stars, means)
    market_df = predicted[predicted.market_id == 2]
    report = read_report(tmp_path)
    assert 21 in report["skipped"] and report["rmse"]["2"] == pytest.approx(
        rmse(market_df.stars, market_df.prediction)
    )
    stored_model = FactorModel.load(spark, tmp_path / "markets" / "2")
    assert set(stored_model.users.toPandas().user_id) == set(by_market[2][0].user_id)


def test_pipeline_builds_recommendations_from_raw_files(run_of, tables):
    ingest_ctes = f"""WITH reviews AS ({REVIEW_CSV_INGEST}), businesses AS (
        SELECT DISTINCT ON (business_id) * FROM ({BUSINESS_CSV_INGEST}) WHERE status = 'ok' ORDER BY line_id DESC)"""
    run = run_of(end_to_end.files_to_recommendations)
    ratings = frame(f"{ingest_ctes} FROM {SPLIT_LOCAL_RATINGS}", tables)
    recs, (train, _) = run.frame, split_train_test(ratings)
    assert_complete_recommendations(recs, train.user_id, train.business_id, 10)
    assert (recs.n_ratings == recs.user_id.map(ratings.user_id.value_counts())).all()
    assert (recs.n_train == recs.user_id.map(train.user_id.value_counts())).all()
    assert recs.train_rmse.max() < train.stars.std()
    assert run.report["rows"]["local_ratings"] == {"ratings": len(ratings)}


def test_failed_pipeline_resumes_from_last_completed_stage(
    spark, run_of, tables, tmp_path
):
    with stopped_before_finishing("stages/model"):
        end_to_end.files_to_recommendations(spark, tables, output=tmp_path)
    completed_files, partial_files = (
        files_in(tmp_path / "stages" / name) for name in ("local_ratings", "model")
    )

    recs = end_to_end.files_to_recommendations(spark, tables, output=tmp_path).toArrow()

    assert files_in(tmp_path / "stages" / "local_ratings") == completed_files
    assert not partial_files.items() & files_in(tmp_path / "stages" / "model").items()
    assert_same_table(recs, run_of(end_to_end.files_to_recommendations).table)
