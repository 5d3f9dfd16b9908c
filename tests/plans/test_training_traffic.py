"""Tests for the columns that global training jobs materialize in scratch tables and shuffle for joins."""

from __future__ import annotations

import re

from nearbite.models.settings import AlsSettings
from nearbite.plans import backtests, releases, training
from nearbite.plans.market_models import market_models
from tests.runs import recorded_plans


def assert_trains_by_site_without_storing_review_ids(plans: list[str]) -> None:
    first_fit_index = next(
        index for index, plan in enumerate(plans) if "entity_id" in plan
    )
    materialized_outputs = re.findall(
        r"AdaptiveSparkPlan\nOutput .*stars.*", "".join(plans[:first_fit_index])
    )
    assert materialized_outputs and not any(
        "review_id" in columns for columns in materialized_outputs
    )
    assert re.search(
        r"rangepartitioning\(side\S* ASC NULLS FIRST, site", plans[first_fit_index]
    )


def test_markets_train_by_site_without_storing_review_ids(spark, tables, tmp_path):
    with recorded_plans() as plans:
        market_models(
            spark, tables, output=tmp_path, als=AlsSettings(rank=2, max_iter=1)
        )
    assert_trains_by_site_without_storing_review_ids(plans)


def test_global_models_train_by_site_without_storing_review_ids(run_of):
    assert_trains_by_site_without_storing_review_ids(
        run_of(releases.retrain_and_promote).plans
    )
    assert_trains_by_site_without_storing_review_ids(
        run_of(backtests.holdout_predictions).plans
    )


def test_backtest_trains_by_site_without_storing_review_ids(run_of):
    assert_trains_by_site_without_storing_review_ids(
        run_of(backtests.time_split_backtest).plans
    )


def test_warm_start_scoring_shuffles_on_encoded_ids(run_of):
    scoring_plan = run_of(training.als_warm_start).plans[-1]
    shuffle_keys = re.findall(r"hashpartitioning\(.*", scoring_plan)
    assert "prediction" in scoring_plan and shuffle_keys
    assert not any(re.search(r"(user|business)_id#", keys) for keys in shuffle_keys)
