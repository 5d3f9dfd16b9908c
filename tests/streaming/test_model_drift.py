"""Tests for the monthly error metrics of a small model. The model and reviews are synthetic."""

from __future__ import annotations

import math
import re
from datetime import date
from pathlib import Path

import pytest

from nearbite.models.factor_model import FactorModel
from nearbite.sources.schemas import REVIEW_SCHEMA, SCHEMAS, to_ddl
from nearbite.streaming import reviews
from nearbite.streaming.runner import TriggerSettings
from tests.runs import get_query_plan, settings

MODEL_TABLES = {
    "saved_user_keys": [(7, "ann"), (8, "only-a-key")],
    "saved_user_factors": [(7, [1.0, 2.0])],
    "saved_business_keys": [(3, "cafe"), (4, "")],
    "saved_business_factors": [(3, [1.0, 1.0]), (4, [0.0, 0.0])],
}
DUPLICATE_REVIEW = ("r1", "ann", "cafe", 5, date(2024, 1, 31))
INPUT_BATCHES = [
    [
        DUPLICATE_REVIEW,
        DUPLICATE_REVIEW,
        ("r2", None, "cafe", 4, date(2024, 1, 1)),
        ("r3", "ann", None, 4, date(2024, 2, 29)),
        ("r4", "ann", "cafe", None, date(2024, 3, 1)),
        ("r5", "ann", "cafe", 4, None),
    ],
    [],
    [
        DUPLICATE_REVIEW,
        ("r6", "ann", "", 1, date(2024, 1, 15)),
        ("r7", "only-a-key", "cafe", 2, date(2024, 2, 1)),
    ],
]
EXPECTED_MONTHLY_METRICS = [
    (date(2024, 1, 1), 2, 1, math.sqrt(2.5)),
    (date(2024, 2, 1), 0, 2, None),
]


def store(spark, data_dir: Path, name: str, rows: list[tuple]) -> None:
    df = spark.createDataFrame(rows, to_ddl(SCHEMAS[name])).coalesce(1)
    df.write.parquet(str(data_dir / f"{name}.parquet"), "append")


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("drift")
    for name, rows in MODEL_TABLES.items():
        store(spark, data_dir, name, rows)
    for rows in INPUT_BATCHES:
        store(
            spark,
            data_dir,
            "reviews",
            [row + (None,) * (len(REVIEW_SCHEMA) - len(row)) for row in rows],
        )
    return data_dir


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_null_duplicate_and_late_reviews_yield_same_metrics_for_any_batch_size(
    spark, data, files_per_batch
):
    monthly_metrics = reviews.stream_model_drift(
        spark, data, pace=TriggerSettings(files_per_batch)
    )
    assert monthly_metrics.columns == ["month_start", "n_scored", "n_dropped", "rmse"]
    assert sorted(monthly_metrics.collect()) == EXPECTED_MONTHLY_METRICS


def test_review_dates_are_truncated_to_month_before_shuffle(spark, data, monkeypatch):
    streams = []
    monkeypatch.setattr(reviews, "store_batches", lambda df, *_: streams.append(df))
    reviews.stream_model_drift(spark, data)
    assert streams[0].columns == [
        "review_id",
        "user_id",
        "business_id",
        "stars",
        "month_start",
    ]


@pytest.mark.parametrize(
    ("broadcast_limit", "shuffled_by"),
    [("5k", set()), ("1", {"user_id", "business_id"})],
)
def test_micro_batches_use_prejoined_model_and_respect_broadcast_threshold(
    spark, data, monkeypatch, broadcast_limit, shuffled_by
):
    plans, original_score = [], FactorModel.score

    def score_and_record_plan(model: FactorModel, batch_df):
        plans.append(get_query_plan(scored_df := original_score(model, batch_df)))
        return scored_df

    monkeypatch.setattr(FactorModel, "score", score_and_record_plan)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert (
            sorted(
                reviews.stream_model_drift(
                    spark, data, pace=TriggerSettings(2)
                ).collect()
            )
            == EXPECTED_MONTHLY_METRICS
        )
    shuffle_keys = [
        set(re.findall(r"Arguments: hashpartitioning\((?:_other_)?(\w+)", plan))
        for plan in plans
    ]
    assert shuffle_keys == [shuffled_by, shuffled_by]
