"""Streaming results are independent of input order, duplicates, batch boundaries and restarts."""

from __future__ import annotations

from contextlib import nullcontext
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from nearbite.models.factor_model import FactorModel
from nearbite.models.settings import AlsSettings
from nearbite.plans.ingest_sql import SUBMITTED_RATINGS, VALID_SUBMISSIONS
from nearbite.plans.shared_sql import SPLIT_LOCAL_RATINGS
from nearbite.sources.schemas import SCHEMAS
from nearbite.sources.tables import InputPaths
from nearbite.streaming import requests, reviews, submissions
from nearbite.streaming.runner import TriggerSettings
from tests.comparison import assert_same_table, frame
from tests.runs import files_in, read_report, settings, stopped_before_finishing

ONE_FILE_PER_BATCH = TriggerSettings(files_per_batch=1)


class BatchedInputs:
    """Input tables written in two shuffled halves, so that duplicate rows often arrive in different micro-batches."""

    def __init__(self, tables: Path, landing_dir: Path, *table_names: str):
        self.tables = tables
        self.folders = {name: landing_dir / f"{name}.parquet" for name in table_names}
        self.inputs = InputPaths(
            str(tables), {name: str(path) for name, path in self.folders.items()}
        )

    def land(self, half_index: int) -> None:
        for name, table_dir in self.folders.items():
            source_table = pq.read_table(self.tables / f"{name}.parquet")
            table_dir.mkdir(exist_ok=True)
            shuffled_indices = np.random.default_rng(0).permutation(len(source_table))
            pq.write_table(
                source_table.take(shuffled_indices[half_index::2]),
                table_dir / f"half-{half_index}.parquet",
            )


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (reviews.stream_local_ratings, ["reviews"]),
        (reviews.stream_restaurant_scores, ["reviews"]),
        (reviews.stream_model_drift, ["reviews"]),
        (reviews.stream_review_files, ["review_files"]),
        (submissions.stream_submitted_ratings, ["submissions"]),
        (requests.stream_request_recommendations, ["rec_requests"]),
        (requests.stream_requests_after_submission, ["rec_requests", "submissions"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_batch_replay_does_not_lose_or_duplicate_rows(
    spark, run_of, tables, tmp_path, job, streamed
):
    batches = BatchedInputs(tables, tmp_path, *streamed)
    output = tmp_path / "out"
    batches.land(0)
    has_custom_sink = len(streamed) == 1
    with stopped_before_finishing("v000000") if has_custom_sink else nullcontext():
        job(spark, batches.inputs, output=output, pace=ONE_FILE_PER_BATCH)
    batches.land(1)
    job(spark, batches.inputs, output=output, pace=ONE_FILE_PER_BATCH)
    # Simulate a crash after the last batch was written but before Spark committed it to the checkpoint.
    (commits_dir,) = output.rglob("_checkpoint/commits")
    assert (commits_dir / "1").exists()
    for commit_file in commits_dir.glob("*1*"):
        commit_file.unlink()
    published_files = [
        files_in(version_dir) for version_dir in output.glob("*/v000001")
    ]

    assert_same_table(
        job(spark, batches.inputs, output=output, pace=ONE_FILE_PER_BATCH).toArrow(),
        run_of(job).table,
    )
    assert [
        files_in(version_dir) for version_dir in output.glob("*/v000001")
    ] == published_files


def test_local_ratings_match_with_auto_broadcast_disabled(spark, run_of, tables):
    expected = run_of(reviews.stream_local_ratings).table
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_table(
            reviews.stream_local_ratings(spark, tables).toArrow(), expected
        )


def test_restaurant_scores_avoid_stream_static_join_above_broadcast_threshold(
    spark, tmp_path, monkeypatch
):
    businesses_df = spark.range(6).selectExpr(
        "id AS business_id", "if(id < 4, 'Restaurants', 'Bars') AS categories"
    )
    reviews_df = spark.range(140).selectExpr(
        "id % 70 AS review_id", "id % 7 AS business_id", "1 + id % 5 AS stars"
    )
    for name, df in {"businesses": businesses_df, "reviews": reviews_df}.items():
        casts = (
            f"CAST({c if c in df.columns else 'NULL'} AS {dtype}) AS {c}"
            for c, dtype in SCHEMAS[name].items()
        )
        df.selectExpr(*casts).write.parquet(str(tmp_path / f"{name}.parquet"))
    analyzed_plans = []
    original_store_batches = reviews.store_batches

    def spy_store_batches(stream_df, *args, **kwargs) -> None:
        analyzed_plans.append(stream_df._jdf.queryExecution().analyzed().toString())
        original_store_batches(stream_df, *args, **kwargs)

    monkeypatch.setattr(reviews, "store_batches", spy_store_batches)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20"}):
        scores = reviews.stream_restaurant_scores(spark, tmp_path).collect()
    assert sorted(scores) == [(str(n), 10, 4, 3.0, None) for n in range(4)]
    assert "Join" not in analyzed_plans[0]


def test_every_request_is_answered_or_recorded_as_unanswered(run_of, tables):
    run = run_of(requests.stream_request_recommendations)
    answers = run.documents("outbox/v000000/answers")
    handled_ids = [
        *(answer["request_id"] for answer in answers),
        *run.parquet("outbox/v000000/unanswered").request_id,
    ]
    assert sorted(handled_ids) == sorted(
        set(frame("FROM rec_requests", tables).request_id)
    )
    assert all(
        list(keys) == sorted(keys)
        for answer in answers
        for keys in (answer, answer["recommendations"])
    )


def test_raw_files_can_be_streamed(spark, tmp_path):
    landing_dir = tmp_path / "review_files"
    landing_dir.mkdir()
    assert reviews.stream_review_files(
        spark, tmp_path, output=tmp_path / "out"
    ).isEmpty()
    # Synthetic data; the last record is intentionally truncated.
    (landing_dir / "first.csv").write_text(
        'stars,review_id,text\n4,r1,"two\nlines"\n5,r2,"cut'
    )
    (file_stats,) = reviews.stream_review_files(
        spark, tmp_path, output=tmp_path / "out"
    ).collect()
    assert (file_stats.n_sound, file_stats.n_rejected, file_stats.stars_sum) == (
        1,
        1,
        4,
    )


def test_each_submission_batch_publishes_model_and_recommendations(
    spark, tables, tmp_path
):
    batches = BatchedInputs(tables, tmp_path, "submissions")
    output = tmp_path / "out"
    options = {
        "output": output,
        "pace": ONE_FILE_PER_BATCH,
        "als": AlsSettings(rank=4, max_iter=2),
    }
    batches.land(0)
    batches.land(1)
    with stopped_before_finishing("batches/v000001"):
        submissions.stream_retrain_on_submissions(spark, batches.inputs, **options)

    recs = submissions.stream_retrain_on_submissions(
        spark, batches.inputs, **options
    ).toPandas()

    expected_ids = sorted(frame(VALID_SUBMISSIONS, tables).submission_id)
    assert sorted(zip(recs.submission_id, recs["rank"])) == [
        (s, rank + 1) for s in expected_ids for rank in range(5)
    ]
    assert not recs[recs.user_id == "odd-newcomer"].is_personal.any()
    n_ratings = frame(SPLIT_LOCAL_RATINGS, tables).is_train.sum() + len(
        frame(SUBMITTED_RATINGS, tables)
    )
    assert read_report(output / "model" / "v000001")["n_train"] == n_ratings
    published_model_recs = (
        FactorModel.load(spark, output / "model").recommend(5).toPandas()
    )
    latest_recs = recs[recs.is_personal & (recs.model_version == 1)]
    assert 0 < len(latest_recs) == len(latest_recs.merge(published_model_recs))
