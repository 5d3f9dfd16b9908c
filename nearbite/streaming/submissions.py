"""Streaming jobs for ratings submitted from the app. Submissions are deduplicated by ID."""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.models.evaluation import evaluate_fit
from nearbite.models.factor_model import FactorModel
from nearbite.models.settings import QUICK, AlsSettings
from nearbite.models.training import fit
from nearbite.operators.joins import skew_join
from nearbite.operators.ranking import latest_per_key
from nearbite.operators.ratings import LOCAL_AREA, TrainTestSplit
from nearbite.operators.spatial import Circle
from nearbite.plans.inputs import (
    read_local_ratings,
    split_for_training,
    append_submitted_ratings,
)
from nearbite.sources.history import VersionStore, KeyedTable
from nearbite.sources.outputs import Folder, OutputWriter
from nearbite.sources.submissions import RECENCY_COLUMNS, Submissions
from nearbite.sources.tables import InputSource
from nearbite.streaming.runner import (
    TriggerSettings,
    read_submission_stream,
    store_batches,
)
from nearbite.workspace import materialize, run_concurrently, tidy

_RATING_SCHEMA = "user_id string, business_id string, stars int"
_RESPONSE_SCHEMA = (
    "submission_id bigint, rank int, user_id string, business_id string, score double, is_personal boolean,"
    " model_version int"
)


@tidy
def stream_submitted_ratings(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Upsert the latest rating for each user and business into the ``ratings`` table.

    A late submission never overwrites a newer rating. Malformed payloads are quarantined alongside each upsert.
    """
    writer = OutputWriter(spark, output)
    key_cols = ["user_id", "business_id"]
    table = KeyedTable(writer / "ratings", key_cols, RECENCY_COLUMNS)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        submissions = Submissions(materialize(batch_df))
        table.upsert(
            latest_per_key(submissions.ratings(), key_cols, RECENCY_COLUMNS),
            batch_id,
            quarantine=submissions.malformed(),
        )

    store_batches(
        read_submission_stream(spark, data, pace), table.history, pace, upsert_batch
    )
    return table.read(f"{_RATING_SCHEMA}, submission_id bigint").select(
        *key_cols, "stars", "submission_id"
    )


@tidy
def stream_retrain_on_submissions(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    area: Circle = LOCAL_AREA,
    split: TrainTestSplit = TrainTestSplit(),
    als: AlsSettings = QUICK,
    k: int = 5,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Retrain an area's model on each micro-batch and return the top ``k`` recommendations per well-formed submission.

    Each batch trains on the area's ratings plus all ratings submitted so far, publishes the model and its error metrics
    as a version in ``model``, and writes its ratings, responses and malformed payloads to ``batches``. Cold-start users
    with no valid rating fall back to the mean user factors, and ``is_personal`` is false.
    """
    writer = OutputWriter(spark, output)
    batches = VersionStore(writer / "batches")
    historical_ratings = split_for_training(
        read_local_ratings(spark, data, area), split
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        submissions = Submissions(materialize(batch_df))
        with batches.writing(batch_id) as version:
            new_ratings, _ = version.tables(
                ratings=submissions.ratings(), quarantine=submissions.malformed()
            )
            submitted_ratings = new_ratings.select(
                "user_id", "business_id", "stars"
            ).union(batches.read_all("ratings", _RATING_SCHEMA))
            ratings = append_submitted_ratings(historical_ratings, submitted_ratings)
            model = fit(ratings.where("is_train"), als)
            run_concurrently(
                spark,
                lambda: model.save(
                    writer / "model", batch_id, **asdict(evaluate_fit(model, ratings))
                ),
                lambda: version.table(
                    "answers", _answers(submissions.well_formed(), model, batch_id, k)
                ),
            )

    store_batches(
        read_submission_stream(spark, data, pace), batches, pace, process_batch
    )
    return batches.read_all("answers", _RESPONSE_SCHEMA)


def _answers(
    submissions: DataFrame, model: FactorModel, model_version: int, k: int
) -> DataFrame:
    mean_exprs = ", ".join(f"zeroifnull(avg(features[{i}]))" for i in range(model.rank))
    mean_factors = model.users.agg(F.expr(f"array({mean_exprs})")).scalar()
    user_factors = (
        submissions.select("user_id").distinct().join(model.users, "user_id", "left")
    )
    user_factors = materialize(
        user_factors.select(
            "user_id",
            F.isnotnull("features").alias("is_personal"),
            F.coalesce("features", mean_factors).alias("features"),
        )
    )
    recommendations = (
        replace(model, users=user_factors)
        .recommend(k)
        .join(user_factors.drop("features"), "user_id")
    )
    responses = skew_join(submissions, recommendations, "user_id").withColumn(
        "model_version", F.lit(model_version)
    )
    return responses.select(
        "submission_id",
        "rank",
        "user_id",
        "business_id",
        "score",
        "is_personal",
        "model_version",
    )
