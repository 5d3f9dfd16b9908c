"""Jobs that train matrix factorisation models and generate recommendations from them."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.models.evaluation import evaluate_fit
from nearbite.models.factor_model import load_vectors
from nearbite.models.settings import IMPLICIT, QUICK, REGULARISED, AlsSettings
from nearbite.models.training import EncodedRatings, fit
from nearbite.models.warm_start import fit_warm_start
from nearbite.operators.encoding import select_entities
from nearbite.operators.joins import skew_join, union_by_name
from nearbite.operators.ratings import (
    LOCAL_AREA,
    NEARBY_AREA,
    TrainTestSplit,
    filter_complete_ratings,
)
from nearbite.operators.spatial import Circle
from nearbite.plans.inputs import (
    read_local_ratings,
    read_restaurant_ratings,
    read_submissions,
    split_for_training,
    append_submitted_ratings,
)
from nearbite.sources.history import VersionStore
from nearbite.sources.outputs import Folder, OutputWriter
from nearbite.sources.recommendation_documents import build_score_documents
from nearbite.sources.schemas import RATING_SCHEMA
from nearbite.sources.tables import InputSource, read_table, get_table_fingerprints
from nearbite.workspace import materialize, run_concurrently, tidy


@tidy
def als_train(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    area: Circle = LOCAL_AREA,
    split: TrainTestSplit = TrainTestSplit(),
    als: AlsSettings = QUICK,
) -> DataFrame:
    """Train ALS on the training split of an area's ratings and return one row per factor vector element.

    Saves the vectors and their ids as the latest version in ``model``, which the serving jobs can load.
    """
    writer = OutputWriter(spark, output)
    model = fit(_read_training_split(spark, data, area, split), als)
    model.save(writer / "model")
    writer.report(settings=asdict(als))
    explode_expr = "posexplode(CAST(features AS array<double>)) AS (dim, value)"
    return union_by_name(
        select_entities(vectors, side, explode_expr, "n_ratings")
        for side, vectors in model.sides().items()
    )


@tidy
def als_nonnegative(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    area: Circle = LOCAL_AREA,
    split: TrainTestSplit = TrainTestSplit(),
) -> DataFrame:
    """Train non-negative ALS on an area's ratings, using the midpoint of the hyperparameter grid."""
    return als_train(
        spark, data, output=output, area=area, split=split, als=REGULARISED
    )


@tidy
def evenly_spread_ratings(
    spark: SparkSession,
    data: InputSource,
    *,
    area: Circle = LOCAL_AREA,
    partitions: int = 0,
) -> DataFrame:
    """Repartition an area's ratings evenly for a custom trainer. Defaults to one partition per core."""
    ratings = read_local_ratings(spark, data, area).select(
        "business_id", "user_id", "stars"
    )
    return ratings.repartition(partitions or spark.sparkContext.defaultParallelism)


@tidy
def model_save_load(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    area: Circle = LOCAL_AREA,
    split: TrainTestSplit = TrainTestSplit(),
    als: AlsSettings = QUICK,
) -> DataFrame:
    """Train a model, save it to ``model`` and score each training pair with both the fitted and the reloaded model."""
    writer = OutputWriter(spark, output)
    train_df = _read_training_split(spark, data, area, split)
    fitted_model = fit(train_df, als)
    reloaded_model = fitted_model.published(writer / "model")
    writer.report(settings=asdict(als))
    pairs = train_df.groupBy("user_id", "business_id").agg(
        F.avg("stars").alias("mean_stars")
    )
    return reloaded_model.score(fitted_model.score(pairs), "reloaded_prediction")


@tidy
def train_and_evaluate(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    prepared_ratings: str | None = None,
    area: Circle = NEARBY_AREA,
    split: TrainTestSplit = TrainTestSplit(),
    als: AlsSettings = QUICK,
    k: int = 10,
) -> DataFrame:
    """Train on an area's training split, evaluate on its test split and recommend the top ``k`` per training user.

    ``prepared_ratings`` selects ratings written by a preparation job, to use instead of the area's.
    Writes ``recommendations.parquet`` and saves the model as the latest version in ``model``.
    """
    writer = OutputWriter(spark, output)
    ratings = split_for_training(
        read_local_ratings(spark, data, area, prepared_ratings), split
    )
    model = fit(ratings.where("is_train"), als)
    metrics, recommendations = run_concurrently(
        spark,
        lambda: evaluate_fit(model, ratings),
        lambda: writer.table("recommendations", model.recommend(k)),
    )
    model.save(writer / "model", **asdict(metrics))
    writer.report(settings=asdict(als), **asdict(metrics))
    return recommendations.select(
        "*",
        *metrics.columns("n_train", "n_scored", "n_dropped", "train_rmse", "test_rmse"),
    )


@tidy
def recommend_new_users(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    prepared_ratings: str | None = None,
    area: Circle = LOCAL_AREA,
    split: TrainTestSplit = TrainTestSplit(),
    als: AlsSettings = QUICK,
    k: int = 5,
) -> DataFrame:
    """Append app users' submitted ratings to an area's ratings, train once and recommend the top ``k`` per submitter.

    ``prepared_ratings`` selects ratings written by a preparation job, to use instead of the area's. Writes one document
    per submitter to ``recommendations.json``, saves the model as the latest version in ``model``, and quarantines
    invalid input in ``malformed_payloads.parquet`` and ``unusable_entries.parquet``.
    """
    writer = OutputWriter(spark, output)
    historical_ratings, submissions = run_concurrently(
        spark,
        lambda: split_for_training(
            read_local_ratings(spark, data, area, prepared_ratings), split
        ),
        lambda: read_submissions(spark, data),
    )
    ratings = append_submitted_ratings(historical_ratings, submissions.ratings())
    model, _ = run_concurrently(
        spark,
        lambda: fit(ratings.where("is_train"), als),
        lambda: writer.store(
            malformed_payloads=submissions.malformed(),
            unusable_entries=submissions.unusable_entries(),
        ),
    )
    submitters = (
        submissions.ratings().groupBy("user_id").agg(F.count("*").alias("n_submitted"))
    )
    metrics, recommendations = run_concurrently(
        spark,
        lambda: evaluate_fit(model, ratings),
        lambda: materialize(model.for_users(submitters).recommend(k)),
    )
    writer.json("recommendations", build_score_documents(recommendations, ["user_id"]))
    model.save(writer / "model", **asdict(metrics))
    writer.report(settings=asdict(als), **asdict(metrics))
    return recommendations.join(submitters, "user_id").select(
        "*", *metrics.columns("n_train", "train_rmse", "test_rmse")
    )


@tidy
def implicit_recommendations(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    split: TrainTestSplit = TrainTestSplit(),
    als: AlsSettings = IMPLICIT,
    k: int = 10,
) -> DataFrame:
    """Train on visit counts as implicit feedback, ignoring stars, and recommend ``k`` unvisited restaurants per user.

    Writes ``recommendations.parquet`` and reports the hit rate on held-out first visits.
    """
    writer = OutputWriter(spark, output)
    pair_keys = ["user_id", "business_id"]
    visits = (
        read_restaurant_ratings(spark, data)
        .groupBy(*pair_keys)
        .agg(F.count_if(split.is_train()).alias("stars"))
    )
    visits = materialize(visits)
    train_df = visits.where("stars > 0")
    test_df = visits.where("stars = 0")
    model = fit(train_df, als)
    recommendations = writer.table(
        "recommendations", model.recommend(k, exclude=train_df)
    )
    n_held_out, n_hits = (
        model.predict(test_df)
        .join(recommendations, pair_keys, "left")
        .agg(F.count("*"), F.count("rank"))
        .first()
    )
    writer.report(
        settings=asdict(als),
        n_held_out=n_held_out,
        hit_rate=n_hits / n_held_out if n_held_out else None,
    )
    return recommendations


@tidy
def als_warm_start(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    iterations: int = 5,
    reg_param: float = 0.18,
) -> DataFrame:
    """Retrain on current reviews, warm-starting from the saved business vectors, and score every rated pair.

    Each iteration is checkpointed with its training error under ``iterations``, so an interrupted run can resume. The
    result is saved as the latest version in ``model``.
    """
    writer = OutputWriter(spark, output)
    (saved_vectors,), rank = load_vectors(spark, data, ["business"])
    ratings = filter_complete_ratings(read_table(spark, data, "reviews")).select(
        *RATING_SCHEMA
    )
    encoded = EncodedRatings.of(
        materialize(skew_join(ratings, saved_vectors, "business_id", "left_semi"))
    )
    fingerprints = get_table_fingerprints(
        spark, data, "reviews", "saved_business_keys", "saved_business_factors"
    )
    checkpoints = VersionStore(
        writer.resumed("iterations", inputs=fingerprints, reg_param=reg_param)
    )
    model, train_rmse = fit_warm_start(
        encoded, saved_vectors, AlsSettings(rank, iterations, reg_param), checkpoints
    )
    model.save(writer / "model", train_rmse=train_rmse[-1])
    writer.report(train_rmse=train_rmse)
    return model.score_coded(
        encoded.rows.groupBy("user_idx", "business_idx").agg(
            F.count("*").alias("n_ratings")
        )
    )


def _read_training_split(
    spark: SparkSession, data: InputSource, area: Circle, split: TrainTestSplit
) -> DataFrame:
    return materialize(
        read_local_ratings(spark, data, area)
        .where(split.is_train())
        .select(*RATING_SCHEMA)
    )
