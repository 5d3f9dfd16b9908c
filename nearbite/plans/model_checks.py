"""Evaluate the saved model against the reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.models.evaluation import compute_errors, ranking_metrics
from nearbite.operators.encoding import SIDES
from nearbite.operators.joins import skew_join
from nearbite.operators.ratings import (
    IS_LIKED,
    TrainTestSplit,
    filter_complete_ratings,
    count_reviews_per_business,
)
from nearbite.plans.inputs import REVIEW_KEYS, read_model_and_tables
from nearbite.sources.outputs import Folder, OutputWriter
from nearbite.sources.tables import InputSource
from nearbite.workspace import materialize, tidy


@tidy
def predict_ratings(spark: SparkSession, data: InputSource) -> DataFrame:
    """Predict each review's rating with the saved model, dropping the reviews that it cannot score."""
    model, reviews = read_model_and_tables(spark, data, "reviews")
    return model.predict(reviews.select(*REVIEW_KEYS, "stars"))


@tidy
def sorted_predictions(
    spark: SparkSession, data: InputSource, *, n_rows: int = 5
) -> DataFrame:
    """Return the saved model's first ``n_rows`` predictions, ordered by user, stars and review, as a spot check."""
    sort_keys = ("user_id", "stars", "review_id")
    first_rows = (
        predict_ratings(spark, data)
        .where("stars IS NOT NULL")
        .orderBy(*sort_keys)
        .limit(n_rows)
    )
    sorted_rows = first_rows.agg(
        F.sort_array(
            F.collect_list(F.struct(*sort_keys, "business_id", "prediction"))
        ).alias("rows")
    )
    numbered = sorted_rows.select(
        F.posexplode("rows").alias("place", "row")
    ).selectExpr("place + 1 AS row_no", "row.*")
    return numbered.select("row_no", *first_rows.columns)


@tidy
def saved_model_rmse(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute the saved model's RMSE on all reviews with stars, and count those it cannot score."""
    model, reviews = read_model_and_tables(spark, data, "reviews")
    return compute_errors(model.score(reviews.where("stars IS NOT NULL"))).select(
        "rmse", "n_scored", "n_dropped"
    )


@tidy
def held_out_rmse(
    spark: SparkSession, data: InputSource, *, split: TrainTestSplit = TrainTestSplit()
) -> DataFrame:
    """Compute the saved model's errors on held-out reviews only, which avoids leakage if it was trained with ``split``."""
    model, reviews = read_model_and_tables(spark, data, "reviews")
    return compute_errors(
        model.score(reviews.where(F.isnotnull("stars") & ~split.is_train()))
    )


@tidy
def error_by_activity(spark: SparkSession, data: InputSource) -> DataFrame:
    """Break down prediction error and cold-start drops by user and business activity level.

    Ids are bucketed by rating count into power-of-ten bands: band ``b`` covers counts in ``[b, 10 * b)``.
    """
    model, reviews = read_model_and_tables(spark, data, "reviews")
    ratings = filter_complete_ratings(reviews).select("user_id", "business_id", "stars")
    band = F.expr("bigint(rpad('1', length(string(count(*))), '0'))")
    bands = {
        side: ratings.groupBy(f"{side}_id").agg(band.alias(f"{side}_band"))
        for side in SIDES
    }
    return compute_errors(
        model.score(ratings, details=bands), "user_band", "business_band"
    )


@tidy
def ranking_quality(
    spark: SparkSession, data: InputSource, *, output: Folder = None, k: int = 10
) -> DataFrame:
    """Evaluate each user's top ``k`` against the businesses in the model that they rated four stars or more.

    Writes ``quality.parquet``, and reports precision, recall and NDCG averaged over users.
    """
    writer = OutputWriter(spark, output)
    model, reviews = read_model_and_tables(spark, data, "reviews")
    liked = reviews.where(IS_LIKED).select("user_id", "business_id")
    for side, vectors in model.sides().items():
        liked = skew_join(liked, vectors, f"{side}_id", "left_semi")
    liked = materialize(liked.distinct())
    mean_metrics = {
        f"mean_{name}_at_{k}": F.avg(f"{name}_at_{k}")
        for name in ("precision", "recall", "ndcg")
    }
    user_metrics = writer.table(
        "quality",
        ranking_metrics(model.for_users(liked).recommend(k), liked, k),
        **mean_metrics,
    )
    writer.report()
    return user_metrics


@tidy
def recommendation_exposure(
    spark: SparkSession, data: InputSource, *, k: int = 5
) -> DataFrame:
    """Count how often each business in the model appears in a user's top ``k``, alongside its review count."""
    model, reviews = read_model_and_tables(spark, data, "reviews")
    exposure = (
        model.recommend(k)
        .groupBy("business_id")
        .agg(
            F.count("*").alias("n_lists"),
            F.expr("count_if(rank = 1)").alias("n_first"),
            F.avg("score").alias("mean_score"),
        )
    )
    n_users = model.users.agg(F.count("*")).scalar()
    return (
        model.businesses.join(exposure, "business_id", "left")
        .join(count_reviews_per_business(reviews), "business_id", "left")
        .fillna(0, ["n_lists", "n_first", "n_reviews"])
        .withColumn("user_share", F.try_divide("n_lists", n_users))
        .select(
            "business_id", "n_lists", "n_first", "user_share", "mean_score", "n_reviews"
        )
    )
