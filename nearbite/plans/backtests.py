"""Offline evaluation of newly trained models and their baselines on held-out ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.models.evaluation import (
    error_metrics,
    ranking_metrics,
    mean_predictor_errors,
)
from nearbite.models.factor_model import FactorModel
from nearbite.models.settings import REGULARISED, AlsSettings
from nearbite.models.training import fit
from nearbite.operators.joins import union_by_name
from nearbite.operators.ratings import (
    IS_LIKED,
    LOCAL_AREA,
    TrainTestSplit,
    compute_date_cutoff,
    deduplicate_reviews,
)
from nearbite.operators.spatial import Circle
from nearbite.plans.inputs import (
    REVIEW_KEYS,
    read_local_ratings,
    read_ratings_with_site,
    split_for_training,
)
from nearbite.sources.outputs import Folder, OutputWriter
from nearbite.sources.schemas import RATING_SCHEMA
from nearbite.sources.tables import InputSource
from nearbite.workspace import discard, materialize, run_concurrently, tidy


@tidy
def baseline_rmse(
    spark: SparkSession,
    data: InputSource,
    *,
    area: Circle = LOCAL_AREA,
    split: TrainTestSplit = TrainTestSplit(),
) -> DataFrame:
    """Evaluate the global, user and business mean baselines on an area's held-out ratings."""
    return mean_predictor_errors(
        split_for_training(read_local_ratings(spark, data, area), split)
    )


@tidy
def holdout_predictions(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    split: TrainTestSplit = TrainTestSplit(),
    als: AlsSettings = REGULARISED,
) -> DataFrame:
    """Train a global model on all restaurants and return predictions for the held-out reviews it can score.

    Writes all held-out reviews to ``predictions.parquet``, and reports error metrics and the scored and dropped counts.
    """
    writer = OutputWriter(spark, output)
    ratings = read_ratings_with_site(spark, data)
    training = materialize(
        ratings.where(split.is_train()).select(*RATING_SCHEMA, "site")
    )
    held_out = deduplicate_reviews(
        ratings.where(~split.is_train()), "user_id", "business_id", "stars"
    )
    predictions = writer.table(
        "predictions",
        fit(training, als, by_site=True).score(held_out),
        **error_metrics(),
    )
    discard(training)
    writer.report()
    return predictions.where("prediction IS NOT NULL")


@tidy
def time_split_backtest(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    train_percent: int = 80,
    als: AlsSettings = REGULARISED,
) -> DataFrame:
    """Backtest the recommender on a temporal split: train up to a cutoff date and predict the reviews after it.

    Reviews with an unseen user or restaurant are flagged ``is_cold`` and have no prediction. Writes
    ``predictions.parquet``, and reports the cutoff date, error metrics and the fraction of cold-start reviews.
    """
    writer = OutputWriter(spark, output)
    dated_ratings = read_ratings_with_site(spark, data).where("date IS NOT NULL")
    ratings = materialize(dated_ratings.select(*RATING_SCHEMA, "site", "date"))
    cutoff = compute_date_cutoff(ratings, train_percent)
    is_train = F.col("date") <= F.lit(cutoff)
    # Only the held-out ratings need review ids, so re-read them instead of materializing the ids for every row.
    held_out = deduplicate_reviews(
        dated_ratings.where(~is_train), "user_id", "business_id", "stars", "date"
    )
    scored = fit(ratings.where(is_train), als, by_site=True).score(held_out)
    flagged = scored.selectExpr(
        *held_out.columns, "prediction IS NULL AS is_cold", "prediction"
    )
    predictions = writer.table(
        "predictions",
        flagged,
        cold_share=F.expr("avg(int(is_cold))"),
        **error_metrics(),
    )
    discard(ratings)
    writer.report(cutoff=cutoff)
    return predictions


@tidy
def compare_recommenders(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    area: Circle = LOCAL_AREA,
    split: TrainTestSplit = TrainTestSplit(),
    als: AlsSettings = REGULARISED,
    k: int = 10,
) -> DataFrame:
    """Compare a trained model's top ``k`` recommendations against a popularity baseline.

    Both methods use only an area's training ratings, and exclude restaurants the user rated in that set. ``is_hit``
    marks recommendations the user liked in a held-out rating. Writes ``lists.parquet``, and reports each method's
    precision and recall, averaged over users who liked at least one candidate.
    """
    writer = OutputWriter(spark, output)
    pair_keys = ["user_id", "business_id"]
    ratings = split_for_training(read_local_ratings(spark, data, area), split)
    training = ratings.where("is_train")
    model = fit(training, als)
    # Express the popularity baseline as a rank-1 model in which all users share the same factor.
    popularity_model = FactorModel(
        model.users.selectExpr("user_id", "array(1D) AS features"),
        model.businesses.selectExpr(
            "business_id", "array(double(n_ratings)) AS features"
        ),
        rank=1,
    )
    liked = (
        model.predict(ratings.where(f"NOT is_train AND {IS_LIKED}"))
        .select(*pair_keys)
        .distinct()
    )
    liked = materialize(liked.join(training, pair_keys, "left_anti"))

    def evaluate_recommender(method: str, ranker: FactorModel) -> DataFrame:
        recommendations = materialize(ranker.recommend(k, exclude=training))
        mean_exprs = (
            F.avg(name).alias(name) for name in (f"precision_at_{k}", f"recall_at_{k}")
        )
        user_metrics = materialize(
            ranking_metrics(recommendations, liked, k, with_hits=True)
        )
        writer.figures[method] = user_metrics.agg(*mean_exprs).first().asDict()
        hit_exprs = (
            "array_contains(hit_ranks, rank) IS TRUE AS is_hit",
            "zeroifnull(n_liked) AS n_liked",
        )
        annotated = recommendations.join(user_metrics, "user_id", "left").withColumn(
            "method", F.lit(method)
        )
        return annotated.selectExpr(
            "method", "user_id", "rank", "business_id", "score", *hit_exprs
        )

    recommendations = union_by_name(
        run_concurrently(
            spark,
            lambda: evaluate_recommender("model", model),
            lambda: evaluate_recommender("popular", popularity_model),
        )
    )
    recommendations = writer.table("lists", recommendations)
    writer.report()
    return recommendations
