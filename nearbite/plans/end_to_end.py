"""End-to-end pipelines from raw inputs to recommendations, with intermediate results passed between stages as files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.models.evaluation import FitMetrics, evaluate_fit
from nearbite.models.factor_model import FactorModel
from nearbite.models.settings import QUICK, AlsSettings
from nearbite.models.training import fit
from nearbite.operators.joins import skew_join
from nearbite.operators.ratings import (
    LOCAL_AREA,
    TrainTestSplit,
    filter_complete_ratings,
    local_restaurants,
    join_reviews_to_listings,
)
from nearbite.operators.spatial import Circle
from nearbite.plans.catalog import nearby_restaurants, restaurant_catalog
from nearbite.plans.inputs import REVIEW_KEYS, read_local_ratings, read_submissions
from nearbite.plans.preparation import local_ratings
from nearbite.plans.serving import recommend_from_saved_model
from nearbite.plans.training import recommend_new_users
from nearbite.sources.business_lines import (
    parse_business_lines,
    get_latest_businesses,
    get_rejected_lines,
)
from nearbite.sources.outputs import Folder, OutputWriter
from nearbite.sources.review_files import write_parsed_records
from nearbite.sources.tables import InputSource, read_table, get_table_fingerprints
from nearbite.workspace import (
    discard,
    materialize,
    run_concurrently,
    repartition_if_needed,
    tidy,
)


@tidy
def files_to_recommendations(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    area: Circle = LOCAL_AREA,
    split: TrainTestSplit = TrainTestSplit(),
    als: AlsSettings = QUICK,
    k: int = 10,
) -> DataFrame:
    """Ingest raw business lines and review files, train on an area's ratings and return the top ``k`` per user.

    Each stage writes to its own folder under ``stages`` and reads upstream results only from their saved output. A
    stage is complete once its report exists, and a rerun with the same inputs and settings skips completed stages.
    """
    writer = OutputWriter(spark, output)
    fingerprints = get_table_fingerprints(spark, data, "business_lines", "review_files")
    stages = writer.resumed(
        "stages", inputs=fingerprints, area=area, split=split, als=als, k=k
    )

    def run_stage(name: str, stage_fn: Callable[..., None], *args) -> OutputWriter:
        folder = stages / name
        if not folder.is_finished():
            stage_fn(folder, *args)
            folder.report()
        return folder

    restaurants, reviews = run_concurrently(
        spark,
        lambda: run_stage("restaurants", _write_restaurants, data, area),
        lambda: run_stage("reviews", _write_reviews, data),
    )
    ratings = run_stage("local_ratings", _write_ratings, reviews, restaurants, split)
    model = run_stage("model", _train_and_save_model, ratings, als)
    recommendations = run_stage("recommendations", _write_recommendations, model, k)

    reports = {
        folder.location.name: folder.read_report()
        for folder in (restaurants, reviews, ratings, model, recommendations)
    }
    metrics = FitMetrics.reported(reports["model"])
    writer.report(
        rows={name: report["rows"] for name, report in reports.items()},
        **asdict(metrics),
    )
    rating_counts = ratings.read("ratings").groupBy("user_id")
    rating_counts = rating_counts.agg(
        F.count("*").alias("n_ratings"), F.count_if("is_train").alias("n_train")
    )
    result = recommendations.read("recommendations").join(rating_counts, "user_id")
    return result.select("*", *metrics.columns("train_rmse", "test_rmse"))


@tidy
def catalog_to_serving(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    area: Circle = LOCAL_AREA,
    split: TrainTestSplit = TrainTestSplit(),
    als: AlsSettings = QUICK,
    k: int = 5,
) -> DataFrame:
    """Run the catalog, nearby, local-ratings, new-user and serving jobs, each reading upstream output files.

    Each job writes to its own subfolder and can be run independently on the same files. Returns the top ``k``
    recommendations per user from the saved model, with distances for local businesses and per-user rating counts.
    """
    writer = OutputWriter(spark, output)

    def output_path(name: str) -> str:
        return (writer.location / name).path

    restaurants_path = output_path("catalog/restaurants.csv")
    ratings_path = output_path("local/ratings.csv")
    restaurant_catalog(spark, data, output=output_path("catalog"))
    nearby, _ = run_concurrently(
        spark,
        lambda: nearby_restaurants(
            spark,
            data,
            output=output_path("nearby"),
            restaurants=restaurants_path,
            area=area,
        ),
        lambda: local_ratings(
            spark,
            data,
            output=output_path("local"),
            restaurants=restaurants_path,
            area=area,
        ),
    )
    recommend_new_users(
        spark,
        data,
        output=output_path("trained"),
        prepared_ratings=ratings_path,
        split=split,
        als=als,
        k=k,
    )
    recommendations = recommend_from_saved_model(
        spark, output_path("trained/model"), output=output_path("served"), k=k
    )
    metrics = FitMetrics.reported((writer / "trained").read_report())
    writer.report(**asdict(metrics))

    prepared = read_local_ratings(spark, data, area, ratings_path).withColumn(
        "is_train", split.is_train()
    )
    submitted = (
        read_submissions(spark, data)
        .ratings()
        .selectExpr("user_id", "true AS is_train")
    )
    rating_counts = prepared.unionByName(submitted, allowMissingColumns=True).groupBy(
        "user_id"
    )
    rating_counts = rating_counts.agg(
        F.count("review_id").alias("n_prepared"),
        F.count_if("is_train").alias("n_train"),
    )
    with_distance = skew_join(
        recommendations,
        nearby.select("business_id", "distance_km").distinct(),
        "business_id",
        "left",
    )
    result = with_distance.drop("user_idx", "business_idx").join(
        rating_counts, "user_id"
    )
    return result.select("*", *metrics.columns("train_rmse"))


def _write_restaurants(folder: OutputWriter, data: InputSource, area: Circle) -> None:
    lines = materialize(
        parse_business_lines(
            repartition_if_needed(read_table(folder.spark, data, "business_lines"))
        )
    )
    folder.tables(
        restaurants=local_restaurants(get_latest_businesses(lines), area),
        quarantine=get_rejected_lines(lines),
    )
    discard(lines)


def _write_reviews(folder: OutputWriter, data: InputSource) -> None:
    write_parsed_records(read_table(folder.spark, data, "review_files"), folder)


def _write_ratings(
    folder: OutputWriter,
    reviews: OutputWriter,
    restaurants: OutputWriter,
    split: TrainTestSplit,
) -> None:
    ratings = join_reviews_to_listings(
        filter_complete_ratings(reviews.read("reviews")),
        restaurants.read("restaurants"),
    )
    folder.table(
        "ratings",
        ratings.select(*REVIEW_KEYS, "stars", split.is_train().alias("is_train")),
    )


def _train_and_save_model(
    folder: OutputWriter, ratings: OutputWriter, als: AlsSettings
) -> None:
    ratings_df = ratings.read("ratings")
    model = fit(ratings_df.where("is_train"), als)
    metrics, _ = run_concurrently(
        folder.spark,
        lambda: evaluate_fit(model, ratings_df),
        lambda: folder.tables(**model.tables()),
    )
    folder.figures.update(settings=asdict(als), **asdict(metrics))


def _write_recommendations(folder: OutputWriter, model: OutputWriter, k: int) -> None:
    folder.table(
        "recommendations",
        FactorModel.load(folder.spark, model.location.path).recommend(k),
    )
