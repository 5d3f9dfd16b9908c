"""Shared helpers for reading and preparing job inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearbite.location import Location
from nearbite.models.factor_model import FactorModel
from nearbite.operators.encoding import build_dictionaries
from nearbite.operators.joins import union_by_name
from nearbite.operators.ratings import (
    TrainTestSplit,
    filter_complete_ratings,
    has_category,
    local_restaurants,
    get_restaurant_ratings,
    get_restaurant_interactions,
    join_reviews_to_listings,
)
from nearbite.operators.spatial import Circle
from nearbite.sources.schemas import CATALOG_ENTRY_SCHEMA
from nearbite.sources.submissions import Submissions
from nearbite.sources.tables import (
    InputSource,
    read_columns,
    read_prepared_ratings,
    read_table,
    read_tables,
)
from nearbite.workspace import materialize, run_concurrently

REVIEW_KEYS = ("review_id", "user_id", "business_id")


def read_restaurants(
    spark: SparkSession, data: InputSource, catalog_path: str | None = None
) -> DataFrame:
    """Read restaurants from the business listing, or from the catalogue job's output at ``catalog_path``."""
    if catalog_path:
        return read_columns(Location(spark, catalog_path), CATALOG_ENTRY_SCHEMA)
    return read_table(spark, data, "businesses").where(has_category())


def read_encoded_restaurants(
    spark: SparkSession, data: InputSource, catalog_path: str | None = None
) -> DataFrame:
    """Like :func:`read_restaurants`, with the catalogue's ``business_idx``, which indexes all businesses in id order."""
    restaurants = read_restaurants(spark, data, catalog_path)
    if catalog_path:
        return restaurants
    return build_dictionaries(
        read_table(spark, data, "businesses"), ["business"]
    ).encode(restaurants)


def read_restaurant_ratings(
    spark: SparkSession, data: InputSource, prepared_path: str | None = None
) -> DataFrame:
    """Read all restaurant reviews that have a user and stars, or the complete ratings at ``prepared_path``."""
    if prepared_path:
        return filter_complete_ratings(read_prepared_ratings(spark, prepared_path))
    return get_restaurant_ratings(*read_tables(spark, data, "reviews", "businesses"))


def read_ratings_with_site(spark: SparkSession, data: InputSource) -> DataFrame:
    """Read all restaurant reviews that have a user and stars, each with its restaurant's ``site``."""
    return get_restaurant_ratings(
        *read_tables(spark, data, "reviews", "businesses"), with_site=True
    )


def read_restaurant_interactions(spark: SparkSession, data: InputSource) -> DataFrame:
    """Read the (user, restaurant) pairs that have a review."""
    return get_restaurant_interactions(
        *read_tables(spark, data, "reviews", "businesses")
    )


def read_local_ratings(
    spark: SparkSession,
    data: InputSource,
    area: Circle,
    prepared_path: str | None = None,
) -> DataFrame:
    """Read the reviews that have a user and stars, with one row per listing of their restaurant in ``area``.

    If ``prepared_path`` is given, reads the ratings that a preparation job wrote there instead.
    """
    if prepared_path:
        return read_restaurant_ratings(spark, data, prepared_path)
    reviews, businesses = read_tables(spark, data, "reviews", "businesses")
    return join_reviews_to_listings(
        filter_complete_ratings(reviews), local_restaurants(businesses, area)
    )


def read_model_and_tables(spark: SparkSession, data: InputSource, *names: str) -> list:
    """Load the saved model and the named tables concurrently, and return ``[model, *tables]``."""
    model, tables = run_concurrently(
        spark,
        lambda: FactorModel.load(spark, data),
        lambda: read_tables(spark, data, *names),
    )
    return [model, *tables]


def read_submissions(spark: SparkSession, data: InputSource) -> Submissions:
    return Submissions.parse(read_table(spark, data, "submissions"))


def split_for_training(
    ratings: DataFrame, split: TrainTestSplit, *columns: str
) -> DataFrame:
    """Select ids, stars, ``columns`` and ``is_train``, materialized because training and evaluation reuse them."""
    return materialize(
        ratings.select(
            *REVIEW_KEYS, "stars", *columns, split.is_train().alias("is_train")
        )
    )


def append_submitted_ratings(historical: DataFrame, submitted: DataFrame) -> DataFrame:
    """Append submitted ratings to already split ones as training rows, so every submitter gets a factor vector."""
    return union_by_name(
        [
            submitted.selectExpr("user_id", "business_id", "stars", "true AS is_train"),
            historical,
        ]
    )
