"""Proximity search jobs: restaurants near a request location or near other restaurants.

These jobs avoid enumerating every restaurant within a radius, which would cover most of a dense market. They search by
increasing distance or decreasing score, and stop early once no remaining candidate can enter the top k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.operators.joins import skew_join
from nearbite.operators.nearest import (
    find_top_k_in_radius,
    find_nearest_in_radius,
    find_nearest_neighbours,
)
from nearbite.operators.ratings import (
    LOCAL_AREA,
    NEARBY_AREA,
    get_restaurant_points,
    count_reviews_per_business,
)
from nearbite.plans.inputs import read_model_and_tables
from nearbite.sources.tables import InputSource, read_table, read_tables
from nearbite.workspace import tidy


@tidy
def request_nearby_restaurants(
    spark: SparkSession,
    data: InputSource,
    *,
    k: int = 10,
    default_radius_km: float = NEARBY_AREA.radius_km,
) -> DataFrame:
    """Return the ``k`` nearest restaurants within each request's radius."""
    requests, businesses = read_tables(spark, data, "rec_requests", "businesses")
    nearest = find_nearest_in_radius(
        _request_circles(requests, default_radius_km).drop("user_id"),
        get_restaurant_points(businesses),
        k,
    )
    return nearest.select("request_id", "business_id", "distance_km")


@tidy
def nearest_other_restaurants(
    spark: SparkSession, data: InputSource, *, k: int = 5
) -> DataFrame:
    """Find each restaurant's ``k`` nearest neighbours by great-circle distance, with no radius limit."""
    return find_nearest_neighbours(
        get_restaurant_points(read_table(spark, data, "businesses")), k
    )


@tidy
def recommend_near_request(
    spark: SparkSession,
    data: InputSource,
    *,
    k: int = 5,
    default_radius_km: float = LOCAL_AREA.radius_km,
) -> DataFrame:
    """Return the top ``k`` restaurants within each request's radius, by the saved model's score for its user."""
    model, requests, businesses = read_model_and_tables(
        spark, data, "rec_requests", "businesses"
    )
    user_vectors = model.users.selectExpr("user_id", "features AS vector")
    circles = skew_join(
        _request_circles(requests, default_radius_km), user_vectors, "user_id"
    )
    restaurants = get_restaurant_points(businesses).join(
        model.businesses.selectExpr("business_id", "features AS vector"), "business_id"
    )
    top_k = find_top_k_in_radius(circles, restaurants, k)
    return top_k.select(
        "request_id", "rank", "user_id", "business_id", "score", "distance_km"
    )


@tidy
def cold_start_near_request(
    spark: SparkSession,
    data: InputSource,
    *,
    k: int = 5,
    default_radius_km: float = LOCAL_AREA.radius_km,
) -> DataFrame:
    """Return the ``k`` most reviewed restaurants within each request's radius, for users not in the saved model."""
    requests, businesses, reviews, user_keys, user_factors = read_tables(
        spark,
        data,
        "rec_requests",
        "businesses",
        "reviews",
        "saved_user_keys",
        "saved_user_factors",
    )
    known_users = user_keys.join(user_factors, "user_idx", "left_semi")
    cold_start_requests = skew_join(
        _request_circles(requests, default_radius_km),
        known_users,
        "user_id",
        "left_anti",
    ).drop("user_id")
    restaurants = (
        get_restaurant_points(businesses)
        .join(count_reviews_per_business(reviews), "business_id", "left")
        .fillna(0, "n_reviews")
    )
    top_k = find_top_k_in_radius(
        cold_start_requests.withColumn("vector", F.array(F.lit(1))),
        restaurants.withColumn("vector", F.array("n_reviews")),
        k,
    )
    return top_k.select("request_id", "rank", "business_id", "n_reviews", "distance_km")


def _request_circles(requests: DataFrame, default_radius_km: float) -> DataFrame:
    radius = F.coalesce("radius_km", F.lit(default_radius_km)).alias("radius_km")
    return requests.select(
        "request_id", "user_id", "latitude", "longitude", radius
    ).distinct()
