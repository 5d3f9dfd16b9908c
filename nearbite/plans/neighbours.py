"""Item-item and user-user similarity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.functions.vectors import divide, norm
from nearbite.models.factor_model import load_vectors
from nearbite.operators.cooccurrence import recommend_also_liked, find_cosine_neighbours
from nearbite.operators.matrix import aggregate_rating_cells
from nearbite.operators.ratings import IS_LIKED, get_restaurant_reviews
from nearbite.operators.search import Cosine, top_matches
from nearbite.operators.set_similarity import find_similar_users
from nearbite.plans.inputs import read_restaurant_ratings, read_restaurant_interactions
from nearbite.sources.tables import InputSource, read_tables
from nearbite.workspace import tidy


@tidy
def similar_restaurants(
    spark: SparkSession, data: InputSource, *, k: int = 10
) -> DataFrame:
    """Find each business's ``k`` nearest neighbours by cosine similarity of the saved model's factor vectors."""
    (businesses,), rank = load_vectors(spark, data, ["business"])
    unit_vectors = (
        businesses.withColumn("length", norm("features", rank))
        .where("length > 0")
        .select("business_id", divide("features", "length", rank).alias("vector"))
    )
    neighbours = top_matches(
        unit_vectors,
        unit_vectors.toDF("neighbour_id", "vector"),
        Cosine(),
        k,
        exclude_self=True,
    )
    return neighbours.withColumnRenamed("score", "similarity")


@tidy
def co_rated_restaurants(
    spark: SparkSession, data: InputSource, *, k: int = 10, min_common: int = 2
) -> DataFrame:
    """Find each restaurant's ``k`` nearest neighbours by cosine similarity in the rating matrix, without a model."""
    cells = aggregate_rating_cells(
        read_restaurant_ratings(spark, data)
    ).withColumnRenamed("stars_sum", "value")
    return find_cosine_neighbours(cells, k, min_common)


@tidy
def also_liked_recommendations(
    spark: SparkSession, data: InputSource, *, k: int = 5, n_neighbours: int = 20
) -> DataFrame:
    """Recommend ``k`` unreviewed restaurants by co-occurrence ("people who liked this also liked"), without a model.

    A restaurant pair's weight is the number of users who like both. Candidates are the top ``n_neighbours`` neighbours
    by weight of each restaurant that a user likes, and a candidate's score is the sum of those weights.
    """
    reviews, businesses = read_tables(spark, data, "reviews", "businesses")
    pairs = get_restaurant_reviews(
        reviews.where("user_id IS NOT NULL"), businesses
    ).groupBy("user_id", "business_id")
    return recommend_also_liked(
        pairs.agg(F.expr(f"bool_or({IS_LIKED}) IS TRUE").alias("is_liked")),
        k,
        n_neighbours,
    )


@tidy
def approx_similar_users(
    spark: SparkSession, data: InputSource, *, threshold: float = 0.5, min_size: int = 5
) -> DataFrame:
    """Find user pairs whose reviewed restaurants have a high Jaccard similarity, without comparing all pairs."""
    return find_similar_users(
        read_restaurant_interactions(spark, data), threshold, min_size
    )
