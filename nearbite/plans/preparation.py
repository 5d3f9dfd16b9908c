"""Jobs that prepare raw reviews as training ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.operators.encoding import SIDES, build_dictionaries
from nearbite.operators.joins import skew_join
from nearbite.operators.ratings import (
    LOCAL_AREA,
    NEARBY_AREA,
    HAS_VALID_STARS,
    RESTAURANTS,
    TrainTestSplit,
    filter_complete_ratings,
    has_category,
    get_restaurant_reviews,
    join_reviews_to_listings,
)
from nearbite.operators.spatial import Circle, filter_within_circle
from nearbite.plans.catalog import DISTANCE_SORT_KEYS, PLACE_COLUMNS
from nearbite.plans.inputs import (
    REVIEW_KEYS,
    read_encoded_restaurants,
    read_restaurants,
)
from nearbite.sources.outputs import Folder, OutputWriter, counts_by
from nearbite.sources.schemas import RATING_SCHEMA
from nearbite.sources.tables import InputSource, read_table, read_tables
from nearbite.workspace import materialize, run_concurrently, tidy

SAMPLE_SIZE = 10_000

_VALIDATION_STATUSES = (
    "ok",
    "missing_user",
    "missing_business",
    "unknown_business",
    "bad_stars",
)


@tidy
def local_ratings(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    restaurants: str | None = None,
    area: Circle = LOCAL_AREA,
) -> DataFrame:
    """Extract ratings for the restaurants in an area as input for a local model.

    No cleaning is applied: a review appears once per listing of its restaurant, even with an invalid user or stars.
    ``restaurants`` names a table published by the catalogue job to read instead of the raw listings.
    Writes ``local_restaurants.csv``, sorted by ascending distance, and ``ratings.csv``.
    """
    writer = OutputWriter(spark, output)
    reviews, listings = run_concurrently(
        spark,
        lambda: read_table(spark, data, "reviews"),
        lambda: read_restaurants(spark, data, restaurants),
    )
    local_restaurants = materialize(
        filter_within_circle(listings, area).select(*PLACE_COLUMNS, "distance_km")
    )
    ratings = materialize(
        join_reviews_to_listings(reviews, local_restaurants).select(*RATING_SCHEMA)
    )
    writer.csv(
        local_restaurants=local_restaurants.orderBy(*DISTANCE_SORT_KEYS),
        ratings=ratings,
    )
    writer.report()
    return ratings


@tidy
def indexed_local_ratings(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    restaurants: str | None = None,
    area: Circle = NEARBY_AREA,
    review_limit: int | None = None,
) -> DataFrame:
    """Extract ratings for the restaurants in an area, with ids encoded as integer indices.

    Users are indexed by descending frequency over all reviews and businesses use the catalogue's indices, so indices
    are consistent across areas. ``restaurants`` names a published catalogue to read the business indices from. For a
    trial run, ``review_limit`` keeps only the first reviews by id. Writes ``ratings.csv``.
    """
    writer = OutputWriter(spark, output)
    reviews = read_table(spark, data, "reviews")
    if review_limit is not None:
        reviews = materialize(first_reviews(spark, data, sample_size=review_limit))
    reviews = reviews.where("user_id IS NOT NULL")
    user_dictionary, encoded_restaurants = run_concurrently(
        spark,
        lambda: build_dictionaries(reviews, ["user"], by_frequency=True),
        lambda: read_encoded_restaurants(spark, data, restaurants),
    )
    ratings = user_dictionary.encode(
        join_reviews_to_listings(
            reviews,
            filter_within_circle(encoded_restaurants, area),
            "business_idx",
            "name",
        )
    )
    ratings = materialize(ratings.select("business_idx", "name", "user_idx", "stars"))
    writer.csv(ratings=ratings)
    writer.report()
    return ratings


@tidy
def restaurant_ratings_prep(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    category: str = RESTAURANTS,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Convert all restaurant reviews to rating triples with contiguous user and business indices.

    Writes ``restaurants.csv``, ``ratings.csv`` and ``ratings_small.csv`` (the first rows by review id, for experiments).
    """
    writer = OutputWriter(spark, output)
    reviews, businesses = read_tables(spark, data, "reviews", "businesses")
    ratings = get_restaurant_reviews(reviews, businesses, category).select(
        *REVIEW_KEYS, "stars"
    )
    encoded_ratings, n_reviews = run_concurrently(
        spark,
        lambda: materialize(build_dictionaries(ratings).encode(ratings)),
        reviews.count,
    )
    columns = ("user_id", "business_id", "stars", "business_idx", "user_idx")
    writer.csv(
        restaurants=businesses.where(has_category(category)).select(*PLACE_COLUMNS),
        ratings=encoded_ratings.select(*columns),
        ratings_small=encoded_ratings.orderBy("review_id")
        .limit(sample_size)
        .select(*columns),
    )
    writer.report(
        n_before_filter=n_reviews, n_after_filter=writer.row_counts["ratings"]
    )
    return encoded_ratings.select(*columns)


@tidy
def ratings_small_sample(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Cut a repeatable working set: the first restaurant reviews by id. Writes ``ratings_small.csv``."""
    writer = OutputWriter(spark, output)
    ratings = restaurant_review_stars(spark, data)
    sample = materialize(ratings.orderBy("review_id").limit(sample_size))
    writer.csv(ratings_small=sample)
    writer.report()
    return sample


@tidy
def train_test_split(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    split: TrainTestSplit = TrainTestSplit(),
) -> DataFrame:
    """Split all reviews deterministically into train and test sets, and flag cold-start test rows.

    A test row ``is_cold`` unless both its user and its business have a complete rating in the training set.
    Writes ``train.parquet`` and ``test.parquet``.
    """
    writer = OutputWriter(spark, output)
    reviews = read_table(spark, data, "reviews").select(*REVIEW_KEYS, "stars")
    train = writer.table("train", reviews.where(split.is_train()))
    test = reviews.where(~split.is_train())
    for side in SIDES:
        train_ids = (
            filter_complete_ratings(train)
            .selectExpr(f"{side}_id", f"true AS {side}_trained")
            .distinct()
        )
        test = skew_join(test, train_ids, f"{side}_id", "left")
    is_cold = "user_trained IS NULL OR business_trained IS NULL AS is_cold"
    test = writer.table("test", test.selectExpr(*reviews.columns, is_cold))
    writer.report()
    return train.selectExpr(
        "*", "'train' AS split", "boolean(NULL) AS is_cold"
    ).unionByName(test.withColumn("split", F.lit("test")))


@tidy
def review_validation(
    spark: SparkSession, data: InputSource, *, output: Folder = None
) -> DataFrame:
    """Deduplicate reviews and validate them for training, setting ``status`` to the first failed check or ``ok``.

    Writes ``clean_reviews.parquet`` and ``quarantine.parquet``, and reports the counts by status.
    """
    writer = OutputWriter(spark, output)
    reviews, businesses = read_tables(spark, data, "reviews", "businesses")
    distinct_reviews = reviews.groupBy(*REVIEW_KEYS, "stars").agg(
        F.count("*").alias("n_copies")
    )
    known_businesses = businesses.selectExpr(
        "business_id", "true AS is_listed"
    ).distinct()
    status_expr = f"""CASE
        WHEN user_id IS NULL THEN 'missing_user'
        WHEN business_id IS NULL THEN 'missing_business'
        WHEN is_listed IS NULL THEN 'unknown_business'
        WHEN {HAS_VALID_STARS} THEN 'ok'
        ELSE 'bad_stars' END AS status"""
    validated = skew_join(
        distinct_reviews, known_businesses, "business_id", "left"
    ).selectExpr(*REVIEW_KEYS, "stars", status_expr, "n_copies")
    status_counts = counts_by("status", _VALIDATION_STATUSES)
    validated = writer.sift(
        validated, {"clean_reviews": "status = 'ok'"}, **status_counts
    )
    writer.report()
    return validated


@tidy
def first_reviews(
    spark: SparkSession, data: InputSource, *, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the ids and stars of the first reviews by id, across all businesses, as input for a trial run."""
    return (
        read_table(spark, data, "reviews")
        .select(*REVIEW_KEYS, "stars")
        .orderBy("review_id")
        .limit(sample_size)
    )


@tidy
def rating_triples(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return all reviews as (user, business, stars) triples by dropping the review id, date, text and vote columns."""
    return read_table(spark, data, "reviews").drop(
        "review_id", "date", "text", "useful", "funny", "cool"
    )


@tidy
def restaurant_review_stars(
    spark: SparkSession, data: InputSource, *, category: str = RESTAURANTS
) -> DataFrame:
    """Return the ids and stars of restaurant reviews, preserving duplicates from the source."""
    reviews, businesses = read_tables(spark, data, "reviews", "businesses")
    return get_restaurant_reviews(reviews, businesses, category).select(
        *REVIEW_KEYS, "stars"
    )


@tidy
def reviews_with_restaurants(
    spark: SparkSession, data: InputSource, *, category: str = RESTAURANTS
) -> DataFrame:
    """Join reviews to restaurant names and coordinates, returning one row per review and matching listing."""
    reviews, businesses = read_tables(spark, data, "reviews", "businesses")
    listing_columns = ("name", "latitude", "longitude")
    joined = join_reviews_to_listings(
        reviews, businesses.where(has_category(category)), *listing_columns
    )
    return joined.select(*REVIEW_KEYS, "stars", *listing_columns)
