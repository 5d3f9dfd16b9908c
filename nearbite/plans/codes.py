"""Id encoding jobs: map between string ids and the integer indices that models use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearbite.operators.encoding import (
    select_entities,
    build_dictionaries,
    decode,
    lookup_entries,
)
from nearbite.operators.joins import union_by_name
from nearbite.plans.inputs import REVIEW_KEYS, read_submissions
from nearbite.sources.outputs import Folder, OutputWriter
from nearbite.sources.schemas import RATING_SCHEMA, REVIEW_SCHEMA
from nearbite.sources.tables import InputSource, read_table, read_tables
from nearbite.workspace import materialize, run_concurrently, tidy

_INDEX_COLUMNS = ("user_idx", "business_idx")


@tidy
def encode_ids_sorted(
    spark: SparkSession, data: InputSource, *, output: Folder = None
) -> DataFrame:
    """Encode the user and business ids of all reviews as zero-based indices in id order. Null ids get a null index.

    Writes ``coded_reviews.csv``, ``user_keys.parquet`` and ``business_keys.parquet``.
    """
    writer = OutputWriter(spark, output)
    reviews = read_table(spark, data, "reviews")
    dictionaries = build_dictionaries(reviews)
    encoded = materialize(
        dictionaries.encode(reviews).select(*REVIEW_SCHEMA, *_INDEX_COLUMNS)
    )
    run_concurrently(
        spark,
        lambda: writer.csv(coded_reviews=encoded),
        lambda: writer.store(**dictionaries.tables()),
    )
    writer.report()
    return encoded.select(*REVIEW_KEYS, *_INDEX_COLUMNS)


@tidy
def encode_ids_frequency(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    fail_on_null_ids: bool = False,
) -> DataFrame:
    """Encode the user and business ids of all reviews and submitted ratings as zero-based indices, most frequent first.

    Rows with a null id are dropped, though a row with a null business id still counts towards its user's frequency.
    Writes ``coded_ratings.parquet``, ``user_keys.parquet`` and ``business_keys.parquet``.
    """
    writer = OutputWriter(spark, output)
    ratings = stacked_ratings(spark, data)
    if (
        fail_on_null_ids
        and not ratings.where("user_id IS NULL OR business_id IS NULL").isEmpty()
    ):
        raise ValueError("some ratings have a null user_id or business_id")
    ratings = ratings.where("user_id IS NOT NULL")
    dictionaries = build_dictionaries(ratings, by_frequency=True)
    encoded = dictionaries.encode(ratings.where("business_id IS NOT NULL")).select(
        *RATING_SCHEMA, *_INDEX_COLUMNS
    )
    encoded, *_ = writer.tables(coded_ratings=encoded, **dictionaries.tables())
    writer.report()
    return encoded


@tidy
def stacked_ratings(spark: SparkSession, data: InputSource) -> DataFrame:
    """Union the ratings submitted from the app with all review ratings, matching columns by name."""
    return union_by_name(
        [
            read_submissions(spark, data).ratings().select(*RATING_SCHEMA),
            read_table(spark, data, "reviews"),
        ]
    )


@tidy
def key_lookup(spark: SparkSession, data: InputSource) -> DataFrame:
    """Look up the saved indices of the users who made requests, and the ids of the businesses that have factors."""
    requests, user_keys, business_keys, factors = read_tables(
        spark,
        data,
        "rec_requests",
        "saved_user_keys",
        "saved_business_keys",
        "saved_business_factors",
    )
    users = lookup_entries(user_keys, requests.select("user_id"))
    businesses = decode(factors.select("business_idx"), business_keys, "business")
    return select_entities(users, "user", "user_idx AS idx").union(
        select_entities(businesses, "business", "business_idx")
    )
