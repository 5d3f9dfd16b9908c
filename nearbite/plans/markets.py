"""Process all markets in one run. Markets are circles that may overlap; a business belongs to each one containing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.operators.joins import skew_join
from nearbite.operators.ranking import top_k_per_group
from nearbite.operators.ratings import (
    HAS_VALID_STARS,
    filter_complete_ratings,
    deduplicate_reviews,
    has_category,
    join_businesses_to_markets,
    join_reviews_to_markets,
)
from nearbite.sources.outputs import Folder, OutputWriter
from nearbite.sources.tables import InputSource, read_tables
from nearbite.workspace import tidy

MARKET_INPUTS = ("reviews", "businesses", "markets")

# A sketch of 2 ** 14 registers has a standard error of 0.8%.
_SKETCH_LG_K = 14
# Approximate quantiles have a relative rank error of 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


@tidy
def market_local_ratings(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    market_ids: tuple[int, ...] = (),
) -> DataFrame:
    """Extract the restaurant reviews of all markets, or the given ones, with their distance from the market centre.

    Writes ``ratings.parquet`` partitioned by market. A run overwrites only the partitions of the selected markets.
    """
    writer = OutputWriter(spark, output)
    reviews, businesses, markets = read_tables(spark, data, *MARKET_INPUTS)
    market_filter = F.col("market_id").isin(*market_ids) if market_ids else F.lit(True)
    ratings = join_reviews_to_markets(reviews, businesses, markets.where(market_filter))
    ratings = ratings.select(
        "market_id", "review_id", "business_id", "user_id", "stars", "distance_km"
    )
    saved_ratings = writer.partitions("ratings", ratings, "market_id", market_ids)
    writer.report(market_ids=market_ids or "all")
    return saved_ratings


@tidy
def market_top_restaurants(
    spark: SparkSession, data: InputSource, *, k: int = 10, min_ratings: int = 5
) -> DataFrame:
    """Rank each market's ``k`` top-rated restaurants, as a fallback for cold-start users."""
    reviews, businesses, markets = read_tables(spark, data, *MARKET_INPUTS)
    rating_stats = (
        deduplicate_reviews(reviews.where(HAS_VALID_STARS), "business_id", "stars")
        .groupBy("business_id")
        .agg(F.count("*").alias("n_ratings"), F.avg("stars").alias("mean_stars"))
        .where(F.col("n_ratings") >= min_ratings)
    )
    candidates = join_businesses_to_markets(
        businesses.where(has_category()), markets, "name"
    ).join(rating_stats, "business_id")
    top_rated = top_k_per_group(
        candidates,
        ["market_id"],
        [F.desc("mean_stars"), F.desc("n_ratings"), "business_id"],
        k,
    )
    return top_rated.select(
        "market_id", "rank", "business_id", "name", "n_ratings", "mean_stars"
    )


@tidy
def user_home_market(spark: SparkSession, data: InputSource) -> DataFrame:
    """Assign each user the market where they review most, so that they can be served without giving a location."""
    reviews, businesses, markets = read_tables(spark, data, *MARKET_INPUTS)
    # Each collected list is bounded by the number of markets, which does not grow with the data.
    memberships = join_businesses_to_markets(businesses, markets).groupBy("business_id")
    memberships = memberships.agg(F.collect_list("market_id").alias("market_ids"))
    user_reviews = deduplicate_reviews(
        reviews.where("user_id IS NOT NULL"), "user_id", "business_id"
    )
    # Every review also counts under a null market, which gives each user's total in the same aggregation.
    counts = (
        skew_join(user_reviews, memberships, "business_id", "left")
        .selectExpr(
            "user_id",
            "explode(array_append(coalesce(market_ids, array()), bigint(NULL))) AS market_id",
        )
        .groupBy("user_id", "market_id")
        .count()
    )
    return counts.groupBy("user_id").agg(
        F.expr("min_by(market_id, struct(market_id IS NULL, -count, market_id))").alias(
            "market_id"
        ),
        F.expr("max(if(market_id IS NULL, 0, count))").alias("n_in_market"),
        F.max("count").alias("n_reviews"),
    )


@tidy
def approx_distinct_raters(spark: SparkSession, data: InputSource) -> DataFrame:
    """Estimate each market's distinct restaurant raters, by year and over ``all`` time, to size its model.

    Builds a HyperLogLog sketch per year, partially aggregated in each task, and unions them for the overall estimate.
    """
    reviews = join_reviews_to_markets(*read_tables(spark, data, *MARKET_INPUTS)).where(
        "user_id IS NOT NULL"
    )
    yearly_sketches = reviews.groupBy("market_id", F.year("date").alias("year")).agg(
        F.count("*").alias("n_reviews"),
        F.hll_sketch_agg(F.xxhash64("user_id"), _SKETCH_LG_K).alias("users"),
    )
    return (
        yearly_sketches.withColumn(
            "period",
            F.expr("explode(array_compact(array(lpad(string(year), 4, '0'), 'all')))"),
        )
        .groupBy("market_id", "period")
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


@tidy
def approx_radius_quantiles(
    spark: SparkSession,
    data: InputSource,
    *,
    percents: tuple[int, ...] = (25, 50, 90, 99),
) -> DataFrame:
    """Estimate quantiles of the ratings' distance from each market's centre, to choose a radius with enough coverage."""
    ratings = filter_complete_ratings(
        join_reviews_to_markets(*read_tables(spark, data, *MARKET_INPUTS))
    )
    quantiles = F.percentile_approx(
        "distance_km", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        ratings.groupBy("market_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.map_from_arrays(F.lit(list(percents)), quantiles).alias("quantiles"),
        )
        .select(
            "market_id", "n_ratings", F.explode("quantiles").alias("pct", "distance_km")
        )
        .select("market_id", "pct", "n_ratings", "distance_km")
    )
