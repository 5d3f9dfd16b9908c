"""Business and review selection for jobs, and train/test splits of ratings for evaluation."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearbite.functions.geo import is_valid_point, site
from nearbite.operators.joins import skew_join
from nearbite.operators.spatial import Circle, Point, join_circles, filter_within_circle

# Product defaults: the category to recommend, the centre point and the two search areas around it.
RESTAURANTS = "Restaurants"
DEFAULT_CENTRE = Point(45.39322, -73.493)
NEARBY_AREA = Circle(DEFAULT_CENTRE.latitude, DEFAULT_CENTRE.longitude, radius_km=5.0)
LOCAL_AREA = Circle(DEFAULT_CENTRE.latitude, DEFAULT_CENTRE.longitude, radius_km=20.0)

# SQL predicates on a review's stars.
HAS_VALID_STARS = "stars BETWEEN 1 AND 5"
IS_LIKED = "stars >= 4"


@dataclass(frozen=True)
class TrainTestSplit:
    """A deterministic split on a hash of ``review_id``, so each row's assignment is independent of other rows."""

    train_percent: int = 80
    seed: int = field(default=42, metadata={"option": "split_seed"})

    def is_train(self) -> Column:
        digest = F.md5(F.concat(F.lit(f"{self.seed}:"), "review_id"))
        return (
            F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100
            < self.train_percent
        )


def has_category(category: str = RESTAURANTS) -> Column:
    """Match ``category`` as a case-sensitive substring of ``categories``, so "Pop-Up Restaurants" are restaurants."""
    return F.col("categories").contains(category)


def get_restaurant_ids(businesses: DataFrame, category: str = RESTAURANTS) -> DataFrame:
    """Return the distinct ``business_id`` values of businesses in ``category``."""
    return businesses.where(has_category(category)).select("business_id").distinct()


def get_restaurant_points(
    businesses: DataFrame, category: str = RESTAURANTS
) -> DataFrame:
    """Return the distinct ids and coordinates of businesses in ``category`` that have valid coordinates."""
    restaurants = businesses.where(has_category(category) & is_valid_point())
    return restaurants.select("business_id", "latitude", "longitude").distinct()


def get_restaurant_reviews(
    reviews: DataFrame, businesses: DataFrame, category: str = RESTAURANTS
) -> DataFrame:
    """Return the reviews of businesses in ``category``. Duplicate business rows do not duplicate reviews."""
    return skew_join(
        reviews, get_restaurant_ids(businesses, category), "business_id", "left_semi"
    )


def get_restaurant_ratings(
    reviews: DataFrame,
    businesses: DataFrame,
    category: str = RESTAURANTS,
    *,
    with_site: bool = False,
) -> DataFrame:
    """Return :func:`get_restaurant_reviews` rows with a user and stars. ``with_site`` adds the business's ``site``."""
    if not with_site:
        return filter_complete_ratings(
            get_restaurant_reviews(reviews, businesses, category)
        )
    sites = (
        businesses.where(has_category(category))
        .groupBy("business_id")
        .agg(F.min(site()).alias("site"))
    )
    return filter_complete_ratings(join_reviews_to_listings(reviews, sites, "site"))


def get_restaurant_interactions(
    reviews: DataFrame, businesses: DataFrame, category: str = RESTAURANTS
) -> DataFrame:
    """Return the distinct user-restaurant pairs that have a review, regardless of stars."""
    pairs = reviews.select("user_id", "business_id").dropna()
    return get_restaurant_reviews(pairs, businesses, category).distinct()


def local_restaurants(
    businesses: DataFrame, area: Circle, category: str = RESTAURANTS
) -> DataFrame:
    """Return the businesses in ``category`` that lie within ``area``, with their ``distance_km``."""
    return filter_within_circle(businesses.where(has_category(category)), area)


def join_reviews_to_listings(
    reviews: DataFrame, listings: DataFrame, *columns: str
) -> DataFrame:
    """Join reviews to ``listings`` on ``business_id``, returning one row per match with the listing's ``columns``."""
    return skew_join(reviews, listings.select("business_id", *columns), "business_id")


def join_businesses_to_markets(
    businesses: DataFrame, markets: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per business and containing market, with its ``columns``, ``market_id`` and ``distance_km``."""
    points = businesses.select(
        "business_id", "latitude", "longitude", *columns
    ).distinct()
    return join_circles(
        points, markets.select("market_id", "latitude", "longitude", "radius_km")
    )


def join_reviews_to_markets(
    reviews: DataFrame, businesses: DataFrame, markets: DataFrame, *columns: str
) -> DataFrame:
    """Join each restaurant review to every market containing the restaurant, adding the restaurant's ``columns``."""
    return skew_join(
        reviews,
        join_businesses_to_markets(businesses.where(has_category()), markets, *columns),
        "business_id",
    )


def filter_complete_ratings(reviews: DataFrame) -> DataFrame:
    """Drop rows with a null user, business or stars. Duplicates and out-of-range stars are kept."""
    return reviews.where(
        "user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL"
    )


def deduplicate_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """Select distinct ``review_id`` and ``columns``. Rows sharing a ``review_id`` are assumed to be identical."""
    return reviews.select("review_id", *columns).distinct()


def count_reviews_per_business(reviews: DataFrame) -> DataFrame:
    """Count the distinct reviews of each reviewed business as ``n_reviews``."""
    return (
        deduplicate_reviews(reviews, "business_id")
        .groupBy("business_id")
        .agg(F.count("*").alias("n_reviews"))
    )


def compute_date_cutoff(ratings: DataFrame, percent: int) -> date | None:
    """Return the earliest inclusive cutoff date covering ``percent`` of the dated ratings; ``None`` if none exist."""
    # Safe to collect: one row per calendar day, regardless of the number of ratings.
    daily_counts = sorted(
        ratings.where("date IS NOT NULL").groupBy("date").count().collect()
    )
    target = percent * sum(count for _, count in daily_counts)
    cumulative = 0
    for day, count in daily_counts:
        cumulative += 100 * count
        if cumulative >= target:
            return day
    return None
