"""Restaurant catalogue jobs: filter businesses by category and compute their distance from a point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.operators.encoding import build_dictionaries
from nearbite.operators.ratings import (
    DEFAULT_CENTRE,
    LOCAL_AREA,
    NEARBY_AREA,
    RESTAURANTS,
    has_category,
    local_restaurants,
)
from nearbite.operators.spatial import (
    Circle,
    Point,
    with_distance,
    filter_within_circle,
)
from nearbite.plans.inputs import read_encoded_restaurants, read_restaurants
from nearbite.sources.outputs import Folder, OutputWriter
from nearbite.sources.schemas import CATALOG_ENTRY_SCHEMA
from nearbite.sources.tables import InputSource, read_table
from nearbite.workspace import materialize, run_concurrently, tidy

PLACE_COLUMNS = ("business_id", "name", "latitude", "longitude")
DISTANCE_SORT_KEYS = ("distance_km", "business_id")


@tidy
def restaurant_catalog(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    category: str = RESTAURANTS,
) -> DataFrame:
    """Assign every business an integer index in id order, and publish those in ``category``.

    Encoding runs before the filter, so indices have gaps but stay stable when a business changes its categories.
    Writes ``coded_businesses.csv`` and ``restaurants.csv``.
    """
    writer = OutputWriter(spark, output)
    businesses = read_table(spark, data, "businesses")
    encoded = materialize(
        build_dictionaries(businesses, ["business"]).encode(businesses)
    )
    restaurants = encoded.where(has_category(category)).select(*CATALOG_ENTRY_SCHEMA)
    writer.csv(coded_businesses=encoded, restaurants=restaurants)
    writer.report(column_types=dict(restaurants.dtypes))
    return restaurants


@tidy
def nearby_restaurants(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    restaurants: str | None = None,
    area: Circle = NEARBY_AREA,
) -> DataFrame:
    """Return the restaurants in ``area`` with their catalogue indices and distances.

    ``restaurants`` names a table published by the catalogue job, to read instead of the businesses table.
    Writes ``nearby_restaurants.csv``, nearest first.
    """
    writer = OutputWriter(spark, output)
    encoded, n_restaurants = run_concurrently(
        spark,
        lambda: read_encoded_restaurants(spark, data, restaurants),
        lambda: read_restaurants(spark, data, restaurants).count(),
    )
    nearby = materialize(
        filter_within_circle(encoded, area).select(*CATALOG_ENTRY_SCHEMA, "distance_km")
    )
    writer.csv(nearby_restaurants=nearby.orderBy(*DISTANCE_SORT_KEYS))
    writer.report(
        n_before_radius=n_restaurants,
        n_after_radius=writer.row_counts["nearby_restaurants"],
    )
    return nearby


@tidy
def geodesic_distance(
    spark: SparkSession, data: InputSource, *, origin: Point = DEFAULT_CENTRE
) -> DataFrame:
    """Compute each business's WGS-84 geodesic distance from ``origin``, or null for invalid coordinates."""
    return with_distance(read_table(spark, data, "businesses"), origin).select(
        "business_id", "distance_km"
    )


@tidy
def haversine_distance(
    spark: SparkSession, data: InputSource, *, origin: Point = DEFAULT_CENTRE
) -> DataFrame:
    """Compute each business's great-circle distance from ``origin``: cheaper than geodesic, with up to 0.6% error."""
    businesses = read_table(spark, data, "businesses")
    return with_distance(businesses, origin, spherical=True).select(
        "business_id", "distance_km"
    )


@tidy
def businesses_in_category(
    spark: SparkSession, data: InputSource, *, category: str = RESTAURANTS
) -> DataFrame:
    """Return the businesses whose categories contain the substring ``category`` (case-sensitive)."""
    return read_table(spark, data, "businesses").where(has_category(category))


@tidy
def businesses_in_area(
    spark: SparkSession, data: InputSource, *, area: Circle = LOCAL_AREA
) -> DataFrame:
    """Return the businesses of any category located strictly within ``area``."""
    return filter_within_circle(read_table(spark, data, "businesses"), area).select(
        *PLACE_COLUMNS, "distance_km"
    )


@tidy
def restaurant_places(
    spark: SparkSession, data: InputSource, *, category: str = RESTAURANTS
) -> DataFrame:
    """Select each restaurant's id, name and coordinates for display on a map."""
    return businesses_in_category(spark, data, category=category).select(*PLACE_COLUMNS)


@tidy
def unmeasured_restaurants(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return restaurants with a null ``distance_km``, to match the schema of nearby results when no origin is known."""
    return restaurant_places(spark, data).withColumn(
        "distance_km", F.lit(None).cast("double")
    )


@tidy
def restaurants_by_distance(
    spark: SparkSession, data: InputSource, *, area: Circle = LOCAL_AREA
) -> DataFrame:
    """Return the restaurants in ``area``, sorted by ascending distance."""
    restaurants = local_restaurants(read_table(spark, data, "businesses"), area)
    return restaurants.select(*PLACE_COLUMNS, "distance_km").orderBy(
        *DISTANCE_SORT_KEYS
    )
