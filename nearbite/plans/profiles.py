"""Jobs that profile the input tables and measure how much data each filter retains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.operators.joins import skew_join, union_by_name
from nearbite.operators.profiling import count_non_nulls, profile_table
from nearbite.operators.ratings import (
    LOCAL_AREA,
    NEARBY_AREA,
    HAS_VALID_STARS,
    deduplicate_reviews,
    has_category,
    get_restaurant_reviews,
)
from nearbite.operators.spatial import with_distance
from nearbite.sources.tables import InputSource, read_tables
from nearbite.workspace import tidy

_FUNNEL_STAGES = (
    "all",
    "restaurants",
    f"within_{LOCAL_AREA.radius_km:g}_km",
    f"within_{NEARBY_AREA.radius_km:g}_km",
)


@tidy
def table_profile(
    spark: SparkSession,
    data: InputSource,
    *,
    tables: tuple[str, ...] = ("businesses", "reviews"),
) -> DataFrame:
    """Report each column's data type and its exact row, non-null and distinct counts."""
    profiles = (profile_table(table) for table in read_tables(spark, data, *tables))
    return union_by_name(
        profile.select(F.lit(name).alias("table_name"), "*")
        for name, profile in zip(tables, profiles)
    )


@tidy
def filled_review_counts(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count the non-null values in each review column, before and after the restaurant filter."""
    reviews, businesses = read_tables(spark, data, "reviews", "businesses")
    stages = {
        "all": reviews,
        "restaurants": get_restaurant_reviews(reviews, businesses),
    }
    return union_by_name(
        count_non_nulls(df).select(F.lit(stage).alias("stage"), "*")
        for stage, df in stages.items()
    )


@tidy
def rater_count(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return exact counts of restaurant reviews with a non-null user and of the distinct users who wrote them."""
    reviews = get_restaurant_reviews(*read_tables(spark, data, "reviews", "businesses"))
    return reviews.agg(
        F.count("user_id").alias("n_reviews"),
        F.count_distinct("user_id").alias("n_users"),
    )


@tidy
def filter_funnel(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report business, review and user counts and the rating matrix density after each filter stage.

    The stages are nested, so each business gets a ``depth``, the index of the last stage it passes. This allows all
    stages to be aggregated in a single pass over the reviews.
    """
    reviews, businesses = read_tables(spark, data, "reviews", "businesses")
    n_enclosing_areas = F.expr(
        f"zeroifnull(int(distance_km < {LOCAL_AREA.radius_km}D) + int(distance_km < {NEARBY_AREA.radius_km}D))"
    )
    business_depths = (
        with_distance(businesses, LOCAL_AREA, exact_up_to_km=LOCAL_AREA.radius_km)
        .select(
            "business_id",
            F.when(has_category(), 1 + n_enclosing_areas).otherwise(0).alias("depth"),
        )
        .distinct()
    )
    stage_indices = range(len(_FUNNEL_STAGES))
    user_counts = (
        skew_join(reviews, business_depths, "business_id")
        .groupBy("user_id", "business_id", "depth")
        .count()
        .groupBy("user_id")
        .agg(
            *(
                F.expr(f"sum(count) FILTER (WHERE depth >= {i}) AS reviews_{i}")
                for i in stage_indices
            ),
            *(
                F.expr(f"count(user_id) FILTER (WHERE depth >= {i}) AS pairs_{i}")
                for i in stage_indices
            ),
        )
    )
    stage_exprs = (
        f"""struct(
            '{stage}' AS stage, count_if(depth >= {i}) AS n_businesses,
            zeroifnull(sum(reviews_{i})) AS n_reviews, count_if(pairs_{i} > 0) AS n_users,
            zeroifnull(sum(pairs_{i})) AS n_pairs)"""
        for i, stage in enumerate(_FUNNEL_STAGES)
    )
    stage_counts = user_counts.unionByName(
        business_depths, allowMissingColumns=True
    ).agg(F.expr(f"array({', '.join(stage_exprs)}) AS rows"))
    stage_counts = stage_counts.select(F.inline("rows"))
    return stage_counts.withColumn(
        "density", F.expr("try_divide(n_pairs, double(n_users) * n_businesses)")
    )


@tidy
def category_ratings(spark: SparkSession, data: InputSource) -> DataFrame:
    """Summarise businesses and ratings per category tag, to show which categories have enough data for a recommender."""
    reviews, businesses = read_tables(spark, data, "reviews", "businesses")
    tags = F.expr(
        "array_remove(array_distinct(transform(split(categories, ';'), tag -> trim(tag))), '')"
    )
    tagged_businesses = (
        businesses.select("business_id", "categories")
        .distinct()
        .withColumn("tags", tags)
    )
    business_counts = (
        tagged_businesses.withColumn("category", F.explode("tags"))
        .groupBy("category")
        .agg(
            F.count("*").alias("n_businesses"),
            F.count_if(has_category()).alias("n_restaurants"),
        )
    )
    ratings = deduplicate_reviews(
        reviews.where(HAS_VALID_STARS), "user_id", "business_id", "stars"
    )
    rating_stats = (
        skew_join(ratings, tagged_businesses, "business_id")
        .withColumn("category", F.explode("tags"))
        .groupBy("category")
        .agg(
            F.count("*").alias("n_ratings"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("stars").alias("mean_stars"),
        )
    )
    return business_counts.join(rating_stats, "category", "left").fillna(
        0, ["n_ratings", "n_users"]
    )
