"""DuckDB reference queries for :mod:`.profiles`."""

from nearbite.plans.shared_sql import (
    DISTINCT_REVIEWS,
    IS_RESTAURANT,
    LOCAL_RESTAURANTS,
    RESTAURANT_REVIEWS,
    RESTAURANTS,
)
from nearbite.sources.schemas import REVIEW_SCHEMA, SCHEMAS

_FUNNEL_STAGES = {
    "all": "businesses",
    "restaurants": RESTAURANTS,
    "within_20_km": LOCAL_RESTAURANTS,
    "within_5_km": f"{LOCAL_RESTAURANTS} WHERE distance_km < 5",
}

TABLE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type,
        count(*) AS n_rows, count({column}) AS n_non_null, count(DISTINCT {column}) AS n_distinct
    FROM {table}"""
    for table in ("businesses", "reviews")
    for column, data_type in SCHEMAS[table].items()
)

FILLED_REVIEW_COUNTS = " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, '{column}' AS column_name, count(*) AS n_rows, count({column}) AS n_non_null FROM {relation}"
    for stage, relation in (("all", "reviews"), ("restaurants", RESTAURANT_REVIEWS))
    for column in REVIEW_SCHEMA
)

RATER_COUNT = f"SELECT count(user_id) AS n_reviews, count(DISTINCT user_id) AS n_users FROM {RESTAURANT_REVIEWS}"

FILTER_FUNNEL = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, count(DISTINCT business_id) AS n_businesses, count(review_id) AS n_reviews,
        count(DISTINCT user_id) AS n_users,
        count(DISTINCT (user_id, business_id)) FILTER (user_id IS NOT NULL) AS n_pairs,
        n_pairs / nullif(n_users * n_businesses, 0) AS density
    FROM (SELECT DISTINCT business_id FROM {relation}) LEFT JOIN reviews USING (business_id)"""
    for stage, relation in _FUNNEL_STAGES.items()
)

CATEGORY_RATINGS = f"""
    SELECT category, count(DISTINCT business_id) AS n_businesses,
        count(DISTINCT business_id) FILTER ({IS_RESTAURANT}) AS n_restaurants,
        count(stars) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(stars) AS mean_stars
    FROM (
        SELECT DISTINCT business_id, categories, trim(unnest(string_split(categories, ';')), ' ') AS category
        FROM businesses)
    LEFT JOIN (FROM {DISTINCT_REVIEWS} WHERE stars BETWEEN 1 AND 5) USING (business_id)
    WHERE category != ''
    GROUP BY category"""
