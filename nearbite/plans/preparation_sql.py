"""DuckDB reference queries for :mod:`.preparation`."""

from nearbite.plans.catalog_sql import NEARBY_RESTAURANTS
from nearbite.plans.shared_sql import (
    IS_RESTAURANT,
    IS_TRAIN,
    LOCAL_RESTAURANTS,
    RESTAURANT_REVIEWS,
    id_dictionary_sql,
)

LOCAL_RATINGS = f"SELECT business_id, user_id, stars FROM reviews JOIN {LOCAL_RESTAURANTS} USING (business_id)"

INDEXED_LOCAL_RATINGS = f"""
    SELECT business_idx, name, user_idx, stars
    FROM reviews
    JOIN ({NEARBY_RESTAURANTS}) USING (business_id)
    JOIN {id_dictionary_sql("reviews", "user", by_frequency=True)} USING (user_id)"""

RESTAURANT_RATINGS_PREP = f"""
    SELECT user_id, business_id, stars, business_idx, user_idx
    FROM {RESTAURANT_REVIEWS}
    JOIN {id_dictionary_sql(RESTAURANT_REVIEWS, "business")} USING (business_id)
    LEFT JOIN {id_dictionary_sql(RESTAURANT_REVIEWS, "user")} USING (user_id)"""

RESTAURANT_REVIEW_STARS = (
    f"SELECT review_id, user_id, business_id, stars FROM {RESTAURANT_REVIEWS}"
)

RATINGS_SMALL_SAMPLE = f"{RESTAURANT_REVIEW_STARS} ORDER BY review_id LIMIT 10000"

TRAIN_TEST_SPLIT = f"""
    WITH trained AS (
        FROM reviews WHERE {IS_TRAIN} AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL)
    SELECT review_id, user_id, business_id, stars, if({IS_TRAIN}, 'train', 'test') AS split,
        if(split = 'train', NULL,
            (user_id IN (SELECT user_id FROM trained) AND business_id IN (SELECT business_id FROM trained)) IS NOT TRUE
        ) AS is_cold
    FROM reviews"""

REVIEW_VALIDATION = """
    SELECT review_id, user_id, business_id, stars, CASE
        WHEN user_id IS NULL THEN 'missing_user'
        WHEN business_id IS NULL THEN 'missing_business'
        WHEN business_id NOT IN (SELECT business_id FROM businesses) THEN 'unknown_business'
        WHEN stars IS NULL OR stars < 1 OR stars > 5 THEN 'bad_stars'
        ELSE 'ok' END AS status,
        n_copies
    FROM (SELECT review_id, user_id, business_id, stars, count(*) AS n_copies FROM reviews GROUP BY ALL)"""

FIRST_REVIEWS = "SELECT review_id, user_id, business_id, stars FROM reviews ORDER BY review_id LIMIT 10000"

RATING_TRIPLES = "SELECT user_id, business_id, stars FROM reviews"

REVIEWS_WITH_RESTAURANTS = f"""
    SELECT review_id, user_id, business_id, stars, name, latitude, longitude
    FROM reviews JOIN businesses USING (business_id) WHERE {IS_RESTAURANT}"""
