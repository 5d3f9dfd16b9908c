"""DuckDB SQL equivalents of the exact (non-approximate) jobs in :mod:`.markets`."""

from nearbite.plans.shared_sql import (
    DISTINCT_REVIEWS,
    MARKET_BUSINESSES,
    top_k_per_group_sql,
)

MARKET_LOCAL_RATINGS = f"""
    SELECT market_id, review_id, business_id, user_id, stars, distance_km
    FROM reviews JOIN {MARKET_BUSINESSES} USING (business_id) WHERE is_restaurant"""

MARKET_TOP_RESTAURANTS = f"""
    WITH rated AS (
        SELECT market_id, business_id, name, count(*) AS n_ratings, avg(stars) AS mean_stars
        FROM {DISTINCT_REVIEWS} JOIN {MARKET_BUSINESSES} USING (business_id)
        WHERE is_restaurant AND stars BETWEEN 1 AND 5
        GROUP BY ALL HAVING n_ratings >= 5)
    SELECT market_id, rank, business_id, name, n_ratings, mean_stars
    FROM {top_k_per_group_sql("rated", "market_id", "mean_stars DESC, n_ratings DESC, business_id", 10)}"""

USER_HOME_MARKET = f"""
    WITH counts AS (
        SELECT user_id, market_id, count(*) AS n
        FROM {DISTINCT_REVIEWS} JOIN {MARKET_BUSINESSES} USING (business_id) GROUP BY ALL)
    SELECT user_id, market_id, coalesce(n, 0) AS n_in_market, n_reviews
    FROM (SELECT user_id, count(*) AS n_reviews FROM {DISTINCT_REVIEWS} WHERE user_id IS NOT NULL GROUP BY ALL)
    LEFT JOIN {top_k_per_group_sql("counts", "user_id", "n DESC, market_id", 1)} USING (user_id)"""
