"""DuckDB reference queries for :mod:`.around`."""

from nearbite.plans.shared_sql import (
    BUSINESS_FACTORS,
    USER_FACTORS,
    RESTAURANT_POINTS,
    IS_VALID_POINT,
    top_k_per_group_sql,
    haversine,
    with_geodesic,
)


def _within_radius(default_radius_km: int) -> str:
    # The latitude prefilter is safe because a degree of latitude is always longer than 110 km.
    pairs = f"""(
        FROM (
            SELECT DISTINCT request_id, user_id, latitude AS from_latitude, longitude AS from_longitude,
                coalesce(radius_km, {default_radius_km}) AS radius
            FROM rec_requests WHERE {IS_VALID_POINT})
        JOIN {RESTAURANT_POINTS} ON NOT isnan(radius) AND abs(latitude - from_latitude) * 110 < radius)"""
    return f"(FROM {with_geodesic(pairs, 'from_latitude', 'from_longitude')} WHERE distance_km < radius)"


REQUEST_NEARBY_RESTAURANTS = f"""
    SELECT request_id, business_id, distance_km
    FROM {top_k_per_group_sql(_within_radius(5), "request_id", "distance_km, business_id", 10)}"""

NEAREST_OTHER_RESTAURANTS = f"""
    WITH pairs AS (
        SELECT origin AS business_id, b.business_id AS neighbour_id,
            {haversine("from_latitude", "from_longitude")} AS distance_km
        FROM {RESTAURANT_POINTS} a (origin, from_latitude, from_longitude), {RESTAURANT_POINTS} b
        WHERE origin != b.business_id)
    SELECT business_id, rank, neighbour_id, distance_km
    FROM {top_k_per_group_sql("pairs", "business_id", "round(distance_km, 9), neighbour_id", 5)}"""

RECOMMEND_NEAR_REQUEST = f"""
    WITH candidates AS (
        SELECT request_id, user_id, business_id, list_dot_product(taste, traits) AS score, distance_km
        FROM {_within_radius(20)} JOIN {USER_FACTORS} USING (user_id) JOIN {BUSINESS_FACTORS} USING (business_id))
    SELECT request_id, rank, user_id, business_id, score, distance_km
    FROM {top_k_per_group_sql("candidates", "request_id", "score DESC, business_id", 5)}"""

COLD_START_NEAR_REQUEST = f"""
    WITH candidates AS (
        SELECT request_id, business_id, coalesce(n_written, 0) AS n_reviews, distance_km
        FROM {_within_radius(20)}
        ANTI JOIN {USER_FACTORS} USING (user_id)
        LEFT JOIN (SELECT business_id, count(DISTINCT review_id) AS n_written FROM reviews GROUP BY ALL)
            USING (business_id))
    SELECT request_id, rank, business_id, n_reviews, distance_km
    FROM {top_k_per_group_sql("candidates", "request_id", "n_reviews DESC, business_id", 5)}"""
