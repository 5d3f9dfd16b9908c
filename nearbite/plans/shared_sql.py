"""Pieces of DuckDB SQL that the statements of several jobs share. Each is a parenthesised query or a condition.

The statements are brute force on purpose, and use other methods than the jobs wherever there is a choice.
"""

from __future__ import annotations

IS_VALID_POINT = "(abs(latitude) <= 90 AND isfinite(longitude))"
IS_RESTAURANT = "contains(categories, 'Restaurants')"
IS_TRAIN = "(('0x' || md5('42:' || review_id)[:8])::BIGINT % 100 < 80)"


def with_geodesic(
    rows: str, from_latitude: str = "45.39322", from_longitude: str = "-73.493"
) -> str:
    """``rows`` with the ``distance_km`` to their valid points, by Vincenty's iteration (1975)."""
    f = "(1 / 298.257223563e0)"
    ends = f"""SELECT *,
        atan((1 - {f}) * tan(radians({from_latitude}))) AS u1, atan((1 - {f}) * tan(radians(latitude))) AS u2,
        radians(longitude - ({from_longitude})) AS apart, apart AS turn
        FROM {rows}"""
    for _ in range(6):
        arc = f"""SELECT *,
            sqrt((cos(u2) * sin(turn)) ^ 2 + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(turn)) ^ 2) AS sine,
            sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(turn) AS cosine
            FROM ({ends})"""
        azimuth = f"SELECT *, if(sine = 0, 0, cos(u1) * cos(u2) * sin(turn) / sine) AS sin_az FROM ({arc})"
        path = f"""SELECT *, 1 - sin_az ^ 2 AS cos2_az,
            if(cos2_az = 0, 0, cosine - 2 * sin(u1) * sin(u2) / cos2_az) AS mid,
            {f} / 16 * cos2_az * (4 + {f} * (4 - 3 * cos2_az)) AS c
            FROM ({azimuth})"""
        ends = f"""SELECT * EXCLUDE (sine, cosine, sin_az, cos2_az, mid, c) REPLACE (
            apart + (1 - c) * {f} * sin_az * (atan2(sine, cosine) + c * sine * (mid + c * cosine * (2 * mid ^ 2 - 1)))
            AS turn) FROM ({path})"""
    series = f"""SELECT *, cos2_az * (1 / (1 - {f}) ^ 2 - 1) AS uu,
        1 + uu / 16384 * (4096 + uu * (-768 + uu * (320 - 175 * uu))) AS big_a,
        uu / 1024 * (256 + uu * (-128 + uu * (74 - 47 * uu))) AS big_b
        FROM ({path})"""
    return f"""(SELECT *, 6378.137 * (1 - {f}) * big_a * (atan2(sine, cosine) - big_b * sine * (mid + big_b / 4 * (
        cosine * (2 * mid ^ 2 - 1) - big_b / 6 * mid * (4 * sine ^ 2 - 3) * (4 * mid ^ 2 - 3)))) AS distance_km
        FROM ({series}))"""


def haversine(from_latitude: str, from_longitude: str) -> str:
    """The great-circle distance in km to a row's valid point."""
    north = f"radians(latitude - ({from_latitude}))"
    east = f"radians(longitude - ({from_longitude}))"
    width = f"cos(radians({from_latitude})) * cos(radians(latitude))"
    return f"2 * 6373 * asin(least(1, sqrt(sin({north} / 2) ^ 2 + {width} * sin({east} / 2) ^ 2)))"


def top_k_per_group_sql(rows: str, group: str, order: str, k: int) -> str:
    """The first ``k`` of ``rows`` in each group, with their ``rank``."""
    rank = f"row_number() OVER (PARTITION BY {group} ORDER BY {order})::INT AS rank"
    return f"(SELECT *, {rank} FROM {rows} QUALIFY rank <= {k})"


RESTAURANTS = f"(SELECT DISTINCT * FROM businesses WHERE {IS_RESTAURANT})"
GEOLOCATED_BUSINESSES = f"(SELECT * FROM businesses WHERE {IS_VALID_POINT})"
RESTAURANT_POINTS = f"(SELECT DISTINCT business_id, latitude, longitude FROM {GEOLOCATED_BUSINESSES} WHERE {IS_RESTAURANT})"
BUSINESSES_WITH_DISTANCE = with_geodesic(GEOLOCATED_BUSINESSES)
LOCAL_RESTAURANTS = f"(SELECT * FROM {BUSINESSES_WITH_DISTANCE} WHERE {IS_RESTAURANT} AND distance_km < 20)"

RESTAURANT_REVIEWS = (
    f"(SELECT * FROM reviews SEMI JOIN {RESTAURANTS} USING (business_id))"
)
RATINGS = f"(SELECT * FROM {RESTAURANT_REVIEWS} WHERE user_id IS NOT NULL AND stars IS NOT NULL)"
INTERACTIONS = f"(SELECT DISTINCT user_id, business_id FROM {RESTAURANT_REVIEWS} WHERE user_id IS NOT NULL)"
DISTINCT_REVIEWS = (
    "(SELECT DISTINCT review_id, user_id, business_id, stars, date FROM reviews)"
)
SPLIT_LOCAL_RATINGS = f"""(
    SELECT review_id, user_id, business_id, stars, distance_km, {IS_TRAIN} AS is_train
    FROM reviews JOIN {LOCAL_RESTAURANTS} USING (business_id) WHERE user_id IS NOT NULL AND stars IS NOT NULL)"""

_MARKET_PAIRS = f"""(
    SELECT DISTINCT market_id, m.latitude AS centre_latitude, m.longitude AS centre_longitude, radius_km, b.*
    FROM markets m, {GEOLOCATED_BUSINESSES} b)"""
MARKET_BUSINESSES = f"""(
    SELECT market_id, business_id, name, distance_km, {IS_RESTAURANT} AS is_restaurant
    FROM {with_geodesic(_MARKET_PAIRS, "centre_latitude", "centre_longitude")} WHERE distance_km < radius_km)"""


def id_dictionary_sql(rows: str, side: str, by_frequency: bool = False) -> str:
    """The dictionary of one side of ``rows``."""
    order = f"count(*) DESC, {side}_id" if by_frequency else f"{side}_id"
    return f"""(SELECT {side}_id, row_number() OVER (ORDER BY {order}) - 1 AS {side}_idx
        FROM {rows} WHERE {side}_id IS NOT NULL GROUP BY {side}_id)"""


USER_FACTORS = """(
    SELECT user_id, user_idx, features::DOUBLE[] AS taste
    FROM saved_user_keys JOIN saved_user_factors USING (user_idx))"""
BUSINESS_FACTORS = """(
    SELECT business_id, business_idx, features::DOUBLE[] AS traits
    FROM saved_business_keys JOIN saved_business_factors USING (business_idx))"""
ALL_SCORES = f"""(
    SELECT user_id, user_idx, business_id, business_idx, list_dot_product(taste, traits) AS score
    FROM {USER_FACTORS}, {BUSINESS_FACTORS})"""


def top_k_per_user_sql(k: int, scores: str = ALL_SCORES) -> str:
    """Each user's ``k`` best of ``scores``."""
    return top_k_per_group_sql(scores, "user_id", "score DESC, business_id", k)


def with_predictions(rows: str) -> str:
    """``rows`` with the saved model's ``prediction``, or null."""
    return f"""(SELECT r.*, list_dot_product(taste, traits) AS prediction
        FROM {rows} r LEFT JOIN {USER_FACTORS} USING (user_id) LEFT JOIN {BUSINESS_FACTORS} USING (business_id))"""


ERROR_METRICS = """count(prediction) AS n_scored, count(*) - count(prediction) AS n_dropped,
    sqrt(avg((stars - prediction) ^ 2)) AS rmse"""
