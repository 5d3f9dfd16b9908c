"""DuckDB SQL equivalents of the jobs in :mod:`.neighbours`."""

from nearbite.plans.shared_sql import (
    BUSINESS_FACTORS,
    RATINGS,
    INTERACTIONS,
    top_k_per_group_sql,
    top_k_per_user_sql,
)

_SIMILARITY_ORDER = "round(similarity, 9) DESC, neighbour_id"

SIMILAR_RESTAURANTS = f"""
    WITH vectors AS (FROM {BUSINESS_FACTORS} WHERE list_dot_product(traits, traits) > 0),
    pairs AS (
        SELECT a.business_id, b.business_id AS neighbour_id, list_cosine_similarity(a.traits, b.traits) AS similarity
        FROM vectors a, vectors b WHERE a.business_id != b.business_id)
    SELECT business_id, rank, neighbour_id, similarity
    FROM {top_k_per_group_sql("pairs", "business_id", _SIMILARITY_ORDER, 10)}"""

CO_RATED_RESTAURANTS = f"""
    WITH cells AS (
        SELECT *, sqrt(sum(cell * cell) OVER (PARTITION BY business_id)) AS norm
        FROM (SELECT user_id, business_id, sum(stars)::DOUBLE AS cell FROM {RATINGS} GROUP BY ALL) QUALIFY norm > 0),
    pairs AS (
        SELECT a.business_id, b.business_id AS neighbour_id,
            sum(a.cell * b.cell) / any_value(a.norm * b.norm) AS similarity, count(*) AS n_common
        FROM cells a JOIN cells b USING (user_id) WHERE a.business_id != b.business_id
        GROUP BY ALL HAVING n_common >= 2)
    SELECT business_id, rank, neighbour_id, similarity, n_common
    FROM {top_k_per_group_sql("pairs", "business_id", _SIMILARITY_ORDER, 10)}"""

ALSO_LIKED_RECOMMENDATIONS = f"""
    WITH likes AS (SELECT DISTINCT user_id, business_id FROM {RATINGS} WHERE stars >= 4),
    weights AS (
        SELECT a.business_id, b.business_id AS neighbour_id, count(*) AS weight
        FROM likes a JOIN likes b USING (user_id) WHERE a.business_id != b.business_id GROUP BY ALL),
    offers AS (
        SELECT user_id, neighbour_id AS business_id, sum(weight)::BIGINT AS score
        FROM likes JOIN {top_k_per_group_sql("weights", "business_id", "weight DESC, neighbour_id", 20)} USING (business_id)
        GROUP BY user_id, neighbour_id),
    candidates AS (FROM offers ANTI JOIN reviews USING (user_id, business_id))
    SELECT user_id, rank, business_id, score FROM {top_k_per_user_sql(5, "candidates")}"""

APPROX_SIMILAR_USERS = f"""
    WITH members AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM {INTERACTIONS} QUALIFY size >= 5)
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common,
        n_common / (any_value(a.size + b.size) - n_common) AS jaccard
    FROM members a JOIN members b USING (business_id) WHERE a.user_id < b.user_id
    GROUP BY user_a, user_b HAVING jaccard >= 0.5"""
