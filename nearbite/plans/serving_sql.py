"""DuckDB reference queries for :mod:`.serving`."""

from nearbite.plans.shared_sql import (
    ALL_SCORES,
    RESTAURANTS,
    top_k_per_group_sql,
    top_k_per_user_sql,
)

_RESTAURANT_SCORES = f"(FROM {ALL_SCORES} SEMI JOIN {RESTAURANTS} USING (business_id))"
_UNRATED_SCORES = f"(FROM {ALL_SCORES} ANTI JOIN reviews USING (user_id, business_id))"

RECOMMEND_ALL_USERS = (
    f"SELECT user_id, rank, business_id, score FROM {top_k_per_user_sql(10)}"
)

RECOMMEND_UNRATED = f"SELECT user_id, rank, business_id, score FROM {top_k_per_user_sql(10, _UNRATED_SCORES)}"

RESTAURANT_AUDIENCE = f"""
    SELECT business_id, rank, user_id, score
    FROM {top_k_per_group_sql(_RESTAURANT_SCORES, "business_id", "score DESC, user_id", 10)}"""

RECOMMEND_FROM_SAVED_MODEL = f"SELECT user_id, rank, business_id, score, user_idx, business_idx FROM {top_k_per_user_sql(5)}"

EXPORT_SCORE_DOCUMENTS = f"""
    SELECT user_id, business_id, score, rank,
        row_number() OVER (PARTITION BY user_id ORDER BY business_id)::INT AS key_position
    FROM {top_k_per_user_sql(5)}"""

RECOMMEND_FOR_USERS = (
    f"FROM ({EXPORT_SCORE_DOCUMENTS}) SEMI JOIN rec_requests USING (user_id)"
)

STALE_RECS_REFRESH = f"""
    SELECT user_id, rank, o.business_id AS old_business_id, n.business_id AS new_business_id, n.score AS new_score
    FROM {top_k_per_user_sql(5)} o LEFT JOIN {top_k_per_user_sql(5, _RESTAURANT_SCORES)} n USING (user_id, rank)
    WHERE o.business_id IS DISTINCT FROM n.business_id"""
