"""DuckDB reference queries for :mod:`.codes`."""

from nearbite.plans.ingest_sql import SUBMITTED_RATINGS
from nearbite.plans.shared_sql import id_dictionary_sql

ENCODE_IDS_SORTED = f"""
    SELECT review_id, user_id, business_id, user_idx, business_idx
    FROM reviews
    LEFT JOIN {id_dictionary_sql("reviews", "user")} USING (user_id)
    LEFT JOIN {id_dictionary_sql("reviews", "business")} USING (business_id)"""

STACKED_RATINGS = f"""
    SELECT business_id, user_id, stars FROM {SUBMITTED_RATINGS}
    UNION ALL
    SELECT business_id, user_id, stars FROM reviews"""

ENCODE_IDS_FREQUENCY = f"""
    WITH stacked AS (FROM ({STACKED_RATINGS}) WHERE user_id IS NOT NULL)
    SELECT business_id, user_id, stars, user_idx, business_idx
    FROM stacked
    JOIN {id_dictionary_sql("stacked", "user", by_frequency=True)} USING (user_id)
    JOIN {id_dictionary_sql("stacked", "business", by_frequency=True)} USING (business_id)"""

KEY_LOOKUP = """
    SELECT 'user' AS side, user_id AS entity_id, user_idx AS idx
    FROM saved_user_keys SEMI JOIN rec_requests USING (user_id)
    UNION ALL
    SELECT 'business', business_id, business_idx
    FROM saved_business_keys SEMI JOIN saved_business_factors USING (business_idx)"""
