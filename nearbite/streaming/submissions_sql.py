"""DuckDB SQL queries that reproduce the final results of :mod:`.submissions`, except those that need a trained model."""

from nearbite.plans.ingest_sql import SUBMITTED_RATINGS

STREAM_SUBMITTED_RATINGS = f"""
    SELECT DISTINCT ON (user_id, business_id) user_id, business_id, stars, submission_id
    FROM {SUBMITTED_RATINGS} ORDER BY sent_at DESC, submission_id DESC, entry_no DESC"""
