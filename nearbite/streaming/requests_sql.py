"""DuckDB SQL queries that reproduce the final results of :mod:`.requests`."""

from nearbite.plans.ingest_sql import VALID_SUBMISSIONS
from nearbite.plans.shared_sql import top_k_per_user_sql

_DISTINCT_REQUESTS = (
    "(SELECT DISTINCT request_id, user_id, requested_at FROM rec_requests)"
)

STREAM_REQUEST_RECOMMENDATIONS = f"""
    SELECT request_id, rank, user_id, business_id, score FROM {_DISTINCT_REQUESTS} JOIN {top_k_per_user_sql(5)} USING (user_id)"""

STREAM_REQUESTS_AFTER_SUBMISSION = f"""
    SELECT request_id, submission_id, user_id, date_sub('second', sent_at, requested_at) AS wait_seconds,
        len(entries)::INT AS n_entries
    FROM {_DISTINCT_REQUESTS} JOIN {VALID_SUBMISSIONS} USING (user_id)
    WHERE sent_at <= requested_at AND requested_at < sent_at + INTERVAL 1 HOUR"""
